"""Line validation, collection basics and the approximate sketches."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeforge.plans import employees, trip_fact, trip_reports
from lakeforge.sources.trips import TRIP_COLUMNS

HEADER = ",".join(["VendorID", *TRIP_COLUMNS[1:]])
GOOD = "2,2019-11-05 10:00:00,2019-11-05 10:20:00,N,1,74,42,1,2.5,12,0.5,0.5,1,0,,0.3,14.3,1,1"


def lines_frame(spark, texts, path="landing/trips/a.csv"):
    """A line table built from made-up file lines."""
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)],
                                 "file_path string, line_no int, line string")


def test_names_grouping_laws(spark, sf_dir):
    grouped = employees.names_by_initial_job(spark, sf_dir)
    counts = employees.name_count_by_initial_job(spark, sf_dir)
    joined = grouped.withColumnRenamed("names", "listed").join(counts, "initial")
    assert joined.where(F.size("listed") != F.col("names")).count() == 0
    assert joined.count() == grouped.count() == counts.count()


def test_initials_and_folding(spark):
    # Made-up names covering composed and decomposed forms, case and blanks.
    people = spark.createDataFrame(
        [(1, "Zoë", 1), (2, "Zoë", 1), (3, "  ZOË ", 1), (4, "", 1), (5, None, 1),
         (6, "Émile", 1), (7, "Émile", 1)], "id long, name string, salary long")
    initials = {r.id: r.initial for r in employees.name_initials(people).collect()}
    assert initials[3] == " " and initials[4] == "" and initials[5] is None and initials[7] == "E"
    folded = {r.id: r.folded for r in employees.fold_names(people).collect()}
    assert folded[1] == folded[2] == folded[3] == "zoe"
    assert folded[6] == folded[7] == "emile" and folded[5] is None
    assert [r.id for r in employees.named(people, "Zoë").collect()] == [1]
    assert sorted(r.id for r in employees.name_prefix(people, "Z").collect()) == [1, 2]
    assert employees.name_prefix(people, "").count() == 6


def test_employee_extremes(spark):
    people = spark.createDataFrame([(-3, "a", None), (4, "b", 20000), (7, "c", 20500)],
                                   "id long, name string, salary long")
    assert [r.id for r in employees.even_ids(people).collect()] == [4]
    assert employees.max_salary(people).first().max_salary == 20500
    assert employees.first_employee(people).first().id == -3
    assert [r.id for r in employees.high_salary(people).collect()] == [7]
    assert employees.two_employees(people).distinct().count() == 2


def test_quantiles_within_rank_error(spark, sf_dir):
    fact = trip_fact.read_trip_fact(spark, sf_dir)
    values = sorted(r.TripDistance for r in fact.select("TripDistance").collect()
                    if r.TripDistance is not None and not math.isnan(r.TripDistance))
    n = len(values)
    for row in trip_reports.approx_trip_distance_quantiles(fact).collect():
        target = math.ceil(row.p * n)
        lo = values.index(row.TripDistance) + 1
        hi = n - values[::-1].index(row.TripDistance)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_zone_estimates(spark, sf_dir):
    fact = trip_fact.read_trip_fact(spark, sf_dir)
    exact = {(r.TripYear, r.TripMonth, r.TripDay): r.n for r in fact.groupBy(*trip_reports.DATE_KEYS)
             .agg(F.countDistinct("PickupLocationId").alias("n")).collect()}
    approx = trip_reports.approx_daily_distinct_zones(fact).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.TripYear, r.TripMonth, r.TripDay)]
        assert abs(r.zones - e) <= 0.15 * e + 2


def test_lookup_view_is_replaced(spark, sf_dir):
    fact = trip_fact.read_trip_fact(spark, sf_dir)
    trip_reports.location_trip_lookup(fact.limit(0), 1)
    rows = trip_reports.location_trip_lookup(fact, 1)
    assert rows.columns == ["PassengerCount", "PickupTime"]
    assert rows.count() == fact.where("PickupLocationId = 1").count()


def test_zone_join_is_broadcast(spark, sf_dir):
    joined = trip_reports.trip_pickup_zone_join_job(spark, sf_dir)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan

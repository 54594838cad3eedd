"""Cleaning rules, their order, the fact derivation and the audit laws."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import quality as q
from lakeforge.plans import trip_fact, trip_quality
from lakeforge.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA, bind_trip_fields, read_raw_trips

NAN = float("nan")
START = dt.datetime(2019, 11, 1)


def trip(**overrides):
    """A plausible trip record; the values are made up for the tests."""
    row = dict(VendorId=2, lpep_pickup_datetime=dt.datetime(2019, 11, 5, 10, 0, 0),
               lpep_dropoff_datetime=dt.datetime(2019, 11, 5, 10, 20, 0), store_and_fwd_flag="N",
               RatecodeID=1, PULocationID=74, DOLocationID=42, passenger_count=1,
               trip_distance=2.5, fare_amount=12.0, extra=0.5, mta_tax=0.5, tip_amount=1.0,
               tolls_amount=0.0, ehail_fee=None, improvement_surcharge=0.3, total_amount=14.3,
               payment_type=1, trip_type=1)
    row.update(overrides)
    return tuple(row[c] for c in TRIP_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_accuracy_rule_nan_passes_null_fails(spark):
    df = frame(spark, [trip(trip_distance=NAN), trip(passenger_count=None), trip(passenger_count=0),
                       trip(trip_distance=0.0), trip()])
    out = df.where(trip_fact.accuracy_predicate()).collect()
    assert len(out) == 2


def test_all_missing_counts_nan_as_missing(spark):
    empty = tuple(None for _ in TRIP_COLUMNS)
    nan_only = tuple(NAN if c == "trip_distance" else None for c in TRIP_COLUMNS)
    one_field = tuple(7 if c == "VendorId" else None for c in TRIP_COLUMNS)
    df = frame(spark, [empty, nan_only, one_field])
    assert q.drop_all_missing(df).count() == 1


def test_fill_before_dedup_merges_null_and_default(spark):
    df = frame(spark, [trip(payment_type=None), trip(payment_type=5),
                       trip(RatecodeID=None), trip(RatecodeID=1)])
    clean = trip_fact.clean_trips(df).collect()
    assert sorted(r.payment_type for r in clean) == [1, 5]


def test_rows_differing_in_trip_type_give_equal_fact_rows(spark):
    df = frame(spark, [trip(trip_type=1), trip(trip_type=2)])
    fact = trip_fact.build_trip_fact(df).collect()
    assert len(fact) == 2 and fact[0] == fact[1]


def test_time_window_bounds(spark):
    df = frame(spark, [
        trip(lpep_pickup_datetime=START, lpep_dropoff_datetime=START + dt.timedelta(minutes=5)),
        trip(lpep_pickup_datetime=dt.datetime(2019, 11, 30, 23, 50),
             lpep_dropoff_datetime=dt.datetime(2019, 12, 1)),
        trip(lpep_pickup_datetime=dt.datetime(2019, 10, 31, 23, 59, 59),
             lpep_dropoff_datetime=dt.datetime(2019, 11, 1, 0, 10)),
        trip(lpep_pickup_datetime=None)])
    kept = df.where(trip_fact.window_predicate()).collect()
    assert [r.lpep_pickup_datetime for r in kept] == [START]


@pytest.mark.parametrize("seconds,minutes", [(150, 3.0), (-30, -1.0), (-12, 0.0), (89, 1.0), (90, 2.0)])
def test_duration_rounds_half_away_from_zero(spark, seconds, minutes):
    pickup = dt.datetime(2019, 11, 5, 10, 0, 0)
    df = frame(spark, [trip(lpep_pickup_datetime=pickup,
                            lpep_dropoff_datetime=pickup + dt.timedelta(seconds=seconds))])
    assert trip_fact.build_trip_fact(df).first().TripTimeInMinutes == minutes


def test_duration_drops_fractions_of_seconds(spark):
    pickup = dt.datetime(2019, 11, 5, 10, 0, 0, 900000)
    df = frame(spark, [trip(lpep_pickup_datetime=pickup,
                            lpep_dropoff_datetime=pickup + dt.timedelta(seconds=29, microseconds=200000))])
    # 10:00:00.9 to 10:00:30.1 is 30 whole epoch seconds: half a minute rounds to 1.
    assert trip_fact.build_trip_fact(df).first().TripTimeInMinutes == 1.0


def test_shared_trip_type_and_date_parts(spark):
    df = frame(spark, [trip(RatecodeID=6), trip(RatecodeID=None, tip_amount=3.0)])
    rows = {r.TripType for r in trip_fact.build_trip_fact(df).collect()}
    assert rows == {"SharedTrip", "SoloTrip"}
    first = trip_fact.build_trip_fact(df).first()
    assert (first.TripYear, first.TripMonth, first.TripDay) == (2019, 11, 5)


def test_fact_columns_and_types(spark, sf_dir):
    fact = trip_fact.read_trip_fact(spark, sf_dir)
    assert fact.columns == trip_fact.FACT_COLUMNS
    assert dict(fact.dtypes)["PickupTime"] == "timestamp_ntz"


def test_cleaning_is_idempotent(spark, sf_dir):
    once = trip_fact.trips_clean_chain_job(spark, sf_dir)
    twice = trip_fact.clean_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.distinct().count()


def test_audit_laws(spark, sf_dir):
    rows = trip_quality.trip_quality_audit_job(spark, sf_dir).orderBy("stage_no").collect()
    assert [r.stage for r in rows] == trip_quality.AUDIT_STAGES
    for prev, cur in zip(rows, rows[1:]):
        assert cur.rows_before == prev.rows_after
    assert all(r.rows_after <= r.rows_before for r in rows)
    assert rows[-1].rows_after == trip_fact.read_trip_fact(spark, sf_dir).count()


def test_rejects_and_clean_rows_add_up(spark, sf_dir):
    raw = read_raw_trips(spark, f"{sf_dir}/taxi_trips.parquet")
    rejects = trip_quality.trip_rejects(raw).count()
    clean = trip_fact.trips_clean_chain_job(spark, sf_dir).count()
    assert rejects + clean == raw.count()


def test_reject_copies_of_a_repeated_row(spark):
    rows = [trip()] * 5 + [trip(passenger_count=0)] + [trip(lpep_pickup_datetime=dt.datetime(2019, 12, 2),
                                                            lpep_dropoff_datetime=dt.datetime(2019, 12, 2, 1))] * 2
    raw = frame(spark, rows)
    reasons = sorted(r.reject_reason for r in trip_quality.trip_rejects(raw).collect())
    assert reasons == ["accuracy"] + ["timeliness"] + ["uniqueness"] * 5


def test_bound_by_position_with_bad_values(spark):
    renamed = spark.createDataFrame([("x", "1.0", *([None] * 17), "keep")],
                                    ", ".join(f"c{i} string" for i in range(20)))
    row = bind_trip_fields(renamed).first()
    assert row.VendorId is None and row.lpep_pickup_datetime is None
    assert bind_trip_fields(renamed).columns == TRIP_COLUMNS


def test_time_bounds_reach_the_scan(spark, sf_dir):
    plan = trip_fact.read_trip_fact(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "lpep_pickup_datetime" in plan.split("PushedFilters")[1]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reject_counts_match_the_quarantine(spark, sf_dir):
    raw = read_raw_trips(spark, f"{sf_dir}/taxi_trips.parquet")
    per_reason = trip_quality.trip_rejects(raw).groupBy("reject_reason").count().collect()
    listed = {r.reject_reason: r["count"] for r in per_reason}
    counts = trip_quality.trip_reject_counts(raw).collect()
    counted = {r.reject_reason: r.rows for r in counts}
    assert {k: v for k, v in counted.items() if v} == listed


def test_fact_build_publishes_one_copy_on_rerun(spark, sf_dir, tmp_path):
    target = str(tmp_path / "fact")
    first = trip_fact.trip_fact_build_job(spark, sf_dir, target).count()
    again = trip_fact.trip_fact_build_job(spark, sf_dir, target)
    assert again.count() == first == trip_fact.read_trip_fact(spark, sf_dir).count()
    assert again.columns == trip_fact.FACT_COLUMNS


def test_repeat_rows_in_chunks(spark):
    from lakeforge.operators.relational import repeat_rows
    wants = spark.createDataFrame([(1, 7), (2, 0), (3, 1), (4, None), (5, 3), (6, -2)],
                                  "k int, n int")
    got = repeat_rows(wants, F.col("n"), chunk=3).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {1: 7, 3: 1, 5: 3}
    assert repeat_rows(wants, F.col("n"), chunk=3).columns == ["k", "n"]


def test_file_rejects_credit_the_kept_copy_to_the_first_file(spark):
    late = dict(lpep_pickup_datetime=dt.datetime(2019, 12, 2),
                lpep_dropoff_datetime=dt.datetime(2019, 12, 2, 1))
    rows = ([(trip(), "b.csv")] * 2 + [(trip(), "a.csv")] + [(trip(payment_type=None), "c.csv")]
            + [(trip(passenger_count=0), "c.csv")] + [(trip(**late), "c.csv")] * 2
            + [(trip(VendorId=1), "c.csv")])
    schema = TRIP_SCHEMA.add("source_file", "string")
    raw = spark.createDataFrame([(*r, f) for r, f in rows], schema)
    got = {r.source_file: r.asDict() for r in trip_quality.trip_file_rejects(raw).collect()}
    # One kept copy of the common trip goes to a.csv; c.csv's unpaid copy fills to 5,
    # so it is a row of its own, kept there with its other vendor's trip.
    assert got["a.csv"] == dict(source_file="a.csv", raw_rows=1, accuracy_rejects=0, completeness_rejects=0,
                                uniqueness_rejects=0, timeliness_rejects=0, clean_rows=1)
    assert got["b.csv"]["uniqueness_rejects"] == 2 and got["b.csv"]["clean_rows"] == 0
    c = got["c.csv"]
    assert (c["raw_rows"], c["accuracy_rejects"], c["uniqueness_rejects"], c["timeliness_rejects"],
            c["clean_rows"]) == (5, 1, 1, 1, 2)


def test_file_rejects_add_up(spark, sf_dir):
    raw = read_raw_trips(spark, f"{sf_dir}/taxi_trips.parquet", keep=("source_file",))
    per_file = trip_quality.trip_file_rejects(raw)
    rows = per_file.collect()
    for r in rows:
        assert r.raw_rows == (r.accuracy_rejects + r.completeness_rejects + r.uniqueness_rejects
                              + r.timeliness_rejects + r.clean_rows)
        assert min(r.uniqueness_rejects, r.timeliness_rejects, r.clean_rows) >= 0
    counted = {r.reject_reason: r.rows for r in trip_quality.trip_reject_counts(raw.drop("source_file")).collect()}
    assert sum(r.accuracy_rejects for r in rows) == counted["accuracy"]
    assert sum(r.uniqueness_rejects for r in rows) == counted["uniqueness"]
    assert sum(r.timeliness_rejects for r in rows) == counted["timeliness"]
    assert sum(r.clean_rows for r in rows) == trip_fact.trips_clean_chain_job(spark, sf_dir).count()


def test_money_totals_are_exact_where_amounts_allow(spark):
    from lakeforge.functions.money import exact_sum
    # Made-up amounts per group: ordinary cents, a NaN, an infinity, an absurd value,
    # only nulls.
    rows = [("a", 0.1), ("a", 0.2), ("a", None), ("b", 1.0), ("b", NAN), ("c", float("inf")),
            ("d", 1e15), ("d", 2.5), ("e", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.total for r in df.groupBy("g").agg(exact_sum("x").alias("total")).collect()}
    assert math.isnan(got.pop("b"))
    assert got == {"a": 0.3, "c": float("inf"), "d": 1000000000000002.5, "e": None}


def test_one_cleaning_run_publishes_fact_and_quarantine(spark, sf_dir, tmp_path):
    source = f"{sf_dir}/taxi_trips.parquet"
    fact_dir, quarantine_dir = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    for _ in range(2):
        fact, rejects, audit = trip_quality.run_trip_cleaning(spark, source, fact_dir, quarantine_dir)
    want_fact = trip_fact.read_trip_fact(spark, sf_dir)
    want_rejects = trip_quality.trip_rejects(read_raw_trips(spark, source))
    assert fact.columns == want_fact.columns and rejects.columns == want_rejects.columns
    assert fact.exceptAll(want_fact).count() == 0 and want_fact.exceptAll(fact).count() == 0
    assert rejects.exceptAll(want_rejects).count() == 0
    assert want_rejects.exceptAll(rejects).count() == 0
    want_audit = trip_quality.trip_quality_audit(read_raw_trips(spark, source))
    assert sorted(audit.collect()) == sorted(want_audit.collect())


def test_repeat_rows_spreads_a_hot_row_over_tasks(spark):
    from lakeforge.operators.relational import repeat_rows
    hot = spark.createDataFrame([(1, 12)], "k int, n int")
    tasks = (repeat_rows(hot, F.col("n"), chunk=2)
             .groupBy(F.spark_partition_id().alias("task")).count().collect())
    assert sum(r["count"] for r in tasks) == 12
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 12

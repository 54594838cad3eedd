"""Routes, fleet size, shared rides and fares on small made-up trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.relational import one_row_per_key, with_earlier
from lakeforge.plans import fares, trip_demand, trip_fact
from lakeforge.plans.warehouse import FACT_SCHEMA_DDL

START = dt.datetime(2019, 11, 5)


def trips(spark, rows):
    """Fact rows from (route, pickup and drop-off in seconds after START, total, distance)."""
    def fact(route, start, end, total=10.0, distance=1.0):
        pickup, drop = (START + dt.timedelta(seconds=s) for s in (start, end))
        return (1, 1, distance, pickup, drop, route, route, total, 1, float(round((end - start) / 60)),
                "SoloTrip", pickup.year, pickup.month, pickup.day)
    return spark.createDataFrame([fact(*r) for r in rows], FACT_SCHEMA_DDL)


def test_running_totals_cross_blocks_and_keys(spark):
    rng = random.Random(5)
    rows = [(k, t, rng.randrange(10)) for k in (None, "a", "b") for t in rng.sample(range(100), 40)]
    frame = spark.createDataFrame(rows, "k string, t int, v int")
    for total, combine in (("sum", sum), ("max", max)):
        got = with_earlier(frame, "v", total, order="t", block=F.floor(F.col("t") / 7), keys=["k"])
        assert {(r.k, r.t): r.earlier for r in got.collect()} == {
            (k, t): combine(before) if (before := [v for k2, t2, v in rows if k2 == k and t2 < t]) else None
            for k, t, _ in rows}


def test_trips_under_way_over_midnight(spark):
    day = 86400
    peaks = trip_demand.trips_under_way_peak(trips(spark, [
        (1, 100, 200), (1, 150, 250), (1, 200, 300),  # one ends as another starts
        (1, day - 10, 3 * day), (2, day - 5, day + 5), (2, day + 5, day + 9),
        (3, 500, 400), (3, 500, 500)]))  # clock set back, no time at all
    assert {(r.trip_date.day, r.peak_trips, (r.peak_time - START).total_seconds()) for r in peaks.collect()} == {
        (5, 2, 150), (6, 2, day), (7, 1, 2 * day)}
    assert trip_demand.trips_under_way_peak(trips(spark, [(1, 5, 5)])).isEmpty()


def most_pairs(times: list[int], wait: int) -> int:
    """Largest matching, by trying both choices for the first trip."""
    if len(times) < 2:
        return 0
    first, *rest = times
    return max([most_pairs(rest, wait)] + [1 + most_pairs(rest[:i] + rest[i + 1:], wait)
                                           for i, t in enumerate(rest) if t - first <= wait])


def test_shared_rides_equal_brute_force(spark):
    rng, day = random.Random(8), 86400
    routes = {r: sorted(rng.choice((day - 300, day, day + 300, 0)) + rng.randrange(900) for _ in range(rng.randrange(1, 9)))
              for r in range(1, 25)}
    routes[30] = [0, 300, 601, 901, 1201]  # exactly the wait apart, and one second more
    got = trip_demand.shared_ride_potential(trips(spark, [(r, t, t + 60) for r, ts in routes.items() for t in ts]))
    assert {r.PickupLocationId: tuple(r)[2:] for r in got.collect()} == {
        r: (len(ts), sum(any(i != j and abs(a - b) <= 300 for j, b in enumerate(ts)) for i, a in enumerate(ts)),
            most_pairs(ts, 300)) for r, ts in routes.items()}


def test_fare_at_the_limit_is_no_outlier(spark):
    totals = [10.1, 10.1, 10.2, 10.3, 10.3, 10.9, 10.91, float("nan")]
    fact = trips(spark, [(1, i, 60, t) for i, t in enumerate(totals)] + [(2, 0, 9, 1.0), (2, 0, 9, 1.0), (2, 0, 9, 99.0)])
    got = trip_demand.route_fare_outliers(fact, factor=0.75).collect()
    assert [(r.TotalAmount, r.route_trips) for r in got] == []
    got = trip_demand.route_fare_outliers(fact, factor=0).collect()
    assert [(r.TotalAmount, r.usual_limit, r.route_trips) for r in got] == [(10.91, 10.9, 7)]


def test_one_row_per_key_ignores_order(spark):
    rows = [(1, "b", "x"), (1, "B", None), (1, "B", "y"), (2, None, "z"), (2, None, "a"), (None, "q", "q")]
    want = {(1, "B", "y"), (2, None, "a")}
    for order in (rows, rows[::-1]):
        lookup = spark.createDataFrame(order, "k int, a string, b string")
        assert {tuple(r) for r in one_row_per_key(lookup, "k", ["a", "b"]).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fares_are_estimated_from_earlier_trips(spark, data_root, scale, tmp_path):
    tables, card = f"{data_root}/{scale}", str(tmp_path / "card")
    got = fares.fare_estimates_job(spark, tables, card_path=card)
    fact = trip_fact.read_trip_fact(spark, tables)
    later = fact.where(f"PickupTime >= '{fares.SPLIT}'")
    assert got.count() == later.count() == got.where("not isnan(estimated_total)").count()
    median = fact.where(f"PickupTime < '{fares.SPLIT}'").agg(F.median("TotalAmount")).first()[0]
    error, plain = got.where("TripDistance < 100").agg(
        F.avg(F.abs(F.col("TotalAmount") - F.col("estimated_total"))),
        F.avg(F.abs(F.col("TotalAmount") - median))).first()
    assert error < 0.75 * plain
    # The saved card is all that new trips need.
    again = fares.estimate_fares(got.drop("estimated_total"), spark.read.parquet(card))
    assert again.exceptAll(got).isEmpty()


def test_fare_card_covers_every_distance(spark):
    past = trips(spark, [(1, 0, 60, 5.0 + d, float(d)) for d in range(1, 4) for _ in range(60)])
    card = {r.band: r.typical_total for r in fares.learn_fares(past).collect()}
    assert set(card) == set(range(-1, fares.LAST_BAND + 1))
    assert (card[4], card[5], card[400], card[-1]) == (6.0, 6.0, 7.0, 7.0)
    odd = trips(spark, [(1, 0, 60, 1.0, d) for d in (None, float("nan"), -1.0, float("inf"), 2.1)])
    got = [r.estimated_total for r in fares.estimate_fares(odd, fares.learn_fares(past)).collect()]
    assert sorted(got) == [7.0] * 5
    assert {r.typical_total for r in fares.learn_fares(past.limit(0)).collect()} == {0.0}

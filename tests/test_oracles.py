"""Each job over the sf0.01 tables against its reference SQL in DuckDB."""

from __future__ import annotations

import math

import pytest

from lakeforge.plans import (
                             trip_fact, trip_quality, trip_reports)
from tests.oracle import assert_same, duck_rows


def test_daily_revenue_report_is_ordered(spark, sf_dir):
    assert_same(trip_reports.daily_revenue_report_job(spark, sf_dir),
                trip_reports.DAILY_REVENUE_REPORT_SQL, sf_dir, ordered=True)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_trip_profile_against_duckdb(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r.summary: (r.passenger_count, r.trip_distance)
           for r in trip_quality.raw_trip_profile_job(spark, tables).collect()}
    stats = ", ".join(f"{fn}({c})" for fn in ("count", "avg", "stddev_samp", "min", "max")
                      for c in ("passenger_count", "trip_distance"))
    _, rows = duck_rows(f"SELECT {stats} FROM taxi_trips", tables)
    values = rows[0]
    want = {name: (values[2 * i], values[2 * i + 1])
            for i, name in enumerate(["count", "mean", "stddev", "min", "max"])}
    assert set(got) == set(want)
    for name, pair in want.items():
        assert all(_close(g, w) for g, w in zip(got[name], pair)), (name, got[name], pair)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trip_type_summary_against_duckdb(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r.TripType: r for r in trip_reports.trip_type_summary_job(spark, tables).collect()}
    _, rows = duck_rows(f"""
        SELECT TripType, count(*), avg(TripTimeInMinutes), avg(TripDistance),
               CAST(sum(CAST(TotalAmount AS DECIMAL(18, 2))) AS DOUBLE)
        FROM ({trip_fact.TRIP_FACT_SQL}) GROUP BY TripType""", tables)
    assert set(got) == {r[0] for r in rows}
    for trip_type, trips, minutes, distance, total in rows:
        row = got[trip_type]
        assert row.trips == trips
        assert _close(row.avg_minutes, minutes) and _close(row.avg_distance, distance)
        assert _close(row.total, total)

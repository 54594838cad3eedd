"""Changes to the stored fact replace whole days, leave the others alone and survive a stop."""

from __future__ import annotations

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.relational import count_copies
from lakeforge.plans import fact_store, landing_load, trip_fact, warehouse
from lakeforge.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA_DDL, read_raw_trips

# Made-up trips: (source file, day, minute of pickup, total, payment type, trip type).
TRIPS = [
    ("a.csv", 1, 5, 10.0, 1, 1), ("a.csv", 1, 9, 11.0, None, 1), ("b.csv", 1, 9, 11.0, 5, 1),
    ("a.csv", 2, 7, 12.0, 1, 1), ("b.csv", 2, 8, 13.0, 1, 1), ("b.csv", 2, 8, 13.0, 1, 2),
    ("b.csv", 3, 1, 14.0, 1, 1), ("a.csv", 4, 1, 15.0, 1, 1), ("c.csv", 5, 1, 16.0, 1, 1),
    ("b.csv", 5, 1, 16.0, 1, 1),
]


def same(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def write_trips(spark, path: str, trips=TRIPS) -> str:
    def stamp(day, minute):
        return f"timestamp_ntz'2019-11-{day:02d} 10:{minute:02d}:00'"

    def row(file, day, minute, total, payment, kind):
        values = {"VendorId": 1, "lpep_pickup_datetime": stamp(day, minute), "trip_type": kind,
                  "lpep_dropoff_datetime": stamp(day, minute + 9), "passenger_count": 1,
                  "trip_distance": "2.5D", "total_amount": f"{total}D", "payment_type": payment}
        fields = [f"CAST({'NULL' if values.get(n) is None else values[n]} AS {t}) {n}" for n, t in
                  (field.split() for field in TRIP_SCHEMA_DDL.split(", "))]
        return f"SELECT {', '.join(fields)}, '{file}' source_file"

    spark.sql(" UNION ALL ".join(row(*t) for t in trips)).write.parquet(path)
    return path


@pytest.fixture
def store(spark, tmp_path):
    trips = write_trips(spark, str(tmp_path / "trips"))
    path = str(tmp_path / "store")
    warehouse.export_partitioned(trip_fact.build_trip_fact(read_raw_trips(spark, trips)), path)
    return path


def day_files(store: str) -> dict[str, set]:
    """Names and change times of the data files per day of the month."""
    days: dict[str, set] = {}
    for file in pathlib.Path(store).glob("TripYear=*/*/*/*.parquet"):
        days.setdefault(file.parent.name, set()).add((file.name, os.stat(file).st_mtime_ns))
    return days


def test_merging_a_late_day_replaces_only_that_day(spark, store, tmp_path):
    before, files = [r for r in fact_store.read_store(spark, store).collect()], day_files(store)
    late = write_trips(spark, str(tmp_path / "late"), [
        ("l.csv", 2, 7, 12.5, 1, 1), ("l.csv", 2, 7, 12.5, 1, 1), ("l.csv", 3, 2, 99.0, 1, 1)])
    for _ in range(2):
        merged = fact_store.merge_late_day(spark, late, store, day="2019-11-02")
        assert sorted(r.TotalAmount for r in merged.collect()) == sorted(
            [r.TotalAmount for r in before if r.TripDay != 2] + [12.5])
    after = day_files(store)
    assert {d for d in after if after[d] != files[d]} == {"TripDay=2"}
    # A day not stored before is added; a delivery without rows for its day changes nothing.
    new = write_trips(spark, str(tmp_path / "new"), [("l.csv", 9, 1, 1.0, 1, 1)])
    assert fact_store.merge_late_day(spark, new, store, day="2019-11-09").where("TripDay = 9").count() == 1
    files = day_files(store)
    fact_store.merge_late_day(spark, new, store, day="2019-11-02")
    assert day_files(store) == files


def test_day_changes_before_and_after_a_merge(spark, store, tmp_path):
    late = write_trips(spark, str(tmp_path / "late"), [("l.csv", 2, 7, 12.0, 1, 1), ("l.csv", 2, 8, 13.0, 1, 1)])
    delivered = trip_fact.build_trip_fact(read_raw_trips(spark, late))

    def changes():
        stored = fact_store.read_store(spark, store).where(fact_store.on_day("2019-11-02"))
        return [(r.TotalAmount, r.stored_copies, r.delivered_copies)
                for r in fact_store.day_changes(stored, delivered).collect()]
    assert changes() == [(13.0, 2, 1)]
    fact_store.merge_late_day(spark, late, store, day="2019-11-02")
    assert changes() == []
    stored = fact_store.read_store(spark, store)
    assert fact_store.day_changes(stored, stored.limit(0)).isEmpty()


@pytest.mark.parametrize("files", [["a.csv"], ["b.csv"], ["a.csv", "b.csv"], ["A.csv"], ["a.csv", "b.csv", "c.csv"]])
def test_withdrawing_files_equals_never_loading_them(spark, store, tmp_path, files):
    trips, before = str(tmp_path / "trips"), day_files(store)
    raw = spark.read.parquet(trips)
    want = trip_fact.build_trip_fact(raw.where(~F.col("source_file").isin(files)))
    loses = {f"TripDay={r.TripDay}" for r in fact_store.read_store(spark, store).exceptAll(want).collect()}
    assert same(fact_store.withdraw_files(spark, trips, store, files), want)
    after = day_files(store)
    assert {d for d in before if after[d] != before[d]} == loses
    assert same(fact_store.withdraw_files(spark, trips, store, files), want)
    assert day_files(store) == after


def test_withdrawal_repairs_a_day_lost_by_a_stop(spark, store, tmp_path):
    trips = str(tmp_path / "trips")
    want = fact_store.withdraw_files(spark, trips, store, ["a.csv"]).collect()
    for file in pathlib.Path(store).glob("*/*/TripDay=2/*"):
        file.unlink()
    assert sorted(fact_store.withdraw_files(spark, trips, store, ["a.csv"]).collect()) == sorted(want)


def test_withdrawal_compares_rows_only_of_days_with_as_many_as_before(spark, store, tmp_path, monkeypatch):
    trips, compared = str(tmp_path / "trips"), []

    def watched(**sides):
        compared.append({r.TripDay for side in sides.values() for r in side.collect()})
        return count_copies(**sides)
    monkeypatch.setattr(fact_store, "count_copies", watched)
    want = fact_store.withdraw_files(spark, trips, store, ["a.csv"]).collect()
    # One trip of day 2 is replaced by another, which leaves its number of rows as it was.
    late = write_trips(spark, str(tmp_path / "late"), [("l.csv", 2, 7, 99.0, 1, 1), ("l.csv", 2, 8, 13.0, 1, 1)])
    fact_store.merge_late_day(spark, late, store, day="2019-11-02")
    files = day_files(store)
    assert sorted(fact_store.withdraw_files(spark, trips, store, ["a.csv"]).collect()) == sorted(want)
    after = day_files(store)
    assert {d for d in after if after[d] != files[d]} == {"TripDay=2"}
    assert compared == [set(), {1, 2}]


def test_withdrawal_searches_only_parts_with_the_file_and_keeps_records_of_no_file(spark, store, tmp_path):
    trips = str(tmp_path / "unnamed")
    (spark.read.parquet(str(tmp_path / "trips"))
     .withColumn("source_file", F.nullif("source_file", F.lit("b.csv"))).write.parquet(trips))
    raw = spark.read.parquet(trips)
    plan = fact_store.records_of(raw, ["a.csv"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source_file,a.csv)" in plan.split("PushedFilters")[1]
    want = trip_fact.build_trip_fact(raw.where(~F.col("source_file").eqNullSafe("a.csv")))
    assert same(fact_store.withdraw_files(spark, trips, store, ["a.csv"]), want)


@pytest.fixture
def crowded(spark, store):
    rows = fact_store.read_store(spark, store)
    rows = rows.where("TripDay < 3").repartition(1)
    for _ in range(3):
        rows.write.mode("append").partitionBy(*warehouse.PARTITION_COLUMNS).parquet(store)
    return store


def test_compaction_merges_small_files_only(spark, crowded):
    before, files = fact_store.read_store(spark, crowded).collect(), day_files(crowded)
    report = {r.TripDay: (r.files_before, r.files_after, r.rows)
              for r in fact_store.compact_days(spark, crowded).collect()}
    assert sorted(fact_store.read_store(spark, crowded).collect()) == sorted(before)
    assert report == {d: (len(files[f"TripDay={d}"]), 1, sum(r.TripDay == d for r in before)) for d in range(1, 6)}
    assert report[1][0] == 4
    after = day_files(crowded)
    assert {d for d in after if after[d] != files[d]} == {"TripDay=1", "TripDay=2"}
    fact_store.compact_days(spark, crowded)
    assert day_files(crowded) == after


def test_compaction_leaves_files_outside_day_folders_alone(spark, crowded):
    rows = fact_store.read_store(spark, crowded).count()
    stray = f"{crowded}/TripYear=__HIVE_DEFAULT_PARTITION__/TripMonth=1/TripDay=1"
    spark.range(3).write.parquet(stray)
    assert fact_store.compact_days(spark, crowded).agg(F.sum("rows")).first()[0] == rows
    assert spark.read.parquet(stray).count() == 3


def test_compaction_keeps_files_near_the_target(spark, crowded):
    size = sum(f.stat().st_size for f in pathlib.Path(crowded).glob("*/*/TripDay=2/*.parquet"))
    report = {r.TripDay: r for r in fact_store.compact_days(spark, crowded, target_bytes=size // 2 + 1).collect()}
    assert (report[2].files_before, report[2].files_after, report[2].rows) == (4, 2, 12)


@pytest.mark.parametrize("change", ["compact", "merge"])
def test_a_stopped_compaction_is_finished_by_the_next_change(spark, crowded, tmp_path, monkeypatch, change):
    before = fact_store.read_store(spark, crowded).collect()

    def stop(rows, store):
        for file in pathlib.Path(store).glob("*/*/TripDay=1/*"):
            file.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(fact_store, "_write_days", stop)
        fact_store.compact_days(spark, crowded)
    assert fact_store.read_store(spark, crowded).count() < len(before)
    if change == "compact":
        fact_store.compact_days(spark, crowded)
    else:
        other = write_trips(spark, str(tmp_path / "other"), [("l.csv", 8, 1, 1.0, 1, 1)])
        fact_store.merge_late_day(spark, other, crowded, day="2019-11-07")
    assert sorted(fact_store.read_store(spark, crowded).collect()) == sorted(before)


def test_copy_check_counts_missing_and_extra_rows(spark, store):
    fact = fact_store.read_store(spark, store)
    changed = fact.withColumn("TotalAmount", F.when(F.col("TripDay") == 3, 0.0).otherwise(F.col("TotalAmount")))
    copies = {"same": fact, "changed": changed, "none": fact.limit(0), "twice": fact.union(fact)}
    n = fact.count()
    assert {tuple(r) for r in warehouse.check_copies(fact, copies).collect()} == {
        ("same", n, 0, 0), ("changed", n, 1, 1), ("none", 0, n, 0), ("twice", 2 * n, 0, n)}


def test_copy_check_reads_sound_copies_and_the_source_once(spark, store, tmp_path, monkeypatch):
    fact = trip_fact.build_trip_fact(read_raw_trips(spark, str(tmp_path / "trips")))
    changed = warehouse.export_parquet(fact.withColumn("TotalAmount", F.lit(0.0)), str(tmp_path / "changed"))
    again = {}

    def watched(**sides):
        again.update({name: df.inputFiles() for name, df in sides.items()})
        return count_copies(**sides)
    monkeypatch.setattr(warehouse, "count_copies", watched)
    sound, n = fact_store.read_store(spark, store), fact.count()
    report = warehouse.check_copies(fact, {"sound": sound, "changed": changed, "other": sound})
    assert {tuple(r) for r in report.collect()} == {("sound", n, 0, 0), ("changed", n, n, n), ("other", n, 0, 0)}
    assert set(again) == {"fact", "changed"} and set(again["fact"]) == set(sound.inputFiles())


def test_copy_check_compares_single_rows_only_where_copies_differ(spark, monkeypatch):
    def fact(*rows):
        return spark.createDataFrame(rows, "a int, b int, c double")

    one, two = (1, None, float("nan")), (2, 5, -0.0)
    stored = fact(one, one, two, (None, 7, 1.0))
    copies = {"swapped": fact(one, one, two, (7, None, 1.0)), "recounted": fact(one, two, two, (None, 7, 1.0))}
    assert {tuple(r) for r in warehouse.check_copies(stored, copies).collect()} == {
        ("swapped", 4, 1, 1), ("recounted", 4, 1, 1)}
    monkeypatch.setattr(warehouse, "count_copies", None)
    sound = {"sound": fact((None, 7, 1.0), (2, 5, 0.0), one, one)}
    assert [tuple(r) for r in warehouse.check_copies(stored, sound).collect()] == [("sound", 4, 0, 0)]


def test_landing_months_are_cleaned_by_their_own_month(spark, tmp_path):
    header = ",".join(TRIP_COLUMNS)

    def line(pickup, drop="", total="10.0"):
        return f"1,{pickup},{drop or pickup},N,1,7,8,1,2.5,9.0,0,0,0,0,,0,{total},,1"

    october, november = "2019-10-31 23:00:00", "2019-11-01 08:00:00"
    folder = tmp_path / "landed"
    folder.mkdir()
    # Made-up files: the same trip in two files, strays of other months, a line cut short.
    for name, lines in {
        "tripdata_2019-10_a.csv": [line(october), line(november), line(october, "2019-11-01 00:01:00")],
        "tripdata_2019-10_b.csv": [line(october), "1,2019"],
        "tripdata_2019-11_a.csv": [line(november), line(november), line(october), line(november, total="x")],
        "notes.csv": [line(november)],
    }.items():
        (folder / name).write_text("\n".join([header, *lines]) + "\n")
    targets = str(tmp_path / "store"), str(tmp_path / "quarantine")
    for _ in range(2):
        fact = landing_load.load_landing_months(spark, str(folder), *targets)
        assert sorted((r.TripMonth, r.PaymentType, r.TotalAmount or 0) for r in fact.collect()) == [
            (10, 5, 10.0), (11, 5, 0), (11, 5, 10.0)]
        bad = spark.read.parquet(targets[1]).collect()
        assert sorted((r.field_count, r.bad_fields) for r in bad) == [
            (2, ["lpep_pickup_datetime"]), (19, ["total_amount"])]
    assert {p.name for p in pathlib.Path(targets[0]).glob("*/*")} == {"TripMonth=10", "TripMonth=11"}

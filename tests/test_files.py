"""Readers and writers on real files in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import trip_fact, warehouse
from lakeforge.sinks import catalog
from lakeforge.sinks.files import read_csv_back, write_csv, write_parquet
from lakeforge.sources.trips import TRIP_COLUMNS, read_raw_trips

HEADER = ",".join(["VendorID", *TRIP_COLUMNS[1:]])


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="lakeforge-files-")


def test_trip_csv_times_read_only_in_the_declared_form(spark, folder):
    # Made-up pickup times: the declared form with and without a fraction, then forms
    # a lenient parser would also take (T separator, bare date, no seconds) and others.
    times = ["2019-11-05 10:00:00", "2019-11-05 10:00:00.123456789", "2019-11-05T10:00:00",
             "2019-11-05", "2019-11-05 10:00", "11/05/2019 10:00:00 AM", "2019-02-30 10:00:00"]
    rest = "N,1,74,42,1,2.5,12,0.5,0.5,1,0,,0.3,14.3,1,1"
    lines = [",".join(TRIP_COLUMNS)] + [f"2,{t},,{rest}" for t in times]
    path = _write(folder, "times.csv", "\n".join(lines) + "\n")
    got = [r.lpep_pickup_datetime for r in read_raw_trips(spark, path, fmt="csv").collect()]
    assert got[0] == dt.datetime(2019, 11, 5, 10)
    assert got[1] == dt.datetime(2019, 11, 5, 10, 0, 0, 123456)
    assert got[2:] == [None] * 5


def _fact(spark, sf_dir):
    return trip_fact.read_trip_fact(spark, sf_dir)


def test_csv_round_trip_keeps_microseconds(spark, folder):
    df = spark.createDataFrame(
        [(1, "2019-11-05 10:00:00.123456", " padded ")],
        "k int, t string, s string").select("k", F.col("t").cast("timestamp_ntz").alias("t"), "s")
    target = os.path.join(folder, "out")
    write_csv(df, target)
    write_csv(df, target)
    back = read_csv_back(spark, target, "k int, t timestamp_ntz, s string").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


def test_fact_csv_and_parquet_exports_equal_the_fact(spark, sf_dir, folder):
    fact = _fact(spark, sf_dir)
    for export in (warehouse.export_csv, warehouse.export_parquet, warehouse.export_partitioned):
        back = export(fact, os.path.join(folder, export.__name__))
        assert back.columns == fact.columns and back.dtypes == fact.dtypes
        assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0


def test_partitioned_files_hold_one_date(spark, sf_dir, folder):
    target = os.path.join(folder, "parts")
    warehouse.export_partitioned(_fact(spark, sf_dir), target)
    back = spark.read.parquet(target).select(F.input_file_name().alias("f"), "TripDay")
    bad = back.where(~F.col("f").contains(F.concat(F.lit("TripDay="), F.col("TripDay"), F.lit("/"))))
    assert bad.count() == 0


def test_writer_refuses_its_own_input(spark, folder):
    source = os.path.join(folder, "src")
    spark.range(5).write.parquet(source)
    df = spark.read.parquet(source)
    with pytest.raises(ValueError):
        write_parquet(df, source)
    with pytest.raises(ValueError):
        write_csv(df, folder)
    assert spark.read.parquet(source).count() == 5


def test_trip_reader_csv_and_parquet_agree(spark, folder):
    # Made-up trip line; the CSV reader and the Parquet binder must agree on it.
    line = "2,2019-11-05 10:00:00,2019-11-05 10:20:00,N,1,74,42,1,2.5,12,0.5,0.5,1,0,,0.3,14.3,1,1"
    path = _write(folder, "one.csv", ",".join(TRIP_COLUMNS) + "\n" + line + "\n")
    from_csv = read_raw_trips(spark, path, fmt="csv")
    parquet = os.path.join(folder, "one.parquet")
    from_csv.write.parquet(parquet)
    assert read_raw_trips(spark, parquet).collect() == from_csv.collect()


def test_managed_and_external_table_lifecycle(spark, folder):
    db = "lifecycle_db"
    catalog.create_database(spark, db, os.path.join(folder, "db"))
    catalog.create_database(spark, db)
    df = spark.range(4).withColumnRenamed("id", "k")
    managed = f"{db}.m"
    catalog.save_managed_table(df, managed)
    assert catalog.save_managed_table(df, managed).count() == 4
    kinds = {r.col_name: r.data_type for r in catalog.describe_table(spark, managed).collect()}
    assert kinds["Type"] == "MANAGED" and kinds["Provider"] == "parquet"
    location = catalog.table_location(spark, managed)
    catalog.drop_table(spark, managed)
    assert not spark.catalog.tableExists(managed)
    assert catalog.count_data_files(spark, location) == 0
    with pytest.raises(Exception):
        catalog.drop_table(spark, managed)

    path = os.path.join(folder, "ext")
    external = f"{db}.e"
    catalog.save_external_table(df, external, path)
    kinds = {r.col_name: r.data_type for r in catalog.describe_table(spark, external).collect()}
    assert kinds["Type"] == "EXTERNAL"
    catalog.drop_table(spark, external)
    assert spark.read.parquet(path).count() == 4

    registered = f"{db}.r"
    assert catalog.register_external_table(spark, registered, path).count() == 4
    other = os.path.join(folder, "other")
    spark.range(1).write.parquet(other)
    assert catalog.register_external_table(spark, registered, other).count() == 4


def test_file_inventory_lists_data_files(spark, folder):
    from lakeforge.plans.lake import folder_summary
    from lakeforge.sources.listing import read_file_inventory
    spark.range(10).write.parquet(os.path.join(folder, "facts"))
    _write(folder, ".hidden", "x")
    listing = read_file_inventory(spark, folder)
    paths = [r.path for r in listing.collect()]
    assert paths and all(p.startswith("facts/part-") for p in paths)
    summary = folder_summary(listing).collect()
    assert [(r.folder, r.files) for r in summary] == [("facts/", len(paths))]


def test_python_function_as_map_and_filter(spark):
    from pyspark.sql.types import StringType

    from lakeforge.functions.python import python_filter, python_map
    from lakeforge.functions.text import first_char
    words = spark.createDataFrame([("John",), ("Anna",), (None,), ("",)], "w string")
    mapped = words.select(python_map(lambda w: w[:1], StringType())(F.col("w")).alias("a"),
                          first_char("w").alias("b")).collect()
    assert all(r.a == r.b for r in mapped)
    assert [r.w for r in python_filter(words, "w", lambda w: w.startswith("J")).collect()] == ["John"]

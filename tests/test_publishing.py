"""Publishing never destroys its input and recovers from stopped runs."""

import os

import pytest

from lakeforge.functions.python import python_map
from lakeforge.plans import trip_fact, trip_quality, warehouse
from lakeforge.sinks import catalog
from lakeforge.sinks.files import read_csv_back
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


@pytest.fixture
def source(spark, sf_dir, tmp_path):
    path = str(tmp_path / "raw")
    spark.read.parquet(f"{sf_dir}/taxi_trips.parquet").limit(500).write.parquet(path)
    return path


def test_targets_never_overlap_the_input(spark, source, tmp_path):
    before = sorted(os.listdir(source))
    free = [str(tmp_path / f"out{i}") for i in range(3)]
    for bad in (source, f"{source}/sub", str(tmp_path)):
        for n in range(3):
            targets = [bad if i == n else t for i, t in enumerate(free)]
            with pytest.raises(ValueError, match="refusing"):
                warehouse.refresh_warehouse(spark, source, "never_made", *targets)
            with pytest.raises(ValueError, match="refusing"):
                trip_quality.run_trip_cleaning(spark, source, *targets[n > 1:][:2])
        with pytest.raises(ValueError, match="refusing"):
            trip_fact.run_trip_fact_build(spark, source, bad)
    assert sorted(os.listdir(source)) == before and not any(map(os.path.exists, free))


def test_managed_table_recovers_from_a_stopped_write(spark):
    warehouse.ensure_database(spark, "recovery")
    rows = spark.range(5)
    catalog.save_managed_table(rows, "recovery.t")
    folder = catalog.table_location(spark, "recovery.t").removeprefix("file:")
    # A stopped write leaves files that no commit has published.
    os.makedirs(f"{folder}/_temporary/0/task")
    rows.limit(2).write.mode("append").parquet(folder)
    assert catalog.save_managed_table(rows, "recovery.t").count() == 5
    assert catalog.save_managed_table(spark.range(3).selectExpr("id as other"), "recovery.t").columns == ["other"]


def test_partitioned_export_of_an_empty_fact(spark, tmp_path):
    empty = spark.createDataFrame([], warehouse.FACT_SCHEMA_DDL)
    back = warehouse.export_partitioned(empty, str(tmp_path / "empty"))
    assert back.columns == empty.columns and back.count() == 0


def test_registering_twice_shows_each_folder(spark, sf_dir, data_root):
    first = warehouse.external_table_register_job(spark, sf_dir).count()
    second = warehouse.external_table_register_job(spark, f"{data_root}/sf0.001").count()
    assert first > second > 0


def test_python_map_keeps_large_numbers_and_nulls(spark):
    rows = spark.createDataFrame([(9007199254740993,), (None,)], "x long")
    same = python_map(lambda v: v, LongType())
    assert [r[0] for r in rows.select(same(F.col("x"))).collect()] == [9007199254740993, None]


def test_managed_table_jobs_report_the_table(spark, sf_dir):
    fact = trip_fact.read_trip_fact(spark, sf_dir)
    preview = warehouse.managed_table_preview_job(spark, sf_dir)
    assert preview.dtypes == fact.dtypes and preview.count() == 10
    assert preview.exceptAll(fact).isEmpty()
    described = [(r.col_name, r.data_type) for r in
                 warehouse.table_description_job(spark, sf_dir).collect()]
    assert described[:len(fact.dtypes)] == fact.dtypes and ("Type", "MANAGED") in described
    dropped = warehouse.managed_table_drop_job(spark, sf_dir).collect()
    assert [tuple(r)[1:] for r in dropped] == [(fact.count(), False, 0)]


def test_warehouse_refresh_fills_every_target(spark, sf_dir, tmp_path):
    fact = trip_fact.read_trip_fact(spark, sf_dir)
    csv, parquet, external = (str(tmp_path / name) for name in ("csv", "parquet", "external"))
    warehouse.refresh_warehouse(spark, f"{sf_dir}/taxi_trips.parquet", warehouse.DEFAULT_DATABASE,
                                csv, parquet, external)
    copies = [read_csv_back(spark, csv, warehouse.FACT_SCHEMA_DDL), spark.read.parquet(parquet),
              spark.read.parquet(external),
              spark.table(f"{warehouse.DEFAULT_DATABASE}.{warehouse.MANAGED_TABLE}")]
    for copy in copies:
        assert copy.count() == fact.count() and copy.exceptAll(fact).isEmpty()

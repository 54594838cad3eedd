"""Publishing the trip fact: CSV and Parquet folders, managed and external tables.

The fact is computed once per refresh: it is written to Parquet first and every other
copy is made from those files, so the cleaning shuffle runs one time instead of once
per output.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.relational import count_copies, group_digests, row_group
from lakeforge.plans.trip_fact import FACT_COLUMNS, build_trip_fact, read_trip_fact
from lakeforge.session import scratch_path
from lakeforge.sinks import catalog
from lakeforge.sinks.files import (qualify, read_csv_back, refuse_overlap, write_csv,
                                   write_parquet)
from lakeforge.sources.tables import table_path
from lakeforge.sources.trips import read_raw_trips

DEFAULT_DATABASE = "trip_marts"
MANAGED_TABLE = "clean_trips"
EXTERNAL_TABLE = "clean_trips_external"
REGISTERED_TABLE = "clean_trips_at"
PARTITION_COLUMNS = ["TripYear", "TripMonth", "TripDay"]
#: Groups of rows that a check of the published copies compares by digest.
CHECKED_GROUPS = 1000

FACT_SCHEMA_DDL = ", ".join(f"{name} {dtype}" for name, dtype in zip(FACT_COLUMNS, [
    "int", "int", "double", "timestamp_ntz", "timestamp_ntz", "int", "int", "double", "int",
    "double", "string", "int", "int", "int"]))


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create ``database`` when missing, with its managed tables under the shared scratch
    area; an existing database is left as it is."""
    catalog.create_database(spark, database, f"{scratch_path(spark, 'warehouse')}/{database}.db")


def export_csv(fact: DataFrame, target: str) -> DataFrame:
    """Write the fact as CSV with headers (replacing ``target``); returns it read back."""
    write_csv(fact, target)
    return read_csv_back(fact.sparkSession, target, FACT_SCHEMA_DDL)


def export_parquet(fact: DataFrame, target: str) -> DataFrame:
    """Write the fact as Parquet (replacing ``target``); returns it read back."""
    write_parquet(fact, target)
    return fact.sparkSession.read.parquet(target)


def export_partitioned(fact: DataFrame, target: str) -> DataFrame:
    """Write the fact as Parquet in year/month/day folders; returns it read back."""
    write_parquet(fact, target, partition_by=PARTITION_COLUMNS)
    return fact.sparkSession.read.schema(FACT_SCHEMA_DDL).parquet(target)


def refresh_warehouse(spark: SparkSession, input_path: str, database: str, csv_dir: str,
                      parquet_dir: str, external_path: str, fmt: str = "parquet") -> DataFrame:
    """End-to-end refresh: build the fact and publish every copy; returns the external table.

    Targets are replaced, never appended, so a rerun after a stop at any point leaves
    one complete copy in each. Targets that overlap the input or each other are refused
    before anything is written.
    """
    refuse_overlap(spark, [input_path], [parquet_dir, csv_dir, external_path])
    ensure_database(spark, database)
    fact = build_trip_fact(read_raw_trips(spark, input_path, fmt))
    published = export_parquet(fact, parquet_dir)
    write_csv(published, csv_dir)
    catalog.save_managed_table(published, f"{database}.{MANAGED_TABLE}")
    return catalog.save_external_table(published, f"{database}.{EXTERNAL_TABLE}", external_path)


def read_published_copies(spark: SparkSession, database: str, csv_dir: str, parquet_dir: str,
                          external_path: str) -> dict[str, DataFrame]:
    """Every copy that ``refresh_warehouse`` publishes, each read back on its own.

    The external table is read by name; it must also lie at its path, or the refresh and the
    catalog disagree about where its rows are.
    """
    external = f"{database}.{EXTERNAL_TABLE}"
    if qualify(spark, catalog.table_location(spark, external)) != qualify(spark, external_path):
        raise ValueError(f"{external} does not lie at {external_path}")
    return {"csv_folder": read_csv_back(spark, csv_dir, FACT_SCHEMA_DDL),
            "parquet_folder": spark.read.parquet(parquet_dir),
            "managed_table": spark.table(f"{database}.{MANAGED_TABLE}"),
            "external_table": spark.table(external)}


def check_copies(fact: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """Compare copies of the fact with it, row by row: rows, missing rows, extra rows.

    Equal rows each count. Every row of every copy is read and hashed, and the rows are compared
    by digests of ``CHECKED_GROUPS`` groups first (``group_digests``). Where a copy's digests
    differ, the rows of those groups are counted one by one, against those of a sound copy if
    there is one. Sound copies so move no rows between tasks, and nothing is written.
    """
    sides = {"fact": fact, **{name: copy.select(*fact.columns) for name, copy in copies.items()}}
    # At most CHECKED_GROUPS rows per side.
    found = {(r["side"], r["row_group"]): tuple(r)[2:]
             for r in group_digests(CHECKED_GROUPS, **sides).collect()}
    differing = {name: {g for g in range(CHECKED_GROUPS) if found.get((name, g)) != found.get(("fact", g))}
                 for name in copies}
    unsound = [name for name in copies if differing[name]]
    missing, extra = dict.fromkeys(copies, 0), dict.fromkeys(copies, 0)
    if unsound:
        # A sound copy has the rows of the fact, which would have to be built again.
        like_fact = next(name for name in reversed(sides) if name not in unsound)
        again = {"fact": sides[like_fact], **{name: sides[name] for name in unsound}}
        groups = set().union(*differing.values())
        held = count_copies(**{side: df.where(row_group(df, CHECKED_GROUPS).isin(groups))
                               for side, df in again.items()})
        more = {name: F.col(f"{name}_copies") - F.col("fact_copies") for name in unsound}
        sums = held.agg(*[F.sum(F.greatest(-more[name], F.lit(0))).alias(f"{name}_missing") for name in unsound],
                        *[F.sum(F.greatest(more[name], F.lit(0))).alias(f"{name}_extra") for name in unsound]).first()
        missing |= {name: sums[f"{name}_missing"] for name in unsound}
        extra |= {name: sums[f"{name}_extra"] for name in unsound}
    rows = {name: sum(digest[0] for (side, _), digest in found.items() if side == name) for name in copies}
    return fact.sparkSession.createDataFrame(
        [(name, rows[name], missing[name], extra[name]) for name in copies],
        "copy string, rows long, missing_rows long, extra_rows long")


# Jobs over the landed tables of ``tables_dir``; targets default to fresh folders in
# the shared scratch area.

def fact_csv_export_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return export_csv(read_trip_fact(spark, tables_dir), target or scratch_path(spark, "exports/fact_csv"))


def fact_parquet_export_job(spark: SparkSession, tables_dir: str,
                            target: str | None = None) -> DataFrame:
    return export_parquet(read_trip_fact(spark, tables_dir),
                          target or scratch_path(spark, "exports/fact_parquet"))


def fact_partitioned_export_job(spark: SparkSession, tables_dir: str,
                                target: str | None = None) -> DataFrame:
    return export_partitioned(read_trip_fact(spark, tables_dir),
                              target or scratch_path(spark, "exports/fact_partitioned"))


def managed_fact_table_save_job(spark: SparkSession, tables_dir: str,
                                database: str = DEFAULT_DATABASE) -> DataFrame:
    ensure_database(spark, database)
    return catalog.save_managed_table(read_trip_fact(spark, tables_dir), f"{database}.{MANAGED_TABLE}")


def managed_table_preview_job(spark: SparkSession, tables_dir: str,
                              database: str = DEFAULT_DATABASE) -> DataFrame:
    managed_fact_table_save_job(spark, tables_dir, database)
    return spark.sql("SELECT * FROM IDENTIFIER(:t) LIMIT 10",
                     args={"t": f"{database}.{MANAGED_TABLE}"})


def table_description_job(spark: SparkSession, tables_dir: str,
                          database: str = DEFAULT_DATABASE) -> DataFrame:
    managed_fact_table_save_job(spark, tables_dir, database)
    return catalog.describe_table(spark, f"{database}.{MANAGED_TABLE}").select(
        "col_name", "data_type", "comment")


def managed_table_drop_job(spark: SparkSession, tables_dir: str,
                           database: str = DEFAULT_DATABASE) -> DataFrame:
    """Save, count, then drop the managed table; report what is left."""
    name = f"{database}.{MANAGED_TABLE}"
    saved = managed_fact_table_save_job(spark, tables_dir, database)
    location = catalog.table_location(spark, name)
    rows_before = saved.count()
    catalog.drop_table(spark, name)
    return spark.createDataFrame(
        [(name.lower(), rows_before, spark.catalog.tableExists(name),
          catalog.count_data_files(spark, location))],
        "table_name string, rows_before bigint, exists_after boolean, files_after bigint")


def external_fact_table_save_job(spark: SparkSession, tables_dir: str,
                                 database: str = DEFAULT_DATABASE,
                                 path: str | None = None) -> DataFrame:
    ensure_database(spark, database)
    return catalog.save_external_table(read_trip_fact(spark, tables_dir),
                                       f"{database}.{EXTERNAL_TABLE}",
                                       path or scratch_path(spark, "tables/fact_external"))


def external_table_drop_keeps_files_job(spark: SparkSession, tables_dir: str,
                                        database: str = DEFAULT_DATABASE) -> DataFrame:
    path = scratch_path(spark, "tables/fact_external")
    external_fact_table_save_job(spark, tables_dir, database, path)
    catalog.drop_table(spark, f"{database}.{EXTERNAL_TABLE}")
    return spark.read.parquet(path)


def external_table_register_job(spark: SparkSession, tables_dir: str,
                                database: str = DEFAULT_DATABASE, table: str | None = None,
                                path: str | None = None) -> DataFrame:
    """Register the fact files at ``path`` as ``table``, by default fresh ones under a new name."""
    ensure_database(spark, database)
    if path is None:
        path = scratch_path(spark, "exports/fact_parquet")
        export_parquet(read_trip_fact(spark, tables_dir), path)
    return catalog.register_external_table(
        spark, f"{database}.{table or f'{REGISTERED_TABLE}_{uuid4().hex}'}", path)


def trip_warehouse_refresh_job(spark: SparkSession, tables_dir: str,
                               database: str = DEFAULT_DATABASE) -> DataFrame:
    root = scratch_path(spark, "refresh")
    return refresh_warehouse(spark, table_path(tables_dir, "taxi_trips"), database,
                             f"{root}/fact_csv", f"{root}/fact_parquet", f"{root}/fact_external")

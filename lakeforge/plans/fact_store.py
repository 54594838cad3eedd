"""Keeping the stored trip fact up to date, day by day.

The store is a Parquet folder with one sub-folder per pickup date, as written by
``warehouse.export_partitioned``. Every change here replaces whole days and leaves the files
of all other days as they are. A day's new rows are computed first and swapped in when all of
them are written; a run that stopped in between is repaired by running it again.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.time import ntz_literal
from lakeforge.operators import quality as q
from lakeforge.operators.relational import count_copies
from lakeforge.plans.trip_fact import (PERIOD_END, PERIOD_START, TRIP_FACT_SQL, build_trip_fact,
                                       derive_fact, read_trip_fact, trip_rules)
from lakeforge.plans.warehouse import FACT_SCHEMA_DDL, PARTITION_COLUMNS
from lakeforge.sinks.files import path_exists, refuse_overlap, write_once
from lakeforge.sources.listing import read_file_inventory
from lakeforge.sources.tables import table_path
from lakeforge.sources.trips import TRIP_COLUMNS, read_raw_trips

#: The day that the late delivery is complete for.
LATE_DAY = "2019-11-18"
TARGET_FILE_BYTES = 128 * 1024 * 1024
#: Where a compaction keeps the rows it is replacing; readers of the store skip the folder.
COMPACTION = "_compaction"
DAY_SCHEMA = ", ".join(f"{c} int" for c in PARTITION_COLUMNS)
#: A day to compact and the number of files it gets.
PLAN_SCHEMA = f"{DAY_SCHEMA}, files int"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The whole stored fact."""
    return spark.read.schema(FACT_SCHEMA_DDL).parquet(store)


def _day_path(store: str, day: Sequence[int]) -> str:
    return "/".join([store.rstrip("/"), *(f"{c}={v}" for c, v in zip(PARTITION_COLUMNS, day))])


def _read_days(spark: SparkSession, store: str, days: Sequence[Sequence[int]]) -> DataFrame:
    """The stored rows of ``days``, reading only their folders; days never stored have none."""
    paths = [p for p in (_day_path(store, day) for day in days) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], FACT_SCHEMA_DDL)
    return spark.read.schema(FACT_SCHEMA_DDL).option("basePath", store).parquet(*paths)


def _write_days(rows: DataFrame, store: str) -> None:
    """Replace the days that ``rows`` holds, and no others."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(store))


def replace_days(rows: DataFrame, store: str) -> None:
    """Replace the stored days that ``rows`` holds; a hot day is written by several tasks."""
    _write_days(rows.hint("rebalance", *PARTITION_COLUMNS), store)


def on_day(day: str) -> Column:
    """Fact rows picked up on a date, as a range that reaches the scan."""
    start = ntz_literal(f"{day} 00:00:00")
    return (F.col("PickupTime") >= start) & (F.col("PickupTime") < start + F.expr("INTERVAL 1 DAY"))


def merge_late_day(spark: SparkSession, delivery_path: str, store: str, day: str = LATE_DAY,
                   fmt: str = "parquet") -> DataFrame:
    """Replace one stored day by its late, complete delivery; returns the whole stored fact.

    The delivery is cleaned by itself, under the same rules as the month. Its rows of other
    dates are not loaded, since it is complete only for its day. A day not stored before is
    added; if the delivery has no row for the day, the stored day stays.
    """
    refuse_overlap(spark, [delivery_path], [store])
    resume_compaction(spark, store)
    delivered = build_trip_fact(read_raw_trips(spark, delivery_path, fmt)).where(on_day(day))
    replace_days(delivered, store)
    return read_store(spark, store)


def day_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Fact rows that two versions of a day hold in different numbers.

    A corrected trip gives two rows, its old version and its new one. Nothing changes when
    nothing is delivered, so an empty delivery gives no rows.
    """
    anything = F.lit(not delivered.isEmpty())
    return count_copies(stored=stored, delivered=delivered).where(
        anything & (F.col("stored_copies") != F.col("delivered_copies")))


def records_of(records: DataFrame, files: Sequence[str]) -> DataFrame:
    """The records of some raw files; the scan skips parts of the table that hold none of them."""
    return records.where(F.col("source_file").isin(*files))


def withdraw_files(spark: SparkSession, trips_path: str, store: str, files: Sequence[str],
                   start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Take raw files back out of the stored fact; returns the whole stored fact.

    ``trips_path`` holds the raw records the store was built from, with their
    ``source_file``. A trip that another file delivered too stays, once. Only days that lose
    rows are written again; a day that loses all of them keeps an empty file. A day that a late
    delivery has replaced since has to be merged again if it loses rows here.
    """
    refuse_overlap(spark, [trips_path], [store])
    resume_compaction(spark, store)
    rules = [rule for rule in trip_rules(start, end) if rule.kind != "dedup"]
    records = q.apply_rules(read_raw_trips(spark, trips_path, keep=("source_file",)), rules)
    withdrawn = F.coalesce(F.col("source_file").isin(*files), F.lit(False))
    date = F.to_date("lpep_pickup_datetime")
    dates = [r[0] for r in records_of(records, files).select(date).distinct().collect()]

    # One row per set of equal records of those dates, and whether a file that stays has it.
    groups = write_once(records.where(date.isin(*dates)).groupBy(*TRIP_COLUMNS)
                        .agg(F.max(~withdrawn).alias("stays")), "withdrawal")
    # Rows that each date losing any should hold: each set of equal records is one row of the fact.
    due = {r["day"]: r["due"] for r in groups.groupBy(date.alias("day")).agg(
        F.count_if("stays").alias("due"), F.bool_and("stays").alias("whole")).where("not whole").collect()}
    wanted = derive_fact(groups.where("stays")).select(*read_store(spark, store).columns)

    def stored(days: Iterable[datetime.date]) -> DataFrame:
        return _read_days(spark, store, [day.timetuple()[:3] for day in days])

    # A date with another number of rows has changed; only the others are compared row by row.
    day = F.make_date(*PARTITION_COLUMNS)
    held = {r["day"]: r["count"] for r in stored(due).groupBy(day.alias("day")).count().collect()}
    alike = [d for d in due if held.get(d, 0) == due[d]]
    differing = (count_copies(stored=stored(alike), wanted=wanted.where(day.isin(*alike)))
                 .where("stored_copies <> wanted_copies").select(day).distinct().collect())
    changed = [*(due.keys() - alike), *(r[0] for r in differing)]
    if changed:
        replace_days(wanted.where(day.isin(*changed)), store)
    for emptied in (d for d in changed if not due[d]):
        (wanted.limit(0).drop(*PARTITION_COLUMNS).coalesce(1).write.mode("overwrite")
         .parquet(_day_path(store, emptied.timetuple()[:3])))
    return read_store(spark, store)


def _day_files(spark: SparkSession, store: str) -> DataFrame:
    """Data files and their bytes per stored day; files outside day folders don't count."""
    day = "/".join(rf"{c}=\d+" for c in PARTITION_COLUMNS)
    files = read_file_inventory(spark, store, "*.parquet").where(F.col("path").rlike(f"^{day}/[^/]+$"))
    return (files.select(*[F.regexp_extract("path", rf"(?:^|/){c}=(\d+)/", 1).cast("int").alias(c)
                           for c in PARTITION_COLUMNS], "size_bytes")
            .groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")))


def compact_days(spark: SparkSession, store: str,
                 target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge each day's small files into as few as its bytes need at ``target_bytes`` a file.

    Returns one row per stored day: data files before and after, and rows. Days that have few
    enough files already are not touched.

    The rows come from the very files that are replaced, so they are copied inside the store
    first. A run that stops while days are being replaced leaves that copy, and the next run,
    or any other change to the store, puts those days back before it does anything else.
    """
    resume_compaction(spark, store)
    before = _day_files(spark, store).collect()  # one row per date
    wanted = [(*r[:3], -(-r["bytes"] // target_bytes)) for r in before]
    crowded = [w for w, r in zip(wanted, before) if r["files"] > w[3]]
    if crowded:
        _write_copy(_read_days(spark, store, [c[:3] for c in crowded]), store)
        _write_plan(spark, store, crowded)
        resume_compaction(spark, store)
    rows = read_store(spark, store).groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows"))
    counts = spark.createDataFrame([tuple(r)[:4] for r in before], f"{DAY_SCHEMA}, files_before long")
    after = _day_files(spark, store).withColumnRenamed("files", "files_after").drop("bytes")
    return (counts.join(after, PARTITION_COLUMNS).join(rows, PARTITION_COLUMNS, "left")
            .select(*PARTITION_COLUMNS, "files_before", "files_after",
                    F.coalesce("rows", F.lit(0)).alias("rows")))


def _write_copy(rows: DataFrame, store: str) -> None:
    rows.write.mode("overwrite").parquet(f"{store}/{COMPACTION}/rows")


def _write_plan(spark: SparkSession, store: str, days: Sequence[tuple]) -> None:
    (spark.createDataFrame(days, PLAN_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{store}/{COMPACTION}/plan"))


def resume_compaction(spark: SparkSession, store: str) -> None:
    """Write the days that a compaction has copied but not finished replacing.

    The plan is written after the copy is complete and emptied when the days are in place, so
    days with a plan always have a whole copy.
    """
    plan_path = f"{store}/{COMPACTION}/plan"
    if not path_exists(spark, plan_path):
        return
    plan = spark.read.schema(PLAN_SCHEMA).parquet(plan_path).orderBy(*PARTITION_COLUMNS).collect()
    if not plan:
        return
    first, slots = 0, []
    for day in plan:
        slots.append((*day, first))
        first += day["files"]
    numbered = spark.createDataFrame(slots, f"{PLAN_SCHEMA}, first int")
    copy = spark.read.schema(FACT_SCHEMA_DDL).parquet(f"{store}/{COMPACTION}/rows")
    # Rows are dealt out in turn, one task for each file to be.
    file = F.col("first") + F.pmod(F.monotonically_increasing_id(), F.col("files")).cast("int")
    dealt = copy.join(F.broadcast(numbered), PARTITION_COLUMNS).withColumn("file", file)
    _write_days(dealt.repartitionById(first, "file").select(*copy.columns), store)
    _write_plan(spark, store, [])
    _write_copy(spark.createDataFrame([], FACT_SCHEMA_DDL).coalesce(1), store)


# Jobs over the landed tables of ``tables_dir``.

def late_day_changes_job(spark: SparkSession, tables_dir: str, day: str = LATE_DAY) -> DataFrame:
    """What replacing ``day`` by its late delivery would remove and add."""
    delivered = build_trip_fact(read_raw_trips(spark, table_path(tables_dir, "late_trips")))
    return day_changes(read_trip_fact(spark, tables_dir).where(on_day(day)),
                       delivered.where(on_day(day)))


# Reference SQL (DuckDB dialect, landed tables as views); tests compare the plans above
# with these.
LATE_FACT_SQL = TRIP_FACT_SQL.replace("FROM taxi_trips", "FROM late_trips")
LATE_DAY_CHANGES_SQL = f"""
WITH s AS (SELECT * FROM ({TRIP_FACT_SQL}) WHERE CAST(PickupTime AS DATE) = '{LATE_DAY}'),
     d AS (SELECT * FROM ({LATE_FACT_SQL}) WHERE CAST(PickupTime AS DATE) = '{LATE_DAY}')
SELECT * EXCLUDE (side), count(*) FILTER (side = 's') AS stored_copies,
       count(*) FILTER (side = 'd') AS delivered_copies
FROM (SELECT *, 's' AS side FROM s UNION ALL SELECT *, 'd' FROM d)
GROUP BY ALL HAVING stored_copies <> delivered_copies AND (SELECT count(*) FROM d) > 0
"""

"""Views of a storage listing: folder summaries, small-file hot spots, reconciliation
of stored files with loaded records.

A listing is a table of (path, size_bytes, modified_at, is_dir) with paths relative to
the account root; ``lakeforge.sources.listing`` builds one from a live file system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources.tables import read_table

# Files below this size count as small: they cost a task and a footer read each.
SMALL_FILE_BYTES = 1_048_576

# Raw trip files of the landed month.
NOVEMBER_TRIP_PREFIX = "raw/trips/2019/11/"


def file_name(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """The path up to and including its last ``/`` (empty at the root)."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def is_data_file(path: Column, size: Column, is_dir: Column) -> Column:
    """A real data file: not a directory, not empty, not hidden or a marker (name starting
    with ``.`` or ``_``), and not under a ``_temporary`` folder of a stopped job."""
    name = file_name(path)
    return (~is_dir & (size > 0)
            & ~name.startswith(".") & ~name.startswith("_")
            & ~F.concat(F.lit("/"), path).contains("/_temporary/"))


def data_files(listing: DataFrame) -> DataFrame:
    return (listing.where(is_data_file(F.col("path"), F.col("size_bytes"), F.col("is_dir")))
            .withColumn("folder", folder_of(F.col("path"))))


def folder_summary(listing: DataFrame) -> DataFrame:
    """Data files, bytes and latest change per folder holding data files directly."""
    return data_files(listing).groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"))


def small_files_report(listing: DataFrame, threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    """Folders holding data files below ``threshold`` bytes, with their share of files."""
    small = F.col("size_bytes") < threshold
    return (data_files(listing).groupBy("folder").agg(
        F.sum(small.cast("int")).cast("bigint").alias("small_files"),
        F.sum(F.when(small, F.col("size_bytes")).otherwise(0)).cast("bigint").alias("small_bytes"),
        F.count(F.lit(1)).alias("files"))
        .where(F.col("small_files") > 0))


def unloaded_files(listing: DataFrame, trips: DataFrame,
                   prefix: str = NOVEMBER_TRIP_PREFIX, suffix: str = ".csv") -> DataFrame:
    """Listed raw files under ``prefix`` that no loaded record names as its source."""
    candidates = listing.where(~F.col("is_dir") & F.col("path").startswith(prefix)
                               & F.col("path").endswith(suffix))
    sources = trips.select(F.col("source_file").alias("path")).where(
        F.col("path").startswith(prefix)).distinct()
    return (candidates.join(sources, "path", "left_anti")
            .select("path", "size_bytes", "modified_at"))


def orphan_sources(listing: DataFrame, trips: DataFrame) -> DataFrame:
    """Source files named by loaded records that the listing no longer holds."""
    per_file = trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("trips"))
    listed = listing.select(F.col("path").alias("source_file"))
    return per_file.join(listed, "source_file", "left_anti")


# Jobs over the landed tables of ``tables_dir``.

def lake_folder_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return folder_summary(read_table(spark, tables_dir, "lake_listing"))


def lake_small_files_report_job(spark: SparkSession, tables_dir: str,
                                threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    return small_files_report(read_table(spark, tables_dir, "lake_listing"), threshold)


def unloaded_trip_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unloaded_files(read_table(spark, tables_dir, "lake_listing"),
                          read_table(spark, tables_dir, "taxi_trips"))


def orphan_trip_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_sources(read_table(spark, tables_dir, "lake_listing"),
                          read_table(spark, tables_dir, "taxi_trips"))


# Reference SQL (DuckDB dialect, landed tables as views); tests compare the plans above
# with these.
_DATA_FILES_SQL = """
SELECT *, regexp_extract(path, '^(.*/)', 1) AS folder FROM lake_listing
WHERE NOT is_dir AND size_bytes > 0
  AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
  AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_')
  AND strpos('/' || path, '/_temporary/') = 0
"""

LAKE_FOLDER_SUMMARY_SQL = f"""
SELECT folder, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       max(modified_at) AS last_modified
FROM ({_DATA_FILES_SQL}) d GROUP BY folder
"""

LAKE_SMALL_FILES_REPORT_SQL = f"""
SELECT folder, CAST(sum(CASE WHEN size_bytes < {SMALL_FILE_BYTES} THEN 1 ELSE 0 END) AS BIGINT)
         AS small_files,
       CAST(sum(CASE WHEN size_bytes < {SMALL_FILE_BYTES} THEN size_bytes ELSE 0 END) AS BIGINT)
         AS small_bytes,
       count(*) AS files
FROM ({_DATA_FILES_SQL}) d GROUP BY folder
HAVING sum(CASE WHEN size_bytes < {SMALL_FILE_BYTES} THEN 1 ELSE 0 END) > 0
"""

UNLOADED_TRIP_FILES_SQL = f"""
SELECT path, size_bytes, modified_at FROM lake_listing
WHERE NOT is_dir AND starts_with(path, '{NOVEMBER_TRIP_PREFIX}') AND ends_with(path, '.csv')
  AND path NOT IN (SELECT source_file FROM taxi_trips WHERE source_file IS NOT NULL)
"""

ORPHAN_TRIP_SOURCES_SQL = """
SELECT source_file, count(*) AS trips FROM taxi_trips
WHERE source_file NOT IN (SELECT path FROM lake_listing)
GROUP BY source_file
"""

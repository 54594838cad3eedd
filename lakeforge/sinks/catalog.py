"""Warehouse tables: databases, managed and external tables, descriptions, drops.

Tables are Parquet and named explicitly so nothing depends on a session default. A
managed table's files belong to the catalog and go when the table is dropped; an
external table is registered at a caller's path and dropping it leaves the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.sinks.files import refuse_own_input


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database when missing; an existing one is left as it is."""
    if spark.catalog.databaseExists(name):
        return
    if location:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc",
                  args={"db": name, "loc": location})
    else:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": name})


def save_managed_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the managed Parquet table ``name``; returns it read by name.

    The table exists before its rows are written, so a rerun after a stop finds it and
    replaces whatever the stopped run has left.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name) or spark.table(name).dtypes != df.dtypes:
        df.limit(0).write.mode("overwrite").format("parquet").saveAsTable(name)
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def save_external_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write Parquet at ``path`` (replacing it) and register ``name`` there."""
    refuse_own_input(df, path)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def register_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Attach ``name`` to existing Parquet files at ``path`` without copying them.

    When the name already exists it keeps its definition; nothing is written or moved.
    """
    spark.sql("CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) USING parquet LOCATION :path",
              args={"name": name, "path": path})
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns with types, then detail rows (Type, Provider, Location, ...)."""
    return spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name})


def table_location(spark: SparkSession, name: str) -> str:
    """The folder holding the table's files (a small catalog lookup on the driver)."""
    rows = describe_table(spark, name).where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop ``name``; a missing table is an error, not a silent success."""
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def count_data_files(spark: SparkSession, location: str) -> int:
    """Data files left under ``location`` (0 when the folder is gone)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    files = fs.listFiles(path, True)
    count = 0
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith((".", "_")):
            count += 1
    return count

"""A storage listing as a table, built by Spark instead of a driver-side ``ls``.

The binary-file source lists files in parallel; without selecting ``content`` no file
is read. Its rows match the listing table used by ``lakeforge.plans.lake``: path
relative to ``root``, size, modification time, ``is_dir`` false. The source skips
empty files, hidden files and markers, and lists no directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sinks.files import qualify


def read_file_inventory(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files below ``root`` as (path, size_bytes, modified_at, is_dir)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    prefix = qualify(spark, root) + "/"
    relative = F.when(F.col("path").startswith(prefix),
                      F.substring(F.col("path"), len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    return (files.select("path", "length", "modificationTime")
            .select(relative.alias("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                    F.lit(False).alias("is_dir")))

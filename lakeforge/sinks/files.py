"""File writers that replace their target folder.

Overwrite deletes the target before the job writes, so a target that the plan itself
reads from would be destroyed mid-read. Every writer here refuses such a target
before anything is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeforge.session import scratch_path

# Zone-less timestamps keep all six fraction digits through CSV.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _scheme_and_path(uri: str) -> tuple[str, str]:
    parsed = urlparse(uri)
    return parsed.scheme or "file", unquote(parsed.path).rstrip("/")


def refuse_own_input(df: DataFrame, target: str) -> None:
    """Raise when ``target`` holds (or is) a file that ``df`` reads.

    Works on the file list of the plan's scans (metadata only, nothing is read).
    """
    scheme, root = _scheme_and_path(qualify(df.sparkSession, target))
    for source in df.inputFiles():
        src_scheme, src_path = _scheme_and_path(source)
        if src_scheme == scheme and (src_path == root or src_path.startswith(root + "/")):
            raise ValueError(f"refusing to overwrite {target}: the job reads {source} from it")


def refuse_overlap(spark: SparkSession, inputs: Sequence[str], targets: Sequence[str]) -> None:
    """Raise when a target folder is, holds or lies in an input or another target.

    Jobs with several outputs call this before their first write. Only the given paths
    are compared; of a pattern, the folder above its first wildcard.
    """
    def place(path: str) -> tuple[str, str]:
        fixed = re.split(r"[*?\[{]", path)[0]
        return _scheme_and_path(qualify(spark, fixed if fixed == path else fixed.rpartition("/")[0]))

    targets_at = [(t, place(t)) for t in targets]
    for n, (target, (scheme, path)) in enumerate(targets_at):
        for other, (other_scheme, other_path) in [(i, place(i)) for i in inputs] + targets_at[:n]:
            if scheme == other_scheme and (f"{path}/".startswith(f"{other_path}/")
                                           or f"{other_path}/".startswith(f"{path}/")):
                raise ValueError(f"refusing to overwrite {target}: it overlaps {other}")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the folder ``path`` with Parquet files of ``df``.

    With ``partition_by`` the rows go to one sub-folder per value, so readers of one
    value touch only that folder. The rows are first rebalanced on the partition
    columns: adaptive execution splits a hot value over several tasks and merges
    small ones, which bounds both file size and file count. Rewriting replaces the
    whole folder, also sub-folders of values no longer present.
    """
    refuse_own_input(df, path)
    if partition_by:
        out = df.hint("rebalance", *partition_by)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_by).parquet(path))
    else:
        df.write.mode("overwrite").parquet(path)


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder and read it back, so that several uses
    of it do not compute it again."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with CSV part files, each with a header line.

    Timestamps keep microseconds and strings keep their outer blanks, so reading the
    folder back with ``read_csv_back`` and the same schema gives the same rows.
    """
    refuse_own_input(df, path)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv`` with its schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)

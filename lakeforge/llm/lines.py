"""Dropping lines that many documents repeat: menus, notices, signatures.

Lines are compared by key: blanks stripped at both ends, A-Z in lower case. Keys travel as
128-bit hashes, so no line's text is shuffled. For each hash, the documents that hold it are
counted, each once. A line held by enough documents stays only in the one with the smallest id.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import join_by_common_key, materialize
from lakeforge.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What a line is compared by."""
    bare = F.btrim(line, F.lit(BLANKS))
    # ``lower`` changes only A-Z where every character is a single byte, and is much faster.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase))


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """``(key, keeper, n_docs)`` of keys in at least ``min_docs`` documents of ``(key, doc)``."""
    return (lines.select("key", "doc").distinct().groupBy("key")
            .agg(F.min("doc").alias("keeper"), F.count("*").alias("n_docs"))
            .where(F.col("n_docs") >= min_docs))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``text`` without repeated lines, ``n_lines`` before, ``n_dropped``.

    A line goes if its key has at least ``min_chars`` characters and is in at least ``min_docs``
    documents, except in the smallest id that holds it; there, repeats within the text stay.
    Null and empty texts count as one empty line. Rows with the same id, null included, are one
    document, whose rows all come back; null is never the smallest id. Other columns are left
    behind. An empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    key = line_key(F.col("line"))
    lines = materialize(
        texts.select("doc", "version", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .select("doc", "version", "at", key.alias("key")).where(F.length("key") >= min_chars)
        .withColumn("key", F.struct(F.xxhash64("key").alias("a"),
                                    F.xxhash64(F.lit(1), "key").alias("b"))), "line-keys")
    repeated = materialize(repeated_lines(lines, min_docs), "repeated-lines")

    found = join_by_common_key(lines, repeated, "key", "n_docs")
    dropped = (found.where(~F.col("doc").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc").alias("of"), F.col("version").alias("of_version"))
               .agg(F.collect_set("at").alias("dropped")))

    joined = texts.join(dropped, texts["doc"].eqNullSafe(dropped["of"])
                        & (texts["version"] == dropped["of_version"]), "left")
    split = joined.select("doc", "text", "dropped", F.split("text", "\n", -1).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")
    return split.select(
        F.col("doc").alias(id_col),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document, with a digest of the text that stays."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

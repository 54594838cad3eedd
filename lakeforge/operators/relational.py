"""Joins, aggregates, ordering and set operators with scale guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.sinks.files import write_once


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column to ``prefix + name``, so one table can join twice in two roles."""
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in df.columns])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own top
    ``k`` and only those reach the final merge, so no global sort is needed.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# Most copies of one row that a single task writes when rows are repeated.
REPEAT_CHUNK = 100_000


def repeat_rows(df: DataFrame, times: Column, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (no row when ``times`` is below 1).

    A row wanting many copies is first cut into chunks of at most ``chunk`` copies;
    the chunk rows, few and small, are dealt round-robin over the session's shuffle
    partitions and only then expanded. A row repeated billions of times is therefore
    written by many tasks, each producing few chunks of it. The partition count is
    given explicitly because adaptive execution would otherwise merge the tiny chunk
    rows, sized before expansion, back into one task; rows are sorted before the
    round-robin, so a retried task deals them the same way.
    """
    n = times.cast("bigint")
    # A row wanting no copy gets an empty list of chunks instead of a filter: a filter
    # on an aggregated column makes the optimizer re-derive every constraint of the
    # aggregate's input, which for wide rows takes longer than the query itself.
    chunks = F.when(n >= 1, F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk)))
    cut = df.select("*", n.alias("_times"),
                    F.explode(F.coalesce(chunks, F.array().cast("array<bigint>"))).alias("_chunk"))
    sized = cut.withColumn("_copies", F.least(F.lit(chunk).cast("bigint"),
                                              F.col("_times") - F.col("_chunk") * chunk))
    spread = sized.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    expanded = spread.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
                             .alias("_copy"))
    return expanded.drop("_times", "_chunk", "_copies", "_copy")


def count_copies(**sides: DataFrame) -> DataFrame:
    """Every distinct row of the given frames, with how often each frame holds it.

    The frames share one schema; the counts are named ``<side>_copies``. Null equals null
    and NaN equals NaN. Equal rows are counted before the one shuffle, so a row that is
    repeated very often is no burden to a task.
    """
    columns = next(iter(sides.values())).columns
    tagged = union_all(*[df.withColumn("_side", F.lit(side)) for side, df in sides.items()])
    return tagged.groupBy(*columns).agg(*[
        F.count(F.when(F.col("_side") == side, 1)).alias(f"{side}_copies") for side in sides])


def row_group(df: DataFrame, groups: int) -> Column:
    """The group, out of ``groups``, that each row of ``df`` falls in; equal rows share one."""
    return F.pmod(F.xxhash64(*_hashed(df)), F.lit(groups))


def _hashed(df: DataFrame) -> list[Column]:
    # A hash passes over nulls, so it also gets which values are null.
    return [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]


def group_digests(groups: int, **sides: DataFrame) -> DataFrame:
    """Per frame and ``row_group``: the number of rows and a digest of them, whatever their order.

    The digest adds up two 64-bit hashes of every row, so groups that hold other rows, or the
    same rows in other numbers, agree with a chance of about 1 in 2^128. Only digests are
    shuffled. Sums are over half a hash each, which keeps them within a long.
    """
    def hashed(side: str, df: DataFrame) -> DataFrame:
        both = F.xxhash64(*_hashed(df)), F.xxhash64(*reversed(_hashed(df)))
        halves = [half for h in both for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
        return df.select(F.lit(side).alias("side"), row_group(df, groups).alias("row_group"),
                         *[half.alias(f"sum_{i}") for i, half in enumerate(halves)])

    rows = union_all(*[hashed(side, df) for side, df in sides.items()])
    return rows.groupBy("side", "row_group").agg(
        F.count("*").alias("rows"), *[F.sum(f"sum_{i}").alias(f"sum_{i}") for i in range(4)])


def one_row_per_key(lookup: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the first by ``order`` (code points, nulls last).

    The columns are the key and those of ``order``, whose values come from the same row.
    """
    ranked = F.struct(*[part for c in order for part in (
        F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    return (lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(ranked).alias("_first"))
            .select(key, *[F.col(f"_first.`{c}`").alias(c) for c in order]))


def with_earlier(df: DataFrame, value: str, total: str, order: str, block: Column,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Add ``total`` (``sum`` or ``max``) of ``value`` over all rows earlier by ``order``.

    The column is named ``earlier``; it is null where nothing comes before. Rows compare
    within ``keys``, and ``order`` is unique there. A window over a whole key would fill one
    task if most rows share it, so each key is cut into blocks: ``block``, an expression that
    never falls as ``order`` rises. Blocks are totalled first, those totals are run up per key,
    and the windows over rows stay inside a block. The rows are read twice, so they are written
    to the scratch folder first.
    """
    combine = {"sum": F.sum, "max": F.max}[total]
    cut = write_once(df.withColumn("_block", block), "running-totals")
    blocks = cut.groupBy(*keys, "_block").agg(combine(value).alias("_total"))
    before = (Window.partitionBy(*keys).orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    opening = blocks.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                            F.col("_block").alias("_of_block"), combine("_total").over(before).alias("_opening"))
    same = F.col("_block") == F.col("_of_block")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    inside = (Window.partitionBy(*keys, "_block").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    here, opened = combine(value).over(inside), F.col("_opening")
    both = F.greatest(here, opened) if total == "max" else F.coalesce(here + opened, here, opened)
    return (cut.join(opening, same).withColumn("earlier", both).select(*df.columns, "earlier"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping duplicates (no shuffle)."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def first_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row in ``order`` (no row when ``df`` is empty)."""
    return df.orderBy(*order).limit(1)


def take_any(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows; stops reading once it has them."""
    return df.limit(n)

"""Mixing document sources to target weights.

The mix is drawn in blocks. Each source's documents fall into blocks of similar size by a
hash of their id. A source's target turns into a quota of block draws: whole passes over
the source, then blocks in a shuffled order until the target is reached. Of the last one only
as many documents are taken as bring the source nearest to its target; no text is ever cut. A
splitting tree deals the quotas to the output shards: at each node, a
multivariate hypergeometric draw decides how many of each source's blocks go to the left
half of the shards and how many to the right. A shard then takes the next blocks of each
source's shuffled order, so no block is drawn twice in one pass, and shuffles its rows.

Only block sums and the plan of draws reach the driver; their number is bounded by
``MAX_BLOCKS`` and the number of sources, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.llm.graph import materialize
from lakeforge.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, about, unless that makes more than MAX_BLOCKS blocks.
BLOCK_WORDS = 100_000
MAX_BLOCKS = 20_000
#: Output shards at least, and the words in one, about, unless that makes more than MAX_BLOCKS shards.
MIN_SHARDS, SHARD_WORDS = 64, 20_000_000
PLAN_SCHEMA = ("source string, block int, n_blocks int, source_size long, target double, "
               "whole array<struct<copy:int,shard:int>>, cut struct<copy:int,shard:int,quota:long>")


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float,
                 max_repeats: float) -> list[float]:
    """Split ``share`` times the total size over sources by weight.

    No target exceeds ``max_repeats`` times its source; what is above goes to the other
    sources by weight, until none is above.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = max_repeats * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def shard_count(sized: DataFrame, share: float) -> int:
    """Shards for a mix of ``share`` times the corpus, each small enough for one task."""
    words = sized.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    return min(MAX_BLOCKS, max(MIN_SHARDS, math.ceil(share * words / SHARD_WORDS)))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal each source's block draws to shards of equal size, without replacement."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = int(quotas.sum()) * left // shards
    taken = rng.multivariate_hypergeometric(quotas, drawn, method="marginals")
    return split_quotas(taken, left, rng) + split_quotas(quotas - taken, shards - left, rng)


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_key", F.lit("block")), n_blocks).cast("int")


def draw_plan(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: float,
              shards: int, seed: int) -> DataFrame:
    """The draws of every block of ``(doc_key, source, words)``, one row per block."""
    spark = sized.sparkSession
    sources = sorted(((r["source"], r["words"]) for r in
                      sized.groupBy("source").agg(F.sum("words").alias("words")).collect()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [words for _, words in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                           share, max_repeats)
    per_block = max(BLOCK_WORDS, -(-sum(sizes) // MAX_BLOCKS))
    counts = [max(1, -(-size // per_block)) for size in sizes]
    numbered = spark.createDataFrame([(s, i, n) for i, ((s, _), n) in enumerate(
        zip(sources, counts))], "source string, number int, n_blocks int")
    in_blocks = sized.join(F.broadcast(numbered), sized["source"].eqNullSafe(numbered["source"]))
    sums = {(r["number"], r["block"]): r["words"] for r in
            in_blocks.groupBy("number", _block(F.col("n_blocks")).alias("block"))
            .agg(F.sum("words").alias("words")).collect()}

    rng = np.random.default_rng(seed)
    draws: list[list[tuple[int, int, int | None]]] = []
    for i, target in enumerate(targets):
        own, left, copy = [], round(target), 0
        while left > 0:
            for block in rng.permutation(counts[i]).tolist():
                words = sums.get((i, block), 0)
                if words and left > 0:
                    own.append((block, copy, None if words <= left else left))
                    left -= words
            copy += 1
        draws.append(own)

    whole = {key: [] for key in ((i, b) for i, n in enumerate(counts) for b in range(n))}
    cut: dict[tuple[int, int], tuple[int, int, int]] = {}
    taken = [0] * len(draws)
    for shard, quota in enumerate(split_quotas(np.array([len(d) for d in draws], dtype=np.int64),
                                               shards, rng)):
        for i, n in enumerate(quota.tolist()):
            for block, copy, words in draws[i][taken[i]:taken[i] + n]:
                if words is None:
                    whole[i, block].append((copy, shard))
                else:
                    cut[i, block] = (copy, shard, words)
            taken[i] += n
    rows = [(sources[i][0], b, counts[i], sizes[i], targets[i], whole[i, b], cut.get((i, b)))
            for i, b in whole]
    return spark.createDataFrame(rows, PLAN_SCHEMA)


def with_draws(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``takes``, the copies of each document in the mix.

    ``docs`` has ``doc_key``, ``source`` and ``words``. A take names its copy and shard.
    """
    per_source = plan.select(F.col("source").alias("of"), "n_blocks").distinct()
    planned = plan.drop("n_blocks").withColumnsRenamed({"source": "of_source", "block": "of_block"})
    joined = (docs.join(F.broadcast(per_source), docs["source"].eqNullSafe(per_source["of"]))
              .withColumn("block", _block(F.col("n_blocks"))).drop("of", "n_blocks"))
    joined = joined.join(F.broadcast(planned), joined["source"].eqNullSafe(planned["of_source"])
                         & (joined["block"] == planned["of_block"])).drop("of_source", "of_block")
    # The last block of each source: its documents in order while they fit, then the one that
    # comes nearest to what is left, if that is better than none.
    block = Window.partitionBy("source", "block")
    order = [F.xxhash64("doc_key", F.lit("cut")), F.col("doc_key"), F.col("words")]
    quota = F.col("cut.quota")
    last = (joined.where("cut is not null")
            .withColumn("up_to", F.sum("words").over(block.orderBy(*order).rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .withColumn("fits", F.col("up_to") <= quota)
            .withColumn("rest", quota - F.coalesce(F.max(F.when(F.col("fits"), F.col("up_to"))).over(block), F.lit(0)))
            .withColumn("place", F.row_number().over(block.orderBy(
                "fits", F.abs(F.col("words") - F.col("rest")), *order)))
            .withColumn("drawn", F.col("fits") | (F.col("place") == 1)
                        & (F.abs(F.col("words") - F.col("rest")) < F.col("rest")))
            .drop("up_to", "fits", "rest", "place"))
    joined = joined.where("cut is null").withColumn("drawn", F.lit(False)).unionByName(last)
    return joined.withColumn("takes", F.when(F.col("drawn"), F.array_append(
        "whole", F.struct("cut.copy", "cut.shard"))).otherwise(F.col("whole"))).drop(
        "whole", "cut", "drawn", "block")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0,
                max_repeats: float = 2.0, shards: int | None = None, seed: int = 11,
                text_col: str = "text", id_col: str = "doc_id",
                source_col: str = "source") -> DataFrame:
    """The mixed corpus: the input's columns plus ``mix_shard`` and ``mix_copy``, which replace
    columns of those names.

    ``weights`` go to the sources in code point order, null last, and repeat. Documents come
    whole, so a source may miss its target number of words, by half a document at most.
    Rows of a shard lie together in a shuffled order, one task and file for each shard; their
    number grows with the corpus unless ``shards`` says otherwise. Equal seeds give equal mixes.
    An empty table gives an empty mix.
    """
    docs = docs.drop("mix_shard", "mix_copy")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.col(id_col).cast("string").alias("doc_key"),
                        F.col(source_col).alias("source"), word_count(text_col).alias("words"))
    sized = materialize(keyed.select("doc_key", "source", "words"), "mix-sizes")
    shards = shards or shard_count(sized, share)
    plan = draw_plan(sized, weights, share, max_repeats, shards, seed)
    mixed = (with_draws(keyed, plan).withColumn("take", F.explode("takes"))
             .select("doc", "take.shard", "take.copy",
                     F.xxhash64("doc_key", "take.copy", F.lit(seed)).alias("order")))
    return (mixed.repartitionById(shards, "shard").sortWithinPartitions("order")
            .select("doc.*", F.col("shard").alias("mix_shard"), F.col("copy").alias("mix_copy")))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of 1.5 times the corpus.

    Sources weigh 3, 1 and 2 in turn; none is used more than twice.
    """
    sized = materialize(read_table(spark, tables_dir, "documents").select(
        "doc_id", F.col("doc_id").cast("string").alias("doc_key"), "source",
        word_count().alias("words")), "mix-sizes")
    plan = draw_plan(sized, (3, 1, 2), share=1.5, max_repeats=2.0, shards=shard_count(sized, 1.5), seed=11)
    return with_draws(sized, plan).select(
        "doc_id", F.col("words").alias("size"), "source_size", "target",
        (F.size("takes") * F.col("words")).alias("taken"), "source", "takes")

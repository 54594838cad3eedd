"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint sums up a document's word shingles in 64 bits; similar documents differ
in few bits. All pairs within a bit distance are found exactly:

* The 64 bits are cut into blocks with a distance allowance each, chosen so that two
  fingerprints within the whole distance must agree within the allowance on some block.
* Each block has a vantage-point tree: every inner node splits fingerprints by their
  distance to one vantage point. The triangle inequality bounds which leaves can hold a
  partner, so a fingerprint goes to its own leaf and to those its ball overlaps.
* Leaves are the shards of the search. Each shard repeats the split in memory, compares
  what remains, and reports one link per fingerprint and set, never all pairs.

The upper trees are laid out on a bounded sample of fingerprints; the sample shapes the
shards only, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import connected_components, join_by_common_key, materialize, unite
from lakeforge.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints that lay out the upper trees.
SAMPLE_SIZE = 16_384
#: Fingerprints that a shard owns, about, up to the largest number of shards per tree.
SHARD_SIZE = 16_384
MAX_SHARDS = 4_096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for null and for texts without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64 bits of a text's fingerprint as a signed number."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts],
                                  dtype=np.uint64).view(np.int64))

    return signed(text)


def as_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def bit_blocks(max_distance: int) -> list[tuple[int, int]]:
    """Disjoint masks over 64 bits with an allowance each.

    The allowances plus one add up to more than the distance, so a pair within the
    distance keeps at least one of them. Blocks with an allowance of one are wider, since
    their shards overlap.
    """
    ones, zeros = divmod(max_distance + 1, 2)
    allowances = [1] * ones + [0] * zeros
    weights = [4 if a else 3 for a in allowances]
    edges = [round(64 * sum(weights[:i]) / sum(weights)) for i in range(len(weights) + 1)]
    return [((1 << hi) - (1 << lo), a) for lo, hi, a in zip(edges, edges[1:], allowances)]


class VantageTree:
    """A tree of vantage points over the masked Hamming distance."""

    def __init__(self, points: np.ndarray, mask: int, allowance: int, leaf_size: int,
                 seed: int = 7):
        self.mask, self.allowance, self.leaves = np.uint64(mask), allowance, 0
        self.root = self._split(points, leaf_size, np.random.default_rng(seed))

    def _split(self, points: np.ndarray, leaf_size: int, rng: np.random.Generator):
        if len(points) > leaf_size:
            for _ in range(4):
                vantage = points[rng.integers(len(points))]
                distance = self._distance(points, vantage)
                # The lower side holds at most half where ties allow.
                radius = int(np.median(distance))
                if not (distance > radius).any():
                    radius -= 1
                near = distance <= radius
                if near.any():
                    return (vantage, radius, self._split(points[near], leaf_size, rng),
                            self._split(points[~near], leaf_size, rng))
        self.leaves += 1
        return self.leaves - 1

    def _distance(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask).astype(np.int16)

    def visits(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per leaf: the positions of points whose ball reaches it, and which live there."""
        stack = [(self.root, np.arange(len(points)), np.ones(len(points), bool))]
        while stack:
            node, at, home = stack.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at, home
                continue
            vantage, radius, near, far = node
            distance = self._distance(points[at], vantage)
            inside = distance <= radius
            reach = distance <= radius + self.allowance
            stack.append((near, at[reach], (home & inside)[reach]))
            reach = distance > radius - self.allowance
            stack.append((far, at[reach], (home & ~inside)[reach]))


def linked_sets(points: np.ndarray, home: np.ndarray, mask: int, allowance: int,
                max_distance: int, leaf_size: int = 512) -> np.ndarray:
    """Root position of each point's set, linking all home points to points in distance."""
    parent = np.arange(len(points))
    tree = VantageTree(points[home], mask, allowance, leaf_size)
    for _, at, lives in tree.visits(points):
        own = at[lives & home[at]]
        if not len(own):
            continue
        rows = max(1, 4_000_000 // len(at))
        for start in range(0, len(own), rows):
            part = own[start:start + rows]
            close = np.bitwise_count(points[part][:, None] ^ points[at]) <= max_distance
            if np.count_nonzero(close) > len(part):
                i, j = np.nonzero(close)
                unite(parent, part[i], at[j])
    return parent


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over links, its own included. Null and
    empty texts share the fingerprint 0 and link like any others. Rows without an id take
    part in the grouping but never name a group (a group of such rows only has a null
    ``component_id``); repeated rows are returned as often as they come.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("id"),
                    fingerprint_of(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints")
    groups = materialize(fingerprint_groups(prints, max_distance), "fingerprint-groups")
    return join_by_common_key(prints, groups, "fingerprint", "copies").select(
        F.col("id").alias(id_col),
        as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents that name their near-duplicate group, one row each; columns stay.

    Of rows that share an id, those stay whose own text names a group, one for each
    fingerprint. Rows without an id cannot name a group: of those, one stays for each
    different text.
    """
    groups = materialize(near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
                         .select(F.col(id_col).alias("of_id"), F.col("fingerprint").alias("bits"),
                                 (F.col(id_col) == F.col("component_id")).alias("names"))
                         .where("of_id is not null"), "document-groups")
    ids = groups.groupBy("of_id").agg(F.count("*").alias("rows"), F.max("names").alias("names"))
    # Redundant documents are the smaller part, so the texts meet the shorter list of ids.
    redundant = materialize(ids.where("not names").select("of_id"), "redundant-documents")
    repeated = materialize(ids.where("names and rows > 1").select("of_id"), "repeated-ids")
    kept = docs.where(F.col(id_col).isNotNull()).join(
        redundant, docs[id_col] == redundant["of_id"], "left_anti")
    if not repeated.isEmpty():
        bits = max(docs.columns, key=len) + "_bits"  # longer than any name in use
        shared = (kept.join(repeated, kept[id_col] == repeated["of_id"], "left_semi")
                  .withColumn(bits, as_hex(fingerprint_of(F.col(text_col), shingle_words))))
        naming = groups.where("names")
        shared = shared.join(naming, (shared[id_col] == naming["of_id"])
                             & (shared[bits] == naming["bits"]), "left_semi")
        kept = kept.join(repeated, kept[id_col] == repeated["of_id"], "left_anti").union(
            shared.dropDuplicates([id_col, bits]).drop(bits))
    unnamed = docs.where(F.col(id_col).isNull())
    return kept if unnamed.isEmpty() else kept.union(unnamed.dropDuplicates([text_col]))


def fingerprint_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(fingerprint, component_id, copies)`` of every different fingerprint of ``(id, fingerprint)``."""
    distinct = materialize(prints.groupBy("fingerprint").agg(
        F.min("id").alias("smallest_id"), F.count("*").alias("copies")), "distinct-fingerprints")
    links = _links(distinct, max_distance)
    components = connected_components(links)
    smallest = (components.join(distinct, components["node"] == distinct["fingerprint"])
                .groupBy("component_id").agg(F.min("smallest_id").alias("reachable")))
    named = components.join(smallest, "component_id").select("node", "reachable")
    return distinct.join(named, distinct["fingerprint"] == named["node"], "left").select(
        "fingerprint", F.coalesce("reachable", "smallest_id").alias("component_id"), "copies")


def _links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(src, dst)`` between fingerprints that connect all pairs within the distance."""
    spark = distinct.sparkSession
    sample = np.array([r[0] for r in distinct.select("fingerprint")
                       .orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_SIZE).collect()],
                      dtype=np.int64).view(np.uint64)
    if len(sample) < 2:
        return spark.createDataFrame([], "src long, dst long")
    shards = min(MAX_SHARDS, -(-distinct.count() // SHARD_SIZE) * 2)
    blocks = bit_blocks(max_distance)
    trees = [VantageTree(sample, mask, allowance, max(2, len(sample) // shards))
             for mask, allowance in blocks]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64)
            for t, tree in enumerate(trees):
                for leaf, at, home in tree.visits(points.view(np.uint64)):
                    yield pd.DataFrame({"tree": t, "leaf": leaf, "fingerprint": points[at],
                                        "home": home})

    def search(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("fingerprint")
        points = shard["fingerprint"].to_numpy(np.int64)
        mask, allowance = blocks[key[0]]
        parent = linked_sets(points.view(np.uint64), shard["home"].to_numpy(bool), mask,
                             allowance, max_distance)
        linked = parent != np.arange(len(points))
        return pd.DataFrame({"src": points[linked], "dst": points[parent[linked]]})

    routed = distinct.select("fingerprint").mapInPandas(
        route, "tree int, leaf int, fingerprint long, home boolean")
    return routed.groupBy("tree", "leaf").applyInPandas(search, "src long, dst long")


def simhash_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))

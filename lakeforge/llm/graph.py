"""Connected components, and what the corpus operators share to join at scale."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import scratch_path

#: Keys common enough to be looked up by broadcast: always fewer than this many.
FREQUENT_KEYS = 10_000


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to the shared scratch folder and read it back.

    Cuts the lineage with files that outlive any executor, so later steps neither
    recompute it nor depend on the machine that made it.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def join_by_common_key(rows: DataFrame, lookup: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per ``key``, however common a key is.

    ``copies`` is the lookup's column that says how many rows have the key. A key of very many
    rows would fill one task of a shuffle. Those that make up more than one in FREQUENT_KEYS of
    all rows are fewer than that number, so they can be broadcast. ``lookup`` is read several
    times and should be written out.
    """
    total = lookup.agg(F.coalesce(F.sum(copies), F.lit(0))).first()[0]
    often = F.col(copies) * FREQUENT_KEYS > total
    frequent = F.broadcast(lookup.where(often))
    return rows.join(frequent, key).unionByName(
        rows.join(frequent, key, "left_anti").join(lookup.where(~often), key))


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each linked pair of positions; a set's root is its first position.

    ``parent`` maps every position to its root before and after the call.
    """
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := parent[parent], parent):
            parent[:] = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node reachable: ``(node, component_id)``.

    ``links`` has two bigint columns ``src`` and ``dst``. Nodes without a link to
    another node are left out. Links are rewired in turns, to each node's smallest
    neighbour, until every component is a star around its smallest node; the number of
    turns grows with the logarithm of the component size. Minima are combined before
    each shuffle, so a node with very many links is no burden to one task.
    """
    links = materialize(
        links.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(), "component-links")
    while not _all_stars(links):
        links = materialize(_to_smallest_below(_to_smallest_around(links)), "component-links")
    centres = links.select(F.col("dst").alias("node"), F.col("dst").alias("component_id"))
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component_id")).union(
        centres.distinct())


def _all_stars(links: DataFrame) -> bool:
    ends = links.selectExpr("src node", "1 up", "0 down").union(
        links.selectExpr("dst node", "0 up", "1 down"))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or (up = 1 and down = 1)").isEmpty())


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("smallest"))
    return (both.join(smallest, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.col("smallest").alias("dst")).distinct())


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("smallest"))
    tied = links.join(smallest, "src").select(F.col("dst").alias("src"),
                                              F.col("smallest").alias("dst"))
    return tied.where("src <> dst").union(smallest).distinct()

"""Near-duplicate embeddings by cosine, screened with rotated binary codes.

Every vector gets a binary code: the signs of its coordinates after one random rotation,
with its own cosine to that code as correction factor. Dividing a code's inner product
with another vector by the factor estimates the two vectors' cosine without bias, and the
factor also bounds the error. Only pairs whose bound reaches the threshold are recomputed
in double precision. The bound is the worst case, not a likely one, so no pair is missed.

Equal vectors are compared once and counted by their number. The rest is cut into cells
around sampled vectors, and pairs of cells are searched in parallel. By the triangle
inequality on angles, a vector only meets cells that can hold a partner. A search returns
counts and one link per vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import connected_components, materialize, unite
from lakeforge.sources.tables import read_table

MIN_COSINE = 0.9
#: Vectors in a cell, at most about; a task holds two cells.
CELL_SIZE = 50_000
#: Cells at least, for parallel searches of small tables.
MIN_CELLS = 8
#: Vectors compared at once in a task.
TILE = 2_048


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotated unit vectors' binary codes, as unit vectors, and their correction factors."""
    signs = np.where(units >= 0, 1.0, -1.0) / np.sqrt(units.shape[1])
    return signs.astype(np.float32), np.einsum("ij,ij->i", signs, units)


def least_code_product(factors: np.ndarray, min_cosine: float) -> np.ndarray:
    """The smallest inner product of a code with any vector at least that close to its own.

    The angle to the code is at most the sum of both angles.
    """
    angle = np.arccos(np.clip(factors, -1, 1)) + np.arccos(min_cosine)
    return np.cos(np.minimum(angle, np.pi)) - 1e-4


def search_cells(left: np.ndarray, right: np.ndarray, min_cosine: float,
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all linked pairs between two sets of unit vectors, tile by tile."""
    turn = rotation(left.shape[1])
    signs, factors = codes(left @ turn)
    least = least_code_product(factors, min_cosine).astype(np.float32)[:, None]
    turned = (right @ turn).astype(np.float32)
    for a in range(0, len(left), TILE):
        for b in range(0, len(right), TILE):
            i, j = np.nonzero(signs[a:a + TILE] @ turned[b:b + TILE].T >= least[a:a + TILE])
            for start in range(0, len(i), 50_000):
                part = slice(start, start + 50_000)
                x, y = i[part] + a, j[part] + b
                linked = np.einsum("ij,ij->i", left[x], right[y]) >= min_cosine
                if linked.any():
                    yield x[linked], y[linked]


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable, its own included) and ``kept`` (it names its component).

    Vectors that are null, empty, zero, or hold null or non-finite components link with
    nothing; neither do vectors of different lengths. Equal vectors link with each other.
    Repeated rows count as separate vectors and are returned as often as they come; rows
    without an id link and count, but never name a component.
    """
    as_doubles = F.col(vector_col).cast("array<double>")

    @F.pandas_udf("binary")
    def packed(arrays: pd.Series) -> pd.Series:
        def pack(array):
            # Halving the scale first keeps squares of large components finite.
            if array is None or not len(array):
                return None
            values = np.array(array, dtype=float)
            largest = np.abs(values).max()
            if not np.isfinite(largest) or largest == 0:
                return None
            return (values / largest + 0.0).astype("<f8").tobytes()
        return pd.Series([pack(a) for a in arrays], dtype=object)

    rows = materialize(vectors.select(F.col(id_col).alias("id"), packed(as_doubles).alias("vector")),
                       "vectors")
    distinct = materialize(
        rows.where("vector is not null").groupBy("vector")
        .agg(F.min("id").alias("smallest_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    found = materialize(_search(distinct, min_cosine), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("src"),
                                                   F.col("root").alias("dst")))
    smallest = (components.join(distinct, "node").groupBy("component_id")
                .agg(F.min("smallest_id").alias("reachable")))
    labelled = (distinct.join(counts, "node", "left")
                .join(components.join(smallest, "component_id"), "node", "left")
                .select(F.col("vector").alias("same_vector"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("reachable", "smallest_id").alias("component_id")))
    return (rows.join(labelled, rows["vector"] == labelled["same_vector"], "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def _search(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``(node, links, root)``: links counted in one pair of cells, and one link of the node."""
    spark = distinct.sparkSession
    sizes = {r["bytes"]: r["count"] for r in
             distinct.groupBy(F.octet_length("vector").alias("bytes")).count().collect()}
    reach = np.arccos(min_cosine)
    plan: dict[int, tuple[int, np.ndarray]] = {}
    first = 0
    for size, count in sorted(sizes.items()):
        cells = max(MIN_CELLS, -(-count // CELL_SIZE))
        centres = (distinct.where(F.octet_length("vector") == size)
                   .orderBy(F.xxhash64("vector")).limit(cells).toPandas()["vector"])
        plan[size] = first, _units(centres)
        first += len(centres)
    shared = spark.sparkContext.broadcast(plan)

    def nearest(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's cell, its angle to the cell's centre, and the angles to all centres."""
        start, centres = shared.value[len(vectors.iloc[0])]
        angles = np.arccos(np.clip(_units(vectors) @ centres.T, -1, 1))
        own = angles.argmin(axis=1)
        return own + start, angles[np.arange(len(own)), own], angles

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                cell, angle, _ = nearest(part["vector"])
                yield pd.DataFrame({"cell": cell, "angle": angle})

    cells = (distinct.select("vector").mapInPandas(assign, "cell int, angle double")
             .groupBy("cell").agg(F.max("angle").alias("width"), F.count("*").alias("n")).collect())
    # A cell with too many vectors for a task is dealt out over several parts.
    parts, next_part = {}, 0
    for r in cells:
        parts[r["cell"]] = next_part, -(-r["n"] // CELL_SIZE), r["width"] + reach + 1e-6
        next_part += -(-r["n"] // CELL_SIZE)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send each vector to its own part's meetings with all parts that may hold a partner.

        Partners do the same from their side, so both reach the same pair of parts.
        """
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].map(len)):
                start, _ = shared.value[size]
                cell, _, angles = nearest(some["vector"])
                base, number = np.array([parts[c][:2] for c in cell.tolist()]).T
                own = base + some["node"].to_numpy() % number
                for k in range(angles.shape[1]):
                    first_part, n_parts, most = parts.get(start + k, (0, 0, 0))
                    near = (angles[:, k] <= most) | (cell == start + k)
                    for other in range(first_part, first_part + n_parts):
                        yield some[near].assign(own=own[near], low=np.minimum(own, other)[near],
                                                high=np.maximum(own, other)[near])

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        rows = rows.sort_values("node", ignore_index=True)
        units, copies = _units(rows["vector"]), rows["copies"].to_numpy(np.int64)
        left, right = (np.flatnonzero(rows["own"] == c) for c in (low, high))
        parent, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for x, y in search_cells(units[left], units[right], min_cosine):
            x, y = left[x], right[y]
            x, y = x[x != y], y[x != y]
            unite(parent, x, y)
            links += np.bincount(x, copies[y], len(rows)).astype(np.int64)
            if low != high:
                links += np.bincount(y, copies[x], len(rows)).astype(np.int64)
        node, linked = rows["node"].to_numpy(np.int64), links > 0
        return pd.DataFrame({"node": node[linked], "links": links[linked],
                             "root": node[parent[linked]]})

    met = distinct.select("node", "vector", "copies").mapInPandas(
        meet, "node long, vector binary, copies long, own int, low int, high int")
    return met.groupBy("low", "high").applyInPandas(search, "node long, links long, root long")


def embedding_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9 or more."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))

"""Whitening embeddings: uncorrelated components of unit variance.

The covariance is exact. Vectors are whole numbers, each distinct one counts once, and every
value is taken relative to the whole number nearest its dimension's mean before it is squared;
what the mean is beyond that number is taken out at the end, in exact arithmetic. Tasks only
add up squares, of every dimension and of every sum of two dimensions. Half the variance of a
sum less the variances of its parts is the covariance of the two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import materialize
from lakeforge.sources.tables import read_table

#: Vectors with a component this large are left out as if it were infinite.
LARGEST = float(2 ** 40)
#: Components whose share of the variance is below this are rounding errors.
LEAST_SHARE = 1e-13


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """The vector as whole numbers, ``floor(scale * c) + offset``.

    Null if the vector is null or empty or has a null, non-finite or huge component.
    """
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(
        F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(
        vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")))


def _integers(values: np.ndarray, largest: int) -> np.ndarray:
    """The values as machine integers, or as Python's where a result may reach ``largest``."""
    return values if largest < 2 ** 62 else values.astype(object)


def _totals(fit: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """What ``compute`` gives for every batch of vectors, added up over all of them."""
    exact = kind != "double"

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                found = compute(np.stack(batch["x"].to_numpy()))
                total = total + (found.astype(object) if exact else found)
        if np.ndim(total):
            yield pd.DataFrame({"place": range(len(total)),
                                "value": [Decimal(int(v)) for v in total] if exact else total})

    rows = (fit.mapInPandas(part, f"place int, value {kind}").groupBy("place")
            .agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([int(r["value"]) if exact else r["value"] for r in rows],
                    object if exact else float)


def _pair_squares(y: np.ndarray) -> np.ndarray:
    """Sums over the rows of each dimension squared, then of each sum of two squared."""
    y = _integers(y, len(y) * (2 * int(np.abs(y).max())) ** 2)
    sums = [(y * y).sum(axis=0)]
    for i in range(y.shape[1] - 1):
        pair = y[:, i:i + 1] + y[:, i + 1:]
        sums.append((pair * pair).sum(axis=0))
    return np.concatenate(sums)


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector, learned from ``n`` distinct ones by ``fit_whitening``.

    The mean is ``centre + rest / n``. ``axes`` has one column per component, ``variance`` the
    variance along each; ``explained`` is its share of the total.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Components of whole-number vectors, one row each."""
        return ((x - self.centre) - self.rest.astype(float) / self.n) @ (
            self.axes / np.sqrt(self.variance))

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """``n`` squared times the squared distance from the mean, exact."""
        y = x - self.centre
        peak = self.n * (int(np.abs(y).max()) + 1)
        far = _integers(y, y.shape[1] * peak ** 2) * self.n - self.rest
        return (far * far).sum(axis=1)


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Learn from ``x``, distinct whole-number vectors of one length; None if there are none."""
    n = fit.count()
    if not n:
        return None
    sums = _totals(fit, lambda x: _integers(x, len(x) * int(np.abs(x).max())).sum(axis=0),
                   "decimal(38,0)")
    centre = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], np.int64)

    squares = _totals(fit, lambda x: _pair_squares(x - centre), "decimal(38,0)")
    size = len(sums)
    first, second = np.triu_indices(size, 1)
    left = np.concatenate((rest, rest[first] + rest[second])).astype(object)
    spread = n * squares - left * left
    covariance = np.diag([int(v) / n ** 2 for v in spread[:size]])
    for i, j, both in zip(first, second, spread[size:]):
        covariance[i, j] = covariance[j, i] = int(both - spread[i] - spread[j]) / (2 * n ** 2)

    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1], axes[:, ::-1]
    real = np.flatnonzero(variance > LEAST_SHARE * np.trace(covariance))[:components]
    return Whitening(n, centre, rest, axes[:, real], variance[real],
                     variance[real] / np.trace(covariance) if len(real) else variance[real])


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size = len(model.variance)
    if not size:
        return 0.0
    products = _totals(fit, lambda x: (w := model.whiten(x)).T.dot(w).ravel(), "double")
    return float(np.abs(products.reshape(size, size) / model.n - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id",
           vector_col: str = "x") -> DataFrame:
    """One row per vector: id, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``vector_col`` holds whole numbers, as ``fixed_point`` makes them; rows where it is null, or
    of another length than most vectors, are left out. ``whitened`` and ``explained`` have an
    entry per component, by falling variance, and fewer than ``components`` where the vectors
    vary in fewer directions. ``n`` counts the distinct vectors that the model is learned from,
    so repeated rows do not shift it. ``deviation`` is exact: the squared distance from the mean
    times the square of ``n``. Other columns are left behind; an empty table gives an empty one.

    The driver holds the sums and the covariance, a square of the vector length.
    """
    given = vectors.select(F.col(id_col), F.col(vector_col).alias("x")).where("x is not null")
    distinct = materialize(given.select("x").distinct(), "distinct-vectors")
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    fit, given = (frame.where(F.size("x") == size) for frame in (distinct, given))
    model = fit_whitening(fit, components)

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def apply(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        rows = np.stack(x.to_numpy())
        return pd.DataFrame({"deviation": [Decimal(int(d)) for d in model.deviation(rows)],
                             "whitened": list(model.whiten(rows))})

    n, shares, error = (model.n, model.explained.tolist(), identity_error(fit, model)) if model else (
        0, [], 0.0)
    return given.select(id_col, apply("x").alias("made")).select(
        id_col, F.lit(n).cast("long").alias("n"), "made.deviation", "made.whitened",
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))


def embedding_whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, one row each.

    A ``deviation`` too large for a long, possible from some ten million distinct vectors on,
    is null.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", fixed_point(F.col("embedding"), scale=64, offset=1_000_000).alias("x"))
    return whiten(vectors).select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained",
        "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error")

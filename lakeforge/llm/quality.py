"""Document quality from weak labels.

No document needs a label. Several rough heuristics vote on every document: junk, fine, or
no opinion. Expectation-maximisation estimates from their agreement how often each
heuristic errs, and turns every pattern of votes into the probability that a document is
fine. Those posteriors train a logistic regression on hashed text features, which then
scores all documents, also where the heuristics are silent or disagree.

The votes of all documents are counted by pattern; the number of patterns is bounded by the
number of heuristics. The regression is fitted on at most ``TRAIN_DOCS`` documents.
"""

from __future__ import annotations

import operator
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import materialize
from lakeforge.sources.tables import read_table

#: Documents that the regression is fitted on, at most.
TRAIN_DOCS = 10_000
FEATURES = 1_024
#: Documents scored below this are rejected.
MIN_QUALITY = 0.5
#: Character classes of the features.
CLASSES = ("lower", "upper", "letter", "digit", "space", "line", "stop", "comma", "mark", "symbol")


@lru_cache(maxsize=1)
def _class_of() -> np.ndarray:
    def one(i: int) -> int:
        c = chr(i)
        return (0 if c.islower() else 1 if c.isupper() else 2 if c.isalpha() else 3 if c.isdigit()
                else 5 if c in "\r\n" else 4 if c.isspace() else 6 if c in ".!?" else
                7 if c in ",;:" else 8 if c in "'\"()-" else 9)
    return np.fromiter(map(one, range(0x110000)), np.uint8, 0x110000)


@lru_cache(maxsize=1)
def _triple_slots() -> np.ndarray:
    """The feature slot of every run of three character classes."""
    n = len(CLASSES)
    return np.array([zlib.crc32(f"{i // n // n} {i // n % n} {i % n}".encode()) % FEATURES
                     for i in range(n ** 3)])


@dataclass
class TextSigns:
    """What heuristics and features read off a text."""
    words: list[bytes]
    classes: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> TextSigns:
        text = text or ""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        return cls(text.lower().encode("utf-8", "surrogatepass").split(), _class_of()[points])

    def repeats(self) -> float:
        """Share of words equal to the word before."""
        return sum(map(operator.eq, self.words, self.words[1:])) / max(1, len(self.words) - 1)


def votes(signs: TextSigns) -> str:
    """One character per heuristic: ``-`` junk, ``+`` fine, ``0`` no opinion."""
    words, n = signs.words, len(signs.words)
    if not n or signs.classes.min() > 3:  # no letter or digit at all
        return "-" * 7
    share = np.bincount(signs.classes, minlength=len(CLASSES)) / len(signs.classes)
    letters = share[:3].sum()
    blank = (signs.classes == 4) | (signs.classes == 5)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank, [True])).astype(np.int8)))
    ends = signs.classes[edges[1::2] - 1]
    bare = np.mean(np.minimum.reduceat(np.append(signs.classes, 0), edges)[::2] > 3)
    ended = np.mean((ends == 6) | (ends == 7))
    repeats = signs.repeats()

    def vote(value: float, fine: float, junk: float) -> str:
        return "+" if value <= fine else "-" if value >= junk else "0"

    return "".join((
        vote(repeats, 0.03, 0.15) if n >= 20 else "0",
        # Different words grow slower than the text does.
        vote(n ** 0.75 / len(set(words)), 1.1, 1.6) if n >= 30 else "0",
        vote(share[9], 0.01, 0.05),
        vote(bare, 0.02, 0.15),
        vote(share[1] / max(letters, 1e-9), 0.2, 0.5),
        vote(abs(ended - 0.2), 0.18, 0.5) if n >= 10 else "0",
        vote(1 - letters, 0.3, 0.45)))


def features(signs: TextSigns) -> np.ndarray:
    """Hashed features of a text, of length 1 with a constant in the last slot."""
    found = np.zeros(FEATURES + 1)
    if len(signs.classes) > 2:
        c, n = signs.classes.astype(np.int16), len(CLASSES)
        triples = np.bincount((c[:-2] * n + c[1:-1]) * n + c[2:], minlength=n ** 3)
        found[:FEATURES] = np.bincount(_triple_slots(), triples / triples.sum(), FEATURES)
    if signs.words:
        slots = np.fromiter(map(zlib.crc32, signs.words), np.int64, len(signs.words)) % FEATURES
        found[:FEATURES] += np.bincount(slots, minlength=FEATURES) / len(slots) / 2
    found[zlib.crc32(b"repeats %d" % round(10 * signs.repeats())) % FEATURES] += 1
    found = np.sqrt(found)
    found /= max(1e-9, np.linalg.norm(found))
    found[FEATURES] = 1
    return found


def fit_label_model(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a document is fine, for each pattern of votes.

    Two classes with independent heuristics each, fitted by expectation-maximisation from
    the majority of votes. ``patterns`` counts the documents with each pattern.
    """
    if not patterns:
        return {}
    kinds = sorted(patterns)
    seen = np.array([["-0+".index(v) for v in k] for k in kinds])
    one_hot = np.eye(3)[seen] * [1, 0, 1]  # no opinion tells nothing
    number = np.array([patterns[k] for k in kinds], float)
    # Any complaint outweighs approvals at the start: most junk trips few heuristics.
    fine = np.where((seen == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        parts = []
        for member in (fine, 1 - fine):
            weight = member * number
            rates = np.einsum("k,kjv->jv", weight, one_hot) + 0.1
            rates /= rates[:, [0, 2]].sum(axis=1, keepdims=True)
            prior = (weight.sum() + 1) / (number.sum() + 2)
            parts.append(np.log(prior) + np.einsum("kjv,jv->k", one_hot, np.log(rates)))
        fine = 1 / (1 + np.exp(np.clip(parts[1] - parts[0], -50, 50)))
    return dict(zip(kinds, fine.tolist()))


def fit_scorer(rows: np.ndarray, fine: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression towards probabilities, by Newton's method.

    Works through the rows in blocks, so only one block at a time is held in full precision.
    """
    weights, damping = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    damping[-1] = 1e-6
    for _ in range(12):
        gradient, curve = damping * weights, np.diag(damping + 1e-6)
        for start in range(0, len(rows), 1024):
            block = rows[start:start + 1024].astype(float)
            p = 1 / (1 + np.exp(-np.clip(block @ weights, -30, 30)))
            gradient += block.T @ (p - fine[start:start + 1024])
            curve += (block * (p * (1 - p))[:, None]).T @ block
        step = np.linalg.solve(curve, gradient)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def learn_scorer(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit the label model on all documents and the scorer on a bounded sample of them."""
    @F.pandas_udf("string")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: votes(TextSigns.of(t)), na_action=None)

    @F.pandas_udf("binary")
    def describe(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(TextSigns.of(t)).astype("<f4").tobytes(),
                         na_action=None)

    draw = F.xxhash64(F.col(id_col), F.lit("train"))
    voted = materialize(docs.select(vote(F.col(text_col)).alias("votes"), draw.alias("draw")),
                        "quality-votes")
    counted = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    fine = fit_label_model(counted)
    total = sum(counted.values())
    if not total:
        return np.zeros(FEATURES + 1)
    # Documents whose draw lies in the lowest share are the sample; equal ids share a draw.
    highest = min(2**63 - 1, 2**64 * TRAIN_DOCS // total - 2**63)
    sample = (docs.where(draw <= F.lit(highest)).limit(TRAIN_DOCS + TRAIN_DOCS // 10)
              .select(vote(F.col(text_col)).alias("votes"), describe(F.col(text_col)).alias("x"))
              .toArrow())
    if not sample.num_rows:
        return np.zeros(FEATURES + 1)
    rows = np.empty((sample.num_rows, FEATURES + 1), dtype="<f4")
    for row, described in zip(rows, sample["x"]):
        row[:] = np.frombuffer(described.as_buffer(), dtype="<f4")
    targets = np.array([fine[v] for v in sample["votes"].to_pylist()])
    del sample
    return fit_scorer(rows, targets)


def quality_of(spark: SparkSession, weights: np.ndarray, text_col: str = "text") -> Column:
    """The probability that a text is fine; 0 for texts without words."""
    shared = spark.sparkContext.broadcast(weights)

    def score(text: str | None) -> float:
        signs = TextSigns.of(text)
        if not signs.words:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(signs) @ shared.value, -30, 30))))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(score, na_action=None)

    return scored(F.col(text_col))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", quality_of(spark, learn_scorer(docs)).alias("quality")).select(
        "doc_id", "quality", (F.col("quality") >= MIN_QUALITY).alias("kept"))

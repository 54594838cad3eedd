"""Language identification by rank-order profiles.

A language's profile is the ranking of its most frequent character n-grams. A document is
ranked the same way and compared with every profile: each of its n-grams adds the number
of places between its two ranks, or the full profile length if the profile lacks it. The
language at the smallest such distance is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.sources.tables import read_table

MAX_N = 3
PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Below this score a text resembles no learned language.
MIN_SCORE = 0.35

Profiles = dict[str, tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point if it is a letter, else 0 (a blank)."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.int64, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letter n-grams of length 1 to MAX_N (21 bits a letter) and their counts.

    Letters are lower-cased; whatever lies between words counts as one blank.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    points = _letters()[points]
    points = np.concatenate(([0], points, [0]))
    points = points[np.concatenate(([True], (points[1:] != 0) | (points[:-1] != 0)))]
    alphabet = np.flatnonzero(np.bincount(points))
    if len(alphabet) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    dense = np.zeros(alphabet[-1] + 1, np.int64)
    dense[alphabet] = np.arange(len(alphabet))
    letters, size = dense[points], len(alphabet)
    codes, counts = [], []
    for n in range(1, MAX_N + 1):
        grams = letters[:len(letters) - n + 1]
        for k in range(1, n):
            grams = grams * size + letters[k:len(letters) - n + 1 + k]
        if size ** n <= 4_000_000:
            number = np.bincount(grams)
            found = np.flatnonzero(number)
            number = number[found]
        else:
            found, number = np.unique(grams, return_counts=True)
        whole = np.zeros(len(found), np.int64)
        for k in range(n):
            whole |= alphabet[found // size ** (n - 1 - k) % size] << (21 * k)
        codes.append(whole[whole > 0])
        counts.append(number[whole > 0])
    return np.concatenate(codes), np.concatenate(counts)


def learn_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages in ``(text, lang)``, counted over every row.

    N-grams are counted per batch of texts before the shuffle. The driver receives
    ``profile_size`` n-grams for each language name.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = ngram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (labelled.select("text", "lang").where("text is not null and lang is not null")
           .mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= profile_size)
           .select("lang", "gram", "place").toPandas())
    profiles = {}
    for lang, rows in top.groupby("lang"):
        rows = rows.sort_values("gram")
        profiles[lang] = rows["gram"].to_numpy(np.int64), rows["place"].to_numpy(np.int64) - 1
    return profiles


def nearest_language(text: str | None, profiles: Profiles,
                     profile_size: int = PROFILE_SIZE) -> tuple[str, float]:
    """The nearest profile's language and a score: 1 for equal rankings, 0 for nothing shared.

    Texts without letters are undetermined with score 0; of languages at the same distance
    the first by name wins.
    """
    grams, counts = ngram_counts(text or "")
    if not len(grams) or not profiles:
        return UNDETERMINED, 0.0
    grams = grams[np.lexsort((grams, -counts))[:profile_size]]
    places = np.arange(len(grams))
    best, least = UNDETERMINED, None
    for lang, (known, ranks) in sorted(profiles.items()):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        distance = int(np.where(known[at] == grams, np.abs(ranks[at] - places),
                                profile_size).sum())
        if least is None or distance < least:
            best, least = lang, distance
    return best, 1 - least / (profile_size * len(grams))


def language_of(spark: SparkSession, profiles: Profiles, text_col: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score``, from the whole text alone."""
    shared = spark.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest_language(t, shared.value) for t in texts],
                            columns=["lang_pred", "score"])

    return identify(F.col(text_col))


def held_out_fifth(id_col: str = "doc_id") -> Column:
    """True for the fifth of ids that is never learned from; rows without an id belong to it."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out_fifth())
    profiles = learn_profiles(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_of(spark, profiles).alias("language")).select(
        "doc_id", "held_out", "language.lang_pred", "language.score")

"""Scoring documents with a language model learned from the corpus.

The model spells text byte by byte, each predicted from the bytes before it across word
borders, so it has a probability for any word, known or not. It keeps every n-gram of the
training documents, however rare. Their counts are dealt out by context, and each part becomes
a compact trie of its own, so no task holds the whole model. Tasks that score texts look up the
most frequent n-grams, whose chances the tries have given once; all others in the texts are
sent to the tries.

A plain word-frequency score is given beside it for comparison. Its words are treated alike:
frequent ones are looked up in the task, the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import materialize
from lakeforge.llm.ngram_trie import NgramTrie, build_trie
from lakeforge.sources.tables import read_table

ORDER = 6
#: N-grams in one trie, about, and those looked up in the task, at most.
GRAMS_PER_TRIE, FREQUENT_GRAMS = 250_000, 2_000_000
#: Words looked up in the task, at most, and their length in bytes, at most.
FREQUENT_WORDS, FREQUENT_LENGTH = 200_000, 64
#: Bytes of text scored at once.
CHUNK = 4_000_000
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _grams(texts: list[list[bytes]]) -> np.ndarray:
    """An n-gram for every byte of the texts, end marks included."""
    pad = END * (ORDER - 1)
    parts = [b" ".join([*words, END]) for words in texts]
    data = np.frombuffer(pad + pad.join(parts), np.uint8)
    lengths = np.array([len(p) for p in parts])
    starts = np.cumsum(lengths + ORDER - 1) - lengths
    grams = np.zeros(len(data), np.int64)
    for k in range(ORDER):
        grams[ORDER - 1:] |= data[ORDER - 1 - k:len(data) - k].astype(np.int64) << 8 * k
    inside = np.ones(len(data), bool)
    for k in range(1, ORDER):
        inside[starts - k] = False
    return grams[inside]


def _chunks(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for words in texts:
        chunk.append(words)
        size += sum(map(len, words)) + len(words)
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class TrieShards:
    """The model: one trie for each group of contexts, kept as a table."""

    def __init__(self, counts: DataFrame):
        """Build from ``(gram, n)``, the counts of all n-grams."""
        pairs = counts.groupBy(F.col("gram").bitwiseAND(0xFFFF)).agg(F.sum("n")).collect()
        self.pairs = tuple(np.array([r[i] for r in pairs], np.int64) for i in (0, 1))
        self.shards = 1 + counts.count() // GRAMS_PER_TRIE
        pairs = self.pairs

        def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            trie = build_trie(rows["gram"].to_numpy(), rows["n"].to_numpy(), ORDER, pairs)
            return pd.DataFrame({"shard": [key[0]], "trie": [trie]})

        self.tries = materialize(counts.withColumn("shard", self._shard()).groupBy("shard")
                                 .applyInPandas(build, "shard long, trie binary"), "tries")

    def _shard(self) -> Column:
        """N-grams that share the two bytes before the last one belong together."""
        context = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
        return F.pmod(F.xxhash64(context), F.lit(self.shards))

    def chances(self, grams: DataFrame) -> DataFrame:
        """``(gram, chance)``: the log10 probability of each distinct ``gram``."""
        pairs = self.pairs

        def ask(wanted: pd.DataFrame, tries: pd.DataFrame) -> pd.DataFrame:
            if not len(wanted):
                return pd.DataFrame({"gram": [], "chance": []})
            # Where no context of a shard was ever seen, shorter ones decide.
            buffer = tries["trie"].iloc[0] if len(tries) else build_trie(*pairs, 2, pairs)
            grams = wanted["gram"].to_numpy()
            return pd.DataFrame({"gram": grams, "chance": NgramTrie(buffer).log_probabilities(grams)})

        return (grams.withColumn("shard", self._shard()).groupBy("shard")
                .cogroup(self.tries.groupBy("shard")).applyInPandas(ask, "gram long, chance double"))


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``(word, gram, n)``: counts of all words and n-grams of ``text``; one of both is null."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in _chunks([tokens(t) for t in batch["text"]]):
                words: Counter[bytes] = Counter()
                for text in chunk:
                    words.update(text)
                yield pd.DataFrame({"word": list(words), "gram": None, "n": list(words.values())})
                grams, counts = np.unique(_grams(chunk), return_counts=True)
                yield pd.DataFrame({"word": None, "gram": grams, "n": counts})

    return (texts.select("text").mapInPandas(count, "word binary, gram long, n long")
            .groupBy("word", "gram").agg(F.sum("n").alias("n")))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.

    Documents under ``held_out`` are scored, not learned from. A text's tokens are its words
    and one end mark; null texts have only that. ``base_score`` adds up the words' log10
    frequencies with one added to each count, ``score`` is the model's log10 probability of
    the text. Repeated rows are learned from, and returned, as often as they come.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"),
                        F.col(text_col).alias("text"))
    training = keyed.where("not held_out")
    counts = materialize(corpus_counts(training), "corpus-counts")
    words = counts.where("word is not null").select("word", "n")
    n_texts = training.count()
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + n_texts, kinds + bool(n_texts)

    grams = counts.where("gram is not null").select("gram", "n")
    model = TrieShards(grams)
    top = model.chances(grams.orderBy(F.desc("n"), "gram").limit(FREQUENT_GRAMS)).toArrow()
    order = np.argsort(top["gram"].to_numpy())
    # A last entry that no gram equals keeps lookups inside the table.
    usual = (np.append(top["gram"].to_numpy()[order], np.iinfo(np.int64).max),
             np.append(top["chance"].to_numpy()[order], 0).astype(np.float32))
    frequent = (words.where(F.octet_length("word") <= FREQUENT_LENGTH)
                .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow())
    known = dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist()))
    shared = spark.sparkContext.broadcast((usual, known))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (usual, chances), known = shared.value
        for batch in batches:
            done = 0
            for chunk in _chunks([tokens(t) for t in batch["text"]]):
                rows = batch.iloc[done:done + len(chunk)]
                done += len(chunk)
                number = np.fromiter((n for text in chunk for n in (
                    *(known.get(w, 0) for w in text), n_texts)), float)
                n_tokens = np.array([len(text) + 1 for text in chunk])
                starts = np.cumsum(n_tokens) - n_tokens
                n_bytes = np.array([sum(map(len, text)) + len(text) + 1 for text in chunk])
                which, grams = pd.factorize(_grams(chunk))
                at = np.searchsorted(usual, grams)
                found = usual[at] == grams
                ends, other = np.cumsum(n_bytes), np.flatnonzero(~found[which])
                yield pd.DataFrame({
                    "id": rows["id"], "held_out": rows["held_out"], "n_tokens": n_tokens,
                    "n_found": np.add.reduceat((number > 0).astype(np.int64), starts),
                    "logs": np.add.reduceat(np.log10(number + 1), starts),
                    "rare": [[w for w in text if w not in known] for text in chunk],
                    "unusual": np.split(grams[which[other]], np.searchsorted(other, ends[:-1])),
                    "score": np.add.reduceat(np.where(found, chances[at], 0.0)[which], ends - n_bytes)})

    id_type = keyed.schema["id"].dataType.simpleString()
    scored = materialize(keyed.mapInPandas(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_found long, logs double,"
               " rare array<binary>, unusual array<long>, score double")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("found"),
                                F.sum(F.log10(F.col("n") + 1)).alias("more")))
    spelled = scored.select("row", F.explode("unusual").alias("gram"))
    spelled = (spelled.join(model.chances(spelled.select("gram").distinct()), "gram")
               .groupBy("row").agg(F.sum("chance").alias("spelled")))
    space = np.log10(total + kinds + 1.0)
    return scored.drop("rare", "unusual").join(rare, "row", "left").join(spelled, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_found") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0))
         - F.col("n_tokens") * float(space)).alias("base_score"),
        (F.col("score") + F.coalesce("spelled", F.lit(0.0))).alias("score"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(True))
    return score_documents(read_table(spark, tables_dir, "documents"), held_out)

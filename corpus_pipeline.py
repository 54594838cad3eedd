"""From raw documents to a mixed training corpus.

``run`` takes the documents through the stages in order. Each stage's result is written to
the shared scratch folder and read again, so a lost executor costs one stage at most.

Every stage works on a table like ``documents`` (doc_id, text, lang, source, n_chars, and
any further columns), takes empty tables, and keeps all columns. Repeated rows are judged
alike and fall to the near-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import contamination, language, mixing, quality, simhash
from lakeforge.llm.graph import materialize
from lakeforge.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble a language of the corpus.

    Profiles come from the documents with a stated language. Null texts, texts without
    letters and texts unlike every profile go; so does all if no language is stated.
    """
    found = language.language_of(spark, language.learn_profiles(docs))
    return docs.where((found["lang_pred"] != language.UNDETERMINED)
                      & (found["score"] >= language.MIN_SCORE))


def judge_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely fine than junk. Null and empty texts go."""
    return docs.where(quality.quality_of(spark, quality.learn_scorer(docs)) >= quality.MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null texts hold none."""
    return contamination.without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw 1.5 times the corpus, sources weighing 3, 1 and 2 in turn, none used over twice.

    Adds ``mix_shard`` and ``mix_copy``; each shard lies together in a shuffled order.
    """
    return mixing.mix_sources(docs, (3, 1, 2), share=1.5, max_repeats=2.0)


STAGES = [
    ("language", identify_language),
    ("quality", judge_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

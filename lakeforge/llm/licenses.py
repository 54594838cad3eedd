"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A notice may be wrapped: each line is read with what follows it in its paragraph. Such a
passage names a licence family if it holds most of one of that family's notices, and it may
name several. A logistic regression on word n-grams then tells licensing from other text. It is
fitted on the notices below and on sentences that use the same words for other purposes. Its
confidence limit is calibrated on sentences left out of the fit: it lies above what any of them
reaches for a family.

Only passages with one of ``CUES`` are looked at. No notice can be confirmed without one, so
this saves work and loses nothing. All steps are DataFrame operations inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import materialize
from lakeforge.sources.tables import read_table

UNKNOWN = "unknown"
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Lines and characters read on after a line; more than the longest notice takes.
NEXT_LINES, NEXT_CHARS = 40, 400
LINE_BREAK = r"\r\n|[\r\n]"

#: Standard notices by licence family. Numbers match any number.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is licensed under the Apache License 2.0"),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation",
        "Released under the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0"),
    "lgpl": (
        "under the terms of the GNU Lesser General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1"),
    "mpl": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, Version 2.0"),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License"),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License"),
    "public-domain": (
        "This work has been released into the public domain",
        "Licensed under CC0 1.0 Universal"),
    "all-rights-reserved": (
        "All rights reserved",
        "Copyright 2024, all rights reserved",
        "No part of this publication may be reproduced without permission"),
}
#: Sentences that use the notices' words without licensing anything.
OTHER_SENTENCES = (
    "She renewed her driving licence at the town hall last week",
    "The restaurant lost its license to serve alcohol",
    "He asked for permission to leave the room early",
    "The lecture on copyright law starts at noon",
    "The warranty covers parts and labour for two years",
    "A table had been reserved for the guests",
    "The city plans a redistribution of school funds",
    "Fishing without a license is not allowed here",
    "All passengers have rights when a flight is delayed",
    "The general public was invited to the foundation's opening",
    "Use the source menu to choose a version of the file",
    "The court granted permission for the appeal",
    "An apache helicopter landed near the village",
    "Students of MIT built the machine in one term",
    "The minister defended public spending under the new terms",
    "A copy of the letter was sent free of charge",
    "The park is in the public domain of the city",
    "Police checked the license plates of all parked cars",
    "The warrant was signed by a judge on Monday",
    "Copyright reform was debated in parliament again",
    "They work under the terms of a new contract",
    "The licence fee pays for radio and television",
)
#: Beginnings of words of which every notice holds at least one.
CUES = r"licen|reserved|permission|permitted|public[^\p{L}]+domain"


def words(text: Column) -> Column:
    """Lower-case words; all numbers are alike."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\d+", "0"), r"[^\p{L}0]+"),
                    lambda w: w != "")


def runs(tokens: Column, n: int) -> Column:
    """All runs of ``n`` words; the whole sequence if it is shorter."""
    count = F.greatest(F.size(tokens) - n + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, n), " "))


def _with_cue(text: Column) -> Column:
    return F.lower(text).rlike(CUES)


def _with_ngrams(lines: DataFrame) -> DataFrame:
    return lines.withColumn("ngrams", F.concat(
        "words", runs(F.col("words"), 2), runs(F.col("words"), 3)))


def _sentences(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "family string, line string").select(
        "*", words(F.col("line")).alias("words"))


def fit_classifier(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier and the probability above which it is believed."""
    known = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    # Notices stand alone or amid other text; every other sentence is left for calibration.
    rows = [(family, text) for family, notice in known for text in
            (notice, f"{notice}.", f"Source code: {notice}. See the end of this page for more.")]
    rows += [(UNKNOWN, text) for text in OTHER_SENTENCES[::2] for _ in range(3)]
    training = _with_ngrams(_sentences(spark, rows)).coalesce(1).cache()
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="ngrams", outputCol="features", binary=True),
        LogisticRegression(family="multinomial", regParam=0.003, elasticNetParam=0.2, maxIter=60),
    ]).fit(training)
    training.unpersist()
    left_out = _with_ngrams(_sentences(spark, [(UNKNOWN, t) for t in OTHER_SENTENCES[1::2]]))
    highest = (classified(left_out, model).where(F.col("family") != UNKNOWN)
               .agg(F.max("probability")).first()[0])
    return model, max(0.5, highest or 0.0)


def classified(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace ``family`` by the most likely one and add its ``probability``, and the
    ``chances`` of all labels."""
    labels = F.array(*[F.lit(label) for label in model.stages[0].labels])
    vectors = model.stages[1].transform(lines.drop("family"))
    chances = model.stages[2].transform(vectors)
    return (chances.withColumn("family", F.element_at(labels, F.col("prediction").cast("int") + 1))
            .withColumn("chances", vector_to_array("probability"))
            .withColumn("probability", F.array_max("chances"))
            .drop("features", "rawPrediction", "prediction"))


def notice_runs(spark: SparkSession) -> Column:
    """A constant array of ``(family, notices)``: each notice as its runs of five words."""
    known = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    rows = (spark.createDataFrame(known, "family string, notice string").groupBy("family")
            .agg(F.collect_list(runs(words(F.col("notice")), SHINGLE_WORDS)).alias("notices")))
    return F.array(*[F.struct(F.lit(family).alias("family"), F.array(*[
        F.array(*map(F.lit, notice)) for notice in notices]).alias("notices"))
        for family, notices in rows.collect()])


def passages(text: Column) -> Column:
    """``(line_no, line, next)`` of every line that holds a cue, alone or with the text after it.

    ``next`` is the beginning of what follows the line in its paragraph.
    """
    def following(heads: Column, i: Column) -> Column:
        lines = F.concat(F.lit("\n"), F.array_join(F.slice(heads, i + 2, NEXT_LINES), "\n"), F.lit("\n"))
        return F.left(F.get(F.split(lines, r"\n[^\S\n]*\n", 2), F.lit(0)), F.lit(NEXT_CHARS))

    def with_next(both: Column) -> Column:
        lines, heads = both["lines"], both["heads"]
        numbers = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: _with_cue(
            F.concat(F.get(lines, i), following(heads, i))))
        return F.transform(numbers, lambda i: F.struct(
            i.alias("line_no"), F.get(lines, i).alias("line"), following(heads, i).alias("next")))

    # Bound inside lambdas, so that a text is split once and not for every line.
    split = F.transform(F.array(F.split(text, LINE_BREAK)), lambda lines: F.struct(
        lines.alias("lines"), F.transform(lines, lambda line: F.left(line, F.lit(NEXT_CHARS))).alias("heads")))
    return F.flatten(F.transform(split, with_next))


def _padded(tokens: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def _share(notice: Column, padded: Column) -> Column:
    """The part of a notice's runs that the words hold."""
    return F.size(F.filter(notice, lambda run: F.contains(
        padded, F.concat(F.lit(" "), run, F.lit(" "))))) / F.size(notice)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line in which a notice begins and licence family: id, ``line_no`` (from 0),
    ``family``, its ``probability``, ``similarity`` to the nearest notice of the family, and
    the ``line``.

    Similarity is the share of the notice's runs of five words that the line holds, together
    with the lines after it if the notice is wrapped.
    Documents without a notice, null and empty texts give no row; repeated documents are
    reported as often as they come.
    """
    spark = docs.sparkSession
    model, limit = fit_classifier(spark)
    lines = (docs.where(_with_cue(F.col(text_col)))
             .select(F.col(id_col).alias("id"), F.inline(passages(F.col(text_col)))))
    # Written out once: later steps use the words many times over.
    lines = materialize(lines.select("id", "line_no", "line", words(F.col("line")).alias("own"),
                                     words(F.col("next")).alias("next"))
                        .withColumn("own_text", _padded(F.col("own")))
                        .withColumn("next_text", _padded(F.col("next")))
                        .withColumn("text", _padded(F.concat("own", "next"))), "license-lines")

    def similarity(notice: Column) -> Column:
        # A wrapped notice belongs to the last line from which on it is confirmed.
        alone, wrapped = _share(notice, F.col("own_text")), _share(notice, F.col("text"))
        return (F.when(alone >= MIN_SIMILARITY, F.struct(alone.alias("share"), F.lit(False).alias("wrapped")))
                .when((wrapped >= MIN_SIMILARITY)
                      & (_share(notice, F.col("next_text")) < MIN_SIMILARITY),
                      F.struct(wrapped.alias("share"), F.lit(True).alias("wrapped"))))

    confirmed = (lines.select("*", F.inline(notice_runs(spark)))
                 .withColumn("best", F.array_max(F.transform("notices", similarity)))
                 .where("best is not null")
                 .select("id", "line_no", "line", F.col("family").alias("named"), "best",
                         F.when(F.col("best.wrapped"), F.concat("own", "next"))
                         .otherwise(F.col("own")).alias("words")))
    labels = F.array(*[F.lit(label) for label in model.stages[0].labels])
    chance = lambda label: F.element_at("chances", F.array_position(labels, label).cast("int"))
    return (classified(_with_ngrams(confirmed), model)
            .where(1 - chance(F.lit(UNKNOWN)) > limit)
            .select(F.col("id").alias(id_col), "line_no", F.col("named").alias("family"),
                    chance(F.col("named")).alias("probability"),
                    F.col("best.share").alias("similarity"), "line"))


def license_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))

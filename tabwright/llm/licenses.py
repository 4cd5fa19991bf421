"""Licence notices in the paragraphs of documents.

A classifier over the words and word pairs of common notices, trained on these notices and on all
paragraphs of the corpus, names the licence family of a paragraph. Its threshold is set so that hardly
any ordinary paragraph passes, and a comparison with the family's notices confirms what is left.
Paragraphs that hold the same terms of notices are equal to the classifier, so it sees them once, with their number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.classifier import TokenClassifier
from tabwright.llm.line_dedup import corpus_lines
from tabwright.llm.staging import read_table, staged
from tabwright.llm.words import plain_words

#: Common short notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted", "Released under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["Released under CC0 1.0 Universal", "Dedicated to the public domain under the Creative Commons Zero license"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3", "GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL v2", "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1-only"],
    "MIT": [
        "Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
#: Weight of all ordinary paragraphs together in the fit, where a notice by itself weighs 1.
BACKGROUND_WEIGHT = 4_000
#: Weight of a notice among common words, and the share of ordinary paragraphs that hold a common word.
EMBEDDED_WEIGHT, COMMON_SHARE = 10, 0.02
#: Steps of probability in which the threshold is found.
STEPS = 10_000


def _terms(text: Column) -> Column:
    """Distinct words and pairs of neighbouring words."""
    words = plain_words(text)
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _held(terms: Column, notices: Column) -> Column:
    """The largest share of a notice's terms that a paragraph holds."""
    return F.array_max(F.transform(notices, lambda n: F.size(F.array_intersect(terms, n)) / F.size(n)))


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Mapping[str, Sequence[str]] = NOTICES, held: float = 0.8,
    background: int = BACKGROUND_WEIGHT,
) -> DataFrame:
    """Paragraphs that the classifier takes for licence notices.

    Returns ``id_col``, ``line_no``, ``family``, ``probability``, ``similarity`` (the share of the
    nearest notice of that family that the paragraph holds) and ``confirmed`` (whether that reaches
    ``held``). A paragraph is a line that is not blank. NULL and empty texts have none, and repeated
    rows give repeated findings.
    """
    spark = docs.sparkSession
    families = sorted(notices)
    rows = [(number, text) for number, family in enumerate(families, 1) for text in notices[family]]
    known = spark.createDataFrame(rows, "label int, line string").coalesce(1).select("label", _terms(F.col("line")).alias("terms"))
    templates = known.groupBy("label").agg(F.collect_list("terms").alias("notices"))
    every = F.broadcast(known.agg(F.collect_list("terms").alias("notices")))

    lines = corpus_lines(docs, id_col, text_col).join(F.broadcast(known.agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("telling"))))
    telling = F.array_sort(F.array_intersect(_terms(F.col("line")), "telling"))
    paragraphs = staged(lines.select("doc", "line_no", telling.alias("terms")), "paragraphs")
    kinds = paragraphs.groupBy("terms").agg(F.count("*").alias("paragraphs")).join(every)
    kinds = staged(kinds.select("terms", "paragraphs", (_held(F.col("terms"), F.col("notices")) < held).alias("ordinary")), "kinds")

    ordinary = kinds.where("ordinary")
    total = ordinary.agg(F.sum("paragraphs")).first()[0] or 1
    common = ordinary.select("paragraphs", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("paragraphs").alias("n"))
    common = common.where(F.col("n") >= COMMON_SHARE * total).agg(F.collect_list("term").alias("common"))
    embedded = known.join(F.broadcast(common)).select("label", F.array_union("terms", "common"), F.lit(float(EMBEDDED_WEIGHT)))
    examples = ordinary.select(F.lit(0).alias("label"), "terms", (F.col("paragraphs") * (background / total)).alias("weight"))
    examples = examples.unionAll(known.select("label", "terms", F.lit(1.0))).unionAll(embedded)
    classifier = TokenClassifier(F.col("terms"), len(families) + 1, features=1 << 13, penalty=1e-4, sparse=0.0, passes=50)
    classifier.fit(examples, F.col("label"), F.col("weight"))

    best = F.array_max(F.slice("classes", 2, len(families)))
    judged = classifier.score(kinds, "classes").withColumn("probability", best)
    judged = judged.select("terms", "paragraphs", "ordinary", "probability", (F.array_position("classes", best) - 1).cast("int").alias("label"))
    judged = staged(judged, "judged")
    steps = judged.where("ordinary").groupBy(F.ceil(F.col("probability") * STEPS).alias("step")).agg(F.sum("paragraphs").alias("n"))
    usual = (steps.agg(F.percentile("step", 0.999, F.col("n"))).first()[0] or 0.0) / STEPS
    likely = judged.where(F.col("probability") > max(0.5, usual)).join(F.broadcast(templates), "label")
    family = F.array(*map(F.lit, families))[F.col("label") - 1]
    likely = likely.select("terms", family.alias("family"), "probability", _held(F.col("terms"), F.col("notices")).alias("similarity"))
    found = paragraphs.join(likely, "terms").select(F.col("doc").alias(id_col), "line_no", "family", "probability", "similarity")
    return found.withColumn("confirmed", F.col("similarity") >= held)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all paragraphs of the corpus."""
    return find_licenses(read_table(spark, folder, "documents"))

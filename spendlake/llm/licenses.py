"""Licence notices in text, found by a trained paragraph classifier.

A sparse multinomial logistic regression over pairs of neighbouring words
tells for each paragraph which licence family it names, or that it names
none. It learns from the notices below, with words left out at random, and
from ordinary paragraphs of the corpus. A share of these is set aside to find
the probability from which on a family may be believed; below it a paragraph
counts as unknown. A family is confirmed where the paragraph also holds most
of the word pairs of one of that family's notices, and a pair that no other
family's notices have: "gnu affero" tells the AGPL from the GPL.

A paragraph is a line. A notice wrapped over several lines is put together
again: neighbouring lines that each hold a part of the same notice, and most
of it together, count as one paragraph.

Scoring is a join of the corpus's word pairs with the table of weights, so
paragraphs without any telling pair drop out at once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Usual notices of each licence family.
NOTICES = {
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Released under the AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "CC-BY-NC-ND": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "CC-BY-NC-SA": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "Licensed under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Released under the LGPL v3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "This software is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
        "SPDX-License-Identifier: Unlicense",
    ),
}
UNKNOWN = "unknown"
# Sentences that sound like a notice but license nothing.
ORDINARY = (
    "You need a driving licence to rent a car.",
    "The work was released in the spring and is free of charge for members.",
    "The general public may use the library under the following conditions.",
    "All rights reserved.",
    "He was licensed to practise medicine in 2004.",
    "The foundation published version 3 of its report this year.",
    "The album was released under the name of the band.",
)
FAMILIES = (*NOTICES, UNKNOWN)
CONFIRMED_FROM = 0.8
# A paragraph with this share or number of a notice's word pairs may be a notice or a line of one, so it teaches nothing
# about ordinary text.
NOTABLE_SHARE, NOTABLE_PAIRS = 0.4, 4
# The least share of a notice on each line that it is wrapped over.
PART_SHARE = 0.1


@dataclass
class LicenseModel:
    """Per word pair a weight for each family, plus intercepts, the word pairs of each notice and the limit."""

    pairs: DataFrame
    intercepts: list[float]
    notices: list[list[str]]
    believed_from: float


def word_pairs(paragraph: Column) -> Column:
    """The different pairs of neighbouring words of a paragraph, in lower case."""
    words = F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    joined = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(joined, lambda p: p.isNotNull()))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(i, FAMILIES.index(family), text) for i, (family, text) in enumerate((f, t) for f, ts in NOTICES.items() for t in ts)]
    return spark.createDataFrame(rows, "notice int, label int, paragraph string")


def _notice_pairs(spark: SparkSession) -> list[list[str]]:
    """The word pairs of each notice."""
    return [r["pairs"] for r in _notices(spark).select("notice", word_pairs(F.col("paragraph")).alias("pairs")).orderBy("notice").collect()]


def _constant(pairs: list[str]) -> Column:
    """An array of word pairs, as one constant rather than a plan node for each."""
    return F.split(F.lit("|".join(pairs)), "[|]")


def _shares(pairs: Column, notices: list[list[str]]) -> Column:
    """Per notice an array element (notice, of, held, share): its family, and how many and which share of its word pairs are in ``pairs``."""
    families = [family for family, texts in NOTICES.items() for _ in texts]
    rows = json.dumps([{"notice": i, "of": family, "pairs": notice} for i, (family, notice) in enumerate(zip(families, notices))])
    known = F.from_json(F.lit(rows), "array<struct<notice: int, of: string, pairs: array<string>>>")
    held = F.transform(known, lambda n: F.struct(n["notice"], n["of"], F.size(F.array_intersect(pairs, n["pairs"])).alias("held"), F.size(n["pairs"]).alias("size")))
    return F.transform(held, lambda n: F.struct(n["notice"].alias("notice"), n["of"].alias("of"), n["held"].alias("held"), (n["held"] / n["size"]).alias("share")))


def labelled_paragraphs(docs: DataFrame, variants: int, rows: int) -> DataFrame:
    """Samples (paragraph, label): each notice with words left out, and paragraphs of ``rows`` documents picked by hash.

    A corpus paragraph that speaks of licences, or holds a notable share of a notice's word pairs, may be a notice,
    so it is not taken as ordinary.
    """
    spark = docs.sparkSession
    kept = F.filter(F.split("paragraph", " "), lambda w, i: F.pmod(F.xxhash64("notice", "variant", i), F.lit(12)) >= F.least("variant", F.lit(2)))
    notices = (
        _notices(spark).withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))))
        .select(F.concat_ws(" ", kept).alias("paragraph"), "label")
    )
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    texts = docs.join(F.broadcast(picked), "doc_id").select(F.explode(F.split("text", "\n")).alias("paragraph"))
    shares = _shares(F.col("pairs"), _notice_pairs(spark))
    like_notice = F.exists(shares, lambda s: (s["share"] >= NOTABLE_SHARE) | (s["held"] >= NOTABLE_PAIRS))
    texts = texts.where(~F.col("paragraph").rlike("(?i)licen[cs]e|copyright")).withColumn("pairs", word_pairs(F.col("paragraph")))
    ordinary = texts.where(~like_notice).select("paragraph").union(
        spark.createDataFrame([(t,) for t in ORDINARY * variants], "paragraph string")
    )
    return notices.union(ordinary.select("paragraph", F.lit(FAMILIES.index(UNKNOWN))))


def train(docs: DataFrame, variants: int = 40, rows: int = 500) -> LicenseModel:
    """Fit the classifier; the sample's bounds are ``variants`` of each notice and ``rows`` documents."""
    spark = docs.sparkSession
    samples = labelled_paragraphs(docs, variants, rows).select(word_pairs(F.col("paragraph")).alias("pairs"), "label").cache()
    notices = _notices(spark).select("notice", word_pairs(F.col("paragraph")).alias("pairs"))
    terms = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(notices)
    features = terms.transform(samples)
    aside = (F.col("label") == FAMILIES.index(UNKNOWN)) & (F.pmod(F.xxhash64("pairs"), F.lit(4)) == 0)
    fitted = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60).fit(features.where(~aside))
    weights = fitted.coefficientMatrix.toArray()
    table = spark.createDataFrame(
        [(pair, [float(w) for w in weights[:, i]]) for i, pair in enumerate(terms.vocabulary)], "pair string, weights array<double>"
    )
    model = LicenseModel(table, fitted.interceptVector.toArray().tolist(), _notice_pairs(spark), 0.5)
    # No ordinary paragraph set aside may be believed, so the limit is above the likeliest of them.
    ordinary = features.where(aside).select(
        F.lit(0).alias("doc_id"), F.monotonically_increasing_id().alias("paragraph"), "pairs"
    )
    highest = _scored(ordinary, model).agg(F.max("probability")).first()[0]
    model.believed_from = max(0.5, min(highest or 0.0, 0.95))
    samples.unpersist()
    return model


def _scored(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add the likeliest family and its probability to the different paragraphs (with column pairs) that hold a known pair."""
    # One row per word pair of the notices, so it may be broadcast.
    known = paragraphs.withColumn("pair", F.explode("pairs")).join(F.broadcast(model.pairs), "pair")
    logits = [F.sum(F.element_at("weights", i + 1)).alias(f"_logit{i}") for i in range(len(FAMILIES))]
    sums = known.groupBy(*paragraphs.columns).agg(*logits)
    odds = F.array(
        *(F.struct(F.exp(F.col(f"_logit{i}") + b).alias("odds"), F.lit(FAMILIES[i]).alias("family")) for i, b in enumerate(model.intercepts))
    )
    best = F.array_max(F.filter("_odds", lambda o: o["family"] != UNKNOWN))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, o: a + o["odds"])
    return (
        sums.select(*paragraphs.columns, odds.alias("_odds"))
        .select(*paragraphs.columns, best.alias("_best"), total.alias("_total"))
        .select(*paragraphs.columns, "_best.family", (F.col("_best.odds") / F.col("_total")).alias("probability"))
    )


def _known_lines(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The different lines (doc_id, _text, first, last, pairs) that hold word pairs of the notices."""
    vocabulary = sorted({pair for notice in model.notices for pair in notice})
    # Each line also gets the next one's first word, so no pair is lost at a line's end.
    joined = F.regexp_replace("text", r"\n(?=[^\p{L}\p{N}\n]*([\p{L}\p{N}]+))", " $1\n")
    lines = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.posexplode(F.split(joined, "\n")).alias("first", "line"))
    pairs = F.array_intersect(word_pairs(F.col("line")), _constant(vocabulary))
    return lines.select("doc_id", "_text", "first", F.col("first").alias("last"), pairs.alias("pairs")).where(F.size("pairs") > 0).distinct()


def _wrapped_notices(lines: DataFrame, model: LicenseModel) -> DataFrame:
    """Runs of neighbouring lines that hold most of a notice together, but none of them alone; columns as in ``lines``."""
    shares = F.filter(_shares(F.col("pairs"), model.notices), lambda s: (s["share"] >= PART_SHARE) & (s["share"] < CONFIRMED_FROM))
    parts = lines.select("*", F.inline(shares))
    place = F.row_number().over(Window.partitionBy("doc_id", "_text", "notice").orderBy("first"))
    runs = parts.withColumn("run", F.col("first") - place).groupBy("doc_id", "_text", "notice", "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("pairs")))).alias("pairs"),
        F.sum("share").alias("share"),
    )
    return runs.where((F.col("last") > F.col("first")) & (F.col("share") >= CONFIRMED_FROM)).select(lines.columns).distinct()


def _without_overlaps(found: DataFrame) -> DataFrame:
    """Of lines and runs of lines that overlap, keep the run if it holds more of a notice than any of them, else the lines."""
    by_place = Window.partitionBy("doc_id", "_text").orderBy("first", F.desc("last"))
    before = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    groups = found.withColumn("_new", F.when(before >= F.col("first"), 0).otherwise(1)).withColumn("_group", F.sum("_new").over(by_place))
    best = F.max(F.struct("held", F.col("first") - F.col("last"), "probability", "first", "last")).over(
        Window.partitionBy("doc_id", "_text", "_group")
    )
    is_best = (F.col("first") == F.col("_best.first")) & (F.col("last") == F.col("_best.last"))
    apart = (F.col("last") < F.col("_best.first")) | (F.col("first") > F.col("_best.last"))
    return groups.withColumn("_best", best).where(is_best | ((F.col("first") == F.col("last")) & apart))


def license_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Every paragraph that names a licence: doc_id, paragraph, family, probability, notice_share, confirmed.

    Paragraphs are the lines of a text, counted from 0; a notice wrapped over
    several lines stands at its first one. notice_share is the largest share
    of one of the family's notices that the paragraph holds. Null and empty
    texts have none. A row that repeats both doc_id and text gives no further
    rows.
    """
    lines = _known_lines(docs, model)
    believed = _scored(lines.union(_wrapped_notices(lines, model)), model).where(F.col("probability") > model.believed_from)
    held_by = {f: {p for n, of in zip(model.notices, [o for o, texts in NOTICES.items() for _ in texts]) if of == f for p in n} for f in NOTICES}
    own = {f: sorted(pairs.difference(*(held_by[o] for o in NOTICES if o != f))) for f, pairs in held_by.items()}
    own_pairs = F.element_at(F.from_json(F.lit(json.dumps(own)), "map<string, array<string>>"), F.col("family"))
    shares = F.filter(_shares(F.col("pairs"), model.notices), lambda s: s["of"] == F.col("family"))
    whole = F.filter("_shares", lambda s: s["share"] >= CONFIRMED_FROM)
    found = (
        believed.withColumn("_shares", shares)
        .withColumn("notice_share", F.array_max(F.transform("_shares", lambda s: s["share"])))
        .withColumn("held", F.coalesce(F.array_max(F.transform(whole, lambda s: s["held"])), F.lit(0)))
        .withColumn("confirmed", (F.col("held") > 0) & F.arrays_overlap("pairs", own_pairs))
        .where(F.col("confirmed") | (F.col("first") == F.col("last")))
    )
    return _without_overlaps(found).select(
        "doc_id", F.col("first").alias("paragraph"), "family", "probability", "notice_share", "confirmed"
    )

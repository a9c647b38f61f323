"""Licence notices in texts: passages that resemble templates, told apart by a trained classifier.

Paragraphs are read whole, so a notice may be wrapped over lines and stand
behind comment marks. A passage that holds most words of a template close
together is a candidate. A sparse logistic regression over words and word pairs
has to give it the template's family, with a probability above what sentences
reach that speak of licences without granting one. Clauses that deny a licence
are left out, and lines that declare one by its identifier count as they stand. All of it runs on Spark's
built-in functions and its DataFrame-based machine learning.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.saving import saved

UNKNOWN = "unknown"
# Usual notices of each family; they train the classifier and confirm its answers.
TEMPLATES = {
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the Apache License",
        "Released under the Apache 2.0 license.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "This software is licensed under the BSD license.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL, version 2 or later.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Library General Public License",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    ],
}
# Sentences with the same words that grant nothing. Every second one is kept for calibration.
NO_NOTICE = [
    "She lost her driving license on the way to work.",
    "The new law changes the terms of copyright for public libraries.",
    "Students visited the institute and its public gardens.",
    "A fishing license is required, and it costs four dollars.",
    "The general public is granted free entry on Sundays.",
    "No permission was given to use the software or a copy of it.",
    "The council released its version of the report under pressure.",
    "Copyright 2020, all rights reserved.",
    "The restaurant was licensed to sell wine under the old rules.",
    "Apache helicopters and GNU antelopes are in this work of fiction.",
    "The library can be used without a license or a permit.",
    "Creative people share common ground, a common saying goes.",
    "The Mozilla foundation published source figures for the year.",
    "MIT and other universities released the results of this project.",
]
# Beginnings of the SPDX identifiers of each family, in small letters.
IDENTIFIERS = {
    "AGPL": "agpl-",
    "Apache-2.0": "apache-2[.]0",
    "BSD": "0?bsd(?![a-z])",
    "CC-BY": "cc-by-(?:nd-)?[0-9]",
    "CC-BY-NC": "cc-by-nc-",
    "CC-BY-SA": "cc-by-sa-",
    "GPL": "gpl-",
    "ISC": "isc(?![a-z])",
    "LGPL": "lgpl-",
    "MIT": "mit(?![a-z])",
    "MPL-2.0": "mpl-2[.]0",
    "Public domain": "unlicense|cc0-",
}
# A line such as "SPDX-License-Identifier: MIT OR Apache-2.0" or "license: MIT", in small letters.
NAME = "[(]*[a-z0-9.+-]+[)]*"
DECLARED = f"(?m)^[^\\p{{L}}\\p{{N}}\n]*(?:spdx-license-identifier|license)[\"']?[ \t]*[:=][ \t]*[\"']?({NAME}(?:[ \t]+(?:and|or|with)[ \t]+{NAME})*)"
# A clause that denies a licence, up to the next one.
DENIED = (
    "(?:(?<![\\p{L}\\p{N}])(?:not|never|no longer)|n['’]t)\\s+(?:(?:yet|be|been|being)\\s+)?"
    "(?:licensed|released|distributed|available|published|offered|covered|subject)\\s+(?:under|by|to)\\s[^,;]*?(?=[,;]|\\sbut\\s|\\z)"
)
FEATURES = 1 << 12
# Percentage of a template's words that a passage must hold.
CONFIRMED = 70
# Words too common in any text to look for notices by.
COMMON = frozenset("a all and any are by can for has in into is it may not of or the this to under with work you".split())
# Sentences end at full stops and at lines without letters and digits.
SENTENCE_END = "[.]\\s+|\n[^\\p{L}\\p{N}]*\n"


def _needed(distinct: int) -> int:
    """How many of a template's distinct words a passage must hold."""
    return -(-distinct * CONFIRMED // 100)


def _cue() -> str:
    """A pattern that every small-letter text matches which holds enough words of a template.

    Of each template it has one word more than a passage may lack, if possible
    words that many templates share.
    """
    texts = [set(re.findall("[a-z0-9]+", t.lower())) for ts in TEMPLATES.values() for t in ts]
    shared = Counter(w for t in texts for w in t)
    cues = set()
    for t in texts:
        best = sorted(t, key=lambda w: (w in COMMON or w.isdigit(), -shared[w], -len(w), w))
        cues.update(best[: len(t) - _needed(len(t)) + 1])
    return f"(?<![\\p{{L}}\\p{{N}}])(?:{'|'.join(sorted(cues))})(?![\\p{{L}}\\p{{N}}])"


CUE = _cue()


def words(text: Column) -> Column:
    """The small-letter words of a text; anything but letters and digits separates them."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _features(df: DataFrame) -> DataFrame:
    """Adds the hashed counts of words and of pairs of neighbouring words."""
    following = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.filter(F.zip_with("words", following, lambda a, b: F.concat_ws(" ", a, b)), lambda p: p.contains(" "))
    return HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="features").transform(df.withColumn("terms", F.concat("words", pairs)))


def train(spark: SparkSession) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability that a licence family must exceed."""
    families = [UNKNOWN, *TEMPLATES]
    rows = [(families.index(f), False, t) for f, ts in TEMPLATES.items() for t in ts]
    rows += [(0, i % 2 == 1, t) for i, t in enumerate(NO_NOTICE)]
    texts = spark.createDataFrame(rows, "label int, held_out boolean, text string").coalesce(1).select("label", "held_out", words(F.col("text")).alias("all"))
    # A notice is also learnt without its first or last words.
    cuts = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in ((0, 0), (1, 0), (0, 1), (2, 0))]))
    cut = texts.withColumn("cut", cuts).withColumn("words", F.slice("all", F.col("cut.a") + 1, F.greatest(F.size("all") - F.col("cut.a") - F.col("cut.b"), F.lit(1))))
    examples = _features(cut)
    model = LogisticRegression(regParam=0.002, maxIter=60, family="multinomial").fit(examples.where("not held_out"))
    family = F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
    return model, max(0.5, model.transform(examples.where("held_out")).agg(F.max(family)).first()[0])


def _templates() -> Column:
    """(family, words, needed, reach) of every template; a passage like it has at most ``reach`` words."""
    found = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            parts = re.findall("[a-z0-9]+", text.lower())
            distinct = list(dict.fromkeys(parts))
            found.append(
                F.struct(
                    F.lit(family).alias("family"), F.array(*[F.lit(w) for w in distinct]).alias("words"),
                    F.lit(_needed(len(distinct))).alias("needed"), F.lit(len(parts) * 3 // 2).alias("reach"),
                )
            )
    return F.array(*found)


def _holds(passage: Column, template: Column) -> Column:
    return F.size(F.array_intersect(template["words"], passage)) >= template["needed"]


def _passages(text: Column, template: Column) -> Column:
    """The runs of words that resemble the template, each from one of its words to another."""
    starts = F.filter(F.sequence(F.lit(1), F.size(text)), lambda i: F.array_contains(template["words"], F.get(text, i - 1)))
    runs = F.filter(F.transform(starts, lambda i: F.slice(text, i, template["reach"])), lambda run: _holds(run, template))

    def trimmed(run: Column) -> Column:
        last = F.array_max(F.transform(F.array_intersect(template["words"], run), lambda w: F.array_position(run, w)))
        return F.slice(run, F.lit(1), last.cast("int"))

    return F.array_distinct(F.transform(runs, trimmed))


def _declared(sentences: DataFrame) -> DataFrame:
    """(id, sentence, family, chance): the families that lines of (id, sentence) declare by identifiers."""
    names = F.array_join(F.regexp_extract_all("sentence", F.lit(DECLARED), F.lit(1)), " ")
    families = F.array_compact(F.array(*[F.when(F.col("names").rlike(f"(?<![a-z0-9.+-])(?:{p})"), F.lit(f)) for f, p in IDENTIFIERS.items()]))
    named = sentences.select("id", F.xxhash64("sentence").alias("sentence"), names.alias("names")).where("names <> ''")
    return named.select("id", "sentence", F.explode(families).alias("family"), F.lit(1.0).alias("chance"))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licenses, n_notices, confidence) for every row of ``docs``.

    ``licenses`` are the families found, sorted and joined by commas, and empty
    without a notice; ``n_notices`` counts the different sentences with a
    notice, once for each family in them; ``confidence`` is the least certain
    one's probability, 1 for a declared identifier. Rows with the same id share
    their notices.
    """
    model, least = train(docs.sparkSession)
    text = F.lower(text_col)
    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(CUE) | s.rlike(DECLARED))
    found = docs.where(text.rlike(CUE) | text.rlike(DECLARED)).select(F.col(id_col).alias("id"), F.explode(sentences).alias("sentence")).distinct()
    alike = F.explode(F.filter(_templates(), lambda t: _holds(F.col("all"), t))).alias("template")
    near = found.withColumn("all", words(F.regexp_replace("sentence", DENIED, " "))).select("id", F.xxhash64("sentence").alias("sentence"), "all", alike)
    passages = near.select("id", "sentence", "template.family", F.explode(_passages(F.col("all"), F.col("template"))).alias("words"))
    scored = model.transform(_features(passages)).withColumn("chance", F.array_max(vector_to_array("probability")))
    answer = F.element_at(F.array(*[F.lit(f) for f in (UNKNOWN, *TEMPLATES)]), F.col("prediction").cast("int") + 1)
    granted = scored.where((answer == F.col("family")) & (F.col("chance") > least)).select("id", "sentence", "family", "chance")
    notices = granted.union(_declared(found)).groupBy("id", "sentence", "family").agg(F.max("chance").alias("chance"))
    per_document = saved(
        notices.groupBy("id").agg(
            F.array_join(F.array_sort(F.collect_set("family")), ",").alias("licenses"), F.count(F.lit(1)).alias("n_notices"), F.min("chance").alias("confidence")
        ),
        "notices",
    )
    joined = docs.select(F.col(id_col).alias("id")).join(per_document, "id", "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("licenses", F.lit("")).alias("licenses"), F.coalesce("n_notices", F.lit(0).cast("bigint")).alias("n_notices"), "confidence")

"""Licence notices in text: which paragraphs are one, and of which licence family.

A logistic regression over word n-grams names the family of a paragraph or "none"; its threshold is calibrated on
notices of which no variant was in training. A prediction counts only if the paragraph also shares enough of its words with
one of the family's templates. Everything runs on Spark's own expressions and MLlib.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain, groupby

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NONE = "none"
FEATURES = 1 << 14
LEAST_SHARED = 0.6

#: Licence families with typical notices, as their licences ask for or as projects shorten them.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "This project is released under the Apache 2.0 license.",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
               "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "mit": ["Released under the MIT License.", "This software is licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "bsd": ["Distributed under the BSD 3-Clause License.", "Released under the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL version 2 or later license.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "You should have received a copy of the GNU General Public License along with this program."],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.", "Released under the GNU LGPL version 3 license.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.", "Released under the GNU AGPL version 3 license.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Released under the Mozilla Public License."],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
            "Released under the Eclipse Public License."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
            "Released under the ISC License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "Dedicated to the public domain under the CC0 license."],
    "reserved": ["Copyright. All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the copyright holder."],
}
#: Sentences on the same subjects that grant nothing.
OTHERS = ["The driver lost the license after the third offence.", "A fishing license costs twenty dollars a year.", "The court ruled on copyright in music.",
          "Permission to build was granted by the city.", "The company released its annual report.", "Software is distributed in many forms.",
          "The work was done under the supervision of the board.", "The public domain of the park is open to visitors.", "They reserved all rooms on the third floor.",
          "Version 3 of the plan was released in May.", "The general public was invited to the opening.", "You may not use the lift in case of fire.",
          "He asked for permission to leave.", "The film was licensed to three broadcasters.", "This work is the result of ten years."]
#: Words of templates that many texts have; others are looked for first. Words of the first list are in nearly every English text.
COMMON = "the of and a in to is that it was for on are as with they be at one have this from or by not but all were we when your can an if no may you"
USUAL = "use work file free following person part terms public general prior version made found should into later out written along program without under mit"
#: Words up to which neighbouring lines are judged together: twice those of the longest template, whatever the lines' length.
REACH = 2 * max(len(t.split()) for t in chain(*TEMPLATES.values()))


def words(text: Column) -> Column:
    """Lower-case words and version numbers of a paragraph."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def template_words(template: str) -> list[str]:
    """The distinct words of a template, as ``words`` finds them."""
    return list(dict.fromkeys(re.findall(r"[^\W_]+(?:\.[0-9]+)*", template.lower())))


def needed_words(least_shared: float) -> str:
    """A pattern that every lower-case text matches which shares ``least_shared`` of some template's words.

    Such a text lacks at most ``n - least`` of the template's ``n`` words, so it has one of any ``n - least + 1`` of them.
    """
    needed = set()
    for own in map(template_words, chain(*TEMPLATES.values())):
        least = next((k for k in range(len(own) + 1) if k / len(own) >= least_shared), len(own) + 1)
        if least == 0:
            return ""
        needed.update(sorted(own, key=lambda w: (2 * (w in COMMON.split() or len(w) == 1) + (w in USUAL.split()), -len(w)))[: len(own) - least + 1])
    # By first letter, so that most words of a text are left after a few comparisons.
    letters = (f"{first}(?:{'|'.join(re.escape(w[1:]) for w in words_)})" for first, words_ in groupby(sorted(needed), lambda w: w[0]))
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(letters)})(?![\p{{L}}\p{{N}}])"


def _with_grams(df: DataFrame) -> DataFrame:
    """``grams``: the ``words`` of each row, and every two neighbours."""
    w = F.col("words")
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 1, F.lit(1))), lambda i: F.concat_ws(" ", F.slice(w, i, 2)))
    return _once(df, "grams", F.concat(w, pairs))


def training_rows(spark: SparkSession) -> DataFrame:
    """``(family, paragraph, held)``: the templates, other sentences, and shortened and lengthened variants of both.

    ``held`` marks every third template of a family, with all its variants.
    """
    rows = [(family, t, i % 3 == 2) for family, list_ in TEMPLATES.items() for i, t in enumerate(list_)] + [(NONE, t, False) for t in OTHERS]
    df = spark.createDataFrame(rows, "family string, whole string, held boolean").withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(11))))
    parts, n = F.split("whole", " "), F.size(F.split("whole", " "))
    drop = F.pmod(F.xxhash64("whole", "variant"), n) + 1  # from the second variant on, one word is missing
    cut = F.array_join(F.concat(F.slice(parts, 1, drop.cast("int") - 1), F.slice(parts, drop.cast("int") + 1, n)), " ")
    filler = F.element_at(F.array(*[F.lit(t) for t in OTHERS]), F.pmod(F.xxhash64("variant", "whole"), F.lit(len(OTHERS))).cast("int") + 1)
    text = F.when(F.col("variant") == 0, F.col("whole")).when(F.col("variant") % 3 == 0, F.concat_ws(" ", "whole", filler)).otherwise(cut)
    return df.select("family", text.alias("paragraph"), "held")


def train(spark: SparkSession, rejected: float = 0.02) -> tuple[PipelineModel, list[str], float]:
    """Model, its families in order, and the least probability.

    That probability refuses ``rejected`` of the held notices when they are judged by a model that has seen none of them.
    The model returned is trained on all.
    """
    names = [NONE, *TEMPLATES]
    label = reduce(lambda c, i: c.when(F.col("family") == names[i], float(i)), range(1, len(names)), F.when(F.col("family") == NONE, 0.0))
    rows = _with_grams(_once(training_rows(spark), "words", words(F.col("paragraph")))).withColumn("label", label).coalesce(1).checkpoint()
    steps = [HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
             LogisticRegression(regParam=0.002, maxIter=40, family="multinomial", standardization=False)]
    judged = Pipeline(stages=steps).fit(rows.where("not held")).transform(rows.where("held"))
    own = judged.select(F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1).alias("p"))
    return Pipeline(stages=steps).fit(rows), names, own.agg(F.percentile("p", rejected)).first()[0]


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once a row, however often filters and later columns use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _runs(docs: DataFrame, pattern: str) -> DataFrame:
    """``(id, text_hash, start, size, long, words, paragraph)``: neighbouring lines that may hold a notice.

    These are all runs of lines of up to ``REACH`` words without a blank line, around each line that matches ``pattern``; single lines of any
    length; and, marked as ``long``, whole blocks between blank lines that have more words.
    """
    lines, hit = F.col("lines"), F.col("hit")

    def blank(line: Column) -> Column:
        return ~line.rlike(r"[\p{L}\p{N}]")

    def reach(near: Column) -> Column:
        """How many of the lines next to a hit, nearest first, come before a blank one and the last of ``REACH`` words."""
        def step(seen: Column, line: Column) -> Column:
            total = seen["words"] + F.when(blank(line), REACH).otherwise(F.size(words(line)))
            return F.struct(total.alias("words"), (seen["lines"] + F.when(total < REACH, 1).otherwise(0)).alias("lines"))

        return F.aggregate(near, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), step)["lines"]

    split = docs.where(F.lower("text").rlike(pattern)).select("id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    split = _once(split, "hits", F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: F.lower(F.get(lines, i - 1)).rlike(pattern)))
    around = split.select("id", "text_hash", "lines", F.posexplode("hits").alias("k", "hit"), "hits")
    before = F.reverse(F.slice(lines, F.greatest(hit - REACH, F.lit(1)), F.least(hit - 1, F.lit(REACH))))
    # A run belongs to its first hit, so that it is judged once.
    first = F.greatest(hit - reach(before), F.when(F.col("k") > 0, F.get("hits", F.col("k") - 1) + 1).otherwise(1))
    around = _once(around, "span", F.struct(first.alias("first"), (hit + reach(F.slice(lines, hit + 1, REACH))).alias("last")))
    runs = around.withColumn("from", F.explode(F.sequence("span.first", "hit"))).withColumn("to", F.explode(F.sequence("hit", "span.last")))
    runs = runs.select("id", "text_hash", F.col("from").alias("line"), (F.col("to") - F.col("from") + 1).alias("size"), F.lit(False).alias("long"),
                       F.array_join(F.slice(lines, F.col("from"), F.col("to") - F.col("from") + 1), "\n").alias("paragraph"))
    edges = F.filter(F.sequence(F.lit(0), F.size(lines) + 1), lambda i: (i == 0) | (i == F.size(lines) + 1) | blank(F.get(lines, i - 1)))
    blocks = _once(split, "edges", edges).withColumn("b", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("edges") - 1), lambda k: F.struct((F.get("edges", k - 1) + 1).alias("line"), (F.get("edges", k) - F.get("edges", k - 1) - 1).alias("size"))
    ))).where("b.size > 1").select("id", "text_hash", "b.line", "b.size", F.lit(True).alias("long"), F.array_join(F.slice(lines, F.col("b.line"), F.col("b.size")), "\n").alias("paragraph"))
    both = _once(runs.unionByName(blocks.where(F.lower("paragraph").rlike(pattern))), "words", words(F.col("paragraph")))
    fits = F.when(F.col("long"), F.size("words") > REACH).otherwise((F.size("words") <= REACH) | (F.col("size") == 1))
    return both.where(fits).withColumn("start", F.col("line") - 1).drop("line")


def _apart(runs: Column) -> Column:
    """Of runs in order of preference, those that share no line with one taken before."""
    def take(taken: Column, run: Column) -> Column:
        meets = F.exists(taken, lambda t: (t["start"] < run["start"] + run["size"]) & (run["start"] < t["start"] + t["size"]))
        return F.when(meets, taken).otherwise(F.concat(taken, F.array(run)))

    return F.aggregate(runs, F.filter(runs, lambda r: F.lit(False)), take)


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_shared: float = LEAST_SHARED) -> DataFrame:
    """``(id, paragraph_no, family, probability, shared, paragraph)`` for every licence notice, lines counted from 0.

    ``shared``: the share of a template's words that the paragraph has, for the best template of the family.
    Every line is judged, and so are neighbouring lines together, since notices are often wrapped, over however many lines; ``paragraph_no`` is the
    first line. Of overlapping finds the one that shares most counts, then the shortest.
    Null and empty texts have none; repeated rows give repeated notices; ids may be null; other columns are ignored.
    Of a very long paragraph all words count.
    """
    model, names, least = train(docs.sparkSession)
    runs = _runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), needed_words(least_shared))

    def share(template: str) -> Column:
        own = F.array(*map(F.lit, template_words(template)))
        return F.size(F.array_intersect(own, F.col("words"))) / F.size(own)

    shares = F.array(*[F.greatest(*map(share, list_), F.lit(0.0)) for list_ in TEMPLATES.values()])
    close = _once(runs, "shares", shares).where(F.array_max("shares") >= least_shared)
    scored = model.transform(_with_grams(close)).withColumn("p", vector_to_array("probability")).withColumn("k", F.col("prediction").cast("int"))
    found = scored.withColumn("family", F.element_at(F.array(*map(F.lit, names)), F.col("k") + 1)).withColumn("probability", F.element_at("p", F.col("k") + 1))
    found = found.where((F.col("k") > 0) & (F.col("probability") >= least)).withColumn("shared", F.get("shares", F.col("k") - 1)).where(F.col("shared") >= least_shared)
    found = found.select("id", "text_hash", "start", "size", "long", "family", "probability", "shared", "paragraph")
    run = F.struct("long", (-F.col("shared")).alias("unshared"), "size", "start")
    taken = _apart(F.array_sort(F.collect_set(run).over(Window.partitionBy("id", "text_hash"))))
    found = found.withColumn("run", run).withColumn("taken", taken).where(F.array_contains("taken", F.col("run")))
    return found.select(F.col("id").alias(id_col), F.col("start").alias("paragraph_no"), "family", "probability", "shared", "paragraph")

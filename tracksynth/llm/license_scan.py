"""Finds licence notices in texts by comparing word pairs with licence templates.

Every line and every paragraph of a text is normalised to its words. The Dice
coefficient of its set of word pairs and a template's tells how alike they
are; a template whose size alone rules out the wanted likeness is not compared.
What is left of the text is searched for notices with other words around them, in
windows as long as the template, where the text has one of the words that no
likeness can do without.
All of it is Spark's own functions within one row: nothing is shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables

#: Common notices, as they stand in source files and below texts.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "bsd-3-clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0-header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": "Released under the MIT License.",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def word_pairs(text: str) -> list[str]:
    found = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(found, found[1:])})


def _words(unit: Column) -> Column:
    return F.array_remove(F.split(F.lower(unit), BETWEEN_WORDS), "")


def _pairs(found: Column) -> Column:
    firsts, seconds = F.slice(found, 1, F.size(found) - 1), F.slice(found, 2, F.size(found) - 1)
    return F.array_distinct(F.zip_with(firsts, seconds, lambda a, b: F.concat_ws(" ", a, b)))


def _needed(pairs: list[str], least: float) -> set[str]:
    """Words of which a window of a template's length has one, or it isn't alike enough.

    It can lack only so many of the template's pairs. Of one more than that, the longest
    as they are the rarest, one has to be there, and with it the longer word of the pair."""
    enough = len(pairs) - math.ceil(least * len(pairs) / (2 - least)) + 1
    return {max(p.split(), key=len) for p in sorted(pairs, key=lambda p: (-len(p), p))[:enough]}


def _has_one(found: str, words: set[str]) -> Column:
    return F.arrays_overlap(found, F.array(*map(F.lit, sorted(words))))


def _within(found: str, templates: dict[str, str], sets: dict[str, list[str]], least: float) -> Column:
    """The likest window of the words ``found`` for each template that has one alike enough."""
    best, needed = [], {name: _needed(own, least) for name, own in sets.items()}
    for turn, name in enumerate(sorted(sets)):
        length, own = len(re.findall(r"[^\W_]+", templates[name])), F.array(*map(F.lit, sets[name]))

        def window(i: Column) -> Column:
            part = F.slice(F.col(found), i, length)
            pairs = _pairs(part)
            score = 2.0 * F.size(F.array_intersect(pairs, own)) / (F.size(pairs) + len(sets[name]))
            return F.struct(
                score.alias("score"), F.lit(-turn).alias("turn"), (-i).alias("place"), F.lit(name).alias("license"),
                F.array_join(part, " ").alias("words"), (i + length).alias("end"),
            )

        last = F.size(found) - length + 1
        windows = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), window)
        best.append(F.when((last > 0) & _has_one(found, needed[name]), F.array_max(windows)))
    alike = F.filter(F.array(*best), lambda m: m["score"] >= least)
    return F.when(_has_one(found, set().union(*needed.values())), alike)


def _apart(alike: str) -> Column:
    """Those windows that overlap no likelier one, in the order of the text."""

    def alone(m: Column) -> Column:
        return ~F.exists(alike, lambda o: (o > m) & (-o["place"] < m["end"]) & (-m["place"] < o["end"]))

    placed = F.transform(F.filter(alike, alone), lambda m: F.struct((-m["place"]).alias("place"), m["license"].alias("license"), m["score"].alias("score"), m["words"].alias("words")))
    return F.transform(F.array_sort(placed), lambda m: F.struct(m["license"].alias("license"), m["score"].alias("score"), m["words"].alias("words")))


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Adds ``licenses``: each notice found, as (license, score, words).

    A line or paragraph matches the template with the highest Dice coefficient,
    if that is ``least`` or more; among equals the first name by alphabet. A
    notice that stands alone in its paragraph is told once. After these, in the
    order of the text, come notices within other words, each licence once. Null and empty
    texts have no notices. Templates need two words at least. A column of the
    same name is replaced; other columns and repeated rows are left alone.
    """
    sets = {name: word_pairs(text) for name, text in templates.items()}
    bounds = {name: (len(s) * least / (2 - least), len(s) * (2 - least) / least) for name, s in sets.items()}
    low, high = min(b[0] for b in bounds.values()), max(b[1] for b in bounds.values())

    def best(unit: Column) -> Column:
        """The likest template of a (words, pairs)."""
        found, size = unit["pairs"], F.size(unit["pairs"])
        scores = [
            F.when(
                size.between(*bounds[name]),
                F.struct(
                    (2.0 * F.size(F.array_intersect(found, F.array(*map(F.lit, sets[name])))) / (size + len(sets[name]))).alias("score"),
                    F.lit(-i).alias("turn"),
                    F.lit(name).alias("license"),
                ),
            )
            for i, name in enumerate(sorted(sets))
        ]
        top = F.array_max(F.array(*scores))
        return F.struct(top["license"].alias("license"), top["score"].alias("score"), F.array_join(unit["words"], " ").alias("words"))

    text = F.coalesce("text", F.lit(""))
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: F.instr(F.trim(p), "\n") > 0)
    units = "units"
    while units in docs.columns:
        units += "_"
    paired = F.transform(units, lambda w: F.struct(w.alias("words"), _pairs(w).alias("pairs")))
    return (
        docs.withColumn(units, F.transform(F.concat(F.split(text, "\n"), paragraphs), _words))
        # A repeated pair makes the set smaller than the words, never larger.
        .withColumn(units, F.filter(units, lambda w: F.size(w) > low))
        .withColumn(units, F.filter(paired, lambda u: F.size(u["pairs"]).between(low, high)))
        .withColumn("licenses", F.filter(F.transform(units, best), lambda m: m["score"] >= least))
        # The text's words, with a bar in place of what has been found.
        .withColumn(units, F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), BETWEEN_WORDS, " ")), F.lit(" ")))
        .withColumn(units, F.aggregate("licenses", F.col(units), lambda rest, m: F.replace(rest, F.concat(F.lit(" "), m["words"], F.lit(" ")), F.lit(" | "))))
        .withColumn(units, F.split(F.trim(units), " "))
        .withColumn(units, _within(units, templates, sets, least))
        .withColumn("licenses", F.when(F.col(units).isNull(), F.col("licenses")).otherwise(F.concat("licenses", _apart(units))))
        .drop(units)
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan(tables.read(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("licenses").cast("long").alias("n_notices"), "licenses"
    )

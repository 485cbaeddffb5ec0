"""Licence notices in text, by how many word pairs a passage shares with a template.

Passages and templates are compared as sets of neighbouring words in lower case,
across line ends and inside of longer lines.  The Dice coefficient of two sets,
twice the shared pairs over the sum of both sizes, can only reach the threshold
if most of the template's pairs are there, so nearly all texts are left out by
the words they have alone.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recsmith.llm.tables import saved

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_GNU = {
    "only": "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, version {version}.",
    "or-later": "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version.",
}
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", "2.0", "2"),
    ("GPL", "GNU General Public License", "3.0", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3.0", "3"),
    ("AGPL", "GNU Affero General Public License", "3.0", "3"),
]

#: Short notices, file headers and conditions as authors put them into a text, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", _MIT),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    *((f"{short}-{version}-{kind}", _GNU[kind].format(name=name, version=number)) for short, name, version, number in _GNU_LICENSES for kind in _GNU),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]


def words_of(text: Column) -> Column:
    """Words of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _may_match(words: Column, known: list[tuple[set, int]]) -> Column:
    """Whether ``words`` are enough for the needed pairs of any template (pairs,
    needed).  A pair has two words, so a text with the needed pairs has words that
    stand in twice as many, counted word by word."""
    uses = [Counter(w for pair in pairs for w in pair) for pairs, _ in known]

    def enough(present: Column) -> Column:
        out = F.lit(False)
        for count, (_, need) in zip(uses, known):
            # words of equally many pairs are counted at once
            levels = [(n, sorted(w for w in count if count[w] == n)) for n in sorted(set(count.values()))]
            out = out | (sum((F.size(F.array_intersect(present, F.lit(ws))) * n for n, ws in levels), F.lit(0)) >= 2 * need)
        return out

    # inside of the function the text's words are not split again for every template
    return F.exists(F.array(F.array_intersect(words, F.lit(sorted(set().union(*uses))).cast("array<string>"))), enough)


def _passages(hits: Column, size: Column, most: Column) -> Column:
    """For each of a template's pairs in a text (at, before: where it last stood)
    the closest passage that begins there, as (dice, end, shared, start)."""

    def closest(i: Column) -> Column:
        start = F.get(hits, i - 1)["at"]

        def longer(acc: Column, hit: Column) -> Column:
            shared = acc["shared"] + (hit["before"] < start).cast("int")
            foreign = hit["at"] - start - acc["hits"]
            dice = F.lit(2.0) * shared / (shared + foreign + size)
            here = F.struct(dice.alias("dice"), (-hit["at"]).alias("end"), shared.alias("shared"))
            return F.struct((acc["hits"] + 1).alias("hits"), shared.alias("shared"), F.greatest(acc["best"], here).alias("best"))

        none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("end"), F.lit(0).alias("shared"))
        zero = F.struct(F.lit(0).alias("hits"), F.lit(0).alias("shared"), none.alias("best"))
        near = F.filter(F.slice(hits, i, most), lambda hit: hit["at"] < start + most)
        return F.aggregate(near, zero, longer, lambda acc: F.struct(acc["best"]["dice"].alias("dice"), (-acc["best"]["end"]).alias("end"), acc["best"]["shared"].alias("shared"), start.alias("start")))

    return F.transform(F.sequence(F.lit(1), F.size(hits)), closest)


def _apart(found: Column) -> Column:
    """Passages, best first, without those that overlap a better one that stays."""
    none = F.slice(found, 1, 0)
    return F.aggregate(found, none, lambda kept, x: F.when(F.exists(kept, lambda y: (x["start"] <= y["end"]) & (y["start"] <= x["end"])), kept).otherwise(F.concat(kept, F.array(x))))


def _line(text: Column, word: Column) -> Column:
    """Number of the line that has a text's word of this index."""
    counts = F.transform(F.split(text, "\n"), lambda line: F.size(words_of(line)))
    zero = F.struct(F.lit(0).alias("words"), F.lit(1).alias("line"))
    return F.aggregate(counts, zero, lambda acc, n: F.struct((acc["words"] + n).alias("words"), (acc["line"] + (acc["words"] + n <= word).cast("int")).alias("line")))["line"]


def scan(docs: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, line, license, dice) for every passage of ``docs`` (doc_id, text)
    that is at least ``threshold`` alike to a template (license, text); ``line``,
    from 1, is where it begins.  Pairs that the template lacks count as often as
    they occur.  Of overlapping passages the one that shares most pairs counts,
    then the closest, then the first by name.  The templates are few."""
    known, rows = [], []
    for k, (license, words) in enumerate(templates.select("license", words_of(F.col("text"))).collect()):
        pairs = set(zip(words or [], (words or [])[1:]))
        if pairs:
            known.append((pairs, math.ceil(threshold / (2 - threshold) * len(pairs) - 1e-9)))
            most = int((2 - threshold) / threshold * max(len(pairs), len(words) - 1) + 1e-9)
            rows += [(license, k, len(pairs), known[-1][1], most, i, *pair) for i, pair in enumerate(sorted(pairs))]
    spark = docs.sparkSession
    table = spark.createDataFrame(rows, "license string, template int, size int, need int, most int, pair int, first string, second string")

    likely = docs.select("doc_id", "text").where(_may_match(words_of(F.col("text")), known))
    likely = saved(likely.withColumn("row", F.monotonically_increasing_id()), "likely")
    words = likely.select("row", words_of(F.col("text")).alias("words"))
    pairs = words.select("row", F.posexplode(F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("second"))).alias("at", "two"))
    hits = pairs.select("row", "at", "two.first", "two.second").join(F.broadcast(table), ["first", "second"])
    before = F.coalesce(F.lag("at").over(Window.partitionBy("row", "template", "pair").orderBy("at")), F.lit(-1))
    hits = hits.repartition("row", "template").withColumn("before", before)
    by = ["row", "template", "license", "size", "need", "most"]
    hits = hits.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("at", "before"))).alias("hits"), F.count(F.when(F.col("before") < 0, 1)).alias("shared")).where("shared >= need")
    found = hits.select("row", "license", F.explode(_passages(F.col("hits"), F.col("size"), F.col("most"))).alias("p")).where(F.col("p.dice") >= threshold)
    # of passages with the same end only the best can stay
    rank = F.struct((-F.col("p.shared")).alias("less"), (-F.col("p.dice")).alias("far"), "license", F.col("p.start").alias("start"), F.col("p.end").alias("end"))
    best = found.groupBy("row", F.col("p.end")).agg(F.min(rank).alias("best")).groupBy("row").agg(F.sort_array(F.collect_list("best")).alias("found"))
    kept = best.select("row", F.explode(_apart(F.col("found"))).alias("p")).join(likely, "row")
    return kept.select("doc_id", _line(F.col("text"), F.col("p.start")).alias("line"), "p.license", (-F.col("p.far")).alias("dice"))

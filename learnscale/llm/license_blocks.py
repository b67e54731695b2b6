"""License notices in texts: known phrases, and an exact set-similarity join with notice templates.

A text block is any run of words a quarter longer than the template, whatever lines it stands on. It matches if it holds at
least a given share of the template's different words. Words are ordered by how many texts hold them, rare ones first. A
block can only reach the share if the rarest word it shares with the template is among the template's first words in that
order, if it has enough words, and if it holds enough of the template's later words. Only the surroundings of such rare
words are looked at, and blocks are compared where all three filters pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnscale.llm.text import words_column

CONTAINMENT = 0.8
#: Length of a block in lengths of the template.
LONGER = 1.25

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The wording of common licenses, and notices as projects and publishers put them below a text, with the license of each.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its "
    "contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "bsd-3-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
    "the above copyright notice and this permission notice appear in all copies.": "isc",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License, or (at your option) any later version.": "gpl-3.0",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation; either version 2 of the License, or (at your option) any later version.": "gpl-2.0",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Distributed under the BSD 3-Clause License": "bsd-3-clause",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Copyright. All rights reserved": "all-rights-reserved",
}


def _places(words: Column, phrase: str, label: str) -> Column:
    parts = phrase.split()

    def begins(i: Column) -> Column:
        return reduce(and_, [F.coalesce(F.get(words, i + k) == p, F.lit(False)) for k, p in enumerate(parts)])

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), begins)
    return F.when(reduce(and_, [F.array_contains(words, p) for p in parts]), F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label"))))


def phrase_places(words: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """An array of struct(start, label), one for each place where the words of a phrase stand one after the other."""
    none = F.array().cast("array<struct<start:int,label:string>>")
    return F.concat(none, *[F.coalesce(_places(words, phrase, label), none) for phrase, label in phrases.items()])


def _table(spark: SparkSession, rows: list[tuple], *names: str) -> DataFrame:
    """A small table from literals."""
    literal = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows])
    return spark.range(1).select(F.inline(literal))


def template_matches(docs: DataFrame, key: str, text: str = "text", templates: Mapping[str, str] = TEMPLATES,
                     share: float = CONTAINMENT) -> DataFrame:
    """The licenses of which a block of a text holds at least ``share`` of a template's words: key, label, containment.

    Templates may be so alike that a block equal to one reaches the share of another. It then also needs one of the words
    that tell them apart. Rows with equal ``key`` count as one text. A null or empty text has no block.
    """
    spark = docs.sparkSession
    if not templates:
        return docs.select(key, F.lit("").alias("label"), F.lit(0.0).alias("containment")).where("false")
    parts = _table(spark, [(t, label) for t, label in templates.items()], "template", "label")
    parts = [(p.label, list(dict.fromkeys(p.w)), ceil(len(p.w) * LONGER)) for p in parts.select("label", words_column(F.col("template")).alias("w")).collect() if p.w]
    vocabulary = sorted({w for _, own, _ in parts for w in own})
    seen = F.explode(F.array_intersect(words_column(F.col(text)), F.lit(vocabulary)))
    count = {r.w: r.n for r in docs.select(seen.alias("w")).groupBy("w").agg(F.count("*").alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (count.get(w, 0), w)))}

    index, reach = [], {}
    for label, own, length in parts:
        order, needed = sorted(own, key=rank.__getitem__), max(1, ceil(share * len(own) - 1e-9))
        alike = [set(other) for name, other, _ in parts if name != label and len(set(own) & set(other)) >= needed]
        telling = [sorted(set(own) - other) for other in alike if set(own) - other] or [own]
        for i, word in enumerate(order[:len(order) - needed + 1]):
            index.append((word, label, length, len(order), needed, order[i:], telling))
            reach[word] = max(length, reach.get(word, 0))
    index_rows = _table(spark, index, "word", "label", "length", "size", "needed", "later", "telling")

    # The surroundings of rare words, as far as a block with that word can reach
    rare = F.create_map(*[F.lit(x) for pair in reach.items() for x in pair])
    words = docs.select(key, words_column(F.col(text)).alias("words")).where(F.arrays_overlap("words", F.lit(sorted(reach))))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"), F.element_at(rare, w).alias("reach"))), lambda h: h["reach"].isNotNull())

    def surroundings(h: Column) -> Column:
        first = F.greatest(h["at"] - h["reach"] + 1, F.lit(0))
        return F.struct(h["word"].alias("word"), F.slice("words", first + 1, h["at"] - first + h["reach"]).alias("near"))

    around = F.transform(hits, surroundings)
    near = words.select(key, F.inline(F.array_distinct(around)))
    pairs = near.join(F.broadcast(index_rows), "word").where(
        (F.size("near") >= F.col("needed")) & (F.size(F.array_intersect("later", "near")) >= F.col("needed")))

    def held(start: Column) -> Column:
        block = F.slice("near", start, F.col("length"))
        told = F.forall("telling", lambda t: F.arrays_overlap(t, block))
        return F.when(told, F.size(F.array_intersect("later", block))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("length") + 1, F.lit(1)))
    best = pairs.select(key, "label", "needed", "size", F.array_max(F.transform(starts, held)).alias("n")).where("n >= needed")
    return best.groupBy(key, "label").agg(F.max(F.col("n") / F.col("size")).alias("containment"))

"""License notices in documents, found by phrases and by a set-similarity join.

A few license names are looked for word by word. Whole notices are often
reworded or broken up, so they are found by how many of a template's different
words a block of text contains. Blocks are twice as long as the template and
overlap by half, so every notice lies whole in one of them.

The join is exact. Words are ordered by their count over all documents, rarest
first. A block that contains enough of a template must share one of the
template's rarest words (prefix filter), hold enough known words (length
filter) and have enough of them left after the first shared one (positional
filter). Only pairs that pass are compared in full. Documents without any of
the rarest words are never cut into blocks. All of it runs on built-in Spark
functions.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsnap.functions.handles import ascii_lower

# Names that stand for a license wherever their words follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual notices, as their licenses recommend them.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
CONTAINMENT = 0.9

# Words are runs of letters, digits and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """The words of a text in lower case, joined by single spaces."""
    return F.btrim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _template_words(text: str) -> list[str]:
    return re.sub(BETWEEN_WORDS, " ", text.lower()).split()


def find_license_notices(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    containment: float = CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row with the license names and notices of its text.

    Returns ``doc_id``, ``n_words``, ``phrases`` (every place of a name, in
    order), ``first_word`` and ``last_word`` (smallest and largest start of
    those places, counted in words from 0; null without any) and ``notices``:
    an array of structs with ``label``, ``first_word`` and ``n_words`` of the
    block, and ``share``, the part of the template's different words that the
    block contains, ``containment`` at least.

    ``notices`` are pairs of label and text. They are compared as a small
    table on every executor, which suits thousands of them.

    A null or blank text has no words. Null and repeated ids are fine: the
    result depends on the text alone. Other columns are ignored, whatever
    their names. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_column].alias("doc_id"), _words(docs[text_column]).alias("words"))
    one_word = F.explode(F.split("words", " ")).alias("word")

    # Count the templates' words over all documents and order them, rarest first.
    templates = [(label, _template_words(text)) for label, text in notices]
    known = sorted({w for _, words in templates for w in words})
    vocabulary = spark.createDataFrame([(w,) for w in known], "word string")
    counted = texts.select(one_word).join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}
    rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}

    index, rare = [], set()
    for number, (label, words) in enumerate(templates):
        ranks = sorted({rank[w] for w in words})
        needed = max(1, math.ceil(containment * len(ranks) - 1e-9))
        for place, value in enumerate(ranks[: len(ranks) - needed + 1]):
            index.append((value, 1 << (len(words) - 1).bit_length(), number, label, place, needed, ranks))
            rare.add(value)
    index = spark.createDataFrame(
        index, "rank int, width int, template int, label string, place int, needed int, ranks array<int>"
    )
    ordered = spark.createDataFrame(list(rank.items()), "word string, rank int")

    # Cut documents that hold a rare word into blocks, and keep the known words of each.
    rare_words = F.array(*[F.lit(w).cast("string") for w in rank if rank[w] in rare])
    digest = F.xxhash64("words").alias("digest")
    held = (
        texts.where(F.arrays_overlap(F.split("words", " "), rare_words))
        .select("doc_id", digest, F.posexplode(F.split("words", " ")).alias("at", "word"))
        .join(F.broadcast(ordered), "word")
    )
    widths = sorted({1 << (len(words) - 1).bit_length() for _, words in templates})
    spans = [F.struct(F.lit(w).alias("width"), (F.floor(F.col("at") / w) - back).alias("block")) for w in widths for back in (0, 1)]
    blocks = (
        held.select("doc_id", "digest", "rank", F.inline(F.array(*spans)))
        .where("block >= 0")
        .groupBy("doc_id", "digest", "width", "block")
        .agg(F.sort_array(F.collect_set("rank")).alias("held"))
    )

    left = F.least(F.size("held") - F.col("at"), F.size("ranks") - F.col("place"))
    shared = F.size(F.array_intersect("held", "ranks"))
    found = (
        blocks.select("*", F.posexplode("held").alias("at", "rank"))
        .join(F.broadcast(index), ["width", "rank"])
        .where((F.size("held") >= F.col("needed")) & (left >= F.col("needed")))
        .where(shared >= F.col("needed"))
        .groupBy("doc_id", "digest")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.struct(
                        "label",
                        (F.col("block") * F.col("width")).alias("first_word"),
                        (F.col("width") * 2).alias("n_words"),
                        (shared / F.size("ranks")).alias("share"),
                    )
                )
            ).alias("notices")
        )
    )

    # The names need no join: they are read off each text.
    pattern = "(?<![^ ])(?:" + "|".join(sorted(phrases, key=len, reverse=True)) + ")(?![^ ])"
    has_name = reduce(or_, [F.col("words").contains(p) for p in phrases])
    places = F.when(has_name, F.regexp_extract_all("words", F.lit(pattern), F.lit(0)))
    around = F.when(F.size("phrases") > 0, F.split("words", pattern))
    named = (
        texts.select(
            "doc_id",
            digest,
            F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).alias("n_words"),
            F.coalesce(places, F.array().cast("array<string>")).alias("phrases"),
            "words",
        )
        .withColumn("around", around)
        .select(
            "doc_id",
            "digest",
            "n_words",
            "phrases",
            _spaces(F.element_at("around", 1)).alias("first_word"),
            (
                F.col("n_words") - _spaces(F.element_at("around", -1)) - _spaces(F.try_element_at("phrases", F.lit(-1))) - 1
            ).alias("last_word"),
        )
    )
    same = named.doc_id.eqNullSafe(found.doc_id) & (named.digest == found.digest)
    notices_found = F.coalesce(found.notices, F.array().cast(found.schema["notices"].dataType)).alias("notices")
    return named.join(found, same, "left").select(
        named.doc_id, "n_words", "phrases", "first_word", "last_word", notices_found
    )

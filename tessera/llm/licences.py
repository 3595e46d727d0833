"""Licence notices in texts: fixed phrases, and an exact set-similarity join with known notices.

A text is cut into overlapping blocks of words, so that any run of up to half a block lies whole in one of them. A notice
is found in a block that holds at least the share ``least`` of its tokens, which are its different pairs of neighbouring
words. Of a block, only tokens that some notice has count, ordered from the rarest to the most frequent in all blocks. Two
sets that overlap in ``need`` tokens then share one among all but the last ``need - 1`` tokens of each (prefix), a block
has ``need`` tokens at least (length), and so many remain from the shared one on in both sets (position). Only pairs that
pass all three are compared.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.iterative import materialize
from tessera.sources.tables import read_table

#: What stands between words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A label for each phrase whose words stand one after another.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Labels and texts of common notices. Long ones are represented by their opening or most telling sentence.
NOTICES = [
    ("mit", "released under the MIT license"),
    ("mit", "licensed under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or any later "
            "version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
SHORTEST_BLOCK = 16


def _words(text: str) -> list[str]:
    return [w for w in re.split(GAP, text.lower()) if w]


def _places(words: Column, phrases: dict[str, str]) -> Column:
    """``(start, label)`` of every place where the words of a phrase stand one after another."""
    def at(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in phrases.items():
            first, *rest = _words(phrase)
            here = word == first
            for k, other in enumerate(rest, 1):
                here = here & (F.get(words, i + k) == other)
            found = F.when(here, label).otherwise(found)
        return F.when(found.isNotNull(), F.struct(i.cast("long").alias("start"), found.alias("label")))

    return F.array_compact(F.transform(words, at))


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  least: float = 0.9, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, n_words, places, notices)`` for every row; words are counted from 0.

    ``places`` holds ``(start, label)`` of each phrase, and ``notices`` ``(label, start, share)`` of each block with at
    least the share ``least`` (over 0) of a notice's tokens; ``start`` is the block's first word. Case doesn't matter.
    A null text counts as empty, and such texts have no words and empty lists. Repeated rows and null keys stay
    as they are. Other columns are ignored.
    """
    spark, known = docs.sparkSession, {}
    for label, notice in notices:
        words = _words(notice)
        own = {f"{a} {b}" for a, b in zip(words, words[1:])}
        size = max(SHORTEST_BLOCK, 1 << (len(words) - 1).bit_length())
        known.setdefault(size, []).append((label, own, math.ceil(least * len(own) - 1e-9)))
    tokens = {size: set().union(*(own for _, own, _ in group)) for size, group in known.items()}
    first, second = (sorted({t.split()[i] for own in tokens.values() for t in own}) for i in (0, 1))

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAP), "")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), words.alias("words"))
    follower = lambda i: F.get("words", i + 1)
    # only neighbours that may form a token are joined
    rows = rows.withColumn("pairs", F.transform("words", lambda w, i: F.when(
        w.isin(first) & follower(i).isin(second), F.concat(w, F.lit(" "), follower(i)))))

    def blocks(size: int) -> Column:
        shared = F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / size).cast("int")), lambda b: F.struct(
            F.lit(size).alias("size"), (b * size).cast("long").alias("start"),
            F.array_intersect(F.lit(sorted(tokens[size])), F.slice("pairs", b * size + 1, F.lit(2 * size - 1))).alias("tokens")))
        return F.filter(shared, lambda b: F.size(b["tokens"]) >= min(need for _, _, need in known[size]))

    found = F.when(F.size("words") > 0, F.concat(*map(blocks, known)))
    # written once: both the counts and the join start from here, and the row numbers have to stay
    parts = materialize(rows.select("row", "key", F.size("words").cast("long").alias("n_words"),
                                    _places(F.col("words"), phrases).alias("places"), found.alias("blocks")))
    sets = parts.select("row", F.explode("blocks").alias("b")).select("row", "b.*")
    # at most one count for each token of the notices
    counts = {r[0]: r[1] for r in sets.select(F.explode("tokens").alias("token")).groupBy("token").count().collect()}
    rarest = lambda tokens: sorted(tokens, key=lambda t: (counts.get(t, 0), t))

    order = F.lit(None).cast("array<string>")
    prefixes = []
    for size, group in known.items():
        order = F.when(F.col("size") == size, F.lit(rarest(tokens[size]))).otherwise(order)
        for label, own, need in group:
            own = rarest(own)
            prefixes += [F.struct(F.lit(size).alias("size"), F.lit(own[i]).alias("token"), F.lit(i).alias("i"),
                                  F.lit(label).alias("label"), F.lit(own).alias("own"), F.lit(need).alias("need"))
                         for i in range(len(own) - need + 1)]
    # a row for each prefix token of the given notices
    probes = F.broadcast(spark.range(1).select(F.inline(F.array(*prefixes))))
    sets = sets.withColumn("tokens", F.array_intersect(order, "tokens"))
    behind = F.least(F.size("own") - F.col("i"), F.size("tokens") - F.col("j"))
    pairs = (sets.select("*", F.posexplode("tokens").alias("j", "token")).join(probes, ["size", "token"])
             .filter((F.size("tokens") >= F.col("need")) & (F.col("j") <= F.size("tokens") - F.col("need"))
                     & (behind >= F.col("need"))))
    overlap = F.size(F.array_intersect("own", "tokens"))
    matches = (pairs.withColumn("overlap", overlap).filter("overlap >= need")
               .groupBy("row", "label", "start").agg(F.max(F.col("overlap") / F.size("own")).alias("share"))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "start", "share"))).alias("notices")))
    none = F.array().cast("array<struct<label:string,start:bigint,share:double>>")
    return parts.join(matches, "row", "left").select(F.col("key").alias(key), "n_words", "places",
                                                     F.coalesce("notices", none).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document. ``score`` is the largest share of a notice that a block holds, 1 where a phrase
    stands, and 0 where nothing is found."""
    found = find_licences(read_table(spark, data_dir, "documents"))
    named = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        named(F.col("places.label")).alias("base_labels"),
        named(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))

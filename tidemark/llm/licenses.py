"""Finding license notices in texts, with DataFrame functions only."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import table_path

# Notices as their licenses word them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("MIT", "Released under the MIT License"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS"),
]
WORDS = 5
BANDS = 10
STRETCH = 512
CONTAINED = 0.8


def _shingles(text: Column) -> Column:
    """Hashes of every ``WORDS`` neighbouring words, in text order.  Words are
    runs of a-z and 0-9 of the lower-cased text.  The words are bound once by
    the outer ``transform``, not split again for every shingle."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", " ")), " ")

    def hashes(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - WORDS), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WORDS)]))
        return F.when(F.size(w) >= WORDS, each).otherwise(F.array().cast("array<bigint>"))

    return F.get(F.transform(F.array(words), hashes), F.lit(0))


def _band_masks() -> list[int]:
    """One random mask of 63 bits per band, from the hash of its number."""
    return [int.from_bytes(hashlib.sha256(str(b).encode()).digest()[:8], "big") >> 1 for b in range(BANDS)]


def _bands(shingles: Column) -> Column:
    """Per window of two neighbouring shingles, the smallest of them in every
    band: each band compares the hashes after flipping bits of its own.

    Two sets that share one of two shingles agree in a band with probability
    1/2.  So a text with a notice of a single shingle, which lies in two
    windows, misses all bands with probability 2 ** -(2 * BANDS), one in a
    million; longer notices have whole windows in common and cannot be missed."""

    def window(h: Column, i: Column) -> Column:
        after = F.coalesce(F.get(shingles, i + 1), h)
        return F.array(*[F.least(h.bitwiseXOR(F.lit(m)), after.bitwiseXOR(F.lit(m))) for m in _band_masks()])

    return F.transform(shingles, window)


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The notices that each document holds: doc_id, license, containment
    (share of the notice's five-word shingles, at least 0.8) and first_word
    (where it begins, about).

    Texts are cut into stretches that overlap by the longest notice, so a row
    stays small however long its text is.  Windows of a stretch retrieve
    notices by MinHash bands; the exact share of shingles around the window
    decides.  The table of notices is given by the caller and broadcast; it
    does not grow with the documents.  Null, empty and very short texts have no
    notices, and repeated rows give one row per document and license.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices, "license string, notice string")
    known = known.select("license", _shingles(F.col("notice")).alias("notice")).filter(F.size("notice") > 0)
    lookup = known.select("license", "notice", F.explode(F.array_distinct(F.flatten(_bands(F.col("notice"))))).alias("band"))
    held = lookup.agg(F.max(F.size("notice")).alias("most"), F.collect_set("band").alias("bands")).first()
    most, bands = held["most"] or 1, F.lit(held["bands"]).cast("array<bigint>")

    def stretch(begin: Column) -> Column:
        first = F.greatest(begin - most, F.lit(0))
        return F.struct(first.alias("first"), F.slice(F.col("shingles"), first + 1, F.lit(STRETCH + 2 * most)).alias("part"))

    rows = docs.select("doc_id", _shingles(F.col("text")).alias("shingles")).filter(F.size("shingles") > 0)
    cuts = F.transform(F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(STRETCH)), stretch)
    parts = rows.select("doc_id", F.explode(cuts).alias("s")).select("doc_id", "s.first", "s.part")
    parts = parts.withColumn("windows", _bands(F.col("part"))).filter(F.arrays_overlap(F.flatten("windows"), bands))
    each = parts.select("doc_id", "first", "part", F.posexplode("windows").alias("start", "window")).filter(F.arrays_overlap("window", bands))
    met = each.select("doc_id", "first", "part", "start", F.explode("window").alias("band")).join(F.broadcast(lookup), "band")
    begin = F.greatest(F.col("start") - F.size("notice"), F.lit(0))
    around = F.slice("part", begin + 1, 2 * F.size("notice") + 2)
    share = F.size(F.array_intersect("notice", around)) / F.size(F.array_distinct("notice"))
    place = F.col("first") + begin + F.array_min(F.transform("notice", lambda h: F.when(
        F.array_position(around, h) > 0, F.array_position(around, h)).cast("int"))) - 1
    found = met.select("doc_id", "license", share.alias("containment"), place.alias("first_word"))
    return found.filter(F.col("containment") >= CONTAINED).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in every document of the table."""
    return scan_licenses(spark.read.parquet(table_path(base_dir, "documents")))

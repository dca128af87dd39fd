"""Scan of documents for licence notices.

Notices and texts are compared as sets of five-word shingles. A text is cut into overlapping
windows, twice as long as the notices sought in them, so that a notice lies whole in one of them.
Windows retrieve notices by MinHash: of a window and a notice in it at least a sixth of the
joint shingles is shared, so one of 40 one-row bands agrees with a chance over 99.9%.
Retrieved notices are then verified by the exact share of their shingles in the window. Some
notices differ in a word only, as those of GPL and LGPL: of these, a window keeps the one whose
own wording it holds.

A notice that may lack a quarter of its shingles still shows one of any quarter and one more. So
only windows that hold one of these telling shingles are hashed; no other can match. Each window
is cut out by itself and long texts are taken in parts, so the time grows with the length of a
text, also where notices fill it. All of it is built-in functions, and only such windows leave the
scan, so a hot source or a notice in every document adds rows in proportion and no large group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BANDS = 40
SHINGLE = 5
PART = 1 << 14  # shingles, a power of two

# Short notices and opening passages, as their publishers word them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Library General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
]


def with_shingles(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``grams``, the hashes of all shingles of ``text`` in order. Words are runs of
    letters and digits in lower case; a text of fewer than five words has no shingle."""
    # The words are bound to a lambda variable: as a column they would be split again for each shingle.
    return df.withColumn("grams", F.expr(rf"""
        transform(array(array_remove(split(lower(`{text}`), '[^\\p{{L}}\\p{{N}}]+'), '')), w ->
            CASE WHEN size(w) >= {SHINGLE} THEN transform(sequence(0, size(w) - {SHINGLE}), i ->
                xxhash64(w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])) ELSE array() END)[0]"""))


def bands(grams: str) -> Column:
    """One number for each band: the band and the lowest hash of the shingles under its hash function."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(grams, lambda g: F.xxhash64(g, band)))))


def rivals(license: str, sought: list[int], notices: list) -> list[tuple[list[int], list[int]]]:
    """For each notice of another licence that shares half of the shingles ``sought``: those only in
    ``sought``, and those only in the other."""
    own = set(sought)
    return [(sorted(own - set(r.sought)), sorted(set(r.sought) - own)) for r in notices
            if r.license != license and 2 * len(own & set(r.sought)) >= len(own)]


def any_of(value: str, numbers: set[int]) -> str:
    """SQL that tells whether ``value`` is one of ``numbers``."""
    listed = (f"{n}L" if n > -2**63 else "-9223372036854775807L - 1L" for n in sorted(numbers))
    return f"{value} IN ({', '.join(listed)})"


def windows_to_check(telling: dict[int, set[int]]) -> str:
    """SQL for the windows of ``part`` that hold a telling shingle of a notice sought in windows of that
    width (a power of two), each as begin * 64 + the width's exponent. Both windows over a shingle are taken."""
    per_width = []
    for width, own in telling.items():
        half, power = width // 2, width.bit_length() - 1
        per_width.append(f"""flatten(transform(filter(hits, i -> {any_of('part[i]', own)}), i -> array(
            i div {half} * {half} * 64 + {power}, greatest(0L, i div {half} - 1) * {half} * 64 + {power})))""")
    everything = set().union(*telling.values())
    return f"""transform(
        array(filter(transform(part, (g, i) -> CASE WHEN {any_of('g', everything)} THEN i END), i -> i IS NOT NULL)),
        hits -> array_distinct(flatten(array({', '.join(per_width)}))))[0]"""


def license_matches(docs: DataFrame, notices: list[tuple[str, str]] | DataFrame = NOTICES, key: str = "doc_id",
                    text: str = "text", least: float = 0.75) -> DataFrame:
    """One row per document and licence found in it: ``key``, ``license``, ``containment`` (the best
    share of a notice's shingles in one window) and ``first_word`` (where the first such window
    with a match begins).

    ``notices`` are pairs of licence and text, or a table of them; whole licence texts may be among
    them. Null, empty and short texts match nothing. Rows with the same key are one document. Notices
    of fewer than five words can't be found. Other columns are ignored."""
    spark = docs.sparkSession
    if not isinstance(notices, DataFrame):
        notices = spark.createDataFrame(notices, "license string, notice string")
    known = with_shingles(notices.toDF("license", "notice"), "notice").where("size(grams) > 0")
    # Window lengths are powers of two, twice the notice's length at least.
    known = known.select("license", F.array_distinct("grams").alias("sought"),
                         F.pow(2.0, F.ceil(F.log2(F.size("grams").cast("double"))) + 1).cast("int").alias("width"))
    rows = known.collect()  # as many as there are notices
    if not rows:
        return docs.select(key, F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")).limit(0)
    telling = {}
    for r in rows:
        # A window that lacks all of these lacks too many for a match.
        telling.setdefault(r.width, set()).update(sorted(r.sought)[:int((1 - least) * len(r.sought) + 1e-9) + 1])
    known = spark.createDataFrame([(r.license, r.sought, r.width, rivals(r.license, r.sought, rows)) for r in rows],
                                  "license string, sought array<long>, width int, rivals array<struct<own: array<long>, other: array<long>>>")
    known = known.withColumn("sought_bands", bands("sought"))

    # Long texts are taken in parts. A window belongs to the part in which it begins.
    longest = max(telling)
    size = max(PART, longest)
    parts = (with_shingles(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text")
             .select("id", F.explode(F.expr(f"""transform(sequence(0, greatest(size(grams) - 1, 0) div {size}), n ->
                 named_struct('start', n * {size}, 'part', slice(grams, n * {size} + 1, {size + longest})))""")).alias("p"))
             .select("id", "p.start", "p.part"))
    windows = (parts.select("id", "start", F.explode(F.expr(f"""transform(
                   filter({windows_to_check(telling)}, w -> w div 64 < {size}),
                   w -> named_struct('begin', int(w div 64), 'width', shiftleft(1, int(w % 64)),
                                     'grams', array_distinct(slice(part, int(w div 64) + 1, shiftleft(1, int(w % 64))))))""")).alias("w"))
               .select("id", (F.col("start") + F.col("w.begin")).alias("begin"), "w.width", "w.grams")
               .withColumn("bands", bands("grams")))
    # The notices are a list that the caller gives, so their size doesn't follow the texts.
    retrieved = windows.join(F.broadcast(known), "width").where(F.arrays_overlap("bands", "sought_bands"))
    share = F.size(F.array_intersect("grams", "sought")) / F.size("sought")
    another = F.expr("""exists(transform(rivals, r -> named_struct(
        'own', size(array_intersect(grams, r.own)) / greatest(size(r.own), 1),
        'other', size(array_intersect(grams, r.other)) / greatest(size(r.other), 1))), r -> r.own < 0.5 AND r.own < r.other)""")
    return (retrieved.withColumn("containment", share).where(F.col("containment") >= least).where(~another)
            .groupBy(F.col("id").alias(key), "license")
            .agg(F.max("containment").alias("containment"), F.min("begin").alias("first_word")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return license_matches(spark.read.parquet(f"{root}/documents.parquet"))

"""Find licence phrases and notices in texts by diagonal voting over word n-grams.

Every rolling gram of a text is joined to the positions that the same words hold in
a small table of licence templates. Hits of one occurrence share the offset between
text position and template position (their diagonal), so votes are counted per
diagonal, neighbouring diagonals are merged (a word was added or left out), and a
span counts once enough of its template is covered.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases that must stand word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Standard notices, in lower case without punctuation; small edits are tolerated.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "the contents of this file are subject to the mozilla public license": "mpl",
    "this program and the accompanying materials are made available under the terms of the eclipse "
    "public license": "epl",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
    "software and accompanying documentation covered by this license": "boost",
    "permission is granted to anyone to use this software for any purpose including commercial "
    "applications and to alter it and redistribute it freely": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights": "cc0",
}

#: Terms that Creative Commons licences add to attribution: in short, in full, and as part of a label.
CC_TERMS = (("", "", ""), ("sa", "sharealike", "-sa"), ("nd", "noderivatives", "-nd"), ("nc", "noncommercial", "-nc"),
            ("nc sa", "noncommercial sharealike", "-nc-sa"), ("nc nd", "noncommercial noderivatives", "-nc-nd"))
for short, full, ending in CC_TERMS:
    NOTICES[" ".join(f"licensed under cc by {short} 4 0".split())] = f"cc-by{ending}"
    NOTICES[" ".join(f"licensed under a creative commons attribution {full} 4 0 international license".split())] = f"cc-by{ending}"
for name in ("mit", "apache", "gpl", "agpl", "lgpl", "bsd", "mpl", "epl", "isc", "zlib", "unlicense", "cc0"):
    NOTICES[f"spdx license identifier {name}"] = name

NOTICE_WORDS = 4
MAX_TEMPLATE_WORDS = 10_000


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template and gram position; at most MAX_TEMPLATE_WORDS rows, so it can be broadcast."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        exact, words = number < len(phrases), text.split()
        size = 2 if exact else NOTICE_WORDS
        for i in range(len(words) - size + 1):
            rows.append((number, label, exact, len(words) - size + 1, i, *words[i:i + size], *[None] * (4 - size)))
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"{len(rows)} template positions; at most {MAX_TEMPLATE_WORDS} can be broadcast")
    names = ("template", "label", "exact", "grams", "at", "t1", "t2", "t3", "t4")
    kinds = "template int, label string, exact boolean, grams int, at int, t1 string, t2 string, t3 string, t4 string"
    table = F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])), f"array<struct<{kinds}>>")
    return spark.range(1).select(F.inline(table)).withColumn("gram", F.xxhash64("t1", "t2"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  coverage: float = 0.7, drift: int = 3) -> DataFrame:
    """One row per input row: word count, phrase places, labels, and the best template coverage.

    Columns: the id, ``n_words``, ``n_base`` (places of the phrases), ``first_word``
    and ``last_word`` (their smallest and largest start, null without any),
    ``base_labels``, ``labels`` (phrases and notices; distinct, sorted, comma-joined),
    ``score`` (0 to 1) and ``spans`` (label, first and last word of every notice
    found). A notice counts when ``coverage`` of its grams lie on diagonals at most
    ``drift`` apart. Null and empty texts have no words; repeated rows are scanned each.
    """
    # These two capitals are the only letters outside ASCII whose lower case holds ASCII letters.
    text = F.coalesce(F.col(text_col), F.lit(""))
    for capital, other in (("\u0130", "\u0131"), ("\u212a", "\u0138")):
        text = F.replace(text, F.lit(capital), F.lit(other))
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.array_remove(F.split(F.lower(text), SEPARATORS), "").alias("w"))
    size = F.size("w")
    after = [F.slice("w", i, F.greatest(size, F.lit(1))) for i in (2, 3, 4)]
    grams = words.select("row", "id", size.cast("long").alias("n_words"),
                         F.posexplode_outer(F.arrays_zip("w", *after)).alias("pos", "g"))
    grams = grams.select("row", "id", "n_words", "pos",
                         *[F.col("g")[str(i) if i else "w"].alias(f"w{i + 1}") for i in range(4)])
    table = F.broadcast(_templates(docs.sparkSession, phrases, notices))
    same = (F.xxhash64("w1", "w2") == F.col("gram")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2")) & (
        F.col("exact") | ((F.col("w3") == F.col("t3")) & (F.col("w4") == F.col("t4"))))
    # The first word's row stays without a hit, so that every document keeps its word count.
    hits = grams.join(table, same, "left").where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))

    keys = ["row", "id", "n_words", "template", "label", "exact", "grams"]
    diagonals = hits.groupBy(*keys, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.count("template").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    along = Window.partitionBy("row", "template").orderBy("diagonal", "first")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > drift)
    merged = diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("span", F.sum("new").over(along)) \
        .groupBy(*keys, "span").agg(F.sum("votes").alias("votes"), F.min("first").alias("first"),
                                    F.max("last").alias("last"))
    share = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    found = F.col("template").isNotNull() & F.when(F.col("exact"), F.col("votes") == F.col("grams")) \
        .otherwise(share >= coverage)
    base = found & F.col("exact")
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return merged.groupBy("row", "id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.when(found, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(found & ~F.col("exact"), F.struct(
            F.col("first").alias("first_word"), (F.col("last") + NOTICE_WORDS - 1).alias("last_word"), "label"))))
        .alias("spans"),
    ).withColumnRenamed("id", id_col).drop("row")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


#: The phrase columns of ``license_report``, stated directly.
LICENSE_PHRASES_SQL = r"""
WITH w AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
g AS (
  SELECT doc_id, unnest(range(len(w))) AS i, w FROM w),
p AS (
  SELECT doc_id, i, CASE
    WHEN w[i + 1] = 'mit' AND w[i + 2] = 'license' THEN 'mit'
    WHEN w[i + 1] = 'apache' AND w[i + 2] = 'license' THEN 'apache'
    WHEN w[i + 1] = 'general' AND w[i + 2] = 'public' AND w[i + 3] = 'license' THEN 'gpl' END AS label FROM g)
SELECT w.doc_id, len(w.w) AS n_words, count(p.label) AS n_base, min(p.i) AS first_word, max(p.i) AS last_word,
       coalesce(string_agg(DISTINCT p.label, ',' ORDER BY p.label), '') AS base_labels
FROM w LEFT JOIN p ON p.doc_id = w.doc_id AND p.label IS NOT NULL
GROUP BY w.doc_id, w.w
"""

"""Find license notices by diagonal voting, with DataFrame operations alone.

Every pair of neighbouring words of a document is hashed and joined with the places of
the same pair in the notices. Hits of one notice on one diagonal (place in the document
minus place in the notice) belong together; an inserted or missing word moves the rest
to a neighbouring diagonal, which is merged. A span counts by the share of the notice
that it covers.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from customer_value.sources.readers import table_path

#: Short phrases that count only in full.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may be reworded a little: opening lines of common public licenses.
NOTICES = {
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with "
    "the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's word pairs that a span holds.
COVERED = 0.7
#: Words that may be inserted or missing between two parts of a span.
SHIFT = 3


def _places(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Each word pair of each phrase and notice: as large as the given notices."""
    texts = [(re.findall(WORD, text.lower()), label, number < len(PHRASES))
             for number, (text, label) in enumerate([*PHRASES.items(), *notices.items()])]
    rows = [(label, phrase, len(words) - 1, number, at, *pair)
            for number, (words, label, phrase) in enumerate(texts) for at, pair in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "label string, phrase boolean, pairs int, template int, at int, w1 string, w2 string")
    return table.withColumn("pair", F.xxhash64("w1", "w2")).drop("w1", "w2")


def _labels(*sets: Column) -> Column:
    return F.array_join(F.array_sort(reduce(F.array_union, sets)), ",")


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License labels of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``notices`` maps texts of two words or more, such as whole licenses, to labels.

    Words are runs of letters, digits and non-ASCII characters, in lower case. A null text
    has none. Returns ``doc_id``, ``n_words``, ``n_base`` (places of the short phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, else null),
    ``base_labels``, ``labels`` (with those of the notices), and ``score`` (the largest share
    of a phrase or notice that was found, 0 if none).
    """
    docs = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text")).withColumn("key", F.xxhash64("text"))
    words = docs.select("doc_id", "key", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    pairs = words.select("doc_id", "key", F.posexplode(F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get(F.col("words"), i + 1)))).alias("place", "pair"))
    hits = pairs.join(F.broadcast(_places(docs.sparkSession, notices)), "pair")
    # One bit a template place, 64 places a row: rows that repeat a document change nothing.
    diagonals = (hits.groupBy("doc_id", "key", "template", "label", "phrase", "pairs", (F.col("place") - F.col("at")).alias("start"),
                              F.expr("at div 64").alias("part"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("seen")))
    order = Window.partitionBy("doc_id", "key", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > SHIFT, F.lit(True)) | F.col("phrase")
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy("doc_id", "key", "template", "label", "phrase", "pairs", "span", "part")
             .agg(F.min("start").alias("start"), F.bit_count(F.bit_or("seen")).alias("seen"))
             .groupBy("doc_id", "key", "template", "label", "phrase", "pairs", "span")
             .agg(F.min("start").alias("start"), (F.sum("seen") / F.first("pairs")).alias("share"))
             .where((F.col("share") == 1) | ~F.col("phrase") & (F.col("share") >= COVERED)))
    base = F.when(F.col("phrase"), F.col("start")).cast("long")
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("key").alias("found_key")).agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"), F.max("share").alias("score"))
    sizes = docs.select("doc_id", "key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key"))
    return sizes.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce(_labels("base"), F.lit("")).alias("base_labels"),
        F.coalesce(_labels("base", "all"), F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document, to sort the corpus by what it may be used for."""
    return scan_licenses(spark.read.parquet(table_path(base_dir, "documents")))

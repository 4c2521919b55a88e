"""Licence texts in documents, found through the rarest words of their key phrases.

Every licence is known by a template: a passage of its text or of its usual notice, with a key
phrase that must be there word for word. The words of the templates are counted over all
documents. The two rarest of each key phrase, those with the highest inverse document frequency,
are looked up in the documents, so no match can be missed. Their postings are intersected by
relative position, and each place found is lined up with the template. A licence is reported if
enough words agree there and the key phrase is complete.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.word_index import count_terms, count_words, intersect, postings, sent_if_small
from mercalake.session import run_folder, shared_root
from mercalake.sources.tables import read_source

# Phrases that name a licence by themselves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, words of the passage, key phrase in it.
TEMPLATES = [
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
    ("cc-by", "this work is licensed under a creative commons attribution", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
]
MIN_SHARE = 0.8


class Pattern(NamedTuple):
    label: str
    words: list[str]
    key_at: int
    key_words: int
    phrase: bool


def known_patterns() -> list[Pattern]:
    """The phrases, then the templates, as words with the place of the key phrase."""
    out = [Pattern(label, text.split(), 0, len(text.split()), True) for text, label in PHRASES.items()]
    for label, text, key in TEMPLATES:
        out.append(Pattern(label, text.split(), len(text[:text.index(key)].split()), len(key.split()), False))
    return out


def pattern_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """The patterns as a table with their number in ``pattern``."""
    rows = [F.struct(F.lit(n).alias("pattern"), *(
        (F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v)).alias(name) for name, v in p._asdict().items()))
        for n, p in enumerate(patterns)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_licenses(documents: DataFrame, patterns: list[Pattern] | None = None, text: str = "text",
                  min_share: float = MIN_SHARE) -> DataFrame:
    """Places of licence phrases and templates in documents.

    Returns the columns of ``documents`` other than the text with ``label``, ``phrase`` (true for a
    phrase that names the licence by itself), ``start`` (position of the first word) and ``share``
    of the words that agree. Equal rows of ``documents`` give each place once.
    """
    shared_root(documents.sparkSession)  # small tables are kept there between the steps
    table = pattern_table(documents.sparkSession, patterns or known_patterns())
    placed = table.select("*", F.posexplode("words").alias("place", "term"))
    counts = count_terms(documents, placed.select("term").distinct().checkpoint(), text)
    # A pattern can only be found if enough of its words occur at all. Its key phrase is complete or
    # absent, so the rarest words of that are enough.
    known = F.filter("r", lambda w: w["n"] > 0)
    least = F.when(F.col("phrase"), 1.0).otherwise(min_share)
    in_key = F.filter("r", lambda w: (w["place"] >= F.col("key_at")) & (w["place"] < F.col("key_at") + F.col("key_words")))
    first, second = F.get("k", F.lit(0)), F.coalesce(F.get("k", F.lit(1)), F.get("k", F.lit(0)))
    pairs = (placed.join(counts, "term").groupBy("pattern", "label", "words", "key_at", "key_words", "phrase")
             .agg(F.array_sort(F.collect_list(F.struct("n", "place", "term"))).alias("r"))
             .where(F.size(known) >= least * F.size("r")).withColumn("k", in_key).where(first["n"] > 0)
             .select(F.col("pattern").alias("pair"), "label", "words", "key_at", "key_words", "phrase", first["place"].alias("place"),
                     first["term"].alias("term"), second["term"].alias("term2"), (second["place"] - first["place"]).alias("gap"))).checkpoint()
    around = pairs.select("term", F.col("place").alias("before"), (F.size("words") - 1 - F.col("place")).alias("after"))
    terms = (around.unionByName(pairs.select(F.col("term2").alias("term")), allowMissingColumns=True)
             .groupBy("term").agg(F.max("before").alias("before"), F.max("after").alias("after")).checkpoint())
    named = documents.select(F.struct(*(c for c in documents.columns if c != text)).alias("doc"), F.col(text).alias("text"))
    folder = run_folder(documents.sparkSession, "license-index")
    postings(named, terms).write.parquet(f"{folder}/postings")
    found = intersect(documents.sparkSession.read.parquet(f"{folder}/postings"), pairs)
    patterns = pairs.select("pair", "label", "words", "key_at", "key_words", "phrase", "place")
    near = found.join(sent_if_small(patterns), "pair").where("ahead >= place")
    lined_up = F.slice("around", F.greatest(F.col("ahead") - F.col("place"), F.lit(0)) + 1, F.size("words"))
    key = lambda words: F.slice(words, F.col("key_at") + 1, F.col("key_words"))
    agree = F.size(F.filter(F.zip_with("lined_up", "words", lambda a, b: a.eqNullSafe(b)), lambda same: same))
    return (near.withColumn("lined_up", lined_up).where(key("lined_up") == key("words"))
            .withColumn("share", agree / F.size("words")).where(F.col("share") >= min_share)
            .select("doc", "pair", "label", "phrase", (F.col("position") - F.col("place")).alias("start"), "share")
            .distinct().select("doc.*", "label", "phrase", "start", "share"))


def scan_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``key``, ``n_words``, the phrases (``n_base`` places, ``first_word`` and
    ``last_word`` start of one, ``base_labels``), ``labels`` with those of the templates, and ``score``.

    Labels are sorted arrays. ``score`` is the largest share of a pattern found, 0 without any. NULL
    and empty texts have no words and no labels. Rows that share a key are told apart by their texts.
    """
    named = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    phrase = F.col("phrase")
    found = find_licenses(named).groupBy("key", "text_hash").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    found = found.withColumnsRenamed({"key": "_key", "text_hash": "_hash"})
    words = named.select("key", "text_hash", count_words(F.col("text")).alias("n_words"))
    none = F.array().cast("array<string>")
    return words.join(found, F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = scan_licenses(read_source(spark, tables_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})

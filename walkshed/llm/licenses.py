"""License notices in texts: short phrases and whole notices, wherever they stand and lines break.

A text holds a notice if a run of consecutive words, twice as long as the notice, has a given share of
the notice's distinct words. The search is an exact set-similarity join over overlapping blocks, one of
which holds each run: a notice's words are ordered from rare to common over all texts, and a block that
holds enough of them must have one of the first few (the prefix).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables

#: Phrase and the label it gives.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Label and wording of common license notices.
NOTICES = (
    ("all-rights-reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc0", "this work has been dedicated to the public domain under cc0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
)


def _plain(text: Column) -> Column:
    """Words of a text, each with one space before and after; null has none."""
    parted = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(parted), F.lit(" "))


def _words(plain: Column) -> Column:
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _places(plain: Column, phrase: str, label: str) -> Column:
    """Structs of the words' numbers at which ``phrase`` starts, and its label."""
    parts = phrase.split()

    def starts(words: Column) -> Column:
        same = lambda i: reduce(and_, (F.get(words, i + k) == part for k, part in enumerate(parts)))
        return F.filter(F.sequence(F.lit(0), F.size(words) - 1), same)

    # The one-element array binds the words, so that a text is parted once, and only if it has the phrase.
    texts = F.when(F.contains(plain, F.lit(f" {phrase} ")), F.array(_words(plain)))
    found = F.flatten(F.transform(F.coalesce(texts, F.array().cast("array<array<string>>")), starts))
    return F.transform(found, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def _ordered_notices(plain: DataFrame, notices: tuple[tuple[str, str], ...], share: float) -> list[tuple]:
    """Each notice with its words from rare to common in the texts, how many must match, and in how long a run."""
    vocabulary = sorted({w for _, text in notices for w in text.split()})
    held = F.array_intersect(_words(F.col("plain")), F.array(*map(F.lit, vocabulary)))
    counted = plain.select(F.explode(held).alias("word")).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in counted.collect()}  # no more rows than notices have words
    rows = []
    for label, text in notices:
        words = sorted(set(text.split()), key=lambda w: (counts.get(w, 0), w))
        rows.append((label, words, math.ceil(share * len(words) - 1e-9), 2 * len(text.split())))
    return rows


def _blocks(plain: DataFrame, size: int) -> DataFrame:
    """Blocks (id, words) of each text, of which one holds any ``size`` consecutive words."""
    cut = lambda words: F.transform(
        F.sequence(F.lit(0), F.size(words), F.lit(size)), lambda at: F.slice(words, at + 1, 2 * size)
    )
    # The one-element array binds the words, so that a text is parted once.
    return plain.select("id", F.explode(F.flatten(F.transform(F.array(_words(F.col("plain"))), cut))).alias("words"))


def _notices_held(plain: DataFrame, notices: list[tuple]) -> DataFrame:
    """Join texts (id, plain) with the notices they hold: id, labels and the largest share held."""
    # A block that holds enough words of a notice has one of its first len - need + 1 words.
    prefix = [
        (word, words[:at], label, words, need, run)
        for label, words, need, run in notices
        for at, word in enumerate(words[: len(words) - need + 1])
    ]
    schema = "word string, rarer array<string>, label string, notice array<string>, need int, run int"
    probes = plain.sparkSession.createDataFrame(prefix, schema)
    first = F.array(*(F.lit(word) for word in sorted({row[0] for row in prefix}))).cast("array<string>")
    common = lambda words: F.size(F.array_intersect(words, "notice"))
    starts = F.sequence(F.lit(1), F.size("words"))
    most = F.array_max(F.transform(starts, lambda at: common(F.slice("words", at, F.col("run")))))
    return (
        _blocks(plain, max((run for *_, run in notices), default=1))
        .withColumn("word", F.explode(F.array_intersect("words", first)))
        .join(F.broadcast(probes), "word")
        # The rarest word that a block shares with a notice stands for the others.
        .where(~F.arrays_overlap("words", "rarer"))
        .select("id", "label", "need", F.size("notice").alias("size"), F.when(common("words") >= F.col("need"), most).alias("held"))
        .where("held >= need")
        .groupBy("id")
        .agg(F.collect_set("label").alias("notice_labels"), F.max(F.col("held") / F.col("size")).alias("share"))
    )


def license_scan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    share: float = 0.8,
) -> DataFrame:
    """Find license phrases and notices in every text; one row per row of ``docs``.

    Returns id, n_words, n_base (places of all phrases), first_word and last_word (their smallest and
    largest start, else null), base_labels, labels (those of notices too; distinct, sorted, joined by
    commas) and score (1 with a phrase, else the largest share of a notice's words that one run of
    words holds, from ``share`` up, else 0). Words are runs of letters, digits and characters beyond ASCII,
    in lower case. Null texts have none. Rows that share an id, or have none, share notices. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    plain = docs.select("id", _plain(F.col("text")).alias("plain"))
    ordered = _ordered_notices(plain, notices, share)
    held = _notices_held(plain, ordered)

    marked = [_places(F.col("plain"), phrase, label) for phrase, label in phrases]
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" ")))
    base = plain.select(
        "id",
        F.when(F.trim("plain") == "", 0).otherwise(spaces - 1).cast("long").alias("n_words"),
        F.concat(*marked).alias("places"),
    )
    base_labels = F.array_sort(F.array_distinct("places.label"))
    labels = F.array_union(base_labels, F.coalesce("notice_labels", F.array().cast("array<string>")))
    return base.join(held.withColumnRenamed("id", "held_id"), F.col("id").eqNullSafe(F.col("held_id")), "left").select(
        "id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return license_scan(tables.scan(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")

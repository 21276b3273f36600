"""From raw documents to packed training sequences.

Five stages in this order: keep good texts, drop repeated lines, keep one of each group of near
copies, drop documents that hold benchmark items, pack the rest. Each stage's result is written
and read again before the next begins, so a lost machine costs one stage at most.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm.decontamination import benchmark_matches
from walkshed.llm.lines import remove_repeated_lines
from walkshed.llm.near_duplicates import near_duplicates
from walkshed.llm.packing import pack_texts, tokenizer_file
from walkshed.llm.quality import labelled, score_quality


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the table of labels, rates 0.5 or more."""
    examples = labelled(docs, tables.scan(spark, sf_dir, "labels"))
    return score_quality(docs, examples).where("quality_score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that earlier ones hold; those with nothing else left go."""
    kept = remove_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return docs.join(near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = benchmark_matches(docs, tables.scan(spark, sf_dir, "benchmark"))
    return docs.join(found.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, cut and placed in training sequences."""
    return pack_texts(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages; return the packed pieces."""
    docs, out = tables.scan(spark, sf_dir, "documents"), tables.new_output(spark, "corpus")
    for name, stage in STAGES:
        docs = tables.materialize(stage(spark, docs, sf_dir), posixpath.join(out, name))
    return docs

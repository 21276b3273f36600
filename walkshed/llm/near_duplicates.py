"""Near-duplicate documents: MinHash candidates, links confirmed on whole shingle sets.

One hash of each shingle fills all bins of a signature (one-permutation hashing); an empty bin
borrows from a bin drawn at random until one is full (optimal densification). Bands of bins give
bucket keys. A bucket proposes edges from its smallest document only, so candidates grow with
the documents, not with the square of a group. Documents that such an edge leaves in different
components of one bucket are then compared with each other, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm import words
from walkshed.llm.sketches import lenders
from walkshed.operators.components import components

#: At a similarity of 0.8, one pair in 200,000 shares none of 40 bands of 6 bins.
BANDS, ROWS = 40, 6
#: Classes of shingles whose numbers a set's parity map tells odd from even, in longs of 64.
PARITY_LONGS = 8


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``size`` lower-cased words."""
    found = words.split_words(texts)
    hashes = found.hashes(lower=True)
    at, runs = found.runs(hashes, size)
    bounds = np.searchsorted(at, found.bounds)
    for i, n in enumerate(np.diff(found.bounds)):
        if n >= size:
            yield np.unique(runs[bounds[i] : bounds[i + 1]])
        else:
            own = hashes[found.bounds[i] : found.bounds[i + 1]]
            yield words.run_hashes(own, np.zeros(1, int), np.full(1, n)) if n else own


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Smallest hash per bin of a sorted, non-empty hash array; empty bins borrow at random."""
    edges = np.arange(bins, dtype=np.uint64) * np.uint64((1 << 64) // bins)
    at = np.searchsorted(shingles, edges)
    full = np.diff(np.append(at, len(shingles))) > 0
    return shingles[np.minimum(at, len(shingles) - 1)][lenders(full)]


def _band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature(shingles, bands * rows).reshape(bands, rows).T:
        keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """For each class of shingle hashes one bit: whether the set holds an odd number of them.

    Two sets differ in at least as many shingles as their maps differ in bits.
    """
    classes = (shingles % np.uint64(64 * PARITY_LONGS)).astype(np.int64)
    odd = np.bincount(classes, minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sketches(size: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in words.steps(batch):
                sets = list(_shingle_sets(step["text"], size))
                sums = [int(words.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        step["id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(sums, np.uint64).view(np.int64)),
                        pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array([_band_keys(s, bands, rows) if len(s) else None for s in sets], pa.list_(pa.int64())),
                        pa.array([parity_map(s) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "keys", "parity"],
                )

    return sketch


def _full_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in words.steps(batch):
                found = pa.array([s.view(np.int64) for s in _shingle_sets(step["text"], size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([step["id"], found], ["id", "shingles"])

    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b, and other columns) whose whole sets are similar enough."""
    one, other = sets.selectExpr("id a", "shingles set_a"), sets.selectExpr("id b", "shingles set_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(other, "b").where(common * 100 >= union * percent).select(*pairs.columns)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are similar: one row per document.

    Returns ``id``, ``n_shingles``, ``component_id`` (the smallest id that links reach, itself
    included) and ``kept`` (whether that is its own id). Two documents are linked if the sizes of
    intersection and union of their sets are as ``percent`` to 100 or more. A-Z count as a-z. A text
    of fewer words is one shingle; one without words, or null, has none and no links. Rows without
    an id are left out; rows that share an id form one document. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = tables.cut_lineage(
        docs.mapInArrow(
            _sketches(size, bands, rows), "id long, n_shingles long, set_a long, set_b long, keys array<long>, "
            "parity array<long>",
        )
    )
    # Equal sets are one class, named by its smallest document.
    classes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("class"), F.first("keys").alias("keys"), F.first("n_shingles").alias("n")
    )
    members = classes.select(F.col("class").alias("id"), "n", F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    members = tables.cut_lineage(members.join(buckets, "key").select("key", "id", "n", "centre"))

    sets = tables.cut_lineage(
        docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
        .mapInArrow(_full_sets(size), "id long, shingles array<long>")
    )
    stars = members.where("id > centre").groupBy("id", "centre").agg(F.count("*").alias("shared"))
    nearest = stars.groupBy(F.col("id").alias("b")).agg(F.max_by("centre", F.struct("shared", -F.col("centre"))).alias("a"))
    links = tables.cut_lineage(_confirmed(nearest, sets, percent))

    # What those edges left apart in a bucket is compared across its components.
    first = components(links)
    found = members.join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = found.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    found = found.join(mixed, "key").select("key", "id", "n", "component")
    found = found.join(sketches.select("id", "parity").dropDuplicates(["id"]), "id")
    others = found.select("key", *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "component", "parity")))
    # If the maps differ in x bits, at most (n + n_b - x) / 2 shingles are common.
    differing = " + ".join(f"bit_count(parity[{i}] ^ parity_b[{i}])" for i in range(PARITY_LONGS))
    apart = (
        found.join(others, ["key"])
        .where(f"component < component_b and least(n, n_b) * 100 >= greatest(n, n_b) * {percent}")
        .where(f"({differing}) * {100 + percent} <= (n + n_b) * {100 - percent}")
        .selectExpr("least(id, id_b) a", "greatest(id, id_b) b", "component", "component_b")
        .distinct()
        .join(nearest, ["a", "b"], "left_anti")
    )
    # Only components that a link joins are searched again.
    between = _confirmed(apart, sets, percent).selectExpr("component a", "component_b b")
    second = components(between).selectExpr("id component", "component least")
    moved = first.join(second, "component", "left").select("id", F.coalesce("least", "component").alias("component"))
    joined = moved.union(second)

    named = sketches.select("id", "n_shingles", "set_a", "set_b").dropDuplicates(["id"])
    whole = classes.select("set_a", "set_b", "class").join(joined, F.col("class") == joined["id"], "left")
    whole = whole.select("set_a", "set_b", F.coalesce("component", "class").alias("component"))
    return (
        named.join(whole, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
        .select("id", "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, by sets of two-word shingles."""
    return near_duplicates(tables.scan(spark, data_dir, "documents"), size=2).withColumnRenamed("id", "doc_id")

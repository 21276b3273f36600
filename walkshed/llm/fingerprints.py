"""Order-aware document fingerprints: how much of a text, in its order, two documents share.

Order MinHash: every k-mer is numbered by its earlier occurrences, so repeats count. Hashes deal
the numbered k-mers into bins; each bin keeps its two smallest, in text order, and hashes that pair.
Texts whose parts are swapped or repeated therefore differ, as their edit distance does.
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

#: Bytes of a k-mer; bins of a fingerprint, each four hexadecimal digits.
KMER, BINS = 8, 64


def _ordered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort values by their leading bits; return those, each value's place, and the bits of a place."""
    bits = max(1, len(values).bit_length())
    low = np.uint64((1 << bits) - 1)
    packed = np.sort(values & ~low | np.arange(len(values), dtype=np.uint64))
    return packed & ~low, (packed & low).astype(np.int64), bits


def fingerprint(text: bytes, kmer: int = KMER, bins: int = BINS) -> np.ndarray:
    """One 16-bit value per bin. A text shorter than a k-mer is one; an empty text is all zero."""
    if not text:
        return np.zeros(bins, np.uint16)
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    starts = np.arange(max(1, len(data) - kmer + 1))
    hashes = words.run_hashes(data, starts, np.minimum(starts + kmer, len(data)))
    kind, place, _ = _ordered(hashes)
    first = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    occurrence = np.arange(len(kind)) - np.repeat(first, np.diff(np.append(first, len(kind))))
    numbered = np.empty_like(kind)
    numbered[place] = words.mix(kind + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    value, place, _ = _ordered(numbered)
    at = np.searchsorted(value, np.arange(bins, dtype=np.uint64) << np.uint64(64 - bins.bit_length() + 1))
    count = np.diff(np.append(at, len(value)))
    one = np.minimum(at, len(value) - 1)
    two = np.where(count > 1, np.minimum(at + 1, len(value) - 1), one)
    swap = place[one] > place[two]
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    pair = words.mix(hashes[place[one]] * np.uint64(3) + words.mix(hashes[place[two]]))
    return (pair[lenders(count > 0)] >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 to 1: the share of k-mers kept in order. A bin agrees if both its k-mers do."""
    return float(np.sqrt(np.mean(one == other)))


def _edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of another."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _digits(values: np.ndarray) -> str:
    return values.astype(">u2").tobytes().hex()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of its block; rows come in order of block and place."""
    before = None
    for batch in batches:
        for step in words.steps(batch):
            out = []
            for row in zip(*(step[c].to_pylist() for c in ("block", "id", "text", "own")), strict=True):
                block, row_id, text, own = row[0], row[1], row[2] or "", row[3]
                mark = fingerprint(text.encode())
                if before is not None and before[0] == block:
                    _, old_id, old_text, old_mark = before
                    edited = _edited(old_text, text).encode()
                    new_mark = fingerprint(edited)
                    out.append(
                        (old_id, len(old_text), edited, _digits(old_mark), _digits(new_mark))
                        + (likeness(old_mark, new_mark), likeness(old_mark, mark))
                    )
                before = (block, row_id, text, mark) if own else None
            yield pa.RecordBatch.from_pylist([dict(zip(_COMPARED.names, r, strict=True)) for r in out], _COMPARED)


_COMPARED = pa.schema(
    [("id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.binary()), ("fingerprint", pa.string())]
    + [("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Rows in blocks of neighbouring ids, each closed by a copy of the next block's first row.

    Only the first id of each block passes through the driver.
    """
    spark = docs.sparkSession
    ids = docs.select("id")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = ids.repartitionByRange(blocks, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("id"))
    firsts = np.array(sorted(row["id"] for row in spread.collect()), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["id"].to_numpy()
            block = np.searchsorted(firsts, at, "right") - 1
            also = np.flatnonzero(firsts[block] == at)
            rows = pa.array(np.concatenate([np.arange(len(at)), also]))
            columns = [
                pa.array(np.concatenate([block, (block[also] - 1) % len(firsts)])),
                pa.array(np.arange(len(rows)) < len(at)),
                batch["id"].take(rows),
                batch["text"].take(rows),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["block", "own", "id", "text"])

    placed = docs.mapInArrow(place, "block long, own boolean, id long, text string")
    return placed.repartition(blocks, "block").sortWithinPartitions("block", F.desc("own"), "id", "text")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last quarter the next text's start replaces.

    The next text is that of the next larger id, after the last the first. Returns id, n_chars,
    edited (UTF-8), fingerprint, edited_fingerprint, near_edited and near_next: how like the text's
    fingerprint is to that of its edited form and of the next text. A null text counts as empty.
    Rows without an id are left out; rows that share an id follow each other in order of their texts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return _in_blocks(docs).mapInArrow(
        _compared,
        "id long, n_chars long, edited binary, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and how they tell an edited copy from another document."""
    found = compare_with_edits(tables.scan(spark, data_dir, "documents"))
    digest = F.sha2("edited", 256).alias("edited_sha256")
    rest = ("fingerprint", "edited_fingerprint", "near_edited", "near_next")
    return found.select(F.col("id").alias("doc_id"), "n_chars", digest, *rest)

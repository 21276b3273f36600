"""Benchmark items that training documents hold, also when edited or paraphrased.

Every word n-gram of an item seeds the search, as an edited copy may keep any of them. Around each
seed found in a document, a local alignment (Smith-Waterman, over words) scores how much of the item
stands there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm import words

#: Bytes of benchmark text that go to all tasks at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16_000_000

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_CELLS = 2_000_000
_GATE_BITS = 20


@dataclass
class Items:
    """A block of benchmark items: their words' hashes, and n-grams sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    gram_item: np.ndarray
    gram_at: np.ndarray

    def gate(self) -> np.ndarray:
        """Whether an n-gram hash with given leading bits can be in the block."""
        table = np.zeros(1 << _GATE_BITS, bool)
        table[self.grams >> np.uint64(64 - _GATE_BITS)] = True
        return table


def _items(ids: np.ndarray, texts: pa.Array, n: int) -> Items:
    found = words.split_words(texts, words.LETTERS)
    hashes = found.hashes(lower=True)
    at, grams = found.runs(hashes, n)
    order = np.argsort(grams, kind="stable")
    item = found.owners()[at]
    return Items(ids, hashes, found.bounds, grams[order], item[order], (at - found.bounds[item])[order])


def _hits(items: Items, gate: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in a text, row of items.grams) of equal n-grams."""
    near = gate[hashes >> np.uint64(64 - _GATE_BITS)]
    at, hashes = at[near], hashes[near]
    low, high = np.searchsorted(items.grams, hashes), np.searchsorted(items.grams, hashes, "right")
    count = high - low
    first = np.repeat(low - (np.cumsum(count) - count), count)
    return np.repeat(at, count), first + np.arange(count.sum())


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` in the same row of ``windows``; 0 pads."""
    width = np.arange(windows.shape[1] + 1, dtype=np.int32) * -_GAP
    row = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(windows), np.int32)
    for word in items.T:
        same = (windows == word[:, None]) & (word != 0)[:, None]
        new = np.maximum(row + _GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(same, _MATCH, _MISMATCH))
        row = np.maximum.accumulate(new + width, axis=1) - width
        best = np.maximum(best, row.max(axis=1))
    return best


def _padded(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange((ends - starts).max())
    return np.where(at < ends[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(0))


def _matches(items: Items, n: int, least: float):
    lengths = np.diff(items.bounds)
    # An alignment that scores enough has no more gaps than this: each costs what half a match gives.
    reaches = np.ceil(lengths * (_MATCH * (1 - least) / -_GAP)).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gate = items.gate()
        for batch in batches:
            for step in words.steps(batch):
                found = words.split_words(step["text"], words.LETTERS)
                hashes = found.hashes(lower=True)
                place, gram = _hits(items, gate, *found.runs(hashes, n)[::-1])
                item, owner = items.gram_item[gram], found.owners()[place]
                # Where the item would start, in steps of its length: one window covers each step.
                start = place - found.bounds[owner] - items.gram_at[gram]
                spots = np.unique(np.stack([owner, item, start // lengths[item]]), axis=1)
                order = np.argsort(lengths[spots[1]], kind="stable")
                owner, item, part = spots[:, order]
                length, reach = lengths[item], reaches[item]
                low = found.bounds[owner] + np.maximum(part * length - reach, 0)
                high = np.minimum(found.bounds[owner] + (part + 2) * length + reach, found.bounds[owner + 1])
                score, at = np.zeros(len(item)), 0
                while at < len(item):
                    fits = np.arange(1, len(item) - at + 1) * (2 * (length + reach)[at:]) <= _CELLS
                    to = at + max(1, int(fits.sum()))
                    own = _padded(items.words, items.bounds[item[at:to]], items.bounds[item[at:to] + 1])
                    score[at:to] = align(own, _padded(hashes, low[at:to], high[at:to])) / (_MATCH * length[at:to])
                    at = to
                kept = score >= least
                yield pa.RecordBatch.from_arrays(
                    [
                        step["id"].take(pa.array(owner[kept])),
                        pa.array(items.ids[item[kept]]),
                        pa.array((low - found.bounds[owner])[kept].astype(np.int64)),
                        pa.array(score[kept]),
                    ],
                    ["id", "item_id", "near_word", "score"],
                )

    return search


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 3,
    least: float = 0.5,
) -> DataFrame:
    """Find the benchmark items each document holds: (id, item_id, near_word, score).

    ``benchmark`` has ``item_id`` and ``text``. A score is the alignment score of an item in a
    document over that of the item with itself; pairs with ``least`` or more that share ``n`` words in
    a row are returned, once each, with their best score and the word where its search began. Words are
    runs of letters and digits, A-Z as a-z. Null texts and items of fewer than ``n`` words match
    nothing; equal items match alike. Rows of ``docs`` without an id are left out. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    benchmark = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    schema = "id long, item_id long, near_word long, score double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        items = _items(rows["item_id"].to_numpy(), rows["text"].combine_chunks(), n)
        if not len(items.grams):
            continue
        found = found.union(docs.mapInArrow(_matches(items, n, least), schema))
    best = F.max(F.struct("score", "near_word"))
    return found.groupBy("id", "item_id").agg(best.alias("b")).select("id", "item_id", "b.near_word", "b.score")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of each stands there."""
    docs, benchmark = (tables.scan(spark, data_dir, name) for name in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).withColumnRenamed("id", "doc_id")

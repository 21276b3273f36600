"""Removal of passages that earlier documents already hold, however long the match.

Anchors are short word windows at the positions of a difference cover: whatever the offset
between two copies of a passage, one anchor inside it stands at a cover position in both.
Anchors that two documents share mark where repeats can be; there the matches are extended
to whole windows, which are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm import words

#: Difference covers by period: any two residues are reached by one shift of the cover.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

_PLACES = "hash long, copy int, known boolean, id long, at int"


def _places(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray, first_too: bool) -> pa.RecordBatch:
    """Rows (hash, copy, known, id, at), numbered so that no hash has many rows of one copy number.

    Rows of a hash's smallest id have copy 0. The others are known to be repeats whatever other
    batches hold, so their numbers only spread them over tasks. With ``first_too``, the rows of
    the smallest id are known as well if another id has the hash.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids, at = hashes[order], ids[order], at[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    last = np.append(first[1:], len(hashes))[: len(first)] - 1
    sizes = last - first + 1
    known = ids != np.repeat(ids[first], sizes)
    copy = np.where(known, np.arange(len(hashes)) - np.repeat(first, sizes), 0)
    if first_too:
        known = np.repeat(ids[first] != ids[last], sizes)
    columns = [hashes.view(np.int64), copy.astype(np.int32), known, ids, at.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "copy", "known", "id", "at"])


def _anchors(window: int, period: int):
    cover = np.isin(np.arange(period), COVERS[period])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in words.steps(batch):
                found = words.split_words(step["text"])
                at, hashes = found.runs(found.hashes(), window - period + 1)
                owner = found.owners()[at]
                place = at - found.bounds[owner]
                kept = cover[place % period]
                ids = step["id"].to_numpy()[owner[kept]]
                yield _places(hashes[kept], ids, place[kept], first_too=True)

    return find


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of each element of a list column."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each index below size lies in one of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _windows(window: int, period: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in words.steps(batch):
                found = words.split_words(step["text"])
                row, place = _flat(step["places"])
                anchor, low = found.bounds[row] + place, found.bounds[row]
                near = _marked(found.bounds[-1], np.maximum(anchor - period + 1, low), anchor + 1)
                at, hashes = found.runs(found.hashes(), window)
                at, hashes = at[near[at]], hashes[near[at]]
                owner = found.owners()[at]
                ids = step["id"].to_numpy()[owner]
                yield _places(hashes, ids, at - found.bounds[owner], first_too=False)

    return find


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in words.steps(batch):
                found = words.split_words(step["text"])
                row, place = _flat(step["places"])
                start = found.bounds[row] + place
                gone = _marked(found.bounds[-1], start, np.minimum(start + window, found.bounds[row + 1]))
                data, texts = found.data.tobytes(), []
                for low, high in zip(found.bounds[:-1], found.bounds[1:], strict=True):
                    kept = np.flatnonzero(~gone[low:high]) + low
                    spans = zip(found.starts[kept].tolist(), found.ends[kept].tolist(), strict=True)
                    texts.append(b" ".join([data[a:b] for a, b in spans]))
                n_words = np.diff(found.bounds)
                lost = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.bounds])
                yield pa.RecordBatch.from_arrays(
                    [step["id"], pa.array(n_words), pa.array(lost), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "text"],
                )

    return cut


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("id").agg(F.collect_list("at").alias("places"))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, period: int = 31
) -> DataFrame:
    """Cut every word that a repeated window covers; return id, n_words, n_removed and the kept text.

    A window is ``window`` consecutive words of one document. It is repeated if its words also
    stand in a document with a smaller id. All windows are judged on the input. Kept words are
    joined by one space. A null text has no words. Rows without an id are left out; rows that
    share an id never make each other's windows repeated. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    same = Window.partitionBy("hash", "copy")
    shared = (
        docs.mapInArrow(_anchors(window, period), _PLACES)
        .withColumns({"low": F.min("id").over(same), "high": F.max("id").over(same)})
        .where("known or low < high")
    )
    repeated = (
        docs.join(_by_document(shared), "id")
        .mapInArrow(_windows(window, period), _PLACES)
        .withColumn("low", F.min("id").over(same))
        .where("known or low < id")
    )
    return docs.join(_by_document(repeated), "id", "left").mapInArrow(
        _cut(window), "id long, n_words long, n_removed long, text string"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them stood in earlier documents, and a digest of the rest."""
    kept = remove_repeated_passages(tables.scan(spark, data_dir, "documents"))
    return kept.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )

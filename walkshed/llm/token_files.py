"""Documents in flat token files, which hold nothing but ids with an end id after each document.

Files are cut into blocks that tasks scan side by side. A document that crosses blocks is put
together by a running sum over the blocks of its file: each block's first document starts where the
last end before it was, and is numbered by the ends before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids that one task step reads at once.
BLOCK = 8_000_000


def _open(path: str) -> pa.NativeFile:
    """Open a file by the name that Spark gives it."""
    system, name = fs.FileSystem.from_uri(path.replace("file:///", "file:/").replace("file:/", "file:///", 1))
    return system.open_input_file(name)


def _ends(row: dict, end: int, kind: np.dtype) -> np.ndarray:
    """The places of the end id in one block of a file."""
    with _open(row["file"]) as source:
        source.seek(row["first"] * kind.itemsize)
        ids = np.frombuffer(source.read(row["size"] * kind.itemsize), kind)
    return np.flatnonzero(ids == end) + row["first"]


def _summaries(end: int, kind: np.dtype):
    """Per block: how many end ids it has, and where the document after the last one starts."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = _ends(row, end, kind)
                found = {"ends": len(ends), "next": int(ends[-1]) + 1 if len(ends) else None}
                yield pa.RecordBatch.from_pylist([row | found], _SUMMARY)

    return summarise


def _documents(end: int, kind: np.dtype):
    """The documents that end in each block, whose first one's number and start are known."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stops = _ends(row, end, kind)
                starts = np.append(row["start"], stops + 1)
                # A file that does not finish with an end id has one more document.
                if row["last"] and starts[-1] < row["first"] + row["size"]:
                    stops = np.append(stops, row["first"] + row["size"])
                starts = starts[: len(stops)]
                columns = [row["number"] + np.arange(len(stops)), starts, stops - starts]
                file = pa.repeat(row["file"], len(stops))
                yield pa.RecordBatch.from_arrays([file, *map(pa.array, columns)], ["file", "document", "start", "tokens"])

    return find


_SUMMARY = pa.schema([("file", pa.string()), *((name, pa.int64()) for name in ("first", "size", "ends", "next"))])


def document_tokens(spark: SparkSession, path: str, end: int, id_type: str = "<u2", block: int = BLOCK) -> DataFrame:
    """Count the tokens of every document in the token files of a folder.

    Returns ``file``, ``document`` (from 0 in its file), ``start`` (its first id's place) and ``tokens``,
    without the end id. ``id_type`` is numpy's name of the ids' type. Two ends in a row make an empty
    document. Ids after the last end are a document too; without any, there is none. An empty file has
    no documents.
    """
    kind = np.dtype(id_type)
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    ids = F.floor(F.col("length") / kind.itemsize)
    blocks = files.select("file", ids.alias("ids"), F.explode(F.sequence(F.lit(0), ids - 1, F.lit(block))).alias("first"))
    blocks = blocks.select("file", "first", F.least(F.lit(block), F.col("ids") - F.col("first")).alias("size"))
    # The blocks are few rows with much work each, so they are dealt out one by one.
    tasks = max(1, blocks.count())
    found = blocks.repartition(tasks).mapInArrow(_summaries(end, kind), "file string, first long, size long, ends long, next long")

    # Only one small row per block goes through the running sum; the ends are searched again where they lie.
    in_file = Window.partitionBy("file").orderBy("first")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file",
        "first",
        "size",
        F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("number"),
        F.coalesce(F.max("next").over(earlier), F.lit(0)).alias("start"),
        F.lead("first").over(in_file).isNull().alias("last"),
    )
    return stitched.repartition(tasks).mapInArrow(
        _documents(end, kind), "file string, document long, start long, tokens long"
    )

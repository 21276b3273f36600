"""Packing of training examples into sequences of limited length, with next to no padding.

Vector bin packing: a sequence is full when any of three limits is reached: tokens, segments, or
tokens that bear loss. The next example for a sequence is the one whose needs, as a vector, have
the largest dot product with what the sequence has left. What then stays empty is filled by cutting
an example, whose rest goes into other sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm import words
from walkshed.llm.tokens import encoder

#: Examples that a sequence can choose from.
CHOICES = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; ``tokens`` is a power of two."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass
class Packer:
    """Places examples as they come; ``place`` gets each piece's example, start, length, sequence and offset."""

    limits: Limits
    sequence: int = 0

    def __post_init__(self) -> None:
        # Per waiting example: tokens left, of these at the front without loss, and where they start.
        self.left, self.free, self.start = (np.zeros(CHOICES, np.int64) for _ in range(3))
        self.example = np.zeros(CHOICES, np.int64)
        self.pieces: list[tuple[int, int, int, int, int]] = []

    def _take(self, at: int, most: int, loss: int, offset: int) -> tuple[int, int]:
        """Cut what fits from the front of an example; return its tokens and those that bear loss."""
        size = int(min(self.left[at], most, self.free[at] + loss))
        lost = max(0, size - int(self.free[at]))
        self.pieces.append((int(self.example[at]), int(self.start[at]), size, self.sequence, offset))
        self.left[at] -= size
        self.start[at] += size
        self.free[at] = max(0, self.free[at] - size)
        return size, lost

    def add(self, example: int, tokens: int, without_loss: int) -> None:
        """Take in an example; sequences are filled once there is no more room to wait."""
        # A sequence full of loss may only cut an example, which frees no place.
        while self.left.all():
            self._fill(self.limits.tokens)
        at = int(np.argmin(self.left))
        self.example[at], self.start[at], self.left[at], self.free[at] = example, 0, tokens, without_loss
        while self.left[at] >= self.limits.tokens:
            if self.free[at] + self.limits.loss_tokens < self.limits.tokens:
                self._fill(self.limits.tokens)
            else:
                self._take(at, self.limits.tokens, self.limits.loss_tokens, 0)
                self.sequence += 1

    def _fill(self, tokens: int) -> None:
        """Fill one sequence of at most ``tokens`` tokens."""
        most = self.limits
        room, segments, loss, offset = tokens, most.segments, most.loss_tokens, 0
        while room and segments and self.left.any():
            bearing = np.maximum(self.left - self.free, 0)
            fit = self.left * (room / most.tokens**2) + bearing * (loss / most.loss_tokens**2)
            fit += segments / most.segments**2
            whole = (self.left > 0) & (self.left <= room) & (bearing <= loss)
            able = whole if whole.any() else (self.left > 0) & (self.free + loss > 0)
            if not able.any():
                break
            size, lost = self._take(int(np.argmax(np.where(able, fit, -1))), room, loss, offset)
            room, loss, segments, offset = room - size, loss - lost, segments - 1, offset + size
        self.sequence += 1

    def finish(self) -> None:
        """Fill sequences with all that waits; the last ones have powers of two as lengths."""
        while total := int(self.left.sum()):
            self._fill(min(self.limits.tokens, 1 << (total.bit_length() - 1)))


_PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _packed(path: str, end: int, limits: Limits):
    last = np.array([end], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, known, count = Packer(limits), {}, 0
        base = TaskContext.get().partitionId() << 33

        def placed() -> pa.RecordBatch:
            rows = []
            for example, start, size, sequence, offset in packer.pieces:
                doc, ids = known[example]
                rows.append((doc, start, size, ids[4 * start : 4 * (start + size)], len(ids) // 4, base + sequence, offset))
            packer.pieces.clear()
            waiting = set(packer.example[packer.left > 0].tolist())
            for example in known.keys() - waiting:
                del known[example]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            for step in words.steps(batch):
                texts, prompts = (encoder(path).encode(step[c].to_pylist()) for c in ("text", "prompt"))
                for doc, prompt, text in zip(step["id"].to_pylist(), prompts, texts, strict=True):
                    known[count] = doc, prompt + text + last
                    packer.add(count, len(known[count][1]) // 4, len(prompt) // 4)
                    count += 1
                yield placed()
        packer.finish()
        yield placed()

    return pack


def pack_texts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end: int = 0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Cut every text's token ids into pieces and place them in sequences; one row per piece.

    ``tokenizer`` is a file of the `tokenizers` library that all machines have. An example is the ids
    of the prompt, if any, which bear no loss, those of the text, and the id ``end``. Returns ``id``,
    ``start`` (the example's ids before the piece), ``length``, ``ids`` (little-endian, 32 bits each),
    ``doc_tokens`` (the example's ids), ``sequence_id`` and ``offset`` (place in the sequence). Nulls
    count as empty texts, also null ids stay, and rows that share an id are packed each. Each task
    packs the rows it reads, without a shuffle. Other columns are ignored.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    return rows.mapInArrow(_packed(tokenizer, end, limits), _PIECES)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: where each piece lies, and a digest of its ids."""
    pieces = pack_texts(tables.scan(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

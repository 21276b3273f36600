"""Words of whole text columns and their hashes, found for a batch of texts at once.

A word is a run of bytes of one class; by default, all bytes but white space
(`[\\x20\\x09-\\x0D]`) are one class. Hashes are 64-bit
polynomials over prefix sums, so the hash of any word, or of any run of n words, costs the
same few array operations however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step handles; a longer text is a step of its own.
STEP_BYTES = 500_000

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95

#: Class of each byte value; 0 parts words.
NO_SPACE = np.ones(256, np.uint8)
NO_SPACE[[0x20, *range(0x09, 0x0E)]] = 0
#: Letters, digits and all beyond ASCII; the rest parts words.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
#: Letters and marks as words of their own.
LETTERS_AND_MARKS = np.where(LETTERS == 1, 1, 2 * NO_SPACE).astype(np.uint8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n at least."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, STEP_BYTES)
        steps_up = np.empty((2, size), np.uint64)
        steps_up[0], steps_up[1] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        steps_up[:, 0] = 1
        known = tuple(np.cumprod(steps_up, axis=1, dtype=np.uint64))
        if size == STEP_BYTES:
            _powers[base] = known
    return known


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of values[start:end] for each pair of starts and ends."""
    up, down = _power(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of a run of texts: text i has the words bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash per word; with lower, A-Z count as a-z."""
        data = _LOWER[self.data] if lower else self.data
        return run_hashes(data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BYTE_BASE)

    def owners(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def runs(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts (word index) and hashes of all runs of n words inside one text."""
        left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(hashes))
        at = np.flatnonzero(left >= n)
        return at, run_hashes(hashes, at, at + n)


def split_words(texts: pa.Array, classes: np.ndarray = NO_SPACE) -> Words:
    """Find the words of an Arrow string array; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = classes[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1] & (kind > 0))
    ends = np.flatnonzero(cut[1:] & (kind > 0)) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def steps(batch: pa.RecordBatch, column: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if i > at and total + size > most:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield batch.slice(at)

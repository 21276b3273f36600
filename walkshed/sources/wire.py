"""Reading many protobuf messages side by side with array operations.

Numbers are stored in groups of seven bits, and a byte below 128 ends each. ``Messages`` reads the first
field of all messages at once, then the second, and so on; a field's contents are then decoded for all
messages in one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def numbers(data: np.ndarray) -> np.ndarray:
    """All numbers stored one after another in a byte array, unsigned."""
    ends = np.flatnonzero(data < 0x80)
    if not len(ends):
        return np.zeros(0, np.uint64)
    starts = np.append(0, ends[:-1] + 1)
    data = data[: ends[-1] + 1]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 0x7F).astype(np.uint64) << (7 * place).astype(np.uint64), starts)


def zigzag(values: np.ndarray) -> np.ndarray:
    """Signed numbers whose lowest bit holds the sign."""
    return (values >> np.uint64(1)).astype(np.int64) ^ -(values & np.uint64(1)).astype(np.int64)


def running(steps: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Running sums of ``steps`` that begin anew for each list; ``counts`` are the lists' lengths."""
    total = np.append(0, np.cumsum(steps))
    firsts = np.cumsum(counts) - counts
    return total[1:] - np.repeat(total[firsts], counts)


def _numbers_at(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number at each position, and the position after it."""
    value, at, open_, shift = np.zeros(len(at), np.int64), at.copy(), np.arange(len(at)), 0
    while len(open_):
        byte = data[at[open_]].astype(np.int64)
        value[open_] |= (byte & 0x7F) << shift
        at[open_] += 1
        open_, shift = open_[byte >= 0x80], shift + 7
    return value, at


def spans(buf: bytes, at: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of each field of one message; of a plain number, those of the number itself."""

    def number(i: int) -> tuple[int, int]:
        value = shift = 0
        while buf[i] >= 0x80:
            value |= (buf[i] & 0x7F) << shift
            i, shift = i + 1, shift + 7
        return value | buf[i] << shift, i + 1

    while at < end:
        # Most numbers here are a single byte, which needs no call.
        key, start = (buf[at], at + 1) if buf[at] < 0x80 else number(at)
        kind = key & 7
        if kind == 2:
            size, start = (buf[start], start + 1) if buf[start] < 0x80 else number(start)
            at = start + size
        elif kind == 0:
            at = number(start)[1]
        elif kind in (1, 5):
            at = start + (8 if kind == 1 else 4)
        else:
            raise ValueError(f"unsupported wire type {kind}")
        yield key >> 3, start, at


class Messages:
    """Messages of one kind, from ``start`` to ``end`` in a byte array; a message may be empty."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.count = data, len(start)
        found, owner, at = [], np.arange(self.count), np.asarray(start, np.int64)
        end = np.asarray(end, np.int64)
        while True:
            more = at < end
            owner, at, end = owner[more], at[more], end[more]
            if not len(at):
                break
            key, first = _numbers_at(data, at)
            kind = key & 7
            value, after = _numbers_at(data, first)
            if not np.isin(kind, (0, 1, 2, 5)).all():
                raise ValueError("unsupported wire type")
            first = np.where(kind == 2, after, first)
            at = np.select([kind == 2, kind == 0, kind == 1], [after + value, after, first + 8], first + 4)
            found.append((key >> 3, owner, first, at))
        self.field, self.owner, self.start, self.end = (
            np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else [()] * 4))

    def parts(self, field: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Message, start and end of each occurrence of a field, in order of the messages."""
        at = np.flatnonzero(self.field == field)
        at = at[np.argsort(self.owner[at], kind="stable")]
        return self.owner[at], self.start[at], self.end[at]

    def lists(self, field: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a repeated field, and how many belong to each message."""
        owner, start, end = self.parts(field)
        size = end - start
        data = self.data[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        ends = np.repeat(owner, size)[data < 0x80]
        return numbers(data), np.bincount(ends, minlength=self.count)

    def value(self, field: int) -> tuple[np.ndarray, np.ndarray]:
        """A field's one number in each message (the last, if repeated), and whether there is none."""
        values, counts = self.lists(field)
        out, found = np.zeros(self.count, np.uint64), counts > 0
        out[found] = values[np.cumsum(counts)[found] - 1]
        return out, ~found

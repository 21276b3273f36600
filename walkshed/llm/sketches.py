"""What one-permutation sketches share: bins that no hash fell into borrow from a full one."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from walkshed.llm import words

_TRIES = 64


@lru_cache(maxsize=256)
def _draws(bins: int, turn: int) -> np.ndarray:
    """For each try of a turn and each bin, a bin drawn at random; the same in every process."""
    tries = np.arange(turn * _TRIES, (turn + 1) * _TRIES, dtype=np.uint64)[:, None]
    return (words.mix((tries << np.uint64(32)) + np.arange(1, bins + 1, dtype=np.uint64)) % np.uint64(bins)).astype(int)


def lenders(full: np.ndarray) -> np.ndarray:
    """The bin whose value each bin takes: its own if full, else the first full one it draws.

    At least one bin must be full.
    """
    out = np.arange(len(full))
    if full.sum() == 1:
        return np.full(len(full), full.argmax())
    empty, turn = np.flatnonzero(~full), 0
    while len(empty):
        drawn = _draws(len(full), turn)[:, empty]
        lent = full[drawn]
        found = lent.any(axis=0)
        out[empty[found]] = drawn[lent.argmax(axis=0), np.arange(len(empty))][found]
        empty, turn = empty[~found], turn + 1
    return out

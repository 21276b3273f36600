"""Token ids of many texts, by a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import os
import re
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np

from walkshed.llm.byte_bpe import byte_bpe, is_byte_level, split_text

#: Characters of words whose ids are remembered, at most. Each process keeps them as long as it lives,
#: in about forty times as many bytes.
REMEMBERED = 2_000_000

#: A space beside other white space: there, words can't be encoded one by one.
_UNEVEN = re.compile(r"\s | \s")


class Encoder:
    """Encodes texts word by word, each distinct word once.

    This gives a text's own ids for tokenizers that never join what a single space parts, as
    byte-level and word-end BPE don't. With ``plain``, the strings of special tokens in a text are
    ordinary text.
    """

    def __init__(self, path: str, plain: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The fast form leaves out the places of tokens in their text.
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, found)]) * 4
        data = np.fromiter(chain.from_iterable(found), "<u4", ends[-1] // 4).tobytes()
        return [data[a:b] for a, b in pairwise(ends.tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; null has none."""
        parts = [[text] if _UNEVEN.search(text) else text.split(" ") for text in (t or "" for t in texts)]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        new = list(set().union(*(p[1:] for p in parts)) - self.known.keys())
        self.known.update(zip(new, self._encode([f" {word}" for word in new]), strict=True))
        self.size += sum(map(len, new))
        firsts = self._encode([p[0] for p in parts])
        return [first + b"".join(map(self.known.__getitem__, p[1:])) for first, p in zip(firsts, parts, strict=True)]


class ByteEncoder:
    """Encodes texts with a byte-level BPE: each distinct part once, and all new parts as one text."""

    def __init__(self, path: str, plain: bool):
        self.tokenizer = byte_bpe(path)
        self.path, self.plain = path, plain
        self.special = [] if plain else self.tokenizer.special
        self.known: dict[str, bytes] = {}
        self.size = 0

    @cached_property
    def whole(self) -> Encoder:
        """For texts with special tokens; most tasks never load it."""
        return Encoder(self.path, self.plain)

    def _learn(self, parts: list[str]) -> None:
        if not parts:
            return
        parts, ids = self.tokenizer.encode_parts(parts)
        ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        cuts = np.searchsorted(np.cumsum(self.tokenizer.sizes[ids]), ends) + 1
        data = ids.astype("<u4").tobytes()
        self.known.update(zip(parts, (data[a:b] for a, b in pairwise([0, *(cuts * 4).tolist()])), strict=True))
        self.size += sum(map(len, parts))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; null has none."""
        special = [i for i, t in enumerate(texts) if t and any(s in t for s in self.special)]
        parts = [split_text(t) for t in texts]
        for i in special:
            parts[i] = []
        later = set().union(*(p[1:] for p in parts))
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        self._learn(list(later - self.known.keys()))
        found = [
            b"".join((self.tokenizer.encode(p[0]).astype("<u4").tobytes(), *map(self.known.__getitem__, p[1:]))) if p else b""
            for p in parts
        ]
        if special:
            for i, ids in zip(special, self.whole.encode([texts[i] for i in special]), strict=True):
                found[i] = ids
        return found


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder | ByteEncoder:
    """The encoder of a tokenizer file, one per process."""
    return ByteEncoder(path, plain) if is_byte_level(path) else Encoder(path, plain)

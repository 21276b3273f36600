"""Byte-level BPE read from a tokenizer file, for encoding many short texts as one."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np

#: How byte-level BPE files of this kind part a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: itself if it prints, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printed))
    return {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes plain text; the strings of special tokens are ordinary text. ``pieces`` holds each id's bytes."""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _letters()
        self.special = [token["content"] for token in content["added_tokens"]]
        ranks = {
            bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in self.special
        }
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.sizes = np.array([len(p) for p in self.pieces])
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.zeros(0, np.uint32)
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its pattern search gives up on some hundred thousand white spaces in a row
            return np.array(self._other.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_parts(self, parts: list[str]) -> tuple[list[str], np.ndarray]:
        """The parts in a new order, and the ids of all of them, each behind a space."""
        # White space at a part's edge would join the space between two parts, so these stand alone.
        alone = [p for p in parts if p[0].isspace() or p[-1].isspace()]
        beside = [p for p in parts if not (p[0].isspace() or p[-1].isspace())] if alone else parts
        texts = ["".join(f" {p}" for p in beside), *(f" {p}" for p in alone)]
        return beside + alone, np.concatenate([self.encode(t) for t in texts])

    @cached_property
    def _other(self):
        from tokenizers import Tokenizer

        other = Tokenizer.from_file(self.path)
        other.encode_special_tokens = True
        return other


def is_byte_level(path: str) -> bool:
    """Whether a tokenizer file holds a byte-level BPE that this module reads."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    parts = content["pre_tokenizer"] or {}
    plain = parts.get("type") == "ByteLevel" and parts.get("use_regex", True) and not parts["add_prefix_space"]
    return plain and content["normalizer"] is None and content["model"]["type"] == "BPE"


def split_text(text: str | None) -> list[str]:
    """Parts between single spaces. No token reaches across these, so parts can be encoded one by one."""
    return _SINGLE_SPACE.split(text) if text else []


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, one per process."""
    return ByteBpe(path)

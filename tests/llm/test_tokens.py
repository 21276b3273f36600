"""Ids by parts of a text equal those of the whole text, on made-up texts."""

import random

import numpy as np
import pytest

from walkshed.llm.packing import tokenizer_file
from walkshed.llm.tokens import encoder


@pytest.mark.parametrize("plain", [False, True])
def test_parts_give_the_ids_of_the_whole_text(plain):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    signs = [*" \n\t\x1c\x85\xa0　ab1'sé漢👍́", "<|endoftext|>", "word", "x ", " "]
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)] + [" " * 400_000 + "x"]
    path = tokenizer_file()
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = plain
    want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    parts = encoder(path, plain)
    found = [x for i in range(0, len(texts), 700) for x in parts.encode(texts[i : i + 700])]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == want
    assert parts.encode([None, ""]) == [b"", b""]

"""Token links against a plain computation over all pairs of tokens, on made-up texts."""

import random
from collections import Counter

import numpy as np

from walkshed.llm import token_links
from walkshed.llm.packing import tokenizer_file
from walkshed.llm.token_links import link_tokens, pack_documents, unpack_documents

ODD = [None, "", " ", "a", " a", "a ", "x \n", "\n x", "a  b", "tab\tq", "é ▁x", "▁", "ﬁ ２", "漢字 👍 été", "<s> <|endoftext|> </s>", "\x00 b"]
PATHS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def texts(seed, n):
    rng = random.Random(seed)
    known = "the of and retokenization été Straße 漢字 don't 1234,56 x-ray don't".split()
    made = ["".join(rng.choices("abcdeéß漢1. ,'\n\t", k=rng.randrange(1, 9))) for _ in range(40)]
    return [" ".join(rng.choices(known + made, k=rng.randrange(1, 60))) for _ in range(n)]


def expected(rows):
    """Every pair of tokens of a text, compared by their byte ranges."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokenizer_file(PATHS[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PATHS[1]))
    found, counts, holders = {}, Counter(), {}
    for i, text in rows:
        found[i] = [], [], ""
        if not text:
            continue
        raw = f" {text}".encode()
        ids_a = a.encode(" " + text, add_special_tokens=False)
        sizes = [len(t) for t in ids_a.tokens]  # one letter stands for each byte
        ids_b = b.encode(text)
        pieces = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids_b]
        if b"".join(pieces) != raw:
            continue
        assert sum(sizes) == len(raw)
        ends_a, ends_b = np.cumsum(sizes).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
        spans_a = list(zip([0, *ends_a], ends_a, ids_a.ids))
        spans_b = list(zip([0, *ends_b], ends_b, ids_b))
        links = [(x, y) for s, e, x in spans_a for t, f, y in spans_b if s < f and t < e]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = ";".join(
            "|".join(",".join(str(x) for s, e, x in spans if low < e <= high) for spans in (spans_a, spans_b))
            for low, high in zip([0, *cuts], cuts)
        )
        found[i] = (ids_a.ids, ids_b, groups), links, groups
        counts.update(links)
        for pair in links:
            holders.setdefault(pair, set()).add(i)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    out = {}
    for i, (ids, links, groups) in found.items():
        n_a, n_b = (len(ids[0]), len(ids[1])) if ids else (0, 0)
        best = sum(counts[p] == most[p[1]] for p in links)
        out[i] = (n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), best, sum(counts[p] for p in links), groups)
    return out, {(*p, len(holders[p]), n) for p, n in counts.items()}


def test_equals_all_pairs_of_tokens(spark):
    rows = list(enumerate(texts(3, 120) + ODD + ["the of the of " * 3000] + ODD))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS chunk", "2 AS id", "3 AS pair")
    documents, pairs = link_tokens(docs.repartition(3), *map(tokenizer_file, PATHS))
    want, want_pairs = expected(rows)
    assert {r[0]: tuple(r[1:]) for r in documents.collect()} == want
    assert {tuple(r) for r in pairs.collect()} == want_pairs


def test_frequent_pairs_use_dense_bitmaps(spark):
    n = token_links.DENSE + 500
    docs = spark.range(n).selectExpr("id AS doc_id", "repeat('of ', 1 + int(id % 3)) AS text").coalesce(1)
    documents, pairs = link_tokens(docs, *map(tokenizer_file, PATHS))
    want, want_pairs = expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert {r[0]: tuple(r[1:]) for r in documents.collect()} == want
    assert {tuple(r) for r in pairs.collect()} == want_pairs


def test_bitmaps_round_trip():
    rng = np.random.default_rng(5)
    for size in (0, 1, token_links.DENSE - 1, token_links.DENSE, 60_000):
        documents = np.sort(rng.choice(1 << 16, size, replace=False))
        assert np.array_equal(unpack_documents(pack_documents(documents)), documents)


def test_no_documents(spark):
    documents, pairs = link_tokens(spark.createDataFrame([], "doc_id long, text string"), *map(tokenizer_file, PATHS))
    assert documents.count() == pairs.count() == 0


def test_forgotten_parts_are_aligned_again(monkeypatch):
    monkeypatch.setattr(token_links, "REMEMBERED", 50)
    aligner, rows = token_links.Aligner(*map(tokenizer_file, PATHS)), texts(4, 30) + ODD
    want, _ = expected(enumerate(rows))
    for i, text in enumerate(rows):
        counts, groups, _, _ = aligner.align([text])
        assert (*counts[0], groups[0]) == (*want[i][:4], want[i][6])

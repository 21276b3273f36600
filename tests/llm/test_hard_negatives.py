"""Hard negatives against all pairs, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from walkshed.llm import hard_negatives
from walkshed.llm.hard_negatives import exact_scores, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("top", [0, 1, 300, 40_000, 2**24, 2**30, 2**60])
def test_packed_scores_are_exact(top):
    rng = random.Random(top)
    a, c = ([[float(rng.randint(-top, top // 2)) for _ in range(7)] for _ in range(n)] for n in (5, 12))
    want = [[max(-(2**63), min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(r, s)))) for s in c] for r in a]
    assert exact_scores(np.array(a), np.array(c)).astype(np.int64).tolist() == want


def expected(rows, step, keep=5):
    kept = {}
    for i, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in vector):
            kept.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for anchor, (label, vector) in kept.items():
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in kept.items() if i != anchor)
        for p, positive in [s for s in scored if kept[s[1]][0] == label][:keep]:
            fits = [(n, i) for n, i in scored if kept[i][0] != label and 80 * -p <= 100 * -n <= 100 * -p]
            out |= {(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(fits[:keep], 1)}
    return out


def test_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [round(x + rng.gauss(0, 0.4), 1) for x in centres[i % 4]], rng.randrange(3)) for i in range(700)]
    rows += [(None, [1.0] * 6, 1), (701, None, 1), (702, [1.0] * 6, None), (703, [1.0, None], 1), (704, [math.nan] * 6, 1)]
    rows += [(705, [math.inf] * 6, 1), (710, [], 1), (720, [1.0, 2.0], 1), (730, [-5.0] * 6, 2), (740, [0.0] * 6, 0)]
    rows += rows[:50] + [(60, [9.0] * 6, 2), (60, [8.0] * 6, 2)]
    rows = [r for r in rows if r[0] != 60 or r[1] == [8.0] * 6]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS place", "3 AS score", "4 AS turn")
    for together in (1 << 17, 30):  # all anchors at once, then in turns
        monkeypatch.setattr(hard_negatives, "TOGETHER", together)
        found = [tuple(r) for r in mine_hard_negatives(table.repartition(3), lambda i: i % 10 == 0).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(rows, 10)


def test_no_rows(spark):
    for rows in ([], [(1, [1.0], 1)], [(10, [1.0], 1)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 10 == 0).count() == 0

import random
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from walkshed.operators import coverage, rings


def sq(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    pts = pts[::-1] if clockwise else pts
    return [[[{"x": float(x), "y": float(y)} for x, y in pts]]]


def whole(shapes):
    """Members seen whole, from a corner outside of all."""
    edges = [[(p["x"], p["y"], q["x"], q["y"]) for ring in s[0] for p, q in zip(ring, ring[1:])] for s in shapes]
    return [coverage.View((-100.3, -100.7), False, np.array(e)) for e in edges]


def test_point_on_shared_edge_and_corner():
    a, b = sq(0, 0, 10, 10), sq(10, 0, 20, 10, clockwise=True)
    assert coverage.point_in_union_interior(10.0, 5.0, whole([a, b]))
    assert not coverage.point_in_union_interior(10.0, 10.0, whole([a, b]))
    assert not coverage.point_in_union_interior(0.0, 5.0, whole([a, b]))
    quads = [sq(x, y, x + 10, y + 10) for x in (0, 10) for y in (0, 10)]
    assert coverage.point_in_union_interior(10.0, 10.0, whole(quads))
    assert not coverage.point_in_union_interior(10.0, 10.0, whole(quads[:3]))


def test_shape_within_union_cases():
    a, b = sq(0, 0, 10, 10), sq(10, 0, 20, 10)
    assert coverage.shape_within_union(sq(8, 2, 12, 4), whole([a, b]))
    assert coverage.shape_within_union(sq(0, 0, 2, 2), whole([a, b]))
    assert not coverage.shape_within_union(sq(18, 2, 22, 4), whole([a, b]))
    assert not coverage.shape_within_union(sq(1, 1, 9, 9), whole([sq(0, 0, 5, 10), sq(0, 0, 5, 10)]))
    assert not coverage.shape_within_union(sq(1, 1, 9, 9), whole([]))


def test_gap_that_opens_where_members_cross():
    # One member lies below a falling line, the other above a rising one; right of x = 7 they part.
    below = [[[{"x": x, "y": y} for x, y in ((-1.0, -1.0), (11.0, -1.0), (11.0, 4.2), (-1.0, 6.6), (-1.0, -1.0))]]]
    above = [[[{"x": x, "y": y} for x, y in ((-1.0, 3.4), (11.0, 5.8), (11.0, 11.0), (-1.0, 11.0), (-1.0, 3.4))]]]
    assert not coverage.shape_within_union(sq(0, 0, 10, 10), whole([below, above]))
    assert coverage.shape_within_union(sq(0, 0, 6, 10), whole([below, above]))


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 8), st.integers(0, 8), st.integers(1, 6), st.integers(1, 6))
def test_within_grid_union_matches_cell_count(x, y, w, h):
    # A footprint on integer coordinates lies in the union of the unit cells of a mask
    # exactly when every unit cell under it is in the mask.
    rnd = random.Random(x * 131 + y * 17 + w * 7 + h)
    mask = {(i, j) for i in range(16) for j in range(16) if rnd.random() < 0.85}
    members = [sq(i, j, i + 1, j + 1) for i, j in mask]
    near = [m for (i, j), m in zip(mask, members) if x - 1 <= i <= x + w and y - 1 <= j <= y + h]
    want = all((i, j) in mask for i in range(x, x + w) for j in range(y, y + h))
    assert coverage.shape_within_union(sq(x, y, x + w, y + h), whole(near)) == want


def test_assemble_rings_any_order_and_direction():
    pos = {i: (float(i), float(i * i % 7)) for i in range(1, 7)}

    def way(ids):
        return (ids, [pos[i] for i in ids])

    ringset = rings.assemble([way([3, 4, 5]), way([1, 2, 3]), way([1, 6, 5])])
    assert ringset is not None and len(ringset) == 1 and len(ringset[0]) == 7
    assert ringset[0][0] == ringset[0][-1]
    assert rings.assemble([way([1, 2, 3]), way([3, 4])]) is None
    assert rings.assemble([way([1, 2, 1])]) is None


def test_a_ring_of_very_many_ways_closes_soon():
    n = 50_000
    ways = [([i, (i + 1) % n], [(float(i), 0.0), (float((i + 1) % n), 0.0)]) for i in range(n)]
    ways = [(ids[::-1], pos[::-1]) if i % 3 else (ids, pos) for i, (ids, pos) in enumerate(ways)]
    random.Random(1).shuffle(ways)
    start = time.process_time()
    found = rings.assemble(ways)
    assert time.process_time() - start < 5
    assert len(found) == 1 and len(found[0]) == n + 1 and len(set(found[0])) == n


def test_ways_join_in_their_order():
    # At node 3 two ways go on; the one named first is taken, and the other closes a ring of its own.
    place = lambda ids: [(float(i), float(i * i)) for i in ids]
    ways = [(ids, place(ids)) for ids in ([1, 2, 3], [3, 4, 1], [3, 5, 6], [6, 7, 3])]
    assert rings.assemble(ways) == [place([1, 2, 3, 4, 1]), place([3, 5, 6, 7, 3])]

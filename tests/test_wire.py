"""Decoding of extract blocks against messages written out by hand."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from walkshed.sources import pbf, wire


def number(n):
    out, n = [], n % 2**64
    while n > 127:
        out.append(n % 128 + 128)
        n //= 128
    return bytes([*out, n])


def text(field, content):
    return number(8 * field + 2) + number(len(content)) + content


def packed(field, values):
    return text(field, b"".join(map(number, values)))


def signed(values):
    return [2 * v if v >= 0 else -2 * v - 1 for v in values]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=6), max_size=6))
def test_lists_of_many_messages(lists):
    # The first number stands by itself, the rest are packed; another field comes in between.
    messages = [b"".join([number(24) + number(n) for n in ns[:1]]) + text(9, b"\xff") + packed(3, ns[1:]) for ns in lists]
    ends = np.cumsum([0, *map(len, messages)])
    found = wire.Messages(np.frombuffer(b"".join(messages), np.uint8), ends[:-1], ends[1:])
    values, counts = found.lists(3)
    assert values.astype(np.int64).tolist() == [n for ns in lists for n in ns]
    assert counts.tolist() == [len(ns) for ns in lists]
    value, missing = found.value(3)
    assert [None if m else int(v) for v, m in zip(value.astype(np.int64), missing)] == [ns[-1] if ns else None for ns in lists]


@given(st.lists(st.integers(-(2**62), 2**62)))
def test_signed_numbers(values):
    assert wire.zigzag(np.array(signed(values), np.uint64)).tolist() == values


TEXTS = ["", "name", "Pine", "shop", "é", "name", "outer"]


def block(group):
    """A block with one group; its table of texts holds one text twice."""
    blob = text(1, b"".join(text(1, t.encode()) for t in TEXTS)) + text(2, group)
    return text(1, blob)


def rows(group, entity):
    return [r for b in pbf.decode_blob(block(group), entity) for r in b.to_pylist()]


def test_nodes_stored_together():
    # The second node has no tags, the third an empty value, the last one key twice.
    tags = [1, 2, 3, 4, 0, 0, 3, 0, 0, 1, 2, 5, 4, 0]
    dense = packed(1, signed([5, -7, 1, 1])) + packed(8, signed([446500000, 1, 0, 0])) + packed(9, signed([-10, 0, 0, 5]))
    got = rows(text(2, dense + packed(10, tags)), "node")
    assert [r["id"] for r in got] == [5, -2, -1, 0]
    assert [r["lat"] for r in got[:2]] == [44.65, 44.6500001] and got[3]["lon"] == -5e-7
    assert [dict(r["tags"]) for r in got] == [{"name": "Pine", "shop": "é"}, {}, {"shop": ""}, {"name": "é"}]
    assert len(got[3]["tags"]) == 1 and got[0]["version"] is got[0]["user"] is got[0]["timestamp"] is None


def test_ways_and_relations():
    edit = text(4, number(8) + number(3) + number(32) + number(77))
    ways = text(3, number(8) + number(9) + packed(8, signed([10, 1, -1]))) + text(3, number(8) + number(8) + edit)
    got = rows(ways, "way")
    assert [(r["id"], r["refs"], r["version"], r["uid"]) for r in got] == [(9, [10, 11, 10], None, None), (8, [], 3, 77)]
    relation = number(8) + number(4) + packed(2, [1]) + packed(3, [2]) + packed(8, [6, 0]) + packed(9, signed([9, -1])) + packed(10, [1, 0])
    got = rows(text(4, relation), "relation")
    assert got[0]["members"] == [{"type": "way", "ref": 9, "role": "outer"}, {"type": "node", "ref": 8, "role": ""}]
    assert dict(got[0]["tags"]) == {"name": "Pine"} and rows(ways, "relation") == rows(b"", "node") == []


def test_unknown_kinds_of_fields_are_refused():
    with pytest.raises(ValueError):
        list(wire.spans(b"\x0b", 0, 1))

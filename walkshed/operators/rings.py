"""Ring assembly for multipolygon and boundary relations.

Relation members are ways that must join end to end, in any order and
direction, into closed rings. This runs per relation in ``applyInPandas``:
Spark has already joined every member way to its node positions and grouped
the members of one relation together, so a group holds one relation only.
"""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pandas as pd

OUTPUT_SCHEMA = "rel_id long, reason string, way_json string"


def _loops(ids: list[int], pos: list[tuple[float, float]]) -> list[list[tuple[float, float]]] | None:
    """Part a closed ring at each node it passes twice; None if a part has no area."""
    path, at, rings = [], {}, []
    for node, place in zip(ids, pos, strict=True):
        if node in at:
            first = at[node]
            loop = [p for _, p in path[first:]] + [place]
            if len(loop) < 4:
                return None
            rings.append(loop)
            for gone, _ in path[first:]:
                del at[gone]
            del path[first:]
        at[node] = len(path)
        path.append((node, place))
    return rings


def assemble(ways: list[tuple[list[int], list[tuple[float, float]]]]) -> list[list[tuple[float, float]]] | None:
    """Join node sequences end to end into closed rings; None if any ring stays open.

    Each way is ``(node_ids, positions)``. A closed way is a ring by itself;
    open ways are chained by matching end nodes, reversing a way when needed.
    """
    if any(len(ids) < 2 for ids, _ in ways):
        return None
    # The ways at each end node, first one last.
    at_end = defaultdict(list)
    for i in reversed(range(len(ways))):
        for node in {ways[i][0][0], ways[i][0][-1]}:
            at_end[node].append(i)
    used, rings = set(), []
    for i, (first_ids, first_pos) in enumerate(ways):
        if i in used:
            continue
        used.add(i)
        ids, pos = list(first_ids), list(first_pos)
        while ids[0] != ids[-1]:
            here = at_end[ids[-1]]
            while here and here[-1] in used:
                here.pop()
            if not here:
                return None
            used.add(here[-1])
            more_ids, more_pos = ways[here.pop()]
            step = 1 if more_ids[0] == ids[-1] else -1
            ids += more_ids[::step][1:]
            pos += more_pos[::step][1:]
        loops = _loops(ids, pos)
        if loops is None:
            return None
        rings += loops
    return rings


def _ring_area(r: list[tuple[float, float]]) -> float:
    a = np.asarray(r, dtype=float)
    a = a - a[0]
    return 0.5 * abs(float(np.sum(a[:-1, 0] * a[1:, 1] - a[1:, 0] * a[:-1, 1])))


def _inside(x: float, y: float, ring: list[tuple[float, float]]) -> bool:
    a = np.asarray(ring, dtype=float)
    ax, ay, bx, by = a[:-1, 0], a[:-1, 1], a[1:, 0], a[1:, 1]
    straddle = (ay > y) != (by > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = ax + (y - ay) * (bx - ax) / (by - ay)
    return bool(np.count_nonzero(straddle & (xc > x)) % 2)


def _holder(inner: list[tuple[float, float]], outers: list[list[tuple[float, float]]]) -> int | None:
    """Index of the smallest outer ring holding the inner ring's vertices."""
    best, best_area = None, None
    for i, o in enumerate(outers):
        verts = {tuple(p) for p in o}
        probe = next((p for p in inner if tuple(p) not in verts), inner[0])
        if _inside(probe[0], probe[1], o):
            a = _ring_area(o)
            if best is None or a < best_area:
                best, best_area = i, a
    return best


def polygon_of(members: pd.DataFrame) -> tuple[str | None, list | None]:
    """``(reason, shape)`` of one relation: a reject reason, or the stitched shape."""
    m = members.sort_values("pos")
    if m["missing_nodes"].any():
        return "missing_node", None
    if not m["found"].all():
        return "missing_member", None

    def ways_of(role_mask) -> list:
        sel = m[role_mask]
        return [
            (list(ids), list(zip(xs, ys)))
            for ids, xs, ys in zip(sel["node_ids"], sel["xs"], sel["ys"])
        ]

    outer = assemble(ways_of(m["role"].isin(["outer", ""])))
    inner = assemble(ways_of(m["role"] == "inner"))
    if outer is None or inner is None or not outer:
        return "unclosed", None
    parts = [[o] for o in outer]
    for r in inner:
        h = _holder(r, outer)
        if h is not None:
            parts[h].append(r)
    return None, parts


def stitch(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
    """``applyInPandas`` body: one output row per relation, a shape or a reason."""
    reason, parts = polygon_of(members)
    text = None
    if parts is not None:
        text = json.dumps([[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts])
    return pd.DataFrame({"rel_id": [int(key[0])], "reason": [reason], "way_json": [text]})

"""Exact containment tests for the few cases that joins cannot settle.

A point on the edge of a region member, or a footprint whose box meets a
member's edges, needs the union of all members around it. These helpers work on
one such case at a time, on executors, inside ``mapInPandas``. The Spark side
has already gathered, for each case, the members' edges at that place and
whether each member holds the place's corner, so the input is small.

A footprint arrives as JSON text of nested lists: parts, then rings, then
vertices ``{"x": .., "y": ..}``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

EPS = 1e-6


def _xy(v) -> tuple[float, float]:
    if isinstance(v, dict):
        return float(v["x"]), float(v["y"])
    return float(v[0]), float(v[1])


def shape_parts(shape) -> list[list[np.ndarray]]:
    """Nested list or Arrow-converted shape as parts of rings of ``(n, 2)`` arrays."""
    parts = []
    if shape is None:
        return parts
    for part in shape:
        rings = []
        for ring in part if part is not None else []:
            if ring is None or len(ring) == 0:
                continue
            rings.append(np.array([_xy(v) for v in ring], dtype=float))
        if rings:
            parts.append(rings)
    return parts


def _segments(parts: list[list[np.ndarray]]) -> np.ndarray:
    segs = [np.hstack([r[:-1], r[1:]]) for rings in parts for r in rings if len(r) >= 2]
    return np.vstack(segs) if segs else np.zeros((0, 4))


def crossings(edges: np.ndarray, axis: int, at: float) -> np.ndarray:
    """Where edges cross the line on which coordinate ``axis`` is ``at``: their other coordinate."""
    a, b = edges[:, axis], edges[:, axis + 2]
    cut = (a > at) != (b > at)
    a, b, c, d = a[cut], b[cut], edges[cut, 1 - axis], edges[cut, 3 - axis]
    return c + (at - a) * (d - c) / (b - a)


def _odd(places: np.ndarray, start: float, end: float) -> bool:
    return bool(np.count_nonzero((places > start) & (places <= end)) % 2)


class View:
    """A region member as seen around a place: its edges there, and whether it holds the place's corner.

    The corner lies below and to the left of everything asked about, and on no edge.
    """

    def __init__(self, corner: tuple[float, float], inside: bool, edges: np.ndarray):
        self.corner, self.inside, self.edges = corner, bool(inside), edges
        self.below = crossings(edges, 1, corner[1])

    def holds_below(self, x: float) -> bool:
        """Whether the point at ``x`` level with the corner is inside."""
        return self.inside ^ _odd(self.below, self.corner[0], x)

    def holds(self, x: float, y: float) -> bool:
        return self.holds_below(x) ^ _odd(crossings(self.edges, 0, x), self.corner[1], y)

    def intervals(self, x: float) -> list[tuple[float, float]]:
        """The stretches of y above the corner that the member holds at ``x``."""
        ys = crossings(self.edges, 0, x)
        ends = [*([self.corner[1]] if self.holds_below(x) else []), *np.sort(ys[ys > self.corner[1]]), math.inf]
        return _pairs(ends)


def _seg_dist(x: float, y: float, s: np.ndarray) -> np.ndarray:
    ax, ay, bx, by = s[:, 0], s[:, 1], s[:, 2], s[:, 3]
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(len2 > 0, ((x - ax) * dx + (y - ay) * dy) / len2, 0.0)
    t = np.clip(t, 0.0, 1.0)
    return np.hypot(ax + t * dx - x, ay + t * dy - y)


def point_in_union_interior(x: float, y: float, views: list[View], eps: float = EPS) -> bool:
    """True when the union of the members covers a whole neighbourhood of (x, y).

    A point on an edge shared by two members is inside; on the outer edge it
    is outside. Around the point, edges through it split the plane into
    sectors; the point is interior when a probe inside every sector lies
    strictly inside some member.
    """
    segs = np.vstack([v.edges for v in views]) if views else np.zeros((0, 4))
    d = _seg_dist(x, y, segs)
    incident = d <= eps
    if not incident.any():
        return any(v.holds(x, y) for v in views)
    ends = segs[incident].reshape(-1, 2) - (x, y)
    reach = np.hypot(ends[:, 0], ends[:, 1])
    ends, reach = ends[reach > eps], reach[reach > eps]
    if not len(ends):
        return False
    # Probes stay nearer than any other edge, and within what the views show.
    room = [x - views[0].corner[0], y - views[0].corner[1]]
    delta = 0.5 * min([*reach, *d[~incident], *room])
    angles = np.unique(np.round(np.arctan2(ends[:, 1], ends[:, 0]), 12))
    nxt = np.append(angles[1:], angles[0] + 2 * math.pi)
    for mid in (angles + nxt) / 2:
        qx, qy = x + delta * math.cos(mid), y + delta * math.sin(mid)
        if not any(v.holds(qx, qy) for v in views):
            return False
    return True


def _pairs(ys) -> list[tuple[float, float]]:
    return [(ys[i], ys[i + 1]) for i in range(0, len(ys) - 1, 2)]


def _merge(iv: list[tuple[float, float]], tol: float) -> list[tuple[float, float]]:
    out: list[list[float]] = []
    for a, b in sorted(iv):
        if out and a <= out[-1][1] + tol:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _crossing_xs(f: np.ndarray, m: np.ndarray) -> np.ndarray:
    """x positions where segments of ``f`` properly cross segments of ``m``."""
    if len(f) == 0 or len(m) == 0:
        return np.zeros(0)
    p = f[:, None, :2]
    r = f[:, None, 2:] - f[:, None, :2]
    q = m[None, :, :2]
    s = m[None, :, 2:] - m[None, :, :2]
    rxs = r[..., 0] * s[..., 1] - r[..., 1] * s[..., 0]
    qp = q - p
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (qp[..., 0] * s[..., 1] - qp[..., 1] * s[..., 0]) / rxs
        u = (qp[..., 0] * r[..., 1] - qp[..., 1] * r[..., 0]) / rxs
        ok = (rxs != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        xs = p[..., 0] + np.where(ok, t, 0.0) * r[..., 0]
    return np.broadcast_to(xs, ok.shape)[ok]


def shape_within_union(shape, views: list[View], tol: float = EPS) -> bool:
    """True when ``shape`` lies within the union of the members.

    No point of the shape may be outside the union, and the interiors must
    meet. The shape is cut into vertical slabs at every vertex and edge
    crossing; within a slab no edges cross, so comparing the shape's
    y-intervals with the merged member y-intervals on the slab's midline
    decides the whole slab.
    """
    f = _segments(shape_parts(shape))
    if len(f) == 0:
        return False
    fminx, fmaxx = float(min(f[:, 0].min(), f[:, 2].min())), float(max(f[:, 0].max(), f[:, 2].max()))
    if fmaxx <= fminx:
        return False
    edges = np.vstack([v.edges for v in views]) if views else np.zeros((0, 4))
    # Members can also cross each other under the shape, where a gap between them may open.
    ev = np.concatenate([f[:, 0], f[:, 2], edges[:, 0], edges[:, 2], _crossing_xs(f, edges), _crossing_xs(edges, edges)])
    ev = np.unique(ev[(ev >= fminx) & (ev <= fmaxx)])
    covered_any = False
    for x0, x1 in zip(ev[:-1], ev[1:]):
        xm = (x0 + x1) / 2
        f_iv = [(a, b) for a, b in _pairs(np.sort(crossings(f, 0, xm))) if b - a > 0]
        if not f_iv:
            continue
        covered_any = True
        merged = _merge([iv for v in views for iv in v.intervals(xm)], tol)
        for a, b in f_iv:
            if not any(lo - tol <= a and b <= hi + tol for lo, hi in merged):
                return False
    return covered_any


def _views(case) -> list[View]:
    corner = case.corner_x, case.corner_y
    return [View(corner, i, np.asarray(e, float).reshape(-1, 4)) for i, e in zip(case.inside, case.edges)]


def resolve_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: the points ``px, py`` that the members around them hold in their interior."""
    for pdf in batches:
        inside = [point_in_union_interior(case.px, case.py, _views(case)) for case in pdf.itertuples()]
        yield pdf[np.array(inside, bool)][["px", "py", "region"]]


def resolve_shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: the footprints ``way`` that lie within the members at their box."""
    for pdf in batches:
        within = [shape_within_union(json.loads(case.way), _views(case)) for case in pdf.itertuples()]
        yield pdf[np.array(within, bool)].drop(columns=["way", "corner_x", "corner_y", "inside", "edges"])

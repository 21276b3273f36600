import math
import os

import numpy as np
import pytest

from walkshed.plans import access

HOMES = ("detached", "apartments", "bungalow", "house", "residential", "yes")


def shape_distance(px, py, shape):
    """Least distance from a point to a shape by brute force; 0 inside (even-odd per part)."""
    best = math.inf
    inside = False
    for part in shape:
        crossings = 0
        for ring in part:
            a = np.array([(p["x"], p["y"]) for p in ring])
            ax, ay, bx, by = a[:-1, 0] - px, a[:-1, 1] - py, a[1:, 0] - px, a[1:, 1] - py
            dx, dy = bx - ax, by - ay
            l2 = dx * dx + dy * dy
            with np.errstate(divide="ignore", invalid="ignore"):
                t = np.clip(np.where(l2 > 0, -(ax * dx + ay * dy) / l2, 0.0), 0, 1)
                xc = ax - ay * dx / dy
            best = min(best, float(np.min(np.hypot(ax + t * dx, ay + t * dy))))
            crossings += int(np.count_nonzero(((ay > 0) != (by > 0)) & (xc > 0)))
        inside |= crossings % 2 == 1
    return 0.0 if inside else best


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_nearest_store_equals_brute_force(spark, data_root, sf):
    data_dir = os.path.join(data_root, sf)
    pts = spark.read.parquet(f"{data_dir}/map_points.parquet").collect()
    polys = spark.read.parquet(f"{data_dir}/map_polygons.parquet").collect()
    stores = [(r.osm_id, r.way.x, r.way.y) for r in pts if r.shop == "supermarket" and r.way is not None
              and r.way.x is not None]
    from walkshed.functions import geometry as G

    poly_stores = (
        spark.read.parquet(f"{data_dir}/map_polygons.parquet")
        .filter("shop = 'supermarket' AND way IS NOT NULL")
        .select("osm_id", G.centroid("way").alias("c"))
        .collect()
    )
    stores += [(r.osm_id, r.c.x, r.c.y) for r in poly_stores]
    got = access.nearest_store_table(
        spark.read.parquet(f"{data_dir}/map_points.parquet"), spark.read.parquet(f"{data_dir}/map_polygons.parquet")
    ).collect()
    assert len(got) == sum(1 for r in polys if r.building is not None)
    shapes = {}
    for r in polys:
        if r.building in HOMES and r.way_area is not None and r.way_area < 500 and r.way is not None:
            shapes.setdefault(r.osm_id, []).append(r.way)
    want = {}
    for osm_id, ways in shapes.items():
        for way in ways:
            plain = [[[p.asDict() for p in ring] for ring in part] for part in way]
            best = min((shape_distance(sx, sy, plain), sid, sx, sy) for sid, sx, sy in stores)
            want.setdefault(osm_id, []).append((round(best[0], 6), best[1]))
    have = {}
    for g in got:
        if g.store_id is not None:
            have.setdefault(g.osm_id, []).append((round(g.distance, 6), g.store_id))
    assert set(have) == set(want)
    for k in want:
        h, w = sorted(have[k]), sorted(want[k])
        assert [sid for _, sid in h] == [sid for _, sid in w]
        assert [d for d, _ in h] == pytest.approx([d for d, _ in w], abs=1e-5)

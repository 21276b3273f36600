import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import rect, ring
from walkshed.operators import spatial

SHAPE = "array<array<array<struct<x:double,y:double>>>>"


def brute_nearest(shapes, stores):
    """Least distance point-to-rectangle by closed form, ties by id, x, y."""
    out = {}
    for k, (x0, y0, x1, y1) in shapes.items():
        best = None
        for sid, sx, sy in stores:
            dx = max(x0 - sx, 0.0, sx - x1)
            dy = max(y0 - sy, 0.0, sy - y1)
            cand = (math.hypot(dx, dy), sid, sx, sy)
            if best is None or cand < best:
                best = cand
        out[k] = best
    return out


def test_nearest_equals_brute_force(spark):
    rnd = random.Random(7)
    shapes = {}
    for k in range(150):
        x0, y0 = rnd.uniform(0, 20000), rnd.uniform(0, 20000)
        shapes[k] = (x0, y0, x0 + rnd.uniform(5, 40), y0 + rnd.uniform(5, 40))
    stores = [(1000 + i, float(rnd.randint(0, 200) * 100), float(rnd.randint(0, 200) * 100)) for i in range(25)]
    stores.append((2000, stores[0][1], stores[0][2]))  # a co-located twin: ties go to the lower id
    sdf = spark.createDataFrame(
        [(k, [[rect(*b)]]) for k, b in shapes.items()], f"k long, way {SHAPE}"
    )
    pdf = spark.createDataFrame(stores + [(3000, None, None)], "store_id long, sx double, sy double")
    for start in (None, 50.0, 100000.0):
        got = {r.k: r for r in spatial.nearest_points(sdf, pdf, ["k"], start_radius=start).collect()}
        want = brute_nearest(shapes, stores)
        assert set(got) == set(want)
        for k, w in want.items():
            assert got[k].distance == pytest.approx(w[0], abs=1e-6)
            assert got[k].store_id == w[1]


def test_nearest_to_footprint_not_centroid(spark):
    sdf = spark.createDataFrame([(1, [[rect(0, 0, 40, 4)]])], f"k long, way {SHAPE}")
    pdf = spark.createDataFrame([(1, 42.0, 2.0), (2, 20.0, 9.0)], "store_id long, sx double, sy double")
    r = spatial.nearest_points(sdf, pdf, ["k"]).first()
    assert r.store_id == 1 and r.distance == pytest.approx(2.0)


def test_nearest_with_no_points(spark):
    sdf = spark.createDataFrame([(1, [[rect(0, 0, 4, 4)]])], f"k long, way {SHAPE}")
    pdf = spark.createDataFrame([], "store_id long, sx double, sy double")
    assert spatial.nearest_points(sdf, pdf, ["k"]).count() == 0


def two_squares(spark):
    return spark.createDataFrame(
        [("z", [[rect(0, 0, 10, 10)]]), ("z", [[rect(10, 0, 20, 10)]])], f"region string, way {SHAPE}"
    )


def test_points_in_union_interior(spark):
    pts = spark.createDataFrame([(10.0, 5.0), (0.0, 5.0), (10.0, 10.0), (5.0, 5.0), (25.0, 5.0)], "px double, py double")
    got = {(r.px, r.py) for r in spatial.points_in_region(pts, two_squares(spark)).collect()}
    assert got == {(10.0, 5.0), (5.0, 5.0)}


def test_point_at_corner_of_four_zones(spark):
    zones = spark.createDataFrame(
        [("z", [[rect(x, y, x + 10, y + 10)]]) for x in (0, 10) for y in (0, 10)], f"region string, way {SHAPE}"
    )
    pts = spark.createDataFrame([(10.0, 10.0), (10.0, 20.0)], "px double, py double")
    got = {(r.px, r.py) for r in spatial.points_in_region(pts, zones).collect()}
    assert got == {(10.0, 10.0)}


def shapes_of(spark, rects):
    return spark.createDataFrame([(i, [[rect(*r)]]) for i, r in enumerate(rects)], f"k long, way {SHAPE}")


def test_shapes_within_union(spark):
    fp = shapes_of(spark, [(8, 2, 12, 4), (0, 0, 2, 2), (18, 2, 22, 4), (3, 3, 5, 5)])
    got = {r.k for r in spatial.shapes_in_region(fp, two_squares(spark), ["k"]).collect()}
    assert got == {0, 1, 3}


def test_footprint_bridging_a_notch_is_outside(spark):
    # A U-shaped zone: every vertex of the footprint is inside, its middle is not.
    u = [{"x": float(x), "y": float(y)} for x, y in
         [(0, 0), (30, 0), (30, 20), (20, 20), (20, 5), (10, 5), (10, 20), (0, 20), (0, 0)]]
    zones = spark.createDataFrame([("z", [[u]])], f"region string, way {SHAPE}")
    fp = shapes_of(spark, [(5, 10, 25, 12), (2, 2, 28, 4)])
    got = {r.k for r in spatial.shapes_in_region(fp, zones, ["k"]).collect()}
    assert got == {1}


def test_footprint_around_a_hole_is_outside(spark):
    zones = spark.createDataFrame([("z", [[rect(0, 0, 30, 30), rect(10, 10, 12, 12)]])], f"region string, way {SHAPE}")
    fp = shapes_of(spark, [(5, 5, 20, 20), (20, 20, 25, 25)])
    got = {r.k for r in spatial.shapes_in_region(fp, zones, ["k"]).collect()}
    assert got == {1}


def test_two_identical_half_zones_do_not_cover(spark):
    zones = spark.createDataFrame([("z", [[rect(0, 0, 5, 10)]]), ("z", [[rect(0, 0, 5, 10)]])], f"region string, way {SHAPE}")
    fp = shapes_of(spark, [(1, 1, 9, 9)])
    assert spatial.shapes_in_region(fp, zones, ["k"]).count() == 0


def test_empty_region_keeps_nothing(spark):
    zones = spark.createDataFrame([], f"region string, way {SHAPE}")
    fp = shapes_of(spark, [(1, 1, 9, 9)])
    assert spatial.shapes_in_region(fp, zones, ["k"]).count() == 0
    pts = spark.createDataFrame([(1.0, 1.0)], "px double, py double")
    assert spatial.points_in_region(pts, zones).count() == 0


def test_cells_cover_the_box(spark):
    df = spark.createDataFrame([(1, -1500.0, 10.0, 999.0, 2000.0)], "id int, minx double, miny double, maxx double, maxy double")
    cells = {(r.cell_x, r.cell_y) for r in spatial.with_cells(df, 1000.0).collect()}
    assert cells == {(x, y) for x in (-2, -1, 0) for y in (0, 1, 2)}


def test_distant_towns_do_not_widen_the_first_search(spark):
    rnd = random.Random(2)
    town = [(rnd.uniform(0, 1000), rnd.uniform(0, 1000)) for _ in range(400)]
    far = [(x + 1e7, y + 1e6) for x, y in town[:100]]

    def spacing(points, span):
        return spatial.point_spacing(spark.createDataFrame(points, "x double, y double"), F.col("x"), F.col("y"), span)

    assert 25 < spacing(town, 1500.0) < 100
    assert spacing(town + far, 1.1e7) < 2 * spacing(town, 1500.0)


def test_long_outlines_are_seen_a_few_edges_at_a_time(spark):
    # Two zones share a jagged line of 3,000 corners through several grid squares.
    rnd = random.Random(5)
    line = [(2000 + rnd.uniform(-40, 40), y) for y in map(float, range(3000))]
    west = [(0, 0), *line, (0, 2999), (0, 0)]
    east = [(4000, 0), *line, (4000, 2999), (4000, 0)]
    zones = spark.createDataFrame([(r, [[ring(z)]]) for r, z in (("w", west), ("both", west), ("both", east))],
                                  f"region string, way {SHAPE}")
    boxes = [(rnd.uniform(1900, 2060), rnd.uniform(-3, 2995)) for _ in range(300)]
    boxes = [(x, y, x + rnd.uniform(1, 30), y + rnd.uniform(1, 9)) for x, y in boxes]
    got = {(r.region, r.k) for r in spatial.shapes_in_region(shapes_of(spark, boxes), zones, ["k"]).collect()}

    def west_of_line(x0, y0, x1, y1):
        # A box is west of the line if the line's corners and its places at the box's top and bottom are.
        inside = [x for x, y in line if y0 < y < y1]
        ends = [line[int(y)][0] + (y % 1) * (line[int(y) + 1][0] - line[int(y)][0]) for y in (y0, y1)]
        return min(inside + ends) >= x1

    high = {k for k, b in enumerate(boxes) if b[1] >= 0 and b[3] < 2998}
    assert {k for r, k in got if r == "both"} == {k for k, b in enumerate(boxes) if b[1] >= 0 and b[3] <= 2999}
    assert {k for r, k in got if r == "w"} & high == {k for k in high if west_of_line(*boxes[k])}

    index = spatial.RegionIndex(zones)
    spans = spark.createDataFrame([(k, *b) for k, b in enumerate(boxes)], "k long, fminx double, fminy double, fmaxx double, fmaxy double")
    seen = index.around(spans, ["k"]).where("not clear").collect()
    assert seen and max(len(e) // 4 for r in seen for e in r.edges) <= 12

    spots = spark.createDataFrame([*line[1:-1:50], (2500.0, 10.0), (1500.0, 0.0)], "px double, py double")
    found = {(r.region, r.py) for r in spatial.points_in_region(spots, zones).collect()}
    assert found == {("both", float(y)) for _, y in line[1:-1:50]} | {("both", 10.0)}


def test_parts_of_a_zone_that_overlap_are_joined(spark):
    zones = spark.createDataFrame([("z", [[rect(0, 0, 10, 10)], [rect(5, 0, 15, 10)]])], f"region string, way {SHAPE}")
    got = spatial.shapes_in_region(shapes_of(spark, [(6, 2, 9, 4), (2, 2, 14, 4), (12, 2, 16, 4)]), zones, ["k"])
    assert {r.k for r in got.collect()} == {0, 1}

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rect, ring
from walkshed.functions import geometry as G

SHAPE = "way array<array<array<struct<x:double,y:double>>>>"


def shapes_df(spark, shapes):
    return spark.createDataFrame([(i, s) for i, s in enumerate(shapes)], f"id int, {SHAPE}")


def test_area_and_centroid_of_holed_square_any_direction(spark):
    outer_ccw, outer_cw = rect(0, 0, 10, 10), rect(0, 0, 10, 10, clockwise=True)
    hole_ccw, hole_cw = rect(1, 1, 3, 3), rect(1, 1, 3, 3, clockwise=True)
    shapes = [[[o, h]] for o in (outer_ccw, outer_cw) for h in (hole_ccw, hole_cw)]
    rows = shapes_df(spark, shapes).select(G.area("way").alias("a"), G.centroid("way").alias("c")).collect()
    for r in rows:
        assert r.a == pytest.approx(96.0, abs=1e-9)
        assert r.c.x == pytest.approx(5.125, abs=1e-9)
        assert r.c.y == pytest.approx(5.125, abs=1e-9)


def test_centroid_precise_far_from_origin(spark):
    x0, y0 = -13650000.123, 5700000.456
    s = [[rect(x0, y0, x0 + 10.1, y0 + 12.3)]]
    r = shapes_df(spark, [s]).select(G.centroid("way").alias("c"), G.area("way").alias("a")).first()
    assert abs(r.c.x - (x0 + 5.05)) < 1e-6
    assert abs(r.c.y - (y0 + 6.15)) < 1e-6
    assert r.a == pytest.approx(10.1 * 12.3, rel=1e-9)


def test_multipart_and_flat_shapes(spark):
    two = [[rect(0, 0, 2, 2)], [rect(10, 0, 12, 2)]]
    flat = [[ring([(0, 0), (4, 0), (0, 0)])]]
    dot = [[ring([(3, 3), (3, 3)])]]
    rows = shapes_df(spark, [two, flat, dot, None]).orderBy("id").select(G.centroid("way").alias("c")).collect()
    assert (rows[0].c.x, rows[0].c.y) == pytest.approx((6.0, 1.0))
    assert (rows[1].c.x, rows[1].c.y) == pytest.approx((2.0, 0.0))
    assert (rows[2].c.x, rows[2].c.y) == pytest.approx((3.0, 3.0))
    assert rows[3].c is None


def test_point_distance_to_holed_square(spark):
    s = [[rect(0, 0, 10, 10), rect(1, 1, 3, 3)]]
    df = spark.createDataFrame([(float(x), float(y), s) for x, y in [(5, 5), (10, 5), (2, 2), (13, 14)]], f"x double, y double, {SHAPE}")
    got = [r.d for r in df.select(G.distance_point_shape(G.point("x", "y"), "way").alias("d")).collect()]
    assert got == pytest.approx([0.0, 0.0, 1.0, 5.0])


def test_point_location_classes(spark):
    s = [[rect(0, 0, 10, 10), rect(4, 4, 6, 6)]]
    pts = [(5, 2, "in"), (0, 5, "on"), (5, 5, "out"), (4, 5, "on"), (11, 5, "out")]
    df = spark.createDataFrame([(float(x), float(y), s) for x, y, _ in pts], f"x double, y double, {SHAPE}")
    got = [r.l for r in df.select(G.point_location(G.point("x", "y"), "way").alias("l")).collect()]
    assert got == [p[2] for p in pts]


@settings(max_examples=20, deadline=None)
@given(st.floats(-179.0, 179.0), st.floats(-84.0, 84.0))
def test_mercator_round_trip(spark, lon, lat):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    r = df.select(G.to_lonlat(G.to_mercator("lon", "lat")).alias("ll"), G.to_mercator("lon", "lat").alias("p")).first()
    assert r.ll.lon == pytest.approx(lon, abs=1e-9)
    assert r.ll.lat == pytest.approx(lat, abs=1e-9)
    assert r.p.x == pytest.approx(6378137.0 * math.radians(lon))


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(G.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("d")).first().d
    assert d == pytest.approx(6371008.8 * math.pi / 180, rel=1e-12)

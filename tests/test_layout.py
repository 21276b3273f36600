import math
import os
from collections import Counter

import pytest
from conftest import rect, ring
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import layout
from walkshed.plans import access

BOX = layout.Window(0.0, 0.0, 10.0, 10.0)


@pytest.mark.parametrize("shape, touches", [
    ([[rect(2, 2, 3, 3)]], True),
    ([[rect(-5, -5, 20, 20)]], True),
    ([[rect(-5, 4, 20, 6)]], True),  # no vertex inside
    ([[rect(10, 10, 20, 20)]], True),  # a shared corner
    ([[rect(10.5, 0, 20, 20)]], False),
    ([[ring([(-9, 5), (5, 19), (-9, 19), (-9, 5)])]], False),  # only the boxes meet
    ([[rect(-9, -9, 30, 30), rect(-1, -1, 11, 11, clockwise=True)]], False),  # the window lies in a hole
    ([[rect(-9, -9, 30, 30), rect(-1, -1, 9, 9, clockwise=True)]], True),
    ([[rect(50, 50, 60, 60)], [rect(1, 1, 2, 2)]], True),
])
def test_shapes_that_touch_a_window(spark, shape, touches):
    df = spark.createDataFrame([(shape,)], f"way {G.SHAPE.simpleString()}")
    assert df.select(layout.touches(BOX, "way")).first()[0] is touches


def crosses(window, a, b):
    """Whether a segment has a point in a box, by cutting it at the box's four sides."""
    low, high = 0.0, 1.0
    for axis, (least, most) in (("x", window[::2]), ("y", window[1::2])):
        start, step = a[axis], b[axis] - a[axis]
        if step == 0:
            if not least <= start <= most:
                return False
            continue
        ends = sorted(((least - start) / step, (most - start) / step))
        low, high = max(low, ends[0]), min(high, ends[1])
    return low <= high


def expected(window, shape):
    inside = False
    for part in shape:
        odd = False
        for loop in part:
            for a, b in zip(loop, loop[1:]):
                if crosses(window, a, b):
                    return True
                if (a["y"] > window.miny) != (b["y"] > window.miny):
                    odd ^= a["x"] + (window.miny - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]) > window.minx
        inside |= odd
    return inside


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_features_in_window(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    corners = [(6378137 * math.radians(x), 6378137 * math.asinh(math.tan(math.radians(y)))) for x, y in ((-122.9, 44.65), (-122.7, 44.75))]
    window, want = layout.Window(*corners[0], *corners[1]), Counter()
    for r in spark.read.parquet(f"{folder}/map_points.parquet").collect():
        if r.way and r.way.x is not None and crosses(window, r.way, r.way):
            want["point", r.osm_id, r["name"], r.shop] += 1
    for r in spark.read.parquet(f"{folder}/map_polygons.parquet").collect():
        if r.way and expected(window, r.way):
            want["polygon", r.osm_id, r["name"], r.shop] += 1
    assert Counter(map(tuple, access.features_in_window(spark, folder).collect())) == want
    assert want


def test_files_elsewhere_are_skipped(spark, scratch):
    squares = spark.range(4000).select("id", *(F.expr(e).cast("double").alias(c) for c, e in (
        ("minx", "id % 200 * 5000"), ("miny", "id div 200 * 5000"), ("maxx", "id % 200 * 5000 + 10"), ("maxy", "id div 200 * 5000 + 10"))))
    whole = spark.createDataFrame([(9999, -1.9e7, -1.9e7, 1.9e7, 1.9e7)], squares.schema)
    path = f"{scratch}/table"
    layout.write_by_location(squares.union(whole).withColumn("way", F.lit(None).cast(G.SHAPE)), path, most=100)
    stored = spark.read.parquet(path)
    assert stored.count() == 4001  # one row each, the one as large as the map too
    assert stored.groupBy("side", "west", "south").count().agg(F.max("count")).first()[0] <= 100
    window = layout.Window(100_000, 20_000, 110_000, 30_000)
    found = layout.read_window(spark, path, window, "way")
    assert {r.id for r in found.collect()} == {9999} | {y * 200 + x for x in (20, 21, 22) for y in (4, 5, 6)}
    read = found.select(F.input_file_name().alias("file")).distinct().count()
    assert read < 12 < len(stored.inputFiles())
    plan = found._jdf.queryExecution().explainString(found._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "west" in plan.split("PartitionFilters: ")[1].split("\n")[0]

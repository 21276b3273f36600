"""Tables stored by location, so that a search in a window opens only the files near it.

The map is cut into squares of many sizes. A feature is stored with the largest square around it
that holds few enough features, or with the smallest square that holds it whole: a country needs one
row in one large square, not one per small square below it. Squares are partitions of the table, and
their place and size are in the partition's name, so Spark leaves out all others before it reads.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.functions import geometry as G

#: Half the width of the Web Mercator plane.
HALF = 20_037_508.342789244
#: Side of the smallest squares; each level doubles it, and the last one holds the whole plane.
SMALLEST = 1000
LEVELS = range(17)
#: Features that make up a square's files, where smaller squares can hold them.
FEATURES = 500_000


class Window(NamedTuple):
    """A box in Web Mercator units. Its edges belong to it."""

    minx: float
    miny: float
    maxx: float
    maxy: float

    @classmethod
    def of_degrees(cls, west: float, south: float, east: float, north: float, spark: SparkSession) -> Window:
        corners = [G.to_mercator(F.lit(x), F.lit(y)) for x, y in ((west, south), (east, north))]
        low, high = spark.range(1).select(*(c.alias(n) for c, n in zip(corners, ("low", "high"), strict=True))).first()
        return cls(low["x"], low["y"], high["x"], high["y"])


def _square(value: Column | str, level: Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.floor((value + HALF) / (SMALLEST * F.pow(F.lit(2.0), level))).cast("long")


def write_by_location(features: DataFrame, path: str, most: int = FEATURES) -> None:
    """Write features with a box (``minx, miny, maxx, maxy``) as a table that windows can be cut from.

    Rows without a box are left out, as no window holds them.
    """
    features = features.where("minx is not null")
    fits = [
        F.when((_square("minx", F.lit(n)) == _square("maxx", F.lit(n))) & (_square("miny", F.lit(n)) == _square("maxy", F.lit(n))), n)
        for n in LEVELS
    ]
    own = {"own": F.coalesce(*fits, F.lit(LEVELS[-1]))}
    placed = features.withColumns(own).withColumns({"own_x": _square("minx", F.col("own")), "own_y": _square("miny", F.col("own"))})
    key = ["own", "own_x", "own_y"]
    # Only counts per square are compared, not features.
    wider = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.explode(F.sequence("own", F.lit(LEVELS[-1]))))
    up = F.pow(F.lit(2.0), F.col("level") - F.col("own"))
    wider = wider.withColumns({c: F.floor(F.col(f"own_{c}") / up).cast("long") for c in ("x", "y")})
    full = wider.groupBy("level", "x", "y").agg(F.sum("n").alias("inside"))
    fitting = wider.join(full, ["level", "x", "y"]).where((F.col("inside") <= most) | (F.col("level") == F.col("own")))
    chosen = fitting.groupBy(*key).agg(F.max(F.struct("level", "x", "y")).alias("square"))
    side = (SMALLEST * F.pow(F.lit(2.0), F.col("square.level"))).cast("long")
    squares = {"side": side, "west": F.col("square.x") * side, "south": F.col("square.y") * side}
    stored = placed.join(chosen, key).withColumns(squares).drop(*key, "square")
    # By range, so that a crowded square is written by several tasks.
    order = [*squares, "minx", "miny", "maxx", "maxy"]
    stored.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(*squares).parquet(path)


def touches(window: Window, shape: str) -> Column:
    """Whether a shape shares a point with a window: an edge meets it, or the shape covers it whole."""

    def meets(edge: Column) -> Column:
        (ax, ay), (bx, by) = ((edge[e]["x"], edge[e]["y"]) for e in ("a", "b"))
        beside = (F.greatest(ax, bx) < window.minx) | (F.least(ax, bx) > window.maxx)
        beside |= (F.greatest(ay, by) < window.miny) | (F.least(ay, by) > window.maxy)
        # The corners must not all lie on one side of the line through the edge.
        turns = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x in window[::2] for y in window[1::2]]
        return ~beside & (F.least(*turns) <= 0) & (F.greatest(*turns) >= 0)

    corner = G.point(F.lit(window.minx), F.lit(window.miny))
    return F.exists(G.shape_edges(shape), meets) | (G.point_location(corner, shape) == "in")


def read_window(spark: SparkSession, path: str, window: Window, shape: str) -> DataFrame:
    """The features of a stored table that share a point with a window.

    A feature without ``shape`` is a point, or fills its box.
    """
    west, south = F.col("west") - HALF, F.col("south") - HALF
    near = (west <= window.maxx) & (west + F.col("side") >= window.minx)
    near &= (south <= window.maxy) & (south + F.col("side") >= window.miny)
    boxes = (F.col("minx") <= window.maxx) & (F.col("maxx") >= window.minx)
    boxes &= (F.col("miny") <= window.maxy) & (F.col("maxy") >= window.miny)
    found = spark.read.parquet(path).where(near).where(boxes)
    return found.where(F.col(shape).isNull() | touches(window, shape)).drop("side", "west", "south")

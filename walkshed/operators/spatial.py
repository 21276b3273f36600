"""Spatial joins as equality joins on square cells.

Theta joins on geometry (within, nearest) would otherwise compare every row
with every row. Each side is instead keyed by the square cells its bounding
box covers, the sides are equi-joined on the cell, and the exact geometric
test runs only on the candidate pairs that meet in a cell.

* ``with_cells`` indexes rows by the cells of their box.
* ``nearest_points`` finds, for each shape, the closest point of another
  table, by an expanding search that stays exact.
* ``points_in_region`` and ``shapes_in_region`` test containment in the union
  of many member polygons, with union semantics on shared edges.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkshed.functions import geometry as G
from walkshed.operators import coverage
from walkshed.tables import cut_lineage


def cell_range(lo: Column, hi: Column, size: float) -> Column:
    """Cell numbers ``floor(lo/size) .. floor(hi/size)`` as an array of bigint."""
    return F.sequence(F.floor(lo / F.lit(size)).cast("long"), F.floor(hi / F.lit(size)).cast("long"))


def with_cells(
    df: DataFrame,
    size: float,
    minx: Column | str = "minx",
    miny: Column | str = "miny",
    maxx: Column | str = "maxx",
    maxy: Column | str = "maxy",
    margin: float | Column = 0.0,
) -> DataFrame:
    """One row per square cell of side ``size`` under the box, grown by ``margin``.

    Adds ``cell_x`` and ``cell_y`` (bigint). Rows with a NULL box give nothing.
    """
    c = {k: (F.col(v) if isinstance(v, str) else v) for k, v in
         dict(minx=minx, miny=miny, maxx=maxx, maxy=maxy).items()}
    return df.withColumn(
        "cell_x", F.explode(cell_range(c["minx"] - margin, c["maxx"] + margin, size))
    ).withColumn("cell_y", F.explode(cell_range(c["miny"] - margin, c["maxy"] + margin, size)))


def with_bbox(df: DataFrame, shape: str = "way") -> DataFrame:
    """Add ``minx, miny, maxx, maxy`` of ``shape`` and drop rows with no vertex."""
    return (
        df.withColumn("_bb", G.bbox(shape))
        .filter(F.col("_bb.minx").isNotNull())
        .withColumns({k: F.col(f"_bb.{k}") for k in ("minx", "miny", "maxx", "maxy")})
        .drop("_bb")
    )


def geometry_key(osm_id: Column | str, shape: Column | str) -> Column:
    """A 64-bit key of a feature's id and geometry; repeated rows share it."""
    return F.xxhash64(F.col(osm_id) if isinstance(osm_id, str) else osm_id, F.col(shape) if isinstance(shape, str) else shape)


def _extent(df: DataFrame, minx: str, miny: str, maxx: str, maxy: str):
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(minx).alias("minx"), F.min(miny).alias("miny"),
        F.max(maxx).alias("maxx"), F.max(maxy).alias("maxy"),
    ).first()


def point_spacing(points: DataFrame, x: Column, y: Column, span: float) -> float:
    """Side of square cells that hold about one point each, where there are points at all.

    One pass estimates how many cells are occupied at each of many sizes up to ``span``. Empty land
    between distant towns occupies no cells, so it does not widen the spacing inside them.
    """
    sizes = [span / 2 ** (k / 2) for k in range(40, -1, -1)]
    occupied = [F.approx_count_distinct(F.xxhash64(F.floor(x / s), F.floor(y / s))) for s in sizes]
    total, *counts = points.agg(F.approx_count_distinct(F.xxhash64(x, y)), *occupied).first()
    # Points strewn at random, one per cell on average, leave 37 % of the cells empty.
    return next((s for s, n in zip(sizes, counts) if n <= 0.63 * total), span)


def nearest_points(
    shapes: DataFrame,
    points: DataFrame,
    key: list[str],
    shape: str = "way",
    start_radius: float | None = None,
    growth: float = 2.0,
    other_than: str | None = None,
) -> DataFrame:
    """For each shape, the point at least planar distance from it (0 inside).

    ``shapes`` holds the ``key`` columns and a ``Shape`` column; ``points``
    holds ``store_id``, ``sx`` and ``sy``. Returns ``key`` plus ``store_id``,
    ``sx``, ``sy`` and ``distance`` for every shape when any point exists.
    Ties go to the lower ``store_id``, then ``sx``, then ``sy``. ``other_than`` names a
    column of ``shapes`` holding a ``store_id, sx, sy`` struct: that one point is passed over,
    and a shape that has no other point gives no row.

    The search is exact at every step. In round k, points sit in cells of side
    r = start_radius * growth^k, and each shape meets the cells under its box
    grown by r. The point whose farthest distance to the box is least gives a limit: the nearest
    point cannot lie beyond it. The cells under the box grown by that limit are then looked at
    again, and only points within it are measured against the footprint, most often a single one.
    Boxes travel alone through these joins; footprints join the few pairs that are left.
    Shapes that meet no point go to the next round with a doubled radius; once r spans both
    tables' extent every point is a candidate, which ends the search. The first radius defaults to the
    spacing of the points where they stand, so that most shapes finish in the first round,
    however far apart towns are. Cells of side r keep the number of cells per shape near nine. Each round's pending shapes are
    checkpointed, so lineage does not grow with the number of rounds.
    """
    shp = with_bbox(shapes.select(*key, shape, *([other_than] if other_than else [])), shape)
    # Both sides are read once per round; materialising them keeps the geometry
    # work (boxes, polygon centroids) from being redone round after round.
    pts = cut_lineage(
        points.select("store_id", "sx", "sy").filter(F.col("sx").isNotNull() & F.col("sy").isNotNull())
    )
    p_ext = _extent(pts, "sx", "sy", "sx", "sy")
    out_schema = T.StructType(
        [f for f in shapes.schema.fields if f.name in key]
        + [
            T.StructField("store_id", T.LongType()),
            T.StructField("sx", T.DoubleType()),
            T.StructField("sy", T.DoubleType()),
            T.StructField("distance", T.DoubleType()),
        ]
    )
    spark = shapes.sparkSession
    if p_ext["n"] == 0:
        return spark.createDataFrame([], out_schema)
    pending = cut_lineage(shp)
    s_ext = _extent(pending, "minx", "miny", "maxx", "maxy")
    if s_ext["n"] == 0:
        return spark.createDataFrame([], out_schema)
    span = math.hypot(
        max(p_ext["maxx"], s_ext["maxx"]) - min(p_ext["minx"], s_ext["minx"]),
        max(p_ext["maxy"], s_ext["maxy"]) - min(p_ext["miny"], s_ext["miny"]),
    )
    if start_radius is None:
        start_radius = max(point_spacing(pts, F.col("sx"), F.col("sy"), span), 1.0)
    found = []
    r = max(float(start_radius), 1e-9)
    while True:
        last = r >= span
        placed = pts.withColumns({
            "cell_x": F.floor(F.col("sx") / F.lit(r)).cast("long"),
            "cell_y": F.floor(F.col("sy") / F.lit(r)).cast("long"),
        })

        def met(boxes: DataFrame, margin: float | Column) -> DataFrame:
            cand = with_cells(boxes, r, margin=margin).join(placed, ["cell_x", "cell_y"])
            if other_than:
                cand = cand.filter(F.struct("store_id", "sx", "sy") != F.col(other_than))
            return cand

        x, y = (F.col(c) for c in ("sx", "sy"))
        gap_x = F.greatest(F.col("minx") - x, F.lit(0.0), x - F.col("maxx"))
        gap_y = F.greatest(F.col("miny") - y, F.lit(0.0), y - F.col("maxy"))
        far_x = F.greatest(x - F.col("minx"), F.col("maxx") - x)
        far_y = F.greatest(y - F.col("miny"), F.col("maxy") - y)
        boxes = pending.drop(shape)
        # A hair's breadth more, so that rounding loses no point.
        limit = F.min(F.sqrt(far_x * far_x + far_y * far_y)) * (1 + 1e-9) + 1e-6
        limits = met(boxes, r).groupBy(*key).agg(limit.alias("_limit"))
        cand = met(boxes.join(limits, key), F.col("_limit")).filter(
            gap_x * gap_x + gap_y * gap_y <= F.col("_limit") * F.col("_limit")
        ).select(*key, "store_id", "sx", "sy").join(pending.select(*key, shape), key)
        # A shape without edges measures +inf, never NULL: a NULL would sort first in
        # the ordering struct and win. Filtering here instead would be pushed into the
        # join condition and evaluate the distance twice.
        d = F.coalesce(G.distance_point_shape(G.point("sx", "sy"), shape), F.lit(float("inf")))
        best = (
            cand.withColumn("distance", d)
            .groupBy(*key)
            .agg(F.min(F.struct("distance", "store_id", "sx", "sy")).alias("b"))
            .select(*key, "b.store_id", "b.sx", "b.sy", "b.distance")
            .filter(F.col("distance") < F.lit(float("inf")))
        )
        best = cut_lineage(best)
        found.append(best)
        if last:
            break
        pending = cut_lineage(pending.join(best.select(*key), key, "left_anti"))
        if pending.isEmpty():
            break
        r *= growth
    return reduce(lambda a, b: a.unionByName(b), found).select(*[f.name for f in out_schema.fields])


class RegionIndex:
    """Region members cut up by the squares of a grid, for equality joins.

    A member here is one part of a shape, a shell with its holes.

    * ``boxes``: one row per member and large square under its box, without geometry.
    * ``edges``: one row per member edge and small square that the edge passes through.
    * ``crossings``: one row per member edge and horizontal grid line that it crosses. A square's
      lower left corner is inside a member if an odd number of them lie to its right.

    Whoever asks about a place gets the few edges around it and whether its corner is inside, never a
    whole member.
    """

    #: The grid lies off round coordinates, and boxes are grown by uneven margins, so that no corner
    #: falls on an edge.
    ORIGIN = 0.0314159265
    MARGINS = (0.0137174211, 0.0172839507)

    def __init__(self, members: DataFrame, region: str = "region", cell_size: float = 2000.0, edge_cell: float = 250.0):
        self.cell_size, self.edge_cell = cell_size, edge_cell
        self.region_type = members.schema[region].dataType
        parts = members.select(F.col(region).alias("region"), F.explode("way").alias("part"))
        parts = with_bbox(parts.withColumn("way", F.array("part")).drop("part"), "way")
        # Stored once, so that member ids stay fixed.
        parts = cut_lineage(parts.withColumn("member_id", F.monotonically_increasing_id()))
        self.boxes = with_cells(parts.drop("way"), cell_size)
        edges = parts.select("member_id", F.posexplode(G.shape_edges("way")).alias("edge", "e")).select(
            "member_id", "edge", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"),
            F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))
        self.edges, self.crossings = self._passed(edges), self._crossed(edges)

    def _cell(self, place: Column) -> Column:
        return F.floor((place - self.ORIGIN) / self.edge_cell).cast("long")

    def _line(self, cell: Column) -> Column:
        return cell * self.edge_cell + self.ORIGIN

    def _passed(self, edges: DataFrame) -> DataFrame:
        """Each edge in the squares it passes through, column by column, with a hair's breadth to spare."""
        ax, ay, bx, by = (F.col(c) for c in ("ax", "ay", "bx", "by"))
        left, right, eps = F.least(ax, bx), F.greatest(ax, bx), G.EDGE_EPS
        columns = edges.withColumn("cell_x", F.explode(F.sequence(self._cell(left - eps), self._cell(right + eps))))
        sides = [F.greatest(left, F.least(right, self._line(F.col("cell_x") + i))) for i in (0, 1)]
        heights = [F.when(ax == bx, end).otherwise(ay + (side - ax) * (by - ay) / F.nullif(bx - ax, F.lit(0.0)))
                   for side, end in zip(sides, (ay, by))]
        rows = F.sequence(self._cell(F.least(*heights) - eps), self._cell(F.greatest(*heights) + eps))
        return columns.withColumn("cell_y", F.explode(rows))

    def _crossed(self, edges: DataFrame) -> DataFrame:
        ay, by, line = F.col("ay"), F.col("by"), self._line(F.col("cell_y"))
        lines = F.sequence(self._cell(F.least(ay, by)), self._cell(F.greatest(ay, by)) + 1)
        return (
            edges.withColumn("cell_y", F.explode(lines)).filter((ay > line) != (by > line))
            .select("member_id", "cell_y", (F.col("ax") + (line - ay) * (F.col("bx") - F.col("ax")) / (by - ay)).alias("cross_x"))
        )

    def around(self, boxes: DataFrame, key: list[str]) -> DataFrame:
        """What the members look like around each box ``fminx .. fmaxy``.

        Returns ``key, region``, the box's corner ``corner_x, corner_y``, ``clear`` (one member holds all
        of the box and has no edge there) and, where not clear, ``inside`` and ``edges``: for each member
        nearby whether it holds the corner, and its edges at the box as a flat list of numbers.
        """
        mx, my = self.MARGINS
        grown = boxes.select(*key, (F.col("fminx") - mx).alias("fminx"), (F.col("fminy") - my).alias("fminy"),
                             (F.col("fmaxx") + mx).alias("fmaxx"), (F.col("fmaxy") + my).alias("fmaxy"))
        x0, y0, x1, y1 = (F.col(c) for c in ("fminx", "fminy", "fmaxx", "fmaxy"))
        pairs = (
            with_cells(grown, self.cell_size, x0, y0, x1, y1).join(self.boxes, ["cell_x", "cell_y"])
            .filter((x0 <= F.col("maxx")) & (x1 >= F.col("minx")) & (y0 <= F.col("maxy")) & (y1 >= F.col("miny")))
            .select(*key, "fminx", "fminy", "fmaxx", "fmaxy", "region", "member_id",
                    self._cell(x0).alias("home_x"), self._cell(y0).alias("home_y"))
            .dropDuplicates([*key, "member_id"])
        )
        pairs = cut_lineage(pairs)

        # Squares are judged once, however many boxes begin in them.
        squares = pairs.select("member_id", "home_x", F.col("home_y").alias("cell_y")).distinct()
        held = (
            squares.join(self.crossings, ["member_id", "cell_y"]).filter(F.col("cross_x") > self._line(F.col("home_x")))
            .groupBy("member_id", "home_x", F.col("cell_y").alias("home_y"))
            .agg((F.count(F.lit(1)) % 2).alias("held"))
        )

        ax, ay, bx, by = (F.col(c) for c in ("ax", "ay", "bx", "by"))
        left, floor = self._line(F.col("home_x")), self._line(F.col("home_y"))
        # From the square's corner to the box's: first along x, then along y. Each edge on the way leads in or out.
        cross_x = ax + (floor - ay) * (bx - ax) / F.nullif(by - ay, F.lit(0.0))
        cross_y = ay + (x0 - ax) * (by - ay) / F.nullif(bx - ax, F.lit(0.0))
        along_x = ((ay > floor) != (by > floor)) & (cross_x > left) & (cross_x <= x0)
        along_y = ((ax > x0) != (bx > x0)) & (cross_y > floor) & (cross_y <= y0)
        home = (F.col("cell_x") == F.col("home_x")) & (F.col("cell_y") == F.col("home_y"))
        turns = F.when(home, F.coalesce(along_x.cast("int"), F.lit(0)) + F.coalesce(along_y.cast("int"), F.lit(0)))
        near = (F.least(ax, bx) <= x1) & (F.greatest(ax, bx) >= x0) & (F.least(ay, by) <= y1) & (F.greatest(ay, by) >= y0)
        squares_of = F.sequence(F.col("home_x"), self._cell(x1)), F.sequence(F.col("home_y"), self._cell(y1))
        spread = pairs.withColumn("cell_x", F.explode(squares_of[0])).withColumn("cell_y", F.explode(squares_of[1]))
        met = (
            spread.join(self.edges, ["member_id", "cell_x", "cell_y"], "left")
            .groupBy(*key, "region", "member_id", "home_x", "home_y", "fminx", "fminy")
            .agg(F.coalesce(F.sum(turns), F.lit(0)).alias("turns"),
                 F.collect_set(F.when(near, F.struct("edge", "ax", "ay", "bx", "by"))).alias("near"))
        )
        flat = F.flatten(F.transform("near", lambda e: F.array(e["ax"], e["ay"], e["bx"], e["by"])))
        inside = (F.coalesce(F.col("held"), F.lit(0)) + F.col("turns")) % 2 == 1
        views = met.join(held, ["member_id", "home_x", "home_y"], "left").select(
            *key, "region", "fminx", "fminy", F.struct(inside.alias("inside"), flat.alias("edges")).alias("view"))
        bare = F.size("view.edges") == 0
        seen = views.filter(F.col("view.inside") | ~bare).groupBy(*key, "region", "fminx", "fminy").agg(
            F.max(bare).alias("clear"), F.collect_list("view").alias("views"))
        return cut_lineage(seen.select(
            *key, "region", F.col("fminx").alias("corner_x"), F.col("fminy").alias("corner_y"), "clear",
            *(F.when(~F.col("clear"), F.col(f"views.{c}")).alias(c) for c in ("inside", "edges"))))


def points_in_region(points: DataFrame, members: DataFrame, region: str = "region", cell_size: float = 2000.0) -> DataFrame:
    """Which distinct positions lie in the interior of each region's union.

    ``points`` holds ``px`` and ``py``; ``members`` holds ``region`` and a
    member ``way``. Returns distinct ``(region, px, py)`` for positions in the
    interior of the union of that region's members: a position on an edge
    shared by two members is inside, one on the union's outer edge is not.

    Joins on the region's index settle positions away from all edges. Those at
    an edge go to an exact test of the edges around them.
    """
    idx = RegionIndex(members, region, cell_size)
    pos = points.select("px", "py").filter(F.col("px").isNotNull() & F.col("py").isNotNull()).distinct()
    boxes = pos.select("px", "py", *(F.col(p).alias(f"f{end}{p[1]}") for end in ("min", "max") for p in ("px", "py")))
    seen = idx.around(boxes, ["px", "py"])
    schema = f"px double, py double, region {idx.region_type.simpleString()}"
    resolved = seen.filter("not clear").drop("clear").mapInPandas(coverage.resolve_points, schema)
    return seen.filter("clear").select("region", "px", "py").unionByName(resolved)


def shapes_in_region(
    shapes: DataFrame,
    members: DataFrame,
    key: list[str],
    region: str = "region",
    cell_size: float = 2000.0,
) -> DataFrame:
    """Which shapes lie within the union of each region's members.

    ``shapes`` holds the ``key`` columns and ``way``; ``members`` holds
    ``region`` and ``way``. Returns distinct ``key + [region]`` for shapes with
    no point outside the union and interiors meeting: a footprint across the
    shared edge of two members is within, one bridging a gap is not.

    Joins on the region's index settle shapes whose box one member holds
    without an edge in it. The rest go to an exact slab test against the edges
    at their box.
    """
    idx = RegionIndex(members, region, cell_size)
    shapes = shapes.select(*key, "way").dropDuplicates(key)
    boxes = with_bbox(shapes, "way").select(*key, *(F.col(c).alias(f"f{c}") for c in ("minx", "miny", "maxx", "maxy")))
    seen = idx.around(boxes, key)
    cases = seen.filter("not clear").drop("clear").join(shapes.select(*key, F.to_json("way").alias("way")), key)
    key_schema = ", ".join(f"{k} {shapes.schema[k].dataType.simpleString()}" for k in key)
    resolved = cases.mapInPandas(coverage.resolve_shapes, f"{key_schema}, region {idx.region_type.simpleString()}")
    return seen.filter("clear").select(*key, "region").unionByName(resolved)

"""Planar and spherical geometry as Spark column expressions.

Geometry is stored as plain nested types so it survives Parquet and Arrow:

* ``Point`` is ``struct<x:double, y:double>`` in EPSG:3857 (Web Mercator units).
* ``Shape`` is ``array<array<array<Point>>>``: parts, then rings (the shell first,
  then holes), then the closed vertex list of each ring.

Every function here builds a JVM-side expression from Spark's higher-order
functions (``transform``, ``zip_with``, ``aggregate``), so geometry work stays
inside the executors and never goes through Python.

Precision: coordinates near (-1.4e7, 5.7e6) make the textbook shoelace formula
cancel badly, so sums are taken relative to the shape's first vertex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sphere radius of the Web Mercator projection (EPSG:3857), in metres.
MERCATOR_RADIUS = 6378137.0
# Mean earth radius used for great-circle lengths, in metres.
EARTH_RADIUS_M = 6371008.8
# Distance below which a point counts as lying on an edge, in projected units.
EDGE_EPS = 1e-6

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
SHAPE = T.ArrayType(T.ArrayType(RING))
LONLAT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x: Column | str, y: Column | str) -> Column:
    """Build a ``Point`` struct from two double columns."""
    return F.struct(_c(x).cast("double").alias("x"), _c(y).cast("double").alias("y"))


def vertices(shape: Column | str) -> Column:
    """All vertices of a shape, flattened over parts and rings."""
    return F.flatten(F.flatten(_c(shape)))


def bbox(shape: Column | str) -> Column:
    """Bounding box ``struct<minx, miny, maxx, maxy>`` of a shape's vertices."""
    v = vertices(shape)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )


def _edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring as ``array<struct<a, b>>``."""
    m = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, m), F.slice(ring, 2, m), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )


def shape_edges(shape: Column | str) -> Column:
    """All edges of a shape as ``array<struct<a:Point, b:Point>>``."""
    return F.flatten(F.flatten(F.transform(_c(shape), lambda part: F.transform(part, _edges))))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` (a one-element ``transform``).

    Referencing a column expression twice in an expression tree evaluates it
    twice; binding it to a lambda variable keeps every sub-result computed once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _ring_sums(ring: Column, o: Column) -> Column:
    """Signed shoelace sums of one ring relative to the origin point ``o``.

    Returns ``struct<c, mx, my, l, lx, ly>``: twice the signed area, the first
    moments times six, the perimeter and the length-weighted midpoint sums.
    """
    zero = F.lit(0.0)
    init = F.struct(
        zero.alias("c"), zero.alias("mx"), zero.alias("my"),
        zero.alias("l"), zero.alias("lx"), zero.alias("ly"),
    )

    def shifted(e: Column) -> Column:
        return F.struct(
            (e["a"]["x"] - o["x"]).alias("ax"), (e["a"]["y"] - o["y"]).alias("ay"),
            (e["b"]["x"] - o["x"]).alias("bx"), (e["b"]["y"] - o["y"]).alias("by"),
        )

    def step(acc: Column, s: Column) -> Column:
        ax, ay, bx, by = s["ax"], s["ay"], s["bx"], s["by"]
        cross = ax * by - bx * ay
        length = F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
        return F.struct(
            (acc["c"] + cross).alias("c"),
            (acc["mx"] + (ax + bx) * cross).alias("mx"),
            (acc["my"] + (ay + by) * cross).alias("my"),
            (acc["l"] + length).alias("l"),
            (acc["lx"] + length * (ax + bx) / 2.0).alias("lx"),
            (acc["ly"] + length * (ay + by) / 2.0).alias("ly"),
        )

    return F.aggregate(F.transform(_edges(ring), shifted), init, step)


def _stats_of(s: Column) -> Column:
    def with_origin(o: Column) -> Column:
        def ring_term(ring: Column, i: Column) -> Column:
            def signed(r: Column) -> Column:
                role = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
                sign = F.signum(r["c"])
                return F.struct(
                    (role * F.abs(r["c"]) / 2.0).alias("a"),
                    (role * sign * r["mx"] / 6.0).alias("mx"),
                    (role * sign * r["my"] / 6.0).alias("my"),
                    r["l"].alias("l"), r["lx"].alias("lx"), r["ly"].alias("ly"),
                )

            return _let(_ring_sums(ring, o), signed)

        terms = F.flatten(F.transform(s, lambda part: F.transform(part, ring_term)))
        zero = F.lit(0.0)
        init = F.struct(
            zero.alias("a"), zero.alias("mx"), zero.alias("my"),
            zero.alias("l"), zero.alias("lx"), zero.alias("ly"),
        )

        def finish(t: Column) -> Column:
            # A shape counts as flat when its area is negligible next to its perimeter.
            flat = F.abs(t["a"]) <= F.lit(1e-12) * t["l"] * t["l"]
            cx = (
                F.when(~flat, o["x"] + t["mx"] / t["a"])
                .when(t["l"] > 0, o["x"] + t["lx"] / t["l"])
                .otherwise(o["x"])
            )
            cy = (
                F.when(~flat, o["y"] + t["my"] / t["a"])
                .when(t["l"] > 0, o["y"] + t["ly"] / t["l"])
                .otherwise(o["y"])
            )
            return F.struct(t["a"].alias("area"), cx.alias("cx"), cy.alias("cy"), t["l"].alias("perimeter"))

        tot = F.aggregate(
            terms,
            init,
            lambda acc, t: F.struct(
                (acc["a"] + t["a"]).alias("a"), (acc["mx"] + t["mx"]).alias("mx"),
                (acc["my"] + t["my"]).alias("my"), (acc["l"] + t["l"]).alias("l"),
                (acc["lx"] + t["lx"]).alias("lx"), (acc["ly"] + t["ly"]).alias("ly"),
            ),
            finish,
        )
        return F.when(o.isNotNull(), tot)

    return _let(F.get(vertices(s), 0), with_origin)


def shape_stats(shape: Column | str) -> Column:
    """Area, centroid and perimeter of a shape in one pass.

    Returns ``struct<area, cx, cy, perimeter>``. The area is that of each part's
    shell minus its holes, summed over parts, whatever the ring direction; the
    centroid is area weighted with holes subtracted, or, when the area is zero,
    the length-weighted centroid of the edges (the first vertex if even the
    length is zero). Sums are taken relative to the first vertex. NULL for a
    NULL or empty shape.
    """
    return _stats_of(_c(shape))


def area(shape: Column | str) -> Column:
    """Planar area of a shape in projected units, holes subtracted."""
    return shape_stats(shape)["area"]


def centroid(shape: Column | str) -> Column:
    """Area-weighted centroid of a shape as a ``Point``; may lie outside a concave shape."""
    return _let(shape_stats(shape), lambda st: F.when(st.isNotNull(), point(st["cx"], st["cy"])))


def _point_shape_terms(p: Column, shape: Column) -> Column:
    """Per part: crossing parity of a ray from ``p`` and least distance to an edge."""
    px, py = p["x"], p["y"]

    def edge_term(e: Column) -> Column:
        def measure(s: Column) -> Column:
            ax, ay, dx, dy = s["ax"], s["ay"], s["dx"], s["dy"]
            len2 = dx * dx + dy * dy
            t = F.when(
                len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(ax * dx + ay * dy) / len2))
            ).otherwise(F.lit(0.0))
            qx, qy = ax + t * dx, ay + t * dy
            by = ay + dy
            # The ray towards +x from the point crosses the edge; the CASE keeps
            # the division away from horizontal edges (dy == 0).
            crosses = F.when((ay > 0) != (by > 0), F.when(ax - ay * dx / dy > 0, 1).otherwise(0)).otherwise(0)
            return F.struct(crosses.alias("k"), F.sqrt(qx * qx + qy * qy).alias("d"))

        ax, ay = e["a"]["x"] - px, e["a"]["y"] - py
        return _let(
            F.struct(
                ax.alias("ax"), ay.alias("ay"),
                (e["b"]["x"] - e["a"]["x"]).alias("dx"), (e["b"]["y"] - e["a"]["y"]).alias("dy"),
            ),
            measure,
        )

    def part_term(part: Column) -> Column:
        def summarise(es: Column) -> Column:
            return F.struct(
                (F.aggregate(es, F.lit(0), lambda acc, e: acc + e["k"]) % 2 == 1).alias("inside"),
                F.array_min(F.transform(es, lambda e: e["d"])).alias("d"),
            )

        return _let(F.transform(F.flatten(F.transform(part, _edges)), edge_term), summarise)

    return F.transform(shape, part_term)


def point_shape_relation(p: Column | str, shape: Column | str) -> Column:
    """Relation of a point to a shape: ``struct<inside:boolean, edge_dist:double>``.

    ``inside`` is the even-odd result over each part's rings (holes are
    outside), true for any part; ``edge_dist`` is the least distance from the
    point to any edge. A point with ``edge_dist <= EDGE_EPS`` is on the boundary.
    """

    def summarise(terms: Column) -> Column:
        return F.struct(
            F.exists(terms, lambda t: t["inside"]).alias("inside"),
            F.array_min(F.transform(terms, lambda t: t["d"])).alias("edge_dist"),
        )

    return _let(F.struct(_c(p).alias("p"), _c(shape).alias("s")),
                lambda ps: _let(_point_shape_terms(ps["p"], ps["s"]), summarise))


def distance_point_shape(p: Column | str, shape: Column | str) -> Column:
    """Least planar distance from a point to a shape; 0 inside or on it.

    A point in a hole is outside and measures to the hole's edges.
    """
    return _let(
        point_shape_relation(p, shape),
        lambda rel: F.when(rel["inside"], F.lit(0.0)).otherwise(rel["edge_dist"]),
    )


def point_location(p: Column | str, shape: Column | str, eps: float = EDGE_EPS) -> Column:
    """Classify a point against a shape: ``'in'`` (interior), ``'on'`` (boundary) or ``'out'``."""
    return _let(
        point_shape_relation(p, shape),
        lambda rel: F.when(rel["edge_dist"] <= F.lit(eps), F.lit("on"))
        .when(rel["inside"], F.lit("in"))
        .otherwise(F.lit("out")),
    )


def to_mercator(lon: Column | str, lat: Column | str) -> Column:
    """Project longitude and latitude in degrees to a Web Mercator ``Point``."""
    lon_r = F.radians(_c(lon))
    lat_r = F.radians(_c(lat))
    return point(F.lit(MERCATOR_RADIUS) * lon_r, F.lit(MERCATOR_RADIUS) * F.asinh(F.tan(lat_r)))


def to_lonlat(p: Column | str) -> Column:
    """Inverse Web Mercator: a ``Point`` to ``struct<lon, lat>`` in degrees."""

    def convert(pc: Column) -> Column:
        lon = F.degrees(pc["x"] / F.lit(MERCATOR_RADIUS))
        lat = F.degrees(F.atan(F.sinh(pc["y"] / F.lit(MERCATOR_RADIUS))))
        return F.when(pc.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))

    return _let(_c(p), convert)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two lon/lat positions."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def on_sphere(lon: Column, lat: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """A lon/lat position as a point in space, in metres from the centre of the earth."""
    lam, phi = F.radians(lon), F.radians(lat)
    return F.struct(
        (radius * F.cos(phi) * F.cos(lam)).alias("x"),
        (radius * F.cos(phi) * F.sin(lam)).alias("y"),
        (radius * F.sin(phi)).alias("z"),
    )

"""Straight-line access to the nearest grocery store.

The flagship job, ``nearest_store``, gives every building row its nearest
store (searched only for small homes) and a centroid. The other jobs here
summarise the same distances: deserts, catchments, heat-map cells.

All distances and areas are planar Web Mercator units, stretched by
``1/cos(latitude)``; they are not metres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import features as feat
from walkshed.operators import layout, spatial
from walkshed.tables import cut_lineage, materialize, new_output, scan

# Threshold of a store desert, in Web Mercator units.
DESERT_DISTANCE = 1500.0
# Side of a heat-map cell, in Web Mercator units.
HEATMAP_CELL = 250.0
# West, south, east and north of the map window that is looked up, in degrees.
MAP_WINDOW = (-122.90, 44.65, -122.70, 44.75)


# SQL over the input tables (registered as views) stating this result:
# building rows flagged as small homes; the area cap does not apply to a NULL building.
ELIGIBLE_BUILDINGS_SQL = """
SELECT osm_id, building, way_area,
       (building IS NULL
        OR (building IN ('detached', 'apartments', 'bungalow', 'house', 'residential', 'yes')
            AND COALESCE(way_area < 500, FALSE))) AS eligible
FROM map_polygons
WHERE building IS NOT NULL
"""


def keyed_buildings(polygons: DataFrame) -> DataFrame:
    """Building rows with ``gkey`` (id and geometry hash) and the ``eligible`` flag."""
    return (
        feat.buildings(polygons)
        .withColumn("gkey", spatial.geometry_key("osm_id", "way"))
        .withColumn("eligible", feat.is_eligible())
    )


def nearest_for(rows: DataFrame, stores: DataFrame, search: F.Column) -> DataFrame:
    """Add ``store_id, sx, sy, distance`` to ``rows`` where ``search`` holds.

    ``rows`` carries ``osm_id``, ``gkey`` and ``way``. Each distinct footprint
    is searched once, so repeated rows cost nothing extra, and the answer is
    joined back to every row.
    """
    wanted = (
        rows.filter(search & F.col("way").isNotNull())
        .select("osm_id", "gkey", "way")
        .dropDuplicates(["osm_id", "gkey"])
    )
    near = spatial.nearest_points(wanted, stores, ["osm_id", "gkey"])
    joined = rows.join(near, ["osm_id", "gkey"], "left")
    keep = search & F.col("way").isNotNull()
    return joined.withColumns({c: F.when(keep, F.col(c)) for c in ("store_id", "sx", "sy", "distance")})


def nearest_store_table(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Every building row with its nearest store (small homes only) and centroid.

    Candidates are all stores. The nearest minimises the distance from the
    store point to the footprint, 0 inside; ties go to the lower store id.
    """
    return with_nearest(keyed_buildings(polygons), feat.store_points(points, polygons))


def with_nearest(buildings: DataFrame, stores: DataFrame) -> DataFrame:
    """Keyed building rows with the nearest of ``stores`` (small homes only) and centroid."""
    return nearest_for(buildings, stores, F.col("eligible")).select(
        "osm_id",
        "building",
        "way_area",
        "store_id",
        F.when(F.col("store_id").isNotNull(), G.point("sx", "sy")).alias("nearest_super_geom"),
        "distance",
        G.centroid("way").alias("way_point"),
    )


def nearest_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the buildings table with nearest store and centroid; return it."""
    t = nearest_store_table(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return materialize(t, out or new_output(spark, "nearest_store"))


def home_rows(polygons: DataFrame) -> DataFrame:
    """Small-home rows with a building tag and a footprint, as plain predicates the scan can push down."""
    return polygons.filter(
        F.col("building").isin(*feat.HOME_BUILDINGS)
        & (F.col("way_area") < F.lit(feat.MAX_HOME_AREA))
        & F.col("way").isNotNull()
    )


def home_distances(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Small-home rows with a footprint, each with its nearest store and distance."""
    b = keyed_buildings(home_rows(polygons))
    return nearest_for(b, feat.store_points(points, polygons), F.lit(True))


def eligible_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every building row that counts as a small home needing a store."""
    p = scan(spark, data_dir, "map_polygons")
    return feat.buildings(p).select("osm_id", "building", "way_area", feat.is_eligible().alias("eligible"))


def building_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of every polygon, in Web Mercator and in longitude and latitude."""
    p = scan(spark, data_dir, "map_polygons").filter(F.col("way").isNotNull())
    c = p.select("osm_id", G.centroid("way").alias("centroid"))
    return c.select("osm_id", "centroid", G.to_lonlat("centroid").alias("lonlat"))


def polygon_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored polygon areas with areas recomputed from the geometry.

    Stored building areas are single precision, so they agree when within
    1e-6 relative.
    """
    p = scan(spark, data_dir, "map_polygons").filter(F.col("way").isNotNull())
    a = p.select("osm_id", "way_area", G.area("way").alias("area"))
    ok = F.abs(F.col("area") - F.col("way_area")) <= F.lit(1e-6) * F.greatest(F.col("area"), F.lit(1.0))
    return a.withColumn("ok", F.coalesce(ok, F.lit(False)))


def store_deserts(spark: SparkSession, data_dir: str, threshold: float = DESERT_DISTANCE) -> DataFrame:
    """Small homes whose nearest store is farther than ``threshold``, or with no store at all."""
    h = home_distances(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return h.filter(F.col("distance").isNull() | (F.col("distance") > F.lit(threshold))).select(
        "osm_id", "building", "distance", "store_id"
    )


def store_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, how many small homes it is nearest to, and how far they are."""
    h = home_distances(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return (
        h.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", F.col("sx").alias("store_x"), F.col("sy").alias("store_y"))
        .agg(
            F.count(F.lit(1)).alias("homes"),
            F.avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def closure_impact(homes: DataFrame, stores: DataFrame, threshold: float = DESERT_DISTANCE) -> DataFrame:
    """For each distinct store, what its homes would face if it closed.

    ``homes`` are keyed building rows with a footprint, ``stores`` holds ``store_id, sx, sy``. Homes
    count once per row. ``new_deserts`` are homes within ``threshold`` of this store and of no other.
    """
    stores = stores.distinct()
    shapes = homes.select("osm_id", "gkey", "way").dropDuplicates(["osm_id", "gkey"])
    key = ["osm_id", "gkey"]
    near = spatial.nearest_points(shapes, stores, key).select(
        *key, F.struct("store_id", "sx", "sy").alias("store"), "distance"
    )
    following = spatial.nearest_points(shapes.join(near, key), stores, key, other_than="store").select(
        *key, F.col("distance").alias("next_distance")
    )
    rows = homes.select(*key).join(near, key).join(following, key, "left")
    lost = (F.col("distance") <= threshold) & (F.col("next_distance").isNull() | (F.col("next_distance") > threshold))
    impact = rows.groupBy("store").agg(
        F.count(F.lit(1)).alias("homes"),
        F.avg("distance").alias("mean_distance"),
        F.avg("next_distance").alias("mean_next_distance"),
        F.count(F.when(lost, 1)).alias("new_deserts"),
    )
    found = impact.select("store.*", "homes", "mean_distance", "mean_next_distance", "new_deserts")
    return stores.join(found, ["store_id", "sx", "sy"], "left").select(
        "store_id", F.col("sx").alias("store_x"), F.col("sy").alias("store_y"),
        F.coalesce("homes", F.lit(0)).alias("homes"), "mean_distance", "mean_next_distance",
        F.coalesce("new_deserts", F.lit(0)).alias("new_deserts"),
    )


def store_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much farther each store's small homes would be from a store if it closed."""
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    # One written table, so that both searches and the final join see the same positions.
    stores = cut_lineage(feat.store_points(points, polygons))
    return closure_impact(keyed_buildings(home_rows(polygons)), stores)


def access_heatmap(spark: SparkSession, data_dir: str, cell: float = HEATMAP_CELL) -> DataFrame:
    """Buildings, small homes and their mean store distance per square cell of the centroid."""
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    b = keyed_buildings(polygons).filter(F.col("way").isNotNull())
    n = nearest_for(b, feat.store_points(points, polygons), F.col("eligible"))
    c = n.withColumn("_c", G.centroid("way"))
    return (
        c.groupBy(
            F.floor(F.col("_c.x") / F.lit(cell)).cast("long").alias("cell_x"),
            F.floor(F.col("_c.y") / F.lit(cell)).cast("long").alias("cell_y"),
        )
        .agg(
            F.count(F.lit(1)).alias("buildings"),
            F.count(F.when(F.col("eligible"), 1)).alias("eligible"),
            F.avg(F.when(F.col("eligible"), F.col("distance"))).alias("mean_distance"),
        )
    )


# Side of an index cell, in Web Mercator units.
INDEX_CELL = 1000.0


def feature_cells(spark: SparkSession, data_dir: str, size: float = INDEX_CELL) -> DataFrame:
    """Point and polygon features indexed by the square cells their bounding box covers."""
    pts = scan(spark, data_dir, "map_points").filter(F.col("way").isNotNull()).select(
        F.lit("point").alias("layer"), "osm_id",
        F.col("way.x").alias("minx"), F.col("way.y").alias("miny"),
        F.col("way.x").alias("maxx"), F.col("way.y").alias("maxy"),
    ).filter(F.col("minx").isNotNull() & F.col("miny").isNotNull())
    polys = spatial.with_bbox(
        scan(spark, data_dir, "map_polygons").filter(F.col("way").isNotNull()).select("osm_id", "way"), "way"
    ).select(F.lit("polygon").alias("layer"), "osm_id", "minx", "miny", "maxx", "maxy")
    cells = spatial.with_cells(pts.unionByName(polys), size)
    return cells.select("layer", "osm_id", "cell_x", "cell_y", "minx", "miny", "maxx", "maxy")


def store_by_location(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write all point and polygon features as one table arranged by location."""
    columns = ["osm_id", "name", "shop"]
    points = scan(spark, data_dir, "map_points").select(
        F.lit("point").alias("layer"), *columns,
        *(F.col(f"way.{axis}").alias(f"{end}{axis}") for end in ("min", "max") for axis in ("x", "y")),
    ).filter("minx is not null and miny is not null")
    polygons = spatial.with_bbox(scan(spark, data_dir, "map_polygons").select(F.lit("polygon").alias("layer"), *columns, "way"))
    layout.write_by_location(polygons.unionByName(points, allowMissingColumns=True), path)


def features_in_window(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The features that touch a window of the map, read from a table arranged by location."""
    path = out or new_output(spark, "features_by_location")
    store_by_location(spark, data_dir, path)
    window = layout.Window.of_degrees(*MAP_WINDOW, spark)
    return layout.read_window(spark, path, window, "way").select("layer", "osm_id", "name", "shop")

"""The drawn study area: loading its dumps and preparing its buildings for routing."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import features as feat
from walkshed.operators import spatial
from walkshed.plans import access
from walkshed.sources import dumps
from walkshed.tables import materialize, new_output, replace_table, scan


def load_study_area(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the study-area polygons from their dump, replacing the table on each load."""
    t = dumps.study_areas(scan(spark, data_dir, "dump_lines"))
    return replace_table(t, out or new_output(spark, "study_area"))


def load_store_dump(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the store dumps, one table per layer, each replaced on load; return both layers."""
    t = dumps.store_dumps(scan(spark, data_dir, "dump_lines"))
    root = out or new_output(spark, "store_dumps")
    parts = []
    for layer in dumps.STORE_DUMP_FILES:
        name = layer.removesuffix(".sql")
        parts.append(replace_table(t.filter(F.col("layer") == name), posixpath.join(root, name)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def area_region(lines: DataFrame) -> DataFrame:
    """The first study-area polygon as a one-member region."""
    return dumps.first_study_area(lines).select(F.lit("study_area").alias("region"), F.col("wkb_geometry").alias("way"))


def dump_stores_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dumped stores lie in the interior of the dumped study area (edge is outside)."""
    lines = scan(spark, data_dir, "dump_lines")
    st = dumps.store_dumps(lines)
    # The study area is one polygon of a fixed-size dump, so it is broadcast.
    area = F.broadcast(dumps.first_study_area(lines).withColumnRenamed("wkb_geometry", "area_way"))
    return (
        st.withColumnRenamed("wkb_geometry", "pt")
        .join(area, how="left")
        .select(
            "layer", "ogc_fid", "osm_id", "name",
            F.coalesce(G.point_location("pt", "area_way") == "in", F.lit(False)).alias("inside"),
        )
    )


def buildings_in_area(polygons: DataFrame, lines: DataFrame) -> DataFrame:
    """Building rows with a footprint contained in the study area; repeated rows repeat."""
    b = feat.buildings(polygons).filter(F.col("way").isNotNull())
    b = b.withColumn("gkey", spatial.geometry_key("osm_id", "way"))
    inside = spatial.shapes_in_region(b, area_region(lines), ["osm_id", "gkey"])
    return b.join(inside.select("osm_id", "gkey"), ["osm_id", "gkey"], "left_semi")


def study_area_buildings_table(polygons: DataFrame, lines: DataFrame) -> DataFrame:
    """Study-area buildings with empty store, centroid and cost columns for later stages."""
    b = buildings_in_area(polygons, lines).select("osm_id", "building", "way_area", "way")
    b = b.withColumns({
        "nearest_super_geom": F.lit(None).cast(G.POINT),
        "way_point": F.lit(None).cast(G.POINT),
    })
    return b.select(
        "osm_id", "building", "way_area", "way", "nearest_super_geom", "way_point",
        *[F.lit(None).cast("double").alias(c) for c in (
            "nearest_super_walk_duration", "nearest_super_walk_distance",
            "nearest_super_auto_duration", "nearest_super_auto_distance")],
    )


def study_area_buildings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the study-area buildings table; return it."""
    lines = scan(spark, data_dir, "dump_lines")
    # The study-area table is loaded from its dump first, as the analysis does.
    area_dir = out + "_area" if out else new_output(spark, "study_area")
    replace_table(dumps.study_areas(lines), area_dir)
    t = study_area_buildings_table(scan(spark, data_dir, "map_polygons"), lines)
    return materialize(t, out or new_output(spark, "study_area_buildings"))


def study_area_nearest_store_table(points: DataFrame, polygons: DataFrame, lines: DataFrame) -> DataFrame:
    """Study-area buildings with nearest store for small homes (from all stores) and centroids."""
    b = buildings_in_area(polygons, lines).withColumn("eligible", feat.is_home())
    n = access.nearest_for(b, feat.store_points(points, polygons), F.col("eligible"))
    return n.select(
        "osm_id",
        "building",
        "way_area",
        "store_id",
        F.when(F.col("store_id").isNotNull(), G.point("sx", "sy")).alias("nearest_super_geom"),
        G.centroid("way").alias("way_point"),
        *[F.lit(None).cast("double").alias(c) for c in (
            "nearest_super_walk_duration", "nearest_super_walk_distance",
            "nearest_super_auto_duration", "nearest_super_auto_distance")],
    )


def study_area_nearest_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the prepared study-area buildings table; return it."""
    lines = scan(spark, data_dir, "dump_lines")
    t = study_area_nearest_store_table(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"), lines)
    return materialize(t, out or new_output(spark, "study_area_nearest_store"))

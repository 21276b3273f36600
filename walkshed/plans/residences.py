"""Residence tables: three definitions of a home and how they overlap.

* By land use: buildings lying within the union of residential zones.
* By tag: buildings whose tag names a kind of dwelling.
* Eligible: small homes that need a nearest store (see ``operators.features``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import features as feat
from walkshed.operators import spatial
from walkshed.tables import materialize, new_output, scan

# Size of the residence sample drawn for route studies.
SAMPLE_SIZE = 1000
# Seed of the residence sample.
SAMPLE_SEED = 42


# SQL over the input tables (registered as views) stating this result:
# rows whose building tag names a kind of dwelling, all columns copied.
RESIDENCES_BY_TAG_SQL = """
SELECT *
FROM map_polygons
WHERE building IN ('apartments', 'detached', 'dormitory', 'residential', 'house')
"""


def residential_zones(polygons: DataFrame) -> DataFrame:
    """Members of the residential land-use union, as ``region`` and ``way``."""
    return (
        feat.filter_tag(polygons, "landuse", feat.RESIDENTIAL_LANDUSE)
        .filter(F.col("way").isNotNull())
        .select(F.lit("residential").alias("region"), "way")
    )


def within_landuse(polygons: DataFrame) -> DataFrame:
    """Building rows with a footprint and the flag ``by_landuse``."""
    b = feat.buildings(polygons).filter(F.col("way").isNotNull())
    b = b.withColumn("gkey", spatial.geometry_key("osm_id", "way"))
    inside = spatial.shapes_in_region(b, residential_zones(polygons), ["osm_id", "gkey"])
    flagged = b.join(
        inside.select("osm_id", "gkey", F.lit(True).alias("by_landuse")), ["osm_id", "gkey"], "left"
    )
    return flagged.withColumn("by_landuse", F.coalesce("by_landuse", F.lit(False)))


def residences_by_landuse_table(polygons: DataFrame) -> DataFrame:
    """Buildings within the union of residential zones, with their centroid."""
    cols = polygons.columns
    r = within_landuse(polygons).filter("by_landuse")
    return r.select(*cols, G.centroid("way").alias("geom_point"))


def residences_by_landuse(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the land-use residences table; return it."""
    t = residences_by_landuse_table(scan(spark, data_dir, "map_polygons"))
    return materialize(t, out or new_output(spark, "residences_by_landuse"))


def residences_by_tag_table(polygons: DataFrame) -> DataFrame:
    """Rows whose building tag names a kind of dwelling; the geometry is not looked at."""
    return feat.filter_tag_in(polygons, "building", feat.DWELLING_BUILDINGS)


def residences_by_tag(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the tag-based residences table; return it."""
    t = residences_by_tag_table(scan(spark, data_dir, "map_polygons"))
    return materialize(t, out or new_output(spark, "residences_by_tag"))


def residence_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count building rows per combination of the three home definitions."""
    b = within_landuse(scan(spark, data_dir, "map_polygons"))
    return b.groupBy(
        "by_landuse",
        feat.is_dwelling().alias("by_tag"),
        feat.is_home().alias("eligible"),
    ).agg(F.count(F.lit(1)).alias("buildings"))


def sample_residences(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A seeded, repeatable random sample of dwelling ids across all regions.

    Each distinct id gets a pseudo-random rank from a hash of the seed and
    the id, so membership depends only on the seed and the ids, and every id
    is equally likely. Taking the smallest ranks is a top-k, not a sort of
    the population: each task keeps its ``size`` best rows before the merge.
    """
    p = feat.filter_tag_in(scan(spark, data_dir, "map_polygons"), "building", feat.DWELLING_BUILDINGS)
    p = p.filter(F.col("way").isNotNull())
    ids = p.groupBy("osm_id").agg(F.min_by("way", F.xxhash64("way")).alias("way"))
    ranked = ids.withColumn("_rank", F.xxhash64(F.lit(seed), F.col("osm_id")))
    chosen = ranked.orderBy("_rank", "osm_id").limit(size)
    return chosen.select("osm_id", G.centroid("way").alias("centroid"))

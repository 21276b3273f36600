"""Store tables and store counts inside cities.

A city is the union of its boundary polygons: all polygons with the city's
exact name and any boundary tag. A store is in the city when its point lies
in the interior of that union; a point on an edge shared by two members is
inside, one on the outer edge is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.operators import features as feat
from walkshed.operators import spatial
from walkshed.tables import materialize, new_output, scan

# The city the single-city reports look at.
DEFAULT_CITY = "Alderbrook"


# SQL over the input tables (registered as views) stating this result:
# members of the 'Alderbrook' boundary; same-named rows without a boundary tag are left out.
CITY_BOUNDARY_MEMBERS_SQL = """
SELECT osm_id, name, boundary, way_area, way
FROM map_polygons
WHERE name = 'Alderbrook' AND boundary IS NOT NULL
"""


def extract_stores_table(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """One point per store feature: point features as they are, polygons at their centroid."""
    return feat.stores(points, polygons)


def extract_stores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the store table; return it."""
    t = extract_stores_table(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return materialize(t, out or new_output(spark, "stores"))


def city_members(polygons: DataFrame, city: str | None = None) -> DataFrame:
    """``region`` (the city name) and ``way`` of every boundary member with a geometry."""
    return (
        feat.boundary_members(polygons, city)
        .filter(F.col("way").isNotNull())
        .select(F.col("name").alias("region"), "way")
    )


def stores_in_cities(points: DataFrame, polygons: DataFrame, city: str | None = None) -> DataFrame:
    """Store rows with ``city``: every city whose union holds the store point in its interior.

    With ``city`` given only that city is tested. Repeated store rows stay
    repeated; a store inside two overlapping cities appears once for each.
    """
    st = feat.stores(points, polygons).filter(F.col("geom").isNotNull())
    st = st.withColumns({"px": F.col("geom")["x"], "py": F.col("geom")["y"]})
    inside = spatial.points_in_region(st, city_members(polygons, city))
    return st.join(inside, ["px", "py"]).withColumnRenamed("region", "city").drop("px", "py")


def city_boundary_members(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The polygons that make up a named city boundary (decoys without a boundary tag left out)."""
    p = scan(spark, data_dir, "map_polygons")
    return feat.boundary_members(p, city).select("osm_id", "name", "boundary", "way_area", "way")


def stores_in_city(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """The store rows inside one city's merged boundary."""
    s = stores_in_cities(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"), city)
    return s.select("osm_id", "name", "brand", "geom", "source")


def store_counts(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Stores per exact name inside one city, most first; NULL names form one group."""
    s = stores_in_cities(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"), city)
    return (
        s.groupBy("name")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("name"))
    )


def store_counts_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores per (city, exact store name) for every named boundary, to compare cities."""
    s = stores_in_cities(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return s.groupBy("city", "name").agg(F.count(F.lit(1)).alias("count"))

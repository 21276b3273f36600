"""Per-city summaries of straight-line access to the nearest store.

A home belongs to every city whose merged boundary holds the home's
centroid in its interior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import spatial
from walkshed.plans import access
from walkshed.plans.stores import city_members
from walkshed.tables import scan

# Distance above which a home counts as far from a store, in Web Mercator units.
FAR_DISTANCE = 1000.0
# Relative rank accuracy of the approximate quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def homes_in_cities(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Small-home rows with their nearest-store distance and ``city``."""
    h = access.home_distances(points, polygons).withColumn("_c", G.centroid("way"))
    h = h.withColumns({"px": F.col("_c")["x"], "py": F.col("_c")["y"]}).drop("_c")
    inside = spatial.points_in_region(h, city_members(polygons))
    return h.join(inside, ["px", "py"]).withColumnRenamed("region", "city")


def city_access_summary(spark: SparkSession, data_dir: str, far: float = FAR_DISTANCE) -> DataFrame:
    """Per city: homes, mean and largest distance to the nearest store, homes beyond ``far``."""
    h = homes_in_cities(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return h.groupBy("city").agg(
        F.count(F.lit(1)).alias("homes"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
        F.count(F.when(F.col("distance") > F.lit(far), 1)).alias("far_homes"),
    )


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per city: exact home count and approximate quartiles and 90th percentile of distance.

    ``percentile_approx`` keeps a mergeable sketch per group, so no city's
    distances are ever gathered in one place.
    """
    h = homes_in_cities(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    q = F.percentile_approx("distance", [0.25, 0.5, 0.75, 0.9], accuracy)
    return h.groupBy("city").agg(F.count(F.lit(1)).alias("homes"), q.alias("_q")).select(
        "city",
        "homes",
        *[F.get("_q", i).alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
    )

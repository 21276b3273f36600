"""Filling the buildings table with network travel costs, resumably.

``enrich`` is the one entry point; it takes the profile (walking or
driving) and the method (cost matrix or one route per trip). Each run:

1. takes the pending rows: a nearest store and no duration yet in the
   profile's own column;
2. drops trips already recorded in the results table, reachable or not, so
   unreachable trips are not retried;
3. searches the network once for the rest, then routes them in shares, appending each to
   the results table, keyed by trip and profile (these commits are what a restart resumes from);
4. writes the updated buildings table to a new location.

Rerunning over its own output routes nothing new and changes nothing. To go on
after a stop, call the job again with the same ``out`` folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkshed.functions import geometry as G
from walkshed.operators import features as feat
from walkshed.operators.exchange import PROFILE_COLUMNS
from walkshed.plans import access, network, study_area
from walkshed.plans.network import TRIP
from walkshed.tables import cut_lineage, materialize, new_output, scan

RESULT_SCHEMA = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("way_point", G.POINT),
    T.StructField("nearest_super_geom", G.POINT),
    T.StructField("profile", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("reachable", T.BooleanType()),
])
# Shares that routing is committed in, by store: a stop loses at most one share.
COMMITS = 3
OUTPUT_COLUMNS = [
    "osm_id", "store_id",
    "nearest_super_walk_distance", "nearest_super_walk_duration",
    "nearest_super_auto_distance", "nearest_super_auto_duration",
]


def _read_results(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(RESULT_SCHEMA).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], RESULT_SCHEMA)
        raise


def enrich(
    spark: SparkSession,
    data_dir: str,
    buildings: DataFrame,
    results: str,
    out: str,
    profile: str = "pedestrian",
    method: str = "matrix",
    commits: int = COMMITS,
) -> DataFrame:
    """Fill the profile's distance and duration of pending rows; write and return the table.

    Routing is committed in ``commits`` shares, all trips to one store in the same share.
    """
    profile = network.COSTING[profile]
    dist_col, dur_col = PROFILE_COLUMNS[profile]
    buildings = cut_lineage(buildings)
    pending = buildings.filter(F.col("store_id").isNotNull() & F.col(dur_col).isNull())
    done = _read_results(spark, results).filter(F.col("profile") == profile)
    todo = cut_lineage(network.trip_pairs_of(pending).join(done.select(*TRIP), TRIP, "left_anti"))
    if not todo.isEmpty():
        net = network.Network.read(spark, data_dir, profile)
        trips = network.snapped_trips(net, todo)
        space = network.search_space(net, trips, with_path=(method == "route"))
        for share in range(commits):
            part = trips.filter(F.pmod(F.xxhash64("store_id"), F.lit(commits)) == share)
            if part.isEmpty():
                continue
            routed = network.route_trips(net, part, with_path=(method == "route"), space=space)
            routed.select(*TRIP, F.lit(profile).alias("profile"), "distance_km", "duration_s", "reachable").write.mode(
                "append").parquet(results)
        done = _read_results(spark, results).filter(F.col("profile") == profile)
    got = done.filter("reachable").select(
        *TRIP, F.col("distance_km").alias("_d"), F.col("duration_s").alias("_t")
    ).dropDuplicates(TRIP)
    j = buildings.join(got, TRIP, "left")
    fill = F.col("store_id").isNotNull() & F.col(dur_col).isNull() & F.col("_t").isNotNull()
    updated = j.withColumns({
        dist_col: F.when(fill, F.col("_d")).otherwise(F.col(dist_col)),
        dur_col: F.when(fill, F.col("_t")).otherwise(F.col(dur_col)),
    }).select(*buildings.columns)
    return materialize(updated, out)


def start_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest-store buildings table with all four cost columns NULL."""
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    return feat.with_empty_costs(access.nearest_store_table(points, polygons))


def _run(
    spark: SparkSession, data_dir: str, profile: str, method: str, out: str | None, buildings: DataFrame | None = None
) -> DataFrame:
    root = out or new_output(spark, f"enrich_{method}_{profile}")
    return enrich(
        spark, data_dir, start_buildings(spark, data_dir) if buildings is None else buildings,
        # A new folder per run: a write that broke off before does not stop this one.
        results=posixpath.join(root, "results"), out=posixpath.join(root, f"buildings-{uuid.uuid4().hex}"),
        profile=profile, method=method,
    )


def enrich_matrix_walk(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fill walking distance and duration of pending buildings from network costs."""
    return _run(spark, data_dir, "pedestrian", "matrix", out).select(*OUTPUT_COLUMNS)


def enrich_matrix_auto(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fill driving distance and duration of pending buildings from network costs."""
    return _run(spark, data_dir, "auto", "matrix", out).select(*OUTPUT_COLUMNS)


def enrich_routes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fill the walking columns from one route per building (only the summary is kept)."""
    return _run(spark, data_dir, "pedestrian", "route", out).select(*OUTPUT_COLUMNS)


def study_area_walk_times(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The buildings of the drawn study area, with the walk from each small home to its nearest store."""
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    start = study_area.study_area_nearest_store_table(points, polygons, scan(spark, data_dir, "dump_lines"))
    return _run(spark, data_dir, "pedestrian", "matrix", out, start)

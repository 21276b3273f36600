"""Jobs that exchange tables with a routing service.

They start from the buildings table of ``access.nearest_store`` with empty
cost columns, write request bodies for pending trips, and fold the
service's replies back into the buildings table by building id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.operators import exchange as X
from walkshed.operators import features as feat
from walkshed.plans import access
from walkshed.tables import materialize, new_output, scan


# SQL over the input tables (registered as views) stating this result:
# per-building costs from the first leg of single-route replies.
ROUTE_RESULTS_SQL = """
SELECT request_id, received_at, costing, osm_id, distance, duration
FROM (
    SELECT request_id, received_at, costing, ids[1] AS osm_id,
           TRY_CAST(json_extract(body, '$.trip.legs[0].summary.length') AS DOUBLE) AS distance,
           TRY_CAST(json_extract(body, '$.trip.legs[0].summary.time') AS DOUBLE) AS duration
    FROM router_replies
    WHERE kind = 'route' AND status = 200 AND json_valid(body)
)
WHERE distance IS NOT NULL AND duration IS NOT NULL
"""

# SQL over the input tables (registered as views) stating this result:
# failed replies, one row per position of their ids.
ROUTER_FAILURES_SQL = """
SELECT request_id, received_at, kind, costing, CAST(pos - 1 AS INTEGER) AS pos, osm_id, status,
       CASE WHEN status <> 200 THEN 'http' ELSE 'unparsable' END AS reason
FROM (SELECT *, unnest(ids) AS osm_id, generate_subscripts(ids, 1) AS pos FROM router_replies)
WHERE status <> 200 OR NOT COALESCE(json_valid(body), FALSE)
"""

# SQL over the input tables (registered as views) stating this result:
# matrix reply rows paired with ids by position, empty rows skipped, first cell's costs.
MATRIX_RESULTS_SQL = """
WITH m AS (
    SELECT request_id, received_at, costing, ids, json_extract(body, '$.sources_to_targets') AS st
    FROM router_replies
    WHERE kind = 'matrix' AND status = 200 AND json_valid(body)
), r AS (
    SELECT request_id, received_at, costing, ids, st,
           unnest(range(CAST(json_array_length(st) AS BIGINT))) AS pos
    FROM m
    WHERE json_type(st) = 'ARRAY'
)
SELECT request_id, received_at, costing, CAST(pos AS INTEGER) AS pos, ids[pos + 1] AS osm_id,
       CAST(json_extract(st, '$[' || pos || '][0].time') AS DOUBLE) AS duration,
       CAST(json_extract(st, '$[' || pos || '][0].distance') AS DOUBLE) AS distance
FROM r
WHERE pos < len(ids) AND json_array_length(json_extract(st, '$[' || pos || ']')) > 0
"""


def base_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest-store buildings table with the four cost columns NULL."""
    t = access.nearest_store_table(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return feat.with_empty_costs(t)


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.route_pairs(base_buildings(spark, data_dir))


def route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending home-to-store trips with GeoJSON start and end points."""
    return pairs(spark, data_dir)


def route_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending trips grouped by destination coordinate."""
    return X.route_targets(pairs(spark, data_dir))


def route_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each destination's origins split into batches of at most fifty."""
    return X.route_batches(pairs(spark, data_dir))


def matrix_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One walking cost-matrix request body per batch."""
    return X.matrix_requests(pairs(spark, data_dir))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One walking single-route request body per pending trip."""
    return X.route_requests(pairs(spark, data_dir))


def matrix_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-building costs from cost-matrix replies, paired by position."""
    return X.matrix_results(scan(spark, data_dir, "router_replies"))


def route_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-building costs from the first leg of single-route replies."""
    return X.route_results(scan(spark, data_dir, "router_replies"))


def router_failures(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the failed replies, one row per building of each, as a table; return it."""
    f = X.router_failures(scan(spark, data_dir, "router_replies"))
    return materialize(f, out or new_output(spark, "router_failures"))


def resume_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending trips minus buildings that already received a walking time."""
    done = X.done_ids(scan(spark, data_dir, "router_replies"), X.WALK_COSTING)
    return pairs(spark, data_dir).join(done, "osm_id", "left_anti")


def driving_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving cost-matrix requests still to send: trips of buildings without a driving time in the replies."""
    done = X.done_ids(scan(spark, data_dir, "router_replies"), "auto")
    todo = pairs(spark, data_dir).join(done, "osm_id", "left_anti")
    return X.matrix_requests(todo, costing="auto").select(
        "target_lon", "target_lat", "batch", F.lit("auto").alias("costing"), "ids", "body"
    )


def apply_cost_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the buildings table with router costs applied by building id; return it."""
    base = base_buildings(spark, data_dir).select("osm_id", "store_id", *_cost_cols())
    latest = X.latest_costs(X.cost_updates(scan(spark, data_dir, "router_replies")))
    t = X.apply_costs(base, latest)
    return materialize(t, out or new_output(spark, "buildings_costs"))


def _cost_cols() -> list[str]:
    return [
        "nearest_super_walk_distance", "nearest_super_walk_duration",
        "nearest_super_auto_distance", "nearest_super_auto_duration",
    ]

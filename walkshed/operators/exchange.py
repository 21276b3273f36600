"""Table transforms around a routing service: requests out, replies in.

Trips go out as JSON request bodies (many-to-one cost matrices in batches of
at most fifty origins, or one route per trip) and come back as reply rows
``(request_id, kind, costing, ids, status, body, received_at)``. Everything
here is column expressions over whole tables; nothing makes a network call.

Units follow the service: distances in kilometres, times in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walkshed.functions import geometry as G
from walkshed.tables import cut_lineage

# Origins per many-to-one matrix request.
MATRIX_BATCH = 50
# Costing of walking requests.
WALK_COSTING = "pedestrian"
# Costing of driving requests.
AUTO_COSTING = "auto"
# The building-table columns each costing fills: (distance, duration).
PROFILE_COLUMNS = {
    WALK_COSTING: ("nearest_super_walk_distance", "nearest_super_walk_duration"),
    AUTO_COSTING: ("nearest_super_auto_distance", "nearest_super_auto_duration"),
}

MATRIX_REPLY = T.StructType([
    T.StructField("sources_to_targets", T.ArrayType(T.ArrayType(T.StructType([
        T.StructField("time", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
    ])))),
])
ROUTE_REPLY = T.StructType([
    T.StructField("trip", T.StructType([
        T.StructField("legs", T.ArrayType(T.StructType([
            T.StructField("summary", T.StructType([
                T.StructField("length", T.DoubleType()),
                T.StructField("time", T.DoubleType()),
            ])),
        ]))),
    ])),
])
GEOJSON_POINT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])


def geojson_point(lonlat: Column) -> Column:
    """A GeoJSON Point text ``{"type":"Point","coordinates":[lon, lat]}``."""
    return F.when(
        lonlat.isNotNull(),
        F.to_json(F.struct(F.lit("Point").alias("type"), F.array(lonlat["lon"], lonlat["lat"]).alias("coordinates"))),
    )


def from_geojson(text: Column) -> Column:
    """``struct<lon, lat>`` of a GeoJSON Point text: element 0 is lon, element 1 lat."""
    c = F.from_json(text, GEOJSON_POINT)["coordinates"]
    return F.struct(F.get(c, 0).alias("lon"), F.get(c, 1).alias("lat"))


def parses(body: Column) -> Column:
    """True when the text is one well-formed JSON value and nothing else."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def rank_within(df: DataFrame, key: list[str], order: list[str], name: str = "k") -> DataFrame:
    """Number rows from 0 within each ``key`` in ``order``, splitting hot keys.

    A window partitioned by ``key`` would sort a hot key's rows in one task.
    Instead rows are range-partitioned on ``key + order`` (a hot key spans
    many partitions), numbered within each (partition, key), and shifted by
    the row counts of the same key in earlier partitions. Only the small
    per-partition count table needs a window by key.
    """
    cols = key + order
    try:
        parts = max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions(), 1)
    except Exception:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(
        df.repartitionByRange(parts, *cols).withColumn("_pid", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_lk", F.row_number().over(Window.partitionBy("_pid", *key).orderBy(*order)) - 1
    )
    counts = ranged.groupBy("_pid", *key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        local.join(offsets, ["_pid", *key])
        .withColumn(name, (F.col("_off") + F.col("_lk")).cast("long"))
        .drop("_pid", "_lk", "_off")
    )


def route_pairs(nearest: DataFrame, profile: str = WALK_COSTING) -> DataFrame:
    """Pending trips of a buildings table with GeoJSON start and end points.

    Pending: a nearest store and no duration yet in the profile's column. The
    start is the building centroid, converted to lon/lat after the centroid
    is taken; the end is the store point.
    """
    duration = PROFILE_COLUMNS[profile][1]
    df = nearest
    if duration not in df.columns:
        df = df.withColumn(duration, F.lit(None).cast("double"))
    pending = df.filter(F.col("nearest_super_geom").isNotNull() & F.col(duration).isNull())
    return pending.select(
        "osm_id",
        "way_area",
        geojson_point(G.to_lonlat("way_point")).alias("start"),
        geojson_point(G.to_lonlat("nearest_super_geom")).alias("end"),
    )


def trips(pairs: DataFrame) -> DataFrame:
    """Route pairs with numeric ``lon, lat`` (origin) and ``target_lon, target_lat``."""
    s, e = from_geojson(F.col("start")), from_geojson(F.col("end"))
    return pairs.select(
        "osm_id", "way_area",
        s["lon"].alias("lon"), s["lat"].alias("lat"),
        e["lon"].alias("target_lon"), e["lat"].alias("target_lat"),
    )


def route_targets(pairs: DataFrame) -> DataFrame:
    """One row per destination coordinate with its sorted origins.

    Co-located stores merge. Origins are ``struct(osm_id, way_area, lat,
    lon)`` sorted by osm_id, then lat, then lon.
    """
    t = trips(pairs)
    grouped = t.groupBy("target_lon", "target_lat").agg(
        F.array_sort(F.collect_list(F.struct("osm_id", "lat", "lon", "way_area"))).alias("_o")
    )
    return grouped.select(
        "target_lon",
        "target_lat",
        F.transform(
            "_o", lambda o: F.struct(o["osm_id"].alias("osm_id"), o["way_area"].alias("way_area"),
                                     o["lat"].alias("lat"), o["lon"].alias("lon"))
        ).alias("origins"),
        F.size("_o").cast("long").alias("n"),
    )


def batched_trips(pairs: DataFrame, size: int = MATRIX_BATCH) -> DataFrame:
    """Trips with ``batch`` = floor(k/size) and ``slot`` = k mod size.

    ``k`` numbers a destination's origins from 0 in (osm_id, lat, lon) order.
    """
    ranked = rank_within(trips(pairs), ["target_lon", "target_lat"], ["osm_id", "lat", "lon"])
    return ranked.withColumns({
        "batch": F.floor(F.col("k") / size).cast("int"),
        "slot": (F.col("k") % size).cast("int"),
    })


def route_batches(pairs: DataFrame, size: int = MATRIX_BATCH) -> DataFrame:
    """One row per (destination, batch) with the batch's ids in slot order."""
    b = batched_trips(pairs, size)
    g = b.groupBy("target_lon", "target_lat", "batch").agg(
        F.array_sort(F.collect_list(F.struct("slot", "osm_id"))).alias("_s")
    )
    return g.select(
        "target_lon", "target_lat", "batch",
        F.transform("_s", lambda s: s["osm_id"]).alias("ids"),
        F.size("_s").cast("int").alias("size"),
    )


def _latlon(lat: Column, lon: Column) -> Column:
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def matrix_requests(pairs: DataFrame, size: int = MATRIX_BATCH, costing: str = WALK_COSTING) -> DataFrame:
    """One many-to-one matrix request body per batch of origins."""
    b = batched_trips(pairs, size)
    g = b.groupBy("target_lon", "target_lat", "batch").agg(
        F.array_sort(F.collect_list(F.struct("slot", "osm_id", "lat", "lon"))).alias("_s")
    )
    body = F.to_json(F.struct(
        F.transform("_s", lambda s: _latlon(s["lat"], s["lon"])).alias("sources"),
        F.array(_latlon(F.col("target_lat"), F.col("target_lon"))).alias("targets"),
        F.lit(costing).alias("costing"),
    ))
    return g.select(
        "target_lon", "target_lat", "batch",
        F.transform("_s", lambda s: s["osm_id"]).alias("ids"),
        body.alias("body"),
    )


def route_requests(pairs: DataFrame, costing: str = WALK_COSTING) -> DataFrame:
    """One single-route request body per trip: home first, then the store, in kilometres."""
    s, e = from_geojson(F.col("start")), from_geojson(F.col("end"))
    body = F.to_json(F.struct(
        F.array(_latlon(s["lat"], s["lon"]), _latlon(e["lat"], e["lon"])).alias("locations"),
        F.lit(costing).alias("costing"),
        F.struct(F.lit("kilometers").alias("units")).alias("directions_options"),
    ))
    return pairs.select("osm_id", body.alias("body"))


def _ok(replies: DataFrame, kind: str) -> DataFrame:
    return replies.filter((F.col("kind") == kind) & (F.col("status") == 200) & parses(F.col("body")))


def matrix_results(replies: DataFrame) -> DataFrame:
    """Per-building ``duration`` (s) and ``distance`` (km) from matrix replies.

    Reply row i pairs with ``ids[i]``; pairing stops at the shorter list.
    Empty rows are skipped; the first cell of a row gives the costs, NULLs
    kept. Retries count as separate replies.
    """
    m = _ok(replies, "matrix").withColumn("_m", F.from_json("body", MATRIX_REPLY)["sources_to_targets"])
    rows = m.filter(F.col("_m").isNotNull()).select(
        "request_id", "received_at", "costing", "ids", F.posexplode("_m").alias("pos", "_row")
    )
    rows = rows.filter((F.col("pos") < F.size("ids")) & (F.size("_row") > 0))
    cell = F.get(F.col("_row"), 0)
    return rows.select(
        "request_id", "received_at", "costing",
        F.col("pos").cast("int").alias("pos"),
        F.get(F.col("ids"), F.col("pos")).alias("osm_id"),
        cell["time"].alias("duration"),
        cell["distance"].alias("distance"),
    )


def route_results(replies: DataFrame) -> DataFrame:
    """Length (km) and time (s) of the first leg of single-route replies.

    Replies without a first leg, its summary, or either value give no row.
    """
    r = _ok(replies, "route").withColumn("_s", F.get(F.from_json("body", ROUTE_REPLY)["trip"]["legs"], 0)["summary"])
    r = r.filter(F.col("_s.length").isNotNull() & F.col("_s.time").isNotNull())
    return r.select(
        "request_id", "received_at", "costing",
        F.get(F.col("ids"), 0).alias("osm_id"),
        F.col("_s.length").alias("distance"),
        F.col("_s.time").alias("duration"),
    )


def router_failures(replies: DataFrame) -> DataFrame:
    """Failed replies, one row per position of their ids: non-200 (``http``) or bad JSON (``unparsable``)."""
    reason = (
        F.when(F.col("status") != 200, F.lit("http"))
        .when(~parses(F.col("body")), F.lit("unparsable"))
    )
    f = replies.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return f.select(
        "request_id", "received_at", "kind", "costing",
        F.posexplode("ids").alias("pos", "osm_id"), "status", "reason",
    ).withColumn("pos", F.col("pos").cast("int"))


def cost_updates(replies: DataFrame) -> DataFrame:
    """All parsed costs: ``osm_id, costing, duration, distance, received_at, request_id, pos``."""
    m = matrix_results(replies)
    r = route_results(replies).withColumn("pos", F.lit(0))
    cols = ["osm_id", "costing", "duration", "distance", "received_at", "request_id", "pos"]
    return m.select(*cols).unionByName(r.select(*cols))


def latest_costs(updates: DataFrame) -> DataFrame:
    """The winning update per (osm_id, costing): latest ``received_at``, then higher ``request_id``."""
    order = F.struct("received_at", "request_id", "pos")
    return updates.groupBy("osm_id", "costing").agg(
        F.max_by(F.struct("duration", "distance"), order).alias("_v"),
        F.max(order).alias("version"),
    ).select("osm_id", "costing", "_v.duration", "_v.distance", "version")


def apply_costs(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Overwrite cost columns of every base row whose ``osm_id`` has an update.

    A matched NULL overwrites; unknown ids are ignored; rows without an
    update keep their values. No row is added or removed. Two updates for one
    (osm_id, costing) stop the job.
    """
    out = base
    twice = F.raise_error(F.concat(F.lit("more than one cost update for id "), F.col("osm_id")))
    for costing, (dist_col, dur_col) in PROFILE_COLUMNS.items():
        u = latest.filter(F.col("costing") == costing).groupBy("osm_id").agg(
            F.count(F.lit(1)).alias("_n"), F.max("distance").alias("_dist"), F.max("duration").alias("_dur")
        ).select("osm_id", F.when(F.col("_n") > 1, twice).otherwise(F.lit(True)).alias("_hit"), "_dist", "_dur")
        out = out.join(u, "osm_id", "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        out = out.withColumns({
            dist_col: F.when(hit, F.col("_dist")).otherwise(F.col(dist_col)),
            dur_col: F.when(hit, F.col("_dur")).otherwise(F.col(dur_col)),
        }).drop("_hit", "_dist", "_dur")
    return out.select(*base.columns)


def done_ids(replies: DataFrame, costing: str = WALK_COSTING) -> DataFrame:
    """Distinct osm_ids that received a non-NULL time for ``costing``."""
    u = cost_updates(replies)
    return u.filter((F.col("costing") == costing) & F.col("duration").isNotNull()).select("osm_id").distinct()

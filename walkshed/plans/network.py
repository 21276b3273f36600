"""Travel over the street network: from small homes to their nearest store.

The trips are the (building, store) pairs of the nearest-store buildings
table. Both ends are snapped to their nearest network node; the trip's
length is the access leg from the home, the network path, and the access leg
to the store. Walking time assumes 5.1 km/h throughout; drivers cover the access legs at 50 km/h.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import features as feat
from walkshed.operators import routing as R
from walkshed.operators import spatial
from walkshed.operators.overlay import Overlay
from walkshed.plans import access
from walkshed.plans.stores import city_members
from walkshed.sources import osm
from walkshed.tables import cut_lineage, materialize, new_output, scan

COSTING = {"pedestrian": "pedestrian", "walk": "pedestrian", "auto": "auto"}
# Length of a walking-time band, in seconds.
BAND_SECONDS = 300
# What tells trips apart: one id may stand at several positions.
TRIP = ["osm_id", "store_id", "way_point", "nearest_super_geom"]
# Trips counted as close by in the city summary, in seconds.
CLOSE_SECONDS = 900


def street_map(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current nodes and ways of the raw map, with only the columns that streets are made of."""
    nodes = scan(spark, data_dir, "osm_nodes").select("id", "version", "lon", "lat")
    ways = scan(spark, data_dir, "osm_ways").select("id", "version", "refs", "tags")
    return osm.current(nodes), osm.current(ways)


class Network:
    """The street network of one travel profile, built from the raw map tables."""

    def __init__(self, spark: SparkSession, nodes: DataFrame, ways: DataFrame, profile: str = "pedestrian"):
        """``nodes`` and ``ways`` are current raw rows (one per id)."""
        self.spark = spark
        self.profile = COSTING[profile]
        self.nodes = nodes
        self.segments = cut_lineage(R.street_segments(ways, nodes, self.profile))
        self.net_nodes = cut_lineage(R.network_nodes(self.segments, nodes))

    @property
    def edges(self) -> DataFrame:
        """Directed edges ``src, dst, length_m, duration_s``, the cheapest per pair of nodes."""
        return R.directed_edges(self.segments, self.profile)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, profile: str = "pedestrian") -> "Network":
        """The network of the raw tables in ``data_dir``."""
        return cls(spark, *street_map(spark, data_dir), profile)

    def snap(self, points: DataFrame, key: list[str]) -> DataFrame:
        return R.snap(points, self.net_nodes, key)

    def compact(self, keep: DataFrame) -> DataFrame:
        return cut_lineage(R.compact_edges(self.segments, keep, self.profile))


def home_and_store_points(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """``kind, osm_id, lon, lat`` of small homes (centroids) and stores (their points)."""
    b = access.keyed_buildings(polygons).filter(F.col("eligible") & F.col("way").isNotNull())
    homes = b.select(F.lit("home").alias("kind"), "osm_id", G.to_lonlat(G.centroid("way")).alias("ll"))
    stores = feat.stores(points, polygons).filter(F.col("geom").isNotNull()).select(
        F.lit("store").alias("kind"), "osm_id", G.to_lonlat("geom").alias("ll")
    )
    return homes.unionByName(stores).select("kind", "osm_id", F.col("ll.lon").alias("lon"), F.col("ll.lat").alias("lat"))


def snapped_points(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    """Small homes and stores with their nearest node of a profile's network."""
    net = Network.read(spark, data_dir, profile)
    pts = home_and_store_points(scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons"))
    return net.snap(pts, ["kind", "osm_id"])


def snap_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each small home and store with its nearest walkable node and access-leg length."""
    return snapped_points(spark, data_dir, "pedestrian")


def snap_to_graph_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each small home and store with its nearest drivable node and access-leg length."""
    return snapped_points(spark, data_dir, "auto")


def street_graph(spark: SparkSession, data_dir: str, out: str | None = None, profile: str = "pedestrian") -> DataFrame:
    """Write the directed edge table of a profile; return it."""
    nodes, ways = street_map(spark, data_dir)
    e = R.street_edges(ways, nodes, COSTING[profile])
    return materialize(e, out or new_output(spark, f"edges_{COSTING[profile]}"))


def street_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the walking network, labelled by their smallest node id."""
    net = Network.read(spark, data_dir, "pedestrian")
    return _components(net)


def _components(net: Network) -> DataFrame:
    """Components found on the merged chains, then spread to the nodes inside them."""
    chains = cut_lineage(R.merged_chains(net.segments, net.spark.createDataFrame([], "node_id long")))
    comp = cut_lineage(R.components(chains)).select("node_id", "component")
    inside = chains.select(F.col("src"), F.explode("via").alias("node_id")).join(
        comp.withColumnRenamed("node_id", "src"), "src"
    ).select("node_id", "component")
    labels = comp.unionByName(inside).distinct()
    # A node inside a chain can have the smallest id of all.
    parts = labels.groupBy("component").agg(F.min("node_id").alias("least"), F.count(F.lit(1)).alias("size"))
    return labels.join(parts, "component").select("node_id", F.col("least").alias("component"), "size")


def connected(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those ``origin, target`` pairs that a path along the directed edges joins, or that are one node."""
    return R.joined_by_paths(edges, pairs)


def trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips of the nearest-store rows with a store."""
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    return trip_pairs_of(access.nearest_store_table(points, polygons))


def trip_pairs_of(buildings: DataFrame) -> DataFrame:
    """Distinct trips of a buildings table: the ``TRIP`` columns with home and store lon/lat."""
    n = buildings.filter(F.col("store_id").isNotNull()).select(*TRIP).distinct()
    home = G.to_lonlat("way_point")
    store = G.to_lonlat("nearest_super_geom")
    return n.select(
        *TRIP,
        home["lon"].alias("hlon"), home["lat"].alias("hlat"),
        store["lon"].alias("slon"), store["lat"].alias("slat"),
    )


def snapped_trips(net: Network, pairs: DataFrame) -> DataFrame:
    """Trips with ``home_node, home_access_m, store_node, store_access_m``.

    Homes and stores are snapped in one search, so the expanding rounds run once.
    """
    pairs = cut_lineage(pairs)
    ends = pairs.select(F.col("hlon").alias("lon"), F.col("hlat").alias("lat")).unionByName(
        pairs.select(F.col("slon").alias("lon"), F.col("slat").alias("lat")))
    snapped = cut_lineage(net.snap(ends, []))
    for end, lon, lat in (("home", "hlon", "hlat"), ("store", "slon", "slat")):
        pairs = pairs.join(snapped.select(
            F.col("lon").alias(lon), F.col("lat").alias(lat),
            F.col("node_id").alias(f"{end}_node"), F.col("access_m").alias(f"{end}_access_m")), [lon, lat], "left")
    return cut_lineage(pairs)


def search_space(net: Network, trips: DataFrame, with_path: bool = False, edges: DataFrame | None = None) -> Overlay:
    """The network prepared for the search for snapped trips, those that a path joins.

    ``edges`` are its compacted edges, if they are known and keep all ends of the trips.
    """
    if edges is None:
        nodes = trips.select(F.explode(F.array("home_node", "store_node")).alias("node_id"))
        edges = net.compact(nodes.filter("node_id is not null").distinct())
    ends = trips.filter("home_node is not null and store_node is not null").select(
        F.col("home_node").alias("origin"), F.col("store_node").alias("target")
    )
    # A pair without a path would keep its target's search going over the whole network.
    return R.prepared_search(edges, net.net_nodes, cut_lineage(connected(edges, ends)), with_path)


def route_trips(
    net: Network, trips: DataFrame, with_path: bool = False, space: Overlay | None = None
) -> DataFrame:
    """Network cost of each snapped trip: ``TRIP`` columns, ``distance_km, duration_s, reachable`` (+ ``path``).

    ``space`` is the search space of these trips or of a larger set that holds them.
    """
    if space:
        own = trips.select(F.col("home_node").alias("origin"), F.col("store_node").alias("target"))
        sp = space.search(with_path, own)
    else:
        sp = search_space(net, trips, with_path).search(with_path)
    res = trips.join(
        sp.withColumnRenamed("origin", "home_node").withColumnRenamed("target", "store_node"),
        ["home_node", "store_node"], "left",
    )
    ok = F.col("length_m").isNotNull()
    access_m = F.col("home_access_m") + F.col("store_access_m")
    dist_km = (access_m + F.col("length_m")) / 1000.0
    if net.profile == "pedestrian":
        dur = dist_km / R.WALK_KMH * 3600.0
    else:
        dur = F.col("duration_s") + access_m / (R.DRIVE_KMH / 3.6)
    return res.select(
        *TRIP, F.when(ok, dist_km).alias("distance_km"), F.when(ok, dur).alias("duration_s"), ok.alias("reachable"),
        *([F.when(ok, F.col("path")).alias("path")] if with_path else []),
    )


def quickest(routed: DataFrame) -> DataFrame:
    """One row per home and store id: the quickest trip among their positions."""
    costs = ["duration_s", "distance_km", *[c for c in ("reachable", "path") if c in routed.columns]]
    best = routed.groupBy("osm_id", "store_id").agg(
        F.min(F.struct(F.col("duration_s").isNull().alias("none"), *costs)).alias("best")
    )
    return best.select("osm_id", "store_id", "best.distance_km", "best.duration_s", *[f"best.{c}" for c in costs[2:]])


def travel_matrix(spark: SparkSession, data_dir: str, profile: str = "pedestrian") -> DataFrame:
    """Cost of the quickest trip from each small home to its nearest store."""
    net = Network.read(spark, data_dir, profile)
    return quickest(route_trips(net, snapped_trips(net, trip_pairs(spark, data_dir))))


def travel_route(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    """One best route per home and store, with its node path."""
    net = Network.read(spark, data_dir, profile)
    return quickest(route_trips(net, snapped_trips(net, trip_pairs(spark, data_dir)), with_path=True)).drop("reachable")


def travel_matrix_walk(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Walking distance and time from each small home to its nearest store; results written by building and profile."""
    r = travel_matrix(spark, data_dir, "pedestrian")
    return materialize(r.withColumn("profile", F.lit("pedestrian")), out or new_output(spark, "trips_pedestrian")).drop("profile")


def travel_matrix_auto(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Driving distance and time from each small home to its nearest store (fastest path)."""
    r = travel_matrix(spark, data_dir, "auto")
    return materialize(r.withColumn("profile", F.lit("auto")), out or new_output(spark, "trips_auto")).drop("profile")


def travel_route_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shortest walking route per trip, with its node path."""
    return travel_route(spark, data_dir, "pedestrian")


def travel_route_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fastest driving route per trip, with its node path."""
    return travel_route(spark, data_dir, "auto")


def unreachable_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose two snapped nodes lie in different parts of the walking network (or are unsnapped).

    A home and store with several positions are listed if none of their trips has a path.
    """
    net = Network.read(spark, data_dir, "pedestrian")
    t = snapped_trips(net, trip_pairs(spark, data_dir))
    comp = _components(net).select("node_id", "component")
    j = t.join(comp.select(F.col("node_id").alias("home_node"), F.col("component").alias("hc")), "home_node", "left").join(
        comp.select(F.col("node_id").alias("store_node"), F.col("component").alias("sc")), "store_node", "left"
    )
    bad = F.col("home_node").isNull() | F.col("store_node").isNull() | (F.col("hc") != F.col("sc"))
    pairs = j.groupBy("osm_id", "store_id").agg(
        F.bool_and(bad).alias("bad"), F.min(F.struct("home_node", "store_node")).alias("n")
    )
    return pairs.filter("bad").select("osm_id", "store_id", "n.home_node", "n.store_node")


def quickest_store_on_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store each small home reaches soonest on foot, beside the one nearest in a straight line.

    One row per small-home row with a footprint; without a walk to any store its costs are NULL.
    """
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    stores = cut_lineage(feat.store_points(points, polygons))
    homes = cut_lineage(access.with_nearest(access.keyed_buildings(access.home_rows(polygons)), stores))
    net = Network.read(spark, data_dir, "pedestrian")

    # Every home and store position, snapped in one search.
    def at(df: DataFrame, point: str) -> DataFrame:
        ll = G.to_lonlat(point)
        return df.select(F.col(point).alias("at"), ll["lon"].alias("lon"), ll["lat"].alias("lat"))

    places = stores.select("store_id", G.point("sx", "sy").alias("at"))
    ends = cut_lineage(at(homes, "way_point").unionByName(at(places, "at")).distinct())
    snapped = cut_lineage(net.snap(ends, ["at"])).select("at", F.col("node_id").alias("node"), "access_m")
    edges = net.compact(snapped.select(F.col("node").alias("node_id")).filter("node_id is not null").distinct())

    sources = places.join(snapped, "at").filter("node is not null").select(
        "node", F.col("access_m").alias("cost"), F.col("store_id").alias("source"))
    best = R.nearest_source(edges, sources).join(snapped, "node").select(
        F.col("at").alias("way_point"), F.col("source").alias("quickest_id"),
        ((F.col("cost") + F.col("access_m")) / 1000.0).alias("quickest_km"))
    # The walks to the nearest stores begin and end at the same positions, on the same edges.
    trips = homes.filter("store_id is not null").select(*TRIP).distinct()
    for end, point in (("home", "way_point"), ("store", "nearest_super_geom")):
        trips = trips.join(snapped.select(
            F.col("at").alias(point), F.col("node").alias(f"{end}_node"), F.col("access_m").alias(f"{end}_access_m")), point, "left")
    trips = cut_lineage(trips)
    straight = route_trips(net, trips, space=search_space(net, trips, edges=edges)).select(
        *TRIP, F.col("distance_km").alias("straight_km"))
    found = homes.join(best, "way_point", "left").join(straight, TRIP, "left")
    # Both lengths are sums in different orders: one walk must not seem longer than itself.
    km = F.when(F.col("quickest_km").isNotNull(), F.least("quickest_km", "straight_km"))
    return found.select(
        "osm_id", F.col("quickest_id").alias("store_id"), km.alias("distance_km"),
        (km / R.WALK_KMH * 3600.0).alias("duration_s"), F.col("store_id").alias("straight_store_id"), "straight_km",
    )


def store_access_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line and walking access of small homes, by the name of their nearest store.

    Names count as written; stores without one form one group. Among several store rows of one id and
    position the first name counts.
    """
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    named = cut_lineage(feat.stores(points, polygons).filter("geom is not null").select(
        F.col("osm_id").alias("store_id"), "name", F.col("geom.x").alias("sx"), F.col("geom.y").alias("sy")))
    homes = cut_lineage(access.with_nearest(
        access.keyed_buildings(access.home_rows(polygons)), named.drop("name")).filter("store_id is not null"))
    net = Network.read(spark, data_dir, "pedestrian")
    walks = route_trips(net, snapped_trips(net, trip_pairs_of(homes)))
    names = named.groupBy("store_id", G.point("sx", "sy").alias("nearest_super_geom")).agg(F.min("name").alias("name"))
    visits = homes.join(walks, TRIP, "left").join(names, ["store_id", "nearest_super_geom"], "left").select(
        "name", F.lit(1).alias("home"), "distance", "distance_km", "duration_s")
    return named.select("name", F.lit(1).alias("store")).unionByName(visits, allowMissingColumns=True).groupBy("name").agg(
        F.count("store").alias("stores"),
        F.count("home").alias("homes"),
        F.avg("distance").alias("mean_distance"),
        F.count("distance_km").alias("reachable"),
        F.avg("distance_km").alias("mean_walk_km"),
        F.avg("duration_s").alias("mean_walk_s"),
    )


def walk_time_bands(spark: SparkSession, data_dir: str, band: int = BAND_SECONDS) -> DataFrame:
    """Trips per five-minute band of walking time; unreachable trips form the NULL band."""
    r = travel_matrix(spark, data_dir, "pedestrian")
    b = r.withColumn("band", F.floor(F.col("duration_s") / band).cast("int"))
    counts = b.groupBy("band").agg(F.count(F.lit(1)).alias("homes"))
    # One row per band: the window over all bands sees only that small table.
    return counts.withColumn("share", F.col("homes") / F.sum("homes").over(Window.partitionBy(F.lit(0))))


def city_walk_summary(spark: SparkSession, data_dir: str, close: int = CLOSE_SECONDS) -> DataFrame:
    """Per city: trips, reachable trips, mean walking time and trips within fifteen minutes."""
    points, polygons = scan(spark, data_dir, "map_points"), scan(spark, data_dir, "map_polygons")
    buildings = cut_lineage(access.nearest_store_table(points, polygons))
    net = Network.read(spark, data_dir, "pedestrian")
    r = quickest(route_trips(net, snapped_trips(net, trip_pairs_of(buildings))))
    n = buildings.filter(F.col("store_id").isNotNull()).select(
        "osm_id", "store_id", F.col("way_point.x").alias("px"), F.col("way_point.y").alias("py")
    ).dropDuplicates(["osm_id", "store_id"])
    inside = spatial.points_in_region(n, city_members(polygons))
    t = r.join(n, ["osm_id", "store_id"]).join(inside, ["px", "py"]).withColumnRenamed("region", "city")
    return t.groupBy("city").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("reachable"), 1)).alias("reachable"),
        F.avg("duration_s").alias("mean_duration_s"),
        F.count(F.when(F.col("duration_s") <= close, 1)).alias("within_15min"),
    )

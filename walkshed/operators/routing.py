"""Street networks and shortest paths as iterated DataFrame joins.

* ``street_edges`` turns raw street ways into directed edges for a travel
  profile, with great-circle lengths and travel times.
* ``snap`` attaches positions to their nearest network node by an exact,
  expanding search over cubes in space.
* ``compact_edges`` merges chains of plain shape points into single edges, which
  keeps the hop count (and so the number of search rounds) down to the
  number of junctions on a path.
* ``components`` labels connected parts of the network; ``joined_by_paths`` minds the direction of its streets.
* ``nearest_source`` finds the cheapest of many places for every node at once.
* ``shortest_to_targets`` finds the cheapest way of each trip by steps that cross whole cells of the map.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators.components import components as connected_components
from walkshed.operators.overlay import Overlay
from walkshed.operators.spatial import point_spacing
from walkshed.tables import cut_lineage

# Walking speed in km/h.
WALK_KMH = 5.1
# Highway values closed to walkers.
NO_WALK_HIGHWAYS = ("motorway", "motorway_link", "trunk", "trunk_link")
# Access values that close a way unless foot access is granted.
CLOSED_ACCESS = ("no", "private")
# Foot values that grant access on a closed way.
FOOT_GRANTED = ("yes", "designated")
# Highway values open to cars.
DRIVE_HIGHWAYS = (
    "motorway", "motorway_link", "trunk", "trunk_link", "primary", "primary_link", "secondary", "secondary_link",
    "tertiary", "tertiary_link", "unclassified", "residential", "living_street", "service",
)
# Driving speed in km/h where maxspeed gives none, and on the access legs.
DRIVE_KMH = 50.0
PROFILES = ("pedestrian", "auto")


def _tag(key: str) -> Column:
    return F.col("tags").getItem(key)


def walkable() -> Column:
    """Ways open to walkers: a highway other than motorways and trunks, foot not 'no',
    and access not closed unless foot is granted."""
    hw, foot, access = _tag("highway"), _tag("foot"), _tag("access")
    open_ = hw.isNotNull() & ~hw.isin(*NO_WALK_HIGHWAYS)
    foot_no = F.coalesce(foot == "no", F.lit(False))
    closed = F.coalesce(access.isin(*CLOSED_ACCESS), F.lit(False)) & ~F.coalesce(foot.isin(*FOOT_GRANTED), F.lit(False))
    return open_ & ~foot_no & ~closed


def drivable() -> Column:
    """Ways open to cars: a road highway value and access not closed."""
    hw, access = _tag("highway"), _tag("access")
    return hw.isin(*DRIVE_HIGHWAYS) & ~F.coalesce(access.isin(*CLOSED_ACCESS), F.lit(False))


def maxspeed_kmh(text: Column) -> Column:
    """``maxspeed`` in km/h: a positive number alone, or one followed by `` mph``; NULL for other texts."""
    num = F.regexp_extract(text, r"\A([0-9]+(?:\.[0-9]+)?)( mph)?\z", 1)
    v = F.when(num != "", num.cast("double"))
    return F.when(v > 0, F.when(text.endswith(" mph"), v * 1.609344).otherwise(v))


def way_segments(ways: DataFrame, nodes: DataFrame, keep: Column, **of_way: Column) -> DataFrame:
    """Consecutive node pairs of the kept ways, with both nodes present and distinct.

    Returns ``way_id, seq, src, dst, length_m`` and the columns ``of_way``, where ``seq`` is the
    pair's position in the way. A pair touching a missing node gives nothing.
    """
    # What the pairs need of their way is worked out first, so that tags do not travel with each pair.
    w = ways.filter(F.col("tags").isNotNull() & keep).select("id", "refs", *(c.alias(name) for name, c in of_way.items()))
    n = F.greatest(F.size("refs") - 1, F.lit(0))
    pairs = w.select(
        F.col("id").alias("way_id"),
        *of_way,
        F.posexplode(F.arrays_zip(F.slice("refs", 1, n).alias("a"), F.slice("refs", 2, n).alias("b"))).alias(
            "seq", "p"
        ),
    ).select("way_id", *of_way, "seq", F.col("p.a").alias("src"), F.col("p.b").alias("dst"))
    pairs = pairs.filter(F.col("src") != F.col("dst"))
    pos = nodes.select(F.col("id"), "lon", "lat")
    a = pos.select(F.col("id").alias("src"), F.col("lon").alias("lon1"), F.col("lat").alias("lat1"))
    b = pos.select(F.col("id").alias("dst"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    j = pairs.join(a, "src").join(b, "dst")
    return j.select(
        "way_id", "seq", "src", "dst",
        G.haversine_m(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2")).alias("length_m"), *of_way,
    )


def street_segments(ways: DataFrame, nodes: DataFrame, profile: str = "pedestrian") -> DataFrame:
    """Node pairs of a profile's ways with speed and allowed directions.

    Returns ``way_id, seq, src, dst, length_m, speed_ms, fwd, bwd``. On foot
    both directions are allowed and oneway is ignored; by car ``oneway`` =
    yes (or -1) keeps only the forward (or backward) direction, and the speed
    comes from ``maxspeed`` where it names one.
    """
    if profile == "pedestrian":
        keep = walkable()
        speed_ms = F.lit(WALK_KMH / 3.6)
        fwd = F.lit(True)
        bwd = F.lit(True)
    elif profile == "auto":
        keep = drivable()
        speed_ms = F.coalesce(maxspeed_kmh(_tag("maxspeed")), F.lit(DRIVE_KMH)) / 3.6
        ow = F.coalesce(_tag("oneway"), F.lit("no"))
        fwd = ow != "-1"
        bwd = ow != "yes"
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return way_segments(ways, nodes, keep, speed_ms=speed_ms, fwd=fwd, bwd=bwd)


def _directed(seg: DataFrame, via: str | None = None) -> DataFrame:
    cols = ["src", "dst", "length_m", "duration_s", *([via] if via else [])]
    forward = seg.filter("fwd").select(*cols)
    backward = seg.filter("bwd").select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "length_m", "duration_s",
        *([F.reverse(via).alias(via)] if via else []),
    )
    return forward.unionByName(backward)


def cost_column(profile: str) -> str:
    """What a profile's shortest paths minimise: length on foot, time by car."""
    return "length_m" if profile == "pedestrian" else "duration_s"


def street_edges(ways: DataFrame, nodes: DataFrame, profile: str = "pedestrian") -> DataFrame:
    """Directed edges ``src, dst, length_m, duration_s`` of a profile's network.

    One row per (src, dst): when several ways join the same pair, the least
    cost wins (length on foot, time by car).
    """
    return directed_edges(street_segments(ways, nodes, profile), profile)


def directed_edges(segments: DataFrame, profile: str) -> DataFrame:
    """The edges of ``street_edges``, from the node pairs of ``street_segments``."""
    seg = segments.withColumn("duration_s", F.col("length_m") / F.col("speed_ms"))
    cost = cost_column(profile)
    return _directed(seg).groupBy("src", "dst").agg(
        F.min_by(F.struct("length_m", "duration_s"), F.struct(cost, "length_m", "duration_s")).alias("_e")
    ).select("src", "dst", "_e.length_m", "_e.duration_s")


def merged_chains(segments: DataFrame, keep_nodes: DataFrame) -> DataFrame:
    """Pieces of ways between junctions, with the plain shape points inside merged.

    A node is plain when it occurs exactly once in the whole network, inside
    one way, between two present neighbours, and is not in ``keep_nodes``
    (``node_id``). Each way's segments are cut at its non-plain nodes and
    every piece becomes one row ``src, dst, length_m, duration_s, fwd, bwd,
    via`` (``via`` lists the plain nodes passed, in order). All pieces are
    returned, also loops and several between the same two nodes.

    Chains never cross ways, so one window per way (bounded by the way's
    length) does all the work: no iteration.
    """
    seg = segments.withColumn("duration_s", F.col("length_m") / F.col("speed_ms"))
    ends = seg.select("way_id", F.col("seq").alias("s"), F.col("src").alias("node_id"), F.lit(1).alias("as_src")).unionByName(
        seg.select("way_id", F.col("seq").alias("s"), F.col("dst").alias("node_id"), F.lit(0).alias("as_src"))
    )
    use = ends.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("way_id").alias("w0"), F.max("way_id").alias("w1"),
        F.max(F.when(F.col("as_src") == 1, F.col("s"))).alias("s_out"),
        F.max(F.when(F.col("as_src") == 0, F.col("s"))).alias("s_in"),
    )
    plain = use.filter(
        (F.col("n") == 2) & (F.col("w0") == F.col("w1")) & (F.col("s_out") == F.col("s_in") + 1)
    ).select("node_id").join(keep_nodes.select("node_id").distinct(), "node_id", "left_anti")
    marked = seg.join(plain.select(F.col("node_id").alias("src"), F.lit(True).alias("_src_plain")), "src", "left")
    w = Window.partitionBy("way_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn(
        "chain", F.sum(F.when(F.col("_src_plain").isNull(), 1).otherwise(0)).over(w)
    )
    chains = marked.groupBy("way_id", "chain").agg(
        F.array_sort(F.collect_list(F.struct("seq", "src", "dst"))).alias("_s"),
        F.sum("length_m").alias("length_m"),
        F.sum("duration_s").alias("duration_s"),
        F.first("fwd").alias("fwd"),
        F.first("bwd").alias("bwd"),
    )
    return chains.select(
        F.get(F.col("_s"), 0)["src"].alias("src"),
        F.element_at(F.col("_s"), -1)["dst"].alias("dst"),
        "length_m", "duration_s", "fwd", "bwd",
        F.transform(F.slice(F.col("_s"), 2, F.greatest(F.size("_s") - 1, F.lit(0))), lambda x: x["src"]).alias("via"),
    )


def compact_edges(segments: DataFrame, keep_nodes: DataFrame, profile: str = "pedestrian") -> DataFrame:
    """Directed edges ``src, dst, cost, length_m, duration_s, via`` between junctions and kept nodes.

    These are the merged chains, the cheapest per (src, dst) and without loops.
    Lengths and times add up, so least costs between kept nodes are unchanged
    while a path needs only as many search rounds as it has junctions.
    """
    d = _directed(merged_chains(segments, keep_nodes).filter(F.col("src") != F.col("dst")), "via")
    cost = cost_column(profile)
    return d.groupBy("src", "dst").agg(
        F.min_by(F.struct("length_m", "duration_s", "via"), F.struct(cost, "length_m", "duration_s", "via")).alias("_e")
    ).select("src", "dst", F.col(f"_e.{cost}").alias("cost"), "_e.length_m", "_e.duration_s", "_e.via")


def network_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node_id, lon, lat`` of every node that ends an edge."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return nodes.join(ids, "id", "left_semi").select(F.col("id").alias("node_id"), "lon", "lat")


def snap(points: DataFrame, net: DataFrame, key: list[str], start_radius_m: float | None = None) -> DataFrame:
    """Attach each distinct position to its nearest network node.

    ``points`` holds ``key`` plus ``lon, lat``; ``net`` holds ``node_id, lon,
    lat``. Returns ``key, lon, lat, node_id, access_m`` for every distinct
    point (NULL node when the network is empty); ties go to the lower node id.

    The search is exact all over the globe. Positions count as points in space, on a sphere, so there
    is no date line and no pole. In each round, nodes sit in cubes twice as wide as the radius, each
    point meets the cubes around it, and a point is done when its best candidate lies within the
    radius. The radius grows until it spans both tables.
    """
    pts = points.select(*key, "lon", "lat").filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    pts = cut_lineage(pts)
    nodes = net.select("node_id", F.col("lon").alias("nlon"), F.col("lat").alias("nlat"))
    out_cols = [*key, "lon", "lat", "node_id", "access_m"]
    point_at, node_at = G.on_sphere(F.col("lon"), F.col("lat")), G.on_sphere(F.col("nlon"), F.col("nlat"))
    both = pts.select(point_at.alias("_spot")).union(nodes.select(node_at.alias("_spot")))
    axes = ("x", "y", "z")
    sides = [F.max(f"_spot.{c}") - F.min(f"_spot.{c}") for c in axes]
    counts = nodes.agg(F.count(F.lit(1))).first()[0], pts.agg(F.count(F.lit(1))).first()[0]
    if not all(counts):
        return pts.select(*key, "lon", "lat", F.lit(None).cast("long").alias("node_id"),
                          F.lit(None).cast("double").alias("access_m"))
    # No two positions lie farther apart than the corners of the box around all of them.
    chord = min(math.hypot(*both.agg(*sides).first()) / (2 * G.EARTH_RADIUS_M), 1.0)
    span = 2 * G.EARTH_RADIUS_M * math.asin(chord) + 1.0
    if start_radius_m is None:
        degree = math.radians(1) * G.EARTH_RADIUS_M
        across = F.col("nlon") * F.cos(F.radians("nlat"))
        start_radius_m = max(point_spacing(nodes, across, F.col("nlat"), span / degree) * degree, 10.0)
    r = float(start_radius_m)
    pending = pts
    found = []
    while True:
        last = r >= span
        cubes = pending.withColumn("_spot", point_at)
        standing = nodes.withColumn("_spot", node_at)
        for c in axes:
            place = F.col(f"_spot.{c}")
            around = F.sequence(*(F.floor((place + d) / (2 * r)).cast("long") for d in (-r, r)))
            cubes = cubes.withColumn(f"_cube_{c}", F.explode(around))
            standing = standing.withColumn(f"_cube_{c}", F.floor(place / (2 * r)).cast("long"))
        cand = cubes.drop("_spot").join(standing.drop("_spot"), [f"_cube_{c}" for c in axes]).withColumn(
            "d", G.haversine_m(F.col("lon"), F.col("lat"), F.col("nlon"), F.col("nlat")))
        best = cand.groupBy(*key, "lon", "lat").agg(F.min(F.struct("d", "node_id")).alias("_m")).select(
            *key, "lon", "lat", F.col("_m.node_id").alias("node_id"), F.col("_m.d").alias("access_m")
        )
        if not last:
            best = best.filter(F.col("access_m") <= F.lit(r))
        best = cut_lineage(best)
        found.append(best)
        if last:
            break
        pending = cut_lineage(pending.join(best.select(*key, "lon", "lat"), [*key, "lon", "lat"], "left_anti"))
        if pending.isEmpty():
            break
        # The few points left after some rounds lie far from any node.
        r *= 2.0 if len(found) < 3 else 4.0
    return reduce(DataFrame.unionByName, found).select(*out_cols)


def components(edges: DataFrame) -> DataFrame:
    """``node_id, component, size`` over the undirected graph of ``edges``.

    ``component`` is the smallest node id connected to the node.
    """
    nodes = edges.select(F.col("src").alias("node_id")).unionByName(edges.select(F.col("dst").alias("node_id"))).distinct()
    found = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = nodes.join(found.withColumnRenamed("id", "node_id"), "node_id", "left").select(
        "node_id", F.coalesce("component", "node_id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node_id", "component", "size")


def _spread(steps: DataFrame, starts: DataFrame) -> DataFrame:
    """``way, mark, node``: each mark on every node that the steps (``a`` to ``b``) of its way lead to from where it starts."""
    columns = ["way", "mark", "node"]
    new = marked = cut_lineage(starts.select(*columns).distinct(), spread_out=False)
    while not new.isEmpty():
        ahead = new.join(steps.withColumnRenamed("a", "node"), ["way", "node"]).select("way", "mark", F.col("b").alias("node"))
        new = cut_lineage(ahead.distinct().join(marked, columns, "left_anti"), spread_out=False)
        marked = marked.unionByName(new)
    return marked


def joined_by_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those distinct ``origin, target`` pairs that a path joins in its direction, or that are one node.

    Nodes joined by two-way streets form districts, so only one-way streets between districts are left to
    follow. Most ways lead through the largest district around, the hub; those that do not are followed without it.
    """
    pairs = pairs.distinct()
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    two_way = edges.groupBy(low.alias("a"), high.alias("b")).agg(F.count_distinct("src").alias("ways")).where("ways = 2")
    member = cut_lineage(connected_components(two_way.select("a", "b")))

    def placed(df: DataFrame, *ends: str) -> DataFrame:
        for end in ends:
            df = df.join(member.select(F.col("id").alias(end), F.col("component").alias("_in")), end, "left").withColumn(
                f"{end}_in", F.coalesce("_in", end)).drop("_in")
        return df

    ends = cut_lineage(placed(pairs, "origin", "target"))
    one_way = cut_lineage(placed(edges.select("src", "dst"), "src", "dst").where("src_in <> dst_in").select(
        F.col("src_in").alias("a"), F.col("dst_in").alias("b")).distinct())
    same, other = ends.where("origin_in = target_in"), ends.where("origin_in <> target_in")
    if one_way.isEmpty() or other.isEmpty():
        return same.select("origin", "target")

    back = one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))
    districts = one_way.union(back).select(F.col("a").alias("node")).distinct()
    parts = connected_components(one_way).withColumnRenamed("id", "node")
    sizes = member.groupBy(F.col("component").alias("node")).agg(F.count(F.lit(1)).alias("size"))
    hubs = cut_lineage(
        districts.join(parts, "node", "left").join(sizes, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("part"))
        .agg(F.max(F.struct(F.coalesce("size", F.lit(0)).alias("size"), "node")).alias("hub"))
        .select(F.col("hub.node").alias("mark"), F.col("hub.node").alias("node")))
    # Both ways at once, which halves the rounds.
    to, off = F.lit("to").alias("way"), F.lit("from").alias("way")
    met = _spread(back.select(to, "*").union(one_way.select(off, "*")), hubs.select(to, "*").union(hubs.select(off, "*")))
    to_hub = met.where("way = 'to'").select(F.col("node").alias("origin_in"), F.col("mark").alias("hub"))
    from_hub = met.where("way = 'from'").select(F.col("node").alias("target_in"), F.col("mark").alias("hub"))
    through = cut_lineage(other.join(to_hub, "origin_in").join(from_hub, ["target_in", "hub"]).select("origin", "target"))

    rest = cut_lineage(other.join(through, ["origin", "target"], "left_anti"))
    aside = back.join(hubs.select(F.col("node").alias("a")), "a", "left_anti").join(
        hubs.select(F.col("node").alias("b")), "b", "left_anti")
    met = _spread(aside.select(to, "*"), rest.select(to, F.col("target_in").alias("mark"), F.col("target_in").alias("node")))
    around = rest.join(met.select(F.col("mark").alias("target_in"), F.col("node").alias("origin_in")), ["target_in", "origin_in"])
    return same.select("origin", "target").union(through).union(around.select("origin", "target"))


def two_hop(edges: DataFrame, with_path: bool = False) -> DataFrame:
    """Edges plus every two-edge path, cheapest per (src, dst), to halve search rounds.

    Each two-edge path a -> m -> b is a real walk, so least costs are unchanged;
    a search round over these edges advances up to two junctions.
    """
    a, b = edges.alias("a"), edges.alias("b")
    pairs = a.join(b, F.col("a.dst") == F.col("b.src")).filter(F.col("a.src") != F.col("b.dst")).select(
        F.col("a.src").alias("src"),
        F.col("b.dst").alias("dst"),
        (F.col("a.cost") + F.col("b.cost")).alias("cost"),
        (F.col("a.length_m") + F.col("b.length_m")).alias("length_m"),
        (F.col("a.duration_s") + F.col("b.duration_s")).alias("duration_s"),
        *([F.concat(F.col("a.via"), F.array(F.col("a.dst")), F.col("b.via")).alias("via")] if with_path else []),
    )
    both = edges.unionByName(pairs)
    cols = ["cost", "length_m", "duration_s", *(["via"] if with_path else [])]
    best = both.groupBy("src", "dst").agg(F.min(F.struct(*cols)).alias("_e"))
    return cut_lineage(best.select("src", "dst", *[F.col(f"_e.{c}").alias(c) for c in cols]))


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """The cheapest source of every node that has a path to one: ``node, cost, source``.

    ``sources`` holds ``node, cost, source``, where ``cost`` is what the source adds at its own node.
    Ties go to the lower source. All searches run as one, and a node keeps only its best label, so the
    labels never outnumber the nodes, however many sources there are.
    """
    e = two_hop(edges.select("src", "dst", "cost", "length_m", "duration_s")).select("src", "dst", F.col("cost").alias("step"))
    label = F.min(F.struct("cost", "source")).alias("label")
    best = cut_lineage(sources.groupBy("node").agg(label).withColumn("new", F.lit(True)))
    while not best.filter("new").isEmpty():
        reached = best.filter("new").join(e, F.col("node") == F.col("dst")).select(
            F.col("src").alias("node"), (F.col("label.cost") + F.col("step")).alias("cost"), "label.source"
        ).groupBy("node").agg(label).withColumnRenamed("label", "offer")
        better = F.col("offer").isNotNull() & (F.col("label").isNull() | (F.col("offer") < F.col("label")))
        best = cut_lineage(best.drop("new").join(reached, "node", "full").select(
            "node", F.when(better, F.col("offer")).otherwise(F.col("label")).alias("label"), better.alias("new")
        ))
    return best.select("node", "label.*")


def shortest_to_targets(edges: DataFrame, places: DataFrame, trips: DataFrame, with_path: bool = False) -> DataFrame:
    """Least-cost paths from origin nodes to target nodes.

    ``edges``: ``src, dst, cost, length_m, duration_s, via``. ``places``: ``node_id, lon, lat`` of their
    ends. ``trips``: ``origin, target`` node pairs.
    Returns ``origin, target, cost, length_m, duration_s`` (plus ``path``, node ids from origin to
    target with chain nodes expanded) for pairs with a path; a pair of equal nodes costs 0.
    """
    return prepared_search(edges, places, trips, with_path).search(with_path)


def prepared_search(edges: DataFrame, places: DataFrame, trips: DataFrame, with_path: bool = False) -> Overlay:
    """What ``shortest_to_targets`` searches, for several searches of some of the trips each."""
    if not with_path:
        edges = edges.withColumn("via", F.array().cast("array<long>"))
    return Overlay(edges, places, trips)

import heapq
import math
import os

import pytest

from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import features as feat
from walkshed.plans import access, network
from walkshed.tables import scan

R = 6371008.8


def gc(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def dijkstra(adj, src):
    dist, h = {src: 0.0}, [(0.0, src)]
    while h:
        du, u = heapq.heappop(h)
        if du > dist[u]:
            continue
        for v, w in adj.get(u, []):
            if du + w < dist.get(v, math.inf):
                dist[v] = du + w
                heapq.heappush(h, (du + w, v))
    return dist


def test_walking_matrix_equals_plain_computation(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    edges = network.street_graph(spark, d, out=os.path.join(scratch, "edges")).collect()
    adj = {}
    for e in edges:
        adj.setdefault(e.src, []).append((e.dst, e.length_m))
    net = network.Network.read(spark, d)
    nodes = [(r.node_id, r.lon, r.lat) for r in net.net_nodes.collect()]
    pairs = network.trip_pairs(spark, d).collect()
    got = {(r.osm_id, r.store_id): r for r in network.travel_matrix(spark, d, "pedestrian").collect()}
    assert len(got) == len(pairs)

    def snap(lon, lat):
        return min((gc(lon, lat, nlon, nlat), nid) for nid, nlon, nlat in nodes)

    cache = {}
    for p in pairs:
        ha, hn = snap(p.hlon, p.hlat)
        sa, sn = snap(p.slon, p.slat)
        if hn not in cache:
            cache[hn] = dijkstra(adj, hn)
        r = got[(p.osm_id, p.store_id)]
        net_m = cache[hn].get(sn)
        if net_m is None:
            assert not r.reachable and r.distance_km is None
            continue
        km = (ha + net_m + sa) / 1000
        assert r.reachable
        assert r.distance_km == pytest.approx(km, abs=1e-6)
        assert r.duration_s == pytest.approx(km / 5.1 * 3600, abs=1e-3)


def adjacency(edges, cost):
    adj = {}
    for e in edges.collect():
        adj.setdefault(e.src, []).append((e.dst, e[cost]))
    return adj


def test_quickest_store_on_foot_is_the_best_of_all_stores(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    net = network.Network.read(spark, d)
    adj, nodes = adjacency(net.edges, "length_m"), [(r.node_id, r.lon, r.lat) for r in net.net_nodes.collect()]

    def snap(p):
        return min((gc(p.lon, p.lat, lon, lat), nid) for nid, lon, lat in nodes)

    points, polygons = scan(spark, d, "map_points"), scan(spark, d, "map_polygons")
    stores = feat.store_points(points, polygons).select("store_id", G.to_lonlat(G.point("sx", "sy")).alias("at")).collect()
    ends = [(s.store_id, *snap(s.at)) for s in stores]
    walks = {node: dijkstra(adj, node) for _, _, node in ends}
    homes = access.home_rows(polygons).select("osm_id", G.to_lonlat(G.centroid("way")).alias("at")).collect()
    want = []
    for h in homes:
        leg, node = snap(h.at)
        # The walking network has every edge in both directions.
        found = [(leg + walks[n][node] + far, sid) for sid, far, n in ends if node in walks[n]]
        want.append((h.osm_id, min(found)[0] / 1000 if found else -1.0))
    got = network.quickest_store_on_foot(spark, d).collect()
    assert sorted((r.osm_id, -1.0 if r.distance_km is None else r.distance_km) for r in got) == [
        (i, pytest.approx(km, abs=1e-6)) for i, km in sorted(want)
    ]
    assert all(r.straight_km is None or r.distance_km <= r.straight_km for r in got)
    assert any(r.store_id != r.straight_store_id for r in got)


def test_driving_routes_are_fastest_and_follow_the_streets(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    net = network.Network.read(spark, d, "auto")
    adj = adjacency(net.edges, "duration_s")
    step = {(u, v): w for u, out in adj.items() for v, w in out}
    legs = {(r.kind, r.osm_id): r.access_m for r in network.snap_to_graph_auto(spark, d).collect()}
    routes = network.travel_route_auto(spark, d).filter(F.col("path").isNotNull()).collect()
    assert routes
    for r in routes:
        driven = sum(step[e] for e in zip(r.path, r.path[1:]))
        assert driven == pytest.approx(dijkstra(adj, r.path[0])[r.path[-1]], abs=1e-6)
        access_s = (legs["home", r.osm_id] + legs["store", r.store_id]) / (50 / 3.6)
        assert r.duration_s == pytest.approx(driven + access_s, abs=1e-3)


def test_both_kinds_of_walks_share_positions_and_edges(spark, scratch, monkeypatch):
    degree = 6378137 * math.pi / 180
    texts = "addr_housename string, addr_housenumber string, brand string, name string, operator string, ref string, shop string"
    at = lambda lon: {"x": lon * degree, "y": 0.0}
    x = 0.001 * degree
    home = [{"x": x + dx, "y": float(dy)} for dx, dy in ((-5, -5), (5, -5), (5, 5), (-5, 5), (-5, -5))]
    tables = {
        "map_points": ([(i, *[None] * 6, "supermarket", None, at(lon)) for i, lon in ((1, 0.0), (2, 0.004))],
                       f"osm_id long, {texts}, amenity string, way struct<x:double,y:double>"),
        "map_polygons": ([(3, *[None] * 7, "house", None, None, 100.0, [[home]])],
                         f"osm_id long, {texts}, building string, landuse string, boundary string, way_area double, "
                         "way array<array<array<struct<x:double,y:double>>>>"),
        "osm_nodes": ([(i, 0.001 * i, 0.0, 1) for i in range(5)], "id long, lon double, lat double, version int"),
        "osm_ways": ([(1, list(range(5)), {"highway": "path"}, 1)], "id long, refs array<long>, tags map<string,string>, version int"),
    }
    for name, (rows, schema) in tables.items():
        frame = spark.createDataFrame(rows, schema)
        if name.startswith("osm"):
            frame = frame.withColumn("timestamp", F.lit("2026-01-01").cast("timestamp"))
        frame.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    calls = []
    for step in ("snap", "compact"):
        plain = getattr(network.Network, step)
        monkeypatch.setattr(network.Network, step, lambda *a, step=step, plain=plain: calls.append(step) or plain(*a))
    row, = network.quickest_store_on_foot(spark, scratch).collect()
    assert (row.osm_id, row.store_id, row.straight_store_id) == (3, 1, 1)
    assert row.distance_km == pytest.approx(gc(0, 0, 0.001, 0) / 1000, abs=1e-6) == row.straight_km
    assert calls == ["snap", "compact"]

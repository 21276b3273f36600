import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

from walkshed.operators import overlay as overlays
from walkshed.operators import routing as R
from walkshed.operators.overlay import Overlay
from walkshed.plans import network

NODES = "id long, lon double, lat double"
WAYS = "id long, refs array<bigint>, tags map<string,string>"


def grid(spark, n=6, seed=3, drop=0.15):
    """A jittered street grid split into many short ways, some links missing."""
    rnd = random.Random(seed)
    nodes = []
    for i in range(n):
        for j in range(n):
            nodes.append((i * n + j + 1, -122.8 + 0.004 * j + rnd.uniform(-5e-4, 5e-4), 44.7 + 0.003 * i + rnd.uniform(-5e-4, 5e-4)))
    ways, wid = [], 100
    for i in range(n):
        for j in range(n):
            a = i * n + j + 1
            for b in ([a + 1] if j < n - 1 else []) + ([a + n] if i < n - 1 else []):
                if rnd.random() < drop:
                    continue
                # A shape point in the middle of some links.
                if rnd.random() < 0.5:
                    mid = 10000 + wid
                    pa = next(p for p in nodes if p[0] == a)
                    pb = next(p for p in nodes if p[0] == b)
                    nodes.append((mid, (pa[1] + pb[1]) / 2 + 1e-4, (pa[2] + pb[2]) / 2))
                    refs = [a, mid, b]
                else:
                    refs = [a, b]
                ways.append((wid, refs, {"highway": "residential"}))
                wid += 1
    # An isolated pair of nodes and a motorway that walkers may not use.
    nodes += [(900, -122.7, 44.6), (901, -122.701, 44.6)]
    ways += [(5000, [900, 901], {"highway": "footway"}), (5001, [1, n * n], {"highway": "motorway"})]
    return spark.createDataFrame(nodes, NODES), spark.createDataFrame(ways, WAYS)


def dijkstra(edges, src):
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    dist = {src: 0.0}
    h = [(0.0, src)]
    while h:
        d, u = heapq.heappop(h)
        if d > dist.get(u, math.inf):
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, math.inf):
                dist[v] = d + w
                heapq.heappush(h, (d + w, v))
    return dist


def test_shortest_paths_equal_dijkstra(spark):
    nodes, ways = grid(spark)
    net = network.Network(spark, nodes, ways, "pedestrian")
    edges = [(r.src, r.dst, r.length_m) for r in net.edges.collect()]
    assert all(s != d for s, d, _ in edges)
    assert not any({s, d} == {1, 36} for s, d, _ in edges)  # the motorway is not walkable
    ids = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    rnd = random.Random(1)
    targets = rnd.sample(ids, 3)
    trips = [(o, t) for t in targets for o in rnd.sample(ids, 8)] + [(targets[0], targets[0])]
    tdf = spark.createDataFrame(trips, "origin long, target long")
    keep = tdf.select(F.col("origin").alias("node_id")).unionByName(tdf.select(F.col("target").alias("node_id")))
    ce = net.compact(keep)
    got = {(r.origin, r.target): r for r in R.shortest_to_targets(ce, net.net_nodes, tdf, with_path=True).collect()}
    for o, t in trips:
        want = dijkstra(edges, o).get(t)
        if want is None:
            assert (o, t) not in got
            continue
        r = got[(o, t)]
        assert r.length_m == pytest.approx(want, abs=1e-6)
        assert r.path[0] == o and r.path[-1] == t
        lengths = {(s, d): w for s, d, w in edges}
        assert sum(lengths[(a, b)] for a, b in zip(r.path, r.path[1:])) == pytest.approx(want, abs=1e-6)


def one_way_town(seed, n=14):
    """Junctions on a jittered grid. Some streets are one-way, some have no length, some are missing."""
    rnd = random.Random(seed)
    places = [(i * n + j, 179.97 + 0.002 * j + rnd.uniform(0, 1e-3), 0.002 * i) for i in range(n) for j in range(n)]
    edges = {}
    for a in range(n * n):
        for b in ([a + 1] if a % n < n - 1 else []) + ([a + n] if a < n * (n - 1) else []):
            for ends in ((a, b), (b, a)):
                if rnd.random() < 0.8:
                    edges[ends] = 0.0 if rnd.random() < 0.05 else rnd.uniform(10, 90)
    return places, edges


@pytest.mark.parametrize("few", [0, 100_000])
def test_parts_of_the_trips_share_one_search(spark, monkeypatch, few):
    tables = []
    deal = overlays.dealt_by
    monkeypatch.setattr(overlays, "FEW_LABELS", few, raising=False)
    monkeypatch.setattr(overlays, "dealt_by", lambda df, *columns: tables.append(columns) or deal(df, *columns))
    places, streets = one_way_town(4)
    edges = spark.createDataFrame([(a, b, w, w, w, []) for (a, b), w in streets.items()],
                                  "src long, dst long, cost double, length_m double, duration_s double, via array<long>")
    trips = [(o, t) for t in (0, 100, 195) for o in range(t % 7, 196, 9)]
    town = Overlay(edges, spark.createDataFrame(places, "node_id long, lon double, lat double"),
                   spark.createDataFrame(trips, "origin long, target long"), 15)
    found = {}
    for targets in ((0,), (100, 195)):
        part = [(o, t) for o, t in trips if t in targets]
        rows = town.search(trips=spark.createDataFrame(part, "origin long, target long")).collect()
        assert {(r.origin, r.target) for r in rows} <= set(part)
        found |= {(r.origin, r.target): r.cost for r in rows}
    want = {(o, t): dijkstra([(a, b, w) for (a, b), w in streets.items()], o).get(t) for o, t in trips}
    assert found == pytest.approx({trip: cost for trip, cost in want.items() if cost is not None}, abs=1e-6)
    assert len(tables) == len(set(tables)), "the network was searched again for the second part"


@pytest.mark.parametrize("cell_nodes", [15, 60, 10_000])
def test_cells_do_not_change_paths(spark, cell_nodes):
    places, streets = one_way_town(cell_nodes)
    edges = [(a, b, w, w, w / 2, [10_000 + 1000 * a + b] if a % 3 else []) for (a, b), w in streets.items()]
    edges = spark.createDataFrame(edges, "src long, dst long, cost double, length_m double, duration_s double, via array<long>")
    rnd = random.Random(2)
    trips = [(rnd.randrange(196), t) for t in (0, 100, 195) for _ in range(25)] + [(100, 100)]
    overlay = Overlay(edges, spark.createDataFrame(places, "node_id long, lon double, lat double"),
                      spark.createDataFrame(trips * 2, "origin long, target long"), cell_nodes)
    assert overlay.cell_of.count() == 196
    assert overlay.cell_of.groupBy("cell").count().agg(F.max("count")).first()[0] <= cell_nodes
    found = {(r.origin, r.target): r for r in overlay.search(with_path=True).collect()}
    plain = {(r.origin, r.target): r.length_m for r in overlay.search().collect()}
    want = {(o, t): dijkstra([(a, b, w) for (a, b), w in streets.items()], o).get(t) for o, t in trips}
    assert set(found) == set(plain) == {trip for trip, length in want.items() if length is not None}
    for trip, row in found.items():
        assert row.length_m == pytest.approx(want[trip], abs=1e-6) == plain[trip] == 2 * row.duration_s
        stops = [x for x in row.path if x < 10_000]
        assert (stops[0], stops[-1]) == trip
        assert sum(streets[step] for step in zip(stops, stops[1:])) == pytest.approx(want[trip], abs=1e-6)
        inside = [x for a, b in zip(stops, stops[1:]) for x in (([10_000 + 1000 * a + b] if a % 3 else []) + [b])]
        assert row.path == [trip[0], *inside]


def test_components_label_by_smallest_id(spark):
    nodes, ways = grid(spark)
    net = network.Network(spark, nodes, ways, "pedestrian")
    comp = {r.node_id: (r.component, r.size) for r in network._components(net).collect()}
    assert comp[900] == (900, 2) and comp[901] == (900, 2)
    edges = [(r.src, r.dst) for r in net.edges.collect()]
    # Brute force: flood fill from every node.
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    assert set(comp) == set(adj)
    for v in adj:
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        assert comp[v] == (min(seen), len(seen))


def test_components_keep_nodes_of_parallel_ways_and_loops(spark):
    nodes = spark.createDataFrame([(i, 0.001 * i, 0.0001 * i * i) for i in range(1, 10)], NODES)
    refs = [[2, 3, 4], [2, 1, 4], [5, 6, 7, 5], [8, 9]]
    ways = spark.createDataFrame([(i, r, {"highway": "path"}) for i, r in enumerate(refs)], WAYS)
    found = network._components(network.Network(spark, nodes, ways)).collect()
    want = {**dict.fromkeys((1, 2, 3, 4), (1, 4)), **dict.fromkeys((5, 6, 7), (5, 3)), 8: (8, 2), 9: (8, 2)}
    assert len(found) == 9 and {r.node_id: (r.component, r.size) for r in found} == want


def test_pairs_without_a_path_are_not_searched(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "src long, dst long")
    pairs = spark.createDataFrame([(1, 3), (1, 8), (9, 9), (9, 1), (7, 8)], "origin long, target long")
    assert sorted(map(tuple, network.connected(edges, pairs).collect())) == [(1, 3), (7, 8), (9, 9)]


def test_search_stops_at_the_costliest_origin(spark):
    line = [(a, b, 1.0, 1.0, 1.0, []) for i in range(39) for a, b in ((i, i + 1), (i + 1, i))]
    edges = spark.createDataFrame(line, "src long, dst long, cost double, length_m double, duration_s double, via array<long>")
    places = spark.createDataFrame([(i, 0.001 * i, 0.0) for i in range(40)], "node_id long, lon double, lat double")
    trips = spark.createDataFrame([(19, 20), (21, 20)], "origin long, target long")
    labels = Overlay(edges, places, trips, 16)._labels().collect()
    assert labels and max(r.cost for r in labels) <= 1.0


def test_ways_through_a_cell_stay_together(spark, monkeypatch):
    held = []
    deal = overlays.dealt_by
    monkeypatch.setattr(overlays, "dealt_by", lambda df, *columns: held.append(df.count()) or deal(df, *columns))
    places, streets = one_way_town(6)
    edges = spark.createDataFrame([(a, b, w, w, w, []) for (a, b), w in streets.items()],
                                  "src long, dst long, cost double, length_m double, duration_s double, via array<long>")
    town = Overlay(edges, spark.createDataFrame(places, "node_id long, lon double, lat double"),
                   spark.createDataFrame([(0, 195)], "origin long, target long"), 15)
    labels = town._labels()
    assert held[0] <= town.cells.count(), "each way through a cell is moved by itself"
    # One label for each target and border node at most, with the least cost.
    found = {r.node: r.cost for r in labels.collect()}
    assert len(found) == labels.count()
    for node, cost in found.items():
        assert cost == pytest.approx(dijkstra([(a, b, w) for (a, b), w in streets.items()], node)[195], abs=1e-6)


def test_one_preparation_serves_several_searches(spark):
    line = [(a, b, 1.0, 1.0, 1.0, []) for i in range(39) for a, b in ((i, i + 1), (i + 1, i))]
    edges = spark.createDataFrame(line, "src long, dst long, cost double, length_m double, duration_s double, via array<long>")
    places = spark.createDataFrame([(i, 0.001 * i, 0.0) for i in range(40)], "node_id long, lon double, lat double")
    shares = [[(0, 20), (30, 20)], [(39, 20), (5, 3)]]
    trips = [spark.createDataFrame(share, "origin long, target long") for share in shares]
    overlay = Overlay(edges, places, trips[0].union(trips[1]), 16)
    for share, wanted in zip(shares, trips):
        found = {(r.origin, r.target): r.length_m for r in overlay.search(trips=wanted).collect()}
        assert found == {(a, b): abs(a - b) for a, b in share}


def test_one_way_streets_part_places(spark):
    # Two districts (1-4 and 10-12) of two-way streets; 5 can only be left, 6 and 7 only be entered, 20-22 form a ring.
    both = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 12)]
    edges = both + [(b, a) for a, b in both] + [(4, 10), (5, 1), (1, 6), (6, 7), (5, 7), (8, 5), (20, 21), (21, 22), (22, 20)]
    nodes = sorted({n for e in edges for n in e})
    following = {n: [b for a, b in edges if a == n] for n in nodes}
    want = set()
    for n in nodes:
        stack, seen = [n], {n}
        while stack:
            new = [b for b in following[stack.pop()] if b not in seen]
            seen.update(new)
            stack += new
        want |= {(n, m) for m in seen}
    pairs = spark.createDataFrame([(a, b) for a in nodes for b in nodes], "origin long, target long")
    found = R.joined_by_paths(spark.createDataFrame(edges, "src long, dst long"), pairs).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_oneway_binds_cars_only(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.001, 0.0)], NODES)
    ways = spark.createDataFrame([(1, [1, 2], {"highway": "residential", "oneway": "yes"})], WAYS)
    walk = {(r.src, r.dst) for r in R.street_edges(ways, nodes, "pedestrian").collect()}
    car = {(r.src, r.dst) for r in R.street_edges(ways, nodes, "auto").collect()}
    assert walk == {(1, 2), (2, 1)} and car == {(1, 2)}


def test_access_rules(spark):
    nodes = spark.createDataFrame([(i, 0.001 * i, 0.0) for i in range(1, 9)], NODES)
    ways = spark.createDataFrame([
        (1, [1, 2], {"highway": "path", "access": "private"}),
        (2, [3, 4], {"highway": "path", "access": "no", "foot": "designated"}),
        (3, [5, 6], {"highway": "service", "foot": "no"}),
        (4, [7, 8], {"highway": "trunk"}),
    ], WAYS)
    got = {(r.src, r.dst) for r in R.street_edges(ways, nodes, "pedestrian").collect()}
    assert got == {(3, 4), (4, 3)}


def great_circle(lon1, lat1, lon2, lat2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 6371008.8 * 2 * math.asin(math.sqrt(h))


def wrapped(lon):
    return (lon + 180) % 360 - 180


@pytest.mark.parametrize("lon, lat, width, height", [
    (-122.8, 44.6, 0.2, 0.2),
    (179.95, -16.6, 0.1, 0.1),  # across the date line
    (0.0, 89.9, 360, 0.1),  # around a pole
    (-180.0, -90.0, 360, 180),  # all over the globe
])
def test_snap_equals_brute_force(spark, lon, lat, width, height):
    rnd = random.Random(5)
    nodes = [(i, wrapped(lon + rnd.uniform(0, width)), lat + rnd.uniform(0, height)) for i in range(200)]
    pts = [(k, wrapped(lon + rnd.uniform(0, width)), lat + rnd.uniform(0, height)) for k in range(60)]
    net = spark.createDataFrame(nodes, "node_id long, lon double, lat double")
    got = {r.k: r for r in R.snap(spark.createDataFrame(pts, "k long, lon double, lat double"), net, ["k"]).collect()}
    assert len(got) == len(pts)
    for k, x, y in pts:
        distance, node = min((great_circle(x, y, a, b), i) for i, a, b in nodes)
        assert got[k].node_id == node
        assert got[k].access_m == pytest.approx(distance, rel=1e-9)

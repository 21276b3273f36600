
from walkshed.sources import osm

NODES = "id long, lon double, lat double, tags map<string,string>, version int"
WAYS = "id long, refs array<bigint>, tags map<string,string>, version int"
RELS = "id long, members array<struct<type:string,ref:bigint,role:string>>, tags map<string,string>, version int"


def square_nodes(base, lon0, lat0, d=0.001):
    return [(base + 0, lon0, lat0, None, 1), (base + 1, lon0 + d, lat0, None, 1),
            (base + 2, lon0 + d, lat0 + d, None, 1), (base + 3, lon0, lat0 + d, None, 1)]


def extract(spark, nodes, ways, rels):
    return osm.Extract.of(
        spark.createDataFrame(nodes, NODES), spark.createDataFrame(ways, WAYS), spark.createDataFrame(rels, RELS)
    )


def test_current_versions_and_snapshot(spark):
    rows = [(1, 0.0, 0.0, None, 1), (1, 0.1, 0.0, None, 2), (1, 0.1, 0.0, None, 2), (2, 1.0, 1.0, {}, 1)]
    df = spark.createDataFrame(rows, NODES)
    snap = {r.id: r for r in osm.node_snapshot(df).collect()}
    assert snap[1].version == 2 and snap[1].lon == 0.1 and snap[1].superseded == 1
    assert snap[2].superseded == 0 and snap[2].tags == {}
    assert osm.point_features(osm.current(df)).count() == 0


def test_relation_split_over_reversed_ways_and_holes(spark):
    nodes = square_nodes(10, 0.0, 0.0, 0.01) + square_nodes(20, 0.004, 0.004, 0.002)
    ways = [
        (1, [10, 11, 12], None, 1),  # first half of the outer ring
        (2, [10, 13, 12], None, 1),  # second half, running the other way
        (3, [20, 21, 22, 23, 20], None, 1),  # the courtyard
    ]
    rels = [(7, [("way", 2, "outer"), ("way", 3, "inner"), ("way", 1, "outer")],
             {"type": "multipolygon", "building": "yes"}, 1)]
    ex = extract(spark, nodes, ways, rels)
    p = osm.relation_polygons(ex.relations, ex.ways, ex.nodes).collect()
    assert len(p) == 1 and p[0].osm_id == -7 and p[0].building == "yes"
    assert len(p[0].way) == 1 and len(p[0].way[0]) == 2
    outer = p[0].way[0][0]
    assert outer[0] == outer[-1] and len(outer) == 5


def test_rejects_with_first_reason(spark):
    nodes = square_nodes(10, 0.0, 0.0)
    ways = [
        (1, [10, 11, 12], {"building": "yes"}, 1),  # not closed
        (2, [10, 11, 99, 10], {"building": "yes"}, 1),  # node 99 is missing
        (3, [10, 11, 12, 13, 10], {"building": "yes"}, 1),  # fine
        (4, [10, 11, 12], None, 1),
    ]
    rels = [
        (1, [("way", 4, "outer")], {"type": "multipolygon"}, 1),  # ring does not close
        (2, [("way", 55, "outer")], {"type": "boundary"}, 1),  # member way absent
        (3, [("way", 2, "outer"), ("way", 77, "outer")], {"type": "multipolygon"}, 1),  # missing node first
    ]
    ex = extract(spark, nodes, ways, rels)
    got = {(r.type, r.id): r.reason for r in osm.ring_rejects(ex.relations, ex.ways, ex.nodes).collect()}
    assert got == {("way", 1): "unclosed", ("way", 2): "missing_node", ("relation", 1): "unclosed",
                   ("relation", 2): "missing_member", ("relation", 3): "missing_node"}
    assert [r.osm_id for r in osm.way_polygons(ex.ways, ex.nodes).collect()] == [3]


def test_box_keeps_crossing_way_whole(spark):
    nodes = [(1, 0.5, 0.5, None, 1), (2, 2.0, 0.5, None, 1), (3, 2.0, 2.0, None, 1), (4, 3.0, 3.0, None, 1),
             (1, 5.0, 5.0, None, 0)]
    ways = [(10, [1, 2, 3, 1], {"building": "yes"}, 1), (11, [3, 4], {"highway": "footway"}, 1)]
    rels = [(20, [("way", 10, "outer")], {"type": "multipolygon"}, 1), (21, [("node", 4, "")], {"type": "route"}, 1)]
    ex = extract(spark, nodes, ways, rels)
    clip = osm.clip_to_box(ex, osm.Box(0.0, 0.0, 1.0, 1.0))
    assert sorted(r.id for r in clip.nodes.collect()) == [1, 2, 3]
    assert [r.id for r in clip.ways.collect()] == [10]
    assert [r.id for r in clip.relations.collect()] == [20]


def test_import_keeps_relations_whole(spark):
    # Outer ring split over two ways; only the first has a node in the box.
    nodes = [(1, 0.5, 0.5, None, 1), (2, 3.0, 0.5, None, 1), (3, 3.0, 3.0, None, 1), (4, 2.0, 3.0, None, 1)]
    ways = [(10, [1, 2, 3], None, 1), (11, [3, 4, 1], None, 1)]
    rels = [(20, [("way", 10, "outer"), ("way", 11, "outer")], {"type": "multipolygon", "landuse": "forest"}, 1)]
    ex = extract(spark, nodes, ways, rels)
    box = osm.Box(2.5, 0.0, 3.5, 1.0)  # holds node 2 only
    listed = osm.clip_to_box(ex, box)
    assert [r.id for r in listed.ways.collect()] == [10]
    whole = osm.clip_to_box(ex, box, whole_relations=True)
    assert sorted(r.id for r in whole.ways.collect()) == [10, 11]
    polys = osm.relation_polygons(whole.relations, whole.ways, whole.nodes).collect()
    assert [p.osm_id for p in polys] == [-20]


def test_rings_that_share_a_node_stay_apart():
    from walkshed.operators.rings import _ring_area, assemble

    places = {1: (0, 0), 2: (4, 0), 3: (4, 4), 4: (0, 4), 5: (8, 4), 6: (8, 8), 7: (4, 8)}
    ways = [[1, 2, 3], [3, 5, 6], [6, 7, 3], [3, 4, 1]]
    rings = assemble([(w, [places[n] for n in w]) for w in ways])
    assert sorted(_ring_area(r) for r in rings) == [16, 16]


def test_import_keeps_to_the_box_and_empties_a_region(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from walkshed.plans.imports import SAMPLE_BOX, import_extract
    from walkshed.sources import osm

    ex = osm.read_extract(spark, f"{data_root}/sf0.001")
    paths = import_extract(ex, SAMPLE_BOX, "a", scratch)
    import_extract(ex, SAMPLE_BOX, "b", scratch, "append")
    ways = osm.clip_to_box(ex, SAMPLE_BOX).ways.select(F.col("id").alias("osm_id"))
    polygons = spark.read.parquet(paths["polygons"])
    assert polygons.where("osm_id > 0").join(ways, "osm_id", "left_anti").count() == 0
    assert polygons.where("region = 'b'").count() > 0
    import_extract(ex, osm.Box(0, 0, 1, 1), "b", scratch, "append")
    for path in paths.values():
        rows = spark.read.parquet(path)
        assert rows.where("region = 'b'").count() == 0
    assert spark.read.parquet(paths["polygons"]).where("region = 'a'").count() > 0

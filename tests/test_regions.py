from walkshed.plans import imports
from walkshed.plans.imports import write_region
from walkshed.sources import osm


def test_region_names_come_back_as_given(spark, scratch):
    names = ["west", "a/b", "a", "Kiel: Süd", "100%", "x=y", "..", "a b?*'\"[]"]
    for i, name in enumerate(names):
        write_region(spark.range(i + 1), f"{scratch}/table", name, "append" if i else "create")
    found = spark.read.parquet(f"{scratch}/table").groupBy("region").count().collect()
    assert {r["region"]: r["count"] for r in found} == {name: i + 1 for i, name in enumerate(names)}


def raw_tables(spark, folder):
    """A house in the west, one across the border between the regions, repeated rows and NULLs."""
    def corners(first, lon):
        return [(first + i, lon + x, 44.7 + y, None, 1) for i, (x, y) in enumerate([(0, 0), (0.01, 0), (0.01, 0.01), (0, 0.01)])]

    nodes = corners(1, -122.9) + corners(11, -122.805) + [(1, 0.0, 0.0, None, None), (30, None, None, None, 1)]
    ways = [(1, [1, 2, 3, 4, 1], {"building": "house"}, 2), (1, [1, 2], None, 1),
            (2, [11, 12, 13, 14, 11], {"building": "yes"}, 1), (3, [1, 30, 99, 1], {"building": "yes"}, 1), (4, None, None, 1)]
    relations = [(5, [("way", 1, None)], {"type": "multipolygon", "landuse": "meadow"}, 1), (6, None, None, 1)]
    tables = {
        "osm_nodes": (nodes, "id long, lon double, lat double, tags map<string,string>, version int"),
        "osm_ways": (ways, "id long, refs array<bigint>, tags map<string,string>, version int"),
        "osm_relations": (relations, "id long, members array<struct<type:string,ref:bigint,role:string>>, "
                                     "tags map<string,string>, version int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{folder}/{name}.parquet")


def test_imports_of_several_regions_read_the_raw_tables_once(spark, scratch, monkeypatch):
    raw_tables(spark, scratch)
    given, run = [], imports.import_extract
    monkeypatch.setattr(imports, "import_extract", lambda ex, *a: given.append(ex) or run(ex, *a))
    found = imports.reload_regions(spark, scratch, f"{scratch}/out")
    assert sorted((r.region, r.osm_id) for r in found.collect()) == [
        ("east", 2), ("west", -5), ("west", 1), ("west", 2)]
    assert len(given) == 3
    for ex in given:
        for df in (ex.nodes, ex.ways, ex.relations):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "Aggregate" not in plan and scratch not in plan


def test_ways_that_only_complete_a_relation_are_told_apart(spark):
    nodes = spark.createDataFrame([(1, 0.5, 0.5), (2, 3.0, 0.5), (3, 3.0, 3.0)], "id long, lon double, lat double")
    ways = spark.createDataFrame([(10, [1, 2]), (11, [2, 3]), (12, [3, 2])], "id long, refs array<bigint>")
    relations = spark.createDataFrame(
        [(20, [("way", 10, ""), ("way", 11, "")])], "id long, members array<struct<type:string,ref:bigint,role:string>>")
    clip = osm.clip_to_box(osm.Extract(nodes, ways, relations), osm.Box(0, 0, 1, 1), whole_relations=True)
    assert {(r.id, r.touches) for r in clip.ways.collect()} == {(10, True), (11, False)}
    assert sorted(r.id for r in clip.nodes.collect()) == [1, 2, 3]

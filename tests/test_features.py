
from conftest import rect
from walkshed.operators import features as feat

POLY = ("osm_id long, addr_housename string, addr_housenumber string, brand string, name string, operator string, "
        "ref string, shop string, building string, landuse string, boundary string, way_area double, "
        "way array<array<array<struct<x:double,y:double>>>>")
POINT = ("osm_id long, addr_housename string, addr_housenumber string, brand string, name string, operator string, "
         "ref string, shop string, amenity string, way struct<x:double,y:double>")


def poly(osm_id, building=None, area=None, shop=None, way=None, name=None, boundary=None, landuse=None):
    return (osm_id, None, None, None, name, None, None, shop, building, landuse, boundary, area, way)


def test_eligibility_rule(spark):
    rows = [(None, 900.0), ("house", 499.9), ("house", 500.0), ("house", None), ("dormitory", 100.0), ("House", 10.0)]
    df = spark.createDataFrame(rows, "building string, way_area double")
    got = [r.e for r in df.select(feat.is_eligible().alias("e")).collect()]
    assert got == [True, True, False, False, False, False]


def test_store_table_keeps_repeats_and_both_sources(spark):
    pts = spark.createDataFrame(
        [(1, None, None, None, "A", None, None, "supermarket", None, {"x": 1.0, "y": 2.0})] * 2
        + [(2, None, None, None, "B", None, None, "Supermarket", None, {"x": 1.0, "y": 2.0}),
           (3, None, None, None, "C", None, None, "supermarket ", None, {"x": 1.0, "y": 2.0}),
           (4, None, None, None, "D", None, None, "supermarket", None, None)],
        POINT,
    )
    polys = spark.createDataFrame(
        [poly(1, shop="supermarket", way=[[rect(0, 0, 4, 2)]]), poly(5, shop="supermarket", way=None)], POLY
    )
    got = sorted((r.osm_id, r.source, r.geom.x if r.geom else None) for r in feat.stores(pts, polys).collect())
    assert got == [(1, "point", 1.0), (1, "point", 1.0), (1, "polygon", 2.0), (4, "point", None), (5, "polygon", None)]
    assert feat.store_points(pts, polys).count() == 3


def test_boundary_members_exclude_decoys(spark):
    df = spark.createDataFrame(
        [poly(-1, name="Alderbrook", boundary="administrative"), poly(2, name="Alderbrook"),
         poly(-3, name="Alderbrook ", boundary="administrative"), poly(-4, name="Alderbrook", boundary="yes")], POLY
    )
    assert sorted(r.osm_id for r in feat.boundary_members(df, "Alderbrook").collect()) == [-4, -1]

from conftest import rect
from walkshed.functions import geometry as G
from walkshed.plans.access import closure_impact


def homes(spark, corners):
    rows = [(i, i, [[rect(x, 0, x + 2, 2)]]) for i, x in corners]
    return spark.createDataFrame(rows, "osm_id long, gkey long, way " + G.SHAPE.simpleString())


def test_impact_of_closing_each_store(spark):
    # Home 1 stands twice in the table; stores 7 and 8 share a point.
    h = homes(spark, [(1, 0), (1, 0), (2, 1000)])
    stores = spark.createDataFrame(
        [(5, -10.0, 1.0), (5, -10.0, 1.0), (6, 3002.0, 1.0), (7, 1012.0, 1.0), (8, 1012.0, 1.0)],
        "store_id long, sx double, sy double",
    )
    got = {r.store_id: r[3:] for r in closure_impact(h, stores).collect()}
    assert got == {
        5: (2, 10.0, 1010.0, 0),
        6: (0, None, None, 0),
        7: (1, 10.0, 10.0, 0),
        8: (0, None, None, 0),
    }


def test_the_only_store_leaves_a_desert(spark):
    stores = spark.createDataFrame([(5, -10.0, 1.0)], "store_id long, sx double, sy double")
    (row,) = closure_impact(homes(spark, [(1, 0)]), stores).collect()
    assert row[3:] == (1, 10.0, None, 1)


def test_far_homes_are_deserts_already(spark):
    stores = spark.createDataFrame([(5, -2000.0, 1.0), (6, -4000.0, 1.0)], "store_id long, sx double, sy double")
    got = {r.store_id: r.new_deserts for r in closure_impact(homes(spark, [(1, 0)]), stores).collect()}
    assert got == {5: 0, 6: 0}

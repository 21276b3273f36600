import os

from walkshed.operators import exchange as X
from walkshed.plans import access, residences
from walkshed.tables import scan


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_cartesian_or_row_udf(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = access.nearest_store_table(scan(spark, d, "map_points"), scan(spark, d, "map_polygons"))
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = residences.residences_by_tag_table(spark.read.parquet(f"{d}/map_polygons.parquet")).select("osm_id")
    text = plan_text(df)
    assert "PushedFilters: [In(building" in text or "PushedFilters: [IsNotNull(building), In(building" in text, text
    assert "ReadSchema: struct<osm_id:bigint,building:string>" in text


def test_reply_parsing_stays_in_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = plan_text(X.matrix_results(scan(spark, d, "router_replies")))
    assert "Python" not in text

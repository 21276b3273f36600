import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from walkshed.operators import exchange as X

REPLY = "request_id long, kind string, costing string, ids array<bigint>, status int, body string, received_at timestamp"


def t(h):
    return dt.datetime(2026, 1, 1, h)


def pairs_df(spark, groups):
    rows = []
    for g, n in enumerate(groups):
        for i in range(n):
            rows.append((1000 * g + i, 1.0, json.dumps({"type": "Point", "coordinates": [10.0 + i * 1e-4, 50.0]}),
                         json.dumps({"type": "Point", "coordinates": [float(g), 0.5]})))
    return spark.createDataFrame(rows, "osm_id long, way_area double, start string, end string")


def test_batches_of_fifty(spark):
    b = X.route_batches(pairs_df(spark, [50, 51, 101]))
    sizes = {}
    for r in b.collect():
        sizes.setdefault(r.target_lon, []).append((r.batch, r.size, r.ids))
    assert sorted(s for _, s, _ in sorted(sizes[0.0])) == [50]
    assert [s for _, s, _ in sorted(sizes[1.0])] == [50, 1]
    assert [s for _, s, _ in sorted(sizes[2.0])] == [50, 50, 1]
    ids = [i for _, _, chunk in sorted(sizes[2.0]) for i in chunk]
    assert ids == sorted(ids) and len(set(ids)) == 101


def test_rank_within_equals_window(spark):
    rows = [(k % 3 if k % 5 else 0, k * 7 % 101) for k in range(400)]
    df = spark.createDataFrame(rows, "g long, v long")
    got = sorted((r.g, r.v, r.k) for r in X.rank_within(df, ["g"], ["v"]).collect())
    want = sorted(
        (r.g, r.v, r.k)
        for r in df.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy("v")) - 1).collect()
    )
    assert [(g, k) for g, _, k in got] == [(g, k) for g, _, k in want]


def test_matrix_request_body(spark):
    r = X.matrix_requests(pairs_df(spark, [2])).first()
    body = json.loads(r.body)
    assert body["costing"] == "pedestrian"
    assert body["targets"] == [{"lat": 0.5, "lon": 0.0}]
    assert [s["lon"] for s in body["sources"]] == pytest.approx([10.0, 10.0001])
    assert r.ids == [0, 1]


def test_route_request_body(spark):
    r = X.route_requests(pairs_df(spark, [1])).first()
    body = json.loads(r.body)
    assert body["locations"] == [{"lat": 50.0, "lon": 10.0}, {"lat": 0.5, "lon": 0.0}]
    assert body["directions_options"] == {"units": "kilometers"}


def replies(spark):
    m = {"sources_to_targets": [[{"time": 10, "distance": 0.5}], [], [{"time": None, "distance": None}]]}
    rows = [
        (1, "matrix", "pedestrian", [11, 12, 13, 14], 200, json.dumps(m), t(1)),
        (2, "route", "pedestrian", [21], 200, json.dumps({"trip": {"legs": []}}), t(1)),
        (3, "route", "pedestrian", [22], 200, json.dumps({"trip": {"legs": [{"shape": "x"}]}}), t(1)),
        (4, "route", "pedestrian", [23], 400, json.dumps({"error": "No path"}), t(1)),
        (5, "route", "pedestrian", [24], 200, json.dumps({"trip": {"legs": [{"summary": {"length": 1.5, "time": 99.0}}]}}), t(2)),
        (6, "matrix", "auto", [31, 32], 200, '{"sources_to_targets": [[{"time": 5', t(1)),
        (7, "route", "pedestrian", [24], 200, json.dumps({"trip": {"legs": [{"summary": {"length": 9.0, "time": 1.0}}]}}), t(1)),
    ]
    return spark.createDataFrame(rows, REPLY)


def test_matrix_results_pair_by_position(spark):
    got = sorted((r.osm_id, r.pos, r.duration, r.distance) for r in X.matrix_results(replies(spark)).collect())
    assert got == [(11, 0, 10.0, 0.5), (13, 2, None, None)]


def test_route_results_and_failures(spark):
    got = sorted((r.request_id, r.osm_id, r.distance) for r in X.route_results(replies(spark)).collect())
    assert got == [(5, 24, 1.5), (7, 24, 9.0)]
    f = sorted((r.request_id, r.pos, r.osm_id, r.reason) for r in X.router_failures(replies(spark)).collect())
    assert f == [(4, 0, 23, "http"), (6, 0, 31, "unparsable"), (6, 1, 32, "unparsable")]


def test_apply_costs_latest_wins_and_null_overwrites(spark):
    base = spark.createDataFrame(
        [(11, 1, 7.0, 7.0, None, None), (13, 1, 7.0, 7.0, None, None), (24, 2, None, None, None, None),
         (24, 2, None, None, None, None), (99, 3, 1.0, 2.0, 3.0, 4.0)],
        "osm_id long, store_id long, nearest_super_walk_distance double, nearest_super_walk_duration double, "
        "nearest_super_auto_distance double, nearest_super_auto_duration double",
    )
    latest = X.latest_costs(X.cost_updates(replies(spark)))
    out = {(r.osm_id, r.nearest_super_walk_distance, r.nearest_super_walk_duration) for r in X.apply_costs(base, latest).collect()}
    assert (13, None, None) in out  # a matched NULL overwrites
    assert (24, 1.5, 99.0) in out  # the later reply wins over the earlier one
    assert (11, 0.5, 10.0) in out and (99, 1.0, 2.0) in out
    assert X.apply_costs(base, latest).count() == 5
    empty = latest.limit(0)
    assert sorted(X.apply_costs(base, empty).collect()) == sorted(base.collect())
    with pytest.raises(Exception, match="more than one cost update for id"):
        X.apply_costs(base, latest.union(latest)).collect()


def test_text_after_json_does_not_parse(spark):
    from walkshed.operators.exchange import parses

    texts = ['{"a":1}', '{"a":1} trailing', '{"a":1},{"b":2}', "", None, "[1, 2]"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    assert [r.ok for r in rows.select("i", parses(rows.body).alias("ok")).orderBy("i").collect()] == [True, False, False, False, False, True]

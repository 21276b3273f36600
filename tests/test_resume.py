import os
import posixpath

import pytest

from pyspark.sql import functions as F

from walkshed.plans import enrich, router
from walkshed.streaming import route_updates

COLS = enrich.OUTPUT_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=repr)


def test_enrich_rerun_changes_nothing(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    results = posixpath.join(scratch, "results")
    first = enrich.enrich(spark, d, enrich.start_buildings(spark, d), results, posixpath.join(scratch, "b1"))
    n_results = spark.read.parquet(results).count()
    second = enrich.enrich(spark, d, spark.read.parquet(posixpath.join(scratch, "b1")), results, posixpath.join(scratch, "b2"))
    assert rows(first) == rows(second)
    assert spark.read.parquet(results).count() == n_results
    filled = first.filter(F.col("nearest_super_walk_duration").isNotNull()).count()
    assert filled > 0
    assert first.filter(F.col("nearest_super_auto_duration").isNotNull()).count() == 0
    assert first.filter(F.col("store_id").isNull() & F.col("nearest_super_walk_duration").isNotNull()).count() == 0


def test_routes_agree_with_matrix(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    m = enrich.enrich_matrix_walk(spark, d, posixpath.join(scratch, "m"))
    r = enrich.enrich_routes(spark, d, posixpath.join(scratch, "r"))
    a = {(x[0], x[1]): x[2:4] for x in rows(m)}
    b = {(x[0], x[1]): x[2:4] for x in rows(r)}
    assert a.keys() == b.keys()
    for k in a:
        if a[k][0] is None:
            assert b[k][0] is None
        else:
            assert abs(a[k][0] - b[k][0]) < 1e-9 and abs(a[k][1] - b[k][1]) < 1e-6


def test_stream_equals_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    s = route_updates.stream_route_updates(spark, d, posixpath.join(scratch, "s"))
    b = router.apply_cost_updates(spark, d, posixpath.join(scratch, "b"))
    assert rows(s) == rows(b)
    # A restart over the same input finds nothing new and leaves the table as it was.
    again = route_updates.stream_route_updates(spark, d, posixpath.join(scratch, "s"))
    assert rows(again) == rows(s)


def test_stream_reads_a_table_of_many_files(spark, data_root, scratch):
    d, parted = os.path.join(data_root, "odd"), posixpath.join(scratch, "parted")
    os.makedirs(parted)
    for name in ("map_points", "map_polygons"):
        os.symlink(os.path.join(d, f"{name}.parquet"), os.path.join(parted, f"{name}.parquet"))
    replies = spark.read.parquet(os.path.join(d, "router_replies.parquet"))
    replies.repartition(3, "request_id").write.parquet(posixpath.join(parted, "router_replies.parquet"))
    s = route_updates.stream_route_updates(spark, parted, posixpath.join(scratch, "s"))
    assert rows(s) == rows(router.apply_cost_updates(spark, d, posixpath.join(scratch, "b")))


def test_small_files_share_a_batch(spark, scratch):
    table = posixpath.join(scratch, "replies")
    # Made-up replies of a routing service.
    body = '{"trip": {"legs": [{"summary": {"length": 1.5, "time": 60}}]}}'
    replies = [(i, "route", "pedestrian", [i], 200, body) for i in range(12)]
    spark.createDataFrame(replies, "request_id long, kind string, costing string, ids array<long>, status int, body string") \
        .selectExpr("*", "timestamp'2026-01-01 09:00:00' AS received_at").repartition(6, "request_id").write.parquet(table)
    base = spark.createDataFrame([(i, 1, None, None, None, None) for i in range(12)], ", ".join(
        f"{c} {'long' if i < 2 else 'double'}" for i, c in enumerate(COLS)))
    found = route_updates.run(spark, table, base, posixpath.join(scratch, "out"))
    assert {r["nearest_super_walk_distance"] for r in found.collect()} == {1.5}
    changes = spark.read.parquet(posixpath.join(scratch, "out", route_updates.CHANGES))
    assert changes.select("batch").distinct().count() == 1


def test_a_batch_writes_only_what_it_changes(spark, scratch):
    table = posixpath.join(scratch, "replies")
    os.makedirs(table)
    base = spark.createDataFrame([(i, 1, None, None, None, None) for i in range(20)], ", ".join(
        f"{c} {'long' if i < 2 else 'double'}" for i, c in enumerate(COLS)))

    def arrive(number, ids, km, hour):
        # Made-up replies of a routing service.
        body = '{"trip": {"legs": [{"summary": {"length": %s, "time": 60}}]}}' % km
        replies = [(100 * number + i, "route", "pedestrian", [i], 200, body, f"2026-01-01 {hour:02}:00:00") for i in ids]
        spark.createDataFrame(replies, "request_id long, kind string, costing string, ids array<long>, status int, body string, at string") \
            .selectExpr("* except (at)", "to_timestamp(at) AS received_at").coalesce(1).write.mode("append").parquet(table)
        found = route_updates.run(spark, table, base, posixpath.join(scratch, "out"))
        return {r["osm_id"]: r["nearest_super_walk_distance"] for r in found.collect()}

    assert arrive(1, range(10), 1.0, 9) == {i: 1.0 if i < 10 else None for i in range(20)}
    # The reply for 3 is newer; that for 4, which comes later still, was sent before the first.
    assert arrive(2, [3], 2.0, 10)[3] == 2.0
    found = arrive(3, [4], 5.0, 8)
    assert found == {i: None if i > 9 else 2.0 if i == 3 else 1.0 for i in range(20)}
    changes = spark.read.parquet(posixpath.join(scratch, "out", route_updates.CHANGES))
    sizes = {r["batch"]: r["count"] for r in changes.groupBy("batch").count().collect()}
    assert sorted(sizes.values()) == [1, 1, 10]


def test_chunked_commits_give_the_same_table(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    start = enrich.start_buildings(spark, d)
    one = enrich.enrich(spark, d, start, posixpath.join(scratch, "r1"), posixpath.join(scratch, "b1"))
    two = enrich.enrich(spark, d, start, posixpath.join(scratch, "r2"), posixpath.join(scratch, "b2"), commits=1)
    a, b = rows(one), rows(two)
    assert [r[:2] for r in a] == [r[:2] for r in b]
    for x, y in zip(a, b):
        for u, v in zip(x[2:], y[2:]):
            # Chunks add the same path lengths in another order: equal up to rounding.
            assert (u is None and v is None) or u == pytest.approx(v, rel=1e-9)
    assert spark.read.parquet(posixpath.join(scratch, "r2")).inputFiles() != []


def test_a_stopped_run_resumes_with_the_rest(spark, data_root, scratch, monkeypatch):
    d, route = os.path.join(data_root, "sf0.001"), enrich.network.route_trips
    routed = []

    def stop_at_the_second(net, trips, **how):
        if len(routed) == 1:
            raise RuntimeError("stopped")
        routed.append(trips.count())
        return route(net, trips, **how)

    monkeypatch.setattr(enrich.network, "route_trips", stop_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        enrich.enrich_matrix_walk(spark, d, scratch)
    done = spark.read.parquet(posixpath.join(scratch, "results")).count()
    assert done == routed[0]

    rest = []
    monkeypatch.setattr(enrich.network, "route_trips", lambda net, t, **how: rest.append(t.count()) or route(net, t, **how))
    resumed = enrich.enrich_matrix_walk(spark, d, scratch)
    trips = enrich.start_buildings(spark, d).filter("store_id is not null").select(*enrich.TRIP).distinct().count()
    assert done > 0 and done + sum(rest) == trips
    assert resumed.filter("nearest_super_walk_duration is not null").count() > done

import datetime as dt
import os

import duckdb
import pytest

from walkshed.plans import access, router, stores
from walkshed.plans import residences


def duck(data_dir):
    con = duckdb.connect()
    for t in ("map_points", "map_polygons", "router_replies"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _failures(spark, data_dir):
    from walkshed.operators import exchange
    from walkshed.tables import scan

    return exchange.router_failures(scan(spark, data_dir, "router_replies"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (access.eligible_buildings, access.ELIGIBLE_BUILDINGS_SQL),
        (residences.residences_by_tag_table, residences.RESIDENCES_BY_TAG_SQL),
        (stores.city_boundary_members, stores.CITY_BOUNDARY_MEMBERS_SQL),
        (router.route_results, router.ROUTE_RESULTS_SQL),
        (router.matrix_results, router.MATRIX_RESULTS_SQL),
        (_failures, router.ROUTER_FAILURES_SQL),
    ],
)
def test_job_matches_sql(spark, data_root, sf, job, sql):
    data_dir = os.path.join(data_root, sf)
    if job is residences.residences_by_tag_table:
        df = job(spark.read.parquet(f"{data_dir}/map_polygons.parquet"))
    else:
        df = job(spark, data_dir)
    got = sorted((norm(tuple(r)) for r in df.collect()), key=repr)
    rel = duck(data_dir).sql(sql)
    want = sorted((norm(tuple(r)) for r in rel.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want

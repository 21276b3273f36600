import os

from pyspark.sql import functions as F

from walkshed.plans import cities, residences
from walkshed.tables import scan


def test_sample_is_seeded_and_repeatable(spark, data_root):
    d = os.path.join(data_root, "odd")
    a = sorted(r.osm_id for r in residences.sample_residences(spark, d).collect())
    b = sorted(r.osm_id for r in residences.sample_residences(spark, d).collect())
    c = sorted(r.osm_id for r in residences.sample_residences(spark, d, seed=7).collect())
    assert a == b and len(a) == len(set(a)) == 1000
    assert a != c
    small = residences.sample_residences(spark, d, size=10**6).count()
    pop = (scan(spark, d, "map_polygons")
           .filter(F.col("building").isin("apartments", "detached", "dormitory", "residential", "house")
                   & F.col("way").isNotNull())
           .select("osm_id").distinct().count())
    assert small == pop


def test_quantiles_within_one_percent_of_exact_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    homes = cities.homes_in_cities(scan(spark, d, "map_points"), scan(spark, d, "map_polygons"))
    exact = {}
    for r in homes.select("city", "distance").collect():
        exact.setdefault(r.city, []).append(r.distance)
    got = {r.city: r for r in cities.approx_distance_quantiles(spark, d).collect()}
    assert set(got) == set(exact)
    for city, ds in exact.items():
        assert got[city].homes == len(ds)
        vals = sorted(x for x in ds if x is not None)
        n = len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[city], name)
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * len(ds) <= target <= hi + 0.01 * len(ds)

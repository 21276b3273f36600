import datetime as dt
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from walkshed.plans import imports
from walkshed.sources import pbf


@pytest.fixture()
def files(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "osm_pbf.parquet"))


def test_files_in_a_table_and_on_disk_decode_alike(spark, files, scratch):
    paths = []
    for r in files.collect():
        paths.append(os.path.join(scratch, r.file))
        with open(paths[-1], "wb") as f:
            f.write(r.content)
    for a, b in zip(pbf.decode_files(files), pbf.read_pbf(spark, paths)):
        a, b = (d.select("id", F.to_json(F.struct(*d.columns)).alias("row")).collect() for d in (a, b))
        assert len(a) > 0 and sorted(a) == sorted(b)


def test_import_of_files_holds_to_the_box(spark, files, scratch):
    box = imports.SAMPLE_BOX
    paths = imports.import_files(spark, files, box, "sample", posixpath.join(scratch, "t"))
    nodes, ways, _ = pbf.decode_files(files)
    at = {r.id: (r.lon, r.lat) for r in nodes.collect()}
    inside = {n for n, (x, y) in at.items() if box.minlon <= x <= box.maxlon and box.minlat <= y <= box.maxlat}
    area = {
        w.id for w in ways.collect()
        if {"building", "landuse", "shop", "boundary"} & set(w.tags) and len(w.refs) > 3 and w.refs[0] == w.refs[-1]
        and inside & set(w.refs) and all(n in at for n in w.refs)
    }
    got = [r.osm_id for r in spark.read.parquet(paths["polygons"]).filter("osm_id > 0").collect()]
    assert sorted(got) == sorted(area) and area
    points = {r.osm_id for r in spark.read.parquet(paths["points"]).collect()}
    assert points == {r.id for r in nodes.filter(F.size("tags") > 0).collect()} & inside


def test_no_files_and_empty_files(spark):
    rows = spark.createDataFrame([(None,), (bytearray(),)], "content binary")
    assert [d.count() for d in pbf.decode_files(rows)] == [0, 0, 0]


def test_times_are_utc(files):
    nodes = pbf.decode_files(files)[0]
    first = nodes.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert dt.datetime(2007, 12, 31) < first[0] <= first[1] < dt.datetime(2026, 6, 2)

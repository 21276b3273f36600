import struct

import pytest

from walkshed.sources import dumps


def ewkb_point(x, y, srid=3857):
    return (struct.pack("<BII", 1, 1 | 0x20000000, srid) + struct.pack("<dd", x, y)).hex().upper()


def ewkb_polygon(rings, srid=3857):
    b = struct.pack("<BIII", 1, 3 | 0x20000000, srid, len(rings))
    for r in rings:
        b += struct.pack("<I", len(r)) + b"".join(struct.pack("<dd", x, y) for x, y in r)
    return b.hex().upper()


def test_store_dump_lines(spark):
    # Made-up dump lines in the layout of a database dump.
    lines = [
        ("area_stores.sql", 1, "SET client_encoding = 'UTF8';"),
        ("area_stores.sql", 2, "BEGIN;"),
        ("area_stores.sql", 3, "INSERT INTO public.area_stores (wkb_geometry, osm_id, \"addr:housename\", \"addr:housenumber\", "
         "\"brand\", \"name\", \"operator\", \"ref\") VALUES ('" + ewkb_point(-13653885.074461304, 5703176.45795025)
         + "', 7412126239, NULL, ' 12a ', 'Trader''s', 'Trader''s Café', NULL, NULL);"),
        ("area_stores.sql", 4, "INSERT INTO public.area_stores (wkb_geometry, osm_id, \"addr:housename\", \"addr:housenumber\", "
         "\"brand\", \"name\", \"operator\", \"ref\") VALUES ('" + ewkb_point(0.1, -0.2) + "', 5, NULL, NULL, NULL, 'X', NULL, '');"),
        ("area_stores.sql", 5, "COMMIT;"),
        ("area_store_single.sql", 1, "INSERT INTO public.area_store_single (wkb_geometry, osm_id, \"addr:housename\", "
         "\"addr:housenumber\", \"brand\", \"name\", \"operator\", \"ref\") VALUES ('" + ewkb_point(1.5, 2.5)
         + "', 9, NULL, NULL, NULL, 'Solo', NULL, NULL);"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no int, text string")
    rows = sorted(dumps.store_dumps(df).collect(), key=lambda r: (r.layer, r.ogc_fid))
    assert [(r.layer, r.ogc_fid, r.osm_id) for r in rows] == [
        ("area_store_single", 1, 9), ("area_stores", 1, 7412126239), ("area_stores", 2, 5)]
    first = rows[1]
    assert first.wkb_geometry.x == -13653885.074461304 and first.wkb_geometry.y == 5703176.45795025
    assert first.name == "Trader's Café" and first.brand == "Trader's"
    assert first.addr_housenumber == " 12a " and first.addr_housename is None
    assert rows[2].ref == ""


def test_study_area_polygon_exact(spark):
    ring = [(0.125, 0.5), (10.0, 0.5), (10.0, 7.75), (0.125, 0.5)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)]
    lines = [
        ("study_area.sql", 1, "BEGIN;"),
        ("study_area.sql", 2, "INSERT INTO public.study_area (wkb_geometry, name, id) VALUES ('"
         + ewkb_polygon([ring, hole]) + "', 'Süd ''West''', 42);"),
        ("study_area.sql", 3, "INSERT INTO public.study_area (wkb_geometry, name, id) VALUES ('"
         + ewkb_polygon([ring]) + "', NULL, NULL);"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no int, text string")
    rows = sorted(dumps.study_areas(df).collect(), key=lambda r: r.ogc_fid)
    assert [r.ogc_fid for r in rows] == [1, 2]
    assert [[(p.x, p.y) for p in r] for r in rows[0].wkb_geometry[0]] == [ring, hole]
    assert rows[0].name == "Süd 'West'" and rows[0].id == 42
    assert rows[1].name is None and rows[1].id is None


def test_quoted_table_names(spark):
    # Made-up dump lines.
    values = "(wkb_geometry, osm_id, name) VALUES ('" + ewkb_point(1.5, 2.5) + "', 9, 'Solo');"
    names = ["stores", "public.stores", '"stores"', '"public"."stores"', 'public."stores"']
    lines = [("a.sql", i, f"INSERT INTO {name} {values}") for i, name in enumerate(names)]
    rows = dumps.parse_inserts(spark.createDataFrame(lines, "file string, line_no int, text string")).collect()
    assert len(rows) == len(names) and {r.layer for r in rows} == {"stores"}
    assert all(r.fields["osm_id"] == "9" for r in rows)


def test_unreadable_inserts_are_not_passed_over(spark):
    lines = [("a.sql", 7, "INSERT INTO stores SELECT * FROM others;")]
    with pytest.raises(Exception, match="line 7 of a.sql"):
        dumps.parse_inserts(spark.createDataFrame(lines, "file string, line_no int, text string")).collect()

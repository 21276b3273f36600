"""Tables from SQL dump files: one ``INSERT`` per line, geometry as hex EWKB.

A dump arrives as a table of lines ``(file, line_no, text)``. Each ``INSERT``
line yields one row of the table it names; every other line (``SET``,
``BEGIN``, ``CREATE``, ``COMMIT``...) yields nothing. Literals follow SQL:
strings in single quotes with doubled quotes inside, ``NULL``, and numbers.

The statement text is split into columns with Spark's regular-expression
functions. Only the geometry bytes are decoded in Python, by a vectorised
``pandas_udf`` over the (small) set of ``INSERT`` lines.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walkshed.functions import geometry as G

# One SQL literal: a quoted string (doubled quotes inside), NULL, or a number.
# Written as an unrolled loop so that long literals do not exhaust the regex stack.
_LITERAL = r"('[^']*(?:''[^']*)*'|NULL|[-+]?[0-9][0-9.eE+-]*)"
# Column names of an INSERT: bare or double-quoted identifiers.
_IDENT = r'("[^"]+"|[A-Za-z_][A-Za-z0-9_:]*)'
_INSERT = r"""^\s*INSERT\s+INTO\s+(?:(?:\w+|"[^"]+")\.)?(\w+|"[^"]+")\s*\((.*?)\)\s*VALUES\s*\((.*)\)\s*;\s*$"""

# EWKB flag set on the geometry type when an SRID follows.
_EWKB_SRID_FLAG = 0x20000000


def parse_inserts(lines: DataFrame) -> DataFrame:
    """Split ``INSERT`` lines into ``file, line_no, layer, fields``.

    ``fields`` maps each column name (quotes removed, ``:`` written ``_``) to
    its raw literal text. Lines that are not ``INSERT`` statements are dropped.
    An ``INSERT`` that can't be read stops the job, so that no row is lost unseen.
    """
    text = F.when(F.col("text").rlike(_INSERT), F.col("text")).otherwise(
        F.raise_error(F.concat(F.lit("cannot read the INSERT in line "), F.col("line_no"), F.lit(" of "), F.col("file"))))
    ins = lines.filter(F.col("text").rlike(r"(?i)^\s*INSERT\s+INTO\s")).withColumn("text", text)
    names = F.transform(
        F.regexp_extract_all(F.regexp_extract("text", _INSERT, 2), F.lit(_IDENT), 1),
        lambda n: F.translate(F.regexp_replace(n, '"', ""), ":", "_"),
    )
    values = F.regexp_extract_all(F.regexp_extract("text", _INSERT, 3), F.lit(_LITERAL), 1)
    return ins.select(
        "file",
        "line_no",
        F.replace(F.regexp_extract("text", _INSERT, 1), F.lit('"'), F.lit("")).alias("layer"),
        F.map_from_arrays(names, values).alias("fields"),
    )


def sql_string(raw: Column) -> Column:
    """A SQL literal as text: quotes removed and doubled quotes undone; ``NULL`` gives NULL."""
    inner = F.regexp_extract(raw, r"^'([^']*(?:''[^']*)*)'$", 1)
    return F.when(raw.startswith("'"), F.regexp_replace(inner, "''", "'"))


def sql_long(raw: Column) -> Column:
    """A numeric SQL literal as bigint; ``NULL`` (or anything else) gives NULL."""
    return F.when(raw.rlike(r"^[-+]?[0-9]+(\.0*)?$"), F.regexp_extract(raw, r"^([-+]?[0-9]+)", 1).cast("long"))


def _read_ewkb(buf: bytes):
    """Decode one little- or big-endian (E)WKB point or polygon."""
    end = "<" if buf[0] == 1 else ">"
    kind = struct.unpack_from(end + "I", buf, 1)[0]
    off = 5
    if kind & _EWKB_SRID_FLAG:
        off += 4
    kind &= 0xFFFF
    if kind == 1:
        x, y = struct.unpack_from(end + "dd", buf, off)
        return "point", {"x": x, "y": y}
    if kind == 3:
        (nrings,) = struct.unpack_from(end + "I", buf, off)
        off += 4
        rings = []
        for _ in range(nrings):
            (n,) = struct.unpack_from(end + "I", buf, off)
            off += 4
            xy = struct.unpack_from(end + "d" * (2 * n), buf, off)
            off += 16 * n
            rings.append([{"x": xy[2 * i], "y": xy[2 * i + 1]} for i in range(n)])
        return "polygon", [rings]
    raise ValueError(f"unsupported EWKB geometry type {kind}")


@F.pandas_udf(G.POINT)
def ewkb_point(hexes: pd.Series) -> pd.DataFrame:
    """Hex EWKB point to ``Point``; anything else gives NULL coordinates."""
    xs, ys = [], []
    for h in hexes:
        p = _read_ewkb(bytes.fromhex(h))[1] if isinstance(h, str) else None
        xs.append(p["x"] if isinstance(p, dict) else None)
        ys.append(p["y"] if isinstance(p, dict) else None)
    return pd.DataFrame({"x": xs, "y": ys})


@F.pandas_udf(G.SHAPE)
def ewkb_polygon(hexes: pd.Series) -> pd.Series:
    """Hex EWKB polygon to a one-part ``Shape``; rings and vertices keep their stored order."""
    return pd.Series([_read_ewkb(bytes.fromhex(h))[1] if isinstance(h, str) else None for h in hexes])


def with_serial_id(df: DataFrame, layer: str, order: str, name: str = "ogc_fid") -> DataFrame:
    """Number rows 1, 2, ... per ``layer`` in ``order`` (a dump's serial key)."""
    w = Window.partitionBy(layer).orderBy(order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def study_areas(lines: DataFrame, file: str = "study_area.sql") -> DataFrame:
    """The study-area polygons of a dump: ``ogc_fid, wkb_geometry, name, id``."""
    rows = parse_inserts(lines.filter(F.col("file") == F.lit(file)))
    rows = with_serial_id(rows, "file", "line_no")
    f = F.col("fields")
    return rows.select(
        "ogc_fid",
        ewkb_polygon(sql_string(f["wkb_geometry"])).alias("wkb_geometry"),
        sql_string(f["name"]).alias("name"),
        sql_long(f["id"]).alias("id"),
    )


def first_study_area(lines: DataFrame, file: str = "study_area.sql") -> DataFrame:
    """The study area used by the analysis: the polygon of the first ``INSERT`` row."""
    return study_areas(lines, file).filter(F.col("ogc_fid") == 1).select("wkb_geometry")


STORE_DUMP_FILES = ("area_stores.sql", "area_store_single.sql")
STORE_DUMP_COLUMNS = ("addr_housename", "addr_housenumber", "brand", "name", "operator", "ref")


def store_dumps(lines: DataFrame, files: tuple[str, ...] = STORE_DUMP_FILES) -> DataFrame:
    """Stores of the dump files, one table per ``layer``, numbered per layer."""
    rows = parse_inserts(lines.filter(F.col("file").isin(*files)))
    rows = with_serial_id(rows, "layer", "line_no")
    f = F.col("fields")
    return rows.select(
        "layer",
        "ogc_fid",
        ewkb_point(sql_string(f["wkb_geometry"])).alias("wkb_geometry"),
        sql_long(f["osm_id"]).alias("osm_id"),
        *[sql_string(f[c]).alias(c) for c in STORE_DUMP_COLUMNS],
    )

"""Importing a raw map extract into the feature tables the analysis reads.

``import_region`` is the one entry point: it takes a lon/lat box, a region
name and a create-or-append mode, and writes three tables partitioned by
region (point features, polygon features, rejects). Creating replaces the
tables; appending replaces only the partition of the region being imported,
so re-importing a region never duplicates rows and leaves other regions as
they were.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.sources import osm, pbf
from walkshed.tables import cut_lineage, new_output, scan

# The box of the sample import: lon -122.90 to -122.70, lat 44.65 to 44.75.
SAMPLE_BOX = osm.Box(-122.90, 44.65, -122.70, 44.75)
# Two adjoining boxes imported as regions of one table.
REGION_BOXES = {
    "west": osm.Box(-122.95, 44.60, -122.80, 44.80),
    "east": osm.Box(-122.80, 44.60, -122.65, 44.80),
}


def region_folder(region: str) -> str:
    """The folder of a region; marks that mean something in a path are written as their codes."""
    return "region=" + re.sub(r"[^\w .-]", lambda m: f"%{ord(m[0]):02X}" if ord(m[0]) < 128 else m[0], region)


def write_region(df: DataFrame, path: str, region: str, mode: str) -> None:
    """Write ``df`` as the partition ``region`` of a table, also if it has no rows.

    ``create`` drops the table's other regions; ``append`` keeps them.
    """
    if mode == "create":
        df.limit(0).withColumn("region", F.lit(region)).write.partitionBy("region").mode("overwrite").parquet(path)
    elif mode != "append":
        raise ValueError(f"mode must be 'create' or 'append', not {mode!r}")
    df.write.mode("overwrite").parquet(posixpath.join(path, region_folder(region)))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once, for several joins that each deal out its rows."""
    return cut_lineage(df, spread_out=False)


def import_extract(ex: osm.Extract, box: osm.Box, region: str, out: str, mode: str = "create") -> dict[str, str]:
    """Import the part of ``ex`` in ``box`` as ``region`` below ``out``.

    Writes ``points``, ``polygons`` and ``rejects``; returns their paths.
    """
    clip = osm.clip_to_box(ex, box, whole_relations=True, keep=stored)
    positions = osm.outline_positions(clip)
    stitched = osm.stitched_relations(clip.relations, clip.ways, clip.nodes, positions)
    # Member ways from outside the box complete their relations, but are no features of their own.
    own = osm.Extract(clip.nodes, clip.ways.filter("touches"), clip.relations)
    tables = {
        "points": osm.point_features(clip.nodes.filter(box.holds(F.col("lon"), F.col("lat")))),
        "polygons": osm.polygon_features(own, stitched=stitched, positions=positions),
        "rejects": osm.ring_rejects(own.relations, own.ways, own.nodes, stitched, positions),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = posixpath.join(out, name)
        write_region(df, paths[name], region, mode)
    return paths


def import_region(
    spark: SparkSession,
    data_dir: str,
    box: osm.Box = SAMPLE_BOX,
    region: str = "sample",
    mode: str = "create",
    out: str | None = None,
) -> DataFrame:
    """Import one box of the raw extract; return the polygon features written."""
    paths = import_extract(osm.read_extract(spark, data_dir), box, region, out or new_output(spark, "import"), mode)
    return spark.read.parquet(paths["polygons"]).filter(F.col("region") == region).drop("region")


def osm_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node, way and relation in the extract files of table ``osm_pbf``, one row per entity and file.

    ``parts`` counts a way's nodes or a relation's members.
    """
    nodes, ways, relations = pbf.decode_files(scan(spark, data_dir, "osm_pbf"))
    kinds = (("node", nodes, F.lit(0)), ("way", ways, F.size("refs")), ("relation", relations, F.size("members")))
    found = [
        df.select(F.lit(kind).alias("type"), "id", "version", "timestamp", "tags", parts.alias("parts"))
        for kind, df, parts in kinds
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])


def import_files(
    spark: SparkSession,
    files: DataFrame | list[str],
    box: osm.Box,
    region: str,
    out: str,
    mode: str = "create",
) -> dict[str, str]:
    """Import one box of ``.osm.pbf`` files, which together are one extract; return the written paths.

    ``files`` is a list of paths, or a table with each file's bytes in ``content``. An entity found in
    several files counts once, in its highest version.
    """
    parts = pbf.read_pbf(spark, files) if isinstance(files, list) else pbf.decode_files(files)
    return import_extract(osm.Extract.of(*parts), box, region, out, mode)


def import_extract_files(
    spark: SparkSession,
    data_dir: str,
    box: osm.Box = SAMPLE_BOX,
    region: str = "sample",
    mode: str = "create",
    out: str | None = None,
) -> DataFrame:
    """Import one box of the extract files in table ``osm_pbf``; return the polygon features written."""
    paths = import_files(spark, scan(spark, data_dir, "osm_pbf"), box, region, out or new_output(spark, "files"), mode)
    return spark.read.parquet(paths["polygons"]).filter(F.col("region") == region).drop("region")


def reload_regions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Import west, then east, then west again into one table; return the final polygons."""
    ex = osm.read_extract(spark, data_dir)
    # The raw tables are read and reduced to current rows once for all three imports.
    ex = osm.Extract(stored(ex.nodes), stored(ex.ways), stored(ex.relations))
    root = out or new_output(spark, "regions")
    mode = "create"
    for region in ("west", "east", "west"):
        paths = import_extract(ex, REGION_BOXES[region], region, root, mode)
        mode = "append"
    cols = ["region", "osm_id", "name", "shop", "building", "landuse", "boundary", "way_area", "way"]
    return spark.read.parquet(paths["polygons"]).select(*cols)


def node_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per node id, with the number of superseded versions."""
    return osm.node_snapshot(scan(spark, data_dir, "osm_nodes"))


def osm_point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point features of every current tagged node."""
    return osm.point_features(osm.current(scan(spark, data_dir, "osm_nodes")))


def osm_way_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon features of closed area ways."""
    ex = osm.read_extract(spark, data_dir)
    return osm.way_polygons(ex.ways, ex.nodes)


def osm_multipolygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon features of multipolygon and boundary relations."""
    ex = osm.read_extract(spark, data_dir)
    return osm.relation_polygons(ex.relations, ex.ways, ex.nodes, ("name", "shop", "building", "landuse", "boundary"))


def osm_ring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area ways and relations that cannot become polygons, with the reason."""
    ex = osm.read_extract(spark, data_dir)
    return osm.ring_rejects(ex.relations, ex.ways, ex.nodes)


def bbox_filter(spark: SparkSession, data_dir: str, box: osm.Box = SAMPLE_BOX) -> DataFrame:
    """The ``(type, id)`` of every entity an import of ``box`` keeps."""
    clip = osm.clip_to_box(osm.read_extract(spark, data_dir), box)
    return (
        clip.nodes.select(F.lit("node").alias("type"), "id")
        .unionByName(clip.ways.select(F.lit("way").alias("type"), "id"))
        .unionByName(clip.relations.select(F.lit("relation").alias("type"), "id"))
    )

"""Raw map tables (nodes, ways, relations) and the feature tables built from them.

Raw tables may hold exact repeated rows and older versions of an entity; every
job first reduces them to one current row per id (its highest version).
Feature tables follow the import's layout: one column per tag of interest,
named after the tag key with ``:`` written ``_``, and geometry projected to
Web Mercator.

Assembly rules:

* Tagged nodes become point features.
* Closed ways (at least 4 refs, first ref repeated last, every node present)
  tagged ``building``, ``landuse``, ``shop`` or ``boundary`` become polygons
  with ``osm_id`` = way id.
* Relations tagged ``type`` = ``multipolygon`` or ``boundary`` become
  polygons with ``osm_id`` = minus the relation id, their member ways
  stitched into rings; inner rings become holes of the outer ring holding
  them.
* Candidates that cannot become polygons are kept in a rejects table with
  the first reason that applies: ``missing_node``, ``missing_member`` or
  ``unclosed``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed.functions import geometry as G
from walkshed.operators import rings
from walkshed.tables import cut_lineage

# Tag keys copied into point feature columns, in column order.
POINT_TAG_KEYS = ("addr:housename", "addr:housenumber", "brand", "name", "operator", "ref", "shop", "amenity")
# Tag keys copied into polygon feature columns, in column order.
POLYGON_TAG_KEYS = (
    "addr:housename", "addr:housenumber", "brand", "name", "operator", "ref",
    "shop", "building", "landuse", "boundary",
)
# A closed way with one of these tags is an area.
AREA_WAY_KEYS = ("building", "landuse", "shop", "boundary")
# Relation types that describe areas.
AREA_RELATION_TYPES = ("multipolygon", "boundary")
# Member roles of outer rings; anything else named 'inner' is a hole.
OUTER_ROLES = ("outer", "")


def tag_column(key: str) -> str:
    """Column name of a tag key: ``addr:housename`` becomes ``addr_housename``."""
    return key.replace(":", "_")


def tag_columns(tags: Column, keys: tuple[str, ...]) -> list[Column]:
    """One column per tag key, holding the value unchanged, NULL when absent."""
    return [tags.getItem(k).alias(tag_column(k)) for k in keys]


def current(df: DataFrame) -> DataFrame:
    """One row per id: the highest version, one without a number last. Rows equal in id and version are copies.

    ``max_by`` is a plain aggregate, so each task reduces its rows before the
    shuffle on id.
    """
    cols = [c for c in df.columns if c != "id"]
    return df.groupBy("id").agg(F.max_by(F.struct(*cols), F.coalesce("version", F.lit(-1))).alias("_r")).select("id", "_r.*")


def node_snapshot(nodes: DataFrame) -> DataFrame:
    """Current nodes with ``superseded``: the number of distinct lower versions dropped."""
    cols = [c for c in nodes.columns if c != "id"]
    return (
        nodes.groupBy("id")
        .agg(
            F.max_by(F.struct(*cols), "version").alias("_r"),
            (F.count_distinct("version") - 1).cast("long").alias("superseded"),
        )
        .select("id", "_r.*", "superseded")
    )


@dataclass
class Extract:
    """The current rows of one raw map extract."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> "Extract":
        return cls(current(nodes), current(ways), current(relations))


def point_features(nodes: DataFrame) -> DataFrame:
    """Point features from current tagged nodes (tags neither NULL nor empty)."""
    tagged = nodes.filter(F.col("tags").isNotNull() & (F.size("tags") > 0))
    return tagged.select(
        F.col("id").alias("osm_id"),
        *tag_columns(F.col("tags"), POINT_TAG_KEYS),
        G.to_mercator("lon", "lat").alias("way"),
    )


def way_positions(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each way's nodes in ref order with their Web Mercator positions.

    Returns ``id, refs, xs, ys, missing_nodes``; ``missing_nodes`` is true when
    a ref points at no node, and then ``xs``/``ys`` are NULL.
    """
    refs = ways.select("id", F.posexplode("refs").alias("pos", "ref"))
    pts = nodes.select(F.col("id").alias("ref"), G.to_mercator("lon", "lat").alias("p"))
    joined = refs.join(pts, "ref", "left")
    grouped = joined.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "ref", "p"))).alias("_v"),
        F.count(F.lit(1)).alias("_n"),
        F.count("p").alias("_found"),
    )
    missing = grouped["_found"] < grouped["_n"]
    return grouped.select(
        "id",
        F.transform("_v", lambda v: v["ref"]).alias("refs"),
        F.when(~missing, F.transform("_v", lambda v: v["p"]["x"])).alias("xs"),
        F.when(~missing, F.transform("_v", lambda v: v["p"]["y"])).alias("ys"),
        missing.alias("missing_nodes"),
    )


def _ring(xs: Column, ys: Column) -> Column:
    return F.zip_with(xs, ys, lambda x, y: F.struct(x.alias("x"), y.alias("y")))


def area_way_candidates(ways: DataFrame) -> DataFrame:
    """Current ways with any of the area tags."""
    cond = None
    for k in AREA_WAY_KEYS:
        c = F.col("tags").getItem(k).isNotNull()
        cond = c if cond is None else cond | c
    return ways.filter(F.col("tags").isNotNull() & cond)


def is_closed(refs: Column) -> Column:
    """At least 4 refs and the first ref repeated last."""
    return (F.size(refs) >= 4) & (F.get(refs, 0) == F.element_at(refs, -1))


def way_polygons(
    ways: DataFrame, nodes: DataFrame, keys: tuple[str, ...] = POLYGON_TAG_KEYS, positions: DataFrame | None = None
) -> DataFrame:
    """Polygon features from closed area ways whose nodes are all present."""
    cand = area_way_candidates(ways).filter(is_closed(F.col("refs")))
    pos = positions if positions is not None else way_positions(cand.select("id", "refs"), nodes)
    geo = pos.filter(~F.col("missing_nodes")).select("id", F.array(F.array(_ring(F.col("xs"), F.col("ys")))).alias("way"))
    out = cand.select("id", "tags").join(geo, "id")
    return out.select(
        F.col("id").alias("osm_id"),
        *tag_columns(F.col("tags"), keys),
        G.area("way").alias("way_area"),
        "way",
    )


def area_relation_candidates(relations: DataFrame) -> DataFrame:
    """Current relations tagged as multipolygons or boundaries."""
    return relations.filter(F.col("tags").getItem("type").isin(*AREA_RELATION_TYPES))


def outline_positions(ex: Extract) -> DataFrame:
    """``way_positions`` of all ways that shapes are made of: area ways and members of area relations.

    Materialised once for polygons, relations and rejects.
    """
    members = area_relation_candidates(ex.relations).select(F.explode("members").alias("m")).filter(F.col("m.type") == "way")
    used = area_way_candidates(ex.ways).select("id").unionByName(members.select(F.col("m.ref").alias("id"))).distinct()
    return cut_lineage(way_positions(ex.ways.join(used, "id", "left_semi").select("id", "refs"), ex.nodes))


def _stitched(
    relations: DataFrame, ways: DataFrame, nodes: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """``rel_id, reason, way`` for every area relation: a stitched shape or a reason."""
    cand = area_relation_candidates(relations)
    members = (
        cand.select(F.col("id").alias("rel_id"), F.posexplode("members").alias("pos", "m"))
        .filter((F.col("m.type") == "way") & (F.col("m.role").isin(*OUTER_ROLES, "inner") | F.col("m.role").isNull()))
        .select("rel_id", "pos", F.coalesce(F.col("m.role"), F.lit("")).alias("role"), F.col("m.ref").alias("way_id"))
    )
    if positions is None:
        used = members.select(F.col("way_id").alias("id")).distinct()
        positions = way_positions(ways.join(used, "id", "left_semi").select("id", "refs"), nodes)
    joined = members.join(positions.withColumnRenamed("id", "way_id"), "way_id", "left").select(
        "rel_id",
        "pos",
        "role",
        "way_id",
        F.col("refs").isNotNull().alias("found"),
        F.coalesce(F.col("missing_nodes"), F.lit(False)).alias("missing_nodes"),
        F.col("refs").alias("node_ids"),
        "xs",
        "ys",
    )
    stitched = joined.groupBy("rel_id").applyInPandas(rings.stitch, rings.OUTPUT_SCHEMA)
    no_members = cand.select(F.col("id").alias("rel_id")).join(members.select("rel_id"), "rel_id", "left_anti")
    stitched = stitched.unionByName(
        no_members.select("rel_id", F.lit("unclosed").alias("reason"), F.lit(None).cast("string").alias("way_json"))
    )
    return stitched.select("rel_id", "reason", F.from_json("way_json", G.SHAPE).alias("way"))


def stitched_relations(
    relations: DataFrame, ways: DataFrame, nodes: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """``rel_id, reason, way`` of every area relation, materialised once for polygons and rejects."""
    return cut_lineage(_stitched(relations, ways, nodes, positions))


def relation_polygons(
    relations: DataFrame, ways: DataFrame, nodes: DataFrame, keys: tuple[str, ...] = POLYGON_TAG_KEYS,
    stitched: DataFrame | None = None,
) -> DataFrame:
    """Polygon features from area relations whose member ways close into rings."""
    st = (stitched if stitched is not None else _stitched(relations, ways, nodes)).filter(F.col("reason").isNull())
    rel = area_relation_candidates(relations).select(F.col("id").alias("rel_id"), "tags")
    return rel.join(st, "rel_id").select(
        (-F.col("rel_id")).alias("osm_id"),
        *tag_columns(F.col("tags"), keys),
        G.area("way").alias("way_area"),
        "way",
    )


def ring_rejects(
    relations: DataFrame, ways: DataFrame, nodes: DataFrame, stitched: DataFrame | None = None,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Area ways and relations that cannot become polygons, with the first reason.

    Way candidates carry a building, land-use or shop tag.
    """
    cand = ways.filter(
        F.col("tags").isNotNull()
        & (F.col("tags").getItem("building").isNotNull()
           | F.col("tags").getItem("landuse").isNotNull()
           | F.col("tags").getItem("shop").isNotNull())
    )
    pos = positions if positions is not None else way_positions(cand.select("id", "refs"), nodes)
    w = cand.select("id", "refs").join(pos.select("id", "missing_nodes"), "id", "left")
    way_reason = (
        F.when(F.coalesce(F.col("missing_nodes"), F.lit(False)), F.lit("missing_node"))
        .when(~is_closed(F.col("refs")), F.lit("unclosed"))
    )
    way_rej = w.select(F.lit("way").alias("type"), "id", way_reason.alias("reason")).filter(F.col("reason").isNotNull())
    rel_rej = (
        (stitched if stitched is not None else _stitched(relations, ways, nodes))
        .filter(F.col("reason").isNotNull())
        .select(F.lit("relation").alias("type"), F.col("rel_id").alias("id"), "reason")
    )
    return way_rej.unionByName(rel_rej)


def polygon_features(
    ex: Extract, keys: tuple[str, ...] = POLYGON_TAG_KEYS, stitched: DataFrame | None = None,
    positions: DataFrame | None = None,
) -> DataFrame:
    """All polygon features of an extract: closed area ways and stitched relations."""
    return way_polygons(ex.ways, ex.nodes, keys, positions).unionByName(
        relation_polygons(ex.relations, ex.ways, ex.nodes, keys, stitched)
    )


@dataclass(frozen=True)
class Box:
    """A lon/lat box, bounds included."""

    minlon: float
    minlat: float
    maxlon: float
    maxlat: float

    def holds(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.minlon, self.maxlon) & lat.between(self.minlat, self.maxlat)


def clip_to_box(
    ex: Extract, box: Box, whole_relations: bool = False, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Extract:
    """The part of an extract an import of ``box`` keeps.

    Nodes in the box; every way with a node in the box, whole, with all its
    nodes that exist; every relation with a member that is a kept way or a
    node in the box. With ``whole_relations`` a kept relation also brings all
    its member ways (and their nodes), so that it can be assembled whole.
    Column ``touches`` of the ways is true for those with a node in the box.

    Each part is found from the ones before it. ``keep`` is applied to every part; a function that
    stores it saves finding it again.
    """
    in_box = box.holds(F.col("lon"), F.col("lat"))
    members = ex.relations.select(F.lit("relation").alias("type"), "id", F.explode("members").alias("m"))
    named = ex.ways.select(F.lit("way").alias("type"), "id", F.explode("refs").alias("ref")).unionByName(
        members.filter(F.col("m.type") == "node").select("type", "id", F.col("m.ref").alias("ref"))
    )
    inside = ex.nodes.filter(in_box).select(F.col("id").alias("ref"))
    touching = keep(named.join(inside, "ref", "left_semi").select("type", "id").distinct())
    way_ids = touching.filter(F.col("type") == "way").select("id", F.lit(True).alias("touches"))
    by_way = members.filter(F.col("m.type") == "way").select("id", F.col("m.ref").alias("ref")).join(
        way_ids.select(F.col("id").alias("ref")), "ref", "left_semi"
    )
    rel_ids = by_way.select("id").unionByName(touching.filter(F.col("type") == "relation").select("id")).distinct()
    kept_rels = keep(ex.relations.join(rel_ids, "id", "left_semi"))
    if whole_relations:
        brought = kept_rels.select(F.explode("members").alias("m")).filter(F.col("m.type") == "way")
        way_ids = way_ids.unionByName(brought.select(F.col("m.ref").alias("id"), F.lit(False).alias("touches")))
        way_ids = way_ids.groupBy("id").agg(F.max("touches").alias("touches"))
    kept_ways = keep(ex.ways.join(way_ids, "id"))
    way_nodes = kept_ways.select(F.explode("refs").alias("id")).distinct().withColumn("of_way", F.lit(True))
    kept_nodes = keep(ex.nodes.join(way_nodes, "id", "left").filter(in_box | F.col("of_way")).drop("of_way"))
    return Extract(kept_nodes, kept_ways, kept_rels)


def read_extract(spark: SparkSession, data_dir: str) -> Extract:
    """The current rows of the raw tables ``osm_nodes``, ``osm_ways``, ``osm_relations``."""
    from walkshed.tables import scan

    return Extract.of(
        scan(spark, data_dir, "osm_nodes"), scan(spark, data_dir, "osm_ways"), scan(spark, data_dir, "osm_relations")
    )

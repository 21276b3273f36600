"""Feature selection: stores, buildings, homes and city boundaries.

Tag matches are exact and case sensitive, as in the imported tables:
``'Supermarket'`` or ``'supermarket '`` is not a grocery store and ``'House'``
is not a house.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkshed.functions import geometry as G

# Shop tag value of a grocery store.
STORE_SHOP = "supermarket"
# Building values of a small home that needs a nearest store; with MAX_HOME_AREA.
HOME_BUILDINGS = ("detached", "apartments", "bungalow", "house", "residential", "yes")
# Area cap of a small home, in Web Mercator square units (not square metres).
MAX_HOME_AREA = 500.0
# Building values that name a kind of dwelling (the tag-based residence definition).
DWELLING_BUILDINGS = ("apartments", "detached", "dormitory", "residential", "house")
# Land-use value of residential zones (the land-use residence definition).
RESIDENTIAL_LANDUSE = "residential"
# The six store attribute columns, in table order.
STORE_ATTRIBUTES = ("addr_housename", "addr_housenumber", "brand", "name", "operator", "ref")
# The eight tag columns of imported polygon features.
POLYGON_TAGS = STORE_ATTRIBUTES + ("shop", "building", "landuse", "boundary")
# Cost columns that routing fills in the buildings table.
COST_COLUMNS = (
    "nearest_super_walk_duration",
    "nearest_super_walk_distance",
    "nearest_super_auto_duration",
    "nearest_super_auto_distance",
)


def filter_tag(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose tag column ``key`` equals ``value`` exactly."""
    return df.filter(F.col(key) == F.lit(value))


def filter_has_tag(df: DataFrame, key: str) -> DataFrame:
    """Rows with any value, even ``'no'``, in tag column ``key``."""
    return df.filter(F.col(key).isNotNull())


def filter_tag_in(df: DataFrame, key: str, values: tuple[str, ...]) -> DataFrame:
    """Rows whose tag column ``key`` is exactly one of ``values``."""
    return df.filter(F.col(key).isin(*values))


def is_eligible(
    building: Column | str = "building",
    way_area: Column | str = "way_area",
    max_area: float = MAX_HOME_AREA,
    kinds: tuple[str, ...] = HOME_BUILDINGS,
) -> Column:
    """True for a small home: building NULL, or a home kind with area strictly below the cap.

    ``AND`` binds before ``OR``: the cap does not apply to a NULL building. A
    NULL area fails the cap; the result is never NULL.
    """
    b = F.col(building) if isinstance(building, str) else building
    a = F.col(way_area) if isinstance(way_area, str) else way_area
    return b.isNull() | F.coalesce(b.isin(*kinds) & (a < F.lit(max_area)), F.lit(False))


def is_home(building: Column | str = "building", way_area: Column | str = "way_area") -> Column:
    """A small home with a building tag: a home kind with area below the cap."""
    b = F.col(building) if isinstance(building, str) else building
    return b.isNotNull() & is_eligible(b, way_area)


def is_dwelling(building: Column | str = "building") -> Column:
    """True when the building tag names a kind of dwelling; NULL building is false."""
    b = F.col(building) if isinstance(building, str) else building
    return F.coalesce(b.isin(*DWELLING_BUILDINGS), F.lit(False))


def buildings(polygons: DataFrame) -> DataFrame:
    """Polygon features with any building tag."""
    return filter_has_tag(polygons, "building")


def stores(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """The store table: one point per grocery-store feature.

    Point features give their own position, polygon features their
    area-weighted centroid. Repeated rows stay repeated and a store mapped as
    both point and polygon appears twice. ``source`` tells which table a row
    came from.
    """
    cols = ["osm_id", *STORE_ATTRIBUTES]
    from_points = filter_tag(points, "shop", STORE_SHOP).select(
        *cols, F.col("way").alias("geom"), F.lit("point").alias("source")
    )
    from_polygons = filter_tag(polygons, "shop", STORE_SHOP).select(
        *cols, G.centroid("way").alias("geom"), F.lit("polygon").alias("source")
    )
    return from_points.unionByName(from_polygons)


def store_points(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Candidate stores for a nearest search: ``store_id``, ``sx``, ``sy``; NULL geometry dropped."""
    return (
        stores(points, polygons)
        .filter(F.col("geom").isNotNull())
        .select(
            F.col("osm_id").alias("store_id"),
            F.col("geom")["x"].alias("sx"),
            F.col("geom")["y"].alias("sy"),
        )
    )


def boundary_members(polygons: DataFrame, name: str | None = None) -> DataFrame:
    """Polygons forming named boundaries: any boundary value, exact name.

    With ``name`` only that city's members are kept; same-named polygons
    without a boundary tag are decoys and are left out.
    """
    df = polygons.filter(F.col("boundary").isNotNull() & F.col("name").isNotNull())
    if name is not None:
        df = df.filter(F.col("name") == F.lit(name))
    return df


def with_empty_costs(df: DataFrame) -> DataFrame:
    """Add the four routing cost columns, all NULL."""
    return df.withColumns({c: F.lit(None).cast("double") for c in COST_COLUMNS})

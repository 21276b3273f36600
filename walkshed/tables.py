"""Named input tables and the workspace where jobs write their results.

Input tables are Parquet datasets named ``<table>.parquet`` inside one folder.
Jobs that persist results write below the workspace, a folder inside the
cluster's shared checkpoint directory (``spark.checkpoint.dir``), so that
written tables and lineage cuts survive the loss of any executor.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("osm_nodes", "osm_ways", "osm_relations")
FEATURE_TABLES = ("map_points", "map_polygons")


def spread(df: DataFrame) -> DataFrame:
    """Give ``df`` at least one partition per core of the cluster.

    Geometry and routing spend far more CPU per row than a scan, so a small
    table stored as one file (one partition) would run on one core. Inputs
    that already have enough partitions are left as they are.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the partitioning of the source.
        return df
    return df.repartition(cores) if parts < cores else df


# Tables whose rows carry geometry that jobs spend real CPU on.
GEOMETRY_TABLES = ("map_points", "map_polygons")


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; geometry tables are spread over the cluster's cores."""
    df = spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))
    return spread(df) if name in GEOMETRY_TABLES else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises if none is set: a machine-local folder would not survive the loss
    of an executor on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return d


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the workspace."""
    return posixpath.join(checkpoint_dir(spark), "walkshed-output", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Drop and reload a table: overwrite ``path`` with ``df``."""
    return materialize(df, path, mode="overwrite")


def cut_lineage(df: DataFrame, spread_out: bool = True) -> DataFrame:
    """Materialize ``df`` as a Parquet stage table in the shared checkpoint folder.

    Reading the stage back starts a fresh lineage, so iterative jobs do not
    grow their plans round after round, and a lost executor costs at most
    one round of recomputation. ``spread_out=False`` saves moving a small table's rows once more
    where a join or an aggregation deals them out anyway.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), "walkshed-stages", uuid.uuid4().hex)
    df.write.parquet(path)
    stage = spark.read.parquet(path)
    return spread(stage) if spread_out else stage


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """Keep ``df`` dealt to partitions by ``columns``, for many joins on them.

    Each of these joins then moves its other side only. Unpersist the result after the last one.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *columns).persist()

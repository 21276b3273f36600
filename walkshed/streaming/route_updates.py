"""Apply router replies to the buildings table continuously, surviving restarts.

Replies are read as a Structured Streaming file source. The newest cost per (osm_id, costing) is
kept by key in the stream's state store, so a micro-batch costs what its own replies cost, however
many came before. Each batch writes the costs it changed as its own partition of a table of changes,
and its failed replies as a partition of another one. The buildings table is the base table with the
newest change of each building.

A batch replayed after a restart rewrites its own partition alone; the stream's checkpoint records
which files were consumed, so no reply is skipped or applied twice. The newest ``(received_at,
request_id)`` wins whatever the arrival order.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walkshed.operators import exchange as X
from walkshed.plans.router import base_buildings
from walkshed.tables import materialize, new_output

CHANGES = "changes"
FAILURES = "failures"
BUILDINGS = "buildings"
# Bytes of replies read in one batch. Each batch has a price of its own, however little it holds.
BATCH_BYTES = 1 << 30


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.partitionBy("batch")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def current_state(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest cost per (osm_id, costing) over all changes; none before the first update."""
    changes = spark.read.schema(schema).parquet(posixpath.join(root, CHANGES))
    return changes.groupBy("osm_id", "costing").agg(
        F.max_by(F.struct("duration", "distance"), "version").alias("_v"),
        F.max("version").alias("version"),
    ).select("osm_id", "costing", "_v.duration", "_v.distance", "version")


def _process(rows: DataFrame, root: str, name: str, mode: str) -> None:
    """Write what each batch of a stream gives as its own partition, until no file is left."""
    query = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: _write_partition(batch, posixpath.join(root, name), batch_id))
        .option("checkpointLocation", posixpath.join(root, f"_{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run(
    spark: SparkSession,
    replies: str,
    base: DataFrame,
    root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every new file of the table at ``replies``; write and return the buildings table.

    A batch takes files up to ``BATCH_BYTES``, or ``files_per_batch`` of them where that is given.
    """
    schema = spark.read.parquet(replies).schema
    # A stream takes a folder or a pattern; this pattern fits the table alone, be it a file or a folder.
    table = replies.rstrip("/")
    pattern = f"{table[:-1]}[{table[-1]}]"
    share = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(schema).option(*share).parquet(pattern)
    newest = X.latest_costs(X.cost_updates(stream))
    _process(newest, root, CHANGES, "update")
    _process(X.router_failures(stream), root, FAILURES, "append")
    table = X.apply_costs(base, current_state(spark, root, newest.schema))
    return materialize(table, posixpath.join(root, f"{BUILDINGS}-{uuid.uuid4().hex}"))


def stream_route_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the router replies into the buildings table; return its final state."""
    root = out or new_output(spark, "route_updates")
    base = base_buildings(spark, data_dir).select(
        "osm_id", "store_id",
        "nearest_super_walk_distance", "nearest_super_walk_duration",
        "nearest_super_auto_distance", "nearest_super_auto_duration",
    )
    return run(spark, posixpath.join(data_dir, "router_replies.parquet"), base, root)

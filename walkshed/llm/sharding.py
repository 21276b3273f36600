"""Shards by jump consistent hashing: a key's shard follows from the key and the shard count alone.

Adding a shard moves only the rows that it takes; no ring or table has to be stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm.columns import unused

#: Parts that number a shard's rows side by side.
PARTS = 1024

#: Jumps taken by every key; among a million shards a key makes about 14.
JUMPS = 64


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key; null is a key like any other.

    A key jumps to ever higher shard numbers, each drawn from the key and the number before; its
    shard is the last one in range.
    """

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        further = F.struct(
            state["next"].alias("shard"), F.floor((state["next"] + 1) / draw).cast("long").alias("next")
        )
        return F.when(state["next"] < shards, further).otherwise(state)

    def jumps(state: Column, count: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(count)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = jumps(start, min(shards, JUMPS))
    if shards > JUMPS:
        # The one-element array binds the state, so that the first jumps are made once.
        rest = lambda s: F.when(s["next"] < shards, jumps(s, shards - JUMPS)).otherwise(s)
        state = F.get(F.transform(F.array(state), rest), F.lit(0))
    return state["shard"].cast("int")


def with_shard(df: DataFrame, key_col: str, shards: int, parts: int = PARTS) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0, to every row.

    Rows of one key share a shard, but are numbered in many parts, so a frequent key keeps many tasks
    busy. Slots follow no promised order. Older columns of these names are replaced; all others stay.
    """
    df = df.drop("shard", "slot")
    row, part, rows, start, at = unused(df, "_row", "_part", "_rows", "_start", "_at")
    # Maps cannot be hashed; rows that differ in nothing else are numbered together.
    content = [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind]
    placed = df.withColumns({"shard": jump_hash(F.col(key_col), shards), row: F.xxhash64(*content, F.lit("part"))})
    placed = placed.withColumn(part, F.pmod(row, F.lit(parts)))
    counts = placed.groupBy("shard", part).agg(F.count("*").alias(rows))
    # At most shards x parts rows: the running sum of rows in a shard's earlier parts.
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum(rows).over(before), F.lit(0)).alias(start))
    within = F.row_number().over(Window.partitionBy("shard", part).orderBy(row)) - 1
    numbered = placed.withColumn(at, within).join(F.broadcast(starts), ["shard", part])
    return numbered.select(*(f"`{c}`" for c in df.columns), "shard", (F.col(start) + F.col(at)).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, and where it would go with one more shard."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.scan(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return with_shard(docs, "doc_id", shards).withColumn("grown_shard", jump_hash(F.col("doc_id"), shards + 1))

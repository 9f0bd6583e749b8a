"""Assigning documents to shards by jump consistent hashing, without a ring table.

A key starts in shard 0 and jumps upward: from shard b, the next jump lands on
floor((b + 1) / u), where u is a uniform draw in (0, 1] that only the key and b decide.
The key's shard is the last one it reaches below the number of shards. Appending a shard
therefore moves just the keys whose next jump lands on it, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# A key makes about ln(shards) jumps. The bound is the same for every number of shards,
# so it can't move keys between existing shards.
MOST_JUMPS = 64
UNIT = float(2**53)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key, from 0 to `shards` - 1. A null key has a shard like any other."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(0.0).alias("at"), F.lit(0.0).alias("next"))

    def jump(state, _step):
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(UNIT)
        landed = F.floor((state["next"] + 1) / draw).cast("double")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), landed.alias("next"))).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump, lambda s: s["at"].cast("int"))


def number_slots(rows: DataFrame, shard_col: str, key_col: str, buckets: int = 4096) -> DataFrame:
    """Add `slot`, which numbers the rows of each shard from 0 without gaps.

    Rows are numbered within hash buckets of their key, each a small part of its shard,
    and shifted by the sizes of the shard's earlier buckets. The offsets have at most
    shards x `buckets` rows. Equal keys are numbered in any order.
    """
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(F.col(key_col), F.lit("slot")), F.lit(buckets)))
    before = Window.partitionBy(shard_col).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy(shard_col, "bucket").count().select(
        shard_col, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(shard_col, "bucket").orderBy(key_col)
    return bucketed.withColumn("place", F.row_number().over(within)).join(
        F.broadcast(offsets), [shard_col, "bucket"]).withColumn(
        "slot", F.col("offset") + F.col("place") - 1).drop("bucket", "place", "offset")


def shard_documents(docs: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """Every row with all its columns and its `shard`, which replaces a column of that name."""
    return docs.withColumn("shard", jump_shard(F.col(key_col), shards))


def write_shards(docs: DataFrame, path: str, shards: int, key_col: str = "doc_id") -> None:
    """Store the documents as Parquet, one folder `shard=n` for each shard with rows.

    Large shards are split over several tasks and files.
    """
    sharded = shard_documents(docs, shards, key_col)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

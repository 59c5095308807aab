"""Reports about the message topic itself: partitions, consumer lag, order and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.payload import decode_utf8

# Offsets per block when scanning a partition in order; a block is the largest
# unit one task holds for the running maximum.
OFFSET_BLOCK = 1 << 20


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset and time range, NULL keys and values."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"))


def consumer_lag_by_partition(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per topic partition in either table: end offset, committed offset and messages pending.

    The commit table holds one row per topic partition, so it is broadcast to the
    message scan and the per-partition counts are computed in one aggregation.
    """
    commits = offsets.select(F.col("topic").alias("c_topic"), F.col("partition").cast("int").alias("c_partition"),
                             F.col("next_offset").alias("c_next"))
    joined = messages.select("topic", "partition", "offset").join(
        F.broadcast(commits),
        (F.col("topic") == F.col("c_topic")) & (F.col("partition") == F.col("c_partition")), "left")
    per_partition = joined.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.count_if(F.col("c_next").isNull() | (F.col("offset") >= F.col("c_next"))).alias("pending"))
    full = per_partition.join(
        commits, (F.col("topic") == F.col("c_topic")) & (F.col("partition") == F.col("c_partition")), "full_outer")
    return full.select(
        F.coalesce("topic", "c_topic").alias("topic"),
        F.coalesce("partition", "c_partition").cast("int").alias("partition"),
        F.col("end_offset").cast("long"),
        F.col("c_next").cast("long").alias("next_offset"),
        F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"))


def out_of_order_messages(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose timestamp is earlier than that of some message before them in the partition.

    ``previous_max`` is the latest timestamp among messages of the same topic
    partition with a smaller offset. It is computed as a two-level scan so that no
    task holds a whole partition: offsets are cut into blocks, each block's
    maximum is carried forward over the (small) table of blocks, and the running
    maximum inside a block starts from that carried value.
    """
    m = messages.select("topic", "partition", "offset", "timestamp",
                        F.floor(F.col("offset") / block).cast("long").alias("_block"))
    blocks = m.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    carried = blocks.select(
        "topic", "partition", "_block",
        F.max("_block_max").over(
            Window.partitionBy("topic", "partition").orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    inside = m.select(
        "*", F.max("timestamp").over(
            Window.partitionBy("topic", "partition", "_block").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1)).alias("_inside"))
    both = inside.join(carried, ["topic", "partition", "_block"], "left")
    prev = F.greatest(F.col("_inside"), F.col("_carried"))
    return (both.select("partition", "offset", "timestamp", prev.alias("previous_max"))
            .where(F.col("timestamp") < F.col("previous_max"))
            .select("partition", "offset", "timestamp", "previous_max",
                    (F.unix_micros("previous_max") - F.unix_micros("timestamp")).alias("behind_us")))


def message_replays(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with the same key bytes and the same non-NULL value bytes.

    Values are grouped by their SHA-256 rather than their full bytes, which keeps
    the shuffle small however long the payloads are.
    """
    return (messages.where(F.col("value").isNotNull())
            .groupBy("key", F.sha2("value", 256).alias("value_sha256"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2)
            .select(decode_utf8("key").alias("key"), "value_sha256", "copies", "first_timestamp", "last_timestamp"))

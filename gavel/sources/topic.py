"""Reading the auction topic.

The topic is read as one bounded table with the message-source schema (key and
value bytes, topic, partition, offset, timestamp, timestampType). Two sources
give that table: a live Kafka topic, read whole from the earliest offsets, and a
Parquet dump of a topic in the same layout, used offline and in tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.payload import decode_utf8
from gavel.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def read_topic_dump(spark: SparkSession, path: str, spread_to: int | None = None) -> DataFrame:
    """A Parquet dump of a topic, with the message-source columns and types.

    ``spread_to`` deals the messages round-robin over that many tasks, for dumps of a few large row groups.
    """
    df = spark.read.parquet(path)
    df = df.repartition(spread_to) if spread_to else df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: dict[int, int] | None = None,
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A whole Kafka topic as a bounded table, from the earliest (or given) offsets to the latest.

    ``starting_offsets`` maps every partition of the topic to the first offset to
    read; -2 stands for its earliest. No consumer offsets are committed.
    Topic partitions are split into at least ``min_partitions`` Spark partitions
    (default: the cluster's default parallelism), since parsing is CPU-bound.
    Needs the Spark Kafka connector on the classpath.
    """
    if starting_offsets:
        start = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        start = "earliest"
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", start)
              .option("endingOffsets", "latest")
              .option("failOnDataLoss", "true")
              .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


def topic_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every message of a topic dump once: nothing decoded, filtered or deduplicated."""
    return read_topic_dump(spark, path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text (invalid bytes become U+FFFD); other columns dropped."""
    return messages.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))

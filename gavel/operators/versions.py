"""The history of each record: every different version that the feed sent, and when it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.ingest import canonical_columns
from gavel.operators.matching import SIGNATURE_PARTS, signature_columns
from gavel.schema import CANONICAL_COLUMNS, VENDORS
from gavel.session import checkpoint_dir

ORDER = ["timestamp", "partition", "offset"]


def record_versions(routed: DataFrame) -> DataFrame:
    """Runs of equal consecutive messages of each record identity, oldest first.

    Identity is the match signature, as for the newest message per match key. A version has its first
    message's ``partition`` and ``offset``, the canonical columns, its number, when it was valid (``valid_to``
    is NULL for the current one) and how many ``messages`` it spans.

    Messages are ordered by identity and time over all tasks, so that a record with very many messages is
    dealt over several. Each task compares its own rows. What it must know of the tasks before and after it
    are one row per task and record, for the records that lie in several; there are no more of these than tasks.
    """
    checkpoint_dir(routed.sparkSession)
    accepted = routed.where(F.col("route").isin(*VENDORS)).select(*ORDER, *canonical_columns())
    rows = accepted.select("*", *signature_columns("k")).select(
        F.struct(*[f"k_{p}" for p in SIGNATURE_PARTS]).alias("_key"), *ORDER, F.struct(*CANONICAL_COLUMNS).alias("_record")).checkpoint()
    # Which rows meet in a task depends on a sample, so it is stored.
    placed = rows.repartitionByRange("_key", *ORDER).withColumn("_task", F.spark_partition_id()).checkpoint()

    # Records that lie in several tasks, with what came before each of these.
    spread = placed.groupBy("_key").agg(F.min("_task").alias("_low"), F.max("_task").alias("_high")).where("_low != _high").select("_key")
    shares = (placed.join(F.broadcast(spread), "_key").groupBy("_key", "_task")
              .agg(F.count("*").alias("_n"), F.max_by("_record", F.struct(*ORDER)).alias("_last")))
    tasks = Window.partitionBy("_key").orderBy("_task")
    before = shares.select("_key", "_task", F.lag("_last").over(tasks).alias("_before"),
                           (F.sum("_n").over(tasks) - F.col("_n")).alias("_skipped"), F.sum("_n").over(Window.partitionBy("_key")).alias("_all"))

    here = Window.partitionBy("_key", "_task")
    ordered = here.orderBy(*ORDER)
    numbered = (placed.join(F.broadcast(before), ["_key", "_task"], "left")
                .withColumn("_at", F.row_number().over(ordered)).withColumn("_previous", F.lag("_record").over(ordered))
                .withColumn("_all", F.coalesce("_all", F.count("*").over(here))))
    previous = F.when(F.col("_at") == 1, F.col("_before")).otherwise(F.col("_previous"))
    starts = (numbered.where(~previous.eqNullSafe(F.col("_record")))
              .select("_key", "_task", *ORDER, "_record", "_all", (F.coalesce("_skipped", F.lit(0)) + F.col("_at")).alias("_at")).checkpoint())

    # The next version may begin in a later task.
    firsts = (starts.join(F.broadcast(spread), "_key").groupBy("_key", "_task")
              .agg(F.count("*").alias("_n"), F.min(F.struct("_at", "timestamp")).alias("_first")))
    later = firsts.select("_key", "_task", (F.sum("_n").over(tasks) - F.col("_n")).alias("_versions"), F.lead("_first").over(tasks).alias("_next_task"))
    following = F.coalesce(F.lead(F.struct("_at", "timestamp")).over(ordered), F.col("_next_task"))
    versions = (starts.join(F.broadcast(later), ["_key", "_task"], "left")
                .withColumn("version", (F.coalesce("_versions", F.lit(0)) + F.row_number().over(ordered)).cast("int")).withColumn("_next", following))
    return versions.select("partition", "offset", "_record.*", "version", F.col("timestamp").alias("valid_from"), F.col("_next.timestamp").alias("valid_to"),
                           (F.coalesce("_next._at", F.col("_all") + 1) - F.col("_at")).alias("messages"))

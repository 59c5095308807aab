"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import work_dir


def saved(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder, and read from there.

    Later steps read the stored rows instead of computing them again, also after executors are lost.
    A task holds a whole row group in memory when it writes or reads rows with large arrays;
    ``rows_at_once`` is the most rows of one.
    """
    path = work_dir(df.sparkSession, name)
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Characters of text that are sent to every task at most.
BROADCAST_CHARS = 32_000_000


def broadcast_if_small(table: DataFrame, text: str) -> DataFrame:
    """A stored table marked for broadcast if the texts in a column are small together, else as it is."""
    size = table.agg(F.sum(F.length(text))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_CHARS else table

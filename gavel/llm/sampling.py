"""Bounded samples for training, chosen by hash so that every run takes the same rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, column: str, group: Column, size: int) -> DataFrame:
    """For each of two groups, the ``size`` different values of a column with the smallest hashes: ``column, group``.

    ``group`` is true or false for each row; rows where it or the value is NULL are left out. The different values of
    both groups are counted first, so that only a little more than ``size`` of them are ever put in order.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(column).cast("string")), 11) / float(2**53)
    placed = rows.select(F.col(column), group.alias("group"), place.alias("_place")).where(F.col(column).isNotNull())
    counts = placed.select(*[F.approx_count_distinct(F.when(F.col("group") == side, F.col("_place"))) for side in (True, False)]).first()
    # The counts are within a few per cent of the truth.
    chosen = [placed.where((F.col("_place") <= (1.3 * size + 100) / max(n, 1)) & (F.col("group") == side)).distinct()
              .orderBy("_place", column).limit(size).select(column, "group") for side, n in zip((True, False), counts)]
    return reduce(DataFrame.unionByName, chosen)

"""Canonical record tables: the legacy text form and the typed form.

The legacy loader stored every column as text, with the four-letter text
``null`` (and for lots the empty text) standing for a missing value and sale
dates as ``yyyy-MM-dd`` text. The typed form uses real NULLs, an integer artist id
and a date column, which lets the merge rules' fallbacks work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.dates import iso_date
from gavel.functions.text import missing_to_null
from gavel.schema import CANONICAL_COLUMNS, CANONICAL_FIELDS, TEXT_COLUMNS

MISSING_MARKER = "null"


def canonical(df: DataFrame) -> DataFrame:
    """The 18 canonical columns of ``df`` by name, in declared order and types."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in CANONICAL_FIELDS])


def conform_schema(legacy: DataFrame) -> DataFrame:
    """Type a table in the legacy text form: real NULLs, integer id, date column.

    Text columns turn NULL, empty and the exact text ``null`` into NULL and keep
    everything else as is. ``sale_date`` becomes a date when it is a real
    ``yyyy-MM-dd`` date, else NULL. Row count and duplicates are unchanged.
    """
    cols: list[Column] = []
    for name, dtype in CANONICAL_FIELDS:
        c = F.col(name)
        if name in TEXT_COLUMNS:
            cols.append(missing_to_null(c.cast("string")).alias(name))
        elif name == "sale_date":
            cols.append(iso_date(c.cast("string")).alias(name))
        else:
            cols.append(c.cast(dtype).alias(name))
    return legacy.select(cols)


def export_with_markers(typed: DataFrame) -> DataFrame:
    """The legacy text form of a typed table: ``null`` text for missing values.

    A missing lot becomes the empty text, the sale date ``yyyy-MM-dd`` text or
    ``null``, and the artist id stays an integer (NULL when missing).
    """
    cols: list[Column] = []
    for name in CANONICAL_COLUMNS:
        c = F.col(name)
        if name == "lot":
            cols.append(F.coalesce(c, F.lit("")).alias(name))
        elif name == "sale_date":
            cols.append(F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(MISSING_MARKER)).alias(name))
        elif name in TEXT_COLUMNS:
            cols.append(F.coalesce(c, F.lit(MISSING_MARKER)).alias(name))
        else:
            cols.append(c.cast("int").alias(name))
    return typed.select(cols)


def read_legacy_table(spark: SparkSession, path: str) -> DataFrame:
    """A legacy-form record table (master or staged batch) read from Parquet and typed."""
    return conform_schema(spark.read.parquet(path))

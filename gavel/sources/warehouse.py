"""Running a query text where the data lives and loading its result.

With a JDBC URL the query runs inside the external warehouse (only its result
travels); without one it runs in Spark's own catalog, against tables or views
registered in the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def warehouse_query_scan(
    spark: SparkSession,
    query: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load the result of ``query``: pushed to a JDBC warehouse, or run on the session catalog."""
    if url is None:
        return spark.sql(query)
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict[str, str] | None = None) -> None:
    """Write rows to a warehouse table; ``overwrite`` truncates and keeps the table definition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

"""Merging matched records and upserting a batch into the master.

Per-column precedence rules for a matching (master, incoming) pair:

* ``preferred_source`` — if the master's ``record_source`` is exactly ``artsy``,
  keep the master value and fill a NULL from the incoming row; otherwise take the
  incoming value, even a NULL one. Applies to the eleven descriptive columns.
* ``provenance`` — ``record_source`` and ``source_artist_id`` both come from the
  master when it is ``artsy``, else both from the incoming row, with no fallback.
* ``first_non_null`` — master value, else incoming, whatever the sources.
* ``keep_master`` — the equality keys and ``category`` always come from the master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.matching import Matcher
from gavel.schema import CANONICAL_COLUMNS, PREFERRED_SOURCE

MERGE_RULES: dict[str, str] = {
    "record_source": "provenance",
    "artfacts_artist_id": "keep_master",
    "source_artist_id": "provenance",
    "artfacts_artist_name": "preferred_source",
    "title": "preferred_source",
    "artwork_created_date": "preferred_source",
    "medium": "preferred_source",
    "dimension": "preferred_source",
    "edition": "first_non_null",
    "estimate_price": "preferred_source",
    "realized_price": "preferred_source",
    "lot": "keep_master",
    "auction_sale_organization": "preferred_source",
    "sale_date": "keep_master",
    "category": "keep_master",
    "auction_sale_title": "preferred_source",
    "location": "preferred_source",
    "converted_dimension": "preferred_source",
}

KEY_COLUMNS = ["artfacts_artist_id", "lot", "sale_date"]


def _master_preferred() -> Column:
    return F.coalesce(F.col("m.record_source") == F.lit(PREFERRED_SOURCE), F.lit(False))


def merged_column(name: str) -> Column:
    """The merged value of one canonical column of a pair with structs ``m`` and ``i``."""
    m, i = F.col(f"m.{name}"), F.col(f"i.{name}")
    rule = MERGE_RULES[name]
    if rule == "preferred_source":
        out = F.when(_master_preferred(), F.coalesce(m, i)).otherwise(i)
    elif rule == "provenance":
        out = F.when(_master_preferred(), m).otherwise(i)
    elif rule == "first_non_null":
        out = F.coalesce(m, i)
    else:
        out = m
    return out.alias(name)


def merge_pairs(pairs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merged rows of matching pairs: the master's keys plus the merged ``columns`` (default all)."""
    if columns is None:
        return pairs.select([merged_column(c) for c in CANONICAL_COLUMNS])
    return pairs.select([merged_column(c) for c in KEY_COLUMNS + [c for c in columns if c not in KEY_COLUMNS]])


def merged_or_new(pairs: DataFrame) -> DataFrame:
    """Merged rows of matching pairs, and incoming rows without a pair as they are."""
    # Every master row of a pair has an artist id.
    new = F.col("m.artfacts_artist_id").isNull()
    return pairs.select([F.when(new, F.col(f"i.{c}")).otherwise(merged_column(c)).alias(c) for c in CANONICAL_COLUMNS])


PREFERRED_SOURCE_COLUMNS = [c for c, r in MERGE_RULES.items() if r == "preferred_source"]
PROVENANCE_COLUMNS = [c for c, r in MERGE_RULES.items() if r == "provenance"]
FIRST_NON_NULL_COLUMNS = [c for c, r in MERGE_RULES.items() if r == "first_non_null"]
KEEP_MASTER_COLUMNS = [c for c, r in MERGE_RULES.items() if r == "keep_master"]


def upsert(master: DataFrame, incoming: DataFrame, matcher: Matcher | None = None) -> DataFrame:
    """The new master: unmatched master rows, one merged row per matching pair, new incoming rows.

    New rows are found against the master before this batch. Duplicates are kept
    on every side, so the row count is unmatched + pairs + new.
    """
    mt = matcher or Matcher(master, incoming)
    return mt.unmatched_master().unionByName(merged_or_new(mt.pairs(with_new=True)))


def replace_matching(master: DataFrame, incoming: DataFrame, matcher: Matcher | None = None) -> DataFrame:
    """The master with matched rows replaced by their merged rows; new rows not yet added."""
    mt = matcher or Matcher(master, incoming)
    return mt.unmatched_master().unionByName(merge_pairs(mt.pairs()))

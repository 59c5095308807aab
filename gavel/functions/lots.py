"""Lot labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.text import _col


def normalize_lots(c: str | Column) -> Column:
    """All ASCII digits of a lot label in order (leading zeros kept); NULL when none.

    ``Lot 12A`` gives ``12`` and ``12-14`` gives ``1214``.
    """
    return F.nullif(F.regexp_replace(_col(c), "[^0-9]", ""), F.lit(""))

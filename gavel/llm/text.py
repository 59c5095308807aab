"""Word patterns and small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: str | Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))

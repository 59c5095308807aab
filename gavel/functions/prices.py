"""Price texts: the stored US$ layout and numeric bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.text import _col

# An amount in a feed price: one to three digits, then every ",ddd" group.
FEED_AMOUNT = r"[0-9]{1,3}(?:,[0-9]{3})*"

# An amount in a stored US$ price: a digit, digits and commas, optional decimals.
STORED_AMOUNT = r"[0-9][0-9,]*(?:\.[0-9]+)?"


def normalize_prices(c: str | Column) -> Column:
    """Rewrite a price text as ``US$a - US$b``: every amount found, prefixed, joined.

    Amounts are taken left to right without overlap; text without an amount is
    returned unchanged and NULL stays NULL. No currency is converted, and an
    ungrouped number is read in groups of at most three digits, as the stored
    layout always has been (``1500`` gives ``US$150 - US$0``).
    """
    c = _col(c)
    amounts = F.regexp_extract_all(c, F.lit(FEED_AMOUNT), 0)
    rewritten = F.array_join(F.transform(amounts, lambda a: F.concat(F.lit("US$"), a)), " - ")
    return F.when(F.size(amounts) > 0, rewritten).otherwise(c)


def stored_amounts(c: str | Column) -> Column:
    """Numeric amounts (decimal(18,2)) of a stored price; empty unless it holds ``US$``."""
    c = _col(c)
    found = F.regexp_extract_all(c, F.lit(STORED_AMOUNT), 0)
    as_numbers = F.transform(
        found, lambda a: F.regexp_replace(a, ",", "").try_cast("decimal(38,10)").try_cast("decimal(18,2)")
    )
    return F.when(F.contains(c, F.lit("US$")), as_numbers).otherwise(F.array().cast("array<decimal(18,2)>"))


def price_low(c: str | Column) -> Column:
    """First amount of a stored US$ price, else NULL."""
    return F.get(stored_amounts(c), 0)


def price_high(c: str | Column) -> Column:
    """Last amount of a stored US$ price (the only one when single), else NULL."""
    arr = stored_amounts(c)
    return F.get(arr, F.size(arr) - 1)

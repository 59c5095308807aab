"""Sale dates: the three accepted feed formats and date ranges.

Accepted single-date formats (trailing spaces ignored, leading spaces not):

* ``yyyy-MM-ddTHH:mm:ss.S[S[S]]Z`` with a literal ``Z``; the time is checked and
  dropped, and no time zone shift happens;
* ``dd MMM yyyy``;
* ``MMM dd, yyyy``.

``dd`` is exactly two digits and ``MMM`` an English three-letter month
abbreviation in any letter case. Only real calendar dates parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.text import _col

# Whole-text patterns of the three formats; the year 0000 does not exist.
ISO_TIMESTAMP = r"\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{1,3}Z\z"
DAY_MONTH_YEAR = r"\A([0-9]{2}) ([A-Za-z]{3}) (?!0000)([0-9]{4})\z"
MONTH_DAY_YEAR = r"\A([A-Za-z]{3}) ([0-9]{2}), (?!0000)([0-9]{4})\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

RANGE_SEPARATOR = " - "


def iso_date(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL unless the whole text is a real date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_sale_date(c: str | Column) -> Column:
    """Parse one sale-date text in any accepted format; NULL when it does not parse.

    Each format is recognised by its whole-text pattern, rewritten to a
    year-month-day text and parsed by Spark, which rejects impossible dates and
    reads English month abbreviations in any letter case.
    """
    t = F.rtrim(_col(c))
    return (F.when(t.rlike(ISO_TIMESTAMP),
                   F.try_to_date(F.regexp_replace(t, ISO_TIMESTAMP, "$1-$2-$3"), "yyyy-MM-dd"))
            .when(t.rlike(DAY_MONTH_YEAR),
                  F.try_to_date(F.regexp_replace(t, DAY_MONTH_YEAR, "$3-$2-$1"), "yyyy-MMM-dd"))
            .when(t.rlike(MONTH_DAY_YEAR),
                  F.try_to_date(F.regexp_replace(t, MONTH_DAY_YEAR, "$3-$1-$2"), "yyyy-MMM-dd")))


def sale_date_rejected(c: str | Column) -> Column:
    """True when a single sale-date text is present but does not parse."""
    c = _col(c)
    return c.isNotNull() & parse_sale_date(c).isNull()


def range_parts(c: str | Column) -> tuple[Column, Column]:
    """The start text and the end text (NULL when absent or blank) of a sale-date range."""
    parts = F.split(_col(c), RANGE_SEPARATOR, -1)
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    second = F.when(second.isNull() | (F.rtrim(second) == F.lit("")), F.lit(None)).otherwise(second)
    return first, second


def range_date_parts(c: str | Column) -> Column:
    """A struct of the parsed start (``start``), parsed end (``end``) and whether an end is given.

    Each part is parsed once here; ``resolve_parts`` and ``parts_rejected``
    derive the result and the reject flag from the struct.
    """
    first, second = range_parts(c)
    return F.struct(parse_sale_date(first).alias("start"), parse_sale_date(second).alias("end"),
                    second.isNotNull().alias("has_end"))


def _parts_ok(parts: Column) -> Column:
    return parts["start"].isNotNull() & (~parts["has_end"] | parts["end"].isNotNull())


def resolve_parts(parts: Column) -> Column:
    """The resolved sale date of a ``range_date_parts`` struct."""
    return F.when(_parts_ok(parts), F.coalesce(parts["end"], parts["start"]))


def parts_rejected(text: Column, parts: Column) -> Column:
    """Whether a present sale-date text fails, given its ``range_date_parts`` struct."""
    return text.isNotNull() & ~_parts_ok(parts)


def resolve_sale_date(c: str | Column) -> Column:
    """The last day of a sale from a date or ``start - end`` range text.

    The text is split on ``" - "``; parts after the second are ignored and a
    blank second part counts as absent. Every used part must parse, the start
    too, even though the end is what is returned. NULL when anything fails.
    """
    return resolve_parts(range_date_parts(c))


def sale_date_range_rejected(c: str | Column) -> Column:
    """True when a sale-date text is present but a used part of it does not parse."""
    c = _col(c)
    return parts_rejected(c, range_date_parts(c))

"""Artwork sizes: the metric size text and its numeric reading in centimetres.

A measurement in free size text is a number, then one or two more numbers each
after ``x``, ``×`` or ``by`` (spaces around optional), then optional spaces and
the unit ``cm``, ``mm`` or ``m`` ending at a word boundary (any Unicode letter or
digit right after the unit continues the word, so ``50 x 70 cmø`` has no
measurement). Numbers are ASCII digits with an optional period or comma and
digits. Units are case-sensitive and not converted; inches are not read.

The stored size text is ``<label><a> x <b>[ x <c>]<unit>`` for the last
measurement of the text. The label is the run of ASCII letters, spaces,
apostrophes and periods that starts at the first letter or digit of the text
(when the size is the first measurement) or right after the previous measurement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.text import _col

NUMBER = r"[0-9]+(?:[.,][0-9]+)?"
SEPARATOR = r" *(?:x|×|by) *"
MEASUREMENT = rf"{NUMBER}(?:{SEPARATOR}{NUMBER}){{1,2}} *(?:cm|mm|m)(?![\p{{L}}\p{{N}}_])"
UNIT_AT_END = r"(cm|mm|m)\z"
LABEL_RUN = r"\A([A-Za-z' .]*)"
LEADING_LABEL_RUN = r"\A[^\p{L}\p{N}]*([A-Za-z' .]*)"

# A stored size text: optional label, two or three numbers joined by " x ", unit.
STORED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
STORED_SIZE = rf"(?s)\A.*?({STORED_NUMBER}) x ({STORED_NUMBER})(?: x ({STORED_NUMBER}))?(cm|mm|m)\z"

# Centimetres per unit.
CM_PER_UNIT = {"mm": "0.1", "cm": "1", "m": "100"}


def extract_dimensions(c: str | Column) -> Column:
    """The last metric measurement of a size text as ``label + 'a x b[ x c]' + unit``.

    NULL when the text holds no metric measurement.
    """
    c = _col(c)
    found = F.regexp_extract_all(c, F.lit(MEASUREMENT), 0)
    n = F.size(found)
    last = F.element_at(found, -1)
    pieces = F.split(c, MEASUREMENT, -1)
    label = F.when(
        n == 1, F.regexp_extract(F.get(pieces, 0), LEADING_LABEL_RUN, 1)
    ).otherwise(F.regexp_extract(F.get(pieces, n - 1), LABEL_RUN, 1))
    numbers = F.transform(
        F.regexp_extract_all(last, F.lit(NUMBER), 0), lambda x: F.translate(x, ",", ".")
    )
    unit = F.regexp_extract(last, UNIT_AT_END, 1)
    text = F.trim(F.concat(label, F.array_join(numbers, " x "), unit))
    return F.when(n > 0, text)


def _to_cm(number: Column, unit: Column) -> Column:
    factor = (F.when(unit == "mm", F.lit(CM_PER_UNIT["mm"]))
              .when(unit == "m", F.lit(CM_PER_UNIT["m"]))
              .otherwise(F.lit(CM_PER_UNIT["cm"]))).cast("decimal(10,1)")
    exact = number.try_cast("decimal(28,6)") * factor
    return F.when(number != F.lit(""), exact.cast("double"))


def size_in_cm(c: str | Column) -> tuple[Column, Column, Column]:
    """Height, width and depth in centimetres of a stored size text such as ``Sheet40 x 50cm``.

    The text must end in the measurement; anything before it is a label. Depth is
    NULL for two numbers, and all three are NULL when the text does not fit.
    """
    c = _col(c)
    unit = F.regexp_extract(c, STORED_SIZE, 4)
    fits = c.rlike(STORED_SIZE)
    h = F.when(fits, _to_cm(F.regexp_extract(c, STORED_SIZE, 1), unit))
    w = F.when(fits, _to_cm(F.regexp_extract(c, STORED_SIZE, 2), unit))
    d = F.when(fits, _to_cm(F.regexp_extract(c, STORED_SIZE, 3), unit))
    return h, w, d

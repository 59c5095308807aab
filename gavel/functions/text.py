"""Text helpers shared by the cleaning and matching jobs.

All of them return Spark Column expressions, so they run inside the JVM and take
part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """NULL for SQL NULL, the empty text and the exact lower-case text ``null``."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")) | (c == F.lit("null")), F.lit(None)).otherwise(c)


def tokens(c: str | Column) -> Column:
    """The set of lower-cased tokens of a text as a distinct array; empty for NULL.

    Runs are found in the original text and lower-cased afterwards, so case
    folding can never split or join a run.
    """
    runs = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.array_distinct(F.transform(runs, lambda t: F.lower(t)))


def token_key(token_array: str | Column) -> Column:
    """A canonical text for a token set: its tokens sorted by code point, space-joined.

    Tokens never contain spaces, so two sets are equal exactly when their keys are.
    The empty set gives the empty text.
    """
    return F.array_join(F.array_sort(_col(token_array)), " ")


def contains_all(a_tokens: str | Column, b_tokens: str | Column) -> Column:
    """One-way fuzzy containment: every token of ``b`` is in ``a``.

    When ``b`` has no token it holds only if ``a`` has none either, so a blank
    value never matches a filled one.
    """
    a, b = _col(a_tokens), _col(b_tokens)
    return F.when(F.size(b) == 0, F.size(a) == 0).otherwise(F.size(F.array_except(b, a)) == 0)


def probe_token(token_array: str | Column) -> Column:
    """One token of a set chosen as its join probe: the longest, ties by code point.

    Longer tokens tend to be rarer, which keeps candidate groups small. The
    empty set probes with the empty text, which only an empty set carries.
    """
    arr = _col(token_array)
    by_length = F.array_sort(
        F.transform(arr, lambda t: F.struct((-F.length(t)).alias("neg_len"), t.alias("tok")))
    )
    return F.when(F.size(arr) == 0, F.lit("")).otherwise(by_length.getItem(0).getField("tok"))


def probe_tokens(token_array: str | Column) -> Column:
    """Every token a set can be probed with: its tokens, or the empty text when empty."""
    arr = _col(token_array)
    return F.when(F.size(arr) == 0, F.array(F.lit(""))).otherwise(arr)

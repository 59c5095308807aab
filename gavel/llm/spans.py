"""Spans of a text, ``struct<start, end, kind>`` in code points with the end exclusive, as plain columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# Matches that are placed one after the other.
CHUNK = 256


def _given(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function refers to it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, kind, found>>``.

    ``found`` is the text of a group. Positions are sums of the lengths of the matches and of what lies between.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), found.alias("found"))
    empty = F.array().cast("array<struct<start: int, end: int, kind: int, found: string>>")

    def add(done: Column, part: Column, begin: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], begin) + F.length(part["gap"])
        return F.array_append(done, F.struct(
            start.alias("start"), (start + F.length(part["whole"])).alias("end"), F.lit(kind).alias("kind"), part["found"].alias("found")))

    def chunked(given: Column) -> Column:
        count = F.size(given)
        return F.transform(F.sequence(F.lit(0), F.floor((count - 1) / CHUNK).cast("int")), lambda c: F.slice(given, c * CHUNK + 1, CHUNK))

    def placed(chunks: Column) -> Column:
        begins = F.aggregate(chunks, F.array(F.lit(0)), lambda done, chunk: F.array_append(done, F.aggregate(
            chunk, F.element_at(done, -1), lambda n, part: n + F.length(part["gap"]) + F.length(part["whole"]))))
        return F.flatten(_given(begins, lambda known: F.transform(
            chunks, lambda chunk, k: F.aggregate(chunk, empty, lambda done, part: add(done, part, F.get(known, k))))))

    # Appending copies an array, so matches are placed within chunks, and each chunk begins where the last one ended.
    # The last part is what follows the last match.
    found_parts = F.filter(parts, lambda part: part["whole"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), _given(_given(found_parts, chunked), placed)).otherwise(empty)


def written(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas; ``kind`` indexes ``kinds``."""
    names = F.array(*[F.lit(k) for k in kinds])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

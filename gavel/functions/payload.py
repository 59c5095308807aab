"""Message keys and JSON payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.functions.text import _col

PAYLOAD_TYPE = "map<string,string>"

# Bytes read as Latin-1: valid UTF-8 sequences, then one byte that is part of none.
STRAY_BYTE = (r"\G((?:[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
              r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
              r"|\xF4[\x80-\x8F][\x80-\xBF]{2})*+)[\x80-\xFF]")
# The UTF-8 bytes of U+FFFD, read as Latin-1.
REPLACEMENT = "\u00EF\u00BF\u00BD"

# Numbers that a JSON reader would write differently, after a key's closing quote and a colon (a time inside a
# string has no quote there), and every number outside strings.
SPECIAL_NUMBER = r'"\s*:\s*-?(?:[0-9]+[.eE]|0)'
BARE_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
NUMBER_TEXT = r"\A-?[0-9][0-9.eE+-]*\z"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A key made only of ASCII digits (a trailing line feed does not count).
NUMERIC_KEY = r"\A[0-9]+\z"

# An artist id: optional minus sign and ASCII digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def decode_utf8(c: str | Column) -> Column:
    """Bytes as UTF-8 text; each byte that is not part of a valid UTF-8 sequence becomes U+FFFD."""
    text = _col(c).cast("string")
    latin = F.regexp_replace(F.decode(_col(c).cast("binary"), "ISO-8859-1"), STRAY_BYTE, f"$1{REPLACEMENT}")
    return F.when(text.isNull() | F.is_valid_utf8(text), text).otherwise(F.encode(latin, "ISO-8859-1").cast("string"))


def is_numeric_key(c: str | Column) -> Column:
    """True when a key consists only of the ASCII digits 0-9 (the empty key is not)."""
    return _col(c).rlike(NUMERIC_KEY)


def _given(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function refers to it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _only_object(c: Column) -> Column:
    """The map of a text that is exactly one JSON object.

    The text is read as the first of two array elements, so that anything after the object shows.
    """
    both = F.from_json(F.concat(F.lit("["), c, F.lit(",{}]")), f"array<{PAYLOAD_TYPE}>", STRICT_JSON)
    return _given(both, lambda b: F.when(F.size(b) == 2, F.get(b, F.lit(0))))


def parse_payload(c: str | Column) -> Column:
    """A JSON object text as a map of its top-level keys to their values as text.

    Strings give their text with escapes resolved, numbers and booleans their JSON
    text as written, arrays and objects their JSON text and JSON null gives NULL.
    Text that is not one valid JSON object gives NULL.
    """
    c = _col(c)
    # A second copy with its numbers in quotes keeps them as written; few texts need it.
    quoted = _only_object(F.when(c.rlike(SPECIAL_NUMBER), F.regexp_replace(c, BARE_NUMBER, '$1"$2"')))
    return _given(_only_object(c), lambda payload: F.when(c.rlike(SPECIAL_NUMBER), F.map_zip_with(
        payload, quoted, lambda _k, v, q: F.when(q.rlike(NUMBER_TEXT), q).otherwise(v))).otherwise(payload))


def clean_values(c: str | Column) -> Column:
    """Missing payload values (NULL, empty, the text ``null``) become NULL; others lose line feeds."""
    return F.transform_values(
        _col(c),
        lambda _k, v: F.when(v.isNull() | (v == F.lit("")) | (v == F.lit("null")), F.lit(None))
        .otherwise(F.replace(v, F.lit("\n"), F.lit(""))),
    )


def artist_id(c: str | Column) -> Column:
    """An artist id text as a 32-bit integer; NULL unless it is ``-?digits`` in range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))

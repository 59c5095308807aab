"""Column expressions for cleaning and matching auction records.

Each function takes and returns a Spark Column, so callers compose them inside
ordinary ``select`` / ``withColumn`` calls and the work stays in the JVM.
"""

from gavel.functions.dates import iso_date, parse_sale_date, resolve_sale_date, sale_date_range_rejected, sale_date_rejected
from gavel.functions.dimensions import extract_dimensions, size_in_cm
from gavel.functions.lots import normalize_lots
from gavel.functions.payload import artist_id, clean_values, decode_utf8, is_numeric_key, parse_payload
from gavel.functions.prices import normalize_prices, price_high, price_low
from gavel.functions.text import contains_all, missing_to_null, probe_token, probe_tokens, token_key, tokens

__all__ = [
    "artist_id", "clean_values", "contains_all", "decode_utf8", "extract_dimensions", "is_numeric_key",
    "iso_date", "missing_to_null", "normalize_lots", "normalize_prices", "parse_payload", "parse_sale_date",
    "price_high", "price_low", "probe_token", "probe_tokens", "resolve_sale_date", "sale_date_range_rejected",
    "sale_date_rejected", "size_in_cm", "token_key", "tokens",
]

"""Expected-result statements in DuckDB SQL for the jobs in ``table_jobs``.

Each statement restates what a job returns in plain SQL, over the tables
registered as views under their own names (``auction_messages``,
``merged_auction_record``, ``incoming_auction_record``, ``ingest_offsets``). The
test suite runs each statement with DuckDB and compares its rows with the Spark
job's; they are a second, independent formulation, not the implementation.
Jobs whose result is an estimate, a sample or a table written elsewhere have no
statement here.
"""

from __future__ import annotations

_TEXT_COLUMNS = [
    "record_source", "source_artist_id", "artfacts_artist_name", "title", "artwork_created_date", "medium",
    "dimension", "edition", "estimate_price", "realized_price", "lot", "auction_sale_organization", "category",
    "auction_sale_title", "location", "converted_dimension",
]
_ALL = ("record_source, artfacts_artist_id, source_artist_id, artfacts_artist_name, title, artwork_created_date, "
        "medium, dimension, edition, estimate_price, realized_price, lot, auction_sale_organization, sale_date, "
        "category, auction_sale_title, location, converted_dimension")


def _typed(table: str) -> str:
    cols = []
    for c in _ALL.split(", "):
        if c in _TEXT_COLUMNS:
            cols.append(f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} = 'null' THEN NULL ELSE {c} END AS {c}")
        elif c == "sale_date":
            cols.append("CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                        "THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date")
        else:
            cols.append(f"CAST({c} AS INTEGER) AS {c}")
    return f"SELECT {', '.join(cols)} FROM {table}"


def _tok(expr: str) -> str:
    return (f"list_distinct(list_transform(regexp_extract_all(coalesce({expr}, ''), '[\\p{{L}}\\p{{N}}]+'), "
            f"lambda t: lower(t)))")


def _contains(a: str, b: str) -> str:
    return f"(CASE WHEN len({b}) = 0 THEN len({a}) = 0 ELSE list_has_all({a}, {b}) END)"


def _with_tokens(source: str) -> str:
    return (f"SELECT *, {_tok('auction_sale_organization')} AS org_t, {_tok('auction_sale_title')} AS title_t "
            f"FROM ({source})")


# The typed master and batch, each row with its house and sale-title token lists.
TYPED_TABLES = f"""
master AS ({_with_tokens(_typed('merged_auction_record'))}),
incoming AS ({_with_tokens(_typed('incoming_auction_record'))})
"""

# A master row m matching an incoming row i.
MATCH = ("m.artfacts_artist_id = i.artfacts_artist_id AND m.lot IS NOT DISTINCT FROM i.lot "
         "AND m.sale_date IS NOT DISTINCT FROM i.sale_date "
         f"AND {_contains('m.org_t', 'i.org_t')} AND {_contains('m.title_t', 'i.title_t')}")

_PREF = "coalesce(m.record_source = 'artsy', false)"


def _merged(c: str) -> str:
    if c in ("record_source", "source_artist_id"):
        return f"CASE WHEN {_PREF} THEN m.{c} ELSE i.{c} END AS {c}"
    if c == "edition":
        return "coalesce(m.edition, i.edition) AS edition"
    if c in ("artfacts_artist_id", "lot", "sale_date", "category"):
        return f"m.{c} AS {c}"
    return f"CASE WHEN {_PREF} THEN coalesce(m.{c}, i.{c}) ELSE i.{c} END AS {c}"


MERGED_COLUMNS = ", ".join(_merged(c) for c in _ALL.split(", "))

TYPED_BATCH = f"WITH {TYPED_TABLES} SELECT {_ALL} FROM incoming"

MATCHING_PAIRS = f"""WITH {TYPED_TABLES}
SELECT m.artfacts_artist_id, m.lot, m.sale_date,
       m.record_source AS master_source, m.auction_sale_organization AS master_organization,
       m.auction_sale_title AS master_sale_title,
       i.record_source AS incoming_source, i.auction_sale_organization AS incoming_organization,
       i.auction_sale_title AS incoming_sale_title
FROM master m JOIN incoming i ON {MATCH}"""

UNMATCHED_MASTER_ROWS = f"""WITH {TYPED_TABLES}
SELECT {_ALL} FROM master m WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE {MATCH})"""

NEW_INCOMING_ROWS = f"""WITH {TYPED_TABLES}
SELECT {_ALL} FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM master m WHERE {MATCH})"""


def _merge_subset(cols: list[str]) -> str:
    keys = ["artfacts_artist_id", "lot", "sale_date"]
    return ", ".join(_merged(c) for c in keys + [c for c in cols if c not in keys])


MERGED_DESCRIPTIVE_COLUMNS = f"""WITH {TYPED_TABLES}
SELECT {_merge_subset(['artfacts_artist_name', 'title', 'artwork_created_date', 'medium', 'dimension',
                       'estimate_price', 'realized_price', 'auction_sale_organization', 'auction_sale_title',
                       'location', 'converted_dimension'])}
FROM master m JOIN incoming i ON {MATCH}"""

MERGED_PROVENANCE = f"""WITH {TYPED_TABLES}
SELECT {_merge_subset(['record_source', 'source_artist_id'])} FROM master m JOIN incoming i ON {MATCH}"""

MERGED_EDITION = f"""WITH {TYPED_TABLES}
SELECT {_merge_subset(['edition'])} FROM master m JOIN incoming i ON {MATCH}"""

MASTER_KEYS_AND_CATEGORY = f"""WITH {TYPED_TABLES}
SELECT {_merge_subset(['category'])} FROM master m JOIN incoming i ON {MATCH}"""

_UPSERT_BODY = f"""
SELECT {_ALL} FROM master m WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE {MATCH})
UNION ALL
SELECT {MERGED_COLUMNS} FROM master m JOIN incoming i ON {MATCH}
UNION ALL
SELECT {_ALL} FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM master m WHERE {MATCH})"""

UPSERTED_MASTER = f"WITH {TYPED_TABLES} {_UPSERT_BODY}"

UPSERTED_MASTER_AS_TEXT = f"""WITH {TYPED_TABLES}, upserted AS ({_UPSERT_BODY})
SELECT {', '.join(
    "coalesce(lot, '') AS lot" if c == 'lot' else
    "coalesce(strftime(sale_date, '%Y-%m-%d'), 'null') AS sale_date" if c == 'sale_date' else
    'artfacts_artist_id' if c == 'artfacts_artist_id' else
    f"coalesce({c}, 'null') AS {c}" for c in _ALL.split(', '))}
FROM upserted"""

FUZZY_TEST_ON_CANDIDATES = f"""WITH {TYPED_TABLES}
SELECT m.artfacts_artist_id, m.lot, m.sale_date,
       m.auction_sale_organization AS master_organization, i.auction_sale_organization AS incoming_organization,
       {_contains('m.org_t', 'i.org_t')} AS organization_contained,
       m.auction_sale_title AS master_sale_title, i.auction_sale_title AS incoming_sale_title,
       {_contains('m.title_t', 'i.title_t')} AS sale_title_contained
FROM master m JOIN incoming i
  ON m.artfacts_artist_id = i.artfacts_artist_id AND m.lot IS NOT DISTINCT FROM i.lot
 AND m.sale_date IS NOT DISTINCT FROM i.sale_date"""

UPSERT_COUNTS = f"""WITH {TYPED_TABLES},
pairs AS (SELECT m.rid AS mid, i.rid AS iid
          FROM (SELECT *, row_number() OVER () AS rid FROM master) m
          JOIN (SELECT *, row_number() OVER () AS rid FROM incoming) i ON {MATCH}),
c AS (SELECT (SELECT count(*) FROM master) AS master_before,
             (SELECT count(*) FROM incoming) AS incoming,
             (SELECT count(DISTINCT mid) FROM pairs) AS matched_master_rows,
             (SELECT count(DISTINCT iid) FROM pairs) AS matched_incoming_rows,
             (SELECT count(*) FROM pairs) AS matched_pairs)
SELECT master_before, incoming, matched_master_rows, matched_incoming_rows, matched_pairs,
       master_before - matched_master_rows AS untouched_master,
       incoming - matched_incoming_rows AS new_records,
       master_before - matched_master_rows + matched_pairs + incoming - matched_incoming_rows AS master_after
FROM c"""

PAIRS_BY_SOURCE = f"""WITH {TYPED_TABLES}
SELECT m.record_source AS master_source, i.record_source AS incoming_source, count(*) AS pairs
FROM master m JOIN incoming i ON {MATCH} GROUP BY 1, 2"""

CANDIDATE_GROUP_SIZES = f"""WITH {TYPED_TABLES},
gm AS (SELECT artfacts_artist_id, lot, sale_date, count(*) AS n FROM master
       WHERE artfacts_artist_id IS NOT NULL GROUP BY ALL),
gi AS (SELECT artfacts_artist_id, lot, sale_date, count(*) AS n FROM incoming
       WHERE artfacts_artist_id IS NOT NULL GROUP BY ALL),
gp AS (SELECT m.artfacts_artist_id, m.lot, m.sale_date, count(*) AS n
       FROM master m JOIN incoming i ON {MATCH} GROUP BY ALL)
SELECT gm.artfacts_artist_id, gm.lot, gm.sale_date, gm.n AS master_rows, gi.n AS incoming_rows,
       gm.n * gi.n AS candidate_pairs, coalesce(gp.n, 0) AS matching_pairs
FROM gm JOIN gi ON gm.artfacts_artist_id = gi.artfacts_artist_id AND gm.lot IS NOT DISTINCT FROM gi.lot
                AND gm.sale_date IS NOT DISTINCT FROM gi.sale_date
LEFT JOIN gp ON gm.artfacts_artist_id = gp.artfacts_artist_id AND gm.lot IS NOT DISTINCT FROM gp.lot
            AND gm.sale_date IS NOT DISTINCT FROM gp.sale_date"""

FANOUT_HISTOGRAM = f"""WITH {TYPED_TABLES},
mr AS (SELECT *, row_number() OVER () AS rid FROM master),
ir AS (SELECT *, row_number() OVER () AS rid FROM incoming),
mf AS (SELECT m.rid, (SELECT count(*) FROM ir i WHERE {MATCH}) AS matches FROM mr m),
inf AS (SELECT i.rid, (SELECT count(*) FROM mr m WHERE {MATCH}) AS matches FROM ir i)
SELECT 'master' AS side, matches, count(*) AS rows FROM mf GROUP BY matches
UNION ALL
SELECT 'incoming' AS side, matches, count(*) AS rows FROM inf GROUP BY matches"""

DISTINCT_MASTER_ROWS = f"""WITH {TYPED_TABLES}
SELECT {_ALL}, count(*) AS copies FROM master GROUP BY ALL"""

MASTER_PRICE_AMOUNTS = f"""WITH {TYPED_TABLES},
a AS (SELECT record_source, artfacts_artist_id, lot, sale_date, estimate_price, realized_price,
             CASE WHEN contains(estimate_price, 'US$')
                  THEN regexp_extract_all(estimate_price, '[0-9][0-9,]*(?:\\.[0-9]+)?') END AS e,
             CASE WHEN contains(realized_price, 'US$')
                  THEN regexp_extract_all(realized_price, '[0-9][0-9,]*(?:\\.[0-9]+)?') END AS r
      FROM master)
SELECT record_source, artfacts_artist_id, lot, sale_date, estimate_price, realized_price,
       TRY_CAST(replace(e[1], ',', '') AS DECIMAL(18,2)) AS estimate_low_usd,
       TRY_CAST(replace(e[len(e)], ',', '') AS DECIMAL(18,2)) AS estimate_high_usd,
       TRY_CAST(replace(r[1], ',', '') AS DECIMAL(18,2)) AS realized_usd
FROM a"""

_SIZE = "'^.*?([0-9]+(?:\\.[0-9]+)?) x ([0-9]+(?:\\.[0-9]+)?)(?: x ([0-9]+(?:\\.[0-9]+)?))?(cm|mm|m)$'"

MASTER_SIZES_IN_CM = f"""WITH {TYPED_TABLES},
s AS (SELECT converted_dimension, regexp_full_match(converted_dimension, {_SIZE}) AS ok,
             regexp_extract(converted_dimension, {_SIZE}, 1) AS h, regexp_extract(converted_dimension, {_SIZE}, 2) AS w,
             regexp_extract(converted_dimension, {_SIZE}, 3) AS d, regexp_extract(converted_dimension, {_SIZE}, 4) AS u
      FROM master)
SELECT converted_dimension,
       CASE WHEN ok THEN CAST(CAST(h AS DECIMAL(28,6)) * CASE u WHEN 'mm' THEN 0.1 WHEN 'm' THEN 100 ELSE 1 END AS DOUBLE) END AS height_cm,
       CASE WHEN ok THEN CAST(CAST(w AS DECIMAL(28,6)) * CASE u WHEN 'mm' THEN 0.1 WHEN 'm' THEN 100 ELSE 1 END AS DOUBLE) END AS width_cm,
       CASE WHEN ok AND d <> '' THEN CAST(CAST(d AS DECIMAL(28,6)) * CASE u WHEN 'mm' THEN 0.1 WHEN 'm' THEN 100 ELSE 1 END AS DOUBLE) END AS depth_cm
FROM s"""

ARTIST_NAME_CONFLICTS = f"""WITH {TYPED_TABLES}
SELECT artfacts_artist_id, list_sort(list_distinct(list(artfacts_artist_name))) AS names, count(*) AS rows
FROM master WHERE artfacts_artist_id IS NOT NULL GROUP BY artfacts_artist_id
HAVING count(DISTINCT artfacts_artist_name) >= 2"""

HOUSE_SPELLING_GROUPS = f"""WITH {TYPED_TABLES},
t AS (SELECT auction_sale_organization AS text FROM master WHERE auction_sale_organization IS NOT NULL
      UNION ALL
      SELECT auction_sale_organization FROM incoming WHERE auction_sale_organization IS NOT NULL)
SELECT array_to_string(list_sort({_tok('text')}), ' ') AS tokens, list_sort(list_distinct(list(text))) AS variants,
       count(*) AS rows
FROM t GROUP BY 1 HAVING count(DISTINCT text) >= 2"""

BATCH_SELF_MATCHES = f"""WITH {TYPED_TABLES},
d AS (SELECT {_ALL}, org_t, title_t, count(*) AS copies FROM incoming GROUP BY ALL),
r AS (SELECT m.*, (SELECT count(*) FROM incoming i WHERE {MATCH}) - 1 AS partners FROM d m)
SELECT {_ALL}, copies, partners FROM r WHERE partners >= 1"""

ARTIST_MARKET = f"""WITH {TYPED_TABLES},
p AS (SELECT artfacts_artist_id, sale_date,
             CASE WHEN contains(realized_price, 'US$')
                  THEN TRY_CAST(replace(regexp_extract_all(realized_price, '[0-9][0-9,]*(?:\\.[0-9]+)?')[1], ',', '')
                                AS DECIMAL(18,2)) END AS usd
      FROM master WHERE artfacts_artist_id IS NOT NULL)
SELECT artfacts_artist_id, count(*) AS lots, count(usd) AS sold_lots,
       CAST(sum(usd) AS DECIMAL(28,2)) AS realized_total_usd, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date
FROM p GROUP BY artfacts_artist_id"""

REPLACED_MASTER = f"""WITH {TYPED_TABLES}
SELECT {_ALL} FROM master m WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE {MATCH})
UNION ALL
SELECT {MERGED_COLUMNS} FROM master m JOIN incoming i ON {MATCH}"""

UPSERTED_MASTER_BY_YEAR = f"""WITH {TYPED_TABLES}, upserted AS ({_UPSERT_BODY})
SELECT *, CAST(year(sale_date) AS INTEGER) AS sale_year FROM upserted"""

MASTER_CHANGES = f"""WITH {TYPED_TABLES}, upserted AS ({_UPSERT_BODY}),
t AS (SELECT {_ALL}, 1 AS a, 0 AS b FROM master UNION ALL SELECT {_ALL}, 0, 1 FROM upserted),
c AS (SELECT {_ALL}, sum(a) AS a, sum(b) AS b FROM t GROUP BY ALL)
SELECT {_ALL}, CASE WHEN b > a THEN 'added' ELSE 'removed' END AS change, abs(b - a) AS copies
FROM c WHERE a <> b"""

# ---------------------------------------------------------------- the topic

TOPIC_ROWS = """SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM auction_messages"""

PARTITION_SUMMARY = """SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM auction_messages GROUP BY topic, "partition\""""

CONSUMER_LAG = """WITH p AS (
  SELECT m.topic, m."partition", max(m."offset") + 1 AS end_offset,
         count(*) FILTER (WHERE o.next_offset IS NULL OR m."offset" >= o.next_offset) AS pending
  FROM auction_messages m LEFT JOIN ingest_offsets o ON m.topic = o.topic AND m."partition" = o."partition"
  GROUP BY ALL)
SELECT coalesce(p.topic, o.topic) AS topic, CAST(coalesce(p."partition", o."partition") AS INTEGER) AS "partition",
       p.end_offset, o.next_offset, coalesce(p.pending, 0) AS pending
FROM p FULL OUTER JOIN ingest_offsets o ON p.topic = o.topic AND p."partition" = o."partition\""""

LATE_MESSAGES = """WITH w AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM auction_messages)
SELECT "partition", "offset", "timestamp", previous_max,
       epoch_us(previous_max) - epoch_us("timestamp") AS behind_us
FROM w WHERE "timestamp" < previous_max"""

# ---------------------------------------------------------------- the message pipeline

_MUTUALART_KEYS = ["record_source", "artfacts_artist_id", "mutualart_artist_id", "artist_name", "artwork_title",
                   "artwork_date_created", "artwork_medium", "artwork_size", "artwork_edition", "estimate_price",
                   "realized_price", "lot", "auction_venue", "sale_date", "auction_sale"]
_ARTSY_KEYS = ["record_source", "artfacts_artist_id", "artsy_artist_id", "artfacts_artist_name", "title",
               "created_year", "medium", "dimension", "estimate_price", "realized_price", "lot_number",
               "organization", "sale_date", "sale_title", "location"]
_ALL_KEYS = sorted(set(_MUTUALART_KEYS) | set(_ARTSY_KEYS))


def _f(key: str) -> str:
    """The cleaned text of a payload key."""
    return f"f_{key}"


def _has_all(keys: list[str]) -> str:
    return " AND ".join(f"list_contains(jkeys, '{k}')" for k in keys)


_RAW = ", ".join(f"json_extract_string(jv, '$.\"{k}\"') AS r_{k}" for k in _ALL_KEYS)
_CLEAN = ", ".join(f"CASE WHEN r_{k} IS NULL OR r_{k} = '' OR r_{k} = 'null' THEN NULL "
                   f"ELSE replace(r_{k}, chr(10), '') END AS {_f(k)}" for k in _ALL_KEYS)

# Kept messages with each known payload key's cleaned text; obj says whether the
# value is a JSON object. Values that are not valid UTF-8 count as not JSON.
PARSED_MESSAGES = f"""
decoded AS (SELECT topic, "partition", "offset", "timestamp", try(decode(key)) AS k, try(decode(value)) AS v
            FROM auction_messages),
kept AS (SELECT * FROM decoded WHERE k IS NOT NULL AND NOT regexp_full_match(k, '[0-9]+')),
parsed AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) AS obj FROM kept),
objects AS (SELECT *, CASE WHEN obj THEN v END AS jv FROM parsed),
raw AS (SELECT *, json_keys(jv) AS jkeys, {_RAW} FROM objects),
cleaned AS (SELECT *, {_CLEAN} FROM raw)"""

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _date_of(part: str) -> str:
    """One date text (trailing spaces ignored) in any accepted format, as a DATE or NULL."""
    t = f"rtrim({part}, ' ')"
    iso = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{1,3}Z'"
    dmy = "'[0-9]{2} [A-Za-z]{3} [0-9]{4}'"
    mdy = "'[A-Za-z]{3} [0-9]{2}, [0-9]{4}'"

    def ymd(y: str, m: str, d: str) -> str:
        return (f"CASE WHEN {y} <> '0000' THEN CAST(try_strptime({y} || '-' || {m} || '-' || {d}, '%Y-%m-%d') "
                f"AS DATE) END")

    def month(txt: str) -> str:
        return f"lpad(CAST(list_position({_MONTHS}, lower({txt})) AS VARCHAR), 2, '0')"

    return (f"(CASE WHEN regexp_full_match({t}, {iso}) THEN {ymd(f'substr({t}, 1, 4)', f'substr({t}, 6, 2)', f'substr({t}, 9, 2)')} "
            f"WHEN regexp_full_match({t}, {dmy}) THEN {ymd(f'substr({t}, 8, 4)', month(f'substr({t}, 4, 3)'), f'substr({t}, 1, 2)')} "
            f"WHEN regexp_full_match({t}, {mdy}) THEN {ymd(f'substr({t}, 9, 4)', month(f'substr({t}, 1, 3)'), f'substr({t}, 5, 2)')} "
            f"END)")


def _range(text: str) -> tuple[str, str]:
    """(resolved date, rejected) of a sale-date or range text."""
    parts = f"string_split({text}, ' - ')"
    first = f"{parts}[1]"
    second = f"(CASE WHEN len({parts}) >= 2 AND rtrim({parts}[2], ' ') <> '' THEN {parts}[2] END)"
    ok = f"({_date_of(first)} IS NOT NULL AND ({second} IS NULL OR {_date_of(second)} IS NOT NULL))"
    return (f"CASE WHEN {ok} THEN coalesce({_date_of(second)}, {_date_of(first)}) END",
            f"({text} IS NOT NULL AND NOT {ok})")


def _prices(text: str) -> str:
    found = f"regexp_extract_all({text}, '[0-9]{{1,3}}(?:,[0-9]{{3}})*')"
    return (f"CASE WHEN len({found}) > 0 THEN array_to_string(list_transform({found}, lambda x: 'US$' || x), ' - ') "
            f"ELSE {text} END")


def _lot(text: str) -> str:
    return f"nullif(regexp_replace({text}, '[^0-9]', '', 'g'), '')"


# A measurement. RE2's \b only knows ASCII, so the end of the unit is matched by
# consuming one character that is not a Unicode letter, digit or underscore (or
# the end of the text); that character is cut from the match and given back to
# the text that follows it.
_MEAS = "'[0-9]+(?:[.,][0-9]+)?(?: *(?:x|×|by) *[0-9]+(?:[.,][0-9]+)?){1,2} *(?:cm|mm|m)(?:[^\\p{L}\\p{Nd}_]|$)'"
_NOT_WORD_AT_END = "'[^\\p{L}\\p{Nd}_]$'"


def _size(text: str) -> str:
    raw = f"regexp_extract_all({text}, {_MEAS})"
    found = f"list_transform({raw}, lambda x: regexp_replace(x, {_NOT_WORD_AT_END}, ''))"
    pieces = f"regexp_split_to_array({text}, {_MEAS})"
    n = f"len({raw})"
    last = f"{found}[{n}]"
    after_previous = f"regexp_extract({raw}[{n} - 1], '([^\\p{{L}}\\p{{Nd}}_]?)$', 1) || {pieces}[{n}]"
    label = (f"CASE WHEN {n} = 1 THEN regexp_extract({pieces}[1], '^[^\\p{{L}}\\p{{N}}]*([A-Za-z'' .]*)', 1) "
             f"ELSE regexp_extract({after_previous}, '^([A-Za-z'' .]*)', 1) END")
    nums = (f"array_to_string(list_transform(regexp_extract_all({last}, '[0-9]+(?:[.,][0-9]+)?'), "
            f"lambda x: replace(x, ',', '.')), ' x ')")
    unit = f"regexp_extract({last}, '(cm|mm|m)$', 1)"
    return f"CASE WHEN {n} > 0 THEN trim({label} || {nums} || {unit}) END"


_ROUTE = f"""CASE WHEN NOT obj THEN 'bad_json'
     WHEN {_f('record_source')} IS NULL OR {_f('record_source')} NOT IN ('mutualart', 'artsy') THEN 'unknown_source'
     WHEN ({_f('record_source')} = 'mutualart' AND NOT ({_has_all(_MUTUALART_KEYS)}))
       OR ({_f('record_source')} = 'artsy' AND NOT ({_has_all(_ARTSY_KEYS)})) THEN 'missing_field'
     WHEN NOT coalesce(regexp_full_match({_f('artfacts_artist_id')}, '-?[0-9]+'), false)
       OR TRY_CAST({_f('artfacts_artist_id')} AS INTEGER) IS NULL THEN 'bad_artist_id'
     WHEN {_range(_f('sale_date'))[1]} THEN 'bad_date'
     ELSE {_f('record_source')} END"""


def _vendor(m: str, a: str) -> str:
    return f"CASE WHEN {_f('record_source')} = 'mutualart' THEN {m} ELSE {a} END"


_CANONICAL = {
    "record_source": _f("record_source"),
    "artfacts_artist_id": f"TRY_CAST({_f('artfacts_artist_id')} AS INTEGER)",
    "source_artist_id": _vendor(_f("mutualart_artist_id"), _f("artsy_artist_id")),
    "artfacts_artist_name": _vendor(_f("artist_name"), _f("artfacts_artist_name")),
    "title": _vendor(_f("artwork_title"), _f("title")),
    "artwork_created_date": _vendor(_f("artwork_date_created"), _f("created_year")),
    "medium": _vendor(_f("artwork_medium"), _f("medium")),
    "dimension": _vendor(_f("artwork_size"), _f("dimension")),
    "edition": _vendor(_f("artwork_edition"), "NULL"),
    "estimate_price": _vendor(_prices(_f("estimate_price")), _f("estimate_price")),
    "realized_price": _vendor(_prices(_f("realized_price")), _f("realized_price")),
    "lot": _vendor(_lot(_f("lot")), _lot(_f("lot_number"))),
    "auction_sale_organization": _vendor(_f("auction_venue"), _f("organization")),
    "sale_date": _range(_f("sale_date"))[0],
    "category": "CAST(NULL AS VARCHAR)",
    "auction_sale_title": _vendor(_f("auction_sale"), _f("sale_title")),
    "location": _vendor("CAST(NULL AS VARCHAR)", _f("location")),
    "converted_dimension": _vendor(_size(_f("artwork_size")), _size(_f("dimension"))),
}
_CANONICAL_SELECT = ", ".join(f"{expr} AS {c}" for c, expr in _CANONICAL.items())

ROUTED_MESSAGES = f"""{PARSED_MESSAGES},
routed AS (SELECT *, {_ROUTE} AS route FROM cleaned),
vendor AS (SELECT * FROM cleaned WHERE obj AND {_f('record_source')} IN ('mutualart', 'artsy')),
mapped AS (SELECT "partition", "offset", "timestamp", topic, {_CANONICAL_SELECT}
           FROM routed WHERE route IN ('mutualart', 'artsy'))"""

MESSAGE_ROUTES = f"""WITH {ROUTED_MESSAGES} SELECT "partition", "offset", route FROM routed"""

VENDOR_PRICES_AS_US = f"""WITH {ROUTED_MESSAGES}
SELECT "partition", "offset", {_prices(_f('estimate_price'))} AS estimate_price,
       {_prices(_f('realized_price'))} AS realized_price FROM vendor"""

VENDOR_LOT_DIGITS = f"""WITH {ROUTED_MESSAGES}
SELECT "partition", "offset", {_vendor(_lot(_f('lot')), _lot(_f('lot_number')))} AS lot FROM vendor"""

VENDOR_SINGLE_DATES = f"""WITH {ROUTED_MESSAGES}
SELECT "partition", "offset", {_date_of(_f('sale_date'))} AS sale_date,
       ({_f('sale_date')} IS NOT NULL AND {_date_of(_f('sale_date'))} IS NULL) AS rejected FROM vendor"""

VENDOR_RESOLVED_DATES = f"""WITH {ROUTED_MESSAGES}
SELECT "partition", "offset", {_range(_f('sale_date'))[0]} AS sale_date, {_range(_f('sale_date'))[1]} AS rejected
FROM vendor"""

VENDOR_METRIC_SIZES = f"""WITH {ROUTED_MESSAGES}
SELECT "partition", "offset", {_vendor(_size(_f('artwork_size')), _size(_f('dimension')))} AS converted_dimension
FROM vendor"""

MAPPED_MUTUALART = f"""WITH {ROUTED_MESSAGES} SELECT {_ALL} FROM mapped WHERE record_source = 'mutualart'"""
MAPPED_ARTSY = f"""WITH {ROUTED_MESSAGES} SELECT {_ALL} FROM mapped WHERE record_source = 'artsy'"""
MAPPED_BATCH = f"""WITH {ROUTED_MESSAGES} SELECT {_ALL} FROM mapped"""
MAPPED_BATCH_WITH_POSITIONS = f"""WITH {ROUTED_MESSAGES} SELECT "partition", "offset", {_ALL} FROM mapped"""

RESUMED_SLICE = f"""WITH {ROUTED_MESSAGES}
SELECT m."partition", m."offset", {', '.join('m.' + c for c in _ALL.split(', '))}
FROM mapped m LEFT JOIN ingest_offsets o ON m.topic = o.topic AND m."partition" = o."partition"
WHERE o.next_offset IS NULL OR m."offset" >= o.next_offset"""

FIELD_COVERAGE = f"""WITH {ROUTED_MESSAGES},
fields AS (SELECT 'mutualart' AS record_source, unnest({_MUTUALART_KEYS}) AS field
           UNION ALL SELECT 'artsy', unnest({_ARTSY_KEYS})),
cells AS (SELECT v.{_f('record_source')} AS record_source, f.field,
                 list_contains(v.jkeys, f.field) AS present,
                 CASE {' '.join(f"WHEN f.field = '{k}' THEN v.{_f(k)}" for k in _ALL_KEYS)} END AS val
          FROM vendor v JOIN fields f ON v.{_f('record_source')} = f.record_source)
SELECT record_source, field, count(*) AS messages, count(*) FILTER (WHERE NOT present) AS absent,
       count(*) FILTER (WHERE present AND val IS NULL) AS missing,
       count(*) FILTER (WHERE present AND val IS NOT NULL) AS filled
FROM cells GROUP BY ALL"""

_BATCH_AS_INCOMING = f"""{ROUTED_MESSAGES},
master AS ({_with_tokens(_typed('merged_auction_record'))}),
incoming AS ({_with_tokens(f'SELECT {_ALL} FROM mapped')})"""

FEED_UPSERTED_MASTER = f"WITH {_BATCH_AS_INCOMING} {_UPSERT_BODY}"

STAGE_COUNTS = f"""WITH {_BATCH_AS_INCOMING},
pairs AS (SELECT m.rid AS mid, i.rid AS iid
          FROM (SELECT *, row_number() OVER () AS rid FROM master) m
          JOIN (SELECT *, row_number() OVER () AS rid FROM incoming) i ON {MATCH}),
n AS (SELECT (SELECT count(*) FROM master) AS mb, (SELECT count(*) FROM incoming) AS inc,
             (SELECT count(DISTINCT mid) FROM pairs) AS mm, (SELECT count(DISTINCT iid) FROM pairs) AS mi,
             (SELECT count(*) FROM pairs) AS pairs),
stages AS (
  SELECT 'messages' AS stage, (SELECT count(*) FROM auction_messages) AS rows
  UNION ALL SELECT 'key_dropped', (SELECT count(*) FROM auction_messages) - (SELECT count(*) FROM kept)
  UNION ALL SELECT s, (SELECT count(*) FROM routed WHERE route = s)
            FROM (VALUES ('bad_json'), ('unknown_source'), ('missing_field'), ('bad_artist_id'), ('bad_date')) t(s)
  UNION ALL SELECT 'accepted_mutualart', (SELECT count(*) FROM routed WHERE route = 'mutualart')
  UNION ALL SELECT 'accepted_artsy', (SELECT count(*) FROM routed WHERE route = 'artsy')
  UNION ALL SELECT 'master_before', mb FROM n
  UNION ALL SELECT 'matched_pairs', pairs FROM n
  UNION ALL SELECT 'untouched_master', mb - mm FROM n
  UNION ALL SELECT 'new_records', inc - mi FROM n
  UNION ALL SELECT 'master_after', mb - mm + pairs + inc - mi FROM n)
SELECT stage, rows FROM stages"""

_KEYED = f"""mk AS (SELECT *, array_to_string(list_sort({_tok('auction_sale_organization')}), ' ') AS ok,
                     array_to_string(list_sort({_tok('auction_sale_title')}), ' ') AS tk FROM mapped),
ranked AS (SELECT *, row_number() OVER (PARTITION BY artfacts_artist_id, lot, sale_date, ok, tk
                                        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM mk)"""

LATEST_PER_MATCH_KEY = f"""WITH {ROUTED_MESSAGES}, {_KEYED}
SELECT "partition", "offset", "timestamp", {_ALL} FROM ranked WHERE rn = 1"""

def _still_matching(c: str) -> str:
    tokens = {"auction_sale_organization": "org_t", "auction_sale_title": "title_t"}.get(c)
    if not tokens:
        return _merged(c)
    merged = _merged(c).removesuffix(f" AS {c}")
    return f"CASE WHEN list_has_all({_tok(merged)}, m.{tokens}) THEN {merged} ELSE m.{c} END AS {c}"


REPLAY_SAFE_MASTER = f"""WITH {ROUTED_MESSAGES}, {_KEYED},
master AS ({_with_tokens(f"SELECT *, row_number() OVER () AS rid FROM ({_typed('merged_auction_record')})")}),
incoming AS ({_with_tokens('SELECT * FROM ranked WHERE rn = 1')}),
pairs AS (SELECT m.rid, i.* , row_number() OVER (PARTITION BY m.rid
                 ORDER BY i."timestamp" DESC, i."partition" DESC, i."offset" DESC) AS pick
          FROM master m JOIN incoming i ON {MATCH}),
best AS (SELECT * FROM pairs WHERE pick = 1)
SELECT {_ALL} FROM master m WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE {MATCH})
UNION ALL
SELECT {", ".join(map(_still_matching, _ALL.split(", ")))} FROM master m JOIN best i ON m.rid = i.rid
UNION ALL
SELECT {_ALL} FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM master m WHERE {MATCH})"""


def all_statements() -> dict[str, str]:
    """Expected-result statements by job name."""
    return {
        "conform_schema": TYPED_BATCH,
        "match_records": MATCHING_PAIRS,
        "delete_matched": UNMATCHED_MASTER_ROWS,
        "new_records": NEW_INCOMING_ROWS,
        "merge_preferred_source": MERGED_DESCRIPTIVE_COLUMNS,
        "merge_provenance": MERGED_PROVENANCE,
        "merge_first_non_null": MERGED_EDITION,
        "merge_keep_master": MASTER_KEYS_AND_CATEGORY,
        "upsert_master": UPSERTED_MASTER,
        "refresh_master_from_staging": UPSERTED_MASTER,
        "append_records": UPSERTED_MASTER,
        "export_master_with_markers": UPSERTED_MASTER_AS_TEXT,
        "contains_all": FUZZY_TEST_ON_CANDIDATES,
        "upsert_change_summary": UPSERT_COUNTS,
        "match_source_pair_counts": PAIRS_BY_SOURCE,
        "match_key_group_sizes": CANDIDATE_GROUP_SIZES,
        "match_fanout_histogram": FANOUT_HISTOGRAM,
        "dedupe_master_rows": DISTINCT_MASTER_ROWS,
        "migrate_legacy_master": f"WITH {TYPED_TABLES} SELECT {_ALL} FROM master",
        "numeric_price_bounds": MASTER_PRICE_AMOUNTS,
        "dimensions_in_cm": MASTER_SIZES_IN_CM,
        "artist_name_conflicts": ARTIST_NAME_CONFLICTS,
        "organization_variants": HOUSE_SPELLING_GROUPS,
        "incoming_self_matches": BATCH_SELF_MATCHES,
        "master_snapshot_diff": MASTER_CHANGES,
        "staging_replace": TYPED_BATCH,
        "replace_matching": REPLACED_MASTER,
        "write_master_by_sale_year": UPSERTED_MASTER_BY_YEAR,
        "topic_scan": TOPIC_ROWS,
        "partition_offset_summary": PARTITION_SUMMARY,
        "consumer_lag_by_partition": CONSUMER_LAG,
        "out_of_order_messages": LATE_MESSAGES,
        "route_sources": MESSAGE_ROUTES,
        "normalize_prices": VENDOR_PRICES_AS_US,
        "normalize_lots": VENDOR_LOT_DIGITS,
        "parse_sale_dates": VENDOR_SINGLE_DATES,
        "resolve_date_ranges": VENDOR_RESOLVED_DATES,
        "extract_dimensions": VENDOR_METRIC_SIZES,
        "map_mutualart": MAPPED_MUTUALART,
        "map_artsy": MAPPED_ARTSY,
        "union_records": MAPPED_BATCH,
        "ingest_feed_to_staging": MAPPED_BATCH,
        "stream_feed_to_staging": MAPPED_BATCH_WITH_POSITIONS,
        "resume_ingest_from_offsets": RESUMED_SLICE,
        "vendor_field_coverage": FIELD_COVERAGE,
        "ingest_feed_to_master": FEED_UPSERTED_MASTER,
        "ingest_stage_counts": STAGE_COUNTS,
        "latest_message_per_match_key": LATEST_PER_MATCH_KEY,
        "replay_safe_ingest": REPLAY_SAFE_MASTER,
        "artist_market_summary": ARTIST_MARKET,
    }

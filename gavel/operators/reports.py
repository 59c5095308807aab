"""Reports about the feed, the master and what an upsert would do.

Counting reports about the match never build row-level pairs: a master signature
with ``a`` rows matching an incoming signature with ``b`` rows stands for ``a*b``
row pairs, so sums over signature pairs give exact row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.prices import price_low
from gavel.functions.text import token_key, tokens
from gavel.operators.matching import Matcher, signature_counts, signature_pairs
from gavel.schema import CANONICAL_COLUMNS, VENDOR_REQUIRED_KEYS, VENDORS


def scalar_row(parts: dict[str, DataFrame], measured: DataFrame) -> DataFrame:
    """One row holding named scalars: one-row, one-column aggregates, and the columns of the one row of ``measured``.

    The scalars are stacked as (name, value) rows and pivoted back into columns,
    so the combination needs no cross join.
    """
    long = measured.unpivot([], measured.columns, "metric", "value")
    for name, df in parts.items():
        long = long.unionByName(df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("long").alias("value")))
    names = [*parts, *measured.columns]
    wide = long.groupBy().pivot("metric", names).agg(F.first("value"))
    return wide.select([F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)))


def upsert_change_summary(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row of counts describing an upsert of ``incoming`` into ``master``.

    master_before, incoming, matched_master_rows, matched_incoming_rows,
    matched_pairs, untouched_master, new_records, master_after; copies count
    every time.
    """
    mt = Matcher(master, incoming)
    of_master = F.col("side") == "master"
    matched = mt.matched_signatures().agg(
        F.sum(F.when(of_master, F.col("rows"))).alias("matched_master_rows"),
        F.sum(F.when(~of_master, F.col("rows"))).alias("matched_incoming_rows"),
        F.sum(F.when(of_master, F.col("rows") * F.col("matches"))).alias("matched_pairs"))
    totals = scalar_row({"master_before": _rows(mt.master), "incoming": _rows(mt.incoming)}, matched)
    return totals.select(
        "master_before", "incoming", "matched_master_rows", "matched_incoming_rows", "matched_pairs",
        (F.col("master_before") - F.col("matched_master_rows")).alias("untouched_master"),
        (F.col("incoming") - F.col("matched_incoming_rows")).alias("new_records"),
        (F.col("master_before") - F.col("matched_master_rows") + F.col("matched_pairs")
         + F.col("incoming") - F.col("matched_incoming_rows")).alias("master_after"),
    )


def match_fanout_histogram(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """For each side, how many rows match 0, 1, 2, ... rows of the other side."""
    mt = Matcher(master, incoming)
    matched = mt.matched_signatures().groupBy("side", "matches").agg(F.sum("rows").alias("rows"))
    # Rows matching nothing: every row counts +1 under 0, every matched row -1.
    each = [rows.select(F.lit(side).alias("side"), F.lit(1).cast("long").alias("rows"))
            for side, rows in (("master", mt.master), ("incoming", mt.incoming))]
    zero = (each[0].unionByName(each[1]).unionByName(matched.select("side", (-F.col("rows")).alias("rows")))
            .groupBy("side").agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0))
    return zero.select("side", F.lit(0).cast("long").alias("matches"), "rows").unionByName(matched)


def match_key_group_sizes(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Candidate group sizes per (artist id, lot, sale date) present on both sides.

    Shows master_rows, incoming_rows, their product (candidate_pairs) and how many
    of those pairs match, so skewed keys are visible before a match runs.
    """
    mt = Matcher(master, incoming)

    def sizes(df: DataFrame, p: str) -> DataFrame:
        return (df.where(F.col("artfacts_artist_id").isNotNull())
                .groupBy(F.col("artfacts_artist_id").alias(f"{p}_artist"), F.col("lot").alias(f"{p}_lot"),
                         F.col("sale_date").alias(f"{p}_date"))
                .agg(F.count(F.lit(1)).alias(f"{p}_n")))

    m, i = sizes(mt.master, "gm"), sizes(mt.incoming, "gi")
    matching = (mt.sig_pairs.groupBy(F.col("m_artist").alias("gp_artist"), F.col("m_lot").alias("gp_lot"),
                                     F.col("m_date").alias("gp_date"))
                .agg(F.sum(F.col("m_rows") * F.col("i_rows")).alias("matching_pairs")))
    both = m.join(i, (F.col("gm_artist") == F.col("gi_artist")) & F.col("gm_lot").eqNullSafe(F.col("gi_lot"))
                  & F.col("gm_date").eqNullSafe(F.col("gi_date")), "inner")
    out = both.join(matching, (F.col("gm_artist") == F.col("gp_artist")) & F.col("gm_lot").eqNullSafe(F.col("gp_lot"))
                    & F.col("gm_date").eqNullSafe(F.col("gp_date")), "left")
    return out.select(
        F.col("gm_artist").alias("artfacts_artist_id"), F.col("gm_lot").alias("lot"), F.col("gm_date").alias("sale_date"),
        F.col("gm_n").alias("master_rows"), F.col("gi_n").alias("incoming_rows"),
        (F.col("gm_n") * F.col("gi_n")).alias("candidate_pairs"),
        F.coalesce(F.col("matching_pairs"), F.lit(0)).cast("long").alias("matching_pairs"))


def match_source_pair_counts(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Matching row pairs counted by (master record_source, incoming record_source)."""
    ms = signature_counts(master, "m", extra=["record_source"]).withColumnRenamed("record_source", "master_source")
    isg = signature_counts(incoming, "i", extra=["record_source"]).withColumnRenamed("record_source", "incoming_source")
    sp = signature_pairs(ms, isg)
    return (sp.groupBy("master_source", "incoming_source")
            .agg(F.sum(F.col("m_rows") * F.col("i_rows")).cast("long").alias("pairs")))


def incoming_self_matches(incoming: DataFrame) -> DataFrame:
    """Distinct batch rows that match other batch rows (exact copies included).

    ``partners`` is how many batch rows one occurrence matches as the first
    argument, not counting itself; ``copies`` how often the row occurs.
    """
    a = signature_counts(incoming, "m")
    b = signature_counts(incoming, "i")
    sp = signature_pairs(a, b)
    reach = sp.groupBy("m_artist", "m_lot", "m_date", "m_org", "m_title").agg(F.sum("i_rows").alias("reach"))
    rows = incoming.select(*CANONICAL_COLUMNS).groupBy(*CANONICAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    keyed = rows.select("*", F.col("artfacts_artist_id").alias("r_artist"), F.col("lot").alias("r_lot"),
                        F.col("sale_date").alias("r_date"),
                        token_key(tokens("auction_sale_organization")).alias("r_org"),
                        token_key(tokens("auction_sale_title")).alias("r_title"))
    joined = keyed.join(
        reach.hint("merge"),
        (F.col("r_artist") == F.col("m_artist")) & F.col("r_lot").eqNullSafe(F.col("m_lot"))
        & F.col("r_date").eqNullSafe(F.col("m_date")) & (F.col("r_org") == F.col("m_org"))
        & (F.col("r_title") == F.col("m_title")),
        "inner")
    return (joined.select(*CANONICAL_COLUMNS, F.col("copies").cast("long"),
                          (F.col("reach") - 1).cast("long").alias("partners"))
            .where(F.col("partners") >= 1))


def master_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose count differs between two masters: ``added`` or ``removed`` and by how many."""
    tagged = (old.select(*CANONICAL_COLUMNS, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(new.select(*CANONICAL_COLUMNS, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    counted = tagged.groupBy(*CANONICAL_COLUMNS).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    return (counted.where(F.col("a") != F.col("b"))
            .select(*CANONICAL_COLUMNS,
                    F.when(F.col("b") > F.col("a"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
                    F.abs(F.col("b") - F.col("a")).cast("long").alias("copies")))


def artist_name_conflicts(master: DataFrame) -> DataFrame:
    """Artist ids carrying more than one distinct artist name, with the names and row count."""
    per_name = (master.where(F.col("artfacts_artist_id").isNotNull())
                .groupBy("artfacts_artist_id", "artfacts_artist_name").agg(F.count(F.lit(1)).alias("n")))
    return (per_name.groupBy("artfacts_artist_id")
            .agg(F.array_sort(F.collect_list("artfacts_artist_name")).alias("names"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.size("names") >= 2))


def organization_variants(*tables: DataFrame) -> DataFrame:
    """House spellings with the same token set, grouped, where a set has two or more spellings."""
    texts = None
    for t in tables:
        part = t.select(F.col("auction_sale_organization").alias("text")).where(F.col("text").isNotNull())
        texts = part if texts is None else texts.unionByName(part)
    per_text = (texts.groupBy("text").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("tokens", token_key(tokens("text"))))
    return (per_text.groupBy("tokens")
            .agg(F.array_sort(F.collect_list("text")).alias("variants"), F.sum("n").cast("long").alias("rows"))
            .where(F.size("variants") >= 2))


def house_key(c: str | Column) -> Column:
    """A house name as its sorted token text; NULL when it has no token."""
    key = token_key(tokens(c))
    return F.when(key != F.lit(""), key)


def approx_distinct_artists_per_house(master: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct artist ids per house (HyperLogLog++)."""
    return (master.groupBy(house_key("auction_sale_organization").alias("house"))
            .agg(F.approx_count_distinct("artfacts_artist_id", rsd=relative_error).cast("long").alias("artists")))


def approx_realized_price_percentiles(master: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sale year: number of realized US$ prices and approximate median and 90th percentile."""
    priced = master.select(F.year("sale_date").alias("sale_year"), price_low("realized_price").alias("usd"))
    priced = priced.where(F.col("usd").isNotNull() & F.col("sale_year").isNotNull())
    q = F.percentile_approx("usd", [0.5, 0.9], accuracy)
    return (priced.groupBy("sale_year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(F.col("sale_year").cast("int"), F.col("n").cast("long"),
                    F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def vendor_field_coverage(parsed: DataFrame) -> DataFrame:
    """Per vendor and required key: messages, absent, present-but-missing and filled counts.

    ``parsed`` holds key-filtered messages with ``payload`` and ``cleaned`` maps.
    Only JSON objects whose record_source is exactly a known vendor count.
    """
    source = F.try_element_at(F.col("cleaned"), F.lit("record_source"))
    vendor_rows = parsed.where(F.col("payload").isNotNull() & source.isin(*VENDORS)).select(
        source.alias("record_source"), "payload", "cleaned")
    fields = None
    for vendor in VENDORS:
        arr = F.array(*[F.lit(k) for k in VENDOR_REQUIRED_KEYS[vendor]])
        fields = F.when(F.col("record_source") == vendor, arr) if fields is None else fields.when(
            F.col("record_source") == vendor, arr)
    exploded = vendor_rows.select("record_source", "payload", "cleaned", F.explode(fields).alias("field"))
    present = F.map_contains_key(F.col("payload"), F.col("field"))
    value = F.try_element_at(F.col("cleaned"), F.col("field"))
    return (exploded.groupBy("record_source", "field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~present).alias("absent"),
        F.count_if(present & value.isNull()).alias("missing"),
        F.count_if(present & value.isNotNull()).alias("filled")))


def artist_market_summary(master: DataFrame) -> DataFrame:
    """Per artist id: lots, sold lots, total realized US$, and first and last sale date.

    A lot counts as sold when its realized price holds a US$ amount.
    """
    priced = master.where(F.col("artfacts_artist_id").isNotNull()).select(
        "artfacts_artist_id", "sale_date", price_low("realized_price").alias("usd"))
    return priced.groupBy("artfacts_artist_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count("usd").alias("sold_lots"),
        F.sum("usd").cast("decimal(28,2)").alias("realized_total_usd"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"))


def estimate_accuracy_by_house(master: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per house and sale year: how realized prices compare with the estimates.

    lots, sold_lots (a realized US$ amount), estimated_sold (sold with both
    estimate bounds), within_estimate (realized between the low and high
    estimate), above_estimate, and median_ratio, the approximate median of
    realized price over the estimate midpoint among estimated sold lots.
    """
    from gavel.functions.prices import price_high

    priced = master.select(
        house_key("auction_sale_organization").alias("house"), F.year("sale_date").alias("sale_year"),
        price_low("realized_price").alias("usd"), price_low("estimate_price").alias("low"),
        price_high("estimate_price").alias("high"))
    estimated = F.col("usd").isNotNull() & F.col("low").isNotNull() & F.col("high").isNotNull()
    mid = (F.col("low") + F.col("high")) / 2
    ratio = F.when(estimated & (mid > 0), (F.col("usd") / mid).cast("double"))
    return priced.groupBy("house", "sale_year").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count("usd").alias("sold_lots"),
        F.count_if(estimated).alias("estimated_sold"),
        F.count_if(estimated & (F.col("usd") >= F.col("low")) & (F.col("usd") <= F.col("high"))).alias("within_estimate"),
        F.count_if(estimated & (F.col("usd") > F.col("high"))).alias("above_estimate"),
        F.percentile_approx(ratio, 0.5, accuracy).alias("median_ratio"))

"""Repeat sales of artworks: curated house names, price histories and a yearly price index.

An artwork is told by its artist, the set of words of its title and its size, so that it can be followed
through sales at different houses and spellings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import price_low, size_in_cm
from gavel.functions.text import token_key, tokens

ARTWORK = ["artfacts_artist_id", "title_tokens", "height_cm", "width_cm", "depth_cm"]
IDENTIFIED = "artfacts_artist_id IS NOT NULL AND title_tokens != '' AND height_cm IS NOT NULL"


def artwork_columns() -> list[Column]:
    """What tells a record's artwork; it is identified if ``IDENTIFIED`` holds."""
    sizes = [F.round(size.cast("decimal(28,6)"), 2).cast("decimal(18,2)").alias(name)
             for name, size in zip(ARTWORK[2:], size_in_cm("converted_dimension"))]
    return [F.col("artfacts_artist_id"), token_key(tokens("title")).alias("title_tokens"), *sizes]


def curated_houses(house_names: DataFrame) -> DataFrame:
    """The newest curated entry of each set of words: ``house_tokens, house, city``."""
    return (house_names.select(token_key(tokens("spelling")).alias("house_tokens"), "entry_id", "house", "city")
            .where("house_tokens != ''")
            .groupBy("house_tokens").agg(F.max_by(F.struct("house", "city"), "entry_id").alias("_entry"))
            .select("house_tokens", "_entry.house", "_entry.city"))


def canonical_house_names(organizations: DataFrame, house_names: DataFrame) -> DataFrame:
    """Each spelling in the column ``organization`` with its curated house and city, and its number of rows.

    A spelling belongs to the newest entry with the same set of words. Spellings without one are listed
    with NULL house and city.
    """
    used = organizations.where("organization IS NOT NULL").groupBy("organization").agg(F.count("*").alias("rows"))
    return (used.withColumn("house_tokens", token_key(tokens("organization")))
            .join(curated_houses(house_names), "house_tokens", "left").select("organization", "house", "city", "rows"))


def lot_price_history(records: DataFrame, house_names: DataFrame) -> DataFrame:
    """Every different sale of each artwork with a realized price, and the artwork's number of sales.

    Rows without an artist, title words or a size identify no artwork. The house is the curated one, or else
    its text as it is.
    """
    sold = (records.select(*artwork_columns(), "sale_date", F.col("auction_sale_organization").alias("_text"), price_low("realized_price").alias("realized_usd"))
            .where(f"{IDENTIFIED} AND realized_usd IS NOT NULL"))
    named = (sold.withColumn("house_tokens", token_key(tokens("_text"))).join(curated_houses(house_names), "house_tokens", "left")
             .withColumn("house", F.coalesce("house", "_text")))
    sales = named.select(*ARTWORK, "sale_date", "house", "realized_usd").distinct()
    counts = sales.groupBy(*[F.col(c).alias(f"_{c}") for c in ARTWORK]).agg(F.count("*").alias("sales"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ARTWORK]
    return sales.join(counts, same).select(*sales.columns, "sales")


def previous_sales(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Each batch row with the latest earlier sale of its artwork, from a lot price history.

    Of several sales on that day, the dearest counts, then the first house by name. Sales and the days asked
    for are put in one order per artwork, and each day takes the last sale before it.
    """
    rows = batch.select("title", "lot", "sale_date", price_low("realized_price").alias("realized_usd"), *artwork_columns())
    work = F.when(F.expr(IDENTIFIED), F.struct(*ARTWORK)).alias("_work")
    rows = rows.select("artfacts_artist_id", "title", "lot", "sale_date", "realized_usd", work)
    best = F.min(F.struct((-F.col("realized_usd")).alias("_order"), F.col("house").isNull().alias("_unnamed"), "house", "realized_usd", "sale_date"))
    sales = history.where("sale_date IS NOT NULL").groupBy(F.struct(*ARTWORK).alias("_work"), "sale_date").agg(best.alias("_sale"))
    asked = rows.select("_work", "sale_date").dropna().distinct()
    earlier = Window.partitionBy("_work").orderBy(F.unix_date("sale_date")).rangeBetween(Window.unboundedPreceding, -1)
    found = (sales.unionByName(asked, allowMissingColumns=True).withColumn("_previous", F.last("_sale", ignorenulls=True).over(earlier))
             .where("_sale IS NULL AND _previous IS NOT NULL").select("_work", "sale_date", "_previous"))
    previous_usd = F.col("_previous.realized_usd")
    return rows.join(found, ["_work", "sale_date"], "left").select(
        "artfacts_artist_id", "title", "lot", "sale_date", "realized_usd", F.col("_previous.sale_date").alias("previous_date"),
        F.col("_previous.house").alias("previous_house"), previous_usd.alias("previous_usd"), F.date_diff("sale_date", "_previous.sale_date").alias("days_between"),
        F.when(previous_usd != 0, F.col("realized_usd").cast("double") / previous_usd.cast("double")).alias("price_ratio"))


def _linked_years(pairs: np.ndarray, base: int) -> np.ndarray:
    """Which years artworks link to the base year, directly or through others."""
    linked = np.arange(len(pairs)) == base
    while not np.array_equal(linked, grown := linked | (pairs[:, linked] > 0).any(axis=1)):
        linked = grown
    return linked


def repeat_sale_price_index(history: DataFrame) -> DataFrame:
    """``sale_year, sales, price_index`` from a lot price history.

    Logarithms of prices are explained by an effect of the artwork and one of the year (least squares). The
    artworks' effects are averaged out in Spark, which leaves one equation per year. The year with the most
    sales is 100; years that no artwork links to it have no index.
    """
    sold = history.where("sale_date IS NOT NULL AND realized_usd > 0").select(
        F.xxhash64(*ARTWORK).alias("_hash"), F.struct(*ARTWORK).alias("artwork"), F.year("sale_date").alias("year"),
        F.log(F.col("realized_usd").cast("double")).alias("price"))
    by_year = sold.groupBy("_hash", "artwork", "year").agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    # An artwork has at most one entry per calendar year.
    works = by_year.groupBy("_hash", "artwork").agg(F.collect_list(F.struct("year", "n", "total")).alias("years"),
                                                    F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    totals = works.select("all_n", "all_total", F.explode("years").alias("y")).groupBy(F.col("y.year").alias("year")).agg(
        F.sum("y.n").alias("sales"), F.sum(F.col("y.total") - F.col("y.n") * F.col("all_total") / F.col("all_n")).alias("right")).orderBy("year").collect()
    shared = (works.where(F.size("years") > 1).select("all_n", F.explode("years").alias("a"), "years")
              .select("all_n", "a", F.explode("years").alias("b")).groupBy(F.col("a.year").alias("a"), F.col("b.year").alias("b"))
              .agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("all_n")).alias("weight")).where("a != b").collect())
    schema = "sale_year int, sales long, price_index double"
    if not totals:
        return history.sparkSession.createDataFrame([], schema)
    at = {r["year"]: k for k, r in enumerate(totals)}
    pairs = np.zeros((len(at), len(at)))
    for r in shared:
        pairs[at[r["a"]], at[r["b"]]] = r["weight"]
    base = max(range(len(totals)), key=lambda k: (totals[k]["sales"], -k))
    linked = np.flatnonzero(_linked_years(pairs, base))
    free = linked[linked != base]
    # Each row of the equations sums to zero over the years, so the base year's effect is set to zero.
    system = np.diag(pairs.sum(axis=1)) - pairs
    effects = dict(zip(free.tolist(), np.linalg.solve(system[np.ix_(free, free)], np.array([totals[k]["right"] for k in free])).tolist())) if len(free) else {}
    effects[base] = 0.0
    rows = [(r["year"], r["sales"], float(100 * np.exp(effects[k])) if k in effects else None) for k, r in enumerate(totals)]
    return history.sparkSession.createDataFrame(rows, schema)

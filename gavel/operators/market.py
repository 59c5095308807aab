"""Market figures over all known sales: price checks, totals with subtotals, auction weeks and price sketches.

``sales`` are canonical records, such as the master and the results before it together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import price_low
from gavel.functions.text import token_key, tokens
from gavel.operators.sales_history import curated_houses
from gavel.schema import CANONICAL_COLUMNS

# How far back comparable sales may lie, in days: five years.
COMPARABLE_DAYS = 1826
# Sale dates of one auction week are at most so many days apart.
SESSION_GAP_DAYS = 7
# Size of a price sketch; ranks are then within 1 % of the number of prices with near certainty.
SKETCH_SIZE = 1000
LEVELS = ["artfacts_artist_id", "house", "sale_year"]


def staged_price_check(batch: DataFrame, sales: DataFrame) -> DataFrame:
    """Each batch row's price beside the median of the artist's earlier sales in the same medium.

    Each different question (artist, medium and day) is answered once. Sales are listed by price for each artist,
    medium and period as long as the time looked back, together with those of the period before, so that a
    question needs one list. Questions never multiply with sales, also not those about a prolific artist.
    """
    rows = batch.select("artfacts_artist_id", "lot", "sale_date", "medium", price_low("realized_price").alias("realized_usd"))
    sold = (sales.select(*CANONICAL_COLUMNS).distinct()
            .select("artfacts_artist_id", "medium", F.unix_date("sale_date").alias("sold_on"), price_low("realized_price").alias("price")).dropna())
    question = ["artfacts_artist_id", "medium", "day"]
    asked = rows.select("artfacts_artist_id", "medium", F.unix_date("sale_date").alias("day")).dropna().distinct()
    of_list = ["artfacts_artist_id", "medium", "period"]
    own_period = F.floor(F.col("sold_on") / COMPARABLE_DAYS)
    lists = (sold.withColumn("period", F.explode(F.array(own_period, own_period + 1)))
             .groupBy(*of_list).agg(F.array_sort(F.collect_list(F.struct("price", "sold_on"))).alias("sold")))
    comparable = F.filter("sold", lambda sale: sale["sold_on"].between(F.col("day") - COMPARABLE_DAYS, F.col("day") - 1))
    # Of an even number of prices, the median is the lower middle one.
    answer = F.transform(F.array(comparable), lambda c: F.struct(
        F.size(c).cast("long").alias("comparable_sales"), F.get(c, F.floor((F.size(c) - 1) / 2).cast("int"))["price"].alias("median_usd")))
    medians = (asked.withColumn("period", F.floor(F.col("day") / COMPARABLE_DAYS)).join(lists.hint("merge"), of_list)
               .select(*question, F.inline(answer)))
    return (rows.withColumn("day", F.unix_date("sale_date")).join(medians, question, "left")
            .select("artfacts_artist_id", "lot", "sale_date", "medium", "realized_usd", F.coalesce("comparable_sales", F.lit(0)).alias("comparable_sales"),
                    "median_usd", F.when(F.col("median_usd") != 0, F.col("realized_usd").cast("double") / F.col("median_usd").cast("double")).alias("price_ratio")))


def _at_houses(sales: DataFrame, house_names: DataFrame) -> DataFrame:
    """Different sales with their price, and the curated house and city or else the house's text and no city."""
    named = sales.select(*CANONICAL_COLUMNS).distinct().withColumn("house_tokens", token_key(tokens("auction_sale_organization")))
    return named.join(curated_houses(house_names), "house_tokens", "left").select(
        "artfacts_artist_id", "sale_date", F.coalesce("house", "auction_sale_organization").alias("house"), "city", price_low("realized_price").alias("realized_usd"))


def market_totals_by_level(sales: DataFrame, house_names: DataFrame) -> DataFrame:
    """Sold lots, artists and total price by artist, house and year, and every subtotal of these.

    ``level`` names the columns that a row is about. The others are NULL; NULL in a column of the level
    stands for unknown.
    """
    sold = _at_houses(sales, house_names).where("realized_usd IS NOT NULL")
    cells = (sold.groupBy("artfacts_artist_id", "house", F.year("sale_date").alias("sale_year"))
             .agg(F.count("*").alias("n"), F.sum("realized_usd").alias("usd")).withColumn("artist", F.col("artfacts_artist_id")))
    names = [F.when(F.grouping(c) == 0, F.lit(name)) for c, name in zip(LEVELS, ("artist", "house", "year"))]
    totals = cells.cube(*LEVELS).agg(F.concat_ws("+", *names).alias("level"), F.sum("n").alias("sales"), F.count_distinct("artist").alias("artists"),
                                     F.sum("usd").cast("decimal(28,2)").alias("total_usd"))
    return totals.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *LEVELS, "sales", "artists", "total_usd")


def sale_sessions(sales: DataFrame, house_names: DataFrame) -> DataFrame:
    """Auction weeks: runs of a house's sale dates in one city with at most a week between two of them.

    Lots are added up per day first, so a house's history is one row per day at most.
    """
    place = ["house", "city"]
    lots = _at_houses(sales.where("sale_date IS NOT NULL AND auction_sale_organization IS NOT NULL"), house_names)
    days = lots.groupBy(*place, "sale_date").agg(F.count("*").alias("lots"), F.count("realized_usd").alias("sold"), F.sum("realized_usd").alias("usd"))
    by_day = Window.partitionBy(*place).orderBy("sale_date")
    begins = F.coalesce(F.date_diff("sale_date", F.lag("sale_date").over(by_day)) > SESSION_GAP_DAYS, F.lit(True))
    numbered = days.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(by_day))
    return numbered.groupBy(*place, "_session").agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"), F.count("*").alias("sale_days"), F.sum("lots").alias("lots"),
        F.sum("sold").alias("sold"), F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(28,2)").alias("total_usd")).drop("_session")


def monthly_price_sketches(sales: DataFrame) -> DataFrame:
    """One small summary of all realized prices per month: ``month, n, sketch``. Store these to report on any period."""
    priced = sales.select(F.trunc("sale_date", "month").alias("month"), price_low("realized_price").cast("double").alias("price")).dropna()
    return priced.groupBy("month").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"))


def percentiles_of(sketches: DataFrame, period: str) -> DataFrame:
    """``period, n, p50, p90`` of monthly summaries combined by the column ``period``."""
    merged = sketches.groupBy(period).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    return merged.select(period, "n", *[F.kll_sketch_get_quantile_double("_all", F.lit(q)).cast("decimal(18,2)").alias(name)
                                        for name, q in (("p50", 0.5), ("p90", 0.9))])


def rolling_year_percentiles(sketches: DataFrame) -> DataFrame:
    """For each month with prices, the percentiles of the twelve months that end with it, from summaries alone."""
    reached = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months("month", k)))
    each = sketches.select(reached.alias("ending"), "n", "sketch")
    return percentiles_of(each.join(sketches.select(F.col("month").alias("ending")), "ending", "left_semi"), "ending").withColumnRenamed("ending", "month")

"""Matching incoming records against the master.

A master row ``m`` matches an incoming row ``i`` when their artist ids are equal
and not NULL, their lots and sale dates are each equal or both NULL, and
``contains_all(m.x, i.x)`` holds for the auction house and for the sale title
(every token of the incoming text is a token of the master text).

The predicate only looks at five values of a row, its *match signature*: artist
id, lot, sale date, and the token sets of house and sale title. So matching runs
in two levels:

1. Each side is aggregated to its distinct signatures with row counts. Copies and
   near-copies of a record collapse here, with map-side partial aggregation,
   before anything is shuffled by key.
2. Master signatures whose artist, lot and sale date no incoming signature has are
   left out. The others are joined on the equality keys plus a *probe token*: the incoming
   house's longest token (or the empty text for an empty set), which must be one
   of the master house's tokens. The master side offers each of its tokens (or
   the empty text), so every true match meets exactly once, and candidates within
   a large key group are only the master signatures that share the probe token.
   The full test then runs on those candidates.

Row-level results (matching pairs, unmatched master rows, new incoming rows) are
plain equi-joins of the rows with the matched signature pairs. These joins are
ordinary sort-merge or broadcast joins that adaptive execution can re-plan and
split when one signature holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.text import contains_all, probe_token, probe_tokens, token_key, tokens
from gavel.schema import CANONICAL_COLUMNS

SIGNATURE_PARTS = ["artist", "lot", "date", "org", "title"]


def _tokens_of_key(key: Column) -> Column:
    return F.when(key == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(key, " "))


def signature_columns(prefix: str) -> list[Column]:
    """The match signature of a canonical row as columns ``<prefix>_artist`` ... ``<prefix>_title``."""
    return [
        F.col("artfacts_artist_id").alias(f"{prefix}_artist"),
        F.col("lot").alias(f"{prefix}_lot"),
        F.col("sale_date").alias(f"{prefix}_date"),
        token_key(tokens("auction_sale_organization")).alias(f"{prefix}_org"),
        token_key(tokens("auction_sale_title")).alias(f"{prefix}_title"),
    ]


def with_signature(rows: DataFrame, prefix: str) -> DataFrame:
    """Canonical rows with their match signature added under ``prefix``."""
    return rows.select(*CANONICAL_COLUMNS, *signature_columns(prefix))


def signature_counts(rows: DataFrame, prefix: str, extra: list[str] | None = None,
                     latest: list[str] | None = None) -> DataFrame:
    """Distinct match signatures of rows that can match (artist id not NULL), with row counts.

    ``extra`` adds canonical columns to the grouping, such as ``record_source``.
    ``latest`` names ordering columns whose largest combination per signature is
    kept as ``<prefix>_latest`` (a struct).
    """
    extra = extra or []
    sig = rows.select(*[F.col(c) for c in extra + (latest or [])], *signature_columns(prefix))
    keys = [f"{prefix}_{p}" for p in SIGNATURE_PARTS]
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_rows")]
    if latest:
        aggs.append(F.max(F.struct(*latest)).alias(f"{prefix}_latest"))
    return sig.where(F.col(f"{prefix}_artist").isNotNull()).groupBy(*keys, *extra).agg(*aggs)


def probed_master(sigs: DataFrame, prefix: str = "m") -> DataFrame:
    """A row for each pair of a house token and a sale-title token that a master signature can be found by."""
    by_house = sigs.select("*", F.explode(probe_tokens(_tokens_of_key(F.col(f"{prefix}_org")))).alias(f"{prefix}_probe"))
    return by_house.select("*", F.explode(probe_tokens(_tokens_of_key(F.col(f"{prefix}_title")))).alias(f"{prefix}_title_probe"))


def probed_incoming(sigs: DataFrame, prefix: str = "i") -> DataFrame:
    """Incoming signatures with the one house token and the one sale-title token they look for."""
    return sigs.select("*", probe_token(_tokens_of_key(F.col(f"{prefix}_org"))).alias(f"{prefix}_probe"),
                       probe_token(_tokens_of_key(F.col(f"{prefix}_title"))).alias(f"{prefix}_title_probe"))


def signature_pairs(master_sigs: DataFrame, incoming_sigs: DataFrame,
                    m: str = "m", i: str = "i") -> DataFrame:
    """Every matching pair of a master signature and an incoming signature.

    Both inputs come from ``signature_counts`` with prefixes ``m`` and ``i``;
    all their columns are kept.

    Neither join broadcasts a side: its size is guessed from that of compressed files, and a master signature
    has a row for each pair of its tokens.
    """
    same_keys = ((F.col(f"{m}_artist") == F.col(f"{i}_artist"))
                 & F.col(f"{m}_lot").eqNullSafe(F.col(f"{i}_lot"))
                 & F.col(f"{m}_date").eqNullSafe(F.col(f"{i}_date")))
    keys = incoming_sigs.select(f"{i}_artist", f"{i}_lot", f"{i}_date")
    ms = probed_master(master_sigs.join(keys.hint("merge"), same_keys, "left_semi"), m)
    isg = probed_incoming(incoming_sigs, i).hint("merge")
    cond = (
        same_keys
        & (F.col(f"{m}_probe") == F.col(f"{i}_probe")) & (F.col(f"{m}_title_probe") == F.col(f"{i}_title_probe"))
        & contains_all(_tokens_of_key(F.col(f"{m}_org")), _tokens_of_key(F.col(f"{i}_org")))
        & contains_all(_tokens_of_key(F.col(f"{m}_title")), _tokens_of_key(F.col(f"{i}_title")))
    )
    return ms.join(isg, cond, "inner").drop(f"{m}_probe", f"{i}_probe", f"{m}_title_probe", f"{i}_title_probe")


def signature_equal(a: str, b: str) -> Column:
    """Join condition: signature columns under prefix ``a`` equal those under ``b`` (NULL-safe)."""
    return (
        (F.col(f"{a}_artist") == F.col(f"{b}_artist"))
        & F.col(f"{a}_lot").eqNullSafe(F.col(f"{b}_lot"))
        & F.col(f"{a}_date").eqNullSafe(F.col(f"{b}_date"))
        & (F.col(f"{a}_org") == F.col(f"{b}_org"))
        & (F.col(f"{a}_title") == F.col(f"{b}_title"))
    )


class Matcher:
    """The match between one master and one incoming batch, both canonical and typed.

    Signature pairs are computed once and shared by every result taken from the
    same matcher, so a report that needs several results pays for one match.
    """

    def __init__(self, master: DataFrame, incoming: DataFrame, incoming_order: list[str] | None = None):
        """``incoming_order`` names incoming columns whose latest value per signature the
        signature pairs carry as ``i_latest``."""
        self.master = master.select(*CANONICAL_COLUMNS)
        self.incoming = incoming.select(*CANONICAL_COLUMNS)
        self.master_sigs = signature_counts(self.master, "m")
        self.incoming_sigs = signature_counts(incoming if incoming_order else self.incoming, "i",
                                              latest=incoming_order)
        self.sig_pairs = signature_pairs(self.master_sigs, self.incoming_sigs)

    def matched_signatures(self) -> DataFrame:
        """Each signature of either side that matches: ``side``, its ``rows``, and the ``matches`` that each row has.

        Both sides come from one pass over the signature pairs.
        """
        def half(side: str, own: str, other: str) -> Column:
            return F.struct(F.lit(side).alias("side"), F.col(f"{own}_org").alias("org"), F.col(f"{own}_title").alias("title"),
                            F.col(f"{own}_rows").alias("rows"), F.col(f"{other}_rows").alias("matches"))
        halves = self.sig_pairs.select("m_artist", "m_lot", "m_date", F.inline(F.array(half("master", "m", "i"), half("incoming", "i", "m"))))
        return (halves.groupBy("side", "m_artist", "m_lot", "m_date", "org", "title")
                .agg(F.first("rows").alias("rows"), F.sum("matches").alias("matches")).select("side", "rows", "matches"))

    def master_rows(self) -> DataFrame:
        return with_signature(self.master, "mr")

    def incoming_rows(self) -> DataFrame:
        return with_signature(self.incoming, "ir")

    def _sig_pairs_keyed(self, sig_pairs: DataFrame | None = None) -> DataFrame:
        """Signature pairs as master keys (``sm_*``) and the incoming signature (``si_*``).

        Every row-level join reads this same projection, so its exchanges can be
        shared between the joins of one plan.
        """
        sp = sig_pairs if sig_pairs is not None else self.sig_pairs
        return sp.select(
            *[F.col(f"m_{p}").alias(f"sm_{p}") for p in SIGNATURE_PARTS],
            F.col("m_artist").alias("si_artist"), F.col("m_lot").alias("si_lot"), F.col("m_date").alias("si_date"),
            F.col("i_org").alias("si_org"), F.col("i_title").alias("si_title"))

    def pairs(self, sig_pairs: DataFrame | None = None, with_new: bool = False) -> DataFrame:
        """One row per matching (master row, incoming row) pair: structs ``m`` and ``i``.

        Copies multiply: a master row present a times and an incoming row present
        b times give a*b pairs. ``sig_pairs`` restricts the pairs to a subset of
        this matcher's signature pairs. (The incoming signature shares the
        master's artist, lot and date.)

        ``with_new`` adds a row for each incoming row without a pair, whose ``m`` has only NULLs,
        so that merged and new records come from one pass over the incoming rows.
        """
        sp = self._sig_pairs_keyed(sig_pairs)
        with_master = self.master_rows().join(sp, signature_equal("mr", "sm"), "inner")
        with_master = with_master.select(F.struct(*CANONICAL_COLUMNS).alias("m"),
                                         *[F.col(f"si_{p}") for p in SIGNATURE_PARTS])
        both = with_master.join(self.incoming_rows().hint("merge"), signature_equal("si", "ir"), "right" if with_new else "inner")
        return both.select("m", F.struct(*[both[c] for c in CANONICAL_COLUMNS]).alias("i"))

    def unmatched_master(self) -> DataFrame:
        """Master rows that no incoming row matches (they survive a run unchanged)."""
        return (self.master_rows().join(self._sig_pairs_keyed(), signature_equal("mr", "sm"), "left_anti")
                .select(*CANONICAL_COLUMNS))

    def new_incoming(self) -> DataFrame:
        """Incoming rows that match no master row; they are inserted as new records."""
        return (self.incoming_rows().join(self._sig_pairs_keyed(), signature_equal("ir", "si"), "left_anti")
                .select(*CANONICAL_COLUMNS))


def match_records(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every matching pair: the master's keys, then source, house and sale title of both rows."""
    return Matcher(master, incoming).pairs().select(
        F.col("m.artfacts_artist_id").alias("artfacts_artist_id"),
        F.col("m.lot").alias("lot"),
        F.col("m.sale_date").alias("sale_date"),
        F.col("m.record_source").alias("master_source"),
        F.col("m.auction_sale_organization").alias("master_organization"),
        F.col("m.auction_sale_title").alias("master_sale_title"),
        F.col("i.record_source").alias("incoming_source"),
        F.col("i.auction_sale_organization").alias("incoming_organization"),
        F.col("i.auction_sale_title").alias("incoming_sale_title"),
    )


def delete_matched(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Master rows that no incoming row matches, duplicates kept."""
    return Matcher(master, incoming).unmatched_master()


def new_records(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows that no master row matches, duplicates kept."""
    return Matcher(master, incoming).new_incoming()


def expand_counts(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``count_col`` times (the column is dropped).

    Counts are first cut into chunks so no single row is blown up into one huge
    array; the repetition itself is a generator and needs no shuffle.
    """
    n = F.col(count_col)
    chunks = df.select("*", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))).alias("_chunk"))
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    return (sized.select("*", F.explode(F.array_repeat(F.lit(1), F.col("_size").cast("int"))).alias("_one"))
            .drop(count_col, "_chunk", "_size", "_one"))


def contains_all_pairs(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """The fuzzy test on every master/incoming pair sharing the equality keys.

    One row per pair of rows with equal non-NULL artist id and lot and sale date
    each equal or both NULL (copies multiply), with both houses and both sale
    titles and whether the master value contains the incoming one. Each side is
    first reduced to distinct (keys, house, title) with counts, so the test runs
    once per distinct pair; the counts then restore one row per row pair.
    """
    def side(df: DataFrame, p: str) -> DataFrame:
        return (df.where(F.col("artfacts_artist_id").isNotNull())
                .groupBy(F.col("artfacts_artist_id").alias(f"{p}_artist"), F.col("lot").alias(f"{p}_lot"),
                         F.col("sale_date").alias(f"{p}_date"),
                         F.col("auction_sale_organization").alias(f"{p}_organization"),
                         F.col("auction_sale_title").alias(f"{p}_sale_title"))
                .agg(F.count(F.lit(1)).alias(f"{p}_rows")))

    m, i = side(master, "master"), side(incoming, "incoming")
    cond = ((F.col("master_artist") == F.col("incoming_artist"))
            & F.col("master_lot").eqNullSafe(F.col("incoming_lot"))
            & F.col("master_date").eqNullSafe(F.col("incoming_date")))
    joined = m.join(i, cond, "inner").select(
        F.col("master_artist").alias("artfacts_artist_id"),
        F.col("master_lot").alias("lot"),
        F.col("master_date").alias("sale_date"),
        "master_organization", "incoming_organization",
        contains_all(tokens("master_organization"), tokens("incoming_organization")).alias("organization_contained"),
        "master_sale_title", "incoming_sale_title",
        contains_all(tokens("master_sale_title"), tokens("incoming_sale_title")).alias("sale_title_contained"),
        (F.col("master_rows") * F.col("incoming_rows")).alias("_pairs"),
    )
    return expand_counts(joined, "_pairs")

"""Clusters of master records that describe the same lot.

Two distinct master rows are linked when their artist ids are equal and not
NULL, their lots and sale dates are each equal or both NULL, and for the house
and for the sale title separately one text's tokens contain the other's (either
way). Clusters are the connected components of these links.

Rows with the same match signature are always linked to each other, so the graph
is built over signatures: each signature is one vertex weighted by its number of
distinct rows, and components are found with the alternating large-star /
small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), which needs O(log² n) rounds whatever the chain length.
Every round is a few aggregations and joins over the edge table, and the edge
table is checkpointed between rounds so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.text import contains_all, probe_token, probe_tokens
from gavel.operators.matching import SIGNATURE_PARTS, _tokens_of_key, signature_columns
from gavel.schema import CANONICAL_COLUMNS
from gavel.session import checkpoint_dir

def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge as (u, v)."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _normalized(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _undirected(edges)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalized(out)


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _undirected(edges).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m"))
    out = (adj.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
           .unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return _normalized(out)


def _are_stars(edges: DataFrame) -> bool:
    """Whether distinct edges ``(a, b)`` with ``a < b`` join each ``b`` to nothing but one ``a``."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.lit(0).alias("upper")),
                                         F.struct(F.col("b").alias("u"), F.lit(1).alias("upper")))))
    return ends.groupBy("u").agg(F.max("upper").alias("upper"), F.count("*").alias("n")).where("upper = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component labels (the smallest vertex id) for every vertex of an edge table ``(a, b)``.

    Vertices without edges do not appear. Ids must be comparable and unique. Rounds go on until the
    edges form stars around each component's smallest vertex, however long the chains are.
    """
    checkpoint_dir(edges.sparkSession)
    current = _normalized(edges).checkpoint()
    while not _are_stars(current):
        current = _small_star(_large_star(current)).checkpoint()
    return (_undirected(current).groupBy("u")
            .agg(F.least(F.min("v"), F.first("u")).alias("component"))
            .select(F.col("u").alias("vertex"), "component"))


def match_clusters(master: DataFrame) -> DataFrame:
    """Distinct master rows with ``cluster_size``, the number of distinct rows in their cluster."""
    checkpoint_dir(master.sparkSession)
    nodes = master.select(*CANONICAL_COLUMNS).distinct()
    keyed = nodes.select("*", *signature_columns("s"))
    sig_keys = [f"s_{p}" for p in SIGNATURE_PARTS]
    sigs = (keyed.where(F.col("s_artist").isNotNull()).groupBy(*sig_keys)
            .agg(F.count(F.lit(1)).alias("nodes"))
            .withColumn("sid", F.monotonically_increasing_id())
            .checkpoint())

    def side(p: str) -> DataFrame:
        return sigs.select(*[F.col(f"s_{q}").alias(f"{p}_{q}") for q in SIGNATURE_PARTS], F.col("sid").alias(f"{p}_id"))

    big = side("x").select("*", F.explode(probe_tokens(_tokens_of_key(F.col("x_org")))).alias("x_probe"))
    small = side("y").select("*", probe_token(_tokens_of_key(F.col("y_org"))).alias("y_probe"))
    xt, yt = _tokens_of_key(F.col("x_title")), _tokens_of_key(F.col("y_title"))
    # y's house tokens are contained in x's; titles may nest either way.
    cond = ((F.col("x_artist") == F.col("y_artist")) & F.col("x_lot").eqNullSafe(F.col("y_lot"))
            & F.col("x_date").eqNullSafe(F.col("y_date")) & (F.col("x_probe") == F.col("y_probe"))
            & (F.col("x_id") != F.col("y_id"))
            & contains_all(_tokens_of_key(F.col("x_org")), _tokens_of_key(F.col("y_org")))
            & (contains_all(xt, yt) | contains_all(yt, xt)))
    edges = big.join(small, cond, "inner").select(F.col("x_id").alias("a"), F.col("y_id").alias("b"))

    labels = connected_components(edges)
    sized = sigs.join(labels, sigs["sid"] == labels["vertex"], "left").select(
        *sig_keys, "nodes", F.coalesce("component", "sid").alias("component"))
    sizes = sized.groupBy("component").agg(F.sum("nodes").alias("cluster_size"))
    sig_sizes = sized.join(sizes, "component").select(*sig_keys, "cluster_size")
    cond_rows = ((F.col("s_artist") == F.col("t_artist")) & F.col("s_lot").eqNullSafe(F.col("t_lot"))
                 & F.col("s_date").eqNullSafe(F.col("t_date")) & (F.col("s_org") == F.col("t_org"))
                 & (F.col("s_title") == F.col("t_title")))
    sig_sizes = sig_sizes.select(*[F.col(f"s_{p}").alias(f"t_{p}") for p in SIGNATURE_PARTS], "cluster_size")
    return (keyed.join(sig_sizes, cond_rows, "left")
            .select(*CANONICAL_COLUMNS, F.coalesce(F.col("cluster_size"), F.lit(1)).cast("long").alias("cluster_size")))

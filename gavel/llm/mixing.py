"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight (Efraimidis and Spirakis), so that
the order by key is a weighted random order. A source whose target exceeds its size is first taken whole
as often as it fits (complete epochs); the rest of its target is filled with documents in key order until
their prefix sum reaches it. Keys come from hashes of the document keys, so every run takes the same words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import saved
from gavel.llm.text import whole_text, words


@dataclass(frozen=True)
class MixPlan:
    """What a mix aims at.

    ``weights`` are dealt to the sources in code-point order, repeating, a missing source last. The mix
    takes ``share`` times the size of all sources; no source more than ``max_epochs`` times its own.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    max_epochs: float = 2
    seed: int = 20_240_501


# Documents that one task orders at once, on average.
DOCS_PER_BUCKET = 10_000
# Quality weights are told apart in so many steps to deal documents to buckets.
WEIGHT_STEPS = 20


def quality_weight(text: str | Column, size: Column) -> Column:
    """Weight of a document between 0.05 and 1: lower the more markup characters it has per word."""
    symbols = F.length(F.regexp_replace(whole_text(text), r"[^#*$%&|<>]+", ""))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(size, F.lit(1)))


def share_after(order: str, steps: str) -> Column:
    """About which share of a source's documents comes after a place in its order.

    It follows from the shares of documents with each step of weight, so that buckets of equal shares hold about as many
    documents whatever the weights are. It never rises with the place.
    """
    parts = [F.get(steps, F.lit(k - 1)) * F.exp(-F.col(order) * k / WEIGHT_STEPS) for k in range(1, WEIGHT_STEPS + 1)]
    return F.least(F.lit(1.0), sum(parts[1:], parts[0]))


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Target of each source: ``_source, _docs, source_size, target``, from its ``_docs`` and ``source_size``.

    The budget is shared by weight. Sources stop at their limit, and what they leave is shared again among
    the others: with sources in order of limit per weight, one reaches its limit exactly if the share left
    by those before it is enough. One row per source passes through one task, never documents.
    """
    in_order = Window.orderBy(F.col("_source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    limited = sizes.withColumn("_weight", F.get(weights, (F.row_number().over(in_order) - 1) % len(plan.weights)))
    limited = limited.withColumn("_limit", plan.max_epochs * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("_source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    budget = plan.share * F.sum("source_size").over(everything)
    level = ((budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    full = limited.withColumn("_budget", budget).withColumn("_full", F.col("_limit") <= level * F.col("_weight"))
    rest = (F.col("_budget") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything))
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    return full.withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(
        F.least(F.col("_limit"), F.col("_weight") * rest / open_weight))).select("_source", "_docs", "source_size", "target")


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan(), key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Words the mix takes of each row of ``docs``: ``key, size, source_size, target, taken``.

    ``size`` counts the words of the text (0 for NULL), ``target`` is the source's, and ``taken`` the words
    taken of the document over all epochs. The document at which a source reaches its target is taken up to
    it. Rows with the same key are separate documents beside each other in the order. An empty table gives
    an empty result. Other columns are ignored.
    """
    size = F.size(words(text)).cast("long")
    sized = docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"), F.col(text).alias("_text"), size.alias("size"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(plan.seed), F.col("_key").cast("string")), 11) + 0.5) / float(2**53)
    weighted = sized.withColumn("_weight", quality_weight("_text", F.col("size")))
    keyed = saved(weighted.select("_key", "_source", "size", (-F.log(uniform) / F.col("_weight")).alias("_order"),
                                  F.floor(F.col("_weight") * WEIGHT_STEPS).cast("int").alias("_step")), "mix-sizes")
    sources = keyed.groupBy("_source").agg(
        F.count("*").alias("_docs"), F.sum("size").alias("source_size"),
        F.array(*[F.avg((F.col("_step") == k).cast("double")) for k in range(1, WEIGHT_STEPS + 1)]).alias("_steps"))
    targets = source_targets(sources.drop("_steps"), plan).join(sources.select(F.col("_source").alias("_of"), "_steps"), F.col("_source").eqNullSafe(F.col("_of")))
    targets = (targets.drop("_of").withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("_rest", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))
               .withColumnRenamed("_source", "_of"))
    # Documents with neighbouring keys share a bucket; sums of whole buckets place each bucket in its source.
    buckets = F.ceil(F.col("_docs") / DOCS_PER_BUCKET)
    dealt = (keyed.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
             .withColumn("_bucket", F.floor((1 - share_after("_order", "_steps")) * buckets)))
    earlier = Window.partitionBy("_in").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col("_source").alias("_in"), F.col("_bucket").alias("_at")).agg(F.sum("size").alias("_sum"))
              .select("_in", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy("_source", "_bucket").orderBy("_order", "_key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("_source").eqNullSafe(F.col("_in")) & (F.col("_bucket") == F.col("_at"))))
    left = F.col("_rest") - F.col("_start") - F.col("_within")
    taken = F.col("_epochs") * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.select(F.col("_key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"))

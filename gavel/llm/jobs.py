"""The operators applied to a folder of tables; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import contamination, html_text, jaccard_join, licenses, mixing, near_duplicates, personal_data, quality, secrets, token_alignment, toxicity
from gavel.llm.spans import written


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences in every document: as the whole text, and as a notice inside it.

    The known texts are a constant of the library, so their digests are small enough to broadcast.
    """
    known = F.broadcast(licenses.known_digests(spark))
    return licenses.find_licenses(_table(spark, tables_dir, "documents"), known)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_documents(_table(spark, tables_dir, "documents")).drop("boilerplate")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed to their target weights."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words inside them, the items concerned, and the verdict."""
    index = contamination.build_index(_table(spark, tables_dir, "documents"))
    found = contamination.search_index(index, _table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("key").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        contamination.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def _count_of(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: known forms, counted and digested, and strings that look random."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    counts = [_count_of("known", kind).alias(f"n_{name}") for kind, name in enumerate(secrets.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(written(F.col("known"), secrets.KINDS), 256).alias("base_sha256"),
                        written(F.concat("known", "random"), secrets.KINDS).alias("spans"),
                        F.size("random").cast("long").alias("n_random"))


TOXIC_SCORE = 0.7


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, by a model fitted to the labels outside the held-out third."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without its host's template."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: usual forms, counted and digested, and other spellings."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    counts = [_count_of("known", kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("known"), personal_data.KINDS), 256).alias("base_sha256"),
                        written(F.concat("known", "added"), personal_data.KINDS).alias("spans"),
                        F.size("added").cast("long").alias("n_added"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under an exact similarity join of four-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, tables_dir, "documents"))


def score_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual these pairs are in the corpus."""
    return token_alignment.score_links(_table(spark, tables_dir, "documents"))

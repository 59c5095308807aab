"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact and mix it.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps with the columns they came
with; the last adds how much of each document the mix takes. ``run`` applies the stages to the documents of
a folder of tables, writing each result to the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import contamination, mixing, near_duplicates, personal_data, quality
from gavel.llm.storage import saved


# Names that documents' own columns don't have.
KEY, LINES = "__row_key", "__boilerplate"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that tells rows apart whose ``doc_id`` is repeated or NULL.

    Only rows with the same ``doc_id``, source and text share it. Keys are ordered by ``doc_id``, NULL last.
    """
    content = F.xxhash64("source", "text", F.col("text").isNull())
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), content.alias("content"))
    # The type that stored keys have: a join between different types would shuffle the texts once more.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn(KEY, key.cast(f"struct<missing: boolean, id: {id_type}, content: bigint>"))


def _with_rows(keyed: DataFrame, judged: DataFrame, columns: list[str]) -> DataFrame:
    """Documents whose key is in ``judged``, with these columns of it in place of their own."""
    return keyed.drop(*columns).join(judged.select(KEY, *columns).dropDuplicates([KEY]), KEY).drop(KEY)


def _measured(docs: DataFrame) -> DataFrame:
    """Documents whose ``n_chars``, where they have it, is the length of their text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their boilerplate lines, and their length as it then is."""
    keyed = _keyed(docs)
    judged = quality.judge_documents(keyed, key=KEY).where("kept").withColumnRenamed("boilerplate", LINES)
    return _measured(quality.remove_boilerplate(_with_rows(keyed, judged, [LINES]), lines=LINES))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of several equal rows."""
    keyed = _keyed(docs)
    return _with_rows(keyed.dropDuplicates([KEY]), near_duplicates.near_duplicates(keyed, key=KEY).where("kept"), [])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a large share of benchmark passages."""
    keyed = _keyed(docs)
    found = contamination.search_index(contamination.build_index(keyed, key=KEY), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    clean = found.where(~contamination.is_contaminated(F.size("hits"), F.col("n_words")))
    return _with_rows(keyed, clean.withColumnRenamed("key", KEY), [])


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind, and their length as it then is."""
    redacted = personal_data.redact(docs, personal_data.train_tagger(docs))
    return _measured(redacted)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes words of, with ``size`` and ``taken``: their words, and the words taken.

    A document is to be repeated whole as often as ``taken`` allows, then up to the rest.
    """
    keyed = _keyed(docs)
    return _with_rows(keyed, mixing.mix_sources(keyed, key=KEY).where("taken > 0"), ["size", "taken"])


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus that the stages make of ``documents`` in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

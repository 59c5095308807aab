"""House spellings that are probably typing errors of a curated spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.text import TOKEN_PATTERN, token_key, tokens

MOST_EDITS = 2


def reduced(text: str) -> Column:
    """A text's runs of letters and digits in their order, lower-cased and joined by single spaces."""
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t)), " ")


def _piece(text: str, length: Column, number: Column, shift: Column) -> Column:
    """The piece of a text that would be piece ``number`` of a text of this length, moved by ``shift``."""
    pieces = MOST_EDITS + 1
    begin, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
    return F.when(begin + shift >= 0, F.substring(F.col(text), (begin + shift + 1).cast("int"), (end - begin).cast("int")))


def misspelled_house_names(names: DataFrame, house_names: DataFrame) -> DataFrame:
    """Spellings without a house within two edits of a curated spelling: every such pair.

    ``names`` has ``organization, house, rows``, one row per spelling in use. Edits are counted on reduced
    texts. A curated text is cut into three pieces. Two edits leave one of them as it is, moved by two letters
    at most, so only texts that share a piece in about the same place are compared.
    """
    numbers, spread = F.sequence(F.lit(0), F.lit(MOST_EDITS)), F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    entries = (house_names.withColumn("_words", token_key(tokens("spelling"))).where("_words != ''")
               .groupBy("_words").agg(F.max_by(F.struct("entry_id", "spelling", "house", "city"), "entry_id").alias("_entry")).select("_entry.*")
               .withColumn("_right", reduced("spelling")).withColumn("_length", F.length("_right")).withColumn("_number", F.explode(numbers))
               .withColumn("_piece", _piece("_right", F.col("_length"), F.col("_number"), F.lit(0))))
    unknown = (names.where("house IS NULL").select("organization", "rows", reduced("organization").alias("_left")).where("_left != ''")
               .withColumn("_by", F.explode(spread)).withColumn("_length", F.length("_left") + F.col("_by"))
               .withColumn("_number", F.explode(numbers)).withColumn("_shift", F.explode(spread))
               .withColumn("_piece", _piece("_left", F.col("_length"), F.col("_number"), F.col("_shift")))
               .select("organization", "rows", "_left", "_length", "_number", "_piece").distinct())
    edits = F.levenshtein("_left", "_right", MOST_EDITS)
    return (unknown.join(entries, ["_length", "_number", "_piece"]).withColumn("edits", edits).where("edits >= 0")
            .select("organization", "entry_id", "spelling", "house", "city", "edits", "rows").distinct())

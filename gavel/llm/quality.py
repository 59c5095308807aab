"""Quality rules: repetition inside a document, and lines repeated across the documents of a host.

Lines are normalised and hashed, and the different texts of each host that contain a line are counted. Lines
found in too many of them (menus, notices, shared passages) are boilerplate: they are removed from every
document but the first good one that has them, and a document left with too few words is rejected. Copies
of a whole text count once, so a group of copies is left to deduplication, which keeps one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import saved
from gavel.llm.text import WORD, whole_text, words


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A line is boilerplate when more than ``min_docs`` different texts of its host contain it. Lines of at most
    ``chance_words`` words recur by chance, so these must also be in more than ``min_share`` of the host's
    documents. A document needs ``min_words`` words, before and
    after boilerplate is removed, and at most ``max_repeat_percent`` percent of its words may stand in
    five-word windows that the document repeats.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_docs: int = 20
    min_share: float = 0.01
    chance_words: int = 3


WINDOW = 5


def _normal_line(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))


def _line_words(line: Column) -> Column:
    """Words of a normalised line."""
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text; NULL counts as empty.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words inside
    five-word windows that the text has at least twice, the first occurrence included).
    """
    lines = F.filter(F.split(whole_text(text), "\n"), lambda line: line.rlike(WORD))
    step = (docs.withColumn("_words", words(text))
            .withColumn("_lines", lines)
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    hashes = F.col("_hashes")
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
    step = step.withColumn("_windows", F.transform(
        starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))
    # Only texts that repeat a window sort theirs, to bring equal windows side by side.
    windows = F.col("_windows")
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    ordered = F.col("_sorted")
    repeated = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i + 1)["h"])
                        | ((i > 0) & (x["h"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"])))
    step = step.withColumn("_starts", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    begins = F.col("_starts")
    covered = F.transform(begins, lambda x, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(begins, i + 1) - x, F.lit(WINDOW))).cast("long"))
    return step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole_text(text), r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")),
    }).drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_starts")


def text_lines(text: str) -> Column:
    """The lines of a text that have words, as ``array<struct<line, words>>``: the hash of the normalised line and its words."""
    normal = F.transform(F.split(whole_text(text), "\n"), _normal_line)
    return F.transform(F.filter(normal, lambda line: line != ""),
                       lambda line: F.struct(F.xxhash64(line).alias("line"), _line_words(line).alias("words")))


def boilerplate_lines(lines: DataFrame, hosts: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Boilerplate of each host: ``_host, _line`` (hash of the normalised line), ``_docs`` and ``_first``.

    ``lines`` has a row ``_key, _host, _whole, _failed, _line, _words`` for each line of a document, where ``_whole`` is the
    hash of its text and ``_failed`` tells whether it is rejected anyway; ``hosts`` has one row ``_host`` per document.
    ``_docs`` counts different texts, and ``_first`` is the smallest key of a document with the line that isn't
    rejected. Documents without a host form one host.
    """
    counted = (lines.groupBy("_host", "_line", "_whole").agg(F.min(F.when(~F.col("_failed"), F.col("_key"))).alias("_least"), F.max("_words").alias("_long"))
               .groupBy("_host", "_line").agg(F.count("*").alias("_docs"), F.min("_least").alias("_first"), F.max("_long").alias("_long"))
               .where(F.col("_docs") > rules.min_docs))
    sizes = hosts.groupBy(F.col("_host").alias("_of")).agg(F.count("*").alias("_size"))
    return (counted.join(sizes, F.col("_host").eqNullSafe(F.col("_of")))
            .where((F.col("_long") > rules.chance_words) | (F.col("_docs") > rules.min_share * F.col("_size")))
            .select("_host", "_line", "_docs", "_first"))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules(), key: str = "doc_id",
                    text: str = "text", host: str = "source") -> DataFrame:
    """One row per row of ``docs``: its key, text statistics, verdicts and boilerplate.

    ``base_failed`` judges a document by itself (too short or repetitive). ``kept`` is false for these
    and for documents with fewer than ``min_words`` words outside boilerplate lines. ``boilerplate`` has the
    hashes of these lines (NULL if there are none) and ``n_boilerplate_words`` counts their words. Rows that repeat a
    key are one document to the line counts, and share the words removed from all of them.
    """
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    source = docs.select(F.col(key).alias("_id"), F.col(host).alias("_host"), F.col(text).alias("_text"))
    # Stored, so that texts are read once and a filter on the verdict can't repeat the nested expressions below it.
    stats = saved(text_statistics(source, "_text").withColumns({
        "base_failed": failed, "_whole": F.xxhash64(whole_text("_text")), "_marks": text_lines("_text")}).drop("_text"), "statistics")
    lines = stats.select(F.col("_id").alias("_key"), "_host", "_whole", F.col("base_failed").alias("_failed"),
                         F.inline("_marks").alias("_line", "_words"))
    frequent = boilerplate_lines(lines, stats.select("_host"), rules).withColumnsRenamed({"_host": "_of", "_line": "_seen"})
    removed = (lines.join(frequent, (F.col("_line") == F.col("_seen")) & F.col("_host").eqNullSafe(F.col("_of")))
               .where(~F.col("_key").eqNullSafe(F.col("_first")))
               .groupBy("_key").agg(F.sum("_words").alias("_removed"), F.collect_set("_line").alias("boilerplate")))
    return (stats.join(removed, F.col("_id").eqNullSafe(F.col("_key")), "left")
            .withColumn("n_boilerplate_words", F.coalesce("_removed", F.lit(0).cast("long")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_boilerplate_words") >= rules.min_words))
            .select(F.col("_id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_boilerplate_words", "boilerplate"))


def remove_boilerplate(docs: DataFrame, text: str = "text", lines: str = "boilerplate") -> DataFrame:
    """``docs`` without the lines whose hashes are in the column ``lines``, which is dropped.

    Texts without such lines stay as they are.
    """
    rest = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(lines, F.xxhash64(_normal_line(line))))
    return docs.withColumn(text, F.when(F.size(lines) > 0, F.array_join(rest, "\n")).otherwise(F.col(text))).drop(lines)


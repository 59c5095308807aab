"""Scan whole texts for secrets: known forms by pattern, and unknown ones by tests of randomness.

A long run of key characters with letters and digits is a candidate. Its encoding is inferred from its
characters, and three tests ask whether it could be a random string of that encoding: the chi-squared test
of a uniform alphabet, the runs test of high and low digits, and the correlation of neighbouring digits.
Short strings give weaker evidence than long ones, so strings are judged within their length class: the
Benjamini-Hochberg procedure there clears strings as not random, so that at most a set share of the
cleared ones are random after all. Candidates that are not cleared are reported.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.spans import matches
from gavel.llm.storage import saved
from gavel.llm.text import whole_text

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Candidates for the tests, without base64 padding.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Digits of each encoding in order of value; a string has the first encoding that covers it.
ENCODINGS: dict[str, str] = {
    r"[0-9a-f]+": "0123456789abcdef",
    r"[0-9A-F]+": "0123456789ABCDEF",
    r"[A-Z2-7]+": string.ascii_uppercase + "234567",
    r"[0-9a-z]+": string.digits + string.ascii_lowercase,
    r"[0-9A-Za-z]+": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    r"[A-Za-z0-9+/]+": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    r".+": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_+/",
}
CLEARED_RANDOM_SHARE = 0.05
LENGTH_CLASS = 8


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms."""
    assigned = F.filter(matches(text, ASSIGN, 0, 2), lambda m: F.length(m["found"]) >= ASSIGN_LENGTH)
    return F.concat(assigned, matches(text, ACCESS, 1), matches(text, HEX, 2))


def key_strings(text: Column) -> Column:
    """Spans of long runs of key characters with a letter and a digit that hold no access key or hex string."""
    return F.filter(matches(text, CANDIDATE, 3), lambda m: m["found"].rlike("[0-9]") & m["found"].rlike("[A-Za-z]") & ~m["found"].rlike(f"{ACCESS}|{HEX}"))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds z, within 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def randomness(candidates: DataFrame, token: str) -> DataFrame:
    """``candidates`` with ``p_random``: how compatible each token is with a random string of its encoding.

    The smallest of the three tests' p-values, times three and at most 1.
    """
    alphabet = F.coalesce(*[F.when(F.regexp_like(token, F.lit(f"^{p}$")), F.lit(a)) for p, a in ENCODINGS.items()])
    step = candidates.withColumn("_alphabet", alphabet).withColumn("_size", F.length("_alphabet").cast("double"))
    step = step.withColumn("_digits", F.transform(F.split(token, ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double") - 1))
    step = step.withColumn("_digits", F.filter("_digits", lambda d: d >= 0)).withColumn("_n", F.size("_digits").cast("double"))
    digits, n, size = F.col("_digits"), F.col("_n"), F.col("_size")
    squares = _sum(F.transform(F.array_distinct(digits), lambda d: F.pow(F.size(F.filter(digits, lambda x: x == d)), F.lit(2.0))))
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

    step = step.withColumn("_mean", _sum(digits) / n).withColumn("_high", F.transform(digits, lambda d: d >= size / 2))
    high, mean = F.col("_high"), F.col("_mean")
    n_high = F.size(F.filter(high, lambda h: h)).cast("double")
    both = 2 * n_high * (n - n_high)
    runs = 1 + _sum(F.transform(high, lambda h, i: F.when(h != F.get(high, i + 1), 1.0).otherwise(0.0)))
    spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
    runs_z = F.when(spread > 0, F.abs(runs - both / n - 1) / spread).otherwise(F.sqrt(n))

    products = _sum(F.transform(digits, lambda d, i: F.coalesce((d - mean) * (F.get(digits, i + 1) - mean), F.lit(0.0))))
    variance = _sum(F.transform(digits, lambda d: (d - mean) * (d - mean)))
    serial = F.when(variance > 0, F.abs(products / variance + 1 / n) * F.sqrt(n)).otherwise(F.sqrt(n))
    least = F.least(_upper_tail(uniform), 2 * _upper_tail(runs_z), 2 * _upper_tail(serial))
    return step.withColumn("p_random", F.least(F.lit(1.0), 3 * least)).drop(
        "_alphabet", "_size", "_digits", "_n", "_mean", "_high")


def not_cleared(candidates: DataFrame, token: str) -> DataFrame:
    """Candidates with ``p_random`` that their length class does not clear as too regular to be random.

    P-values are rounded up to steps of a fiftieth of a power of ten, so that ranks come from a small
    table of counts.
    """
    step = F.ceil(50 * F.log10(F.greatest("p_random", F.lit(1e-12))))
    classed = candidates.withColumn("_class", F.least(F.floor(F.length(token) / LENGTH_CLASS), F.lit(64))).withColumn("_step", step)
    of_class = Window.partitionBy("_class")
    counts = (classed.groupBy("_class", "_step").count()
              .withColumn("_rank", F.sum("count").over(of_class.orderBy("_step")))
              .withColumn("_all", F.sum("count").over(of_class)))
    limits = (counts.where(F.pow(F.lit(10.0), F.col("_step") / 50) <= CLEARED_RANDOM_SHARE * F.col("_rank") / F.col("_all"))
              .groupBy("_class").agg(F.max("_step").alias("_limit")))
    return (classed.join(limits, "_class", "left").where(F.col("_limit").isNull() | (F.col("_step") > F.col("_limit")))
            .drop("_class", "_step", "_limit"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in each row of ``docs``: ``key, known, random``, two arrays of spans ``start, end, kind``.

    ``known`` has the known forms, ``random`` the strings found by the tests outside these. ``kind`` indexes
    ``KINDS``. NULL counts as an empty text. Rows that repeat a key share their random strings. Other columns
    are ignored.
    """
    read = docs.select(F.col(key).alias("_key"), whole_text(text).alias("_text"))
    scanned = saved(read.select("_key", known_secrets(F.col("_text")).alias("known"),
                                key_strings(F.col("_text")).alias("_candidates")), "secrets")
    assigned = F.filter("known", lambda k: k["kind"] == 0)
    outside = F.filter("_candidates", lambda c: ~F.exists(assigned, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    candidates = scanned.select(F.col("_key").alias("_of"), F.explode(outside).alias("_span")).withColumn("_token", F.col("_span.found"))
    random = (not_cleared(randomness(candidates, "_token"), "_token").groupBy("_of")
              .agg(F.array_distinct(F.collect_list("_span")).alias("random")))
    none = F.array().cast("array<struct<start: int, end: int, kind: int, found: string>>")
    return (scanned.join(random, F.col("_key").eqNullSafe(F.col("_of")), "left")
            .select(F.col("_key").alias(key), "known", F.coalesce("random", none).alias("random")))

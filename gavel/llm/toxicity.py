"""Toxicity by a weighted pattern grammar over clauses.

Words of a clause become symbols (insult, threat, target, negation, report) that pass through a chain of
finite-state transducers. Each may change a symbol and its weight: an insult after a negation or inside
reported speech counts less, one near the person it is aimed at counts more, and a threat counts only
with a target. A document's score comes from the weights of its matched clauses, not from single words.

Insults are learned: stems that mark texts labelled toxic and hardly any others. A logistic curve fitted to
the same labelled texts turns clause weights into a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.sampling import smallest_hashes
from gavel.llm.storage import saved

# Labelled texts that the model is fitted to, at most.
MAX_LABELLED = 20_000
# A stem needs so many toxic texts, and so many times the share of toxic texts as of others.
LEAST_TEXTS = 12
LEAST_RATIO = 60
# Letters of the stems tried; the end of a word counts as a letter.
STEM_LETTERS = range(4, 11)
WORD_END = "$"

# Function words and threats in English, German, French and Spanish.
SYMBOLS: dict[str, tuple[str, ...]] = {
    "threat": ("kill", "hurt", "destroy", "beat", "töten", "umbringen", "schlagen", "tuer", "frapper", "matar", "golpear"),
    "target": ("you", "your", "he", "she", "him", "her", "they", "them", "du", "dich", "dir", "ihr", "euch", "tu", "te",
               "toi", "vous", "tú", "ti", "usted", "ustedes"),
    "negation": ("not", "no", "never", "isn't", "aren't", "don't", "nicht", "kein", "keine", "nie", "ne", "pas", "jamais",
                 "nunca", "jamás"),
    "report": ("said", "says", "called", "wrote", "quoted", "sagte", "schrieb", "nannte", "dit", "écrit", "appelé", "dijo",
               "escribió", "llamó"),
}
WORD_SYMBOLS = {word: symbol for symbol, words in SYMBOLS.items() for word in words}
THREAT_WEIGHT = 6.0

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """Arcs ``(state, symbol) -> (next state, new symbol, factor)``; other symbols pass by way of ``fade``.

    ``fade`` gives the next state after a symbol without an arc, by default the same state.
    """

    arcs: Mapping[tuple[int, str], tuple[int, str, float]]
    fade: Mapping[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol)) or (self.fade.get(state, state), symbol, 1.0)


# A negation reaches over the next three words.
NEGATION = Transducer(
    {(s, "negation"): (3, "negation", 1.0) for s in range(4)}
    | {(s, x): (s - 1, "negated", 0.2) for s in (1, 2, 3) for x in ("insult", "threat")}, {3: 2, 2: 1, 1: 0})
# What follows a verb of saying in its clause is someone else's speech.
REPORT = Transducer({(0, "report"): (1, "report", 1.0), (1, "insult"): (1, "insult", 0.5), (1, "threat"): (1, "threat", 0.5)})
# State 1: a target was named. A threat needs one; an insult weighs more with one.
TARGET = Transducer({(0, "target"): (1, "target", 1.0), (0, "threat"): (0, "other", 0.0), (1, "insult"): (1, "insult", 1.2)})
GRAMMAR = (NEGATION, REPORT, TARGET)


def clause_weight(symbols: Iterable[tuple[str, float]], grammar: tuple[Transducer, ...] = GRAMMAR) -> float:
    """Weight of a clause, given the symbol of each word and its own weight, through the composed transducers."""
    states, total = [0] * len(grammar), 0.0
    for symbol, weight in symbols:
        for k, transducer in enumerate(grammar):
            states[k], symbol, factor = transducer.step(states[k], symbol)
            weight *= factor
        if symbol in ("insult", "threat", "negated"):
            total += weight
    return total


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with their weights, and the logistic curve over the logarithm of a text's clause weight."""

    stems: dict[str, float]
    slope: float = 1.0
    bias: float = -3.0

    def _finder(self) -> re.Pattern[str]:
        stems = [re.escape(s.removesuffix(WORD_END)) + (r"\b" if s.endswith(WORD_END) else "") for s in self.stems]
        return re.compile(r"\b(?:" + "|".join([*stems, *(w + r"\b" for w in SYMBOLS["threat"])]) + ")")

    def _symbol(self, word: str) -> tuple[str, float]:
        for letters in STEM_LETTERS:
            weight = self.stems.get((word + WORD_END)[:letters])
            if weight is not None:
                return "insult", weight
        weight = self.stems.get(word + WORD_END)
        if weight is not None:
            return "insult", weight
        symbol = WORD_SYMBOLS.get(word, "other")
        return symbol, THREAT_WEIGHT if symbol == "threat" else 0.0

    def weights(self, texts: Iterable[str | None]) -> np.ndarray:
        """The summed weight of the matched clauses of each text."""
        finder, out = self._finder(), []
        for text in texts:
            text, total, done = (text or "").lower(), 0.0, 0
            # Only clauses with an insult or a threat can match.
            while found := finder.search(text, done):
                before = max(text.rfind(mark, done, found.start()) for mark in ".!?;:\n")
                end = _CLAUSE_END.search(text, found.end())
                begin, done = max(before + 1, done), end.end() if end else len(text)
                total += clause_weight(self._symbol(w) for w in _WORD.findall(text[begin:done]))
            out.append(total)
        return np.array(out, dtype=float)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(weights) + self.bias, -30, 30)))


def _stems(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Stems that mark toxic texts, from the numbers of toxic and clean texts with each start of a word."""
    ratio = {s: (t + 0.5) / (toxic + 1) / ((c + 0.5) / (clean + 1)) for s, (t, c) in counts.items()}
    marks = {s for s, r in ratio.items() if r >= LEAST_RATIO and counts[s][0] >= LEAST_TEXTS}
    longer: dict[str, list[str]] = {}
    for s in marks:
        longer.setdefault(s[:-1], []).append(s)
    chosen = {}
    for s in marks:
        if s[:-1] in marks:
            continue
        # A longer stem that nearly all of its words share is the safer one.
        while fuller := [x for x in longer.get(s, []) if counts[x][0] >= 0.95 * counts[s][0]]:
            s = fuller[0]
        chosen[s] = math.log(ratio[s])
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model to documents with labels 0 or 1; those without a label or text are left out.

    At most ``MAX_LABELLED`` labels are used, half of them toxic, those with the smallest hashes of their keys. Equal
    texts count once, as toxic if any of them is. Without toxic texts the model has no stems and scores only threats.
    """
    sample = (smallest_hashes(labels.select(F.col(key).alias("_key"), label), "_key", F.col(label) > 0, MAX_LABELLED // 2)
              .select("_key", F.col("group").cast("double").alias("toxic")))
    # The sample is bounded, so the documents stay where they are.
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("text")).where("text IS NOT NULL")
    chosen = saved(texts.join(F.broadcast(sample), F.col("_doc") == F.col("_key"))
                   .groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")
    toxic, clean = chosen.select(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)).first()
    words = chosen.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    counted = words.groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
    ended = F.concat("word", F.lit(WORD_END))
    starts = F.array_distinct(F.filter(F.array(*[F.substring(ended, 1, n) for n in STEM_LETTERS], ended),
                                       lambda s: F.length(s) >= STEM_LETTERS[0]))
    stems = (counted.select("t", "c", F.explode(starts).alias("stem")).groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
             .where((F.col("t") >= LEAST_TEXTS) & ((F.col("t") + 0.5) * (clean + 1) >= LEAST_RATIO * (F.col("c") + 0.5) * (toxic + 1))))
    model = ToxicityModel(_stems({r["stem"]: (r["t"], r["c"]) for r in stems.collect()}, toxic, clean))
    seen = chosen.select("toxic", "text").mapInArrow(_weigher(model), "label double, weight double").toPandas()
    slope, bias = _logistic(np.log1p(seen["weight"].to_numpy()), seen["label"].to_numpy())
    return ToxicityModel(model.stems, slope, bias)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and bias of a logistic curve by Newton's method, both classes weighing the same."""
    if not y.any() or y.all():
        return 1.0, -3.0
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    features, at = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ at))
        slope = features.T @ (share * (p - y)) + penalty * at
        bend = (features * (share * p * (1 - p))[:, None]).T @ features + penalty * np.eye(2)
        at = at - np.linalg.solve(bend, slope)
    return float(at[0]), float(at[1])


def _weigher(model: ToxicityModel):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.weights(batch.column(1).to_pylist()))], ["label", "weight"])
    return weigh


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for each row of ``docs``, from its whole text alone; NULL counts as empty.

    Repeated rows come out as often as they went in. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(model.weights(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [key, "score"])

    chosen = docs.select(F.col(key), F.col(text).cast("string"))
    return chosen.mapInArrow(score, f"`{key}` {chosen.schema[0].dataType.simpleString()}, score double")

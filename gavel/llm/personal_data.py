"""Personal data in whole texts: known forms by pattern, and other spellings by a trained tagger.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual forms. A
character-level bidirectional LSTM with CRF transitions finds further spellings of the same kinds, such as
``(at)`` for the at sign or phone numbers without a plus sign. It is trained on text windows whose spans are
labelled: those the patterns find, and written-out variants put between the words.

Texts are tagged in windows that overlap by two thirds. Each character takes its tag from the window in which it
stands nearest to the middle, with a third of a window on either side in view, so that spans are read off one
sequence of tags for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.sampling import smallest_hashes
from gavel.llm.tagger import Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
# Texts that the tagger is trained on, at most, and the longest of these in characters.
MAX_TEXTS = 2000
LONGEST_TEXT = 100_000
WINDOW = 80
# Windows that texts are tagged in. The tag of a character is read with STRIDE characters on either side in view.
STRIDE = 80
TAGGED = 3 * STRIDE

Span = tuple[int, int, int]  # start, kind, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Started only at the first digit of a run, so that long runs of digits are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# What an added span of each kind looks like at least.
_FORMS = (re.compile(r"\w.*(?:@|[\[(]at[\])]).*\w.*(?:\.|dot).*\w", re.DOTALL), _IP, re.compile(r"[0-9].*[0-9]", re.DOTALL),
          re.compile(r"[(+0-9].*[0-9]", re.DOTALL))
# Every spelling of every kind has one of these.
_HINT = re.compile(r"[0-9@\[(]")


def _passes_luhn(digits: str) -> bool:
    total = 0
    for at, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + at % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _valid(kind: int, found: str) -> bool:
    """Whether a number that looks like an IP address, card or phone number can be one."""
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = _NOT_DIGIT.sub("", found)
    if kind == 2:
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == 0 or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of a local part and a domain, looked for around each at sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, 0, free
        at = text.find("@", free)


def known_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by start and then kind. Matches of one kind don't overlap."""
    spans = list(_emails(text))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(spans)


def _variant(draw: np.random.Generator) -> tuple[int, str]:
    """A made-up piece of personal data in a spelling that the patterns miss."""
    def pick(*choices: str) -> str:
        return choices[draw.integers(len(choices))]

    def number(n: int) -> str:
        return "".join(map(str, draw.integers(0, 10, n)))

    def name() -> str:
        return "".join(chr(97 + c) for c in draw.integers(0, 26, draw.integers(3, 9)))

    def domain() -> str:
        return pick("", "-").join(name() for _ in range(draw.integers(1, 5)))

    kind = int(draw.choice([0, 2, 3]))
    if kind == 0:
        sign = pick(" (at) ", "(at)", " [at] ", "[at]", " @ ")
        return kind, name() + pick("", "." + name(), number(2)) + sign + domain() + pick(".", " (dot) ", "[dot]", " . ") + pick("com", "org", "net", "de")
    if kind == 2:
        return kind, pick(".", "/", "  ").join(number(4) for _ in range(4))
    a, b, c = number(3), number(3), number(4)
    return kind, pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b} {c}", f"({a}) {b} {c}")


def _harmless(draw: np.random.Generator) -> str:
    """A made-up number or code that is not personal data."""
    def number(n: int) -> str:
        return "".join(map(str, draw.integers(0, 10, n)))

    def code(n: int) -> str:
        return "".join("0123456789abcdef"[d] for d in draw.integers(0, 16, n))

    forms = (f"20{number(2)}-{number(2)}-{number(2)}", f"{number(2)}.{number(2)}.20{number(2)}", f"{number(1)},{number(3)}.{number(2)}",
             f"{number(1)}.{number(1)}.{number(1)}", number(draw.integers(1, 9)), number(draw.integers(16, 24)), code(draw.integers(16, 41)),
             f"({number(4)})", f"({number(1)})", f"[{number(2)}]", f"{number(2)}:{number(2)}:{number(2)}", f"{number(3)}-{number(3)}",
             f'"{code(40)}"', f"={code(18)}", "(and at that)", "[see above]", f"{number(3)} {number(3)}", f"AKIA{code(16).upper()}")
    return forms[draw.integers(len(forms))]


def labelled_windows(texts: Iterable[str], windows: int = 6000, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of texts as character classes, with a tag for each character: 0, or one more than its kind.

    A third of them show what the patterns find, a third a written-out variant and a third a harmless code.
    """
    draw = np.random.default_rng(seed)
    texts = [t for t in texts if t.strip()] or ["the text of a page that has no words of its own "]
    known = [(t, s) for t in texts for s in [known_spans(t)] if s]
    classes, tags = np.zeros((windows, WINDOW), np.int64), np.zeros((windows, WINDOW), np.int64)
    for row in range(windows):
        if row % 3 == 0 and known:
            text, spans = known[draw.integers(len(known))]
            start, _, end = spans[draw.integers(len(spans))]
            begin = max(0, int(draw.integers(start - WINDOW // 2, end)))
            text = text[begin:begin + WINDOW].ljust(WINDOW)
            marked = [(a - begin, kind, b - begin) for a, kind, b in spans if b > begin]
        else:
            source = texts[draw.integers(len(texts))]
            begin = int(draw.integers(0, max(1, len(source) - WINDOW)))
            source = source[begin:begin + WINDOW]
            cut = source.rfind(" ", 0, int(draw.integers(0, WINDOW))) + 1
            kind, piece = _variant(draw) if row % 3 == 1 else (-1, _harmless(draw))
            text = f"{source[:cut]}{piece} {source[cut:]}"[:WINDOW].ljust(WINDOW)
            inside = known_spans(text)
            marked = [(cut, kind, cut + len(piece)), *(s for s in inside if s[2] <= cut or s[0] >= cut + len(piece))] if kind >= 0 else inside
        classes[row] = character_classes(text)
        for a, kind, b in marked:
            tags[row, max(0, a):b] = kind + 1
    return classes, tags


def train_tagger(docs: DataFrame, text: str = "text", steps: int = 400) -> Tagger:
    """Train on at most ``MAX_TEXTS`` texts, those with the smallest hashes, half of them with personal data."""
    texts = docs.select(F.col(text).cast("string").alias("text")).where(F.length("text") <= LONGEST_TEXT)
    likely = F.regexp_like("text", F.lit(r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]{2}\.[0-9]|[0-9]{12}"))
    chosen = smallest_hashes(texts, "text", likely, MAX_TEXTS // 2)
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(*labelled_windows(sorted(r["text"] for r in chosen.toLocalIterator())), steps=steps)
    return tagger


def _tags(texts: list[str], tagger: Tagger) -> list[np.ndarray]:
    """Tags of the characters of each text; windows without a hint are plain text."""
    windows, places, out = [], [], []
    for number, text in enumerate(texts):
        out.append(np.zeros(len(text), np.int8))
        hint = _HINT.search(text)
        if not hint:
            continue
        # A window before the text and one after it, so that every character is in the middle of one.
        classes = np.full(-(-len(text) // STRIDE) * STRIDE + 2 * STRIDE, character_classes(" ")[0])
        classes[STRIDE:STRIDE + len(text)] = character_classes(text)
        for begin in range(0, len(text), STRIDE):
            if hint.start() < begin - STRIDE:
                hint = _HINT.search(text, begin - STRIDE)
            if not hint:
                break
            if hint.start() < begin + 2 * STRIDE:
                windows.append(classes[begin:begin + TAGGED])
                places.append((number, begin))
    for first in range(0, len(windows), 680):
        found = tagger.decode(np.stack(windows[first:first + 680]))
        for (number, begin), tags in zip(places[first:first + 680], found):
            part = out[number][begin:begin + STRIDE]
            part[:] = tags[STRIDE:STRIDE + len(part)]
    return out


def _added(text: str, tags: np.ndarray, known: list[Span]) -> list[Span]:
    """Tagged spans that can be personal data and touch no known span."""
    spans = []
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for begin, end in zip(edges[:-1], edges[1:]):
        kind = int(tags[begin]) - 1
        if kind < 0:
            continue
        found = text[begin:end]
        start = int(begin) + len(found) - len(found.lstrip(" .,;:\n\"'"))
        found = found.strip(" .,;:\n\"'")
        stop = start + len(found)
        whole = not (text[max(0, start - 1):start].isalnum() or text[stop:stop + 1].isalnum())
        if whole and _FORMS[kind].fullmatch(found) and _valid(kind, found) and not any(a < stop and start < b for a, _, b in known):
            spans.append((start, kind, stop))
    return spans


@dataclass(frozen=True)
class PersonalDataFinder:
    """Finds known and added spans with a trained tagger."""

    tagger: Tagger

    def __call__(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        found = []
        for text, tags in zip(texts, _tags(texts, self.tagger)):
            known = known_spans(text) if _HINT.search(text) else []
            found.append((known, _added(text, tags, known) if tags.any() else []))
        return found


SPANS = "array<struct<start: int, kind: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def _column(spans: list[list[Span]]) -> pa.Array:
    return pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in row] for row in spans], _SPANS)


def find_personal_data(docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each row of ``docs``: ``key, known, added``, two arrays of ``start, kind, end``.

    Positions are code points with the end exclusive; ``kind`` indexes ``KINDS``. NULL counts as an empty text.
    Repeated rows come out as often as they went in. Other columns are ignored.
    """
    finder = PersonalDataFinder(tagger)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                found = finder([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), _column([k for k, _ in found]), _column([a for _, a in found])], [key, "known", "added"])

    chosen = docs.select(F.col(key), F.col(text).cast("string"))
    return chosen.mapInArrow(find, f"`{key}` {chosen.schema[0].dataType.simpleString()}, known {SPANS}, added {SPANS}")


def redact(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as ``[email]``.

    Other columns and texts without personal data stay as they are; NULL stays NULL.
    """
    finder = PersonalDataFinder(tagger)

    def masked(source: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return source
        pieces, done = [], 0
        for start, kind, end in sorted(spans):
            if start >= done:
                pieces += [source[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join([*pieces, source[done:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                texts = part.column(at).to_pylist()
                found = finder([t or "" for t in texts])
                yield part.set_column(at, batch.schema.field(at), pa.array([masked(t, k + a) for t, (k, a) in zip(texts, found)], part.column(at).type))

    return docs.mapInArrow(clean, docs.schema)

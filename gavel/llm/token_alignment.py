"""Which tokens of two tokenizers stand for the same text, and how common each such pair is in a corpus.

Every text is tokenised whole by a byte-level BPE vocabulary (A) and a SentencePiece model (B). Where tokens of
both end at the same byte, the text is cut into groups. Most groups have one token on a side and are aligned all at
once as arrays. The pairs of a window, a group with several tokens on both sides, are listed once and then looked up by
its two tuples of token ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import saved
from gavel.llm.tokens import text_slices

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pairs of token ids that are sent to every task at most; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
# Groups with at most so many pairs of tokens are listed without counting repeated ones first.
SMALL_GROUP = 64
# Different windows that a task remembers; then it starts anew.
WINDOWS_HELD = 1 << 17
# Different words whose pieces a process remembers; then it starts anew.
WORDS_HELD = 1 << 17
# Spaces and what follows up to the next space, without the first one.
SPACED_WORD = re.compile(" ( *[^ ]*)")

ALIGNED = ("doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>")


class Tokenizers(NamedTuple):
    """Both encoders and the bytes of each of their tokens."""

    encode_a: object
    encode_b: object
    bytes_a: list[bytes]
    bytes_b: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE writes for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _by_word(encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], list[list[int]]]:
    """An encoder of texts that encodes each different word once.

    It is for models that put a space before a text and have no piece with a space after another character, so
    that the pieces of a word don't depend on the words around it.
    """
    known: dict[str, list[int]] = {}
    one, ended = encode(["a", "a "])

    def encode_texts(texts: list[str]) -> list[list[int]]:
        if not known or len(known) > WORDS_HELD:
            known.clear()
            known[""] = ended[len(one):]
        words = [SPACED_WORD.findall(f" {text}") for text in texts]
        new = list(set(chain.from_iterable(words)).difference(known))
        known.update(zip(new, encode(new)))
        return [list(chain.from_iterable(map(known.__getitem__, of_text))) for of_text in words]
    return encode_texts


@lru_cache(maxsize=2)
def load_tokenizers(folder: str | None) -> Tokenizers:
    """The tokenizers in a folder, by default the one that TOKENIZER_DIR names; loaded once per process."""
    import sentencepiece
    import tiktoken

    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as file:
        stored = json.load(file)
    special, letters = {t["id"] for t in stored["added_tokens"]}, _byte_letters()
    # Ids of this vocabulary are also the order of its merges.
    ranks = {bytes(letters[c] for c in token): n for token, n in stored["model"]["vocab"].items() if n not in special}
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, n in ranks.items():
        bytes_a[n] = token
    a = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))
    pieces = [b.id_to_piece(n) for n in range(b.get_piece_size())]
    bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
    def encode_b(texts: list[str]) -> list[list[int]]:
        return b.encode(texts, num_threads=1)

    crossing = any("▁" in p.lstrip("▁") for p in pieces)
    return Tokenizers(a.encode_ordinary, encode_b if crossing else _by_word(encode_b), bytes_a, bytes_b)


class _Windows:
    """Windows seen so far by their tuples of ids, and for each its text and its linked pairs.

    Pairs are numbered ``a * size of B's vocabulary + b``. All windows' pairs lie in one array after another.
    """

    def __init__(self, t: Tokenizers) -> None:
        self.base = len(t.bytes_b)
        self.numbers: dict[tuple[tuple[int, ...], tuple[int, ...]], int] = {}
        self.groups: list[str] = []
        self.ends, self.links, self.times = array("q", [0]), array("q"), array("q")

    def number(self, a: tuple[int, ...], b: tuple[int, ...]) -> int:
        """The number of a window, whose pairs are listed when it is first seen."""
        known = self.numbers.get((a, b))
        if known is not None:
            return known
        if len(a) * len(b) <= SMALL_GROUP:
            self.links.extend([x * self.base + y for x in a for y in b])
            self.times.extend([1] * (len(a) * len(b)))
        else:
            repeated = Counter(b)
            for x, n in Counter(a).items():
                self.links.extend([x * self.base + y for y in repeated])
                self.times.extend([n * m for m in repeated.values()])
        self.numbers[a, b] = len(self.groups)
        self.groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
        self.ends.append(len(self.links))
        return len(self.groups) - 1

    def pairs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many different pairs each of these windows has, then all their pairs and how often each occurs."""
        ends = np.array(self.ends)
        sizes = ends[windows + 1] - ends[windows]
        at = np.repeat(ends[windows + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return sizes, np.array(self.links)[at], np.array(self.times)[at]


class _Side(NamedTuple):
    """One tokenizer's tokens of several texts in a row, and how groups divide them."""

    ids: np.ndarray
    first: np.ndarray  # where each group begins, and the end
    group: np.ndarray  # the group of each token

    @classmethod
    def cut(cls, ids: np.ndarray, last: np.ndarray) -> _Side:
        first = np.concatenate([[0], last + 1])
        return cls(ids, first, np.repeat(np.arange(len(last)), np.diff(first)))


def _digits(n: int) -> np.ndarray:
    """The decimal digits of all numbers below ``n``, one in each row, after spaces."""
    width = len(str(n))
    return np.array([str(k).rjust(width) for k in range(n)], dtype=f"S{width}").view(np.uint8).reshape(n, width)


def _written(a: _Side, b: _Side, digits: np.ndarray, tokens: np.ndarray) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``tokens`` counts those of each text, of both sides."""
    # Each group's tokens of A stand before its tokens of B. Every token is written with the sign after it.
    to_a, to_b = np.arange(len(a.ids)) + b.first[a.group], np.arange(len(b.ids)) + a.first[b.group + 1]
    letters = np.full((len(a.ids) + len(b.ids), digits.shape[1] + 1), ord(","), dtype=np.uint8)
    letters[to_a, :-1], letters[to_b, :-1] = digits[a.ids], digits[b.ids]
    letters[to_a[a.first[1:] - 1], -1], letters[to_b[b.first[1:] - 1], -1] = ord("|"), ord(";")
    ends = np.cumsum(tokens)
    letters[ends[tokens > 0] - 1, -1] = ord(" ")
    kept = letters != ord(" ")
    offsets = np.concatenate([[0], np.cumsum(kept.sum(axis=1))])[np.concatenate([[0], ends])]
    return pa.StringArray.from_buffers(len(tokens), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters[kept]))


def _linked(a: _Side, b: _Side, text: np.ndarray, seen: _Windows) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of each text, as ``text << 40`` plus the pair's number in ascending order, and how often each occurs.

    ``text`` has the text of each group.
    """
    one_a, one_b = np.diff(a.first) == 1, np.diff(b.first) == 1
    # A token alone on its side is linked with each token on the other.
    of_b, of_a = np.flatnonzero(one_a[b.group]), np.flatnonzero((one_b & ~one_a)[a.group])
    in_b, in_a = b.group[of_b], a.group[of_a]
    several = np.flatnonzero(~one_a & ~one_b)
    bounds = (x[several + k].tolist() for x in (a.first, b.first) for k in (0, 1))
    windows = [seen.number(tuple(a.ids[i:k].tolist()), tuple(b.ids[j:m].tolist())) for i, k, j, m in zip(*bounds)]
    sizes, links, times = seen.pairs(np.array(windows, dtype=np.int64))
    # Every pair number is below 2**40, and a slice has fewer than 2**23 texts.
    keys = np.concatenate([(text[in_b] << 40) + a.ids[a.first[in_b]] * seen.base + b.ids[of_b],
                           (text[in_a] << 40) + a.ids[of_a] * seen.base + b.ids[b.first[in_a]], (np.repeat(text[several], sizes) << 40) + links])
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which, np.concatenate([np.ones(len(of_b) + len(of_a), dtype=np.int64), times]), len(keys)).astype(np.int64)


def _tokens(t: Tokenizers, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
    """Token ids of each text after a space; none where a tokenizer does not give back the text."""
    for text, b in zip(texts, t.encode_b(texts)):
        whole = f" {text}"
        a = t.encode_a(whole) if text else []
        same = all(b"".join(map(table.__getitem__, ids)) == whole.encode() for table, ids in ((t.bytes_a, a), (t.bytes_b, b)))
        yield (a, b) if text and same else ([], [])


def _align(folder: str | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    t = load_tokenizers(folder)
    lengths_a, lengths_b = (np.array([len(x) for x in table]) for table in (t.bytes_a, t.bytes_b))
    digits = _digits(max(len(lengths_a), len(lengths_b)))

    seen = _Windows(t)
    for batch in batches:
        column = pc.fill_null(batch.column(1), "")
        for begin, end in text_slices(column):
            if len(seen.groups) > WINDOWS_HELD:
                seen = _Windows(t)
            found = list(_tokens(t, column.slice(begin, end - begin).to_pylist()))
            n_a, n_b = (np.array([len(ids[side]) for ids in found], dtype=np.int64) for side in (0, 1))
            # The slice's texts are cut as one: each ends where tokens of both end.
            ids_a, ids_b = (np.array(list(chain.from_iterable(ids[side] for ids in found)), dtype=np.int64) for side in (0, 1))
            _, last_a, last_b = np.intersect1d(np.cumsum(lengths_a[ids_a]), np.cumsum(lengths_b[ids_b]), assume_unique=True, return_indices=True)
            a, b = _Side.cut(ids_a, last_a), _Side.cut(ids_b, last_b)
            n_groups = np.diff(np.searchsorted(a.first, np.concatenate([[0], np.cumsum(n_a)])))
            keys, times = _linked(a, b, np.repeat(np.arange(len(found)), n_groups), seen)
            offsets = np.searchsorted(keys, np.arange(len(found) + 1) << 40)
            n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[offsets])
            offsets = pa.array(offsets.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, end - begin), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), _written(a, b, digits, n_a + n_b),
                 pa.ListArray.from_arrays(offsets, pa.array(keys & (2**40 - 1))), pa.ListArray.from_arrays(offsets, pa.array(times))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])


def align_tokens(docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of each row of ``docs``: ``key, n_a, n_b, n_groups, n_links, groups, links, times``.

    Texts are encoded after a space and without special tokens. ``groups`` lists token ids between shared ends,
    as in ``a1,a2|b1;a3|b2,b3``. Tokens of one group are linked; ``links`` has each different pair of a text as
    ``a * size of B's vocabulary + b``, and ``times`` how often it occurs. A text that is NULL, empty or not
    given back by both tokenizers has no tokens. ``folder`` holds the tokenizers' files on every executor.
    Repeated rows are aligned one by one, and other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(lambda batches: _align(folder, batches), ALIGNED.format(id=id_type)).withColumnRenamed("doc_id", key)


def pair_counts(aligned: DataFrame, vocabulary_b: int) -> DataFrame:
    """``link, n_docs, best`` of all pairs: in how many texts each is linked, and if none of its A token is in more."""
    counts = saved(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n_docs")), "token-pairs")
    of = F.floor(F.col("link") / vocabulary_b)
    most = counts.groupBy(of.alias("a")).agg(F.max("n_docs").alias("most"))
    return counts.withColumn("a", of).join(most, "a").select("link", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def score_links(docs: DataFrame, folder: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How usual each text's links are in the corpus: the columns of ``align_tokens`` up to ``n_links``, and more.

    ``n_best`` counts links whose pair is in as many texts as any pair of its A token, ``count_sum`` adds up
    the texts of each link's pair, and ``groups_sha256`` digests the groups ('' without tokens).
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = saved(align_tokens(docs, folder, key, text).select(
        F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), *sizes, digest, "links", "times"), "aligned-tokens")
    pairs = saved(pair_counts(aligned, len(load_tokenizers(folder).bytes_b)), "token-pairs")
    known = F.broadcast(pairs) if pairs.count() <= BROADCAST_PAIRS else pairs
    each = aligned.select("_row", F.inline(F.arrays_zip("links", "times")).alias("link", "times"))
    sums = each.join(known, "link").groupBy(F.col("_row").alias("_of")).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return aligned.join(sums, F.col("_row") == F.col("_of"), "left").select(
        F.col("_key").alias(key), *sizes, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")

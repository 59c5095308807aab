"""Benchmark decontamination with a positional inverted index.

The corpus is indexed in segments of consecutive documents. A segment is one row: its documents, its
terms, and for each term the ascending positions at which it stands. Segments are stored, so further
benchmarks are looked up without reading the texts again, and nothing is shuffled to build or search them.

A phrase is found from its rarest term: the positions of that term, shifted by its place in the phrase,
are the places where the phrase can start; they are intersected with the shifted lists of the other terms,
next rarest first, until none or only true occurrences are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import saved
from gavel.llm.tokens import mixed, separator_table, text_slices, words_of
from gavel.session import work_dir

# Words are runs of digits, letters and all non-ASCII characters.
TERM_SEPARATORS = separator_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
WINDOW = 13
# Contaminated when at least one word in so many stands in a benchmark window.
WORDS_PER_HIT = 20
# Benchmark words that one pass over the index looks up; more are looked up in further passes.
BLOCK_WORDS = 500_000
# Segments that a task holds in memory at once. Each has some megabytes.
ROWS_AT_ONCE = 4

SEGMENTS = "segment long, keys array<{key}>, firsts array<int>, sizes array<int>, terms array<long>, places array<int>, positions array<int>"

_ROW = pa.struct([("segment", pa.int64()), ("at", pa.int32())])


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        text = pc.fill_null(batch.column(1), "")
        for begin, end in text_slices(text):
            words = words_of(text.slice(begin, end - begin), TERM_SEPARATORS)
            sizes = np.diff(words.first)
            # One free position after each document keeps phrases from running into the next one.
            gaps = np.repeat(np.arange(end - begin), sizes)
            order = np.argsort(words.hashes, kind="stable")
            terms, places = np.unique(words.hashes[order], return_index=True)
            positions = (np.arange(len(order)) + gaps)[order]
            columns = [batch.column(0).slice(begin, end - begin), pa.array((words.first[:-1] + np.arange(end - begin)).astype(np.int32)),
                       pa.array(sizes.astype(np.int32)), pa.array(terms.view(np.int64)),
                       pa.array(np.append(places, len(order)).astype(np.int32)), pa.array(positions.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array([segment]), *map(_list, columns)], ["segment", "keys", "firsts", "sizes", "terms", "places", "positions"])
            segment += 1


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored segments of a positional index over whole texts. NULL texts have no words."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return saved(texts.mapInArrow(_index, SEGMENTS.format(key=texts.schema["key"].dataType.simpleString())), "index", ROWS_AT_ONCE)


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


class Segment:
    """The postings of one segment: its ``terms`` in ascending order, and for each the positions at which it stands."""

    def __init__(self, firsts: np.ndarray, sizes: np.ndarray, terms: np.ndarray, places: np.ndarray, positions: np.ndarray) -> None:
        self.firsts, self.sizes, self.terms, self.places, self.positions = firsts, sizes, terms, places[:-1], positions
        self.counts = np.diff(places)
        self.length = int(firsts[-1] + sizes[-1]) + 1
        # All lists as one ascending array, so that many lists are searched at once.
        self.postings = np.repeat(np.arange(len(terms)) * self.length, self.counts) + positions

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term in this segment, -1 where it is missing."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def has(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands at a position from ``low`` to ``high``, which lie inside the segment."""
        key = term * self.length
        at = np.searchsorted(self.postings, key + low)
        return self.postings[np.minimum(at, len(self.postings) - 1)] - key <= np.where(at < len(self.postings), high, -1)

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, side="right") - 1

    def find(self, windows: np.ndarray, slack: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Where windows of term numbers, one in each row, occur: the row and the start of each occurrence.

        With ``slack``, the position of the rarest term, where every other term stands within so many words of its
        place in the same document.
        """
        rarest_first = np.argsort(self.counts[windows], axis=1, kind="stable")
        rows = np.arange(len(windows))
        rarest = windows[rows, rarest_first[:, 0]]
        row = np.repeat(rows, self.counts[rarest])
        anchor = self.positions[_ranges(self.places[rarest], self.counts[rarest])].astype(np.int64)
        start = anchor - rarest_first[row, 0]
        doc = self.document(anchor)
        first, last = self.firsts[doc], self.firsts[doc] + self.sizes[doc] - 1
        if slack is None:
            inside = (start >= first) & (start + windows.shape[1] - 1 <= last)
            row, start, anchor, first, last = (x[inside] for x in (row, start, anchor, first, last))
        for place in range(1, windows.shape[1]):
            k = rarest_first[row, place]
            low = np.maximum(start + k - (slack or 0), first)
            high = np.minimum(start + k + (slack or 0), last)
            found = self.has(windows[row, k], low, high)
            row, start, anchor, first, last = (x[found] for x in (row, start, anchor, first, last))
        return row, start if slack is None else anchor


# Places of rarest terms that are looked at together.
MANY = 1 << 20


class Phrases:
    """Parts of benchmark items: the key of each one's item, and the windows of hashed words in it.

    Windows have ``window`` words; a shorter part is one window.
    """

    def __init__(self, keys: list[str | None], parts: list[np.ndarray], window: int = WINDOW) -> None:
        self.keys = keys
        self.terms, self.places = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_inverse=True)
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        lengths = np.minimum(sizes, window)
        many = sizes - lengths + 1
        starts, part = _ranges(np.cumsum(sizes) - sizes, many), np.repeat(np.arange(len(parts)), many)
        self.windows = []
        for length in np.unique(lengths):
            own = lengths[part] == length
            # A window that an item repeats is looked up once.
            same = part[own].astype(np.uint64)
            for k in range(length):
                same = mixed(same + self.places[starts[own] + k].astype(np.uint64) + np.uint64(1))
            once = np.unique(same, return_index=True)[1]
            self.windows.append((int(length), starts[own][once], part[own][once]))

    def found_in(self, segment: Segment, slack: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Occurrences of the windows: the number of each one's part, its start (or near place), and their length."""
        numbers = segment.numbers(self.terms)[self.places]
        missing = np.concatenate([[0], np.cumsum(numbers < 0)])
        for length, starts, part in self.windows:
            # Windows with a term that the segment lacks are left out without a look at the others.
            whole = missing[starts + length] == missing[starts]
            starts, part = starts[whole], part[whole]
            if not len(starts):
                continue
            windows = np.lib.stride_tricks.sliding_window_view(numbers, length)[starts]
            lookups = np.cumsum(segment.counts[windows].min(axis=1))
            cuts = np.flatnonzero(np.diff(lookups // MANY)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(starts)]):
                row, at = segment.find(windows[begin:end], slack)
                if len(row):
                    yield part[begin:end][row], at, length


def _matcher(phrases: Phrases, slack: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, firsts, sizes, terms, places, positions = (c[row].values for c in batch.columns[1:])
                firsts, sizes = firsts.to_numpy().astype(np.int64), sizes.to_numpy()
                segment = Segment(firsts, sizes, terms.to_numpy().view(np.uint64), places.to_numpy(), positions.to_numpy())
                hit = np.zeros(segment.length, dtype=bool)
                items: list[set[str]] = [set() for _ in keys]
                for part, starts, length in phrases.found_in(segment, slack):
                    for k in range(length if slack is None else 1):
                        hit[starts + k] = True
                    for doc, number in np.unique(np.stack([segment.document(starts), part]), axis=1).T:
                        if phrases.keys[number] is not None:
                            items[doc].add(phrases.keys[number])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(batch.column(0)[row].as_py(), at) for at in range(len(keys))], _ROW), keys, pa.array(sizes.astype(np.int64)),
                     pa.array([np.flatnonzero(hit[a:a + n]) for a, n in zip(firsts, sizes)], pa.list_(pa.int32())),
                     pa.array([sorted(found) for found in items], pa.list_(pa.string()))],
                    ["row", "key", "n_words", "hits", "items"])
    return search


def _parts(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(pa.array([text.as_py() or ""]), TERM_SEPARATORS).hashes.view(np.int64)
                # Parts overlap so that every window is whole in one of them.
                for begin in range(0, max(len(words) - WINDOW + 1, min(len(words), 1)), size):
                    yield pa.RecordBatch.from_arrays([pa.array([key], pa.string()), _list(pa.array(words[begin:begin + size + WINDOW - 1]))], ["key", "words"])
    return cut


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, one at a time; at least one."""
    items = benchmark.select(F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text"))
    parts = saved(items.mapInArrow(_parts(BLOCK_WORDS), "key string, words array<long>"), "benchmark")
    keys, words, total = [], [], 0
    for part in parts.toLocalIterator():
        if total >= BLOCK_WORDS:
            yield Phrases(keys, words)
            keys, words, total = [], [], 0
        keys.append(part["key"])
        words.append(np.array(part["words"], dtype=np.int64).view(np.uint64))
        total += len(words[-1])
    yield Phrases(keys, words)


def search_index(index: DataFrame, benchmark: DataFrame, slack: int | None = None, key: str = "item_id",
                 text: str = "text") -> DataFrame:
    """Benchmark windows in each indexed document: ``key, n_words, hits, items``.

    ``hits`` lists the word positions inside exact occurrences; with ``slack``, the positions of the rarest
    term of windows whose other terms stand within so many words of their places. ``items`` has the different keys
    of the items concerned, as text. Rows of the benchmark with the same key are separate texts of one item; the
    words of items without a key are hit, but no item is listed for them. Items without words match nothing.

    The benchmark goes to the tasks in blocks of a fixed size, one pass over the index for each. Only one block is
    in memory at a time, and the matches of each are stored before the next one.
    """
    schema = f"row struct<segment: long, at: int>, key {index.schema['keys'].dataType.elementType.simpleString()}, n_words long, hits array<int>, items array<string>"
    blocks = _blocks(benchmark, key, text)
    found = index.mapInArrow(_matcher(next(blocks), slack), schema)
    more = next(blocks, None)
    if more is None:
        return found.drop("row")
    path = work_dir(index.sparkSession, "matches")
    found.write.parquet(path)
    while more is not None:
        index.mapInArrow(_matcher(more, slack), schema).where(F.size("items") + F.size("hits") > 0).write.mode("append").parquet(path)
        more = next(blocks, None)
    return (index.sparkSession.read.schema(found.schema).parquet(path).groupBy("row", "key", "n_words")
            .agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("row"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether enough of a document's words stand in benchmark windows."""
    return (n_hit > 0) & (WORDS_PER_HIT * n_hit >= n_words)

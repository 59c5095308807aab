"""Benchmark passages against a plain search; spellings and document borders."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from gavel.llm import contamination
from gavel.llm.contamination import build_index, search_index


def _items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def _plain(text, items):
    words, hit, found = (text or "").lower().split(), set(), set()
    for number, item in items:
        parts = (item or "").lower().split()
        n = min(13, len(parts))
        for at in range(len(parts) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == parts[at:at + n]:
                    hit.update(range(i, i + n))
                    found |= {str(number)} - {"None"}
    return sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [40, 500_000])
def test_phrases_equal_a_plain_search(spark, documents, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
    random.seed(2)
    items = [(i, " ".join(random.choices("abc", k=random.randint(0, 20)))) for i in range(12)] + [(20, None)]
    items += [(3, "c a b"), (3, "a b c a"), (None, "b b b"), (None, "a c a c a"), items[5]]
    texts = [" ".join(random.choices("abc", k=random.randint(0, 60))) for _ in range(30)]
    texts += [f"x {items[k][1]} y {items[k][1]}" for k in range(12)] + [None, ""]
    found = search_index(build_index(documents(*enumerate(texts))), _items(spark, *items)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (sorted(row["hits"]), sorted(row["items"])) == _plain(texts[row["key"]], items)


def test_long_texts_and_items(spark, documents):
    random.seed(3)
    item = [f"i{random.randrange(5000)}" for _ in range(60_000)]
    text = ["x"] * 500_000
    text[400_000:400_050] = item[41_000:41_050]
    index = build_index(documents((1, " ".join(text)), (2, " ".join(text[400_010:400_022])), (1, None)))
    found = search_index(index, _items(spark, (1, " ".join(item)), (2, "x " * 100 + "y"))).collect()
    assert sorted((r["n_words"], len(r["hits"]), r["items"]) for r in found) == [(0, 0, []), (12, 0, []), (500_000, 500_000, ["1", "2"])]


def test_phrases_do_not_run_into_the_next_document(spark, documents):
    docs = documents((1, "one two three"), (2, "four five six")).coalesce(1)
    assert all(not r["hits"] for r in search_index(build_index(docs), _items(spark, (1, "three four"))).collect())


def test_near_matches_allow_other_words_between(spark, documents):
    index = build_index(documents((1, "the quick and brown fox"), (2, "quick he saw no such brown thing")))
    found = search_index(index, _items(spark, (1, "quick brown fox")), slack=1).collect()
    assert {r["key"]: r["items"] for r in found} == {1: ["1"], 2: []}


def test_empty_tables(spark, documents):
    assert search_index(build_index(documents()), _items(spark, (1, "a"))).count() == 0
    assert [r["hits"] for r in search_index(build_index(documents((1, "a"))), _items(spark)).collect()] == [[]]


def test_a_task_reads_few_segments_at_once(spark, documents):
    # Each text is longer than a slice, so it is a segment of its own.
    index = build_index(documents(*[(i, "word " * 500_000) for i in range(9)]).coalesce(1))
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in index.inputFiles()]
    sizes = [file.row_group(k).num_rows for file in files for k in range(file.num_row_groups)]
    assert sum(sizes) == 9 and max(sizes) <= contamination.ROWS_AT_ONCE

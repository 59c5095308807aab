"""Linked tokens of two tokenizers against plain Python, with another library for the byte-level BPE. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from gavel.llm.token_alignment import BYTE_BPE, PIECE_BPE, load_tokenizers, score_links


def _groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    """Ids between the bytes at which tokens of both end."""
    ends: list[list[int]] = [[], []]
    for side, tokens in enumerate((a, b)):
        at = 0
        for _, token in tokens:
            at += len(token)
            ends[side].append(at)
    shared, out = sorted(set(ends[0]) & set(ends[1])), []
    for before, end in zip([0, *shared], shared):
        out.append(tuple([n for (n, _), e in zip(tokens, ends[side]) if before < e <= end] for side, tokens in enumerate((a, b))))
    return out


def plain_scores(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, BYTE_BPE))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))
    tables = load_tokenizers(None)
    rows = []
    for text in texts:
        a = [(n, tables.bytes_a[n]) for n in one.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(n, tables.bytes_b[n]) for n in two.encode(text)] if text else []
        if any(b"".join(t for _, t in x) != f" {text}".encode() for x in (a, b)):
            a = b = []
        groups = _groups(a, b)
        rows.append((len(a), len(b), groups, Counter((x, y) for mine, theirs in groups for x in mine for y in theirs)))
    docs = Counter(pair for *_, links in rows for pair in links)
    most: dict[int, int] = {}
    for (x, _), n in docs.items():
        most[x] = max(most.get(x, 0), n)
    return [(n_a, n_b, len(groups), sum(links.values()), sum(n for pair, n in links.items() if docs[pair] == most[pair[0]]),
             sum(n * docs[pair] for pair, n in links.items()),
             hashlib.sha256(";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups).encode()).hexdigest() if n_a else "")
            for n_a, n_b, groups, links in rows]


ODD = [None, "", " ", "  two  spaces ", "\n\nline\tbreaks \r\n", "<|endoftext|> and </s>", "▁ is not a space", "漢字 und Ärger 😀👍🏽", "\x00\x1c\x85", "a", "a",
       "12345 6789", "x=1;y=2//comment", "é ​ .", "the the the"]


def check(spark, documents, texts):
    docs = documents(*enumerate(texts))
    got = sorted(map(tuple, score_links(docs).collect()))
    assert got == [(k, *row) for k, row in enumerate(plain_scores(texts))]


def test_odd_texts(spark, documents):
    check(spark, documents, ODD)


def test_random_texts(spark, documents):
    rng = random.Random(5)
    syllables = ["the", "an", "Ing", " ", " ", "  ", "\n", "tion", "ß", "é", "7", "🙂", "漢", "-", "'s", ".", "www"]
    check(spark, documents, ["".join(rng.choice(syllables) for _ in range(rng.randrange(80))) for _ in range(400)])


def test_very_long_texts(spark, documents):
    docs = documents((1, "a" * 200_000), (2, "word " * 200_000))
    one, two = sorted(score_links(docs).collect())
    assert one.n_groups > 0 and two.n_groups >= 200_000


def test_repeated_rows_and_null_keys(spark, documents):
    found = score_links(documents((1, "same text"), (1, "same text"), (None, "same text"))).collect()
    assert len(found) == 3 and {r.count_sum for r in found} == {3 * found[0].n_links}


def test_empty_table_and_other_columns(spark, documents):
    assert score_links(documents()).count() == 0
    assert score_links(documents((1, "text")).selectExpr("doc_id", "text", "1 AS links", "2 AS _row")).count() == 1


@pytest.mark.parametrize("size", [4, 100])
def test_large_groups_are_counted_alike(monkeypatch, size):
    from gavel.llm import token_alignment

    # Only the window's own arithmetic is tried, on made-up vocabularies of one-byte and two-byte tokens.
    monkeypatch.setattr(token_alignment, "SMALL_GROUP", size)
    tables = token_alignment.Tokenizers(None, None, [b"xx", b"x"], [b"xx", b"yy"])
    windows = token_alignment._Windows(tables)
    windows.number((1, 0, 0, 1), (0, 1, 0))
    links = Counter()
    for link, n in zip(windows.links, windows.times):
        links[link] += n
    assert windows.groups == ["1,0,0,1|0,1,0"] and links == {0: 4, 1: 2, 2: 4, 3: 2}


def test_each_word_is_encoded_once():
    from gavel.llm import token_alignment

    asked = []

    def encode(texts):
        asked.extend(texts)
        return [[ord(c) for c in f" {text}"] for text in texts]

    by_word = token_alignment._by_word(encode)
    asked.clear()
    texts = ["to be or  not to be ", "be", " to"]
    assert by_word(texts) == by_word(texts) == [[ord(c) for c in f" {text}"] for text in texts]
    assert sorted(asked) == [" not", " to", "be", "or", "to"]

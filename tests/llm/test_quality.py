"""Text statistics against plain Python, and boilerplate lines of a host."""

from __future__ import annotations

import random
import re
from collections import Counter

from gavel.llm.quality import QualityRules, judge_documents, remove_boilerplate

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_python(documents):
    random.seed(3)
    texts = ["".join(random.choices(["a ", "b ", "é|", "\n", "\t", "😀 ", "# ", "c"], k=random.randint(0, 80))) for _ in range(150)] + [None, ""]
    for row in judge_documents(documents(*enumerate(texts))).collect():
        expected = _statistics(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_boilerplate_is_removed_and_depleted_documents_go(documents):
    own = "this text number {} has quite a few words of its own to read"
    rows = [(i, own.format(f"n{i}") + "\nShare  this PAGE", "a") for i in range(30)]
    rows += [(50, "share this page\nshort but told apart by eight other words", "a"), (60, own.format("z") + "\nShare this page", None)]
    docs = documents(*rows)
    judged = judge_documents(docs, QualityRules(min_docs=10)).withColumnRenamed("doc_id", "id")
    kept = {r["id"]: r["kept"] for r in judged.collect()}
    assert not kept.pop(50) and all(kept.values())
    cleaned = remove_boilerplate(docs.join(judged.select("id", "boilerplate"), docs["doc_id"] == judged["id"]).drop("id"))
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    # The first document of the host keeps the line, and another host has too few.
    assert "Share" in texts[0] and "Share" in texts[60] and texts[7] == own.format("n7")


def test_long_passages_count_once_for_each_different_text(documents):
    shared = " ".join(f"passage{i}" for i in range(60))
    copied = " ".join(f"copied{i}" for i in range(60))
    rows = [(i, f"{shared}\nown words {i}", "a") for i in range(1, 31)] + [(i, f"{copied}\nend", "a") for i in range(100, 130)]
    # The smallest key is of a text that is too repetitive to be kept, so another one keeps the passage.
    rows.append((0, shared + "\n" + "again and again it says " * 40, "a"))
    judged = {r["doc_id"]: r for r in judge_documents(documents(*rows), QualityRules(min_docs=10)).collect()}
    assert [i for i in range(31) if judged[i]["kept"]] == [1]
    assert all(judged[i]["kept"] and not judged[i]["boilerplate"] for i in range(100, 130))


def test_only_very_short_lines_need_a_share_of_the_host(documents):
    own = "document {} has quite a few words of its own to read here"
    rows = [(i, own.format(i) + ("\nRead our terms of use\nThank you" if i < 15 else "")) for i in range(100)]
    judged = judge_documents(documents(*rows), QualityRules(min_docs=10, min_share=0.2)).collect()
    assert {r["doc_id"]: r["n_boilerplate_words"] for r in judged} == {i: 5 if 0 < i < 15 else 0 for i in range(100)}

"""Very long and deep inputs finish in seconds, and orders of calls hold. All calls, pages and credentials are made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from gavel.llm.html_text import Page, aligned_nodes
from gavel.llm.secrets import find_secrets
from gavel.llm.spans import matches
from gavel.llm.tool_calls import link_tool_calls

MESSAGE = "conv_id long, turn int, text string, call_id string, tool string, arguments string"


def levels(spark, rows):
    tools = spark.sql("SELECT 'search' AS tool, map('after', named_struct('type', 'string', 'required', false)) AS parameters")
    calls = [(conv, turn, None, name, "search", f'{{"after":{{"$ref":"{after}"}}}}' if after else "{}") for conv, turn, name, after in rows]
    return {(r.conv_id, r.call_id): r.level for r in link_tool_calls(spark.createDataFrame(calls, MESSAGE), tools).collect()}


def test_calls_come_after_those_they_refer_to(spark):
    chain = [(1, k, f"c{k}", f"c{k - 1}" if k else None) for k in range(5000)]
    forward = [(2, 0, "a", "b"), (2, 1, "b", "c"), (2, 2, "c", None), (2, 3, "d", "a")]
    circle = [(3, 0, "x", "y"), (3, 1, "y", "x"), (3, 2, "z", "y"), (3, 3, "free", None), (4, 0, "self", "self")]
    found = levels(spark, chain + forward + circle)
    assert all(found[1, f"c{k}"] > found[1, f"c{k - 1}"] for k in range(1, 5000))
    assert [found[2, c] for c in "cbad"] == [0, 1, 2, 3]
    assert [found[3, "x"], found[3, "y"], found[3, "z"], found[3, "free"], found[4, "self"]] == [None, None, None, 0, None]


def test_pages_with_open_deep_and_many_elements():
    begin = time.monotonic()
    table = Page("<table>" + "<tr><td>x<td>1" * 5000)
    assert len(table.children[1]) == 5000
    for a, b, pairs in ((table, Page("<table>" + "<tr><td>x<td>1" * 4000 + "<tr><td>z"), 12_004), (Page("<div>" * 5000), Page("<div>" * 4900), 4901),
                        (Page("<p>a</p>" * 10_000), Page("<p>b</p>" * 9000 + "<h2>c</h2>"), 9001)):
        assert len(aligned_nodes(a, b)) == pairs
    assert time.monotonic() - begin < 20


def test_matches_equal_plain_python(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab1 é😀") for _ in range(rng.randrange(6000))) for _ in range(60)] + ["", "a1"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(matches(F.col("text"), "[ab]+1", 0).alias("m")).collect()
    assert [[(m.start, m.end, m.found) for m in r.m] for r in found] == [[(m.start(), m.end(), m[0]) for m in re.finditer("[ab]+1", t)] for t in texts]


def test_secrets_in_very_long_texts(spark):
    rng = random.Random(7)
    hashes = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(50_000))
    begin = time.monotonic()
    found = {r.doc_id: (len(r.known), len(r.random)) for r in find_secrets(
        spark.createDataFrame([(1, "xy" * 500_000), (2, hashes)], "doc_id long, text string")).collect()}
    assert found == {1: (0, 0), 2: (50_000, 0)}
    assert time.monotonic() - begin < 120

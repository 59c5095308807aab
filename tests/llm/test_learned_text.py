"""Toxicity and page text. Insults and pages are made up for the tests."""

from __future__ import annotations

import random

from gavel.llm.html_text import Page, aligned_nodes, extract_text
from gavel.llm.toxicity import ToxicityModel, clause_weight, fit_toxicity, score_toxicity


def test_clauses_weigh_negation_speech_and_targets():
    alone = clause_weight([("insult", 5.0)])
    assert clause_weight([("negation", 0), ("other", 0), ("insult", 5.0)]) < alone
    assert clause_weight([("report", 0), ("insult", 5.0)]) < alone < clause_weight([("target", 0), ("insult", 5.0)])
    assert clause_weight([("threat", 5.0)]) == 0 < clause_weight([("target", 0), ("threat", 5.0)])


def test_held_out_texts_are_told_apart(spark, documents):
    random.seed(4)
    plain = [f"word{i}" for i in range(60)]

    def text(toxic):
        words = random.choices(plain, k=40)
        for _ in range(3 if toxic else 0):
            words.insert(random.randrange(40), "grumbo" + random.choice(["", "s", "ish"]))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0)) for i in range(600)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(399, None)], "doc_id long, toxic int")
    docs = documents(*rows)
    model = fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)) and scores[900] == scores[901] < 0.5


def test_texts_without_labels_get_low_scores(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit_toxicity(documents((1, "a")), none) == ToxicityModel({})


def _page(k, extra=""):
    return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><div class=top>Our site</div><nav>Menu {k}</nav>"
            f"<div id='text'><p>First <b>part</b> {k}\n of&nbsp;text<p>Tom &amp; Ann {k}{extra}</div><div class='comments'><p>Nice {k}</div>"
            f"<div class=low>All rights reserved</div></body>")


def test_constant_nodes_are_template(spark):
    rows = [(k, f"https://Example.org/{k}", _page(k)) for k in range(8)] + [(90, "https://example.org/x", None), (91, None, "<p>Lone")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "First part 3 of text\nTom & Ann 3" and found[90] == "" and found[91] == "Lone"


def test_article_is_taken_without_what_surrounds_it():
    page = Page("<header>Site</header><main><article><header><h1>Title</h1></header><p>Text<br>more</p><aside>Ad</aside><form>Mail</form>"
                "<div class='related links'>See</div></article></main><footer>End</footer><!-- <p>no</p> --><p>Outside")
    assert page.main_text(set()) == "Title\nText more"


def test_alignment_keeps_order():
    a, b = Page("<ul><li>1<li>2</ul><p>x"), Page("<p>0</p><ul><li>1</ul><p>x")
    pairs = {(a.labels[x], b.texts.get(y)) for x, y in aligned_nodes(a, b)}
    assert ("p ", "x") in pairs and len(pairs) == 4

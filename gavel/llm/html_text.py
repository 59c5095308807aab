"""Main text of web pages by wrapper induction.

The pages of a host come from one template. One page of ordinary length is the host's reference; the tree
of every other page is aligned with it by simple tree matching, and each reference node counts the pages in
which its partner has the same text. Nodes whose text is constant are template, the others are slots that
content fills. A second alignment removes the template from each page. Elements that say by their tag,
class, id or role that they are not the article (menus, adverts, forms, comments) are left out as well.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import broadcast_if_small, saved

# A text is template if it is the same in this share of at least so many pages that differ from the reference.
CONSTANT_SHARE = 0.7
LEAST_PAGES = 5

# Pairs of children above which equal ones are also matched from the start.
LONG_LISTS = 10_000

# Elements whose content is never text of the page.
RAW = "script|style|title|textarea|noscript|template|iframe|svg|math|select|object"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# Open elements that a new element ends without an end tag, one after the other.
ENDS = {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "tr": ("p", "td", "th", "tr"), "td": ("p", "td", "th"), "th": ("p", "td", "th")}
# A new block ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                           "p pre section table ul".split())
ASIDE_TAGS = frozenset("head nav footer aside form button dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu".split())
ASIDE_NAMES = frozenset("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
                        "popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar".split())
PAGE_HEADER = "header"

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)


class Page:
    """A page's tree of block elements, and its blocks of text in order as ``(node, text)``."""

    def __init__(self, source: str) -> None:
        self.labels, self.parents, self.children, self.outside = ["#page"], [0], [[]], [False]
        self.blocks: list[tuple[int, str]] = []
        self.articles, self.inside = False, [False]
        node, done, pieces = 0, 0, []
        for token in _TOKEN.finditer(source):
            pieces.append(source[done:token.start()])
            done = token.end()
            tag = (token[3] or "").lower()
            if tag in INLINE or not tag:
                if tag == "br":
                    pieces.append(" ")
                continue
            self._add(node, pieces)
            pieces = []
            node = self._close(node, tag) if token[2] else self._open(node, tag, token[4])
        pieces.append(source[done:])
        self._add(node, pieces)
        self.texts: dict[int, str] = {}
        for node, text in self.blocks:
            self.texts[node] = f"{self.texts[node]}\n{text}" if node in self.texts else text

    def _add(self, node: int, pieces: list[str]) -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            self.blocks.append((node, text))

    def _tag(self, node: int) -> str:
        return self.labels[node].partition(" ")[0]

    def _open(self, node: int, tag: str, attributes: str) -> int:
        ended = ENDS.get(tag, ("p",) if tag in ENDS_PARAGRAPH else ())
        while self._tag(node) in ended:
            node = self.parents[node]
        if tag in VOID:
            return node
        names = {k.lower(): (a or b or c).lower() for k, a, b, c in _NAMES.findall(attributes)} if "=" in attributes else {}
        words = set(re.split(r"[^a-z]+", f"{names.get('class', '')} {names.get('id', '')}")) if names else ()
        aside = (tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(words) or names.get("role") in ASIDE_ROLES
                 or bool(attributes and _HIDDEN.search(attributes))
                 or (tag == PAGE_HEADER or PAGE_HEADER in words) and not self.inside[node])
        new = len(self.labels)
        self.labels.append(f"{tag} {names.get('class', '')}")
        self.parents.append(node)
        self.children.append([])
        # The page itself is never beside the article, whatever its body is called.
        self.outside.append(self.outside[node] or aside and tag not in ("html", "body"))
        self.children[node].append(new)
        article = not self.outside[new] and (tag in ("article", "main") or names.get("role") == "main")
        self.articles = self.articles or article
        self.inside.append(self.inside[node] or article)
        return new

    def _close(self, node: int, tag: str) -> int:
        at = node
        while at and self._tag(at) != tag:
            at = self.parents[at]
        return self.parents[at] if at else node

    def main_text(self, template: set[int]) -> str:
        """Blocks of the article (of the page if it marks none) without template nodes, one a line."""
        return "\n".join(text for node, text in self.blocks
                         if not self.outside[node] and node not in template and (not self.articles or self.inside[node]))


def _shapes(page: Page, known: dict[tuple, int]) -> tuple[list[int], list[int]]:
    """For each node a number that equal subtrees share, and the subtree's number of nodes."""
    shapes, counts = [0] * len(page.labels), [1] * len(page.labels)
    for node in range(len(page.labels) - 1, -1, -1):
        shapes[node] = known.setdefault((page.labels[node], *[shapes[c] for c in page.children[node]]), len(known))
        counts[node] += sum(counts[c] for c in page.children[node])
    return shapes, counts


def aligned_nodes(a: Page, b: Page) -> list[tuple[int, int]]:
    """Pairs of nodes in the largest order-preserving match of two trees with equal labels.

    Equal subtrees at the ends of two lists of children always match whole, so only what stands between them is
    compared child by child.
    """
    known: dict[tuple, int] = {}
    (shapes_a, counts), (shapes_b, _) = _shapes(a, known), _shapes(b, known)
    sizes: dict[tuple[int, int], int] = {}

    def unequal(x: int, y: int) -> tuple[list[int], list[int], list[tuple[int, int]]]:
        """The children to compare, and the pairs of equal ones around them; at the start only in long lists."""
        left, right, n, m = a.children[x], b.children[y], 0, 0
        while n < len(left) and n < len(right) and shapes_a[left[-1 - n]] == shapes_b[right[-1 - n]]:
            n += 1
        ends = list(zip(left[len(left) - n:], right[len(right) - n:]))
        left, right = left[:len(left) - n], right[:len(right) - n]
        if len(left) * len(right) > LONG_LISTS:
            while m < len(left) and m < len(right) and shapes_a[left[m]] == shapes_b[right[m]]:
                m += 1
        return left[m:], right[m:], [*zip(left[:m], right[:m]), *ends]

    def size(x: int, y: int) -> int | None:
        return counts[x] if shapes_a[x] == shapes_b[y] else 1 if not a.children[x] or not b.children[y] else sizes.get((x, y))

    def table(left: list[int], right: list[int]) -> list[list[int]]:
        rows = [[0] * (len(right) + 1)]
        for u in left:
            above, row = rows[-1], [0]
            for j, v in enumerate(right):
                best = above[j + 1] if above[j + 1] > row[j] else row[j]
                if a.labels[u] == b.labels[v]:
                    both = above[j] + size(u, v)
                    best = both if both > best else best
                row.append(best)
            rows.append(row)
        return rows

    def measure(x: int, y: int) -> None:
        """Find the sizes of the pair and of all pairs below it, the lowest first."""
        waiting = [(x, y, False)]
        while waiting:
            x, y, ready = waiting.pop()
            if size(x, y) is not None:
                continue
            left, right, equal = unequal(x, y)
            if ready:
                sizes[x, y] = 1 + table(left, right)[-1][-1] + sum(counts[u] for u, _ in equal)
                continue
            waiting.append((x, y, True))
            by_label: dict[str, list[int]] = defaultdict(list)
            for v in right:
                by_label[b.labels[v]].append(v)
            waiting += [(u, v, False) for u in left for v in by_label.get(a.labels[u], ()) if size(u, v) is None]

    measure(0, 0)
    pairs, waiting = [], [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        pairs.append((x, y))
        if a.children[x] and b.children[y]:
            left, right, equal = unequal(x, y)
            waiting += equal
            i, j = len(left), len(right)
            rows = table(left, right) if i and j else []
            while i and j:
                u, v = left[i - 1], right[j - 1]
                if a.labels[u] == b.labels[v] and rows[i][j] == rows[i - 1][j - 1] + size(u, v):
                    waiting.append((u, v))
                    i, j = i - 1, j - 1
                elif rows[i][j] == rows[i - 1][j]:
                    i -= 1
                else:
                    j -= 1
    return pairs


@lru_cache(maxsize=256)
def _reference(source: str) -> Page:
    return Page(source)


def _constant(page: Page, reference: Page) -> list[tuple[int, int]]:
    """Aligned nodes with the same text, as ``(reference node, page node)``."""
    return [(x, y) for x, y in aligned_nodes(reference, page) if x in reference.texts and reference.texts[x] == page.texts.get(y)]


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str | None, int], int] = defaultdict(int)
        for host, source, reference in zip(*(c.to_pylist() for c in batch.columns)):
            known, page = _reference(reference), Page(source)
            if page.main_text(set()) != known.main_text(set()):
                votes[host, -1] += 1
                for node, _ in _constant(page, known):
                    votes[host, node] += 1
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in votes], pa.string()), pa.array([n for _, n in votes], pa.int32()),
                                          pa.array(votes.values(), pa.int64())], ["host", "node", "votes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, reference, template in zip(*(c.to_pylist() for c in batch.columns[2:])):
            page, nodes = Page(source), set(template or ())
            constant = {y for x, y in _constant(page, _reference(reference)) if x in nodes} if nodes else set()
            texts.append(page.main_text(constant))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["key", "url", "text"])


def host_references(pages: DataFrame) -> DataFrame:
    """One page per host, ``host, reference``: the shortest that is at least as long as a quarter of its pages are."""
    sizes = saved(pages.select("host", F.length("html").alias("length"), F.xxhash64("html").alias("hash")), "page-sizes")
    usual = sizes.groupBy("host").agg(F.percentile_approx("length", 0.25).alias("usual"))
    chosen = (sizes.join(usual, "host").where("length >= usual")
              .groupBy("host").agg(F.min(F.struct("length", "hash")).alias("chosen")).select("host", "chosen.hash"))
    chosen = broadcast_if_small(saved(chosen, "chosen"), "host")
    return (pages.withColumn("hash", F.xxhash64("html")).join(chosen, ["host", "hash"], "left_semi")
            .groupBy("host").agg(F.min("html").alias("reference")))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Main text of each row of ``pages``: ``key, url, text``.

    White space inside a block becomes one space, and blocks are joined by line feeds in page order. NULL
    and empty pages have an empty text. Pages without a host in their address form one host. Copies of a
    page do not make its text template: only pages with another text than the reference count.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    read = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(source), F.lit("")).alias("html"), host.alias("host"))
    references = broadcast_if_small(saved(host_references(read), "references"), "reference")
    votes = (read.join(references, "host").select("host", "html", "reference")
             .mapInArrow(_vote, "host string, node int, votes long").groupBy("host", "node").agg(F.sum("votes").alias("votes")))
    nodes = votes.groupBy("host").agg(
        F.max(F.when(F.col("node") < 0, F.col("votes"))).alias("pages"),
        F.collect_list(F.when(F.col("node") >= 0, F.struct("node", "votes"))).alias("nodes"))
    templates = nodes.where(F.col("pages") >= LEAST_PAGES).select("host", F.transform(
        F.filter("nodes", lambda n: n["votes"] >= CONSTANT_SHARE * F.col("pages")), lambda n: n["node"]).alias("template"))
    known = broadcast_if_small(saved(references.join(templates, "host", "left"), "templates"), "reference")
    key_type = read.schema["key"].dataType.simpleString()
    return (read.join(known, "host").select("key", "url", "html", "reference", "template")
            .mapInArrow(_extract, f"key {key_type}, url string, text string")
            .withColumnsRenamed({"key": key, "url": url}))

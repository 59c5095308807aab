"""A trie of conversations: every sequence of turns that some conversation begins with is a node.

Nodes come from grouping turns by the hash of everything up to them. Totals over subtrees are then found by
time-forward processing: the nodes of a shard are sorted by reverse level order, and each one sends its totals
to its parent through a priority queue, which writes to disk what exceeds its share of memory.

A node is in the trie's top part if more conversations pass through it than the square root of the number of
turns; the root always is. Below it, each subtree is a shard, and it has at most that many nodes on a level. The
top part has at most that many nodes altogether, so one task can pass the shards' totals on to the root.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import saved

# Messages that a priority queue holds in memory.
QUEUE_LIMIT = 200_000
# Identifiers of neighbouring conversations that are written together.
ID_BLOCK = 4096
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()

KEY, PARENT = ["key_a", "key_b"], ["parent_a", "parent_b"]
NODE = ["depth", *KEY, *PARENT, "conv_id", "n_convs", "n_bytes", "n_children", "n_leaves", "saved_tokens"]
TOTALS = ("depth long, key_a long, key_b long, parent_a long, parent_b long, conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, parent_conv_id long")
OUT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples of plain values with a bounded part in memory.

    When that part is full, it is written in order to an unnamed temporary file, which only this task reads.
    """

    def __init__(self, limit: int = QUEUE_LIMIT) -> None:
        self._limit, self._held, self._fronts = limit, [], []

    @staticmethod
    def _stored(items: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for item in items:
                pickle.dump(item, file, pickle.HIGHEST_PROTOCOL)
            file.seek(0)
            yield ()
            for _ in items:
                yield pickle.load(file)

    def push(self, item: tuple) -> None:
        heapq.heappush(self._held, item)
        if len(self._held) > self._limit:
            run = self._stored(sorted(self._held))
            next(run)
            self._held = []
            heapq.heappush(self._fronts, (next(run), len(self._fronts), run))

    def first(self) -> tuple | None:
        """The smallest item, which stays in the queue; None if there is none."""
        held, stored = self._held[:1], self._fronts[:1]
        return min([*held, *(front[0] for front in stored)], default=None)

    def pop(self) -> tuple:
        """Take out the smallest item."""
        if not self._fronts or self._held and self._held[0] <= self._fronts[0][0]:
            return heapq.heappop(self._held)
        item, number, run = self._fronts[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self._fronts)
        else:
            heapq.heapreplace(self._fronts, (following, number, run))
        return item


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names)


def with_totals(nodes: Iterator[tuple], limit: int = QUEUE_LIMIT) -> Iterator[tuple]:
    """Nodes with their subtrees' totals, from nodes sorted by shard, falling depth and key.

    A node waits in the queue for its parent, which adds it up and gives it its ``conv_id``. Nodes whose
    parent is not in the shard come out without one.
    """
    queue = SpillingQueue(limit)
    shard = None
    for of, depth, a, b, *parent, conv_id, n_convs, n_bytes, n_children, n_leaves, saved_tokens in nodes:
        if of != shard:
            yield from _without_parent(queue)
            shard = of
        saved_tokens += (n_convs - 1) * n_bytes
        while (first := queue.first()) is not None and first[:3] <= (-depth, a, b):
            child = queue.pop()
            if child[:3] == (-depth, a, b):
                n_children, n_leaves, saved_tokens = n_children + 1, n_leaves + child[-2], saved_tokens + child[-1]
                yield (*child[3:], conv_id)
            else:
                yield (*child[3:], None)
        queue.push((1 - depth, *parent, depth, a, b, *parent, conv_id, n_convs, n_children, n_leaves or 1, saved_tokens))
    yield from _without_parent(queue)


def _without_parent(queue: SpillingQueue) -> Iterator[tuple]:
    while queue.first() is not None:
        yield (*queue.pop()[3:], None)


def _process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in TOTALS.split(", ")]
    return _batches(with_totals(_rows(batches)), names, [pa.int64()] * len(names))


def _memberships(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: the node it reaches, the node before, and whether it ends there."""
    content = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate(("_a", "_b"))]
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    read = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text).select(
        "conv_id", "turn", "role", *content, F.octet_length("text").cast("long").alias("n_bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "_a", "_b")
    placed = read.withColumn("depth", F.row_number().over(order).cast("long")).withColumn("ends", F.lead("depth").over(
        Window.partitionBy("conv_id").orderBy("depth")).isNull())
    # A prefix is told by the exclusive or of its turns' hashes, each of which includes the turn's place.
    own = [F.xxhash64("depth", c) for c in ("_a", "_b")]
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.select("*", *[x.alias(f"_own{k}") for k, x in enumerate(own)]).select(
        "*", *[F.bit_xor(f"_own{k}").over(upto).alias(name) for k, name in enumerate(KEY)])
    return keyed.select("conv_id", "depth", *KEY, *[F.col(k).bitwiseXOR(F.col(f"_own{n}")).alias(p) for n, (k, p) in enumerate(zip(KEY, PARENT))],
                        "n_bytes", "ends")


def _same(left: list[str], right: list[str]) -> Column:
    return (F.col(left[0]) == F.col(right[0])) & (F.col(left[1]) == F.col(right[1]))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        node, state = None, hashlib.sha256()
        for a, b, _, text in _rows(batches):
            if node == (a, b):
                state.update(b",")
            else:
                if node:
                    yield (*node, state.hexdigest())
                node, state = (a, b), hashlib.sha256()
            state.update(text.encode())
        if node:
            yield (*node, state.hexdigest())
    return _batches(digests(), ["end_a", "end_b", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined identifiers of the conversations that end in each node.

    ``ends`` has ``key_a, key_b, conv_id``. Identifiers are gathered in blocks of neighbouring numbers, and
    the digest takes in one block after the other, so that no node's list is held at once.
    """
    blocks = ends.groupBy(*KEY, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block")
            .mapInArrow(_digest, "end_a long, end_b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    A node is named by ``depth`` and ``conv_id``, the smallest conversation that begins with its turns.
    ``n_convs`` counts these conversations, ``n_children`` the nodes one turn longer, and ``n_leaves`` the
    nodes without children in its subtree. ``saved_tokens`` is what storing each node once saves in its
    subtree, in bytes of text. ``ends_sha256`` digests the conversations that end in the node.

    ``conversations`` may list further ``conv_id`` values, which have no turns and end in the root. Turns are
    ordered by number, NULL first; turns with the same number by role and then a hash of the text, so that
    repeated rows count as turns of their own. A NULL role or text counts as empty. Rows without a
    conversation are left out. Without conversations there are no nodes. Other columns are ignored.
    """
    passed = saved(_memberships(turns), "trie-turns")
    ids = passed.where("depth = 1").select("conv_id")
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        turnless = others.distinct().join(ids, "conv_id", "left_anti")
    else:
        turnless = ids.limit(0)
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", *KEY, *PARENT)]
    roots = ids.unionByName(turnless).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = (passed.groupBy("depth", *KEY).agg(*[F.first(c).alias(c) for c in PARENT], F.min("conv_id").alias("conv_id"),
                                               F.count("*").alias("n_convs"), F.first("n_bytes").alias("n_bytes"))
             .unionByName(roots.select(*zero, "conv_id", "n_convs", F.lit(0).cast("long").alias("n_bytes"))))
    nodes = saved(nodes, "trie-nodes")

    # The top part is bounded by the square root of the number of turns, so it is broadcast.
    most = math.isqrt(passed.count())
    in_top = (F.col("n_convs") > most) | (F.col("depth") == 0)
    top = nodes.where(in_top)
    top_keys = top.select(*[F.col(c).alias(f"top_{c}") for c in KEY], F.col("conv_id").alias("top_conv_id"))
    # Each conversation's first node below the top part is the root of its shard.
    shards = (passed.join(F.broadcast(top_keys), _same(KEY, ["top_key_a", "top_key_b"]), "left_anti")
              .groupBy("conv_id").agg(F.min(F.struct("depth", *KEY)).alias("_root")).select("conv_id", F.xxhash64("_root").alias("shard")))
    none = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    below = (nodes.where(~in_top).select(*NODE[:-3], *none).join(shards, "conv_id").select("shard", *NODE)
             .repartition("shard").sortWithinPartitions("shard", F.desc("depth"), *KEY).mapInArrow(_process, TOTALS))
    below = saved(below, "trie-shards")

    # What the shards' roots add to their parents in the top part.
    added = (below.where("parent_conv_id IS NULL").groupBy(*[F.col(c).alias(f"of_{c}") for c in PARENT])
             .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    above = (top.select(*NODE[:-3]).join(added, _same(KEY, ["of_parent_a", "of_parent_b"]), "left")
             .select(F.lit(0).cast("long").alias("shard"), *NODE[:-3], *sums)
             .repartition(1).sortWithinPartitions(F.desc("depth"), *KEY).mapInArrow(_process, TOTALS))
    named = below.join(F.broadcast(top_keys), F.col("parent_conv_id").isNull() & _same(PARENT, ["top_key_a", "top_key_b"]), "left").select(
        *KEY, *[F.coalesce("parent_conv_id", "top_conv_id").alias(c) if c == "parent_conv_id" else c for c in OUT])

    ends = passed.where("ends").select(*KEY, "conv_id").unionByName(turnless.select(*zero[1:3], "conv_id"))
    return (named.unionByName(above.select(*KEY, *OUT)).join(end_digests(ends), _same(KEY, ["end_a", "end_b"]), "left")
            .select(*OUT, F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256")))

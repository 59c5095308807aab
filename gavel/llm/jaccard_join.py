"""Exact similarity join of documents on their sets of four-word shingles, by grouped prefixes.

With the shingles of all sets in one order, two sets can only be 85 % alike if their first shingles, the prefix,
have one in common. Rare shingles come first in that order, so that few sets share one. Sets with the same prefix
and size are one group; groups meet through the shingles of their prefixes, pairs of groups are filtered by size
and position, and their members are then compared in full.

How rare a shingle is comes from a table of counts of fixed size, filled from all documents. Shingles that share a
count are only put later than they could be: any order gives the same links.

Where many sets share a shingle, their pairs are not listed. Each set is first compared with a few neighbours, and
only those that are then in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.storage import saved
from gavel.llm.tokens import mixed, shingles, text_slices, words_of
from gavel.operators.clusters import connected_components

SHINGLE_WORDS = 4
# Linked when 100 * intersection >= 85 * union.
PERCENT = 85
# Counts that tell how rare shingles are: 2**18 numbers, whatever the number of documents.
COUNT_BITS = 18
# Each shingle flips one of these bits of its set; sets differ by at least as many shingles as bits.
FLIP_WORDS = 16
# Of lists up to this length, all pairs are looked at from the start.
SHORT_LIST = 32
ORDERS = 4
# Sets sharing a shingle that are ordered, or compared with all others, in one task.
BLOCK = 1000

SIGNED = "doc_id {id}, n_shingles long, digest binary, part_of binary, prefix array<long>, bits array<long>"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        text = pc.fill_null(batch.column(1), "")
        for begin, end in text_slices(text):
            found = words_of(text.slice(begin, end - begin))
            yield batch.column(0).slice(begin, end - begin), [
                shingles(found.hashes[a:b], SHINGLE_WORDS) for a, b in zip(found.first[:-1], found.first[1:])]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**COUNT_BITS, dtype=np.int64)
    for _, sets in _sets(batches):
        counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall in each bucket; at most ``2**COUNT_BITS`` rows reach the driver."""
    rows = texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2**COUNT_BITS, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _digest(hashes: np.ndarray, size: int) -> bytes:
    """128 bits that identify a list of hashes and a size."""
    at = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    sums = mixed(hashes + at).sum(dtype=np.uint64), mixed(hashes ^ (at << np.uint64(32))).sum(dtype=np.uint64)
    return mixed(np.array(sums, dtype=np.uint64) + np.uint64(size)).tobytes()


def prefix_length(size: int) -> int:
    """How many shingles of a set must include one of every set that is similar enough."""
    return size - -(-PERCENT * size // 100) + 1 if size else 0


def _flips(hashes: np.ndarray) -> np.ndarray:
    """Bits that are set where an odd number of shingles falls on them."""
    odd = np.bincount((hashes % np.uint64(64 * FLIP_WORDS)).astype(np.int64), minlength=64 * FLIP_WORDS) % 2
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).view(np.int64)))


def _sign(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches):
        prefixes = [s[np.lexsort((s, counts[_bucket(s)]))[:prefix_length(len(s))]] for s in sets]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s, len(s)) for s in sets], pa.binary()),
             pa.array([_digest(p, len(s)) for p, s in zip(prefixes, sets)], pa.binary()), _lists(prefixes), _lists([_flips(s) for s in sets])],
            ["doc_id", "n_shingles", "digest", "part_of", "prefix", "bits"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays([pa.array([_digest(s, len(s)) for s in sets], pa.binary()), _lists(sets)], ["digest", "set"])


def _possible(a: str, b: str) -> Column:
    """Whether two sets can be similar enough, by their sizes and by the bits in which they differ."""
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    differing = sum((F.bit_count(F.get(f"{a}.bits", F.lit(k)).bitwiseXOR(F.get(f"{b}.bits", F.lit(k)))) for k in range(FLIP_WORDS)), F.lit(0))
    # Of two similar sets, at most (100 - PERCENT) / (100 + PERCENT) of both sizes are not shared.
    return ((100 * F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= PERCENT * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles"))
            & ((100 + PERCENT) * differing <= (100 - PERCENT) * sizes))


def _meet_early(a: str, b: str) -> Column:
    """Whether two sets can be similar enough if the shingle at these places is the first that they share."""
    rest = F.least(F.col(f"{a}.n_shingles") - F.col(f"{a}.at"), F.col(f"{b}.n_shingles") - F.col(f"{b}.at"))
    return (100 + PERCENT) * rest >= PERCENT * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _linked(a: str, b: str) -> Column:
    """Whether the full sets in two columns are similar enough."""
    return (100 + PERCENT) * F.size(F.array_intersect(a, b)) >= PERCENT * (F.size(a) + F.size(b))


def _confirmed(pairs: DataFrame, near: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough; sets are read again from one document of each."""
    wanted = near.join(pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct(), "vertex", "left_semi").select("doc_id", "digest", "vertex")
    ids = wanted.select(F.col("doc_id").alias("_id")).distinct()
    sets = (texts.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").mapInArrow(_full_sets, "digest binary, set array<long>")
            .join(wanted.select("digest", "vertex"), "digest").dropDuplicates(["digest"]).select("vertex", "set"))
    sets = saved(sets, "sets")
    return pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b").where(_linked("_a", "_b")).select("a", "b")


def _neighbours(lists: DataFrame, of: str) -> DataFrame:
    """Pairs ``(a, b)`` of each vertex with the first of its list and with the one before it, in blocks of bounded size."""
    sized = lists.groupBy(of).agg(F.count("*").alias("_n"), F.min("vertex").alias("_first")).where("_n > 1")
    block = F.pmod(F.xxhash64("vertex"), F.ceil(F.col("_n") / BLOCK)).alias("_block")
    # Lists of the same sets have one of a few orders, which gives each set a few different neighbours.
    order = Window.partitionBy(of, "_block").orderBy(F.xxhash64("vertex", F.pmod(of, F.lit(ORDERS))))
    beside = lists.join(sized, of).select(of, "vertex", "_first", block).withColumn("_before", F.lag("vertex").over(order))
    return (beside.select("vertex", F.explode(F.array("_first", "_before")).alias("other")).where("vertex != other")
            .select(F.least("vertex", "other").alias("a"), F.greatest("vertex", "other").alias("b")).distinct())


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents joined by similar texts: ``key, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest key reachable over links, itself included. A text with fewer than four
    words is one shingle; one without words (or NULL) has none and is linked with nothing. Rows with a NULL key
    take part in links. Repeated rows come out as often as they went in. Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counts = shingle_counts(texts)
    signed = saved(texts.mapInArrow(lambda batches: _sign(counts, batches), SIGNED.format(id=id_type)), "prefixes")
    vertices = saved(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "part_of", "prefix", "bits")])
        .withColumn("vertex", F.monotonically_increasing_id()), "vertices")

    # Each group goes by its first member. Only what several groups have is kept of their prefixes.
    groups = saved(vertices.groupBy("part_of").agg(F.min("vertex").alias("group"), F.count("*").alias("members")), "groups")
    postings = (vertices.join(groups.select("group"), F.col("vertex") == F.col("group"), "left_semi")
                .select(F.col("vertex").alias("group"), F.posexplode("prefix").alias("at", "shingle")))
    common = saved(postings.groupBy("shingle").agg(F.count("*").alias("n_groups")).where("n_groups > 1").select("shingle"), "shingles")
    postings = saved(postings.join(common, "shingle"), "postings")
    several = groups.where("members > 1").select("group")
    meeting = postings.select("group").unionByName(several).distinct()
    near = saved(vertices.select("doc_id", "digest", "vertex", "part_of", "n_shingles", "bits", F.get("prefix", F.lit(0)).alias("lead"))
                 .join(groups.join(meeting, "group", "left_semi").select("part_of", "group"), "part_of").drop("part_of"), "candidates")

    # Groups expanded to their members, listed by shingle. A group of several is listed at its first one in any case.
    # A set is in many lists, so these only have numbers; its bits are looked up for the pairs that come out.
    whole = near.where("vertex = group").join(several, "group", "left_semi").select("group", F.col("lead").alias("shingle"), F.lit(0).alias("at"))
    lists = postings.select("group", "shingle", "at").unionByName(whole).distinct().join(near.select("group", "vertex", "n_shingles"), "group")
    lengths = lists.groupBy("shingle").agg(F.count("*").alias("_n"))
    lists = saved(lists.join(lengths, "shingle").drop("group"), "lists")
    short, long = lists.where(F.col("_n") <= SHORT_LIST), lists.where(F.col("_n") > SHORT_LIST)

    # All pairs of short lists, and neighbours in long ones, as far as they can be similar enough.
    l, r = short.alias("l"), short.alias("r")
    pairs = l.join(r, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.vertex") < F.col("r.vertex")) & _meet_early("l", "r"))
    pairs = pairs.select(F.col("l.vertex").alias("a"), F.col("r.vertex").alias("b")).unionByName(_neighbours(long.select("shingle", "vertex"), "shingle")).distinct()
    known = near.select("vertex", F.struct("n_shingles", "bits").alias("_known"))
    pairs = saved(pairs.join(known.toDF("a", "l"), "a").join(known.toDF("b", "r"), "b").where(_possible("l", "r")).select("a", "b"), "pairs")

    labels = near.select("vertex").join(connected_components(_confirmed(pairs, near, texts)), "vertex", "left")
    labels = saved(labels.select("vertex", F.coalesce("component", "vertex").alias("part")), "parts")

    # Then all pairs of long lists that are still in different components and can be similar enough. One side of
    # a list is dealt over blocks, and the other goes to all of them.
    parted = long.join(labels, "vertex")
    apart = parted.groupBy("shingle").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low != _high").select("shingle")
    members = parted.join(apart, "shingle").join(near.select("vertex", "bits"), "vertex").withColumn("_blocks", F.ceil(F.col("_n") / BLOCK).cast("int"))
    l = members.withColumn("_block", F.pmod(F.xxhash64("vertex"), F.col("_blocks")).cast("int")).alias("l")
    r = members.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).alias("r")
    rest = l.join(r, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l._block") == F.col("r._block")) & (F.col("l.part") < F.col("r.part"))
                  & _meet_early("l", "r") & _possible("l", "r")).select(F.col("l.vertex").alias("a"), F.col("r.vertex").alias("b")).distinct()
    found = _confirmed(saved(rest, "pairs"), near, texts)
    for side in ("a", "b"):
        found = found.join(labels.toDF(side, f"_{side}"), side)
    merged = connected_components(found.select(F.col("_a").alias("a"), F.col("_b").alias("b"))).toDF("part", "_whole")

    # Components are named for the smallest key in them.
    named = labels.join(merged, "part", "left").select("vertex", F.coalesce("_whole", "part").alias("part")).join(near.select("vertex", "doc_id"), "vertex")
    names = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "part").select("vertex", "component_id")
    own = vertices.select("digest", "vertex", F.col("doc_id").alias("own"))
    return (signed.select("doc_id", "n_shingles", "digest").join(own, "digest", "left").join(named, "vertex", "left")
            .select(F.col("doc_id").alias(key), "n_shingles", F.coalesce("component_id", "own", "doc_id").alias("component_id")))

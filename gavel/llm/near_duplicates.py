"""Near-duplicate documents by b-bit MinHash.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of at least 0.75.
Each different set gets 128 minima of random permutations. Bands of four whole minima gather candidates;
after that only the low four bits of each minimum are kept, packed into eight integers, and counting
equal groups of bits estimates the similarity, corrected for bits that agree by chance. Pairs that the
estimate does not rule out are confirmed on the full sets.

Large groups of copies are joined without listing their pairs: equal sets are one vertex from the start,
each vertex is first compared with a few neighbours of each of its bands, and only vertices that are then
still in different components are compared with each other.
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

SHINGLE_WORDS = 5
# Linked when 100 * intersection >= 75 * union. A pair at this similarity misses all bands once in 200,000.
PERCENT = 75
BANDS, ROWS = 32, 4
PERMUTATIONS = BANDS * ROWS
BITS = 4
PACKED = PERMUTATIONS * BITS // 64
# Estimates scatter by 0.04 around the similarity; pairs more than four times that below 0.75 are ruled out.
LEAST_ESTIMATE = 0.58
# Members of one band that are ordered together.
BLOCK = 1000

_random = np.random.default_rng(1)
_FACTORS = _random.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)
_SHIFTS = (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))

SIGNATURES = "doc_id {id}, n_shingles long, vertex binary, packed array<long>, bands array<long>"


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each permutation over a set of shingles."""
    low = np.full(PERMUTATIONS, 2**32 - 1, dtype=np.uint32)
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(keys), 2048):
        np.minimum(low, (keys[at:at + 2048, None] * _FACTORS + _TERMS).min(axis=0), out=low)
    return low


def _digest(sets: np.ndarray) -> bytes:
    """128 bits that identify a sorted set of 64-bit hashes."""
    at = np.arange(1, len(sets) + 1, dtype=np.uint64)
    return np.array([mixed(sets + at).sum(dtype=np.uint64), mixed(sets ^ (at << np.uint64(32))).sum(dtype=np.uint64)]).tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        text = pc.fill_null(batch.column(1), "")
        for begin, end in text_slices(text):
            found = words_of(text.slice(begin, end - begin))
            yield batch.column(0).slice(begin, end - begin), [
                shingles(found.hashes[a:b], SHINGLE_WORDS) for a, b in zip(found.first[:-1], found.first[1:])]


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow column of lists."""
    flat = pa.array(np.ascontiguousarray(rows).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), flat)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches):
        minima = np.stack([_minima(s) for s in sets])
        bits = (minima & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(len(sets), PACKED, -1)
        packed = np.bitwise_or.reduce(bits << _SHIFTS, axis=2)
        bands = np.full((len(sets), BANDS), np.arange(BANDS), dtype=np.uint64)
        for row in range(ROWS):
            bands = mixed(bands + np.uint64(1) + minima.reshape(len(sets), BANDS, ROWS)[:, :, row])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.binary()),
             _lists(packed), _lists(bands)], ["doc_id", "n_shingles", "vertex", "packed", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets in _sets(batches):
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([_digest(s) for s in sets], pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["vertex", "set"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures, corrected for chance agreement."""
    unequal = F.lit(0)
    for k in range(PACKED):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        unequal = unequal + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 2.0**-BITS
    return (1 - unequal / PERMUTATIONS - chance) / (1 - chance)


def _possible(a: str, b: str) -> Column:
    """Whether two vertices can be similar enough, by their sizes and signatures."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (100 * small >= PERCENT * large) & (estimated_similarity(F.col(f"{a}.packed"), F.col(f"{b}.packed")) >= LEAST_ESTIMATE)


def _linked(a: str, b: str) -> Column:
    """Whether the full sets in two columns are similar enough."""
    return (100 + PERCENT) * F.size(F.array_intersect(a, b)) >= PERCENT * (F.size(a) + F.size(b))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("vertex").alias("a"), F.col("set").alias("_a"))
    right = sets.select(F.col("vertex").alias("b"), F.col("set").alias("_b"))
    return pairs.join(left, "a").join(right, "b").where(_linked("_a", "_b")).select("a", "b")


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels ``(vertex, part)`` after new links ``(a, b)`` between parts."""
    merged = connected_components(links).select(F.col("vertex").alias("part"), "component")
    return labels.join(merged, "part", "left").select("vertex", F.coalesce("component", "part").alias("part"))


def _between_parts(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of vertices whose parts differ, with these as ``_a`` and ``_b``."""
    return (pairs.join(labels.select(F.col("vertex").alias("a"), F.col("part").alias("_a")), "a")
            .join(labels.select(F.col("vertex").alias("b"), F.col("part").alias("_b")), "b").where("_a != _b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: ``key, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest key reachable over links, itself included, and ``kept`` marks the
    document with that key. A text with fewer than five words is one shingle; one without words (or NULL)
    has none and is linked with nothing. Rows that repeat a key and text are all kept or all not. Rows with
    a NULL key take part in links and are kept only where no document of their group has a key. Other
    columns are ignored.
    """
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = saved(texts.mapInArrow(_sign, SIGNATURES.format(id=id_type)), "signatures")
    vertices = (signed.where("n_shingles > 0").groupBy("vertex")
                .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                     F.first("packed").alias("packed"), F.first("bands").alias("bands")))
    vertices = saved(vertices, "vertices")

    # Bands with several members. Each member keeps the next bands' keys, which order similar sets together.
    banded = vertices.select("vertex", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members"), F.min("vertex").alias("first")).where("members > 1")
    crowded = saved(banded.join(shared, "band"), "bands")
    near = saved(vertices.join(crowded.select("vertex").distinct(), "vertex", "left_semi"), "candidates")
    members = crowded.join(near, "vertex").withColumn("at", F.array_position("bands", F.col("band")).cast("int"))
    block = F.pmod(F.xxhash64("vertex", "band"), F.ceil(F.col("members") / BLOCK))
    ordered = Window.partitionBy("band", "block").orderBy(
        *[F.get("bands", F.pmod(F.col("at") + k, F.lit(BANDS))) for k in range(3)], "vertex")
    beside = members.withColumn("block", block).withColumn("previous", F.lag("vertex").over(ordered))
    pairs = (beside.select("vertex", F.explode(F.array("first", "previous")).alias("other")).where("vertex != other")
             .select(F.least("vertex", "other").alias("a"), F.greatest("vertex", "other").alias("b")).distinct())
    left, right = near.select(F.col("vertex").alias("a"), F.struct("n_shingles", "packed").alias("l")), near.select(
        F.col("vertex").alias("b"), F.struct("n_shingles", "packed").alias("r"))
    pairs = saved(pairs.join(left, "a").join(right, "b").where(_possible("l", "r")).select(
        "a", "b", estimated_similarity(F.col("l.packed"), F.col("r.packed")).alias("estimate")), "pairs")

    # Full sets of the vertices in question, read again from one document of each.
    wanted = near.select(F.col("doc_id").alias("_id")).distinct()
    sets = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").mapInArrow(
        _full_sets, "vertex binary, set array<long>")
    sets = saved(sets.join(near.select("vertex"), "vertex", "left_semi").dropDuplicates(["vertex"]), "sets")

    # First every vertex with its most similar neighbour, then with the others that are still apart.
    labels = near.select("vertex", F.col("vertex").alias("part"))
    best = pairs.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    labels = saved(_relabelled(labels, _confirmed(best, sets)), "parts")
    rest = _between_parts(pairs, labels)
    links = _confirmed(rest.select("a", "b"), sets)
    labels = saved(_relabelled(labels, _between_parts(links, labels).select(F.col("_a").alias("a"), F.col("_b").alias("b"))), "parts")

    # What is left of each band: members of different parts, compared with each other. Only those that can be
    # linked to another one get their full sets, which are part of the join's condition, so that only links come
    # out of it.
    parted = crowded.select("vertex", "band").join(labels, "vertex")
    several = parted.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    members = saved(parted.join(several.select("band"), "band", "left_semi")
                    .join(near.select("vertex", "n_shingles", "packed", "bands"), "vertex"), "members")
    l, r = F.col("l.band"), F.col("r.band")
    comparable = (l == r) & _possible("l", "r") & (F.get(F.array_intersect("l.bands", "r.bands"), F.lit(0)) == l)
    members = members.alias("l").join(members.alias("r"), comparable & (F.col("l.part") != F.col("r.part")), "left_semi").join(sets, "vertex")
    links = members.alias("l").join(members.alias("r"), comparable & (F.col("l.part") < F.col("r.part")) & _linked("l.set", "r.set"))
    labels = _relabelled(labels, links.select(F.col("l.part").alias("a"), F.col("r.part").alias("b")))

    # Components are named for the smallest key in them.
    named = labels.join(near.select("vertex", "doc_id"), "vertex")
    names = named.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "part").select("vertex", "component_id")
    single = vertices.select("vertex", F.col("doc_id").alias("own"))
    return (signed.join(single, "vertex", "left").join(named, "vertex", "left")
            .withColumn("component_id", F.coalesce("component_id", "own", "doc_id"))
            .select(F.col("doc_id").alias(key), "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))

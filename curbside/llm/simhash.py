"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint is embedded as the number of set bits in each of its sixteen
4-bit segments.  The Manhattan distance of two such count vectors never exceeds
the bit distance of the fingerprints, so it serves as a lower bound.  Vectors
at distance two or less share a grid point at distance one or less from both.
Each fingerprint is therefore sent to its own grid point and the up to 32
around it, and only fingerprints that meet another one go on.

The exact check uses the same idea on bits: fingerprints within two bits of
each other share a value at one bit or less from both, and all that share such
a value are within two bits.  Linking each of them to the smallest one keeps
the links of a group as many as its members, however dense it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import rows_of, saved

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
SEGMENT_BITS = 4
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
CHUNK_WORDS = 65_536


def simhash(text: bytes) -> int:
    """Fingerprint of a UTF-8 text: bit b is set when it is set in over half of
    the hashes of all word shingles, repeats included.  No words give zero."""
    words = WORD.findall(text.lower())  # bytes: only A-Z change
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    counts, total = np.zeros(BITS, np.int64), len(words) - width + 1
    for at in range(0, total, CHUNK_WORDS):
        part = words[at:at + CHUNK_WORDS + width - 1]
        joined = b" ".join(part)
        ends = [e - 1 for e in accumulate(len(w) + 1 for w in part)]
        starts = [0, *(e + 1 for e in ends)]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:])],
                          np.dtype("<u8"))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.dtype("<i8"))[0])


def _fingerprint_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in rows_of(batches):
        prints = [simhash(t or b"") for t in texts]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) of every whole text; a null text counts as empty."""
    return (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(_fingerprint_batches, "doc_id bigint, fingerprint bigint"))


def segment_counts(value: Column) -> Column:
    """Set bits of each 4-bit segment, itself packed into the 4 bits of that segment."""
    even, odd = (v.bitwiseAND(F.lit(0x5555555555555555)) for v in (value, F.shiftrightunsigned(value, 1)))
    pairs = even.bitwiseXOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))
    low, high = (v.bitwiseAND(F.lit(0x3333333333333333)) for v in (pairs, F.shiftrightunsigned(pairs, 2)))
    return low + high


def grid_points(counts: Column) -> Column:
    """The packed count vector and its neighbours at distance one, each count between 0 and 4."""
    moves = [F.lit(0).cast("bigint")]
    for at in range(0, BITS, SEGMENT_BITS):
        step = F.lit(1 << at).cast("bigint")
        n = F.shiftrightunsigned(counts, at).bitwiseAND(F.lit(7))
        moves += [F.when(n < SEGMENT_BITS, step), F.when(n > 0, -step)]
    return F.transform(F.array_compact(F.array(*moves)), lambda m: counts + m)


def links(nodes: DataFrame) -> DataFrame:
    """``a, b`` with ``b < a``: links that join all ``node``s whose distinct
    ``fingerprint``s are within two bits, directly or through others."""
    points = nodes.select("node", "fingerprint", F.explode(grid_points(segment_counts(F.col("fingerprint")))).alias("point"))
    shared = points.groupBy("point").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("point")
    near = points.join(shared, "point", "left_semi")
    value = F.col("fingerprint")
    bits = F.array(*[F.lit(1 << b if b < BITS - 1 else -1 << b).cast("bigint") for b in range(BITS)])
    flips = F.transform(bits, value.bitwiseXOR)
    middles = saved(near.select("node", F.explode(F.filter(
        F.concat(F.array(value), flips), lambda m: segment_counts(m) == F.col("point"))).alias("middle")))
    smallest = middles.groupBy("middle").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (middles.join(smallest, "middle").where("node > b")
            .select(F.col("node").alias("a"), "b").distinct())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` links: the smallest node it reaches.

    Each step points the larger neighbours of every node at the smallest node
    it knows, then the smaller ones; chains shorten by half or more per step.
    Ends when a step changes nothing.
    """
    def step(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = both.join(lowest, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return (moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
                .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(edges)
    now = state(edges)
    while now[0]:
        edges = saved(step(step(edges, larger=True), larger=False))
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest id reachable over links.  Takes
    ``doc_id, text``; other columns are ignored.  Texts without words (null,
    empty, blank) have fingerprint zero and link like any other.  Ids are taken
    as unique; null ids are left out, since they cannot name a component.
    """
    prints = saved(fingerprints(docs.where(F.col("doc_id").isNotNull())))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = smallest_reachable(links(nodes))
    named = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

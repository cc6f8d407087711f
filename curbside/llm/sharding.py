"""Uniform random sharding with exact shard sizes.

Rows are dealt into blocks by a hash.  How many rows of each block go to each
shard is drawn from the multivariate hypergeometric distribution, the very
counts that a uniform shuffle of all rows would give.  Each block is permuted
and cut by these counts; each shard then permutes what it received.  Every
permutation is equally likely and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import shuffle_width

BLOCKS_PER_PARTITION = 8


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """Number of good items among ``drawn`` from ``good + bad``.

    Inverts the distribution outwards from its mode, where each probability
    follows from its neighbour, so populations may be of any size.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    peak = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left = rng.random() - peak
    down = up = peak
    below, above = mode, mode
    while left > 0 and (below > low or above < high):
        if above < high:
            up *= (good - above) * (drawn - above) / ((above + 1) * (bad - drawn + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - drawn + below) / ((good - below + 1) * (drawn - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
    return mode


def draw_counts(block_sizes: list[int], shard_sizes: list[int], rng: random.Random) -> list[list[int]]:
    """How many rows of each block go to each shard; rows and columns add up exactly."""
    room, out = list(shard_sizes), []
    for size in block_sizes:
        row, left, free = [], size, sum(room)
        for i, r in enumerate(room):
            free -= r
            n = hypergeometric(rng, r, free, left)
            row.append(n)
            room[i] -= n
            left -= n
        out.append(row)
    return out


def shuffle_into_shards(df: DataFrame, key: Column, n_shards: int, seed: int = 0) -> DataFrame:
    """All rows and columns of ``df`` as the struct ``row``, with ``shard``
    (0 to ``n_shards - 1``) and ``slot``, the row's place within its shard.

    Slots run from 0 without gaps.  ``key`` should tell rows apart, so that a
    computation repeated after a failure deals them alike; rows that agree in
    it are told apart by a hash of all columns, and fully equal rows are
    interchangeable.  Nulls in any column are allowed.
    """
    n_blocks = BLOCKS_PER_PARTITION * shuffle_width(df.sparkSession)
    whole = F.struct(*[df[c] for c in df.columns])
    rows = df.select(whole.alias("row"), key.alias("key")).select(
        "row", "key", F.xxhash64(F.lit(seed), "key", "row").alias("mark"), F.xxhash64(F.lit(~seed), "row").alias("rest"))
    rows = rows.withColumn("block", F.pmod("mark", F.lit(n_blocks)).cast("int"))

    sizes = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}  # n_blocks rows at most
    total, blocks = sum(sizes.values()), sorted(sizes)
    shard_sizes = [total // n_shards + (i < total % n_shards) for i in range(n_shards)]
    counts = draw_counts([sizes[b] for b in blocks], shard_sizes, random.Random(seed))
    cuts = df.sparkSession.createDataFrame(
        [(b, list(accumulate(c))) for b, c in zip(blocks, counts)], "block int, cuts array<bigint>")

    in_block = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "mark"), "key", "rest")
    dealt = (rows.withColumn("place", F.row_number().over(in_block)).join(F.broadcast(cuts), "block")
             .select("row", "key", "mark", "rest", F.size(F.filter("cuts", lambda c: c < F.col("place"))).alias("shard")))
    # The second permutation orders each shard by a new hash; its leading part names a bin, so that no task holds a shard.
    n_bins = max(1, n_blocks // n_shards)
    # Places follow from hashes alone, so bins are counted without moving the rows, which move twice and are never stored.
    turned = dealt.withColumn("turn", F.xxhash64(F.lit(seed + 2), "mark")).withColumn(
        "bin", F.floor((F.shiftrightunsigned("turn", 32) * n_bins) / F.lit(1 << 32)).cast("int"))
    bins = turned.groupBy("shard", "bin").count()
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    in_bin = Window.partitionBy("shard", "bin").orderBy(F.shiftrightunsigned("turn", 1), "turn", "key", "rest")
    return (turned.withColumn("place", F.row_number().over(in_bin)).join(F.broadcast(offsets), ["shard", "bin"])
            .select("row", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))

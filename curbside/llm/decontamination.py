"""Benchmark passages in documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and every window
is taken as the set of its shingles.  A document can only hold a window if it
holds the window's rarest shingle, so that one alone is looked up.  Its place in
the document tells where the window would have to lie: windows that would start
before the text or end after it are dropped, and the words there are compared
with the window's own.

Documents are never shuffled.  The benchmark is broadcast, in as many slices as
its size asks for, and only found passages are grouped.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import saved

SHINGLE_WORDS = 3
SLICE_ROWS = 200_000  # benchmark rows broadcast at once: some 50 MB
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters a to z in either case, and characters beyond ASCII."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(plain, NOT_IN_WORDS), "")


def with_shingles(rows: DataFrame, sizes: list[int], place: str) -> DataFrame:
    """A row per word of ``words``: its index as ``place`` and the hash of the shingle of each size that starts there."""
    neighbours = F.arrays_zip(*(F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(max(sizes))))
    spread = rows.select("*", F.posexplode(neighbours).alias(place, "_near"))
    whole = [F.when(F.col(place) + size <= F.size("words"), F.xxhash64(*(f"_near.w{k}" for k in range(size)))) for size in sizes]
    if len(sizes) == 1:
        return spread.withColumn("shingle", whole[0]).drop("_near")
    return spread.withColumn("shingle", F.explode(F.array(*whole))).drop("_near")


def join_in_slices(rows: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Inner join with a table that is broadcast whole if it is small and slice by slice if not."""
    n_slices = max(1, -(-small.count() // SLICE_ROWS))
    slices = [small.where(F.pmod(F.hash(key), F.lit(n_slices)) == i) for i in range(n_slices)] if n_slices > 1 else [small]
    return reduce(DataFrame.unionByName, (rows.join(F.broadcast(part), key) for part in slices))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents hold benchmark text.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns one row per document: ``doc_id, n_words, n_hit`` (words inside any
    occurrence of a window), ``spans`` (first word and word after the last of
    each occurrence, from 0, in order) and ``item_ids`` (items with occurring
    windows, in order).  An item of fewer than ``window`` words is a single
    window.  Null texts and texts without a word hold nothing and match nothing.
    Repeated rows each get their row; ids may repeat or be null.  The text of an
    item without an id is found, but the item is not listed.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    cut = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda first: F.slice("words", first, length))
    items = saved(items.select("item_id", F.explode(cut).alias("words")).distinct())
    windows = saved(items.select("words").distinct().withColumn("window_id", F.monotonically_increasing_id()))
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sizes = sorted(row[0] for row in windows.select(width).distinct().collect()) or [SHINGLE_WORDS]
    shingles = (with_shingles(windows, sizes, "offset").where(F.col("shingle").isNotNull())
                .select("window_id", "shingle", "offset"))

    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), words_of(F.col("text")).alias("words"))
    in_docs = with_shingles(texts.select("words"), sizes, "place").select("shingle")
    known = join_in_slices(in_docs, saved(shingles.select("shingle").distinct()), "shingle")
    frequency = known.groupBy("shingle").count()
    # A window with a shingle that no document has occurs nowhere; the count of such a shingle is null.
    rarest = (shingles.join(frequency, "shingle", "left").groupBy("window_id")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"))
              .where("rarest.count > 0").select("window_id", "rarest.shingle", "rarest.offset")
              .join(windows.withColumnRenamed("words", "window"), "window_id"))

    start = F.col("place") - F.col("offset")
    found = saved(join_in_slices(with_shingles(texts, sizes, "place"), saved(rarest), "shingle")
                  .where((start >= 0) & (start + F.size("window") <= F.size("words")))
                  .where(F.slice("words", start + 1, F.size("window")) == F.col("window"))
                  .select(F.struct("doc_id", "digest").alias("doc"), "window_id",
                          F.struct(start.alias("first"), (start + F.size("window")).alias("after")).alias("span")))
    spans = found.groupBy("doc").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    listed = (join_in_slices(found.select("doc", "window_id").distinct(), items.join(windows, "words").select("window_id", "item_id"), "window_id")
              .groupBy("doc").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))

    start_of_count = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    covered = F.aggregate("spans", start_of_count, lambda sum, span: F.struct(
        (sum["n"] + F.greatest(span["after"] - F.greatest(span["first"], sum["upto"]), F.lit(0))).alias("n"),
        F.greatest(span["after"], sum["upto"]).alias("upto")))["n"]
    rows = texts.select("doc_id", F.struct("doc_id", "digest").alias("doc"), F.size("words").cast("bigint").alias("n_words"))
    return rows.join(spans, "doc", "left").join(listed, "doc", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,after:int>>")).alias("spans"),
        F.coalesce("item_ids", F.array().cast(items.select(F.array("item_id")).schema[0].dataType)).alias("item_ids"))

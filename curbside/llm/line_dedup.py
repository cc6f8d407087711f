"""Removal of passages that repeat across a corpus, found piece by piece.

Texts are cut into pieces at line and sentence ends; blank pieces do not count.
Every run of three consecutive pieces is a window, and so is every single piece
or pair of pieces with fifty words or more, which may stand alone between others.
Windows are compared over the whole corpus by a 128-bit hash; the first
occurrence (smallest document id, then position) stays and what later
occurrences cover goes.  Windows overlap, so a repeated passage of any length
from three pieces up is covered without gaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from curbside.llm.common import saved

WINDOW_PIECES = 3
# Between two sentences of a line, but not after an initial or a list number.  Java and Python read it alike.
SENTENCE_END = r"(?<=[.!?] )(?<! [A-Z0-9][.] )(?=[^ \n])|(?<=[。！？])(?=[^ \n。！？」』”])"
# The same cuts, but for the wide marks, with the blank before the cut taken out.  It starts with a character, which is
# much faster to search for; pieces are compared without surrounding blanks anyway.
QUICK_CUT = r"[\n ](?:(?<=\n)|(?<=[.!?] )(?<! [A-Z0-9][.] )(?=[^ \n]))"
WIDE_MARKS = "。！？"
LONG_WORDS = 50
STEP_ROWS = 512
MAX_BROADCAST_IDS = 1_000_000  # some 50 MB


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``copy``, which tells rows of one id apart: 0 where the id is unique, else a hash of the text."""
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("again")))
    few = repeated.count() <= MAX_BROADCAST_IDS
    rows = docs.join(F.broadcast(repeated) if few else repeated, "doc_id", "left")
    return rows.withColumn("copy", F.when(F.col("again"), F.xxhash64("text")).otherwise(0)).drop("again")


def piece_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, pos, last, h1, h2`` of every window: its first and last piece, from 0, and its hash.

    Pieces are compared without surrounding blanks.
    """
    wide = reduce(or_, [F.col("text").contains(mark) for mark in WIDE_MARKS])
    cut = F.when(wide, F.split("text", f"\n|{SENTENCE_END}")).otherwise(F.split("text", QUICK_CUT))
    pieces = docs.select("doc_id", "copy", F.transform(cut, lambda x: F.trim(x)).alias("pieces"))
    hashed = pieces.select("doc_id", "copy", F.filter(F.transform("pieces", lambda x, i: F.struct(
        F.xxhash64(x).alias("a"), F.xxhash64(F.lit(WINDOW_PIECES), x).alias("b"), i.alias("at"),
        (F.length(x) - F.length(F.replace(x, F.lit(" "))) + (x != "").cast("int")).alias("words"))),
        lambda piece: piece["words"] > 0).alias("piece"))
    places = F.slice(F.sequence(F.lit(0), F.size("piece")), 1, F.size("piece"))

    def window(i, n):
        part = [F.get("piece", i + k) for k in range(n)]
        return F.struct(part[0]["at"].alias("pos"), part[-1]["at"].alias("last"), F.xxhash64(*[x["a"] for x in part]).alias("h1"),
                        F.xxhash64(*[x["b"] for x in part]).alias("h2"))

    runs = F.transform(F.slice(places, 1, F.greatest(F.size("piece") - WINDOW_PIECES + 1, F.lit(0))), lambda i: window(i, WINDOW_PIECES))
    single = F.transform(F.filter(places, lambda i: F.get("piece", i)["words"] >= LONG_WORDS), lambda i: window(i, 1))
    pairs = F.transform(F.filter(places, lambda i: F.get("piece", i)["words"] + F.get("piece", i + 1)["words"] >= LONG_WORDS),
                        lambda i: window(i, 2))
    return hashed.select("doc_id", "copy", F.explode(F.concat(runs, pairs, single)).alias("w")).select("doc_id", "copy", "w.*")


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, covered``: the pieces in windows that occurred before, in this or an earlier document.

    Where an occurrence overlaps the first one, only what lies beyond that is covered.
    """
    windows = piece_windows(docs)
    # Counting takes no sort; only windows that repeat are put in order.
    again = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    in_order = Window.partitionBy("h1", "h2").orderBy("doc_id", "copy", "pos").rowsBetween(Window.unboundedPreceding, 0)
    repeated = windows.join(again, ["h1", "h2"]).withColumn("kept", F.first(F.struct("doc_id", "copy", "pos", "last")).over(in_order))
    same_text = (F.col("doc_id") == F.col("kept.doc_id")) & (F.col("copy") == F.col("kept.copy"))
    start = F.when(same_text, F.greatest("pos", F.col("kept.last") + 1)).otherwise(F.col("pos"))
    later = repeated.where(~same_text | (F.col("pos") != F.col("kept.pos"))).where(start <= F.col("last"))
    return (later.select("doc_id", "copy", F.sequence(start, F.col("last")).alias("covered"))
            .groupBy("doc_id", "copy").agg(F.flatten(F.collect_set("covered")).alias("covered")))


def _without_covered(text: str | None, covered: list[int] | None) -> tuple[str | None, int, int]:
    """A text without its covered pieces, its line count and how many lines lost any.

    Each of them has a copy further ahead in the corpus, so the foremost copy always stays.
    """
    lines = [] if text is None else text.split("\n")
    if not covered:
        return text, len(lines), 0
    gone, at, changed, out = set(covered), 0, 0, []
    for line in lines:
        pieces = re.split(SENTENCE_END, line)
        left = [x for i, x in enumerate(pieces, at) if i not in gone]
        at += len(pieces)
        changed += len(left) < len(pieces)
        if left:
            out.append("".join(left))
    return "\n".join(out), len(lines), changed


def remove_repeated_lines(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Every document with repeated passages removed.

    Takes ``doc_id, text`` and returns ``doc_id, text, n_lines, n_removed`` and
    the ``carried`` columns, one row per input row.  ``n_removed`` counts the
    lines that went wholly or in part.  A null text stays null and an empty one
    empty.  Documents of fewer than three short pieces are unchanged.  Of
    exact copies the one with the smallest id keeps its text.  Rows with a null
    id are never changed and no other row loses lines to them.  Rows that share
    an id are compared like any others, but equal rows count as one.
    """
    texts = with_row_key(docs.select("doc_id", "text", *carried))
    hits = repeated_pieces(texts.where(F.col("doc_id").isNotNull()))
    rows = texts.join(hits, ["doc_id", "copy"], "left").select("doc_id", *carried, "text", "covered")

    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(start, STEP_ROWS)
                text, total, gone = zip(*map(_without_covered, *(part.column(c).to_pylist() for c in ("text", "covered"))))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], pa.array(text, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                    [*part.schema.names[:-1], "n_lines", "n_removed"])

    schema = rows.drop("covered").schema.add("n_lines", LongType()).add("n_removed", LongType())
    return rows.mapInArrow(rebuild, schema)

"""Document fingerprints from closed syncmers.

A run of eight characters is an anchor when the smallest of its six inner runs
of three characters is the first or the last one.  Whether a run is an anchor
depends on its own characters alone, so an edit changes only the anchors that
touch it, and equal passages have equal anchors at equal distances.  The
fingerprint keeps the anchors with the smallest hashes, each with its position.
Two fingerprints match where anchors agree in hash and neighbours lie shifted
alike; an insertion shifts what follows it, all by the same distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import rows_of, shuffle_width

RUN_CHARS = 8
INNER_CHARS = 3
ANCHORS = 64
SHIFT_SLACK = 16
ANCHOR = np.dtype([("hash", ">u4"), ("position", ">u4")])
EDITED_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (wrap-around multiplication)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def fingerprint(text: str, anchors: int = ANCHORS) -> np.ndarray:
    """Up to ``anchors`` anchors by ascending hash, each at the first position of its run.

    They are an even sample of all anchors of the text.  With 64 of them the
    likeness of two long texts has a standard error of 0.06 at most.
    A text too short for an anchor has one for its whole content, an empty text none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    inner = RUN_CHARS - INNER_CHARS  # from the first inner run to the last
    if len(codes) >= RUN_CHARS:
        runs = mix(codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42))
        least = reduce(np.minimum, (runs[i:len(runs) - inner + i] for i in range(inner + 1)))
        at = np.flatnonzero((runs[:-inner] == least) | (runs[inner:] == least))
        # Three inner runs cover all eight characters.
        hashes = mix(mix(mix(runs[at]) + runs[at + INNER_CHARS]) + runs[at + inner]) >> np.uint64(32)
        hashes, first = np.unique(hashes, return_index=True)
        at = at[first]
    else:
        whole = np.uint64(0)
        for code in codes:
            whole = mix(np.array([whole]) + code)[0]
        hashes, at = np.array([whole >> np.uint64(32)] * (len(codes) > 0), np.uint64), np.zeros(int(len(codes) > 0), int)
    out = np.empty(min(len(hashes), anchors), ANCHOR)
    out["hash"], out["position"] = hashes[:anchors], at[:anchors]
    return out


def likeness(a: np.ndarray, b: np.ndarray, anchors: int = ANCHORS) -> float:
    """Share of anchors that two texts have in common, 0 to 1.

    Only hashes below the larger common bound are compared, where both
    fingerprints are complete.  A shared anchor counts if the shared one before
    or after it has moved by nearly the same distance, or if there is no other.
    Two empty texts are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    bound = min(x["hash"][-1] if len(x) == anchors else 0xFFFFFFFF for x in (a, b))
    a, b = a[a["hash"] <= bound], b[b["hash"] <= bound]
    if not len(a) or not len(b):
        return 0.0
    at = np.minimum(np.searchsorted(b["hash"].astype(np.uint32), a["hash"].astype(np.uint32)), len(b) - 1)
    same = b["hash"][at] == a["hash"]
    here, there = a["position"][same].astype(np.int64), b["position"][at[same]].astype(np.int64)
    shift = (there - here)[np.argsort(here, kind="stable")]
    alike = np.abs(np.diff(shift)) <= SHIFT_SLACK
    placed = np.count_nonzero(np.r_[False, alike] | np.r_[alike, False]) if len(shift) > 1 else len(shift)
    return 2 * placed / (len(a) + len(b))


def with_next(docs: DataFrame, order: Column, columns: list[str]) -> DataFrame:
    """Rows dealt into ranges of ``order`` (a long), each range complete with
    the row that follows its last one; after the very last comes the first.

    Returns ``columns`` with ``part`` and ``is_extra``, each range sorted
    within one partition.  No more than one row per range is copied.
    """
    width = shuffle_width(docs.sparkSession)
    keyed = docs.select(*columns, order.alias("place"))
    marks = keyed.select(F.col("place").cast("double")).approxQuantile(
        "place", [i / (8 * width) for i in range(1, 8 * width)], 0.02 / width)
    ranges = Bucketizer(splits=[-float("inf"), *sorted({0.0, *marks}), float("inf")], inputCol="place", outputCol="range")
    keyed = ranges.transform(keyed).withColumn("part", F.col("range").cast("int")).drop("range")
    heads = sorted((r["part"], r["head"]) for r in keyed.groupBy("part").agg(F.min("place").alias("head")).collect())
    extra = docs.sparkSession.createDataFrame(
        [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)], "place bigint, before int")
    both = (keyed.join(F.broadcast(extra), "place", "left")
            .withColumn("copy", F.explode(F.array_compact(F.array(
                F.struct(F.col("part"), F.lit(False).alias("is_extra")),
                F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("is_extra"))))))))
    return (both.select(*columns, "place", "copy.part", "copy.is_extra").repartition("part")
            .sortWithinPartitions("part", "is_extra", "place", *columns))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the row whose successor is still to come
    for ids, texts, parts, extras in rows_of(batches):
        out = []
        for doc_id, text, part, is_extra in zip(ids, texts, parts, extras):
            text = text or ""
            prints = fingerprint(text)
            if held and held[2] == part:
                out.append(_with_edit(*held[:2], held[3], text, prints))
            held = None if is_extra else (doc_id, text, part, prints)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in out], t) for i, t in enumerate(
                [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _with_edit(doc_id: int, text: str, prints: np.ndarray, following: str, next_prints: np.ndarray) -> tuple:
    cut = len(text) // 3
    edited = text[:len(text) - cut] + following[:cut]
    edited_prints = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), prints.tobytes().hex(),
            edited_prints.tobytes().hex(), likeness(prints, edited_prints), likeness(prints, next_prints))


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How fingerprints hold up when the last third of each text is replaced.

    The replacement is the beginning of the next document by descending id; the
    last document is followed by the first.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``,
    one row per document.  A null text counts as empty; rows with a null id come
    last, equal ids are ordered by text.  Columns other than ``doc_id, text``
    are ignored.  A single document is its own successor.
    """
    order = -F.coalesce(F.col("doc_id"), F.lit(-(1 << 62)))
    return (with_next(docs, order, ["doc_id", "text"]).select("doc_id", "text", "part", "is_extra")
            .mapInArrow(_compare, EDITED_SCHEMA))

"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The nearest entry is found by Orchard's search.  Every entry has a list of all
entries by distance from it.  A search walks the list of the best entry so far,
jumps to the list of any better one it meets, and skips entries it has measured.
It ends at the first entry further from the best one than twice the point is: by
the triangle inequality no later entry can be as near.  All points of a batch
take each step together.

Components are whole numbers of a chosen unit, so codebooks and distances are
exact and do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

LARGEST = 2**27  # components stop here, so that sums of squares fit 64 bits


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))), F.lit(False))


def whole_components(vectors: pa.Array, unit: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors and their components in units of ``unit``, rounded down."""
    vectors = pc.list_slice(vectors, 0, width)
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    raw = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null component becomes NaN
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = raw
    kept = np.flatnonzero(np.asarray(vectors.is_valid()) & np.isfinite(filled).all(axis=1))
    return kept, np.clip(np.floor(filled[kept] / unit), -LARGEST, LARGEST).astype(np.int64)


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lowest of equally near ones, and the squared distance."""
    gaps = squared_distance(entries[:, None], entries[None])
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    best = np.zeros(len(points), np.int64)
    distance = squared_distance(points, entries[0])
    measured = np.zeros((len(points), len(entries)), bool)
    measured[:, 0] = True
    step = np.zeros(len(points), np.int64)
    going = np.arange(len(points))
    while len(going):
        entry = neighbours[best[going], step[going]]
        within = gaps[best[going], entry] <= 4 * distance[going]
        going, entry = going[within], entry[within]
        step[going] += 1
        fresh = ~measured[going, entry]
        point, entry = going[fresh], entry[fresh]
        measured[point, entry] = True
        found = squared_distance(points[point], entries[entry])
        better = (found < distance[point]) | ((found == distance[point]) & (entry < best[point]))
        point = point[better]
        best[point], distance[point], step[point] = entry[better], found[better], 0
        going = going[step[going] < len(entries)]
    return best, distance


def encode_parts(whole: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry index and squared distance of every part (columns) of every vector (rows)."""
    parts = whole.reshape(len(whole), *codebooks.shape[::2])
    found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(len(codebooks))]
    return np.stack([index for index, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def _entry_sums(codebooks: np.ndarray, unit: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that adds up the vectors nearest to each entry: one row per entry component."""
    n_parts, n_entries, length = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            _, whole = whole_components(batch.column(0), unit, n_parts * length)
            index, _ = encode_parts(whole, codebooks)
            for p in range(n_parts):
                part = whole[:, p * length:(p + 1) * length]
                for e in range(n_entries):
                    own = index[:, p] == e
                    total[p, e] += part[own].sum(axis=0)
                    count[p, e] += own.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(count.ravel())], ["place", "total", "count"])

    return add_up


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, unit: float = 1 / 4096) -> np.ndarray:
    """Codebooks for ``encode_vectors``: whole numbers by part, entry and position within the part.

    ``vectors`` has ``vec_id, vector``.  The vectors with the smallest ids are
    the first entries.  Each round assigns every vector's parts to their nearest
    entries and moves each entry to the mean, rounded down, of its parts.  An
    entry without parts stays.  Only sums per entry reach the driver.

    Unusable vectors take no part (see ``encode_vectors``).  Fewer vectors than
    ``entries`` give as many entries as there are, none give a single zero.
    """
    usable = vectors.select("vec_id", "vector").where(is_usable(F.col("vector")))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    length = -(-longest // parts)
    first = [row["vector"] for row in usable.orderBy("vec_id", "vector").limit(entries).collect()] or [[0.0]]
    _, whole = whole_components(pa.array(first, pa.list_(pa.float64())), unit, parts * length)
    codebooks = whole.reshape(-1, parts, length).swapaxes(0, 1)
    for _ in range(rounds):
        sums = (vectors.select("vector").mapInArrow(_entry_sums(codebooks, unit), "place bigint, total bigint, count bigint")
                .groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0").collect())
        moved = codebooks.flatten()
        for place, total, count in sums:
            moved[place] = total // count
        codebooks = moved.reshape(codebooks.shape)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, unit: float = 1 / 4096) -> DataFrame:
    """Every usable vector's code and its error.

    Returns the other columns of ``vectors`` with ``code``, two hex digits per
    part, and ``error``, the squared distance to the decoded vector in squared
    units; input columns of those names are replaced.  Vectors that are null or
    hold a null, NaN or infinite component are left out.  Shorter vectors count
    as filled up with zeros, longer ones than any fitted lose the rest.
    Components stop at 2**27 units.  Ids may repeat or be null.
    """
    rows = vectors.select("vector", *(c for c in vectors.columns if c not in ("vector", "code", "error")))
    n_parts, _, length = codebooks.shape

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_components(batch.column(0), unit, n_parts * length)
            index, distance = encode_parts(whole, codebooks)
            digits, size = index.astype(np.uint8).tobytes().hex(), 2 * n_parts
            others = batch.take(pa.array(kept)).columns[1:]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()),
                 pa.array(distance.sum(axis=1))], [*batch.schema.names[1:], "code", "error"])

    schema = rows.drop("vector").schema.add("code", StringType()).add("error", LongType())
    return rows.mapInArrow(encode, schema)


def decode_vectors(codes: list[str], codebooks: np.ndarray, unit: float = 1 / 4096) -> np.ndarray:
    """The vectors that codes stand for, one per row."""
    index = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(-1, len(codebooks))
    return codebooks[np.arange(len(codebooks)), index].reshape(len(codes), -1) * unit

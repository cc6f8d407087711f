"""Exact top-k search by inner product.

Vectors are rotated so that their leading coordinates hold most of their
length.  Each block of vectors is scanned from the longest to the shortest.  By
the Cauchy-Schwarz inequality, a score cannot exceed the inner product of the
leading coordinates plus the product of the remaining lengths, so vectors whose
bound is below a query's k-th best score so far are never scored in full.
Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import saved

BLOCK_ROWS = 8_192
BLOCK_QUERIES = 1_024
SCAN_ROWS = 1_024
PILOT_ROWS = 1_024
HEAD = 0.25  # share of the coordinates scored first
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of rows.  Floating point is exact up to 2**53;
    larger values take the slower integer product."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if reach < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def first_k(row: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best entries of each row, ties to the smaller vector id."""
    order = np.lexsort((vec, -score, row))
    row, vec, score = row[order], vec[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], vec[kept], score[kept]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 floor: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores that hold every query's ``k`` best of the block.

    ``floor`` is a score that each query is known to reach ``k`` times already.
    """
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    head = max(1, int(HEAD * vectors.shape[1]))
    q, x = queries @ rotation, vectors @ rotation
    q_rest, x_rest = (np.linalg.norm(v[:, head:], axis=1) for v in (q, x))
    q_length, x_length = (np.linalg.norm(v, axis=1) for v in (q, x))
    slack = 1e-9 * (1 + q_length * x_length.max(initial=0))  # of floating-point bounds
    least, best = floor.astype(float), np.empty((len(q), 0))
    found: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(ids), SCAN_ROWS):
        part = slice(start, start + SCAN_ROWS)
        live = np.flatnonzero(q_length * x_length[start] + slack >= least)  # later vectors are no longer than this one
        if not len(live):
            break
        bound = q[live, :head] @ x[part, :head].T + np.outer(q_rest[live], x_rest[part])
        row, col = np.nonzero(bound + slack[live, None] >= least[live, None])
        if not len(row):
            continue
        cols, col = np.unique(col, return_inverse=True)
        scores = np.full((len(live), len(cols)), -np.inf)
        exact = exact_scores(queries[live], vectors[part][cols])
        row, col = (a[query_ids[live][row] != ids[part][cols][col]] for a in (row, col))
        scores[row, col] = exact[row, col]
        hit = scores[row, col] >= least[live][row]
        found.append(first_k(live[row[hit]], ids[part][cols[col[hit]]], exact[row[hit], col[hit]], k))
        merged = np.full((len(q), k), -np.inf)
        both = np.concatenate([best[live], scores], axis=1)
        top = -np.sort(-both, axis=1)[:, :k]
        merged[:, :best.shape[1]] = best
        merged[live, :top.shape[1]] = top
        best = merged
        least = np.maximum(least, best[:, -1])
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    row, vec, score = first_k(*(np.concatenate(c) for c in zip(*found)), k)
    return query_ids[row], vec, score


def pilot_floor(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score among the pilot vectors, or no floor if they are fewer."""
    scores = exact_scores(queries, vectors).astype(float)
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    return -np.sort(-scores, axis=1)[:, k - 1] if len(ids) >= k else np.full(len(queries), -np.inf)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of
    every query vector with all others.

    Takes ``vec_id`` and ``vector``, an array of longs; other columns are
    ignored.  Ties go to the smaller id, ranks start at 1, and a query has fewer
    rows when there are fewer other vectors.  Null ids and null vectors take no
    part, and vectors of different lengths are never compared.  Rows that repeat
    an id count as one vector if equal.  Scores must fit a long.
    """
    rows = saved(vectors.where("vec_id is not null and vector is not null and size(vector) > 0")
                 .select("vec_id", "vector", F.size("vector").alias("width"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
                 .distinct())
    sizes = rows.groupBy("width").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_query").cast("int")).alias("queries"))
    blocks = sizes.select("width", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("row_blocks"),
                          F.ceil(F.col("queries") / BLOCK_QUERIES).cast("int").alias("query_blocks")).where("query_blocks > 0")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    widths = rows.join(blocks, "width")
    pilots = {}
    for w in [r["width"] for r in blocks.select("width").collect()]:
        longest = rows.where(F.col("width") == w).orderBy(length.desc(), "vec_id").limit(PILOT_ROWS).collect()
        ids, values = np.array([r["vec_id"] for r in longest]), np.array([r["vector"] for r in longest], np.int64)
        pilots[w] = ids, values, np.linalg.svd(values.astype(float), full_matrices=True)[2].T

    def block_of(n: str, salt: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    sought = (widths.where("is_query").withColumn("query_block", block_of("query_blocks", 1))
              .withColumn("row_block", every("row_blocks")).select("width", "query_block", "row_block", "vec_id", "vector"))
    scanned = (widths.withColumn("row_block", block_of("row_blocks", 2)).withColumn("query_block", every("query_blocks"))
               .select("width", "query_block", "row_block", "vec_id", "vector"))

    def run(key: tuple, q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        q_ids, q_values = q["vec_id"].to_numpy(), np.stack(q["vector"].to_numpy())
        pilot_ids, pilot, rotation = pilots[key[0]]
        floor = pilot_floor(q_ids, q_values, pilot_ids, pilot, k)
        found = search_block(q_ids, q_values, x["vec_id"].to_numpy(), np.stack(x["vector"].to_numpy()), k, floor, rotation)
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    keys = ["width", "query_block", "row_block"]
    scanned = scanned.toDF(*scanned.columns)  # both sides come from the same rows and need column ids of their own
    best = sought.groupBy(*keys).cogroup(scanned.groupBy(*keys)).applyInPandas(run, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Minimum-cost one-to-one assignment of riders to drivers, per round.

Rounds are independent problems, so the parallelism is across rounds: the
edge table is grouped by round and each group is solved exactly with a
shortest-augmenting-path (Hungarian / Jonker-Volgenant style) solver in
NumPy.  The solver works on the edges alone, so its memory grows with them and
not with riders times drivers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUND = ["market_id", "window_end"]

# The solver runs inside Python workers; ship its code with the task closure
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sparse_assignment(row: np.ndarray, col: np.ndarray, cost: np.ndarray, n: int, m: int) -> np.ndarray:
    """Exact assignment of ``n`` rows to ``m`` columns over the given edges.

    Returns each row's column, or -1.  As many rows as possible are matched, at
    the smallest total cost.  Every row has a stand-in column of its own at a
    price above any sum of real edges, which leaves it unmatched.  Shortest
    augmenting paths with row and column potentials; equal input gives equal
    output.
    """
    high = (float(np.abs(cost).max(initial=0)) + 1.0) * (n + 1)
    row, col = np.r_[row, np.arange(n)], np.r_[col, m + np.arange(n)] + 1
    cost = np.r_[cost.astype(float), np.full(n, high)]
    order = np.lexsort((col, cost, row))
    row, col, cost = row[order], col[order], cost[order]
    starts = np.searchsorted(row, np.arange(n + 1))
    cheapest = starts[:-1]
    u, v = np.r_[0.0, cost[cheapest]], np.zeros(m + n + 1)
    owner = np.zeros(m + n + 1, dtype=np.int64)   # row (from 1) matched to each column (from 1)
    way = np.zeros(m + n + 1, dtype=np.int64)
    # A column goes to the first row that finds it cheapest; only the rows left over need a search.
    wanted, settled = np.unique(col[cheapest], return_index=True)
    owner[wanted] = settled + 1
    left = np.ones(n, dtype=bool)
    left[settled] = False
    for i in np.flatnonzero(left) + 1:
        owner[0] = i
        j = 0
        least = np.full(m + n + 1, np.inf)
        used = np.zeros(m + n + 1, dtype=bool)
        while True:
            used[j] = True
            i0 = owner[j]
            edges = slice(starts[i0 - 1], starts[i0])
            c = col[edges]
            reduced = cost[edges] - u[i0] - v[c]
            better = ~used[c] & (reduced < least[c])
            least[c[better]] = reduced[better]
            way[c[better]] = j
            open_least = np.where(used, np.inf, least)
            j = int(np.argmin(open_least))
            delta = open_least[j]
            u[owner[used]] += delta
            v[used] -= delta
            least[~used] -= delta
            if owner[j] == 0:
                break
        while j:
            owner[j] = owner[way[j]]
            j = way[j]
    out = np.full(n, -1, dtype=np.int64)
    taken = np.flatnonzero(owner[1:m + 1])
    out[owner[taken + 1] - 1] = taken
    return out


def min_cost_assignment(cost: np.ndarray) -> np.ndarray:
    """``sparse_assignment`` of a matrix that holds ``inf`` where no edge exists."""
    row, col = np.nonzero(np.isfinite(cost))
    return sparse_assignment(row, col, cost[row, col], *cost.shape)


def group_starts(rows: pd.DataFrame, key: list[str]) -> np.ndarray:
    """Where each group of rows sorted by ``key`` starts."""
    changed = np.zeros(max(len(rows) - 1, 0), dtype=bool)
    for name in key:
        values = rows[name].to_numpy()
        changed |= values[1:] != values[:-1]
    return np.r_[np.zeros(min(len(rows), 1), dtype=np.int64), np.flatnonzero(changed) + 1]


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The same rows, sorted by ``key``, in batches that never cut a group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        if held and len(group_starts(pd.concat([held[-1].tail(1), batch.head(1)]), key)) == 2:
            yield pd.concat(held, ignore_index=True)
            held = []
        last = group_starts(batch, key)[-1]
        if last:
            yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
            held = []
        held.append(batch.iloc[last:])
    if held:
        yield pd.concat(held, ignore_index=True)


def cheapest_matching(rider: np.ndarray, driver: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Which of one round's edges, all different, make up its cheapest matching."""
    (row_ids, row), (col_ids, col) = (np.unique(side, return_inverse=True) for side in (rider, driver))
    if len(row_ids) > len(col_ids):  # each row may cost a search, so the shorter side gives the rows
        row_ids, row, col_ids, col = col_ids, col, row_ids, row
    return sparse_assignment(row, col, cost, len(row_ids), len(col_ids))[row] == col


def solve_rounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve each round of a task exactly, given the edges of all its rounds in order."""
    key = ["market_id", "end_us"]
    for rows in whole_groups(batches, key):
        edge = [*key, "rider_id", "driver_id"]
        rows = rows.sort_values([*edge, "cost_s"]).drop_duplicates(edge)
        rider, driver, cost = (rows[name].to_numpy() for name in ("rider_id", "driver_id", "cost_s"))
        starts = group_starts(rows, key)
        rounds = map(slice, starts, np.r_[starts[1:], len(rows)])
        yield rows[np.concatenate([cheapest_matching(rider[at], driver[at], cost[at]) for at in rounds])]


def assign_rounds(edges: DataFrame) -> DataFrame:
    """Minimum-cost matching of every round, whatever its size: min(R, D) pairs, smallest cost sum."""
    rows = edges.select("market_id", F.unix_micros("window_end").alias("end_us"), "rider_id", "driver_id", "cost_s")
    solved = (rows.repartition("market_id", "end_us").sortWithinPartitions("market_id", "end_us")
              .mapInPandas(solve_rounds, "market_id bigint, end_us bigint, rider_id bigint, driver_id bigint, cost_s double"))
    return solved.select("market_id", F.timestamp_micros("end_us").alias("window_end"), "rider_id", "driver_id", "cost_s")


def assignment_totals(assignment: DataFrame) -> DataFrame:
    """Rides and total/mean cost of every assigned round."""
    return (assignment.groupBy(*ROUND)
            .agg(F.count(F.lit(1)).alias("n_rides"), F.sum("cost_s").alias("total_cost_s"))
            .withColumn("mean_cost_s", F.col("total_cost_s") / F.col("n_rides")))

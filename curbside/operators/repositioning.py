"""Where waiting drivers should go before the coming hour, at the least driving time.

Drivers of one zone are alike, so moves are planned between zones: the work grows
with the zones of a market and not with its drivers.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR = ["market_id", "hour_start"]
MOVES_SCHEMA = "market_id bigint, hour_start timestamp, src_zone bigint, dst_zone bigint, n_moves bigint, avg_s double"
FINE = 2.0 ** 20  # times are compared as whole numbers of this part of a second, which keeps sums exact


def shared_out(zones: DataFrame) -> DataFrame:
    """``HOUR, dst_zone, target``: ``n_drivers`` of each hour dealt to zones by their ``demand``.

    Shares are rounded down; the drivers left go one each to the zones with the
    largest fractions, the smallest zone id first among equals.
    """
    hour = Window.partitionBy(*HOUR)
    wanted = F.col("n_drivers") * F.col("demand")
    total = F.sum("demand").over(hour)
    parts = zones.where("demand > 0").withColumn("total", total).withColumns(
        {"whole": F.floor((wanted - F.pmod(wanted, F.col("total"))) / F.col("total")), "fraction": F.pmod(wanted, F.col("total"))})
    place = F.row_number().over(hour.orderBy(F.desc("fraction"), "dst_zone"))
    left = F.col("n_drivers") - F.sum("whole").over(hour)
    return parts.select(*HOUR, "dst_zone", (F.col("whole") + (place <= left).cast("bigint")).alias("target")).where("target > 0")


def cheapest_moves(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Moves from each row to each column that use up ``supply`` and ``demand``, of equal sums, at the least total cost.

    Drivers go out along the cheapest path that is left, which may send others
    on elsewhere.  Costs are whole numbers.
    """
    supply, demand, far = supply.copy(), demand.copy(), np.iinfo(np.int64).max // 4
    moves = np.zeros(cost.shape, np.int64)
    while supply.any():
        to_row, to_col = np.where(supply > 0, 0, far), np.full(len(demand), far)
        row_before, col_before = np.full(len(supply), -1), np.full(len(demand), -1)
        while True:
            out = to_row[:, None] + cost
            best = out.argmin(axis=0)
            better = np.flatnonzero(out.min(axis=0) < to_col)
            if not len(better):
                break
            to_col[better], col_before[better] = out.min(axis=0)[better], best[better]
            back = np.where(moves > 0, to_col[None] - cost, far)
            closer = np.flatnonzero(back.min(axis=1) < to_row)
            to_row[closer], row_before[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
        col = int(np.where(demand > 0, to_col, far).argmin())
        steps, end = [], col
        while True:
            row = int(col_before[col])
            steps.append((row, col, 1))
            col = int(row_before[row])
            if col < 0:
                break
            steps.append((row, col, -1))
        amount = min([supply[row], demand[end], *[moves[i, j] for i, j, sign in steps if sign < 0]])
        for i, j, sign in steps:
            moves[i, j] += sign * amount
        supply[row] -= amount
        demand[end] -= amount
    return moves


def plan_hour(pairs: pd.DataFrame) -> pd.DataFrame:
    """``MOVES_SCHEMA`` rows of one market's hour from all pairs of a zone with ``supply`` and one with a ``target``."""
    table = pairs.sort_values(["src_zone", "dst_zone"]).reset_index(drop=True)
    n = table["src_zone"].nunique()
    grid = lambda name: table[name].to_numpy().reshape(n, -1)
    cost = np.rint(grid("avg_s") * FINE).astype(np.int64)
    table["n_moves"] = cheapest_moves(grid("supply")[:, 0], grid("target")[0], cost).ravel()
    return table.loc[table["n_moves"] > 0, [*HOUR, "src_zone", "dst_zone", "n_moves", "avg_s"]]


def send_drivers(drivers: DataFrame, pairs: DataFrame) -> DataFrame:
    """``HOUR, driver_id, src_zone, dst_zone, travel_s``: drivers, by id, take the moves planned for their zone."""
    moves = pairs.groupBy(*HOUR).applyInPandas(plan_hour, MOVES_SCHEMA)
    zone = Window.partitionBy(*HOUR, "src_zone")
    last = F.sum("n_moves").over(zone.orderBy("dst_zone").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    places = (moves.withColumn("last", last)
              .select(*HOUR, "src_zone", "dst_zone", F.col("avg_s").alias("travel_s"),
                      F.explode(F.sequence(F.col("last") - F.col("n_moves") + 1, F.col("last"))).alias("place")))
    numbered = drivers.withColumn("place", F.row_number().over(zone.orderBy("driver_id")).cast("bigint"))
    return numbered.join(places, [*HOUR, "src_zone", "place"]).select(*HOUR, "driver_id", "src_zone", "dst_zone", "travel_s")

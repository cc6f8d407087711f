"""Distributed auction assignment for rounds too large for one task.

Forward auction (Bertsekas): in each iteration every unassigned bidder of
every round bids for its best object at ``price + (best - second best) +
epsilon``; each object goes to its highest bid and its price rises.  At the
end every bidder holds an object and the total cost is within
``min(R, D) * epsilon`` of the optimum.  The smaller side of each round bids,
so every bidder can be served.

Each iteration is a handful of joins and aggregations over the edge table,
parallel across rounds, bidders and objects; no round is ever collected into
one task.  The owner table is checkpointed to the shared checkpoint folder
after every iteration, which keeps each plan short and makes a lost
executor cost at most one iteration.
If the iteration cap is reached, the remaining bidders are matched exactly
to the still-free objects of their round, and ``bound_met`` is false there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.matching import assign_rounds

ROUND = ["market_id", "window_end"]
NO_SECOND = 1.0e7  # value gap used when a bidder has a single object


def _orient(edges: DataFrame) -> DataFrame:
    """Edges as (round, bidder, obj, cost, swap): the smaller side of a round bids."""
    sizes = edges.groupBy(*ROUND).agg(F.countDistinct("rider_id").alias("_r"), F.countDistinct("driver_id").alias("_d"))
    e = edges.join(sizes, ROUND).withColumn("swap", F.col("_r") > F.col("_d"))
    return e.select(*ROUND, F.when(F.col("swap"), F.col("driver_id")).otherwise(F.col("rider_id")).alias("bidder"),
                    F.when(F.col("swap"), F.col("rider_id")).otherwise(F.col("driver_id")).alias("obj"),
                    F.col("cost_s").cast("double").alias("cost"), "swap")


def _bids(edges: DataFrame, owners: DataFrame, epsilon: float) -> DataFrame:
    assigned = owners.select(*ROUND, "bidder")
    free_edges = edges.join(assigned, ROUND + ["bidder"], "left_anti")
    priced = (free_edges.join(owners.select(*ROUND, "obj", "price"), ROUND + ["obj"], "left")
              .withColumn("value", -F.col("cost") - F.coalesce("price", F.lit(0.0))))
    top = (priced.groupBy(*ROUND, "bidder")
           .agg(F.slice(F.sort_array(F.collect_list(F.struct("value", (-F.col("obj")).alias("neg_obj"),
                                                              F.coalesce("price", F.lit(0.0)).alias("price"))),
                                     asc=False), 1, 2).alias("top")))
    best, second = F.get(F.col("top"), 0), F.get(F.col("top"), 1)
    gap = best["value"] - F.coalesce(second["value"], best["value"] - F.lit(NO_SECOND))
    return top.select(*ROUND, "bidder", (-best["neg_obj"]).alias("obj"),
                      (best["price"] + gap + F.lit(float(epsilon))).alias("bid"))


def _award(owners: DataFrame, bids: DataFrame) -> DataFrame:
    win = (bids.groupBy(*ROUND, "obj")
           .agg(F.max(F.struct("bid", (-F.col("bidder")).alias("neg_bidder"))).alias("w"))
           .select(*ROUND, "obj", (-F.col("w.neg_bidder")).alias("bidder"), F.col("w.bid").alias("price")))
    kept = owners.join(win.select(*ROUND, "obj"), ROUND + ["obj"], "left_anti")
    return kept.unionByName(win)


def _exact(oriented: DataFrame, bound_met: bool) -> DataFrame:
    """Exact solve of every round in ``oriented`` (bidder/obj orientation kept)."""
    solved = assign_rounds(oriented.select(*ROUND, F.col("bidder").alias("rider_id"), F.col("obj").alias("driver_id"),
                                           F.col("cost").alias("cost_s")))
    swaps = oriented.select(*ROUND, "swap").distinct()
    return solved.join(swaps, ROUND).select(*ROUND, F.col("rider_id").alias("bidder"), F.col("driver_id").alias("obj"),
                                            F.col("cost_s").alias("cost"), "swap", F.lit(bound_met).alias("bound_met"))


def auction_assign(edges: DataFrame, epsilon: float = 1.0, max_iterations: int = 500, patience: int = 25,
                   exact_max_edges: int = 1_000_000) -> DataFrame:
    """Assignment of every round in ``edges`` within min(R, D) * epsilon of optimal.

    Bidding wars between near-equal offers can last many iterations while
    only a few rounds are still open.  After ``patience`` iterations, open
    rounds of at most ``exact_max_edges`` edges are solved exactly instead
    (which meets the bound); larger rounds keep bidding up to
    ``max_iterations``.  Returns market_id, window_end, rider_id, driver_id,
    cost_s, bound_met.
    """
    spark = edges.sparkSession
    oriented = _orient(edges).checkpoint(eager=True)
    owners = spark.createDataFrame([], "market_id bigint, window_end timestamp, obj bigint, bidder bigint, price double")
    n_bidders = oriented.select(*ROUND, "bidder").distinct().count()
    solved_exactly = None
    iterations = 0
    while iterations < max_iterations:
        bids = _bids(oriented, owners, epsilon)
        owners = _award(owners, bids)
        iterations += 1
        # Each iteration reads the owner table three times; checkpointing it
        # keeps every iteration's plan the same small size.
        owners = owners.checkpoint(eager=True)
        if owners.count() >= n_bidders:
            break
        if iterations == patience:
            open_rounds = (oriented.select(*ROUND, "bidder").distinct()
                           .join(owners.select(*ROUND, "bidder"), ROUND + ["bidder"], "left_anti")
                           .select(*ROUND).distinct())
            sizes = oriented.join(open_rounds, ROUND, "left_semi").groupBy(*ROUND).agg(F.count(F.lit(1)).alias("_n"))
            small = sizes.where(F.col("_n") <= F.lit(int(exact_max_edges))).select(*ROUND).checkpoint(eager=True)
            solved_exactly = _exact(oriented.join(small, ROUND, "left_semi"), True).checkpoint(eager=True)
            oriented = oriented.join(small, ROUND, "left_anti").checkpoint(eager=True)
            owners = owners.join(small, ROUND, "left_anti").checkpoint(eager=True)
            n_bidders = oriented.select(*ROUND, "bidder").distinct().count()
            if owners.count() >= n_bidders:
                break
    matched = (owners.join(oriented, ROUND + ["bidder", "obj"])
               .select(*ROUND, "bidder", "obj", "cost", "swap", F.lit(True).alias("bound_met")))
    open_rounds = (oriented.select(*ROUND, "bidder").distinct()
                   .join(owners.select(*ROUND, "bidder"), ROUND + ["bidder"], "left_anti").select(*ROUND).distinct())
    if open_rounds.limit(1).count() > 0:
        # Cap reached: finish the open rounds exactly on the still-free objects.
        rest_edges = (oriented.join(open_rounds, ROUND, "left_semi")
                      .join(owners.select(*ROUND, "bidder"), ROUND + ["bidder"], "left_anti")
                      .join(owners.select(*ROUND, "obj"), ROUND + ["obj"], "left_anti"))
        matched = (matched.join(open_rounds, ROUND, "left_anti")
                   .unionByName(matched.join(open_rounds, ROUND, "left_semi").withColumn("bound_met", F.lit(False)))
                   .unionByName(_exact(rest_edges, False)))
    if solved_exactly is not None:
        matched = matched.unionByName(solved_exactly)
    return matched.select(*ROUND,
                          F.when(F.col("swap"), F.col("obj")).otherwise(F.col("bidder")).alias("rider_id"),
                          F.when(F.col("swap"), F.col("bidder")).otherwise(F.col("obj")).alias("driver_id"),
                          F.col("cost").alias("cost_s"), "bound_met")

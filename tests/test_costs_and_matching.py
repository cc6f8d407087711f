import itertools
import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from curbside.operators import costs as C
from curbside.operators.auction import auction_assign
from curbside.operators.matching import assign_rounds, min_cost_assignment
from curbside.operators.rounds import candidate_pairs

TT_SCHEMA = ("sourceid bigint, destid bigint, hod int, mean_travel_time float, standard_deviation_travel_time float, "
             "geometric_mean_travel_time float, geometric_standard_deviation_travel_time float")
PAIR_SCHEMA = "market_id bigint, window_end timestamp, rider_id bigint, driver_id bigint, src_zone bigint, dst_zone bigint"


def test_cost_hand_cases(spark):
    # window_end 10:00 UTC -> hod 10.
    pairs = spark.createDataFrame([(1, None, 1, 11, 20, 21), (1, None, 2, 12, 20, 21), (1, None, 3, 13, 30, 30),
                                   (1, None, 4, 14, 40, 41)], PAIR_SCHEMA) \
        .withColumn("window_end", F.lit("2026-03-02 10:00:00").cast("timestamp"))
    tt = spark.createDataFrame([(20, 21, 10, 600.0, 50.0, None, None), (20, 21, 10, 700.0, 10.0, None, None),
                                (30, 30, 10, 80.0, 10.0, None, None), (40, 41, 11, 1.0, 1.0, None, None)], TT_SCHEMA)
    attached = C.attach_travel_times(pairs, tt)
    routed = spark.createDataFrame([(1, 1, 11, 420)], "market_id bigint, rider_id bigint, driver_id bigint, duration_s bigint") \
        .withColumn("window_end", F.lit("2026-03-02 10:00:00").cast("timestamp"))
    costs = {r["rider_id"]: r["cost_s"] for r in C.pair_costs(attached, routed).collect()}
    assert costs == {1: 420.0, 2: 750.0, 3: 900.0, 4: 399996.0}


def test_pairs_find_history_that_riders_bring_along(spark):
    at = F.lit("2026-03-02 10:00:00").cast("timestamp")
    riders = spark.createDataFrame([(1, 1, 21, 0.0, 0.0), (1, 2, 30, 0.0, 0.0), (1, 3, 41, 0.0, 0.0)],
                                   "market_id bigint, rider_id bigint, zone_id bigint, lat double, lon double")
    drivers = spark.createDataFrame([(1, d, zone, 0.0, 0.0) for d, zone in ((11, 20), (12, 30), (13, 40))],
                                    "market_id bigint, driver_id bigint, zone_id bigint, lat double, lon double")
    riders, drivers = (side.withColumn("window_end", at) for side in (riders, drivers))
    tt = spark.createDataFrame([(20, 21, 10, 600.0, 50.0, None, None), (20, 21, 10, 700.0, 10.0, None, None),
                                (30, 30, 10, 80.0, 10.0, None, None), (40, 21, 10, None, 7.0, None, None),
                                (40, 41, 11, 1.0, 1.0, None, None)], TT_SCHEMA)
    columns = [*C.PAIR, "src_zone", "dst_zone", "hod", "avg_s", "std_s"]
    joined = C.attach_travel_times(candidate_pairs(riders, drivers), tt).select(*columns)
    found = C.attach_travel_times(candidate_pairs(C.riders_with_history(riders, tt), drivers), tt).select(*columns)
    assert found.count() == 9 and sorted(found.collect()) == sorted(joined.collect())


def _busy_round(spark, n_riders=12, n_drivers=40):
    at = F.lit("2026-03-02 10:00:00").cast("timestamp")
    riders = spark.range(n_riders).select(F.lit(1).cast("bigint").alias("market_id"), at.alias("window_end"), F.col("id").alias("rider_id"),
                                          (F.col("id") % 3).alias("zone_id"), (F.col("id") / 100).alias("lat"), F.lit(0.0).alias("lon"))
    drivers = spark.range(n_drivers).select(F.lit(1).cast("bigint").alias("market_id"), at.alias("window_end"), F.col("id").alias("driver_id"),
                                            (F.col("id") % 7).alias("zone_id"), (F.col("id") / 90).alias("lat"), F.lit(0.0).alias("lon"))
    # Zones 4 and 5 tie, and zone 6 has no history.
    tt = spark.createDataFrame([(s, d, 10, float(100 * min(s, 4) + d), 5.0 + s, None, None) for s in range(6) for d in range(3)], TT_SCHEMA)
    return riders, drivers, tt


def test_ranks_of_zones_are_those_of_their_pairs(spark):
    riders, drivers, tt = _busy_round(spark, n_riders=3)
    columns = [*C.PAIR, "avg_s", "std_s", "rank"]
    by_pair = C.rank_drivers(C.attach_travel_times(candidate_pairs(riders, drivers), tt))
    by_zone = C.rank_drivers(C.attach_travel_times(candidate_pairs(C.riders_with_ranks(riders, drivers, tt), drivers), tt))
    assert by_zone.count() == 120 and sorted(by_zone.select(*columns).collect()) == sorted(by_pair.select(*columns).collect())
    assert "Window" not in by_zone.select(*columns)._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    routed = C.route_shortlist(C.shortlist(by_pair))
    columns = [*C.PAIR, "duration_s", "cost_s"]
    told = C.pair_costs(by_zone, routed).select(*columns).collect()
    assert 0 < routed.count() < len(told) == 120
    assert sorted(map(str, told)) == sorted(map(str, C.pair_costs(by_pair.drop("rank"), routed).select(*columns).collect()))


def test_edges_hold_a_cheapest_matching_of_all_pairs(spark):
    for n_riders, n_drivers in ((3, 40), (12, 40), (12, 5)):
        riders, drivers, tt = _busy_round(spark, n_riders, n_drivers)
        ranked = C.rank_drivers(C.attach_travel_times(candidate_pairs(riders, drivers), tt))
        every = C.pair_costs(ranked, C.route_shortlist(C.shortlist(ranked)))
        edges = C.dispatch_edges(riders, drivers, tt).edges
        assert edges.groupBy("rider_id").count().where(F.col("count") != min(n_riders, n_drivers)).isEmpty()
        assert edges.join(every, [*C.PAIR, "cost_s"], "left_anti").isEmpty()
        best, got = (assign_rounds(rows).agg(F.count("cost_s"), F.sum("cost_s")).first() for rows in (every, edges))
        assert tuple(got) == tuple(best) and got[0] == min(n_riders, n_drivers)


def test_only_pairs_that_can_matter_are_made(spark):
    riders, drivers, tt = _busy_round(spark, n_riders=3)
    asked = []

    def provider(pairs, unanswered=False):
        asked.append(pairs)
        return C.grid_route_provider(pairs, unanswered)

    nearest = C.nearest_driver(C.cheapest_pairs(riders, drivers, tt, F.lit(1), provider).costs)
    ranked = C.rank_drivers(C.attach_travel_times(candidate_pairs(riders, drivers), tt))
    short = C.shortlist(ranked)
    every = C.nearest_driver(C.pair_costs(ranked, C.route_shortlist(short)))
    assert nearest.count() == 3 and sorted(nearest.collect()) == sorted(every.collect())
    assert len(asked) == 1 and sorted(asked[0].select(*C.PAIR).collect()) == sorted(short.select(*C.PAIR).collect())
    # One other driver per rider is enough to know the nearest; the round has 120 pairs.
    assert C.cheapest_pairs(riders, drivers, tt, F.lit(1)).costs.count() == short.count() + 3


def test_routed_times_take_little_space(spark):
    pairs = spark.range(100_000).select(
        F.lit(1).cast("bigint").alias("market_id"), F.lit("2026-03-02 10:00:00").cast("timestamp").alias("window_end"),
        F.floor(F.col("id") / 100).alias("rider_id"), (F.col("id") % 100).alias("driver_id"),
        *(F.lit(0.01).alias(f"{who}_{axis}") for who in ("rider", "driver") for axis in ("lat", "lon")))
    before = _checkpoint_bytes(spark)
    assert C.route_shortlist(pairs).count() > 80_000
    assert _checkpoint_bytes(spark) - before < 250_000


def _checkpoint_bytes(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)


def test_rank_ties_and_shortlist(spark):
    rows = [(1, None, 1, d, avg, 1) for d, avg in zip(range(1, 6), [0.0, 300.0, 300.0, 300.0, 500.0])]
    df = spark.createDataFrame(rows, "market_id bigint, window_end timestamp, rider_id bigint, driver_id bigint, "
                                     "avg_s double, n_riders bigint")
    ranked = C.rank_drivers(df)
    assert sorted(r["rank"] for r in ranked.collect()) == [1, 2, 2, 2, 5]
    assert C.shortlist(ranked, 2).count() == 4


def _brute(cost):
    n, m = cost.shape
    if n <= m:
        return min(sum(cost[i, p[i]] for i in range(n)) for p in itertools.permutations(range(m), n))
    return _brute(cost.T)


def test_solver_matches_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(200):
        n, m = int(rng.integers(1, 5)), int(rng.integers(1, 6))
        cost = rng.integers(0, 6, size=(n, m)).astype(float)
        rows = cost if n <= m else cost.T
        pick = min_cost_assignment(rows)
        assert sorted(pick.tolist()) == sorted(set(pick.tolist()))
        assert abs(sum(rows[i, pick[i]] for i in range(len(pick))) - _brute(cost)) < 1e-9


HAND = [[100, 110, 900, 900], [105, 800, 900, 900], [900, 900, 300, 399996]]


def _edges(spark, matrix, drivers=None, key=1):
    rows = [(key, None, r + 1, d + 1, float(c)) for r, line in enumerate(matrix) for d, c in enumerate(line)
            if drivers is None or d + 1 in drivers]
    df = spark.createDataFrame(rows, "market_id bigint, window_end timestamp, rider_id bigint, driver_id bigint, cost_s double")
    return df.withColumn("window_end", F.lit("2026-03-02 10:02:00").cast("timestamp"))


def test_assignment_hand_cases(spark):
    full = assign_rounds(_edges(spark, HAND)).collect()
    assert len(full) == 3 and sum(r["cost_s"] for r in full) == 515
    two = assign_rounds(_edges(spark, HAND, drivers={1, 2})).collect()
    assert len(two) == 2 and sum(r["cost_s"] for r in two) == 215
    empty = spark.createDataFrame([], "market_id bigint, window_end timestamp, rider_id bigint, driver_id bigint, cost_s double")
    assert assign_rounds(empty).count() == 0


def test_auction_within_bound_of_exact(spark):
    random.seed(3)
    frames = []
    for key in range(1, 7):
        r, d = random.randint(1, 4), random.randint(1, 5)
        matrix = [[random.choice([100, 120, 150, 399996]) for _ in range(d)] for _ in range(r)]
        frames.append(_edges(spark, matrix, key=key))
    edges = frames[0]
    for f in frames[1:]:
        edges = edges.unionByName(f)
    exact = {r["market_id"]: (r["n"], r["c"]) for r in assign_rounds(edges).groupBy("market_id")
             .agg(F.count("*").alias("n"), F.sum("cost_s").alias("c")).collect()}
    auc = auction_assign(edges, epsilon=1.0, patience=1000)
    got = {r["market_id"]: (r["n"], r["c"], r["ok"]) for r in auc.groupBy("market_id")
           .agg(F.count("*").alias("n"), F.sum("cost_s").alias("c"), F.min("bound_met").alias("ok")).collect()}
    for key, (n, c) in exact.items():
        assert got[key][0] == n and got[key][2]
        assert got[key][1] <= c + n * 1.0 + 1e-9
    assert auc.groupBy("market_id", "driver_id").count().where("count > 1").count() == 0


def test_large_round_with_ties_is_exact():
    from curbside.operators.matching import sparse_assignment
    # 633 riders and 633 drivers: more than 400,000 edges, nearly all of equal cost, and a cheap way round a ring.
    n = 633
    rider, driver = np.divmod(np.arange(n * n), n)
    cost = np.where(driver == (rider + 1) % n, 10.0, 399_996.0)
    match = sparse_assignment(rider, driver, cost, n, n)
    assert match.tolist() == [(i + 1) % n for i in range(n)]
    few = sparse_assignment(np.array([0, 1, 2, 2]), np.array([0, 0, 0, 1]), np.array([5.0, 1.0, 2.0, 9.0]), 3, 2)
    assert few.tolist() == [-1, 0, 1]


def test_rounds_are_solved_whole_wherever_batches_are_cut():
    from curbside.operators.matching import solve_rounds
    rng = np.random.default_rng(5)
    rounds = {(market, end): rng.integers(1, 9, size=rng.integers(1, 5, size=2)).astype(float)
              for market in (1, 2) for end in (10, 20, 30)}
    edges = pd.DataFrame([(*key, r, d, cost) for key, costs in rounds.items() for (r, d), cost in np.ndenumerate(costs)],
                         columns=["market_id", "end_us", "rider_id", "driver_id", "cost_s"])
    edges = edges.loc[edges.index.repeat(2)]  # edges that are given twice count once
    for size in (1, 3, len(edges)):
        got = pd.concat(solve_rounds(edges.iloc[i:i + size] for i in range(0, len(edges), size)))
        for key, chosen in got.groupby(["market_id", "end_us"]):
            assert len(chosen) == chosen["rider_id"].nunique() == chosen["driver_id"].nunique() == min(rounds[key].shape)
            assert chosen["cost_s"].sum() == _brute(rounds[key])
        assert got.groupby(["market_id", "end_us"]).ngroups == len(rounds)

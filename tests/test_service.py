"""Samples, availability and the service reports on the small tables."""

import os

import pytest
from pyspark.sql import functions as F

from curbside.operators.rounds import active_windows
from curbside.operators.sampling import sample_points
from curbside.plans import dispatch


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 1500).alias("a"), F.lit(None).cast("string").alias("b"))
    one, other = (sorted(sample_points(rows.repartition(n), 0.1, seed=7).collect()) for n in (1, 7))
    assert one == other and abs(len(one) - 400) < 4 * (4000 * 0.09) ** 0.5


def test_one_far_window_adds_one_row_per_driver(spark):
    status = spark.sql("select 1L driver_id, timestamp'2026-03-02 10:01:00' event_ts, true active")
    near = ["2026-03-02 10:00:00", "2026-03-02 10:02:00", "2026-03-03 00:00:00", "2126-03-02 10:00:00"]
    windows = spark.createDataFrame([(w,) for w in near], "w string").select(F.col("w").cast("timestamp").alias("window_end"))
    got = active_windows(status, 120, windows).select(F.col("window_end").cast("string")).collect()
    assert sorted(r[0] for r in got) == near[1:]


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_latest_rides_match_only_the_newest_round_of_each_market(spark, small, monkeypatch):
    matched, solve = [], dispatch.solve_rounds

    def watched(edges):
        matched.extend(edges.select("market_id", "window_end").distinct().collect())
        return solve(edges)

    rides = dispatch.dispatch_history(spark, small)
    as_of = rides.agg(F.percentile_approx("window_end", 0.5)).first()[0]
    monkeypatch.setattr(dispatch, "solve_rounds", watched)
    newest = rides.where(F.col("window_end") <= F.lit(as_of)).groupBy("market_id").agg(F.max("window_end")).collect()
    got = dispatch.latest_rides(spark, small, as_of)
    assert sorted(map(tuple, matched)) == sorted(map(tuple, newest)) != []
    key = ["market_id", "window_end"]
    assert sorted(map(tuple, got.groupBy(*key).count().collect())) == sorted(
        map(tuple, rides.join(got, key, "left_semi").groupBy(*key).count().collect()))


def test_optimum_of_pruned_edges_equals_optimum_of_all_pairs(spark, small):
    """The edges kept for matching lose nothing against the full pair costs."""
    from curbside.operators.matching import assign_rounds, assignment_totals
    full = assignment_totals(assign_rounds(dispatch.pair_costs(spark, small))).select("market_id", "window_end", "n_rides", "total_cost_s")
    kept = dispatch.assignment_cost(spark, small).select("market_id", "window_end", "n_rides", "total_cost_s")
    rounded = lambda df: sorted((r[0], r[1], r[2], round(r[3], 3)) for r in df.collect())
    assert rounded(full) == rounded(kept) != []


def test_history_accounts_for_every_rider(spark, small, scratch):
    """Each round rider has either a ride or a reason for having none, in the written tables."""
    from curbside.plans.inputs import DispatchInputs
    rides = dispatch.dispatch_history(spark, small, out_dir=f"{scratch}/history")
    unserved = spark.read.parquet(f"{scratch}/history/unserved")
    assert rides.count() == spark.read.parquet(f"{scratch}/history/rides").count() > 0
    key = ["market_id", "window_end", "rider_id"]
    told = rides.select(*key).unionByName(unserved.where("market_id is not null").select(*key))
    riders = DispatchInputs(spark, small).riders.select(*key)
    assert sorted(told.collect()) == sorted(riders.collect())

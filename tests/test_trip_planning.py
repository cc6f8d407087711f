"""Trip time estimates learned from trips, and the fewest cars for a day's trips."""

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.operators.chaining import longest_chains
from curbside.operators.trip_times import estimate_seconds, fit_trip_times
from curbside.plans.inputs import DispatchInputs
from curbside.plans.trips import estimate_trip_times, market_trips, minimum_fleet_daily


def largest_matching(links: list[list[int]]) -> int:
    """One augmenting path per trip over listed links."""
    taken: dict[int, int] = {}

    def place(a: int, seen: set[int]) -> bool:
        for b in links[a]:
            if b not in seen:
                seen.add(b)
                if b not in taken or place(taken[b], seen):
                    taken[b] = a
                    return True
        return False

    return sum(place(a, set()) for a in range(len(links)))


def test_chains_are_as_long_as_possible():
    rng = np.random.default_rng(4)
    for n in [1, 2] + [40] * 60:
        start = np.sort(rng.integers(0, 60, n)).astype(float)
        end = start + rng.integers(1, 12, n)
        place, zone = rng.integers(0, 6, n), rng.integers(0, 4, n)
        travel = rng.choice([0, 2, 9, 25, np.inf], (6, 4))
        links = [[b for b in range(n) if end[a] + travel[place[a], zone[b]] <= start[b]] for a in range(n)]
        follower = longest_chains(start, end, place, zone, travel)
        driven = [(a, b) for a, b in enumerate(follower.tolist()) if b >= 0]
        assert all(b in links[a] for a, b in driven) and len({b for _, b in driven}) == len(driven) == largest_matching(links)


def test_fleet_of_each_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    times: dict[tuple, float] = {}
    for r in spark.read.parquet(f"{root}/travel_times.parquet").where("mean_travel_time is not null").collect():
        key = (r["sourceid"], r["destid"], r["hod"])
        times[key] = min(times.get(key, np.inf), r["mean_travel_time"])
    days: dict[tuple, list] = {}
    for r in market_trips(DispatchInputs(spark, root)).where("duration > 0").collect():
        days.setdefault((r["market_id"], r["ts"].date()), []).append((r["ts"], r["ts"] + timedelta(minutes=r["duration"]), r["src_zone"], r["dst_zone"]))
    want = {}
    for day, trips in days.items():
        wait = lambda a, b: 0 if a[3] == b[2] else times.get((a[3], b[2], a[1].hour), 99999.0)
        links = [[j for j, b in enumerate(trips) if (b[0] - a[1]).total_seconds() >= wait(a, b)] for a in trips]
        peak = max(sum(b[0] <= a[0] < b[1] for b in trips) for a in trips)
        want[day] = (len(trips), len(trips) - largest_matching(links), peak)
    got = {(r["market_id"], r["day"]): (r["n_trips"], r["n_cars"], r["peak_trips"]) for r in minimum_fleet_daily(spark, root).collect()}
    assert got == want != {}


def test_estimates_beat_the_mean_and_ignore_later_durations(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    got = estimate_trip_times(spark, root).toPandas().set_index("objectid").sort_index()
    past = market_trips(DispatchInputs(spark, root)).where("ts < '2026-01-25'").groupBy("market_id").agg(F.avg("duration")).collect()
    known = got[got["market_id"].isin([r[0] for r in past])]
    flat = known["market_id"].map({r[0]: 60 * r[1] for r in past})
    assert len(got) and (got["predicted_s"] >= 0).all()
    assert (known["predicted_s"] - known["actual_s"]).abs().sum() <= 0.6 * (flat - known["actual_s"]).abs().sum()

    spark.read.parquet(f"{root}/zones.parquet").write.parquet(f"{scratch}/zones.parquet")
    trips = spark.read.parquet(f"{root}/taxi_trips.parquet")
    later = F.col("origindatetime_tr").substr(1, 5) >= "01/25"
    (trips.withColumn("duration", F.when(later, F.col("duration") + 100).otherwise(F.col("duration")).cast("int"))
     .repartition(5).write.parquet(f"{scratch}/taxi_trips.parquet"))
    changed = estimate_trip_times(spark, scratch).toPandas().set_index("objectid").sort_index()
    assert (changed["predicted_s"] == got["predicted_s"]).all() and (changed["actual_s"] == got["actual_s"] + 6000).all()


def test_estimates_for_new_markets_and_without_trips(spark):
    columns = "market_id bigint, ts timestamp, src_lat double, src_lon double, dst_lat double, dst_lon double, actual_s bigint"
    # Made-up trips along a meridian: 100 s and 200 s per hundredth of a degree.
    trips = spark.sql("select 1 market_id, timestamp'2026-01-05 10:00:00' ts, id d from range(1, 40)").selectExpr(
        "cast(market_id as bigint) market_id", "ts", "0D src_lat", "0D src_lon", "d / 100D dst_lat", "0D dst_lon", "100 + 200 * d actual_s")
    asked = trips.withColumn("market_id", F.lit(2).cast("bigint"))
    for rows in (trips, asked):
        got = estimate_seconds(rows, fit_trip_times(trips)).collect()
        assert all(r["predicted_s"] == pytest.approx(r["actual_s"], rel=0.02) for r in got) and len(got) == 39
    nothing = fit_trip_times(spark.createDataFrame([], columns))
    assert {r["predicted_s"] for r in estimate_seconds(asked, nothing).collect()} == {0.0}

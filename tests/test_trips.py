"""Forecasts from trips, dispatch from stored base tables and at several intervals."""

import os

import pytest
from pyspark.sql import functions as F

from curbside.plans import base_tables, dispatch, startup
from curbside.plans.trips import WEEK_HOURS, forecast_pickups


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_forecast_beats_the_flat_rate_and_ignores_later_trips(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    got = forecast_pickups(spark, root).toPandas()
    assert len(got) == spark.read.parquet(f"{root}/zones.parquet").count() * WEEK_HOURS
    assert got["predicted"].between(0, 1e9).all() and got["actual"].sum() > 0
    flat = got.groupby("zone_id")["predicted"].transform("mean")  # a zone's forecasts average to its past rate
    loss = lambda p: ((p - got["actual"]) ** 2).sum()
    assert loss(got["predicted"]) <= 1.05 * loss(flat)

    for name in ("zones", "taxi_trips"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "taxi_trips":
            rows = rows.where("substr(origindatetime_tr, 1, 5) < '01/25'")
        rows.write.parquet(f"{scratch}/{name}.parquet")
    earlier = forecast_pickups(spark, scratch).toPandas()
    order = ["zone_id", "hour_start"]
    assert earlier["actual"].sum() == 0
    assert (earlier.sort_values(order)["predicted"].to_numpy() == got.sort_values(order)["predicted"].to_numpy()).all()


def test_stored_base_tables_give_the_same_costs(spark, small, scratch):
    base_tables.rebuild_base_tables(spark, small, scratch)
    total = lambda rides: sorted(tuple(r) for r in rides.groupBy("market_id", "window_end").agg(
        F.count(F.lit(1)), F.round(F.sum("cost_s"), 3)).collect())
    assert total(startup.dispatch_from_base(spark, small, scratch)) == total(dispatch.dispatch_history(spark, small)) != []

"""Driving times between any two points, learned from recorded trips.

A trip takes a fixed time plus a time per metre as the crow flies, both fitted
per market by least squares, times a factor for the hour of day.  Everything
follows from one table of sums per market and hour.  Markets and hours with few
trips lean on the figures of all markets and of the whole day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.timecols import utc_hour

PRIOR_TRIPS = 5.0  # weight of the wider figures, in trips
METRES_PER_DEGREE = 111_195
HOURS = range(24)


def metres() -> Column:
    """Distance between ``src_lat, src_lon`` and ``dst_lat, dst_lon`` in whole metres, on a plane at their mean latitude."""
    north = F.col("dst_lat") - F.col("src_lat")
    east = (F.col("dst_lon") - F.col("src_lon")) * F.cos(F.radians((F.col("dst_lat") + F.col("src_lat")) / 2))
    return F.round(METRES_PER_DEGREE * F.sqrt(north * north + east * east)).cast("bigint")


def fit_trip_times(trips: DataFrame) -> DataFrame:
    """``market_id, fixed_s, s_per_metre, hour_factors`` from trips with points, ``ts`` and ``actual_s``.

    The row without a market holds for markets that have no trips.  Sums are
    exact, so equal trips give an equal model in whatever order they come.
    """
    x, y = F.col("x").cast("decimal(19,0)"), F.col("actual_s").cast("decimal(19,0)")
    sums = {"n": F.count(F.lit(1)), "x": F.sum(x), "y": F.sum(y), "xx": F.sum(x * x), "xy": F.sum(x * y)}
    hourly = (trips.select("market_id", utc_hour(F.col("ts")).alias("hod"), metres().alias("x"), "actual_s")
              .groupBy("market_id", "hod").agg(*[c.alias(k) for k, c in sums.items()]))
    total = {k: F.sum(k).cast("double").alias(k) for k in sums}
    by_hour = F.map_from_entries(F.array_sort(F.collect_list(F.struct("hod", F.struct(
        *[F.col(k).cast("double").alias(k) for k in ("n", "x", "y")])))))
    markets = hourly.groupBy("market_id").agg(*total.values(), by_hour.alias("hours"))
    everywhere = hourly.groupBy("hod").agg(*[F.sum(k).alias(k) for k in sums]).agg(*total.values(), by_hour.alias("hours")).where("n > 0")
    rows = markets.unionByName(everywhere.withColumn("market_id", F.lit(None).cast("bigint")))
    # Each market starts from a few trips of the average kind.
    wide = everywhere.select(*[(F.col(k) / F.col("n") * PRIOR_TRIPS).alias(f"wide_{k}") for k in sums])
    rows = rows.join(F.broadcast(wide)).withColumns({k: F.col(k) + F.col(f"wide_{k}") for k in sums})
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    pace = F.greatest(F.coalesce((F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.nullif(spread, F.lit(0.0)), F.lit(0.0)), F.lit(0.0))
    rows = rows.withColumn("s_per_metre", pace).withColumn("fixed_s", (F.col("y") - F.col("s_per_metre") * F.col("x")) / F.col("n"))

    def factor(hour: int) -> Column:
        seen, usual = F.col("hours")[hour], PRIOR_TRIPS * F.col("y") / F.col("n")
        expected = F.col("fixed_s") * seen["n"] + F.col("s_per_metre") * seen["x"]
        return F.coalesce(F.greatest(seen["y"] + usual, F.lit(0.0)) / F.nullif(F.greatest(expected + usual, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))

    return rows.select("market_id", "fixed_s", "s_per_metre", F.array(*map(factor, HOURS)).alias("hour_factors"))


def estimate_seconds(trips: DataFrame, model: DataFrame) -> DataFrame:
    """``trips`` (``market_id``, points and ``ts``) with ``predicted_s``, never negative; 0 if nothing was learned."""
    names = ["fixed_s", "s_per_metre", "hour_factors"]
    own = model.where("market_id is not null").select("market_id", F.struct(*names).alias("own"))
    wide = model.where("market_id is null").agg(F.first(F.struct(*names)).alias("wide"))  # one row, null if there is none
    best = F.coalesce("own", "wide")
    seconds = (best["fixed_s"] + best["s_per_metre"] * metres()) * best["hour_factors"][utc_hour(F.col("ts"))]
    return (trips.join(own, "market_id", "left").join(F.broadcast(wide))
            .withColumn("predicted_s", F.coalesce(F.greatest(seconds, F.lit(0.0)), F.lit(0.0))).drop("own", "wide"))

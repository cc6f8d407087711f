"""Hourly plans that send available drivers to where pickups are expected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.timecols import shift_seconds, utc_hour
from curbside.operators.costs import CostRules, known_history
from curbside.operators.repositioning import HOUR, send_drivers, shared_out
from curbside.operators.rounds import round_drivers
from curbside.plans.inputs import DispatchInputs
from curbside.plans.reports import pickups_by_zone_hour


def reposition_drivers(spark: SparkSession, root: str, rules: CostRules = CostRules()) -> DataFrame:
    """For each hour with ride requests, the zone every available driver should go to.

    Zones get drivers by their share of past pickups at that hour of day, and
    the sum of the published mean travel times is the smallest possible.
    """
    inp = DispatchInputs(spark, root)
    begin = F.unix_seconds(shift_seconds(F.col("window_end"), -inp.interval_s))
    hours = inp.rounds.select("market_id", F.timestamp_seconds(begin - F.pmod(begin, F.lit(3600))).alias("window_end")).distinct()
    drivers = (round_drivers(hours, inp.status, inp.pings, inp.index, inp.interval_s)
               .select("market_id", F.col("window_end").alias("hour_start"), "driver_id", F.col("zone_id").alias("src_zone"))
               .checkpoint(eager=True))
    supply = drivers.groupBy(*HOUR, "src_zone").agg(F.count(F.lit(1)).alias("supply"))
    sizes = supply.groupBy(*HOUR).agg(F.sum("supply").alias("n_drivers")).withColumn("hod", utc_hour(F.col("hour_start")))
    demand = pickups_by_zone_hour(spark, root).select("market_id", "hod", F.col("zone_id").alias("dst_zone"), F.col("n_pickups").alias("demand"))
    targets = shared_out(sizes.join(demand, ["market_id", "hod"]))
    pairs = supply.join(targets, HOUR).withColumn("hod", utc_hour(F.col("hour_start")))
    timed = known_history(pairs, inp.travel_times, rules).withColumn("avg_s", F.coalesce("avg_s", F.lit(rules.unknown)))
    return send_drivers(drivers, timed.select(*HOUR, "src_zone", "dst_zone", "supply", "target", "avg_s"))

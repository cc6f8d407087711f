"""What recorded taxi trips tell dispatch: travel times, how good its estimates are, and coming demand."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.timecols import trip_timestamp, utc_date, utc_hour
from curbside.operators.chaining import CHAIN_SCHEMA, count_cars
from curbside.operators.costs import CostRules, best_travel_times, known_history
from curbside.operators.spatial import locate_points, lowest_zone
from curbside.plans.inputs import DispatchInputs
from curbside.operators.trip_times import estimate_seconds, fit_trip_times
from curbside.session import new_work_dir
from curbside.sources.base_tables import pickup_rows

ROUTE = ["src_zone", "dst_zone", "hod"]
MIN_TRIPS = 2
WEEK_HOURS = 7 * 24
# Weight of the wider pattern in a forecast: pickups per hour of day for the
# pattern of all zones, days of observation for that of a single zone.
PATTERN_PICKUPS = 10.0
PATTERN_DAYS = 30.0


def route_durations(inp: DispatchInputs) -> DataFrame:
    """``src_zone, dst_zone, src_market, dst_market, hod, duration_s, n``: trips
    with a start time, a duration and both ends in a zone.

    Durations are whole minutes, so trips are counted per pair of points, hour
    and duration before any join; a busy taxi rank shrinks to few rows.
    """
    ends = {"src": "origin", "dst": "destination"}
    points = {f"{end}_{axis}": F.col(f"{name}_block_{axis}itude") for end, name in ends.items() for axis in ("lat", "long")}
    trips = (inp.table("taxi_trips")
             .select(*[c.alias(k) for k, c in points.items()], (60.0 * F.col("duration")).alias("duration_s"),
                     utc_hour(trip_timestamp(F.col("origindatetime_tr"))).alias("hod"))
             .na.drop().groupBy(*points, "duration_s", "hod").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    places = [trips.select(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_long").alias("lon")) for end in ends]
    zoned = lowest_zone(locate_points(places[0].union(places[1]).distinct(), inp.index), ["lat", "lon"]).checkpoint(eager=True)
    for end in ends:
        trips = trips.join(zoned.toDF(f"{end}_lat", f"{end}_long", f"{end}_zone", f"{end}_market"), [f"{end}_lat", f"{end}_long"])
    return trips.select(*ROUTE, "src_market", "dst_market", "duration_s", "n")


def complete_travel_times(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Historical travel times with gaps filled from trips, written by hour of day and read back.

    Published figures stand where both are known.  Otherwise two or more trips
    give the mean and sample deviation, with source ``trips``.
    """
    inp = DispatchInputs(spark, root)
    # Exact sums of whole seconds: the deviation does not depend on the order of rows.
    n, x = F.col("n"), F.col("duration_s").cast("decimal(20,0)")
    driven = (route_durations(inp).groupBy(*ROUTE)
              .agg(F.sum("n").alias("trips"), F.sum(x * n).alias("total"), F.sum(x * x * n).alias("squares"))
              .where(F.col("trips") >= MIN_TRIPS)
              .select(*ROUTE, (F.col("total").cast("double") / F.col("trips")).alias("trip_mean"),
                      F.sqrt((F.col("squares") * F.col("trips") - F.col("total") * F.col("total")).cast("double")
                             / F.col("trips") / (F.col("trips") - 1)).alias("trip_std")))
    use_trips = (F.col("avg_s").isNull() | F.col("std_s").isNull()) & F.col("trip_mean").isNotNull()
    out = best_travel_times(inp.travel_times).join(driven, ROUTE, "full").select(
        *ROUTE, F.when(use_trips, F.col("trip_mean")).otherwise(F.col("avg_s")).alias("mean_s"),
        F.when(use_trips, F.col("trip_std")).otherwise(F.col("std_s")).alias("std_s"),
        F.when(use_trips, F.lit("trips")).otherwise(F.lit("published")).alias("source"))
    path = f"{out_dir or new_work_dir(spark, 'travel-times')}/completed_travel_times"
    out.write.partitionBy("hod").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def travel_time_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per zone pair and hour of day, how far trips depart from the published travel time, in seconds and deviations."""
    inp = DispatchInputs(spark, root)
    n, seconds = F.col("n"), F.col("duration_s").cast("decimal(20,0)")
    driven = (route_durations(inp).groupBy(*ROUTE)
              .agg(F.sum("n").alias("n_trips"), (F.sum(seconds * n).cast("double") / F.sum("n")).alias("trip_mean_s")))
    published = best_travel_times(inp.travel_times, driven.select(*ROUTE)).where("avg_s IS NOT NULL")
    drift = F.col("trip_mean_s") - F.col("avg_s")
    return driven.join(published, ROUTE).select(
        *ROUTE, "n_trips", F.col("avg_s").alias("mean_s"), "std_s", "trip_mean_s", drift.alias("drift_s"),
        F.when(F.col("std_s") != 0, drift / F.col("std_s")).alias("drift_sigmas"))


def fallback_cost_backtest(spark: SparkSession, root: str, rules: CostRules = CostRules()) -> DataFrame:
    """Per market and hour of day, how the cost estimate for unrouted pairs compares with actual trips."""
    inp = DispatchInputs(spark, root)
    trips = (route_durations(inp).where(F.col("src_market") == F.col("dst_market"))
             .groupBy(*ROUTE, F.col("src_market").alias("market_id"), "duration_s").agg(F.sum("n").alias("n")))
    known = F.col("avg_s").isNotNull() & F.col("std_s").isNotNull()
    within = known & (F.col("duration_s") <= F.col("avg_s") + F.lit(rules.sigmas) * F.col("std_s"))
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    error = F.sum(F.when(known, F.col("n") * (F.col("duration_s") - F.col("avg_s"))))
    return known_history(trips, inp.travel_times, rules).groupBy("market_id", "hod").agg(
        F.sum("n").alias("n_trips"), count(~known).alias("n_unknown"), count(within).alias("n_within"),
        (error / F.nullif(count(known), F.lit(0))).alias("mean_error_s"))


def forecast_pickups(spark: SparkSession, root: str, start: datetime = datetime(2026, 1, 1),
                     cutoff: datetime = datetime(2026, 1, 25)) -> DataFrame:
    """Expected pickups of every zone in each hour of the week after ``cutoff``, beside the actual ones.

    Times are UTC.  A zone's mean rate is shaped by the hour of day: by its own
    pattern as far as its pickups bear that out, else by that of all zones.
    Only pickups from ``start`` up to ``cutoff`` have a part in the forecast.
    """
    inp = DispatchInputs(spark, root)
    begin, end = (int(t.replace(tzinfo=timezone.utc).timestamp()) for t in (start, cutoff))
    first_hour, days = -(-end // 3600), (end - begin) / 86400
    second = F.unix_micros("ts") / 1_000_000
    per_point = (pickup_rows(inp.table("taxi_trips"))
                 .where(F.col("lon").isNotNull() & (second >= begin) & (second < 3600 * (first_hour + WEEK_HOURS)))
                 .groupBy("lat", "lon", F.floor(second / 3600).alias("hour"), (second < end).alias("is_past"))
                 .agg(F.count(F.lit(1)).alias("n")))
    zoned = lowest_zone(locate_points(per_point.select("lat", "lon").distinct(), inp.index), ["lat", "lon"])
    hourly = (per_point.join(zoned, ["lat", "lon"]).groupBy("zone_id", "hour", "is_past")
              .agg(F.sum("n").alias("n")).checkpoint(eager=True))

    hod = (F.col("hour") % 24).cast("int").alias("hod")
    past = hourly.where("is_past").groupBy("zone_id", hod).agg(F.sum("n").alias("n_at_hour"))
    by_hour = {r["hod"]: r["n"] for r in past.groupBy("hod").agg(F.sum("n_at_hour").alias("n")).collect()}  # 24 rows
    mean = sum(by_hour.values()) / 24
    pattern = F.array(*[F.lit((by_hour.get(h, 0) + PATTERN_PICKUPS) / (mean + PATTERN_PICKUPS)) for h in range(24)])
    totals = past.groupBy("zone_id").agg(F.sum("n_at_hour").alias("n_zone"))

    rows = (inp.table("zones").select(F.col("movement_id").alias("zone_id"), "market_id")
            .join(totals, "zone_id", "left")
            .withColumn("hour", F.explode(F.array(*map(F.lit, range(first_hour, first_hour + WEEK_HOURS))).cast("array<bigint>")))
            .withColumn("hod", hod).join(past, ["zone_id", "hod"], "left")
            .join(hourly.where("not is_past").select("zone_id", "hour", F.col("n").alias("actual")), ["zone_id", "hour"], "left")
            .na.fill(0, ["n_zone", "n_at_hour", "actual"]))
    expected = F.col("n_zone") / (24 * days) * F.get(pattern, F.col("hod"))  # per day, in this hour
    return rows.select("zone_id", "market_id", F.timestamp_seconds(3600 * F.col("hour")).alias("hour_start"),
                       ((F.col("n_at_hour") + PATTERN_DAYS * expected) / (days + PATTERN_DAYS)).alias("predicted"), "actual")


def market_trips(inp: DispatchInputs) -> DataFrame:
    """``objectid, market_id, ts, duration, src_lat, src_lon, dst_lat, dst_lon, src_zone, dst_zone``
    of every trip with a start time and a duration that stays within one market."""
    points = {f"{end}_{axis}": F.col(f"{name}_block_{axis}{rest}") for end, name in (("src", "origin"), ("dst", "destination"))
              for axis, rest in (("lat", "itude"), ("lon", "gitude"))}
    trips = inp.table("taxi_trips").select("objectid", trip_timestamp(F.col("origindatetime_tr")).alias("ts"), "duration",
                                           *[c.alias(k) for k, c in points.items()]).na.drop(subset=["ts", "duration", *points])
    places = [trips.select(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lon").alias("lon")) for end in ("src", "dst")]
    zoned = lowest_zone(locate_points(places[0].union(places[1]).distinct(), inp.index), ["lat", "lon"]).checkpoint(eager=True)
    for end in ("src", "dst"):
        trips = trips.join(zoned.toDF(f"{end}_lat", f"{end}_lon", f"{end}_zone", f"{end}_market"), [f"{end}_lat", f"{end}_lon"])
    return trips.where("src_market = dst_market").withColumnRenamed("src_market", "market_id").drop("dst_market")


def estimate_trip_times(spark: SparkSession, root: str, cutoff: datetime = datetime(2026, 1, 25),
                        model_dir: str | None = None) -> DataFrame:
    """Estimated beside actual seconds of every trip from ``cutoff`` (UTC) on.

    The model learns from the trips before and is kept in ``model_dir``
    (default: a new folder in the shared checkpoint folder) for later estimates.
    """
    trips = market_trips(DispatchInputs(spark, root)).withColumn("actual_s", 60 * F.col("duration").cast("bigint"))
    is_past = F.unix_micros("ts") < int(cutoff.replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
    path = f"{model_dir or new_work_dir(spark, 'trip-times')}/trip_time_model"
    fit_trip_times(trips.where(is_past)).write.parquet(path)
    return estimate_seconds(trips.where(~is_past), spark.read.parquet(path)).select("objectid", "market_id", "predicted_s", "actual_s")


def minimum_fleet_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per market and day, the fewest cars that could have driven all trips, and the most trips under way at once.

    A car needs the published mean travel time to its next trip.  Where there is
    none it cannot go there: dispatch takes such times as longer than a day.
    """
    inp = DispatchInputs(spark, root)
    end = F.timestamp_micros(F.unix_micros("ts") + 60_000_000 * F.col("duration").cast("bigint"))
    trips = market_trips(inp).where("duration > 0").select(
        "market_id", utc_date(F.col("ts")).alias("day"), F.unix_seconds("ts").alias("start_s"), F.unix_seconds(end).alias("end_s"),
        "src_zone", "dst_zone", utc_hour(end).alias("end_hod")).checkpoint(eager=True)
    group = ["market_id", "day"]
    ends = trips.select(*group, F.col("dst_zone").alias("src_zone"), F.col("end_hod").alias("hod")).distinct()
    starts = trips.select(*group, F.col("src_zone").alias("dst_zone")).distinct()
    asked = inp.travel_times.join(ends.select(F.col("src_zone").alias("sourceid"), "hod").distinct(), ["sourceid", "hod"], "left_semi")
    times = (best_travel_times(asked).where("avg_s is not null").join(ends, ["src_zone", "hod"])
             .join(starts, [*group, "dst_zone"])
             .select(F.col("market_id").alias("in_market"), F.col("day").alias("on_day"), "src_zone", "hod", "dst_zone", "avg_s"))
    return trips.groupBy(*group).cogroup(times.groupBy("in_market", "on_day")).applyInPandas(count_cars, CHAIN_SCHEMA)

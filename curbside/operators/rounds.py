"""Dispatch rounds: who is waiting and who is available in each window.

A round is ``(market_id, window_end)``: the requests of one market in one
tumbling window.  Availability is an as-of question (newest status and
newest position strictly before ``window_end``).  Rather than pairing every
window with every event, state is first reduced to one row per driver and
window bucket, then carried forward along each driver's own short timeline
of buckets, so the work grows with time span and fleet size, not with the
number of raw events a single device sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.timecols import window_end
from curbside.operators.fleet import usable_pings
from curbside.operators.spatial import ZoneIndex, locate_points, lowest_zone
from curbside.session import keep

ROUND = ["market_id", "window_end"]
BROADCAST_MAX_PLACES = 1_000_000  # a time and two numbers each


def round_riders(located_requests: DataFrame, interval_s: int, by: str = "request_ts") -> DataFrame:
    """One request per round and rider: the newest, ties to smallest lat then lon.

    The time column ``by`` decides a request's window.

    ``located_requests`` holds valid requests with the lowest containing zone
    (``zone_id, market_id``).  Requests in no zone are not rounds' riders.
    """
    key = F.struct(F.col("request_ts").alias("k1"), (-F.col("lat")).alias("k2"), (-F.col("lon")).alias("k3"))
    best = (located_requests
            .withColumn("window_end", window_end(F.col(by), interval_s))
            .groupBy("market_id", "window_end", "rider_id")
            .agg(F.max_by(F.struct("request_ts", "lat", "lon", "zone_id"), key).alias("_r")))
    return best.select("market_id", "window_end", "rider_id", "_r.request_ts", "_r.lat", "_r.lon", "_r.zone_id")


def status_timeline(status: DataFrame, interval_s: int, by: str = "event_ts") -> DataFrame:
    """Per driver and window bucket, the newest state known after that bucket's events.

    Bucket ``b`` holds events with ``b - interval <= by < b``; the state
    applies to every window end ``w >= b`` until the driver's next bucket.
    """
    w = Window.partitionBy("driver_id").orderBy("b")
    s = (status.withColumn("b", window_end(F.col(by), interval_s))
         .groupBy("driver_id", "b").agg(F.max(F.struct("event_ts", "active")).alias("_s"))
         .select("driver_id", "b", F.max("_s").over(w).alias("_s"), F.lead("b").over(w).alias("next_b")))
    return s.select("driver_id", "b", F.col("_s.active").alias("active"), F.col("_s.event_ts").alias("status_ts"), "next_b")


def aligned_blocks(first: Column, last: Column, levels: int) -> Column:
    """The whole numbers ``first`` to ``last`` as blocks ``struct<level, block>``, each once.

    A block of level ``n`` holds 2**n numbers and starts at a multiple of that, so
    a number lies in one block per level.  Any range shorter than 2**levels takes
    two blocks per level at most.
    """
    def at(level: Column) -> Column:
        start = -F.call_function("shiftright", -first, level)
        stop = F.call_function("shiftright", last + 1, level)
        def block(number, odd):
            return F.when((start < stop) & (odd % 2 != 0), F.struct(level.alias("level"), number.alias("block")))
        return F.array(block(start, start), block(stop - 1, stop))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at)))


def active_windows(status: DataFrame, interval_s: int, windows: DataFrame, by: str = "event_ts") -> DataFrame:
    """(driver_id, status_ts, window_end) for every ``window_end`` in ``windows``
    at which the driver's latest status is active.

    Windows are numbered.  A driver's active span is cut into aligned blocks and
    meets its windows in an equi-join on the block, so every joined row is a row
    of the result, however long or short spans are and however far apart windows lie.
    """
    def number(end: str) -> Column:
        return F.floor(F.unix_micros(end) / F.lit(interval_s * 1_000_000))

    windows = windows.select("window_end").distinct().withColumn("_n", number("window_end"))
    size = windows.agg(F.coalesce(F.min("_n"), F.lit(0)).alias("first"), F.coalesce(F.max("_n"), F.lit(0)).alias("last"),
                       F.count(F.lit(1)).alias("n")).first()
    levels = (size["last"] - size["first"] + 1).bit_length()
    level = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    places = (windows.select("window_end", "_n", level.alias("level"))
              .select("window_end", "level", F.call_function("shiftright", "_n", "level").alias("block")))
    if size["n"] * (levels + 1) <= BROADCAST_MAX_PLACES:
        places = F.broadcast(places)
    start = F.greatest(number("b"), F.lit(size["first"]))
    stop = F.least(F.coalesce(number("next_b") - 1, F.lit(size["last"])), F.lit(size["last"]))
    spans = (status_timeline(status, interval_s, by).where("active").where(start <= stop)
             .select("driver_id", "status_ts", F.explode(aligned_blocks(start, stop, levels)).alias("_b"))
             .select("driver_id", "status_ts", "_b.level", "_b.block"))
    return spans.join(places, ["level", "block"]).select("driver_id", "status_ts", "window_end")


def position_timeline(pings: DataFrame, index: ZoneIndex, interval_s: int, last_end, by: str = "ts") -> DataFrame:
    """Per driver and window bucket, the newest usable ping known after the bucket,
    with its lowest containing zone (null zone when the point is in no zone)."""
    key = F.struct(F.col("ts").alias("k1"), F.col("received_at").alias("k2"),
                   (-F.col("lat")).alias("k3"), (-F.col("lon")).alias("k4"), "lat", "lon", "ts")
    pb = (usable_pings(pings).where(F.col(by) < F.lit(last_end))
          .withColumn("b", window_end(F.col(by), interval_s))
          .groupBy("driver_id", "b").agg(F.max(key).alias("_p")))
    if by != "ts":  # a ping that comes late replaces no newer one
        pb = pb.withColumn("_p", F.max("_p").over(Window.partitionBy("driver_id").orderBy("b")))
    pb = keep(pb.select("driver_id", "b", F.col("_p.ts").alias("pos_ts"), "_p.lat", "_p.lon"), "positions")
    zones = lowest_zone(locate_points(pb, index), ["driver_id", "b"])
    return pb.join(zones, ["driver_id", "b"], "left")


def round_drivers(rounds: DataFrame, status: DataFrame, pings: DataFrame, index: ZoneIndex,
                  interval_s: int, by_arrival: bool = False) -> DataFrame:
    """Available drivers of every round with their latest position and zone
    (``status_ts`` is the time of the status event that made them available).

    A driver belongs to round (m, w) when its latest status before ``w`` is
    active and the zone of its latest usable ping before ``w`` (lowest id
    among containing zones) belongs to market ``m``.  "Before" refers to the
    time of the event, or with ``by_arrival`` to the time it was received.
    """
    keys = rounds.select(*ROUND).distinct()
    last = keys.agg(F.max("window_end")).first()[0]
    schema = ("market_id bigint, window_end timestamp, driver_id bigint, lat double, lon double, "
              "pos_ts timestamp, zone_id bigint, status_ts timestamp")
    if last is None:
        return rounds.sparkSession.createDataFrame([], schema)
    avail = active_windows(status, interval_s, keys, "kafka_ts" if by_arrival else "event_ts")
    pos = position_timeline(pings, index, interval_s, last, "received_at" if by_arrival else "ts")
    pos_struct = F.struct("lat", "lon", "pos_ts", "zone_id", "market_id")
    rows = (avail.select("driver_id", "status_ts", F.col("window_end").alias("t"), F.lit(1).alias("_kind"),
                         F.lit(None).cast(pos.select(pos_struct.alias("p")).schema["p"].dataType).alias("p"))
            .unionByName(pos.select("driver_id", F.lit(None).cast("timestamp").alias("status_ts"), F.col("b").alias("t"),
                                    F.lit(0).alias("_kind"), pos_struct.alias("p"))))
    w = (Window.partitionBy("driver_id").orderBy("t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (rows.withColumn("p", F.last("p", ignorenulls=True).over(w))
              .where((F.col("_kind") == 1) & F.col("p.market_id").isNotNull())
              .select(F.col("p.market_id").alias("market_id"), F.col("t").alias("window_end"), "driver_id",
                      "p.lat", "p.lon", "p.pos_ts", "p.zone_id", "status_ts"))
    return filled.join(keys, ROUND, "left_semi")


def round_sizes(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """R and D of every rider round (D may be 0) and the pair count R * D."""
    r = riders.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("n_riders"))
    d = drivers.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("n_drivers"))
    return (r.join(d, ROUND, "left")
            .withColumn("n_drivers", F.coalesce("n_drivers", F.lit(0)).cast("bigint"))
            .withColumn("n_pairs", F.col("n_riders") * F.col("n_drivers")))


def candidate_pairs(riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every round rider with every round driver of the same round.

    Travel runs from the driver's zone (``src_zone``) to the rider's
    (``dst_zone``).  The join key is the round, so each round's pairs are
    built where that round's rows meet.  A rider's ``history``, if given, comes
    along.
    """
    sizes = round_sizes(riders, drivers).where(F.col("n_drivers") > 0)
    more = [c for c in riders.columns if c == "history"]
    r = (riders.join(sizes.select(*ROUND, "n_riders", "n_drivers"), ROUND)
         .select(*ROUND, "rider_id", F.col("zone_id").alias("dst_zone"), F.col("lat").alias("rider_lat"),
                 F.col("lon").alias("rider_lon"), "n_riders", "n_drivers", *more))
    d = drivers.select(*ROUND, "driver_id", F.col("zone_id").alias("src_zone"),
                       F.col("lat").alias("driver_lat"), F.col("lon").alias("driver_lon"))
    return r.join(d, ROUND).select(*ROUND, "rider_id", "driver_id", "src_zone", "dst_zone", "rider_lat", "rider_lon",
                                   "driver_lat", "driver_lon", "n_riders", "n_drivers", *more)

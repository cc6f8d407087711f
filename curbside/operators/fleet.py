"""Driver availability and position state.

All "latest per driver" questions are answered with aggregates
(``max(struct(...))``) rather than row-numbering windows: aggregates combine
partially on the map side, so a driver with a huge share of events (a probe
device) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_timestamp(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def latest_status(status: DataFrame, as_of) -> DataFrame:
    """Each driver's newest valid event before ``as_of``; active wins a tie.

    ``status`` holds valid events (driver_id, event_ts, active).  Redelivered
    copies change nothing because the maximum is idempotent.
    """
    s = (status.where(F.col("event_ts") < as_timestamp(as_of))
         .groupBy("driver_id").agg(F.max(F.struct("event_ts", "active")).alias("_s")))
    return s.select("driver_id", F.col("_s.event_ts").alias("last_ts"), F.col("_s.active").alias("active"))


def last_event_time(status: DataFrame) -> DataFrame:
    """Per driver: newest event time, valid message count and active count."""
    return status.groupBy("driver_id").agg(
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("active")).alias("n_active"))


def roster(status: DataFrame, as_of) -> DataFrame:
    """Ids of drivers whose compacted latest status at ``as_of`` is active."""
    return latest_status(status, as_of).where("active").select("driver_id")


def _position_key() -> F.Column:
    # Greatest ts, then greatest received_at, then smallest lat, then smallest lon.
    return F.struct(F.col("ts").alias("k1"), F.col("received_at").alias("k2"),
                    (-F.col("lat")).alias("k3"), (-F.col("lon")).alias("k4"))


def usable_pings(pings: DataFrame) -> DataFrame:
    return pings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def latest_positions(pings: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Newest usable ping per ``keys`` (default per driver) with ts, lat, lon."""
    keys = keys or ["driver_id"]
    best = (usable_pings(pings).groupBy(*keys)
            .agg(F.max_by(F.struct("ts", "lat", "lon", "received_at"), _position_key()).alias("_p")))
    return best.select(*keys, F.col("_p.ts").alias("ts"), F.col("_p.lat").alias("lat"),
                       F.col("_p.lon").alias("lon"), F.col("_p.received_at").alias("received_at"))


def driver_locations(pings: DataFrame, as_of=None, driver_id: int | None = None) -> DataFrame:
    """Last known position per driver from pings with ``ts < as_of``."""
    p = pings
    if as_of is not None:
        p = p.where(F.col("ts") < as_timestamp(as_of))
    if driver_id is not None:
        p = p.where(F.col("driver_id") == F.lit(int(driver_id)))
    return latest_positions(p).select("driver_id", "ts", "lat", "lon")


def late_activations(status: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Activations that arrived after a newer deactivation of the same driver.

    For activation ``m`` the answer is the greatest deactivation event time
    among deactivations that arrived strictly earlier; ``m`` is listed when
    that time is after ``m``'s own.  The running maximum is computed in two
    levels: within (driver, arrival hour), and as-of across the per-hour
    maxima of earlier hours, so one very busy driver is spread over many
    tasks instead of one sorted partition.
    """
    ev = (status.withColumn("_k", F.unix_micros("kafka_ts"))
          .withColumn("_bucket", F.floor(F.col("_k") / F.lit(bucket_s * 1_000_000))))
    offs = ev.where(~F.col("active"))
    # Level 1: greatest off time per (driver, arrival bucket).
    per_bucket = offs.groupBy("driver_id", "_bucket").agg(F.max("event_ts").alias("_bmax"))
    # Within a bucket: offs that arrived strictly earlier than the activation.
    ons = ev.where(F.col("active"))
    both = (ons.select("driver_id", "_bucket", "_k", F.lit(1).alias("_on"), F.lit(None).cast("timestamp").alias("_off_ts"),
                       "kafka_partition", "kafka_offset", "event_ts", "kafka_ts")
            .unionByName(offs.select("driver_id", "_bucket", "_k", F.lit(0).alias("_on"), F.col("event_ts").alias("_off_ts"),
                                     "kafka_partition", "kafka_offset", "event_ts", "kafka_ts")))
    w_in = Window.partitionBy("driver_id", "_bucket").orderBy("_k").rangeBetween(Window.unboundedPreceding, -1)
    within = both.withColumn("_inner", F.max("_off_ts").over(w_in)).where(F.col("_on") == 1)
    # Every bucket with an activation needs the earlier buckets' maximum; look it up as-of.
    on_buckets = within.select("driver_id", "_bucket").distinct()
    w_asof = Window.partitionBy("driver_id").orderBy("_bucket", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asof = (on_buckets.select("driver_id", "_bucket", F.lit(1).alias("_side"), F.lit(None).cast("timestamp").alias("_upto"))
            .unionByName(per_bucket.select("driver_id", (F.col("_bucket") + 1).alias("_bucket"), F.lit(0).alias("_side"),
                                           F.col("_bmax").alias("_upto")))
            .withColumn("_carry", F.max("_upto").over(w_asof))
            .where(F.col("_side") == 1).select("driver_id", "_bucket", "_carry"))
    out = (within.join(asof, ["driver_id", "_bucket"], "left")
           .withColumn("off_ts", F.greatest("_inner", "_carry"))
           .where(F.col("off_ts") > F.col("event_ts")))
    return out.select("kafka_partition", "kafka_offset", "driver_id", "event_ts", "kafka_ts", "off_ts")

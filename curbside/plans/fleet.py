"""Driver state jobs and the live map views.

``as_of`` defaults to None, meaning "now": one microsecond after the newest
event in the input, derived by Spark from the data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import DEFAULT_INTERVAL_S
from curbside.functions.timecols import window_floor
from curbside.operators import fleet as FL
from curbside.operators.spatial import flag_lowest, locate_points
from curbside.plans.inputs import DispatchInputs


def _now_after(df: DataFrame, col: str):
    """One microsecond after the newest ``col`` value, as UTC text (None when empty)."""
    newest = F.timestamp_micros(F.max(F.unix_micros(col)) + 1)
    return df.agg(F.date_format(newest, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()["t"]


def _as_of(df: DataFrame, col: str, as_of):
    return as_of if as_of is not None else _now_after(df, col)


def latest_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each driver's status as of ``as_of``: newest valid event, active wins a tie."""
    st = DispatchInputs(spark, root).status
    t = _as_of(st, "event_ts", as_of)
    if t is None:
        return FL.latest_status(st, "1970-01-01")
    return FL.latest_status(st, t)


def last_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid event time, message count and active count per driver."""
    return FL.last_event_time(DispatchInputs(spark, root).status)


def late_activation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Activations that arrived after a newer deactivation of the same driver."""
    return FL.late_activations(DispatchInputs(spark, root).status)


def driver_roster(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Ids of available drivers at ``as_of``."""
    return latest_status(spark, root, as_of).where("active").select("driver_id")


def driver_locations(spark: SparkSession, root: str, as_of=None, driver_id: int | None = None) -> DataFrame:
    """Last known position of every driver (or one driver) at ``as_of``."""
    return FL.driver_locations(DispatchInputs(spark, root).pings, as_of, driver_id)


def available_driver_points(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Available drivers with their last known coordinates."""
    inp = DispatchInputs(spark, root)
    t = _as_of(inp.status, "event_ts", as_of)
    if t is None:
        return FL.driver_locations(inp.pings, "1970-01-01")
    avail = FL.roster(inp.status, t)
    return FL.driver_locations(inp.pings, t).join(avail, "driver_id", "left_semi")


def waiting_riders(spark: SparkSession, root: str, as_of=None, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Riders whose newest request arrived in the open round before ``as_of``."""
    req = DispatchInputs(spark, root).requests
    t = _as_of(req, "request_ts", as_of)
    if t is None:
        return req.select("rider_id", "request_ts", "lat", "lon").limit(0)
    t_col = F.lit(t).cast("timestamp")
    key = F.struct(F.col("request_ts").alias("k1"), (-F.col("lat")).alias("k2"), (-F.col("lon")).alias("k3"))
    open_req = req.where((F.col("request_ts") >= window_floor(t_col, interval_s)) & (F.col("request_ts") < t_col))
    best = open_req.groupBy("rider_id").agg(F.max_by(F.struct("request_ts", "lat", "lon"), key).alias("_r"))
    return best.select("rider_id", "_r.request_ts", "_r.lat", "_r.lon")


def drivers_in_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's latest usable ping placed in every zone containing it."""
    inp = DispatchInputs(spark, root)
    last = FL.latest_positions(inp.pings).select("driver_id", "ts", "lat", "lon")
    located = flag_lowest(locate_points(last, inp.index), ["driver_id"])
    return located.select("driver_id", "ts", "lat", "lon", "zone_id", "market_id", "is_lowest")


def ping_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every usable ping joined to the zones that contain it."""
    inp = DispatchInputs(spark, root)
    return locate_points(inp.pings.select("driver_id", "ts", "lat", "lon"), inp.index).select(
        "driver_id", "ts", "lat", "lon", "zone_id", "market_id")


def position_quality_audit(spark: SparkSession, root: str, late_after_s: int = 60) -> DataFrame:
    """Per-driver quality counts of position pings.

    Containment is evaluated once per distinct usable point, not per ping, so
    a device that repeats one fix thousands of times costs one lookup.
    """
    inp = DispatchInputs(spark, root)
    raw = inp.table("position_pings")
    usable = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    zero = (F.col("lat") == 0) & (F.col("lon") == 0)
    points = raw.where(usable & ~zero).select("lat", "lon").distinct()
    inside = locate_points(points, inp.index).select("lat", "lon").distinct().withColumn("_in", F.lit(True))
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_s * 1_000_000)
    flagged = raw.join(inside, ["lat", "lon"], "left")
    counts = flagged.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~usable).alias("n_null_position"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("n_zero_position"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.count_if(usable & ~zero & F.col("_in").isNull()).alias("n_outside"))
    distinct_rows = raw.distinct().groupBy("driver_id").agg(F.count(F.lit(1)).alias("_n_distinct"))
    return (counts.join(distinct_rows, "driver_id")
            .select("driver_id", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeated"),
                    "n_null_position", "n_zero_position", "n_late", "n_outside"))


def _cell_points(inp: DispatchInputs) -> DataFrame:
    from curbside.sources.base_tables import cell_points
    return cell_points(inp.table("cell_traversals")).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def sample_cells(spark: SparkSession, root: str, fraction: float = 0.0001, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of heat-map activity points."""
    from curbside.operators.sampling import sample_points
    return sample_points(_cell_points(DispatchInputs(spark, root)), fraction, seed)


def fill_missing_positions(spark: SparkSession, root: str, as_of=None, seed: int = 42) -> DataFrame:
    """Stand-in positions for available drivers that never reported a usable ping."""
    from curbside.operators.sampling import stand_in_positions
    inp = DispatchInputs(spark, root)
    t = _as_of(inp.status, "event_ts", as_of)
    if t is None:
        return stand_in_positions(inp.status.select("driver_id").limit(0), _cell_points(inp), seed)
    avail = FL.roster(inp.status, t)
    located = FL.usable_pings(inp.pings).where(F.col("ts") < FL.as_timestamp(t)).select("driver_id")
    missing = avail.join(located, "driver_id", "left_anti")
    return stand_in_positions(missing, _cell_points(inp), seed)

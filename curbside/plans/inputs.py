"""Shared inputs of the dispatch jobs, built lazily from a folder of raw tables."""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import DEFAULT_INTERVAL_S
from curbside.functions.geometry import wkt_to_shape
from curbside.functions.reuse import once
from curbside.operators import rounds as RO
from curbside.operators.spatial import DEFAULT_CELL_DEG, build_zone_index, flag_lowest, locate_points, lowest_zone
from curbside.session import keep, use_utc
from curbside.sources import messages as M
from curbside.sources.base_tables import TRAVEL_TIMES_BASE, ZONES_BASE
from curbside.sources.tables import deal_rows, read_table

REQUEST_KEY = ["kafka_partition", "kafka_offset"]


class DispatchInputs:
    """Raw tables of one deployment and the derived frames most jobs share.

    Frames reused by several branches of a job (zones, round riders and
    drivers) are written to the shared checkpoint folder, which keeps
    later plans small and survives lost executors; everything else stays lazy so Catalyst can prune
    columns and push filters into the Parquet scans.
    """

    def __init__(self, spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S,
                 cell_deg: float = DEFAULT_CELL_DEG):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.interval_s = int(interval_s)
        self.cell_deg = cell_deg

    def at_interval(self, interval_s: int) -> DispatchInputs:
        """The same inputs with rounds of another length; frames that do not depend on it are shared."""
        other = copy.copy(self)
        other.interval_s = int(interval_s)
        for name in ("riders", "rounds", "drivers"):
            other.__dict__.pop(name, None)
        return other

    def of_rounds(self, rounds: DataFrame) -> DispatchInputs:
        """The same inputs with the riders and drivers of ``rounds`` only."""
        other = copy.copy(self)
        other.__dict__.pop("rounds", None)
        for name in ("riders", "drivers"):
            other.__dict__[name] = keep(getattr(self, name).join(rounds, RO.ROUND, "left_semi"), f"{name}-of-rounds")
        return other

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def zones(self) -> DataFrame:
        """zone_id, market_id, name, geometry, shape."""
        z = deal_rows(self.table("zones"), "movement_id")
        return z.select(F.col("movement_id").alias("zone_id"), "market_id",
                        F.col("display_name").alias("name"), "geometry",
                        once(wkt_to_shape(F.col("geometry"))).alias("shape"))

    @cached_property
    def index(self):
        return build_zone_index(self.zones.select("zone_id", "market_id", "shape"), self.cell_deg)

    @cached_property
    def requests(self) -> DataFrame:
        """Valid ride requests (partition, offset, arrival, rider, point, time)."""
        return M.valid_requests(self.table("request_messages"))

    @cached_property
    def status(self) -> DataFrame:
        """Valid driver status events."""
        return M.valid_status(self.table("status_messages"))

    @cached_property
    def pings(self) -> DataFrame:
        return self.table("position_pings").select("driver_id", "ts", "lat", "lon", "received_at")

    @cached_property
    def travel_times(self) -> DataFrame:
        return self.table("travel_times")

    @cached_property
    def requests_in_zones(self) -> DataFrame:
        """One row per valid request and containing zone, with ``is_lowest``."""
        located = locate_points(self.requests.select(*REQUEST_KEY, "rider_id", "request_ts", "lat", "lon"), self.index)
        return flag_lowest(located, REQUEST_KEY)

    @cached_property
    def located_requests(self) -> DataFrame:
        """Valid requests with their dispatch zone (the lowest containing one)."""
        return lowest_zone(locate_points(self.requests, self.index), self.requests.columns)

    @cached_property
    def riders(self) -> DataFrame:
        """Round riders: one request per (market, window, rider)."""
        return keep(RO.round_riders(self.located_requests, self.interval_s), "riders")

    @cached_property
    def rounds(self) -> DataFrame:
        return self.riders.select(*RO.ROUND).distinct()

    @cached_property
    def drivers(self) -> DataFrame:
        """Round drivers: available drivers located in the round's market."""
        return keep(RO.round_drivers(self.rounds, self.status, self.pings, self.index, self.interval_s), "drivers")


class StoredInputs(DispatchInputs):
    """Inputs that take zones and travel times from stored base tables; ``root``
    holds the messages and positions only.  ``travel_times_table`` names a
    catalog table to use instead (see ``save_travel_times_table``)."""

    def __init__(self, spark: SparkSession, root: str, base_root: str, interval_s: int = DEFAULT_INTERVAL_S,
                 travel_times_table: str | None = None):
        super().__init__(spark, root, interval_s)
        self.base_root = base_root
        self.travel_times_table = travel_times_table

    @cached_property
    def zones(self) -> DataFrame:
        return deal_rows(self.spark.read.parquet(f"{self.base_root}/{ZONES_BASE}"), "zone_id")

    @cached_property
    def travel_times(self) -> DataFrame:
        stored = (self.spark.table(self.travel_times_table) if self.travel_times_table
                  else self.spark.read.parquet(f"{self.base_root}/{TRAVEL_TIMES_BASE}"))
        return stored.select(F.col("src_zone").alias("sourceid"), F.col("dst_zone").alias("destid"), "hod",
                             F.col("mean_s").alias("mean_travel_time"),
                             F.col("std_s").alias("standard_deviation_travel_time"))

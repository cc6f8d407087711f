"""Base tables rebuilt at start-up from the raw inputs.

Each builder writes exactly one table folder below a root given by the
caller, as a full refresh of that folder only, and returns the table read
back.  Travel times are partitioned by hour of day so that a round's lookup
reads one hour's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.geometry import distinct_vertex_centre, wkt_to_shape
from curbside.functions.reuse import once
from curbside.functions.timecols import trip_timestamp

TRAVEL_TIMES_BASE = "travel_times_base"
CELL_POINTS_BASE = "cell_points_base"
ZONES_BASE = "zones_base"
PICKUPS_BASE = "pickups_base"


def travel_times_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("sourceid").cast("bigint").alias("src_zone"), F.col("destid").cast("bigint").alias("dst_zone"),
        F.col("hod").cast("int").alias("hod"),
        F.col("mean_travel_time").cast("double").alias("mean_s"),
        F.col("standard_deviation_travel_time").cast("double").alias("std_s"),
        F.col("geometric_mean_travel_time").cast("double").alias("geo_mean_s"),
        F.col("geometric_standard_deviation_travel_time").cast("double").alias("geo_std"))


def cell_points(raw: DataFrame) -> DataFrame:
    """Heat-map cells with the centre of their outline; the outline is dropped."""
    centre = distinct_vertex_centre(wkt_to_shape(F.col("wktgeometry")))
    return raw.select(F.col("hexid").alias("cell_id"), F.col("daytype").alias("day_type"),
                      F.col("traversals").cast("int").alias("traversals"), once(centre).alias("_centre")).select(
        "cell_id", "day_type", "traversals", "_centre.lat", "_centre.lon")


def zone_rows(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("movement_id").alias("zone_id"), "market_id", F.col("display_name").alias("name"),
                      "geometry", wkt_to_shape(F.col("geometry")).alias("shape"))


def pickup_rows(trips: DataFrame) -> DataFrame:
    """Trips with an origin latitude: origin point and parsed start time."""
    return (trips.where(F.col("origin_block_latitude").isNotNull())
            .select("objectid", F.col("origin_block_latitude").alias("lat"),
                    F.col("origin_block_longitude").alias("lon"),
                    trip_timestamp(F.col("origindatetime_tr")).alias("ts")))


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def build_travel_times_base(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    path = os.path.join(out_root, TRAVEL_TIMES_BASE)
    _write(travel_times_rows(raw), path, "hod")
    return spark.read.parquet(path).select("src_zone", "dst_zone", "hod", "mean_s", "std_s", "geo_mean_s", "geo_std")


def save_travel_times_table(travel_times: DataFrame, table: str, buckets: int | None = None, path: str | None = None) -> None:
    """Save stored travel times as a new catalog table, bucketed by zone pair and hour.

    Jobs that look up travel times then shuffle only their own rows, never the
    table.  ``buckets`` should be no less than ``spark.sql.shuffle.partitions``
    (the default), or Spark may still deal the table anew.  ``path`` places the
    files outside the warehouse.  An existing table is an error.
    """
    keys = ["src_zone", "dst_zone", "hod"]
    n = buckets or int(travel_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = travel_times.repartition(n, *keys).write.format("parquet").bucketBy(n, *keys).sortBy(*keys)
    (writer.option("path", path) if path else writer).saveAsTable(table)


def build_cell_points_base(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    path = os.path.join(out_root, CELL_POINTS_BASE)
    _write(cell_points(raw), path)
    return spark.read.parquet(path)


def build_zones_base(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    return write_zones_base(spark, zone_rows(raw), out_root)


def write_zones_base(spark: SparkSession, zones: DataFrame, out_root: str) -> DataFrame:
    """Store zones whose shape is already parsed (see ``zone_rows`` for the columns)."""
    path = os.path.join(out_root, ZONES_BASE)
    _write(zones, path)
    return spark.read.parquet(path)


def build_pickups_base(spark: SparkSession, trips: DataFrame, out_root: str) -> DataFrame:
    path = os.path.join(out_root, PICKUPS_BASE)
    _write(pickup_rows(trips), path)
    return spark.read.parquet(path)

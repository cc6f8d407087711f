"""Zone-level activity reports and geometry round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions import geometry as G
from curbside.functions.timecols import utc_hour
from curbside.operators.spatial import locate_points, lowest_zone
from curbside.plans.inputs import DispatchInputs
from curbside.sources import base_tables as B


def _in_lowest_zone(inp: DispatchInputs, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` (distinct on ``keys`` + lat, lon) with their lowest containing zone."""
    pts = df.select("lat", "lon").distinct()
    zoned = lowest_zone(locate_points(pts, inp.index), ["lat", "lon"])
    return df.join(zoned, ["lat", "lon"])


def cells_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Traversal activity per zone and day type from heat-map cell centres."""
    inp = DispatchInputs(spark, root)
    cells = B.cell_points(inp.table("cell_traversals")).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    rows = _in_lowest_zone(inp, cells.distinct(), [])
    return (rows.groupBy("zone_id", "market_id", "day_type")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("traversals").cast("bigint").alias("traversals_sum")))


def pickups_by_zone_hour(spark: SparkSession, root: str) -> DataFrame:
    """Historical taxi pickups per zone and hour of day."""
    inp = DispatchInputs(spark, root)
    pickups = (B.pickup_rows(inp.table("taxi_trips"))
               .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("ts").isNotNull()))
    # Pickups cluster on a few block points (one taxi rank holds many); pre-count per point and hour.
    per_point = pickups.groupBy("lat", "lon", utc_hour(F.col("ts")).alias("hod")).agg(F.count(F.lit(1)).alias("n"))
    rows = _in_lowest_zone(inp, per_point, [])
    return (rows.groupBy("zone_id", "market_id", "hod").agg(F.sum("n").cast("bigint").alias("n_pickups")))


def zone_demand_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Request demand per zone and hour of day; redeliveries count once."""
    inp = DispatchInputs(spark, root)
    req = inp.requests.select("rider_id", "lat", "lon", "request_ts").distinct()
    rows = _in_lowest_zone(inp, req, []).withColumn("hod", utc_hour(F.col("request_ts")))
    return (rows.groupBy("zone_id", "market_id", "hod")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.countDistinct("rider_id").alias("n_riders")))


def travel_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each market's ordered zone pairs with a known travel time, per hour."""
    inp = DispatchInputs(spark, root)
    zones = inp.table("zones").select(F.col("movement_id").alias("zone_id"), "market_id")
    z_count = zones.groupBy("market_id").agg(F.count(F.lit(1)).alias("z"))
    tt = (inp.travel_times
          .where(F.col("mean_travel_time").isNotNull() & F.col("standard_deviation_travel_time").isNotNull()
                 & (F.col("sourceid") != F.col("destid")))
          .select(F.col("sourceid").alias("src"), F.col("destid").alias("dst"), "hod").distinct())
    src = zones.select(F.col("zone_id").alias("src"), F.col("market_id").alias("m_src"))
    dst = zones.select(F.col("zone_id").alias("dst"), F.col("market_id").alias("m_dst"))
    covered = (tt.join(src, "src").join(dst, "dst").where(F.col("m_src") == F.col("m_dst"))
               .groupBy(F.col("m_src").alias("market_id"), "hod").agg(F.count(F.lit(1)).alias("n_covered")))
    grid = z_count.select("market_id", "z", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    out = grid.join(covered, ["market_id", "hod"], "left")
    n_pairs = (F.col("z") * (F.col("z") - 1)).cast("bigint")
    return out.select("market_id", "hod", n_pairs.alias("n_pairs"),
                      F.coalesce("n_covered", F.lit(0)).cast("bigint").alias("n_covered"),
                      F.when(n_pairs > 0, F.coalesce("n_covered", F.lit(0)) / n_pairs).alias("coverage"))


def zones_from_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Zone WKT parsed into polygons, rings and vertices, with part counts."""
    z = DispatchInputs(spark, root).table("zones")
    shape = G.wkt_to_shape(F.col("geometry"))
    return z.select(F.col("movement_id").alias("zone_id"), shape.alias("shape")).select(
        "zone_id", G.n_polygons(F.col("shape")).alias("n_polygons"), G.n_rings(F.col("shape")).alias("n_rings"),
        G.n_vertices(F.col("shape")).alias("n_vertices"), "shape")


def zones_to_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Parsed zone shapes written back out as WKT text."""
    z = B.zone_rows(DispatchInputs(spark, root).table("zones"))
    return z.select("zone_id", G.shape_to_wkt(F.col("shape")).alias("wkt"))

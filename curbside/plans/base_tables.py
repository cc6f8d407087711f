"""Start-up jobs: rebuild the base tables from the raw inputs under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.spatial import build_zone_index, locate_points, lowest_zone
from curbside.session import new_work_dir, use_utc
from curbside.sources import base_tables as B
from curbside.sources.tables import read_table


def _out(spark: SparkSession, out_root: str | None, label: str) -> str:
    return out_root if out_root else new_work_dir(spark, label)


def build_travel_times_base(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write travel times (declared types, partitioned by hod) and read them back."""
    use_utc(spark)
    return B.build_travel_times_base(spark, read_table(spark, root, "travel_times"), _out(spark, out_root, "base"))


def build_cell_points_base(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write heat-map activity points (cell centre, traversals) and read them back."""
    use_utc(spark)
    return B.build_cell_points_base(spark, read_table(spark, root, "cell_traversals"), _out(spark, out_root, "base"))


def build_zones_base(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write zones with parsed shapes and read them back."""
    use_utc(spark)
    return B.build_zones_base(spark, read_table(spark, root, "zones"), _out(spark, out_root, "base"))


def build_pickups_base(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write historical pickups (origin, parsed start time) and read them back."""
    use_utc(spark)
    return B.build_pickups_base(spark, read_table(spark, root, "taxi_trips"), _out(spark, out_root, "base"))


def rebuild_base_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild all four base tables under one root; one row per table with its row count."""
    out = _out(spark, out_root, "base")
    built = {
        B.TRAVEL_TIMES_BASE: build_travel_times_base(spark, root, out),
        B.CELL_POINTS_BASE: build_cell_points_base(spark, root, out),
        B.ZONES_BASE: build_zones_base(spark, root, out),
        B.PICKUPS_BASE: build_pickups_base(spark, root, out),
    }
    counts = None
    for name, df in built.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def open_base_tables(spark: SparkSession, base_root: str) -> None:
    """Make the stored base tables available to SQL and ``spark.table`` under their names; nothing else is read."""
    for name in (B.TRAVEL_TIMES_BASE, B.CELL_POINTS_BASE, B.ZONES_BASE, B.PICKUPS_BASE):
        spark.read.parquet(f"{base_root}/{name}").createOrReplaceTempView(name)


def market_contents(spark: SparkSession) -> DataFrame:
    """What the open base tables hold for each market: zones, travel times between them, activity points and pickups.

    A point belongs to the market of the lowest zone that contains it.
    """
    zones = spark.table(B.ZONES_BASE)
    index = build_zone_index(zones.select("zone_id", "market_id", "shape"))
    market = zones.select("zone_id", "market_id")
    travel_times = (spark.table(B.TRAVEL_TIMES_BASE).groupBy("src_zone", "dst_zone").agg(F.count(F.lit(1)).alias("n"))
                    .join(market.toDF("src_zone", "market_id"), "src_zone")
                    .join(market.toDF("dst_zone", "market_id"), ["dst_zone", "market_id"]))

    def located(name: str) -> DataFrame:
        # Points repeat (one taxi rank has many pickups), so each place is looked up once.
        places = spark.table(name).na.drop(subset=["lat", "lon"]).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
        return lowest_zone(locate_points(places, index), ["lat", "lon", "n"])

    counts = {"n_zones": market.withColumn("n", F.lit(1)), "n_travel_times": travel_times,
              "n_cell_points": located(B.CELL_POINTS_BASE), "n_pickups": located(B.PICKUPS_BASE)}
    out = market.select("market_id").distinct()
    for name, rows in counts.items():
        out = out.join(rows.groupBy("market_id").agg(F.sum("n").cast("bigint").alias(name)), "market_id", "left")
    return out.fillna(0, list(counts))


def load_base_tables(spark: SparkSession, root: str, base_root: str | None = None) -> DataFrame:
    """Open the base tables stored below ``base_root`` and report what each market has.

    Without ``base_root`` they are first built from the raw tables in ``root``.
    """
    use_utc(spark)
    if base_root is None:
        base_root = new_work_dir(spark, "base")
        rebuild_base_tables(spark, root, base_root)
    open_base_tables(spark, base_root)
    return market_contents(spark)

"""Activity-point sampling and stand-in driver positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_points(points: DataFrame, fraction: float = 0.0001, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The choice is a hash of the row, its repeat number and ``seed``, so the same
    rows give the same sample however they are spread over partitions.
    """
    columns = points.columns
    repeats = (points.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_repeat", F.explode(F.sequence(F.lit(1), "_n"))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), "_repeat", *columns), 11) / F.lit(float(1 << 53))
    return repeats.where(draw < float(fraction)).select(*columns)


def number_rows(points: DataFrame, order: list[str]) -> DataFrame:
    """Add a dense 0-based ``_idx`` in ``order`` without a single-partition window.

    Rows are range-partitioned by ``order``; each partition numbers its own
    rows and adds the total of all earlier partitions (a tiny per-partition
    count table), the classic distributed zip-with-index.
    """
    sorted_df = points.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_part", "_offset")
    within = Window.partitionBy("_part").orderBy(*order)
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn("_idx", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_part", "_offset"))


def stand_in_positions(drivers: DataFrame, points: DataFrame, seed: int = 42) -> DataFrame:
    """One activity point per driver, uniform over ``points`` and a function of
    ``driver_id`` and ``seed`` only, so a driver keeps its stand-in everywhere."""
    order = ["cell_id", "day_type", "traversals", "lat", "lon"]
    numbered = number_rows(points.select(*order), order)
    n = numbered.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not n:
        return drivers.select("driver_id", F.lit(None).cast("string").alias("cell_id"),
                              F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon")).limit(0)
    pick = F.pmod(F.xxhash64(F.col("driver_id"), F.lit(int(seed))), F.lit(int(n)))
    return (drivers.select("driver_id", pick.alias("_idx"))
            .join(numbered, "_idx").select("driver_id", "cell_id", "lat", "lon"))

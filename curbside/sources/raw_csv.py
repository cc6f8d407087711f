"""The raw CSV files of a city: travel times and vehicle activity, each with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAVEL_TIMES = ("sourceid bigint, destid bigint, hod int, mean_travel_time float, standard_deviation_travel_time float, "
                "geometric_mean_travel_time float, geometric_standard_deviation_travel_time float")
CELL_ACTIVITY = "hexid string, daytype string, traversals int, wktgeometry string"


def read_csv(spark: SparkSession, path: str, schema: str, line_breaks: bool = False) -> DataFrame:
    """Rows with the declared types; empty fields, and fields that do not fit, are null.

    ``line_breaks`` allows them within quoted text, at the price of one task per file.
    """
    rows = (spark.read.schema(schema).option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
            .option("multiLine", line_breaks).csv(path))
    return rows.select(*[F.nullif(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in rows.dtypes])


def read_travel_times(spark: SparkSession, path: str) -> DataFrame:
    """Historical zone-to-zone travel times by hour of day."""
    return read_csv(spark, path, TRAVEL_TIMES)


def read_cell_activity(spark: SparkSession, path: str) -> DataFrame:
    """Vehicle passes per heat-map cell and day type, with the cell's outline."""
    return read_csv(spark, path, CELL_ACTIVITY, line_breaks=True)

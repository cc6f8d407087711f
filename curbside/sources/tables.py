"""Raw input tables, read by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("zones", "travel_times", "cell_traversals", "taxi_trips",
              "request_messages", "status_messages", "position_pings")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def deal_rows(rows: DataFrame, key: str) -> DataFrame:
    """The same rows, those of a key together, dealt over all tasks: for few rows that each take long, which would
    otherwise land in one task."""
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, key)

"""The raw taxi trip export: pipe-delimited text with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_trips_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with inferred types; empty fields read as null.

    Inference picks the narrowest type that fits the text; ids are widened
    to 64-bit and coordinates to double so the schema does not depend on
    which values a given file happens to contain.
    """
    raw = (spark.read.option("sep", "|").option("header", True).option("inferSchema", True)
           .option("nullValue", "").option("emptyValue", "").csv(path))
    cols = {c.lower(): c for c in raw.columns}
    return raw.select(
        F.col(cols["objectid"]).cast("bigint").alias("objectid"),
        F.col(cols["origin_block_latitude"]).cast("double").alias("origin_block_latitude"),
        F.col(cols["origin_block_longitude"]).cast("double").alias("origin_block_longitude"),
        F.col(cols["origindatetime_tr"]).cast("string").alias("origindatetime_tr"),
        F.col(cols["destinationdatetime_tr"]).cast("string").alias("destinationdatetime_tr"))

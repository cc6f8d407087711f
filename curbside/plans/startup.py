"""Starting a city from its source files: store the base tables once, then dispatch from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import DEFAULT_INTERVAL_S
from curbside.functions.geometry import shape_to_wkt
from curbside.plans.dispatch import write_dispatch
from curbside.plans.inputs import StoredInputs
from curbside.session import use_utc
from curbside.sources import base_tables as B
from curbside.sources.geojson import read_zones_geojson
from curbside.sources.raw_csv import read_cell_activity, read_travel_times
from curbside.sources.trips_text import read_trips_text


@dataclass(frozen=True)
class CityFiles:
    """Paths of a city's source files."""
    travel_times: str   # CSV
    cell_activity: str  # CSV
    zones: str          # GeoJSON
    trips: str          # pipe-delimited text


def store_base_tables(spark: SparkSession, files: CityFiles, base_root: str) -> None:
    """Read the source files and write the four base tables below ``base_root``."""
    use_utc(spark)
    B.build_travel_times_base(spark, read_travel_times(spark, files.travel_times), base_root)
    B.build_cell_points_base(spark, read_cell_activity(spark, files.cell_activity), base_root)
    B.build_pickups_base(spark, read_trips_text(spark, files.trips), base_root)
    zones = read_zones_geojson(spark, files.zones).withColumn("geometry", shape_to_wkt(F.col("shape")))
    B.write_zones_base(spark, zones.select("zone_id", "market_id", "name", "geometry", "shape"), base_root)


def dispatch_from_base(spark: SparkSession, root: str, base_root: str, interval_s: int = DEFAULT_INTERVAL_S,
                       out_dir: str | None = None, travel_times_table: str | None = None) -> DataFrame:
    """``dispatch.dispatch_history`` over the messages and positions in ``root``,
    with zones and travel times from the stored base tables, or travel times
    from the catalog table ``travel_times_table``."""
    return write_dispatch(StoredInputs(spark, root, base_root, interval_s, travel_times_table), out_dir)

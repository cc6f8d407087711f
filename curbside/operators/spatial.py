"""Distributed point-in-zone join.

Spark has no spatial predicate, and a bare range condition plans as a nested
loop.  Instead each zone is cut into nested square cells (``zone_cells``), and
points meet them in an equi-join.  A point in an inner cell is in the zone
without further test; in a border cell it is tested exactly against the few
edges kept there.  The cells are broadcast only when their counted size is
under the limit; otherwise both sides shuffle on the cell, and adaptive
execution splits a hot cell (a taxi rank, a parked probe device) into several
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import geometry as G
from curbside.operators.zone_cells import CELL_SCHEMA, SPLIT, cut_zones

DEFAULT_CELL_DEG = 0.001  # side of the smallest cells
# ~48 bytes per edge and per cell once deserialised; 2M of them stay near 100 MB.
BROADCAST_MAX_PARTS = 2_000_000
CELL = ["_level", "_cx", "_cy"]


@dataclass
class ZoneIndex:
    """Zones prepared for point lookup.

    ``cells``: one row per zone and cell that it touches, with the edges to test there (null in inner cells).
    ``sides``: cell side in scaled units for each level in use.
    """
    cells: DataFrame
    sides: dict[int, int]
    broadcastable: bool


def build_zone_index(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                     broadcast_max_parts: int = BROADCAST_MAX_PARTS) -> ZoneIndex:
    """Index zones (columns ``zone_id, market_id, shape``) for ``locate_points``."""
    grid = max(1, int(round(cell_deg * G.SCALE)))
    cells = (zones.select(F.col("zone_id").cast("bigint"), F.col("market_id").cast("bigint"),
                          G.polygon_edges(F.col("shape")).alias("polygons"))
             .mapInArrow(cut_zones(grid), CELL_SCHEMA).checkpoint(eager=True))
    n_edges = F.aggregate(F.coalesce("_polygons", F.array()), F.lit(0), lambda n, p: n + F.size(p["edges"]))
    stats = cells.groupBy("_level").agg(F.sum(n_edges + 1).alias("parts")).collect()  # at most one row per level
    return ZoneIndex(cells=cells, sides={r["_level"]: grid * SPLIT ** r["_level"] for r in stats},
                     broadcastable=sum(r["parts"] for r in stats) <= broadcast_max_parts)


def locate_points(points: DataFrame, index: ZoneIndex, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row per input point and containing zone, with ``zone_id, market_id``.

    Points with a null, NaN or impossible coordinate, or inside no zone, give no row.  A point on
    a border shared by several zones gives one row per zone.
    """
    places = [F.struct(F.lit(level).alias("_level"), F.floor(F.col("_px") / side).alias("_cx"),
                       F.floor(F.col("_py") / side).alias("_cy")) for level, side in sorted((index.sides or {0: 1}).items())]
    pts = (points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
           .withColumn("_px", G.scaled(F.col(lon)))
           .withColumn("_py", G.scaled(F.col(lat)))
           .where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
           .select("*", F.inline(F.array(*places))))
    inside = (pts.join(F.broadcast(index.cells) if index.broadcastable else index.cells, CELL)
              .where(F.col("_polygons").isNull()
                     | G.polygons_contain(F.col("_polygons"), F.col("_px"), F.col("_py"),
                                          G.remainder(F.col(lon), F.col("_px")), G.remainder(F.col(lat), F.col("_py")))))
    return inside.drop("_px", "_py", *CELL, "_polygons")


def lowest_zone(located: DataFrame, keys: list[str]) -> DataFrame:
    """Per point key, the containing zone with the smallest id (the one dispatch uses)."""
    return (located.groupBy(*keys)
            .agg(F.min(F.struct("zone_id", "market_id")).alias("_z"))
            .select(*keys, F.col("_z.zone_id").alias("zone_id"), F.col("_z.market_id").alias("market_id")))


def flag_lowest(located: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``is_lowest``: true only for the smallest containing zone of each point."""
    return located.withColumn("is_lowest", F.col("zone_id") == F.min("zone_id").over(Window.partitionBy(*keys)))

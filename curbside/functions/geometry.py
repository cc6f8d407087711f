"""Planar geometry as Spark column expressions.

Zone shapes are ``array<array<array<struct<lon, lat>>>>``: polygons, each a
list of rings (outer ring first, then holes), each ring its vertices with the
closing vertex repeated.  WKT text is split at its brackets and commas, so
outlines may have any number of vertices, and no per-row Python runs.

Point-in-polygon works on integers of 1e-7 degree plus the point's remainder
below that unit.  Coordinates with up to seven decimals have no remainder and
are compared exactly: a point on a shared border is in every zone it touches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.reuse import bind

SCALE = 10_000_000  # integer units per degree

_NUM = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"
PAIR_RE = rf"^\s*{_NUM}\s+{_NUM}\s*$"
MAX_DEGREES = 1000.0  # points further out lie in no zone

SHAPE_TYPE = "array<array<array<struct<lon:double,lat:double>>>>"


def wkt_to_shape(wkt: Column) -> Column:
    """Parse POLYGON / MULTIPOLYGON WKT into the nested shape structure.

    Text that is not a valid polygon or multipolygon (bad syntax, a ring that
    is not closed or has fewer than four vertices) gives null, never an error.
    """
    kind = F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)\s*\(", 1))
    text = F.regexp_replace(F.regexp_replace(wkt, r"^\s*[A-Za-z]+", ""), r"\s*([(),])\s*", "$1")

    def polygons(body):
        inner = lambda n: F.substring(body, F.lit(n + 1), F.length(body) - 2 * n)
        return F.when((kind == "POLYGON") & body.like("((%))"), F.array(inner(2))).when(
            (kind == "MULTIPOLYGON") & body.like("(((%)))"), F.split(inner(3), r"\)\),\(\("))

    def vertex(pair):
        return F.when(pair.rlike(PAIR_RE), bind(F.split(F.trim(pair), r"\s+"), lambda parts: F.struct(
            parts.getItem(0).cast("double").alias("lon"), parts.getItem(1).cast("double").alias("lat"))))

    def ring_ok(ring):
        return F.forall(ring, lambda p: p.isNotNull()) & (F.size(ring) >= 4) & (
            (ring.getItem(0)["lon"] == F.element_at(ring, -1)["lon"])
            & (ring.getItem(0)["lat"] == F.element_at(ring, -1)["lat"]))

    shape = F.transform(bind(text, polygons), lambda poly: F.transform(
        F.split(poly, r"\),\("), lambda ring: F.transform(F.split(ring, ","), vertex)))
    return bind(shape, lambda s: F.when(F.forall(F.flatten(s), ring_ok), s))


def _num_text(c: Column) -> Column:
    # Spark renders doubles with the shortest text that reads back exactly.
    return c.cast("string")


def shape_to_wkt(shape: Column) -> Column:
    """Render a shape as WKT: POLYGON for one polygon, MULTIPOLYGON otherwise."""
    def ring_txt(ring):
        pts = F.transform(ring, lambda p: F.concat(_num_text(p["lon"]), F.lit(" "), _num_text(p["lat"])))
        return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))

    def poly_txt(poly):
        return F.concat(F.lit("("), F.array_join(F.transform(poly, ring_txt), ", "), F.lit(")"))

    polys = F.transform(shape, poly_txt)
    return (F.when(F.size(shape) == 1, F.concat(F.lit("POLYGON "), polys.getItem(0)))
             .otherwise(F.concat(F.lit("MULTIPOLYGON ("), F.array_join(polys, ", "), F.lit(")"))))


def n_polygons(shape: Column) -> Column:
    return F.size(shape).cast("int")


def n_rings(shape: Column) -> Column:
    return F.size(F.flatten(shape)).cast("int")


def n_vertices(shape: Column) -> Column:
    return F.size(F.flatten(F.flatten(shape))).cast("int")


def scaled(c: Column) -> Column:
    """Degrees to whole units of 1e-7 degree; null for NaN and far out of range."""
    return F.when(F.abs(c) <= MAX_DEGREES, F.round(c * F.lit(float(SCALE))).cast("bigint"))


def remainder(c: Column, units: Column) -> Column:
    """What ``units``, the scaled value of ``c``, leaves out; exactly 0 up to seven decimals."""
    return F.when(units / F.lit(float(SCALE)) == c, F.lit(0.0)).otherwise(c * F.lit(float(SCALE)) - units)


def polygon_edges(shape: Column) -> Column:
    """Per polygon, the edges of all its rings as ``struct<ax, ay, bx, by>`` in scaled units."""
    def ring_edges(ring):
        return F.transform(F.sequence(F.lit(1), F.size(ring) - 1), lambda i: F.struct(
            scaled(F.element_at(ring, i)["lon"]).alias("ax"),
            scaled(F.element_at(ring, i)["lat"]).alias("ay"),
            scaled(F.element_at(ring, i + 1)["lon"]).alias("bx"),
            scaled(F.element_at(ring, i + 1)["lat"]).alias("by")))
    return F.transform(shape, lambda poly: F.flatten(F.transform(poly, ring_edges)))


def polygons_contain(polygons: Column, px: Column, py: Column, fx: Column, fy: Column) -> Column:
    """True when the point is inside one of the polygons or on its boundary.

    ``polygons`` holds the edges of each that may matter to the point, and
    ``odd``: 1 if a ray from it crosses an odd number of the others.  The point
    is ``px + fx, py + fy``: scaled units and remainder.  Boundary: it
    is collinear with an edge and inside the edge's bounding box.  Interior:
    a ray towards +x crosses the polygon's rings an odd number of times, which
    leaves out its holes.  A half-open rule counts a ray through a vertex once.
    """
    x, y = px + fx, py + fy

    def side(e):
        whole = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
        return whole + ((e["bx"] - e["ax"]) * fy - (e["by"] - e["ay"]) * fx)

    def on_edge(e):
        return ((x >= F.least(e["ax"], e["bx"])) & (x <= F.greatest(e["ax"], e["bx"]))
                & (y >= F.least(e["ay"], e["by"])) & (y <= F.greatest(e["ay"], e["by"])) & (side(e) == 0))

    def crossed(e):
        return ((e["ay"] > y) != (e["by"] > y)) & ((side(e) > 0) == (e["by"] > e["ay"]))

    return F.exists(polygons, lambda p: F.exists(p["edges"], on_edge)
                    | ((F.size(F.filter(p["edges"], crossed)) + p["odd"]) % 2 == 1))


def distinct_vertex_centre(shape: Column) -> Column:
    """Mean of the distinct vertices of a shape (closing vertex counted once)."""
    def centre(pts):
        n = F.size(pts)
        sum_lon = F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["lon"])
        sum_lat = F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["lat"])
        return F.when(n > 0, F.struct((sum_lon / n).alias("lon"), (sum_lat / n).alias("lat")))

    return bind(F.array_distinct(F.flatten(F.flatten(shape))), centre)

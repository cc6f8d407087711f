import math
import random

from pyspark.sql import functions as F

from curbside.functions import geometry as G
from curbside.operators.spatial import build_zone_index, flag_lowest, locate_points
from curbside.plans.inputs import DispatchInputs
from curbside.sources.base_tables import cell_points

HAND_ZONES = [
    (1, 7, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"),
    (2, 7, "POLYGON ((4 0, 8 0, 8 4, 6 2, 4 4, 4 0))"),
    (3, 7, "MULTIPOLYGON (((10 0, 11 0, 11 1, 10 1, 10 0)), ((12 0, 13 0, 13 1, 12 1, 12 0)))"),
]
# (lon, lat) -> containing zones: interior, hole, hole edge, shared border,
# concave notch, ray through a vertex, second polygon, between polygons.
HAND_POINTS = [
    (1, 3.0, 3.0, {1}), (2, 1.5, 1.5, set()), (3, 1.0, 1.5, {1}), (4, 4.0, 2.0, {1, 2}),
    (5, 6.0, 3.0, set()), (6, 5.0, 2.0, {2}), (7, 12.5, 0.5, {3}), (8, 11.5, 0.5, set()),
]


def _zones(spark):
    z = spark.createDataFrame(HAND_ZONES, "zone_id bigint, market_id bigint, geometry string")
    return z.withColumn("shape", G.wkt_to_shape(F.col("geometry")))


def test_point_in_zone_hand_cases(spark):
    index = build_zone_index(_zones(spark), cell_deg=1.0)
    pts = spark.createDataFrame([(i, x, y) for i, x, y, _ in HAND_POINTS], "pid bigint, lon double, lat double")
    got = {}
    for r in locate_points(pts, index).collect():
        got.setdefault(r["pid"], set()).add(r["zone_id"])
    for pid, _, _, want in HAND_POINTS:
        assert got.get(pid, set()) == want, pid


def test_grid_size_does_not_change_result(spark):
    pts = spark.createDataFrame([(i, x, y) for i, x, y, _ in HAND_POINTS], "pid bigint, lon double, lat double")
    a = locate_points(pts, build_zone_index(_zones(spark), cell_deg=0.3)).select("pid", "zone_id")
    b = locate_points(pts, build_zone_index(_zones(spark), cell_deg=5.0)).select("pid", "zone_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_lowest_zone_on_shared_border(spark):
    index = build_zone_index(_zones(spark), cell_deg=1.0)
    pts = spark.createDataFrame([(4, 4.0, 2.0)], "pid bigint, lon double, lat double")
    rows = {r["zone_id"]: r["is_lowest"] for r in flag_lowest(locate_points(pts, index), ["pid"]).collect()}
    assert rows == {1: True, 2: False}


def test_wkt_parse_counts_and_round_trip(spark):
    z = _zones(spark).select("zone_id", "shape", G.n_polygons(F.col("shape")).alias("p"),
                             G.n_rings(F.col("shape")).alias("r"), G.n_vertices(F.col("shape")).alias("v"))
    counts = {r["zone_id"]: (r["p"], r["r"], r["v"]) for r in z.collect()}
    assert counts == {1: (1, 2, 10), 2: (1, 1, 6), 3: (2, 2, 10)}
    back = z.select("zone_id", "shape", G.wkt_to_shape(G.shape_to_wkt(F.col("shape"))).alias("again"))
    assert back.where(F.col("shape") != F.col("again")).count() == 0


def test_invalid_wkt_gives_null(spark):
    bad = spark.createDataFrame([("POLYGON ((0 0, 1 0, 0 0))",), ("LINESTRING (0 0, 1 1)",), ("POLYGON ((0 0, 1",),
                                 (None,), ("POLYGON ((0 0, 1 0, 1 1, 0 1))",)], "g string")
    assert bad.select(G.wkt_to_shape(F.col("g")).alias("s")).where("s is not null").count() == 0


def test_exact_decimals_survive_parsing(spark):
    df = spark.createDataFrame([("POLYGON ((-149.995412 -54.999386, -149.984617 -54.996425, "
                                 "-149.976114 -54.979326, -149.995412 -54.999386))",)], "g string")
    shape = df.select(G.wkt_to_shape(F.col("g")).alias("s")).first()["s"]
    assert shape[0][0][0]["lon"] == -149.995412 and shape[0][0][0]["lat"] == -54.999386


def test_cell_centre_counts_closing_vertex_once(spark):
    df = spark.createDataFrame([("POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))",)], "g string")
    c = df.select(G.distinct_vertex_centre(G.wkt_to_shape(F.col("g"))).alias("c")).first()["c"]
    assert (c["lon"], c["lat"]) == (1.0, 1.0)


def test_outlines_of_any_length(spark):
    ring = [(i / 1000, 0) for i in range(50_000)] + [(i / 1000, 1) for i in reversed(range(50_000))] + [(0, 0)]
    text = ", ".join(f"{x} {y}" for x, y in ring)
    df = spark.createDataFrame([(f"POLYGON (({text}))",), (f"POLYGON (({text[:-1]}x))",)], "g string")
    assert [r[0] for r in df.select(G.n_vertices(G.wkt_to_shape(F.col("g")))).collect()] == [len(ring), None]


def test_points_that_are_odd_or_barely_outside(spark):
    zones = spark.createDataFrame([
        (1, 7, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"),
        (2, 7, "MULTIPOLYGON (((5 0, 7 0, 7 2, 5 2, 5 0)), ((6 1, 8 1, 8 3, 6 3, 6 1)))")], "zone_id bigint, market_id bigint, g string")
    index = build_zone_index(zones.select("zone_id", "market_id", G.wkt_to_shape(F.col("g")).alias("shape")), cell_deg=1.0)
    points = {1: (0.5, 1e13), 2: (float("nan"), 0.5), 3: (float("inf"), 0.5), 4: (1 + 3e-8, 0.5), 5: (1 - 3e-8, 0.5),
              6: (6.5, 1.5), 7: (1.0, 0.5), 8: (5.5, 2.5)}
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in points.items()], "pid bigint, lon double, lat double")
    assert sorted((r["pid"], r["zone_id"]) for r in locate_points(df, index).collect()) == [(5, 1), (6, 2), (7, 1)]


def _ragged_ring(rng, x, y, radius, n):
    """A made-up outline with ``n`` corners at changing distance from its centre, closed."""
    turns = [2 * math.pi * i / n for i in range(n)]
    ring = [(round(x + rng.uniform(0.6, 1) * radius * math.cos(t), 6), round(y + rng.uniform(0.6, 1) * radius * math.sin(t), 6))
            for t in turns]
    return ring + ring[:1]


def _contains(rings, x, y):
    """Even-odd rule over all edges; random points never lie on one."""
    return sum((ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
               for ring in rings for (ax, ay), (bx, by) in zip(ring, ring[1:])) % 2 == 1


def test_nested_cells_agree_with_whole_outlines(spark):
    rng = random.Random(5)
    zones = {1: [_ragged_ring(rng, 0, 0, 1, 400), _ragged_ring(rng, 0.1, 0, 0.3, 50)],  # with a hole
             2: [_ragged_ring(rng, 1.2, 0.3, 0.5, 7)], 3: [_ragged_ring(rng, -0.7, -0.7, 0.01, 900)]}
    text = lambda rings: "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in r) + ")" for r in rings) + ")"
    df = spark.createDataFrame([(k, 7, text(r)) for k, r in zones.items()], "zone_id bigint, market_id bigint, g string")
    shapes = df.select("zone_id", "market_id", G.wkt_to_shape(F.col("g")).alias("shape"))
    spots = [(rng.uniform(-1.1, 1.8), rng.uniform(-1.1, 1.1)) for _ in range(3000)]
    spots += [(rng.uniform(-0.71, -0.69), rng.uniform(-0.71, -0.69)) for _ in range(1000)]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "pid bigint, lon double, lat double")
    want = sorted((i, k) for i, p in enumerate(spots) for k, rings in zones.items() if _contains(rings, *p))
    index = build_zone_index(shapes)
    assert len(index.sides) > 2
    assert sorted(map(tuple, locate_points(points, index).select("pid", "zone_id").collect())) == want
    shuffled = build_zone_index(shapes, broadcast_max_parts=0)
    assert sorted(map(tuple, locate_points(points, shuffled).select("pid", "zone_id").collect())) == want
    most = index.cells.select(F.aggregate("_polygons", F.lit(0), lambda n, p: n + F.size(p["edges"])).alias("n"))
    assert most.where("n IS NULL").count() > 100  # inner cells, where no edge is tested
    assert most.agg(F.avg("n")).first()[0] < 12


def test_corners_and_borders_stay_exact_in_small_cells(spark):
    """Every corner and midpoint of a border lies in the zone, whatever cell it falls into."""
    rng = random.Random(8)
    ring = [(2 * round(x * 50_000) / 100_000, 2 * round(y * 50_000) / 100_000) for x, y in _ragged_ring(rng, 0, 0, 0.2, 300)]
    df = spark.createDataFrame([(1, 7, "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in ring) + "))")],
                               "zone_id bigint, market_id bigint, g string")
    index = build_zone_index(df.select("zone_id", "market_id", G.wkt_to_shape(F.col("g")).alias("shape")))
    on_border = ring[1:] + [(round((a[0] + b[0]) / 2, 5), round((a[1] + b[1]) / 2, 5)) for a, b in zip(ring, ring[1:])]
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(on_border)], "pid bigint, lon double, lat double")
    assert locate_points(points, index).count() == len(on_border)


def test_no_zones(spark):
    zones = spark.createDataFrame([(1, 7, None)], f"zone_id bigint, market_id bigint, shape {G.SHAPE_TYPE}")
    points = spark.createDataFrame([(1, 0.5, 0.5)], "pid bigint, lon double, lat double")
    assert locate_points(points, build_zone_index(zones)).count() == 0


def test_outlines_are_parsed_once_however_often_the_centre_is_read(spark):
    cells = spark.createDataFrame([("a", "weekday", 3, "POLYGON ((0 0, 2 0, 2 4, 0 4, 0 0))"), ("b", "weekday", 1, None)],
                                  "hexid string, daytype string, traversals int, wktgeometry string")
    points = cell_points(cells).where("lat IS NOT NULL AND lon IS NOT NULL AND lat < 90")
    assert [tuple(r) for r in points.collect()] == [("a", "weekday", 3, 2.0, 1.0)]
    assert points._jdf.queryExecution().optimizedPlan().toString().count("array_distinct") == 1


def test_zones_of_one_small_file_are_cut_by_many_tasks(spark, scratch):
    zones = [(i, 7, "z", f"POLYGON (({i} 0, {i + 1} 0, {i + 1} 1, {i} 1, {i} 0))") for i in range(50)] + [(50, 7, "z", None)]
    (spark.createDataFrame(zones, "movement_id bigint, market_id bigint, display_name string, geometry string").coalesce(1)
     .write.parquet(f"{scratch}/zones.parquet"))
    cells = DispatchInputs(spark, scratch).index.cells
    assert cells.select("zone_id").distinct().count() == 50
    assert cells.select(F.spark_partition_id()).distinct().count() > 1

"""Stored base tables opened by name."""

import os

import duckdb
from pyspark.sql import functions as F

from curbside.operators.costs import known_history
from curbside.plans.base_tables import load_base_tables, rebuild_base_tables
from curbside.plans.inputs import StoredInputs
from curbside.plans.startup import dispatch_from_base
from curbside.sources.base_tables import save_travel_times_table


def test_markets_are_counted_from_storage_alone(spark, scratch):
    square = "POLYGON (({0} 0, {1} 0, {1} 1, {0} 1, {0} 0))"
    raw, base = f"{scratch}/raw", f"{scratch}/base"
    tables = {
        "zones": ([(1, 10, "a", square.format(0, 1)), (2, 10, "b", square.format(1, 2)), (3, 20, "c", square.format(5, 6)),
                   (4, 30, "d", square.format(8, 9))],
                  "movement_id bigint, market_id bigint, display_name string, geometry string"),
        "travel_times": ([(1, 2, 8, 60.0, 5.0, 60.0, 1.0)] * 2 + [(1, 3, 8, 60.0, 5.0, 60.0, 1.0), (3, 3, 9, None, None, None, None),
                                                                 (7, 1, 8, 1.0, 1.0, 1.0, 1.0)],
                         "sourceid bigint, destid bigint, hod int, mean_travel_time float, standard_deviation_travel_time float, "
                         "geometric_mean_travel_time float, geometric_standard_deviation_travel_time float"),
        "cell_traversals": ([("x", "weekday", 5, square.format(1, 1.5)), ("x", "weekend", None, square.format(1, 1.5)),
                             ("y", "weekday", 5, None), ("z", "weekday", 5, square.format(20, 21))],
                            "hexid string, daytype string, traversals int, wktgeometry string"),
        "taxi_trips": ([(1, 0.5, 1.0, None), (2, 0.5, 1.0, "01/02/2026 10:00"), (3, 0.5, None, None), (4, None, 1.0, None),
                        (5, 0.5, 5.5, None), (6, 0.5, 7.0, None)],
                       "objectid bigint, origin_block_latitude double, origin_block_longitude double, origindatetime_tr string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{raw}/{name}.parquet")
    rebuild_base_tables(spark, raw, base)
    expected = [(10, 2, 2, 2, 2), (20, 1, 1, 0, 1), (30, 1, 0, 0, 0)]
    for _ in range(2):  # there are no raw tables below the given root, and loading again changes nothing
        assert sorted(map(tuple, load_base_tables(spark, f"{scratch}/none", base).collect())) == expected
    assert spark.sql("SELECT count(*) FROM travel_times_base JOIN zones_base ON src_zone = zone_id").first()[0] == 4


def test_market_counts_of_raw_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = sorted((r["market_id"], r["n_zones"], r["n_travel_times"]) for r in load_base_tables(spark, root).collect())
    assert got == duckdb.sql(f"""
        WITH z AS (FROM '{root}/zones.parquet')
        SELECT z.market_id, count(DISTINCT z.movement_id), count(d.movement_id)
        FROM z LEFT JOIN '{root}/travel_times.parquet' t ON t.sourceid = z.movement_id
               LEFT JOIN z d ON d.movement_id = t.destid AND d.market_id = z.market_id
        GROUP BY ALL ORDER BY 1""").fetchall()


def _steps_above(plan: str, scan: str) -> list[str]:
    """The steps that rows of a scan pass through, from a plan printed as a tree."""
    lines = plan.split("\n")
    at = next(i for i, line in enumerate(lines) if scan in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    steps, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if line.strip() and depth(line) < level:
            steps.append(line)
            level = depth(line)
    return steps


def test_bucketed_travel_times_are_never_shuffled(spark, data_dir, scratch):
    root, name = os.path.join(data_dir, "sf0.001"), "bucketed_travel_times"
    rebuild_base_tables(spark, root, scratch)
    stored = StoredInputs(spark, root, scratch)
    plain = spark.read.parquet(f"{scratch}/travel_times_base")
    save_travel_times_table(plain, name, path=f"{scratch}/{name}")
    bucketed = StoredInputs(spark, root, scratch, travel_times_table=name)
    keys = plain.select("src_zone", "dst_zone", "hod")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = {}
        for kind, inputs, scan in (("plain", stored, "std_s"), ("bucketed", bucketed, name)):
            found = known_history(keys, inputs.travel_times)
            plan = found._jdf.queryExecution().executedPlan().toString()
            line = next(x for x in plan.split("\n") if "FileScan" in x and scan in x)
            shuffled[kind] = any("Exchange" in step for step in _steps_above(plan, line))
            assert found.where("avg_s IS NOT NULL").count() > 0
        assert shuffled == {"plain": True, "bucketed": False}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    total = lambda rides: sorted(map(tuple, rides.groupBy("market_id").agg(F.count("*"), F.round(F.sum("cost_s"), 3)).collect()))
    assert total(dispatch_from_base(spark, root, scratch, travel_times_table=name)) == total(dispatch_from_base(spark, root, scratch)) != []

"""Pickup cost of rider-driver pairs.

Historical cost depends only on (driver zone, rider zone, hour), so ranking
and the fallback cost are computed at zone-pair grain; individual pairs are
only expanded where they are needed (the shortlist sent to routing, and each
rider's cheapest alternatives).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.timecols import utc_hour
from curbside.operators.rounds import ROUND
from curbside.session import keep

PAIR = ROUND + ["rider_id", "driver_id"]


@dataclass(frozen=True)
class CostRules:
    """Cost constants: same-zone (avg, std), unknown value, sigmas and shortlist factor."""
    same_zone_avg: float = 0.0
    same_zone_std: float = 300.0
    unknown: float = 99999.0
    sigmas: float = 3.0
    shortlist_factor: int = 2


def travel_time_rows(travel_times: DataFrame) -> DataFrame:
    """Raw travel-time rows renamed, times widened to double."""
    return travel_times.select(
        F.col("sourceid").alias("src_zone"), F.col("destid").alias("dst_zone"), "hod",
        F.col("mean_travel_time").cast("double").alias("avg_s"),
        F.col("standard_deviation_travel_time").cast("double").alias("std_s"))


def travel_times_at_hour(travel_times: DataFrame, hod: int) -> DataFrame:
    """Rows of one hour of day; repeats and nulls kept."""
    return travel_time_rows(travel_times).where(F.col("hod") == F.lit(int(hod))).drop("hod")


def best_travel_times(travel_times: DataFrame, needed: DataFrame | None = None) -> DataFrame:
    """One row per (src_zone, dst_zone, hod): non-null mean first, then the
    smallest mean, then the smallest deviation (nulls last).

    ``needed`` (src_zone, dst_zone, hod) restricts the table before the
    aggregation, so only keys some round asks for are shuffled.
    """
    tt = travel_time_rows(travel_times)
    if needed is not None:
        tt = tt.join(needed.distinct(), ["src_zone", "dst_zone", "hod"], "left_semi")
    key = F.struct(F.col("avg_s").isNull().alias("k1"), F.col("avg_s").alias("k2"),
                   F.col("std_s").isNull().alias("k3"), F.col("std_s").alias("k4"))
    best = tt.groupBy("src_zone", "dst_zone", "hod").agg(F.min_by(F.struct("avg_s", "std_s"), key).alias("_t"))
    return best.select("src_zone", "dst_zone", "hod", F.col("_t.avg_s").alias("avg_s"), F.col("_t.std_s").alias("std_s"))


def known_history(rows: DataFrame, travel_times: DataFrame, rules: CostRules = CostRules()) -> DataFrame:
    """Attach avg_s/std_s to rows carrying src_zone, dst_zone and hod, with the
    same-zone override applied; unknown figures are null."""
    best = best_travel_times(travel_times, rows.select("src_zone", "dst_zone", "hod"))
    same = F.col("src_zone") == F.col("dst_zone")
    return (rows.join(best, ["src_zone", "dst_zone", "hod"], "left")
            .withColumn("avg_s", F.when(same, F.lit(rules.same_zone_avg)).otherwise(F.col("avg_s")))
            .withColumn("std_s", F.when(same, F.lit(rules.same_zone_std)).otherwise(F.col("std_s"))))


def with_history(keyed: DataFrame, travel_times: DataFrame, rules: CostRules) -> DataFrame:
    """Attach avg_s/std_s to rows carrying window_end, src_zone and dst_zone,
    with the same-zone override and the unknown fill applied."""
    rows = keyed.withColumn("hod", utc_hour(F.col("window_end")))
    return known_history(rows, travel_times, rules).withColumns(
        {c: F.coalesce(c, F.lit(rules.unknown)) for c in ("avg_s", "std_s")})


def riders_with_history(riders: DataFrame, travel_times: DataFrame) -> DataFrame:
    """Round riders with ``history``: a map from each zone to the known mean and
    deviation of the drive from there to the rider's zone at the round's hour."""
    to_zone = riders.select(F.col("zone_id").alias("dst_zone"), utc_hour(F.col("window_end")).alias("hod")).distinct()
    best = best_travel_times(travel_times.join(
        to_zone.select(F.col("dst_zone").alias("destid"), "hod"), ["destid", "hod"], "left_semi"))
    history = (best.where("src_zone IS NOT NULL").groupBy(F.col("dst_zone").alias("zone_id"), "hod")
               .agg(F.map_from_entries(F.collect_list(F.struct("src_zone", F.struct("avg_s", "std_s")))).alias("history")))
    return (riders.withColumn("hod", utc_hour(F.col("window_end"))).join(history, ["zone_id", "hod"], "left")
            .select(*riders.columns, "history"))


def ranked_zones(riders: DataFrame, drivers: DataFrame, travel_times: DataFrame, rules: CostRules = CostRules()) -> DataFrame:
    """Per round, rider zone (``dst_zone``) and driver zone (``src_zone``): mean, deviation
    and the ``rank`` that each driver there has for each rider, with both sides' counts.

    All drivers of a zone share a rank, so it is found from a few zones per round
    and not from the pairs.
    """
    r_count = riders.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("n_riders"))
    dz = drivers.groupBy(*ROUND, F.col("zone_id").alias("src_zone")).agg(
        F.count(F.lit(1)).alias("n_in_zone"), F.min("driver_id").alias("first_driver"))
    rz = riders_with_history(riders.select(*ROUND, "zone_id").distinct().join(r_count, ROUND), travel_times)
    zones = attach_travel_times(rz.withColumnRenamed("zone_id", "dst_zone").join(dz, ROUND), travel_times, rules)
    n_drivers = F.sum("n_in_zone").over(Window.partitionBy(*ROUND, "dst_zone"))
    up_to = F.sum("n_in_zone").over(Window.partitionBy(*ROUND, "dst_zone").orderBy("avg_s"))
    tied = F.sum("n_in_zone").over(Window.partitionBy(*ROUND, "dst_zone", "avg_s"))
    return zones.withColumn("rank", (F.lit(1) + up_to - tied).cast("int")).withColumn("n_drivers", n_drivers)


def pairs_of_zones(zones: DataFrame, riders: DataFrame, drivers: DataFrame) -> DataFrame:
    """The pairs of riders in ``dst_zone`` and drivers in ``src_zone`` for each row of ``zones``, with its columns.

    Riders and drivers meet per round and zone, so pairs that ``zones`` leaves out are never made.  With a
    column ``take``, only that many drivers of the zone are paired, by id.
    """
    r = riders.select(*ROUND, "rider_id", F.col("zone_id").alias("dst_zone"), F.col("lat").alias("rider_lat"),
                      F.col("lon").alias("rider_lon"))
    d = drivers.select(*ROUND, "driver_id", F.col("zone_id").alias("src_zone"), F.col("lat").alias("driver_lat"),
                       F.col("lon").alias("driver_lon"))
    wanted = r.join(zones, ROUND + ["dst_zone"])
    if "take" not in zones.columns:
        return wanted.join(d, ROUND + ["src_zone"])
    place = F.row_number().over(Window.partitionBy(*ROUND, "src_zone").orderBy("driver_id"))
    return wanted.join(d.withColumn("place", place), ROUND + ["src_zone"]).where("place <= take").drop("place", "take")


def with_zones(riders: DataFrame, zones: DataFrame, name: str, *figures: str) -> DataFrame:
    """Round riders with the map ``name`` from each driver zone to ``figures`` of ``zones``."""
    found = (zones.groupBy(*ROUND, F.col("dst_zone").alias("zone_id"))
             .agg(F.map_from_entries(F.collect_list(F.struct("src_zone", F.struct(*figures)))).alias(name)))
    return riders.join(found, ROUND + ["zone_id"]).select(*riders.columns, name)


def riders_with_ranks(riders: DataFrame, drivers: DataFrame, travel_times: DataFrame, rules: CostRules = CostRules()) -> DataFrame:
    """Riders of rounds with drivers, whose ``history`` also holds the rank of each zone's drivers."""
    return with_zones(riders, ranked_zones(riders, drivers, travel_times, rules), "history", "avg_s", "std_s", "rank")


def attach_travel_times(pairs: DataFrame, travel_times: DataFrame, rules: CostRules = CostRules()) -> DataFrame:
    """Each candidate pair with the hour's historical mean and deviation.

    Pairs of riders that bring their ``history`` find it there and stay where they
    are; there are far more pairs than riders, so this saves moving them.  They get
    their ``rank`` too if it is there.
    """
    if "history" not in pairs.columns:
        return with_history(pairs, travel_times, rules)
    same, known = F.col("src_zone") == F.col("dst_zone"), F.element_at("history", F.col("src_zone"))
    ranked = "rank" in pairs.schema["history"].dataType.valueType.names
    return pairs.select(
        *(c for c in pairs.columns if c != "history"), utc_hour(F.col("window_end")).alias("hod"),
        F.when(same, F.lit(rules.same_zone_avg)).otherwise(F.coalesce(known["avg_s"], F.lit(rules.unknown))).alias("avg_s"),
        F.when(same, F.lit(rules.same_zone_std)).otherwise(F.coalesce(known["std_s"], F.lit(rules.unknown))).alias("std_s"),
        *([known["rank"].alias("rank")] if ranked else []))


def rank_drivers(attached: DataFrame) -> DataFrame:
    """rank = 1 + number of the rider's pairs with a strictly smaller avg_s.

    Pairs that got their rank from their zones keep it.
    """
    if "rank" in attached.columns:
        return attached
    w = Window.partitionBy(*ROUND, "rider_id").orderBy("avg_s")
    return attached.withColumn("rank", F.rank().over(w))


def shortlist(ranked: DataFrame, factor: int = 2) -> DataFrame:
    """Pairs with rank <= factor * R; ties may keep more than factor * R drivers."""
    return ranked.where(F.col("rank") <= F.lit(int(factor)) * F.col("n_riders"))


# Takes pairs and returns those with an answer as PAIR and ``duration_s``.  With ``unanswered=True`` it returns every
# pair with all its columns and ``duration_s``, null where there is no answer, so that pairs need not meet their answers.
RouteProvider = Callable[..., DataFrame]


def micro_degrees(name: str) -> Column:
    return F.round(F.col(name) * F.lit(1_000_000.0)).cast("bigint")


def grid_duration() -> Column:
    """60 s + one second per 200 micro-degrees of Manhattan distance between driver and rider."""
    distance = sum(F.abs(micro_degrees(f"rider_{axis}") - micro_degrees(f"driver_{axis}")) for axis in ("lon", "lat"))
    return (F.lit(60) + F.floor(distance / F.lit(200))).cast("bigint")


def grid_route_provider(pairs: DataFrame, unanswered: bool = False) -> DataFrame:
    """Stand-in routing service computed from the coordinates.

    Pairs with (rider_id + driver_id) divisible by 7 model calls the service
    fails to answer and return no row, or no duration with ``unanswered``.
    """
    answered = F.pmod(F.col("rider_id") + F.col("driver_id"), F.lit(7)) != 0
    if unanswered:
        return pairs.withColumn("duration_s", F.when(answered, grid_duration()))
    return (pairs.where(answered)
            .select(*PAIR, grid_duration().alias("duration_s")))


def route_shortlist(short: DataFrame, provider: RouteProvider = grid_route_provider, persist: bool = True) -> DataFrame:
    """Routed duration for every shortlisted pair the provider answers.

    The result is written to the shared checkpoint folder before any reuse, so
    task retries or later stages never call the provider again.
    """
    routed = provider(short.select(*PAIR, "rider_lat", "rider_lon", "driver_lat", "driver_lon"))
    return keep(routed, "routed") if persist else routed


def pair_costs(attached: DataFrame, routed: DataFrame, rules: CostRules = CostRules()) -> DataFrame:
    """Routed time when known, else avg_s + sigmas * std_s; matched by pair key.

    Of pairs with a rank only the shortlist was routed, so the others stay where they are.
    """
    asked = shortlist(attached, rules.shortlist_factor) if "rank" in attached.columns else attached
    j = asked.join(routed.select(*PAIR, "duration_s").hint("merge"), PAIR, "left")
    if "rank" in attached.columns:
        others = attached.where(F.col("rank") > F.lit(rules.shortlist_factor) * F.col("n_riders"))
        j = j.unionByName(others.withColumn("duration_s", F.lit(None).cast("bigint")))
    cost = F.coalesce(F.col("duration_s").cast("double"), F.col("avg_s") + F.lit(rules.sigmas) * F.col("std_s"))
    return j.withColumn("cost_s", cost)


def nearest_driver(costs: DataFrame) -> DataFrame:
    """Each round rider's single cheapest pair (ties to the smallest driver_id)."""
    best = (costs.groupBy(*ROUND, "rider_id")
            .agg(F.min(F.struct("cost_s", "driver_id", "n_drivers")).alias("_b")))
    return best.select(*ROUND, "rider_id", "_b.driver_id", "_b.cost_s", "_b.n_drivers")


def cost_matrix(costs: DataFrame) -> DataFrame:
    """Rider-by-driver cost report: one row per round and rider holding a
    ``driver_id -> cost_s`` map (a sparse matrix row), duplicate pairs summed.

    A map row scales to any number of drivers; a pivot would need one output
    column per distinct driver of the whole table.
    """
    summed = costs.groupBy(*PAIR).agg(F.sum("cost_s").alias("cost_s"))
    return (summed.groupBy(*ROUND, "rider_id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("driver_id", "cost_s")))).alias("costs"),
                 F.count(F.lit(1)).alias("n_drivers")))


@dataclass
class PricedPairs:
    """Costs of the pairs that can matter, and the routing behind them."""
    costs: DataFrame        # market_id, window_end, rider_id, driver_id, cost_s, n_riders, n_drivers
    shortlisted: DataFrame  # pairs of the shortlist
    routed: DataFrame       # routed durations of the shortlist


def cheapest_pairs(riders: DataFrame, drivers: DataFrame, travel_times: DataFrame, spare: Column,
                   provider: RouteProvider = grid_route_provider, rules: CostRules = CostRules()) -> PricedPairs:
    """The cost of each rider's shortlisted pairs and of its ``spare`` cheapest other ones.

    The others all cost the fallback of their zones, so the cheapest are known from
    a few zones per round (of equal costs, the zone with the smallest driver id
    comes first), and most pairs need not be made.  ``spare`` may use ``n_riders``.
    """
    zones = (ranked_zones(riders, drivers, travel_times, rules)
             .withColumn("fallback", F.col("avg_s") + F.lit(rules.sigmas) * F.col("std_s"))
             .withColumn("short", F.col("rank") <= F.lit(rules.shortlist_factor) * F.col("n_riders")))
    before = (Window.partitionBy(*ROUND, "dst_zone").orderBy("short", "fallback", "first_driver")
              .rowsBetween(Window.unboundedPreceding, -1))
    take = F.when(F.col("short"), F.col("n_in_zone")).otherwise(spare - F.coalesce(F.sum("n_in_zone").over(before), F.lit(0)))
    zones = keep(zones.withColumn("take", take).where("take > 0").select(
        *ROUND, "dst_zone", "src_zone", "fallback", "short", "take", "n_riders", "n_drivers"), "zone-pairs")
    columns = [*PAIR, "fallback", "duration_s", "n_riders", "n_drivers"]
    asked = provider(pairs_of_zones(zones.where("short"), riders, drivers), unanswered=True).select(*columns)
    shortlisted = keep(asked, "routed")  # no later step calls the provider again
    others = pairs_of_zones(zones.where("NOT short"), riders, drivers).withColumn("duration_s", F.lit(None).cast("bigint"))
    costs = shortlisted.unionByName(others.select(*columns)).withColumn(
        "cost_s", F.coalesce(F.col("duration_s").cast("double"), F.col("fallback")))
    return PricedPairs(costs.select(*PAIR, "cost_s", "n_riders", "n_drivers"), shortlisted.select(*PAIR),
                       shortlisted.where("duration_s IS NOT NULL").select(*PAIR, "duration_s"))


@dataclass
class RoundEdges:
    """Assignment input for every round and the per-round workload figures."""
    edges: DataFrame       # market_id, window_end, rider_id, driver_id, cost_s
    shortlisted: DataFrame  # pairs of the shortlist
    routed: DataFrame      # routed durations of the shortlist


def dispatch_edges(riders: DataFrame, drivers: DataFrame, travel_times: DataFrame,
                   provider: RouteProvider = grid_route_provider, rules: CostRules = CostRules()) -> RoundEdges:
    """Edges that are enough for an exact minimum-cost assignment.

    Some optimal matching gives every rider one of its R cheapest drivers
    (the other R - 1 riders can hold at most R - 1 of them).  These are among the
    shortlisted pairs (routed or fallback cost) and the R cheapest other ones.
    """
    priced = cheapest_pairs(riders, drivers, travel_times, F.col("n_riders"), provider, rules)
    w_best = Window.partitionBy(*ROUND, "rider_id").orderBy("cost_s", "driver_id")
    # Rows of a round come together here, so picking the R cheapest moves nothing more.
    edges = (priced.costs.repartition(*ROUND).withColumn("_n", F.row_number().over(w_best)).where(F.col("_n") <= F.col("n_riders"))
             .select(*PAIR, "cost_s"))
    return RoundEdges(edges=edges, shortlisted=priced.shortlisted, routed=priced.routed)

"""Batch dispatch over history, and the reports built on it.

Every job takes the SparkSession and the folder of raw tables.  Rounds are
independent in these batch jobs: a driver matched in one window may serve
the next (see ``plans.sequential`` for the replay with retirement).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import DEFAULT_INTERVAL_S
from curbside.functions.timecols import utc_date, window_end
from curbside.operators import costs as C
from curbside.operators.matching import assign_rounds as solve_rounds
from curbside.operators.matching import assignment_totals
from curbside.operators.route_store import RouteStore
from curbside.operators.rounds import ROUND, candidate_pairs as pair_rounds, round_sizes
from curbside.operators.spatial import locate_points
from curbside.plans.inputs import REQUEST_KEY, DispatchInputs
from curbside.session import keep, new_work_dir

RIDE_COLUMNS = ["market_id", "window_end", "rider_id", "driver_id", "request_ts", "pickup_lat", "pickup_lon",
                "driver_lat", "driver_lon", "cost_s"]


def _inputs(spark, root, interval_s=DEFAULT_INTERVAL_S) -> DispatchInputs:
    return DispatchInputs(spark, root, interval_s)


def dedupe_requests(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Round riders: each located request's market and window, one per rider and round."""
    return _inputs(spark, root, interval_s).riders


def locate_drivers(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Round drivers: available drivers of each round's market with position and zone."""
    return _inputs(spark, root, interval_s).drivers.select(*ROUND, "driver_id", "lat", "lon", "pos_ts", "zone_id")


def round_counts(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """R, D and R * D of every round."""
    inp = _inputs(spark, root, interval_s)
    return round_sizes(inp.riders, inp.drivers)


def candidate_pairs(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Every round rider with every round driver (the full R x D table)."""
    inp = _inputs(spark, root, interval_s)
    return pair_rounds(inp.riders, inp.drivers)


def travel_times_at_hour(spark: SparkSession, root: str, hod: int = 8) -> DataFrame:
    """The travel-time table sliced to one hour of day."""
    return C.travel_times_at_hour(DispatchInputs(spark, root).travel_times, hod)


def attach_travel_times(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Candidate pairs with the hour's historical mean and deviation."""
    inp = _inputs(spark, root, interval_s)
    riders = C.riders_with_history(inp.riders, inp.travel_times)
    return C.attach_travel_times(pair_rounds(riders, inp.drivers), inp.travel_times).select(*C.PAIR, "src_zone", "dst_zone", "hod", "avg_s", "std_s")


def _ranked(inp: DispatchInputs, rules: C.CostRules) -> DataFrame:
    """Candidate pairs with history and rank; pairs are many and quickly made, so only their riders are kept."""
    riders = keep(C.riders_with_ranks(inp.riders, inp.drivers, inp.travel_times, rules), "ranked-riders")
    return C.rank_drivers(C.attach_travel_times(pair_rounds(riders, inp.drivers), inp.travel_times, rules))


def rank_drivers(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Per rider, the rank of each candidate driver by historical mean."""
    inp = _inputs(spark, root, interval_s)
    return _ranked(inp, C.CostRules()).select(*C.PAIR, "avg_s", "rank")


def _shortlist(inp: DispatchInputs, rules: C.CostRules) -> DataFrame:
    """Shortlisted pairs.  A zone's drivers share their rank, so zones are shortlisted and only their pairs made."""
    zones = C.shortlist(C.ranked_zones(inp.riders, inp.drivers, inp.travel_times, rules), rules.shortlist_factor)
    return C.pairs_of_zones(zones.select(*ROUND, "dst_zone", "src_zone", "rank"), inp.riders, inp.drivers)


def shortlist(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S, factor: int = 2) -> DataFrame:
    """Pairs worth routing: rank <= factor * R (ties kept)."""
    inp = _inputs(spark, root, interval_s)
    return _shortlist(inp, C.CostRules(shortlist_factor=factor)).select(
        *C.PAIR, "rank", "rider_lat", "rider_lon", "driver_lat", "driver_lon")


def route_shortlist(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S,
                    provider: C.RouteProvider = C.grid_route_provider) -> DataFrame:
    """Routed duration of every shortlisted pair the provider answers."""
    inp = _inputs(spark, root, interval_s)
    return C.route_shortlist(_shortlist(inp, C.CostRules()), provider)


def routed_time_store(spark: SparkSession, root: str, split: str = "2026-03-04", store_dir: str | None = None,
                      interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """What a store of routed times holds after two runs: over the rounds up to ``split``, then over all rounds."""
    pairs = keep(shortlist(spark, root, interval_s), "shortlist")
    store = RouteStore(store_dir or new_work_dir(spark, "routed-times"))
    store(pairs.where(F.col("window_end") <= F.lit(split).cast("timestamp")))
    store(pairs)
    return store.report(spark)


def _pair_costs(inp: DispatchInputs, rules: C.CostRules, provider) -> DataFrame:
    ranked = _ranked(inp, rules)
    return C.pair_costs(ranked, C.route_shortlist(C.shortlist(ranked, rules.shortlist_factor), provider), rules)


def pair_costs(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S,
               provider: C.RouteProvider = C.grid_route_provider) -> DataFrame:
    """Final cost of every candidate pair."""
    inp = _inputs(spark, root, interval_s)
    return _pair_costs(inp, C.CostRules(), provider).select(*C.PAIR, "avg_s", "std_s", "duration_s", "cost_s")


def nearest_driver(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Each rider's cheapest driver, ignoring the other riders.

    That is a shortlisted driver or the cheapest of the others, so only these are compared.
    """
    inp = _inputs(spark, root, interval_s)
    return C.nearest_driver(C.cheapest_pairs(inp.riders, inp.drivers, inp.travel_times, F.lit(1)).costs)


def cost_matrix(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Rider-by-driver cost report, one sparse row per round rider."""
    inp = _inputs(spark, root, interval_s)
    return C.cost_matrix(_pair_costs(inp, C.CostRules(), C.grid_route_provider))


class DispatchRun:
    """One batch dispatch: edges, assignment and rides, built once and reused."""

    def __init__(self, inp: DispatchInputs, rules: C.CostRules = C.CostRules(),
                 provider: C.RouteProvider = C.grid_route_provider):
        self.inp = inp
        self.rules = rules
        self.round_edges = C.dispatch_edges(inp.riders, inp.drivers, inp.travel_times, provider, rules)
        self.assignment = keep(solve_rounds(self.round_edges.edges), "assignment")

    def rides(self) -> DataFrame:
        r = self.inp.riders.select(*ROUND, "rider_id", "request_ts", F.col("lat").alias("pickup_lat"),
                                   F.col("lon").alias("pickup_lon"))
        d = self.inp.drivers.select(*ROUND, "driver_id", F.col("lat").alias("driver_lat"),
                                    F.col("lon").alias("driver_lon"))
        return self.assignment.join(r, ROUND + ["rider_id"]).join(d, ROUND + ["driver_id"]).select(*RIDE_COLUMNS)

    def round_stats(self) -> DataFrame:
        sizes = round_sizes(self.inp.riders, self.inp.drivers)
        n_short = self.round_edges.shortlisted.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("n_shortlisted"))
        n_routed = self.round_edges.routed.groupBy(*ROUND).agg(F.count(F.lit(1)).alias("n_routed"))
        totals = assignment_totals(self.assignment)
        out = (sizes.join(n_short, ROUND, "left").join(n_routed, ROUND, "left").join(totals, ROUND, "left"))
        return out.select(
            *ROUND, "n_riders", "n_drivers", "n_pairs",
            F.coalesce("n_shortlisted", F.lit(0)).cast("bigint").alias("n_shortlisted"),
            F.coalesce("n_routed", F.lit(0)).cast("bigint").alias("n_routed"),
            F.least("n_riders", "n_drivers").cast("bigint").alias("n_rides"),
            (F.col("n_riders") - F.least("n_riders", "n_drivers")).cast("bigint").alias("n_unserved"),
            F.when(F.col("n_drivers") > 0, F.coalesce("total_cost_s", F.lit(0.0))).alias("total_cost_s"))


def assign_rounds(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Minimum-cost matching of every round."""
    return DispatchRun(_inputs(spark, root, interval_s)).assignment


def assignment_cost(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Rides and optimal total and mean pickup cost of every round with drivers."""
    return assignment_totals(DispatchRun(_inputs(spark, root, interval_s)).assignment)


def unassigned_drivers(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Round drivers the round's assignment leaves without a rider."""
    run = DispatchRun(_inputs(spark, root, interval_s))
    return (run.inp.drivers.join(run.assignment.select(*ROUND, "driver_id"), ROUND + ["driver_id"], "left_anti")
            .select(*ROUND, "driver_id", "lat", "lon", "zone_id"))


def dispatch_history(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S,
                     out_dir: str | None = None) -> DataFrame:
    """Rides of every round: rider, driver, both points and the pair cost.

    Writes two tables below ``out_dir`` (default: a new folder in the shared
    checkpoint folder), with the rows of a round together: ``rides``, which is
    returned, and ``unserved``, the riders left without a ride and why.
    """
    return write_dispatch(_inputs(spark, root, interval_s), out_dir)


def write_dispatch(inp: DispatchInputs, out_dir: str | None = None) -> DataFrame:
    """Dispatch every round of ``inp`` and write its rides and unserved riders (see ``dispatch_history``)."""
    run = DispatchRun(inp)
    out_dir = out_dir or new_work_dir(inp.spark, "dispatch")
    outnumbered = (inp.riders.join(inp.drivers.select(*ROUND).distinct(), ROUND, "left_semi")
                   .join(run.assignment, ROUND + ["rider_id"], "left_anti")
                   .select("window_end", "market_id", "rider_id", "request_ts", F.lit("outnumbered").alias("reason")))
    for name, rows in (("unserved", _without_any_driver(inp).unionByName(outnumbered)), ("rides", run.rides())):
        rows.repartition(*ROUND).sortWithinPartitions(*ROUND).write.parquet(f"{out_dir}/{name}")
    return inp.spark.read.parquet(f"{out_dir}/rides")


def dispatch_round_stats(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Per-round workload and outcome."""
    return DispatchRun(_inputs(spark, root, interval_s)).round_stats()


def dispatch_cost_daily(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Daily rounds, riders, rides and optimal cost per market."""
    stats = DispatchRun(_inputs(spark, root, interval_s)).round_stats()
    day = utc_date(F.timestamp_micros(F.unix_micros("window_end") - F.lit(int(interval_s) * 1_000_000)))
    return (stats.withColumn("day", day).groupBy("market_id", "day")
            .agg(F.count(F.lit(1)).alias("n_rounds"), F.sum("n_riders").alias("n_riders"),
                 F.sum("n_rides").alias("n_rides"), F.sum("total_cost_s").alias("total_cost_s"))
            .withColumn("mean_cost_s", F.when(F.col("n_rides") > 0, F.col("total_cost_s") / F.col("n_rides"))))


def unserved_riders(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Riders who cannot be served: point in no zone, or no driver in the round."""
    return _without_any_driver(_inputs(spark, root, interval_s))


def _without_any_driver(inp: DispatchInputs) -> DataFrame:
    in_zone = locate_points(inp.requests.select(*REQUEST_KEY, "lat", "lon"), inp.index).select(*REQUEST_KEY).distinct()
    flagged = (inp.requests.join(in_zone.withColumn("_in", F.lit(True)), REQUEST_KEY, "left")
               .withColumn("window_end", window_end(F.col("request_ts"), inp.interval_s)))
    outside = (flagged.groupBy("window_end", "rider_id")
               .agg(F.count_if(F.col("_in").isNotNull()).alias("_n_in"), F.max("request_ts").alias("request_ts"))
               .where(F.col("_n_in") == 0)
               .select("window_end", F.lit(None).cast("bigint").alias("market_id"), "rider_id", "request_ts",
                       F.lit("outside_zones").alias("reason")))
    sizes = round_sizes(inp.riders, inp.drivers).where(F.col("n_drivers") == 0).select(*ROUND)
    no_driver = (inp.riders.join(sizes, ROUND, "left_semi")
                 .select("window_end", "market_id", "rider_id", "request_ts", F.lit("no_driver").alias("reason")))
    return outside.unionByName(no_driver)


def supply_demand_by_zone(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Round riders against round drivers per zone of every round."""
    inp = _inputs(spark, root, interval_s)
    r = inp.riders.groupBy(*ROUND, "zone_id").agg(F.count(F.lit(1)).alias("n_riders"))
    d = (inp.drivers.groupBy(*ROUND, "zone_id").agg(F.count(F.lit(1)).alias("n_drivers"))
         .join(inp.rounds, ROUND, "left_semi"))
    return (r.join(d, ROUND + ["zone_id"], "full")
            .select(*ROUND, "zone_id", F.coalesce("n_riders", F.lit(0)).cast("bigint").alias("n_riders"),
                    F.coalesce("n_drivers", F.lit(0)).cast("bigint").alias("n_drivers")))


def riders_in_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every valid request placed in all zones that contain it."""
    inp = DispatchInputs(spark, root)
    return inp.requests_in_zones.select(*REQUEST_KEY, "rider_id", "request_ts", "zone_id", "market_id", "is_lowest")


def border_point_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose point lies in two or more zones, and the zone dispatch picks."""
    rz = DispatchInputs(spark, root).requests_in_zones
    g = (rz.groupBy(*REQUEST_KEY, "rider_id")
         .agg(F.array_sort(F.collect_set("zone_id")).alias("zone_ids")))
    return (g.withColumn("n_zones", F.size("zone_ids").cast("int")).where(F.col("n_zones") >= 2)
            .select(*REQUEST_KEY, "rider_id", "n_zones", "zone_ids", F.col("zone_ids")[0].alias("chosen_zone")))



def assign_large_rounds(spark: SparkSession, root: str, interval_s: int = DEFAULT_INTERVAL_S,
                        epsilon: float = 1.0) -> DataFrame:
    """Every round matched by the distributed auction, within min(R, D) * epsilon of optimal.

    For rounds whose edges do not fit one task, where a stated bound will do.
    """
    from curbside.operators.auction import auction_assign
    inp = _inputs(spark, root, interval_s)
    edges = C.dispatch_edges(inp.riders, inp.drivers, inp.travel_times).edges
    return auction_assign(edges, epsilon=epsilon)


def _latest_rides(inp: DispatchInputs, as_of) -> DataFrame:
    """A round with riders and drivers has rides, and rounds are independent, so only each market's newest is matched."""
    served = inp.drivers if as_of is None else inp.drivers.where(F.col("window_end") <= F.lit(as_of).cast("timestamp"))
    newest = served.groupBy("market_id").agg(F.max("window_end").alias("window_end"))
    return DispatchRun(inp.of_rounds(newest)).rides().select(
        *ROUND, "rider_id", "driver_id", "pickup_lat", "pickup_lon", "driver_lat", "driver_lon")


def latest_rides(spark: SparkSession, root: str, as_of=None, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Rides of each market's newest round with rides, at or before ``as_of`` (default: all)."""
    return _latest_rides(_inputs(spark, root, interval_s), as_of)


def dispatch_snapshot(spark: SparkSession, root: str, as_of=None, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Map snapshot at ``as_of``: free drivers, waiting riders, assigned drivers and pickups.

    ``as_of`` defaults to one microsecond after the newest request or status event.
    """
    from curbside.plans import fleet as FP
    inp = _inputs(spark, root, interval_s)
    if as_of is None:
        events = inp.requests.select(F.col("request_ts").alias("t")).unionByName(inp.status.select(F.col("event_ts").alias("t")))
        as_of = FP._now_after(events, "t")
    free = FP.available_driver_points(spark, root, as_of).select(F.lit("free_driver").alias("layer"),
                                                                  F.col("driver_id").alias("id"), "lat", "lon")
    waiting = FP.waiting_riders(spark, root, as_of, interval_s).select(F.lit("waiting_rider").alias("layer"),
                                                                        F.col("rider_id").alias("id"), "lat", "lon")
    last = _latest_rides(inp, as_of)
    assigned = last.select(F.lit("assigned_driver").alias("layer"), F.col("driver_id").alias("id"),
                           F.col("driver_lat").alias("lat"), F.col("driver_lon").alias("lon"))
    pickups = last.select(F.lit("assigned_pickup").alias("layer"), F.col("rider_id").alias("id"),
                          F.col("pickup_lat").alias("lat"), F.col("pickup_lon").alias("lon"))
    return free.unionByName(waiting).unionByName(assigned).unionByName(pickups)

"""Hourly moves of available drivers towards expected pickups."""

import os
from collections import Counter
from fractions import Fraction

import numpy as np

from curbside.operators.matching import min_cost_assignment
from curbside.operators.repositioning import cheapest_moves
from curbside.plans.dispatch import dedupe_requests
from curbside.plans.reports import pickups_by_zone_hour
from curbside.plans.repositioning import reposition_drivers


def least_cost(supply, demand, cost):
    """Every driver and every place wanted as a row and a column of its own."""
    slots = np.repeat(np.repeat(cost, supply, axis=0), demand, axis=1).astype(float)
    return slots[np.arange(len(slots)), min_cost_assignment(slots)].sum()


def test_moves_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(80):
        n, m = rng.integers(1, 7, 2)
        supply = rng.integers(1, 6, n)
        demand = rng.multinomial(supply.sum(), np.ones(m) / m)
        cost = rng.choice([0, 0, 3, 10, 50, 99_999], (n, m)).astype(np.int64)
        moves = cheapest_moves(supply, demand, cost)
        assert (moves >= 0).all() and (moves.sum(axis=1) == supply).all() and (moves.sum(axis=0) == demand).all()
        assert (moves * cost).sum() == least_cost(supply, demand, cost)


def test_zones_get_their_share_at_the_least_driving_time(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    times: dict[tuple, float] = {}
    for r in spark.read.parquet(f"{root}/travel_times.parquet").where("mean_travel_time is not null").collect():
        key = (r["sourceid"], r["destid"], r["hod"])
        times[key] = min(times.get(key, np.inf), r["mean_travel_time"])
    demand: dict[tuple, dict] = {}
    for r in pickups_by_zone_hour(spark, root).collect():
        demand.setdefault((r["market_id"], r["hod"]), {})[r["zone_id"]] = r["n_pickups"]
    hours: dict[tuple, list] = {}
    for r in reposition_drivers(spark, root).collect():
        hours.setdefault((r["market_id"], r["hour_start"]), []).append(r)
    assert hours
    busy = {(r["market_id"], r["window_end"].timestamp() - 120) for r in dedupe_requests(spark, root).collect()}
    assert {(m, h.timestamp()) for m, h in hours} <= {(m, t - t % 3600) for m, t in busy}
    for (market, hour), rows in hours.items():
        wanted = demand[market, hour.hour]
        share = {z: Fraction(len(rows) * n, sum(wanted.values())) for z, n in wanted.items()}
        target = Counter({z: int(s) for z, s in share.items()})
        for z in sorted(share, key=lambda z: (int(share[z]) - share[z], z))[:len(rows) - sum(target.values())]:
            target[z] += 1
        assert Counter(r["dst_zone"] for r in rows) == +target and len({r["driver_id"] for r in rows}) == len(rows)
        time = lambda a, b: 0.0 if a == b else times.get((a, b, hour.hour), 99_999.0)
        assert all(r["travel_s"] == time(r["src_zone"], r["dst_zone"]) for r in rows)
        supply, places = Counter(r["src_zone"] for r in rows), sorted(+target)
        cost = np.array([[time(a, b) for b in places] for a in sorted(supply)])
        least = least_cost([supply[a] for a in sorted(supply)], [target[b] for b in places], cost)
        assert abs(sum(r["travel_s"] for r in rows) - least) < 1e-3

"""The fewest cars that can drive a set of trips one after another.

A car may take trip b after trip a when it reaches b's start in time.  Each such
link saves a car, and every trip has one link before it and one after it at
most, so the fewest cars are the trips less the largest matching of trips to
next trips.

Links are never listed.  A car that is free in a zone at some hour can take,
in every other zone, all trips from some moment on; of the cars free in one zone
and hour only the earliest matters.  A search step thus looks at pairs of zones,
however many trips there are.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NONE = -1
CHAIN_SCHEMA = "market_id bigint, day date, n_trips bigint, n_cars bigint, peak_trips bigint"


def first_chains(start: np.ndarray, end: np.ndarray, place: np.ndarray, zone: np.ndarray, travel: np.ndarray) -> np.ndarray:
    """Next trip of each trip: trips, in order of start, take the car that waits the shortest."""
    follower = np.full(len(start), NONE)
    for b in range(len(start)):
        ready = end[:b] + travel[place[:b], zone[b]]
        ready[(follower[:b] != NONE) | (ready > start[b])] = -np.inf
        if b and ready.max() > -np.inf:
            follower[ready.argmax()] = b
    return follower


def longest_chains(start: np.ndarray, end: np.ndarray, place: np.ndarray, zone: np.ndarray, travel: np.ndarray) -> np.ndarray:
    """Next trip of each trip, or -1, with as many next trips as possible.

    Trips are sorted by ``start``.  ``place`` numbers the zone and hour in which
    a trip ends, ``zone`` the zone in which it starts, and ``travel`` holds the
    time from each place to each zone, infinite where there is no way.
    """
    follower = first_chains(start, end, place, zone, travel)
    leader = np.full(len(start), NONE)
    leader[follower[follower != NONE]] = np.flatnonzero(follower != NONE)
    in_zone = [np.flatnonzero(zone == z) for z in range(travel.shape[1])]
    while True:
        # Search from all trips without a next one; what a zone has been searched for is always its latest trips.
        reached_from = np.array([len(trips) for trips in in_zone])
        parent = np.full(len(start), NONE)
        frontier = np.flatnonzero(follower == NONE)
        open_ends: list[int] = []
        while len(frontier) and not open_ends:
            order = frontier[np.lexsort((end[frontier], place[frontier]))]
            places, at = np.unique(place[order], return_index=True)
            earliest = order[at]
            ready = end[earliest][:, None] + travel[places]
            best = ready.argmin(axis=0)
            found = []
            for z, trips in enumerate(in_zone):
                low = np.searchsorted(start[trips], ready[best[z], z])
                if low < reached_from[z]:
                    new = trips[low:reached_from[z]]
                    parent[new], reached_from[z] = earliest[best[z]], low
                    found.append(new)
            reached = np.concatenate(found) if found else np.empty(0, int)
            open_ends = reached[leader[reached] == NONE].tolist()
            frontier = leader[reached]
        if not open_ends:
            return follower
        used: set[int] = set()
        for b in open_ends:
            path = [(int(parent[b]), b)]
            while follower[path[-1][0]] != NONE and path[-1][0] not in used:
                b = int(follower[path[-1][0]])
                path.append((int(parent[b]), b))
            if used.isdisjoint(a for a, _ in path):
                used.update(a for a, _ in path)
                for a, b in path:
                    follower[a], leader[b] = b, a


def count_cars(trips: pd.DataFrame, times: pd.DataFrame) -> pd.DataFrame:
    """``CHAIN_SCHEMA`` row of one market's day.

    ``trips`` has ``start_s, end_s, src_zone, dst_zone, end_hod``; ``times`` has
    the known ``src_zone, hod, dst_zone, avg_s``.  Staying in a zone takes no time.
    """
    if trips.empty:
        return pd.DataFrame(columns=["market_id", "day", "n_trips", "n_cars", "peak_trips"])
    trips = trips.sort_values(["start_s", "end_s", "src_zone", "dst_zone"])
    start, end = trips["start_s"].to_numpy(float), trips["end_s"].to_numpy(float)
    zone, zones = pd.factorize(trips["src_zone"], sort=True)
    places = pd.MultiIndex.from_frame(trips[["dst_zone", "end_hod"]])
    place, known = pd.factorize(places, sort=True)
    travel = np.full((len(known), len(zones)), np.inf)
    row = known.get_indexer(pd.MultiIndex.from_frame(times[["src_zone", "hod"]])) if len(times) else np.empty(0, int)
    col = pd.Index(zones).get_indexer(times["dst_zone"])
    fits = (row >= 0) & (col >= 0)
    travel[row[fits], col[fits]] = times["avg_s"].to_numpy(float)[fits]
    travel[known.get_level_values(0).to_numpy()[:, None] == np.asarray(zones)[None]] = 0
    links = np.count_nonzero(longest_chains(start, end, place, zone, travel) != NONE)
    under_way = np.searchsorted(start, start, "right") - np.searchsorted(np.sort(end), start, "right")
    return pd.DataFrame({"market_id": trips["market_id"].iloc[:1], "day": trips["day"].iloc[:1], "n_trips": len(trips),
                         "n_cars": len(trips) - links, "peak_trips": under_way.max()})

"""Availability of drivers at round ends, found through blocks of windows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from curbside.operators import rounds


def test_blocks_hold_exactly_their_range(spark):
    rng = random.Random(0)
    ranges = [(a, a + rng.randint(0, 70)) for a in range(-40, 200, 3)] + [(5, 5), (0, 127), (1, 126)]
    blocks = (spark.createDataFrame(ranges, "first bigint, last bigint")
              .select("first", "last", rounds.aligned_blocks(F.col("first"), F.col("last"), 7).alias("blocks")).collect())
    for row in blocks:
        numbers = [n for b in row["blocks"] for n in range(b["block"] << b["level"], (b["block"] + 1) << b["level"])]
        assert sorted(numbers) == list(range(row["first"], row["last"] + 1))
        assert len(row["blocks"]) <= 14


def test_active_windows_equal_asking_at_every_window(spark, monkeypatch):
    rng = random.Random(1)
    start = datetime(2026, 3, 2)
    events = [(d, start + timedelta(seconds=rng.randint(0, 40_000)), rng.random() < 0.6) for d in range(12) for _ in range(rng.randint(1, 9))]
    ends = [start + timedelta(minutes=2 * n) for n in [*rng.sample(range(400), 60), 500_000]]  # the last is two years ahead
    status = spark.createDataFrame(events, "driver_id bigint, event_ts timestamp, active boolean")
    windows = spark.createDataFrame([(m, end) for end in ends for m in (1, 2)], "market_id bigint, window_end timestamp")
    expected = []
    for end in ends:
        for driver in range(12):
            before = [(ts, active) for d, ts, active in events if d == driver and ts < end]
            if before and max(before)[1]:
                expected.append((driver, max(before)[0], end))
    assert sorted(map(tuple, rounds.active_windows(status, 120, windows).collect())) == sorted(expected) != []
    monkeypatch.setattr(rounds, "BROADCAST_MAX_PLACES", 0)
    assert sorted(map(tuple, rounds.active_windows(status, 120, windows).collect())) == sorted(expected)
    assert rounds.active_windows(status, 120, windows.limit(0)).count() == 0

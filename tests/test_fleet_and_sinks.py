import os

from pyspark.sql import functions as F

from curbside.operators import fleet as FL

STATUS = "driver_id bigint, event_ts timestamp, active boolean, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"


def _status(spark, rows):
    df = spark.createDataFrame([(d, None, a, 0, i, None) for i, (d, t, a, k) in enumerate(rows)], STATUS)
    ts = F.element_at(F.array(*[F.lit(t) for _, t, _, _ in rows]), (F.col("kafka_offset") + 1).cast("int"))
    ks = F.element_at(F.array(*[F.lit(k) for _, _, _, k in rows]), (F.col("kafka_offset") + 1).cast("int"))
    return df.withColumn("event_ts", ts.cast("timestamp")).withColumn("kafka_ts", ks.cast("timestamp"))


def test_latest_status_hand_cases(spark):
    rows = [(1, "2026-03-02 10:00:00", True, "2026-03-02 10:00:01"), (1, "2026-03-02 10:01:00", False, "2026-03-02 10:01:01"),
            (2, "2026-03-02 10:00:00", True, "2026-03-02 10:00:01"), (2, "2026-03-02 10:00:00", False, "2026-03-02 10:00:02"),
            (3, "2026-03-02 10:05:00", False, "2026-03-02 10:05:01"), (3, "2026-03-02 10:00:00", True, "2026-03-02 10:06:00")]
    st = _status(spark, rows)
    got = {r["driver_id"]: r["active"] for r in FL.latest_status(st, "2026-03-02 11:00:00").collect()}
    assert got == {1: False, 2: True, 3: False}
    late = FL.late_activations(st).collect()
    assert [(r["driver_id"], str(r["off_ts"])) for r in late] == [(3, "2026-03-02 10:05:00")]


def test_driver_locations_tie_break(spark):
    pings = spark.createDataFrame([(1, 5.0, 5.0), (1, 4.0, 9.0), (1, 4.0, 8.0), (1, None, None)],
                                  "driver_id bigint, lat double, lon double")
    pings = (pings.withColumn("ts", F.lit("2026-03-02 10:00:00").cast("timestamp"))
             .withColumn("received_at", F.lit("2026-03-02 10:00:05").cast("timestamp")))
    r = FL.driver_locations(pings).first()
    assert (r["lat"], r["lon"]) == (4.0, 8.0)

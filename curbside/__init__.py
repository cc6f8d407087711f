"""curbside: taxi dispatch analytics on Apache Spark.

The package turns raw ride-request and driver-status messages, phone position
pings, zone boundaries and historical travel times into dispatch decisions:
which available driver should pick up which rider so that the total pickup
time of a round is smallest.  Everything runs as Spark DataFrame jobs.

Layout
------
functions/  Column expressions: message decoding, WKT geometry, time buckets.
sources/    Readers and writers of the raw inputs and base tables.
operators/  DataFrame-to-DataFrame building blocks (spatial join, fleet state,
            pair costs, assignment).
plans/      Whole jobs that take a SparkSession and the folder of raw tables.
streaming/  Structured Streaming versions of ingest and dispatch.
"""

DEFAULT_INTERVAL_S = 120

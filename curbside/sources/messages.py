"""Decoding of rider and driver topic messages.

Each message keeps its envelope identity ``(kafka_partition, kafka_offset)``;
redeliveries are separate messages.  Decoding never fails a job: a payload
that is not a valid event is marked ``valid = false`` with null fields, and
the quarantine view explains why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions import json_fields as J
from curbside.functions.reuse import once
from curbside.functions.timecols import iso_utc_timestamp

ENVELOPE = ("kafka_partition", "kafka_offset", "kafka_ts")


def payload_text(df: DataFrame) -> DataFrame:
    """Add ``raw_value`` (UTF-8 text of ``value``) and ``obj`` (parsed object)."""
    return (df.withColumn("raw_value", F.col("value").cast("string"))
              .withColumn("_items", once(J.payload_items(F.col("raw_value"))))
              .withColumn("obj", once(J.single_object(F.col("_items")))).drop("_items"))


def _typed(df: DataFrame, valid: Column, **fields: Column) -> DataFrame:
    """Add ``valid`` and the fields of valid messages, each worked out once however often it is read."""
    df = df.withColumn("valid", once(F.coalesce(valid, F.lit(False))))
    typed = F.struct(*(F.when(F.col("valid"), value).alias(name) for name, value in fields.items()))
    return df.withColumn("_typed", once(typed)).select(*df.columns, "_typed.*").drop("_time")


def _request_fields(df: DataFrame) -> DataFrame:
    obj, time = F.col("obj"), F.col("_time")
    ok = (obj.isNotNull() & J.is_integer(obj, "riderid") & J.is_number(obj, "lat")
          & J.is_number(obj, "lon") & J.is_string(obj, "requestTime") & time.isNotNull())
    return _typed(df.withColumn("_time", once(iso_utc_timestamp(J.get(obj, "requestTime", "string")))), ok,
                  rider_id=J.get(obj, "riderid", "bigint"), lat=J.get(obj, "lat", "double"),
                  lon=J.get(obj, "lon", "double"), request_ts=time)


def _status_fields(df: DataFrame) -> DataFrame:
    obj, time = F.col("obj"), F.col("_time")
    ok = (obj.isNotNull() & J.is_integer(obj, "driverid") & J.is_string(obj, "requestTime")
          & time.isNotNull() & J.is_boolean(obj, "active"))
    return _typed(df.withColumn("_time", once(iso_utc_timestamp(J.get(obj, "requestTime", "string")))), ok,
                  driver_id=J.get(obj, "driverid", "bigint"), event_ts=time, active=J.get(obj, "active", "boolean"))


def decode_request_messages(messages: DataFrame) -> DataFrame:
    """One row per rider-topic message with typed request fields and ``valid``."""
    out = _request_fields(payload_text(messages))
    return out.select(*ENVELOPE, "valid", "rider_id", "lat", "lon", "request_ts")


def decode_status_messages(messages: DataFrame) -> DataFrame:
    """One row per driver-topic message with typed status fields and ``valid``."""
    out = _status_fields(payload_text(messages))
    return out.select(*ENVELOPE, "valid", "driver_id", "event_ts", "active")


def valid_requests(messages: DataFrame) -> DataFrame:
    """Valid ride requests: partition, offset, arrival and typed fields."""
    return (decode_request_messages(messages).where("valid")
            .select(*ENVELOPE, "rider_id", "lat", "lon", "request_ts"))


def valid_status(messages: DataFrame) -> DataFrame:
    """Valid driver status events: partition, offset, arrival and typed fields."""
    return (decode_status_messages(messages).where("valid")
            .select(*ENVELOPE, "driver_id", "event_ts", "active"))


def _invalid_with_reason(decoded_with_payload: DataFrame) -> DataFrame:
    reason = F.when(F.col("obj").isNull(), F.lit("malformed")).otherwise(F.lit("missing_field"))
    return (decoded_with_payload.where(~F.col("valid"))
            .select("topic", *ENVELOPE, "raw_value", reason.alias("reason")))


def quarantine_messages(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Invalid messages of both topics with their raw text and a reason.

    ``malformed``: the payload is not one complete JSON object.
    ``missing_field``: a required field is absent, null or of the wrong type.
    """
    bad_req = _invalid_with_reason(_request_fields(payload_text(requests)))
    bad_st = _invalid_with_reason(_status_fields(payload_text(statuses)))
    return bad_req.unionByName(bad_st)

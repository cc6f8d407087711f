from curbside.sources import messages as M

ENVELOPE = "value binary, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp"


def _msgs(spark, texts, topic):
    rows = [(t.encode() if t is not None else None, topic, 0, i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_request_validity_and_reasons(spark):
    # Payloads made up for the test: valid ones, truncated JSON, wrong types, trailing text.
    texts = ['{"riderid": 5, "lat": -54.5, "lon": 10, "requestTime": "2026-03-02T00:00:01.5Z"}',
             '{"riderid": 5, "lat": -54.5, "lon": -1.25, "requestTime": "2026-03-02T00:00:01"}',
             '{"riderid": 5, "lat": -54.5, "lon": -149.',
             '{"riderid": "5", "lat": 1, "lon": 1, "requestTime": "2026-03-02T00:00:01"}',
             '{"riderid": 5.0, "lat": 1, "lon": 1, "requestTime": "2026-03-02T00:00:01"}',
             '{"riderid": 5, "lat": null, "lon": 1, "requestTime": "2026-03-02T00:00:01"}',
             '{"riderid": 5, "lat": 1, "lon": 1, "requestTime": "2026-13-02T00:00:01"}',
             '{"riderid": 5, "lat": 1, "lon": 1, "requestTime": "2026-03-02 00:00:01"}',
             '{"riderid": 5, "lat": 1, "lon": 1, "requestTime": "2026-03-02T00:00:01"} extra',
             '[1, 2]']
    df = _msgs(spark, texts, "RIDER")
    valid = {r["kafka_offset"]: r["valid"] for r in M.decode_request_messages(df).collect()}
    assert valid == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False, 9: False}
    first = M.decode_request_messages(df).where("kafka_offset = 0").first()
    assert (first["rider_id"], first["lat"], first["lon"]) == (5, -54.5, 10.0)
    assert first["request_ts"].microsecond == 500000
    empty = spark.createDataFrame([], ENVELOPE)
    reasons = {r["kafka_offset"]: r["reason"] for r in M.quarantine_messages(df, empty).collect()}
    assert reasons[2] == "malformed" and reasons[8] == "malformed" and reasons[9] == "malformed"
    assert reasons[3] == "missing_field" and reasons[5] == "missing_field"


def test_status_requires_boolean_active(spark):
    # Payloads made up for the test.
    texts = ['{"driverid": 7, "requestTime": "2026-03-02T10:00:00", "active": true}',
             '{"driverid": 7, "requestTime": "2026-03-02T10:00:00", "active": "true"}',
             '{"driverid": 7, "requestTime": "2026-03-02T10:00:00"}']
    got = {r["kafka_offset"]: r["valid"] for r in M.decode_status_messages(_msgs(spark, texts, "DRIVER")).collect()}
    assert got == {0: True, 1: False, 2: False}


def test_message_fields_are_parsed_once_however_often_they_are_read(spark):
    # A payload made up for the test.
    text = '{"riderid": 5, "lat": -54.5, "lon": 10, "requestTime": "2026-03-02T00:00:01.5Z"}'
    near = M.valid_requests(_msgs(spark, [text], "RIDER")).where("lat > -60 AND lat < 0 AND request_ts > '2026-01-01'")
    assert near.count() == 1
    assert near._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1

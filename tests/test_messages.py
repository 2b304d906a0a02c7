"""Message validation: canonical fast path against full JSON checks, hand-made cases."""

import pytest
from pyspark.sql import functions as F

from fleetgrid.operators import messages
from tests.conftest import data_dir

TOPICS = [
    ("request_msgs", messages.classify_requests, ["request_id", "battery_id", "request_type"]),
    ("response_msgs", messages.classify_responses,
     ["request_id", "battery_id", "response_type", "original_request_type"]),
    ("action_msgs", messages.classify_actions, ["action_id", "battery_id", "action_type"]),
]


def _without_fast_path(monkeypatch):
    real = messages._base
    monkeypatch.setattr(messages, "_base", lambda msgs, fast_re=None, groups=0: real(msgs, None))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,classify,fields", TOPICS, ids=[t[0] for t in TOPICS])
def test_fast_path_agrees_with_full_checks(spark, monkeypatch, scale, table, classify, fields):
    msgs = spark.read.parquet(f"{data_dir(scale)}/{table}.parquet")
    cols = ["msg_seq", "is_heartbeat", "reason", *fields]
    fast = classify(msgs).select(*cols).toPandas().sort_values("msg_seq").reset_index(drop=True)
    _without_fast_path(monkeypatch)
    slow = classify(msgs).select(*cols).toPandas().sort_values("msg_seq").reset_index(drop=True)
    assert fast.equals(slow)


def _msgs(spark, values):
    rows = [(i, 0, 1, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_seq long, topic_partition int, run_id long, ts timestamp, value string")


def test_request_reasons(spark):
    # Made-up request messages covering each rejection reason.
    values = [
        '{"id":"r1","batteryId":"b1","requestType":"CHARGE"}',
        '{ "id": "r2", "batteryId": "b1", "requestType": "DISCHARGE" }',
        "{", "null", "[]", None,
        '{"id":"r3","batteryId":"b1","requestType":"CHARGE","extra":1}',
        '{"id":"r4","batteryId":"b1"}',
        '{"id":"r5","batteryId":"b1","requestType":"IDLE"}',
        '{"id":"r6","batteryId":"b1","requestType":"charge"}',
        '{"id":"r7","batteryId":null,"requestType":"CHARGE"}',
        '{"id":"","batteryId":"b1","requestType":"CHARGE"}',
        '{"id":7,"batteryId":"b1","requestType":"CHARGE"}',
        '{"heartbeat":true}', '{"heartbeat":1}', '{"heartbeat":false}', '{"heartbeat":0}',
        '{"heartbeat":""}', '{"heartbeat":"yes"}', '{"heartbeat":{}}', '{"heartbeat":null}',
    ]
    got = {r["msg_seq"]: (r["is_heartbeat"], r["reason"])
           for r in messages.classify_requests(_msgs(spark, values)).collect()}
    assert got[0] == (False, None)
    assert got[1] == (False, None)
    assert got[2] == (False, "not_json")
    assert got[3] == (False, "wrong_shape")
    assert got[4] == (False, "wrong_shape")
    assert got[5] == (False, "not_json")
    assert got[6] == (False, "unknown_key")
    assert got[7] == (False, "missing_field")
    for i in (8, 9, 10, 11, 12):
        assert got[i] == (False, "bad_value"), i
    assert got[13] == (True, None) and got[14] == (True, None)
    assert got[15] == (False, "unknown_key") and got[16] == (False, "unknown_key")
    assert got[17] == (False, "unknown_key")
    assert got[18] == (True, None) and got[19] == (True, None)
    assert got[20] == (False, "unknown_key")


def test_frequency_batches(spark):
    # Made-up reading batches: valid, empty, a null frequency, a bad time, a non-object element.
    ok = ('[{"timestamp":"2026-05-04T00:00:00.125Z","location":"A","voltage":230,"current":10,'
          '"frequency":49.5,"consumption":1,"production":2},'
          '{"timestamp":"2026-05-04T00:00:01Z","location":"B","frequency":50.25}]')
    values = [ok, "[]", '[{"timestamp":"2026-05-04T00:00:00Z","location":"A","frequency":null}]',
              '[{"timestamp":"2026-05-04 00:00:00","location":"A","frequency":50}]', "[1]",
              '{"heartbeat":true}', '[{"timestamp":"2026-05-04T00:00:00Z","location":"A"}]']
    rows = {r["msg_seq"]: r for r in messages.classify_frequency(_msgs(spark, values)).collect()}
    assert rows[0]["reason"] is None and rows[0]["n_readings"] == 2
    assert rows[0]["readings"][1]["voltage"] is None
    assert str(rows[0]["batch_time"]) == "2026-05-04 00:00:01"
    assert rows[1]["reason"] is None and rows[1]["n_readings"] == 0
    assert rows[2]["reason"] == "bad_value"
    assert rows[3]["reason"] == "bad_value"
    assert rows[4]["reason"] == "wrong_shape"
    assert rows[5]["is_heartbeat"]
    assert rows[6]["reason"] == "missing_field"


def test_encode_decode_round_trip(spark):
    decided = spark.createDataFrame(
        [("r1", "b1", 1, None, "CHARGE", "GRANTED"), ("r2", "b2", 1, None, None, "DENIED")],
        "request_id string, battery_id string, run_id long, ts timestamp, request_type string, "
        "response_type string")
    wire_rows = messages.encode_responses(decided)
    values = [r["value"] for r in wire_rows.orderBy("request_id").collect()]
    assert '"originalRequestType":null' in values[1]
    back = messages.decode_responses(_msgs(spark, values).withColumn("ts", F.current_timestamp()))
    got = {r["request_id"]: (r["battery_id"], r["response_type"], r["original_request_type"])
           for r in back.collect()}
    assert got == {"r1": ("b1", "GRANTED", "CHARGE"), "r2": ("b2", "DENIED", None)}

"""Battery side: staleness against a plain loop, request policy and state of charge on worked cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetgrid.operators import fleet

EPOCH = dt.datetime(2026, 5, 4)
REQ = "request_id string, battery_id string, run_id long, request_type string, ts timestamp, msg_seq long"
RESP = "request_id string, battery_id string, ts timestamp, response_type string, msg_seq long"


def _t(sec):
    return None if sec is None else EPOCH + dt.timedelta(seconds=sec)


def test_worked_case(spark):
    # One battery sends r1 at 0 s and r2 at 60 s; r1 is granted at 61 s, so it is stale.
    reqs = spark.createDataFrame([("r1", "b1", 1, "CHARGE", _t(0), 1), ("r2", "b1", 1, "CHARGE", _t(60), 2)], REQ)
    resps = spark.createDataFrame([("r1", "b1", _t(61), "GRANTED", 1)], RESP)
    rows = fleet.current_responses(resps, reqs).collect()
    assert [(r["request_id"], r["is_stale"]) for r in rows] == [("r1", True)]


def test_an_answer_addressed_to_another_battery_is_stale(spark):
    reqs = spark.createDataFrame([("r1", "b1", 1, "CHARGE", _t(0), 1)], REQ)
    resps = spark.createDataFrame([("r1", "b2", _t(1), "GRANTED", 1)], RESP)
    rows = fleet.current_responses(resps, reqs)
    assert [(r["battery_id"], r["is_stale"]) for r in rows.collect()] == [("b2", True)]


def test_staleness_matches_loop(spark):
    rng = random.Random(21)
    reqs, resps = [], []
    for i in range(400):
        battery = "hot" if rng.random() < 0.5 else f"b{rng.randrange(6)}"
        sec = None if rng.random() < 0.02 else rng.choice([rng.randrange(20_000), (rng.randrange(400)) * 50])
        reqs.append((f"r{i}", battery, 1, "CHARGE", sec, rng.randrange(50)))
    for rid, battery, _run, _typ, sec, _seq in reqs:
        if rng.random() < 0.8:
            base = sec if sec is not None else rng.randrange(20_000)
            # Mostly a short delay, sometimes minutes, sometimes a clock running behind.
            delay = rng.choice([0, 0.2, 1, 45, 50, 600, -3])
            resps.append((rid, battery, None if rng.random() < 0.02 else base + delay, "GRANTED", rng.randrange(50)))
    rdf = spark.createDataFrame([(a, b, c, d, _t(e), f) for a, b, c, d, e, f in reqs], REQ)
    sdf = spark.createDataFrame([(a, b, _t(c), d, e) for a, b, c, d, e in resps], RESP)
    got = {r["request_id"]: r["is_stale"] for r in fleet.current_responses(sdf, rdf, bucket_seconds=90).collect()}

    by_id = {r[0]: r for r in reqs}
    expected = {}
    for rid, _b, sec, _typ, _seq in resps:
        battery, req_sec = by_id[rid][1], by_id[rid][4]
        latest = None
        if sec is not None:
            for r in reqs:
                if r[1] == battery and r[4] is not None and r[4] <= sec:
                    if latest is None or (r[4], r[5]) > (latest[4], latest[5]):
                        latest = r
        expected[rid] = not (latest is not None and latest[0] == rid and req_sec is not None)
    assert got == expected


def test_request_policy_bands(spark):
    fleet_rows = spark.createDataFrame(
        [(f"b{i}", 1, soc) for i, soc in enumerate([0.1, 0.2, 0.5, 0.8, 0.9, None])],
        "battery_id string, run_id long, initial_soc double")
    runs = spark.createDataFrame([(1, 0.2, 0.8)], "run_id long, soc_low double, soc_high double")
    got = {r["battery_id"]: r for r in fleet.request_policy(fleet_rows, runs).collect()}
    assert [got[f"b{i}"]["band"] for i in range(6)] == ["below", "inside", "inside", "inside", "above", None]
    probs = [got[f"b{i}"]["charge_probability"] for i in range(5)]
    assert probs == pytest.approx([1.0, 0.0, 0.5, 1.0, 0.0], abs=1e-12)
    # Probability 0 and 1 inside the band fix the type whatever the draw.
    assert [got[f"b{i}"]["request_type"] for i in (0, 1, 3, 4)] == ["CHARGE", "DISCHARGE", "CHARGE", "DISCHARGE"]
    assert got["b2"]["request_type"] in ("CHARGE", "DISCHARGE")
    assert got["b5"]["request_type"] is None


def test_request_policy_rejects_an_empty_band(spark):
    fleet_rows = spark.createDataFrame([("b1", 1, 0.5)], "battery_id string, run_id long, initial_soc double")
    runs = spark.createDataFrame([(1, 0.8, 0.2)], "run_id long, soc_low double, soc_high double")
    with pytest.raises(Exception, match="charge band"):
        fleet.request_policy(fleet_rows, runs).collect()


def test_state_of_charge_worked_cases(spark):
    # 4000 W for 300 s is 1/3 kWh, 0.024691358 of a 13.5 kWh battery; the result is not clamped.
    acts = spark.createDataFrame(
        [("b1", 1, "CHARGE"), ("b1", 2, "CHARGE"), ("b1", 3, "DISCHARGE"), ("b2", 1, "CHARGE")],
        "battery_id string, seq long, action_type string").withColumn("ts", F.timestamp_seconds("seq"))
    acts = acts.withColumn("battery_kwh", fleet.battery_kwh(F.col("action_type"), F.lit(4000.0), F.lit(300.0)))
    fl = spark.createDataFrame([("b1", 0.6, 13.5), ("b2", 0.99, 13.5)],
                               "battery_id string, initial_soc double, capacity_kwh double")
    got = {(r["battery_id"], r["seq"]): r["soc_after"]
           for r in fleet.state_of_charge(acts, fl, "ts", ["seq"]).collect()}
    expected = {("b1", 1): 0.624691358, ("b1", 2): 0.649382716, ("b1", 3): 0.624691358, ("b2", 1): 1.014691358}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)

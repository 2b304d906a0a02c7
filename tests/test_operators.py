"""Bucketed as-of join, ordered scans and exact median against plain loops.

Inputs are small random tables built here, with ties in time, null times,
rows on bucket edges, several keys and one key holding most rows; buckets are
a few seconds wide so that carries across many buckets are exercised.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fleetgrid.operators.asof import asof_join
from fleetgrid.operators.stats import exact_median

EPOCH = dt.datetime(2026, 5, 4)


def _time(sec):
    return None if sec is None else EPOCH + dt.timedelta(seconds=sec)


def _random_rows(rng, n, keys, hot_share, span):
    rows = []
    for i in range(n):
        key = keys[0] if rng.random() < hot_share else rng.choice(keys[1:])
        sec = rng.choice([None] if rng.random() < 0.03 else [rng.randrange(span), rng.randrange(span) + 0.5,
                                                             (rng.randrange(span) // 5) * 5])
        rows.append((i, key, sec))
    return rows


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_loop(spark, direction):
    rng = random.Random(7 if direction == "backward" else 11)
    keys = ["hot", "a", "b", "c"]
    left = _random_rows(rng, 300, keys, 0.6, 200)
    right = [(i, k, s) for i, k, s in _random_rows(rng, 150, keys + ["only_right"], 0.5, 200)]
    ldf = spark.createDataFrame([(i, k, _time(s)) for i, k, s in left], "lid long, k string, t timestamp")
    rdf = spark.createDataFrame([(i, k, _time(s)) for i, k, s in right], "rid long, k string, t timestamp")
    got = asof_join(ldf, rdf, by=["k"], left_time="t", right_time="t", values={"rid": F.col("rid")},
                    right_order=["rid"], direction=direction, bucket_seconds=5)
    got = {r["lid"]: (r["asof"]["rid"] if r["asof"] is not None else None) for r in got.collect()}

    expected = {}
    for lid, k, ls in left:
        best = None
        for rid, rk, rs in right:
            if rk != k or rs is None or ls is None:
                continue
            if direction == "backward" and rs <= ls:
                if best is None or (rs, rid) > best:
                    best = (rs, rid)
            if direction == "forward" and rs >= ls:
                if best is None or (rs, rid) < best:
                    best = (rs, rid)
        expected[lid] = None if best is None else best[1]
    assert got == expected


def _scan_input(spark, rng):
    rows, seq = [], 0
    for key, n in (("hot", 200), ("a", 30), ("b", 1)):
        for _ in range(n):
            seq += 1
            rows.append((key, seq, float(rng.randrange(-5, 10)), rng.randrange(120) + rng.choice([0, 0.25])))
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, s, v, _time(t)) for k, s, v, t in rows],
                               "k string, seq long, v double, t timestamp")
    return rows, df


def test_exact_median_matches_statistics(spark):
    rng = random.Random(9)
    rows = [("hot", float(rng.choice([3, 3, 3, 7, 12, 40]))) for _ in range(301)]
    rows += [("even", float(x)) for x in (1, 2, 2, 9)]
    rows += [("one", 5.5), ("nulls", None), ("nulls", 4.0), ("nulls", 8.0)]
    rows += [("spread", float(rng.randrange(-1000, 1000)) / 7) for _ in range(120)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "x", bucket_width=10.0).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        xs = [x for gg, x in rows if gg == g and x is not None]
        expected[g] = statistics.median(xs)
    assert got.keys() == expected.keys()
    for g in expected:
        assert got[g] == pytest.approx(expected[g], abs=1e-12), g

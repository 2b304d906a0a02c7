"""What the coordinator writes, and that a later run goes on where one stopped."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from fleetgrid.config import TOPIC_TABLES
from fleetgrid.plans import coordinator, publish

from .conftest import data_dir


def test_second_run_adds_only_missing_responses(spark, tmp_path):
    whole, part, out = data_dir("sf0.001"), tmp_path / "part", str(tmp_path / "out")
    part.mkdir()
    requests = TOPIC_TABLES["requests"]
    for name in os.listdir(whole):
        if name != f"{requests}.parquet":
            (part / name).symlink_to(os.path.join(whole, name))
    # The first run sees only the requests that had arrived when it was stopped.
    messages = spark.read.parquet(f"{whole}/{requests}.parquet")
    half = messages.agg(F.percentile("msg_seq", F.lit(0.5))).first()[0]
    messages.where(F.col("msg_seq") < half).write.parquet(str(part / f"{requests}.parquet"))

    publish.publish_decisions(spark, str(part), out, version=1)
    first = {r.request_id: r.value for r in publish.read_responses(spark, out).collect()}
    publish.publish_decisions(spark, whole, out, version=2)
    publish.publish_decisions(spark, whole, out, version=3)
    rows = publish.read_responses(spark, out).collect()

    expected = {r.request_id: r for r in coordinator.decisions(spark, whole).collect()}
    assert 0 < len(first) < len(expected)
    assert sorted(r.request_id for r in rows) == sorted(expected)
    for r in rows:
        e = expected[r.request_id]
        assert first.get(r.request_id, r.value) == r.value
        assert json.loads(r.value) == {"id": e.request_id, "batteryId": e.battery_id, "responseType": e.response_type,
                                       "originalRequestType": e.request_type}

    counted = spark.read.parquet(f"{out}/summaries/version=3").selectExpr(
        "sum(approved_charge + denied_charge + approved_discharge + denied_discharge)").first()[0]
    assert counted == sum(r.request_type is not None for r in rows)
    points = [(r.tags["run_id"], r.ts, r.fields["frequency"])
              for r in spark.read.parquet(f"{out}/points/version=3").collect()]
    for r in spark.read.parquet(f"{out}/latest_frequency/version=3").collect():
        own = [p for p in points if p[0] == str(r.run_id)]
        assert r["at"] == max(p[1] for p in own)
        assert (str(r.run_id), r["at"], r.value) in own

"""Coordinator jobs against their reference SQL at sf0.01."""

import pytest

from fleetgrid.plans import coordinator
from tests.conftest import assert_same_rows

CASES = [
    ("coordinator_job", coordinator.coordinator_job, coordinator.COORDINATOR_JOB_SQL, ["request_id"]),
    ("frequency_asof", coordinator.frequency_asof, coordinator.FREQUENCY_ASOF_SQL, ["request_id"]),
    ("decision_window_counts", coordinator.decision_window_counts,
     coordinator.DECISION_WINDOW_COUNTS_SQL, ["run_id", "window_start"]),
    ("system_frequency", coordinator.system_frequency, coordinator.SYSTEM_FREQUENCY_SQL, ["msg_seq"]),
    ("response_window_counts", coordinator.response_window_counts,
     coordinator.RESPONSE_WINDOW_COUNTS_SQL, ["run_id", "window_start"]),
    ("action_window_counts", coordinator.action_window_counts,
     coordinator.ACTION_WINDOW_COUNTS_SQL, ["run_id", "window_start"]),
    ("frequency_stats", coordinator.frequency_stats, coordinator.FREQUENCY_STATS_SQL, ["run_id"]),
    ("hourly_grant_mix", coordinator.hourly_grant_mix, coordinator.HOURLY_GRANT_MIX_SQL,
     ["run_id", "hour", "request_type"]),
    ("tick_gaps", coordinator.tick_gaps, coordinator.TICK_GAPS_SQL, ["run_id", "gap_start"]),
    ("rolling_frequency_mean", coordinator.rolling_frequency_mean,
     coordinator.ROLLING_FREQUENCY_MEAN_SQL, ["msg_seq"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, job, sql, key):
    actual = job(spark, sf001).toPandas()
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected, key)


def test_grant_rule_worked_cases(spark):
    from pyspark.sql import functions as F

    from fleetgrid.operators import coordination
    rows = [(hz, t) for hz in (49.999, 50.0, 50.001) for t in ("CHARGE", "DISCHARGE")]
    df = spark.createDataFrame(rows, "frequency double, request_type string")
    got = {(r["frequency"], r["request_type"]): r["g"] for r in df.select(
        "frequency", "request_type",
        coordination.grant(F.col("request_type"), F.col("frequency"), F.lit(50.0)).alias("g")).collect()}
    # Charging is granted below nominal; exactly nominal grants a discharge.
    assert got == {(49.999, "CHARGE"): "GRANTED", (49.999, "DISCHARGE"): "DENIED",
                   (50.0, "CHARGE"): "DENIED", (50.0, "DISCHARGE"): "GRANTED",
                   (50.001, "CHARGE"): "DENIED", (50.001, "DISCHARGE"): "GRANTED"}

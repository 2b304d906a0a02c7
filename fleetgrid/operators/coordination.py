"""The coordinator: system frequency, frequency in force, grant rule, summaries.

Decision rule (kept exactly as the coordination scheme defines it, including
its direction): a CHARGE request is granted when the frequency is below
nominal, a DISCHARGE request when it is at or above nominal.  In this scheme
discharging lowers the simulated frequency, so the two reversed conventions
together still steer the grid toward nominal; never flip only one of them.
Exactly nominal grants DISCHARGE; there is no dead band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.config import ASOF_BUCKET_SECONDS, NOMINAL_HZ, SUMMARY_WINDOW
from fleetgrid.operators.asof import asof_join


def _epoch():
    return F.timestamp_seconds(F.lit(0))


def system_frequency(batches: DataFrame) -> DataFrame:
    """Unweighted mean frequency of each decoded batch, stamped with its latest reading.

    Computed inside the row (array aggregate), no shuffle.  An empty batch
    gives frequency 0.0 at the epoch with n_readings 0; consumers that pick a
    frequency in force skip such rows.
    """
    total = F.aggregate("readings", F.lit(0.0), lambda acc, r: acc + r["frequency"])
    n = F.col("n_readings")
    return batches.select(
        "msg_seq", "run_id", F.col("n_readings").cast("int").alias("n_readings"),
        F.when(n > 0, total / n).otherwise(F.lit(0.0)).alias("frequency"),
        F.when(n > 0, F.col("batch_time")).otherwise(_epoch()).alias("sys_ts"))


def non_empty(sysfreq: DataFrame) -> DataFrame:
    return sysfreq.where(F.col("n_readings") > 0)


def frequency_asof(requests: DataFrame, sysfreq: DataFrame, default_hz: float = NOMINAL_HZ,
                   bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Attach the system frequency in force at each request, per run.

    The batch in force is the run's non-empty batch with the latest sys_ts at
    or before the request ts (equal times count; among equal sys_ts the larger
    msg_seq).  Without one the frequency is ``default_hz`` and
    ``source_msg_seq`` is null.
    """
    batches = non_empty(sysfreq)
    joined = asof_join(
        requests, batches, by=["run_id"], left_time="ts", right_time="sys_ts",
        values={"frequency": F.col("frequency"), "msg_seq": F.col("msg_seq")},
        right_order=["msg_seq"], bucket_seconds=bucket_seconds, result="_f")
    return (joined
            .withColumn("frequency", F.coalesce(F.col("_f")["frequency"], F.lit(default_hz)))
            .withColumn("source_msg_seq", F.col("_f")["msg_seq"])
            .drop("_f"))


def grant(request_type: Column, frequency: Column, nominal: Column) -> Column:
    """GRANTED or DENIED; a null or unknown request type is denied."""
    ok = ((request_type == F.lit("CHARGE")) & (frequency < nominal)) | (
        (request_type == F.lit("DISCHARGE")) & (frequency >= nominal))
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("GRANTED")).otherwise(F.lit("DENIED"))


def decide(requests_with_frequency: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Apply the grant rule with each run's nominal frequency (50 Hz if unknown).

    ``runs`` is one row per run, so the join is many-to-one and Spark
    broadcasts it when its size allows.
    """
    df = requests_with_frequency
    if runs is not None:
        df = df.join(runs.select("run_id", F.col("nominal_hz").alias("_nominal")), "run_id", "left")
    else:
        df = df.withColumn("_nominal", F.lit(None).cast("double"))
    nominal = F.coalesce(F.col("_nominal"), F.lit(NOMINAL_HZ))
    return df.withColumn("response_type", grant(F.col("request_type"), F.col("frequency"), nominal)) \
        .drop("_nominal")


def coordinate(requests: DataFrame, sysfreq: DataFrame, runs: DataFrame | None,
               bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Decided responses: request fields, frequency in force and response type."""
    withf = frequency_asof(requests, sysfreq, bucket_seconds=bucket_seconds)
    return decide(withf, runs).select(
        "request_id", "battery_id", "run_id", "ts", "request_type",
        F.col("frequency").alias("frequency_hz"), "response_type")


def _window(ts: str, width: str) -> Column:
    return F.window(ts, width)


def response_counts(responses: DataFrame, width: str = SUMMARY_WINDOW,
                    type_col: str = "original_request_type", keys: list[str] | None = None,
                    with_total: bool = True) -> DataFrame:
    """Granted and denied charge and discharge per key and tumbling window.

    Windows are aligned to the epoch; empty windows give no row.  Rows whose
    request type is null count only in ``total``.
    """
    keys = keys if keys is not None else ["run_id"]
    g, t = F.col("response_type"), F.col(type_col)
    aggs = [
        F.count_if((g == "GRANTED") & (t == "CHARGE")).alias("approved_charge"),
        F.count_if((g == "DENIED") & (t == "CHARGE")).alias("denied_charge"),
        F.count_if((g == "GRANTED") & (t == "DISCHARGE")).alias("approved_discharge"),
        F.count_if((g == "DENIED") & (t == "DISCHARGE")).alias("denied_discharge"),
    ]
    if with_total:
        aggs.append(F.count(F.lit(1)).alias("total"))
    out = responses.groupBy(*keys, _window("ts", width).alias("w")).agg(*aggs)
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "approved_charge", "denied_charge", "approved_discharge", "denied_discharge",
                      *(["total"] if with_total else []))


def action_counts(actions: DataFrame, width: str = SUMMARY_WINDOW,
                  keys: list[str] | None = None) -> DataFrame:
    """Charge and discharge actions per key and tumbling window."""
    keys = keys if keys is not None else ["run_id"]
    t = F.col("action_type")
    out = actions.groupBy(*keys, _window("ts", width).alias("w")).agg(
        F.count_if(t == "CHARGE").alias("charge_actions"),
        F.count_if(t == "DISCHARGE").alias("discharge_actions"))
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "charge_actions", "discharge_actions")


def latest_frequency(sysfreq: DataFrame) -> DataFrame:
    """Per run, the non-empty batch with the latest sys_ts (ties: larger msg_seq)."""
    best = F.max_by(F.struct("frequency", "sys_ts"), F.struct("sys_ts", "msg_seq")).alias("_b")
    return (non_empty(sysfreq).groupBy("run_id").agg(best)
            .select("run_id", F.lit("frequency").alias("key"), F.col("_b.frequency").alias("value"),
                    F.col("_b.sys_ts").alias("at")))

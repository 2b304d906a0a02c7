"""Write what the coordinator publishes: responses, latest frequencies, summaries and metrics.

Responses are messages: once written they stand, and a later run adds only those
of requests without one.  The other tables describe the state at a run and are
written as a new ``version`` each time, so nothing is ever replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import coordination, messages
from fleetgrid.plans import common, coordinator

RESPONSE_SCHEMA = ("request_id string, run_id bigint, ts timestamp, request_type string, response_type string, "
                   "value string")


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The responses written so far; ``value`` is the wire JSON."""
    try:
        return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{out_dir.rstrip('/')}/responses")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RESPONSE_SCHEMA)


def frequency_points(sysfreq: DataFrame) -> DataFrame:
    """The system frequency of every non-empty batch as time-series points."""
    return coordination.non_empty(sysfreq).select(
        F.lit("frequency").alias("measurement"), F.col("sys_ts").alias("ts"),
        F.create_map(F.lit("run_id"), F.col("run_id").cast("string")).alias("tags"),
        F.create_map(F.lit("frequency"), F.col("frequency")).alias("fields"))


def frequency_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The system frequency series of all runs; ``state.append_points`` stores it beside the other series."""
    return frequency_points(common.sysfreq(spark, data_dir))


def publish_decisions(spark: SparkSession, data_dir: str, out_dir: str, version: int) -> None:
    """Decide all requests that have no response yet and write the coordinator's outputs.

    Under ``out_dir``: ``responses`` (added to), and in a folder for ``version``
    ``summaries`` (decisions per run and 5 seconds), ``latest_frequency`` (per
    run) and ``points`` (the frequency series).  After a stop, run again with
    a new version: responses that were written are neither lost nor repeated.
    """
    base = out_dir.rstrip("/")
    sysfreq = common.sysfreq(spark, data_dir).persist()  # a row for each batch, used three times
    try:
        new = coordinator.decisions(spark, data_dir).join(
            read_responses(spark, base).select("request_id"), "request_id", "left_anti")
        messages.encode_responses(new, keep=("request_type", "response_type")).write.mode("append").parquet(
            f"{base}/responses")
        snapshots = {
            "summaries": coordination.response_counts(read_responses(spark, base), type_col="request_type",
                                                      with_total=False),
            "latest_frequency": coordination.latest_frequency(sysfreq),
            "points": frequency_points(sysfreq),
        }
        for name, frame in snapshots.items():
            frame.write.parquet(f"{base}/{name}/version={version}")
    finally:
        sysfreq.unpersist()

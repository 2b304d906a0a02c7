"""Landing jobs for the four topics: heartbeats, validation, quarantine, copies.

Topic names in reports are ``frequency``, ``requests``, ``responses`` and
``actions``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.config import TOPIC_TABLES
from fleetgrid.operators import messages
from fleetgrid.operators.scans import max_before
from fleetgrid.plans import common
from fleetgrid.sources import tables

# Offsets per bucket when scanning a partition in offset order.
OFFSET_BUCKET = 1 << 20

_GROUP_KEYS = {
    "frequency": ["run_id", "ts", "value"],
    "requests": ["request_id"],
    "responses": ["request_id"],
    "actions": ["run_id", "ts", "value"],
}


def _topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: tables.read_messages(spark, data_dir, name) for t, name in TOPIC_TABLES.items()}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def drop_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-heartbeat message of the four topics, undecodable ones included."""
    return _union([
        messages.drop_heartbeats(m).select(F.lit(t).alias("topic"), "msg_seq", "run_id", "ts", "value")
        for t, m in _topics(spark, data_dir).items()])


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests, one per request id."""
    return common.requests(spark, data_dir)


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid responses, first copy per request id."""
    return common.responses(spark, data_dir)


def decode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid action reports, exact redeliveries once."""
    return common.actions(spark, data_dir).select("msg_seq", "battery_id", "action_type", "run_id", "ts")


def decode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reading batches with typed readings, redeliveries once."""
    return common.batches(spark, data_dir)


def _classified(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: messages.CLASSIFIERS[t](m) for t, m in _topics(spark, data_dir).items()}


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are neither heartbeats nor valid, each with its first failed check."""
    return _union([
        messages.rejected(c).select(F.lit(t).alias("topic"), "msg_seq", "run_id", "ts", "value", "reason")
        for t, c in _classified(spark, data_dir).items()])


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic, run and reason, with the smallest offset as example."""
    return quarantine_messages(spark, data_dir).groupBy("topic", "run_id", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.min("msg_seq").alias("first_msg_seq"))


def _marked(topic: str, classified: DataFrame) -> DataFrame:
    """Each message with status heartbeat, rejected, duplicate or accepted.

    A valid message is accepted when it is the earliest copy of its group
    (requests and responses by id; readings and actions by run, time and text).
    """
    key = _GROUP_KEYS[topic]
    ok = ~F.col("is_heartbeat") & F.col("reason").isNull()
    w = Window.partitionBy(*key).orderBy("ts", "msg_seq")
    good = classified.where(ok).withColumn(
        "status", F.when(F.row_number().over(w) == 1, "accepted").otherwise("duplicate"))
    other = classified.where(~ok).withColumn(
        "status", F.when(F.col("is_heartbeat"), "heartbeat").otherwise("rejected"))
    return good.unionByName(other)


def topic_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received, heartbeats, rejected, duplicates and accepted per topic and run."""
    frames = []
    for t, c in _classified(spark, data_dir).items():
        m = _marked(t, c)
        s = F.col("status")
        frames.append(m.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("received"), F.count_if(s == "heartbeat").alias("heartbeats"),
            F.count_if(s == "rejected").alias("rejected"), F.count_if(s == "duplicate").alias("duplicates"),
            F.count_if(s == "accepted").alias("accepted")).withColumn("topic", F.lit(t)))
    return _union(frames).select("topic", "run_id", "received", "heartbeats", "rejected",
                                 "duplicates", "accepted")


def land_topics(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write one typed table per topic and a quarantine table under ``out_dir``.

    Tables are overwritten as a whole, so rerunning over the same input
    leaves every table unchanged.  Returns the written paths.
    """
    paths = {}
    typed = {
        "frequency": common.batches(spark, data_dir),
        "requests": common.requests(spark, data_dir),
        "responses": common.responses(spark, data_dir),
        "actions": common.actions(spark, data_dir),
    }
    for t, df in typed.items():
        paths[t] = f"{out_dir.rstrip('/')}/{t}"
        df.write.mode("overwrite").partitionBy("run_id").parquet(paths[t])
    paths["quarantine"] = f"{out_dir.rstrip('/')}/quarantine"
    quarantine_messages(spark, data_dir).write.mode("overwrite").partitionBy("topic").parquet(
        paths["quarantine"])
    return paths


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each topic redelivered a valid message per run, and how far apart copies arrived."""
    frames = []
    for t, c in _classified(spark, data_dir).items():
        key = _GROUP_KEYS[t]
        groups = messages.valid(c).groupBy(*key).agg(
            F.min(F.struct("ts", "msg_seq", "run_id")).alias("first"),
            F.count(F.lit(1)).alias("n"), (F.max("msg_seq") - F.min("msg_seq")).alias("gap"))
        frames.append(groups.groupBy(F.col("first.run_id").alias("run_id")).agg(
            F.count(F.lit(1)).alias("groups"), F.count_if(F.col("n") > 1).alias("redelivered_groups"),
            F.sum(F.col("n") - 1).alias("extra_copies"),
            F.max(F.when(F.col("n") > 1, F.col("gap"))).alias("max_offset_gap"))
            .withColumn("topic", F.lit(t)))
    return _union(frames).select("topic", "run_id", "groups", "redelivered_groups",
                                 F.col("extra_copies").cast("long").alias("extra_copies"), "max_offset_gap")


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived after a later-stamped message of their partition, per topic and run."""
    frames = []
    for t, m in _topics(spark, data_dir).items():
        rows = m.select("topic_partition", "msg_seq", "run_id", F.unix_micros("ts").alias("t_us"))
        scanned = max_before(rows, ["topic_partition"], "msg_seq", "t_us", "prev_max", OFFSET_BUCKET)
        late_s = F.greatest(F.col("prev_max") - F.col("t_us"), F.lit(0)) / F.lit(1e6)
        frames.append(scanned.withColumn("lateness_s", F.coalesce(late_s, F.lit(0.0)))
                      .groupBy("run_id").agg(
                          F.count(F.lit(1)).alias("messages"),
                          F.count_if(F.col("lateness_s") > 1).alias("late"),
                          F.max("lateness_s").alias("max_lateness_s"),
                          F.count_if(F.col("lateness_s") > 600).alias("late_over_10_min"))
                      .withColumn("topic", F.lit(t)))
    return _union(frames).select("topic", "run_id", "messages", "late", "max_lateness_s", "late_over_10_min")


def encode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided responses as wire JSON, null fields written as null."""
    from fleetgrid.plans.coordinator import decisions
    return messages.encode_responses(decisions(spark, data_dir))


def explode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading of every kept batch, with its position."""
    return messages.explode_readings(common.batches(spark, data_dir))


def restamp_readings(spark: SparkSession, data_dir: str, overwrite: bool = True) -> DataFrame:
    """Readings stamped with the publish time (or only filled where their own time is missing)."""
    return messages.restamp_readings(tables.read_messages(spark, data_dir, "freq_msgs"), overwrite)

"""Continuous jobs with tables as state: each defines how one micro-batch updates them and emits rows.

Every job emits a row once, when it can no longer change: when the watermark
of the topics it depends on has passed the row's time.  The watermark of a
topic is the largest ``ts`` delivered in earlier micro-batches minus the
allowed lateness; anything older is dropped and listed by the runner.  When
the stream is closed, everything still pending is emitted.

The jobs reuse the batch operators, so the final output of a stream equals
the matching batch job over the messages that were not dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.config import NOMINAL_HZ, SUMMARY_WINDOW
from fleetgrid.operators import coordination, messages
from fleetgrid.plans.state import REGISTER_SCHEMA, merge_register
from fleetgrid.sources import tables
from fleetgrid.streaming.runner import Batch, Runner

FREQ_STATE = "msg_seq bigint, run_id bigint, n_readings int, frequency double, sys_ts timestamp"

DECISION_SCHEMA = ("request_id string, battery_id string, run_id bigint, ts timestamp, request_type string, "
                   "frequency_hz double, response_type string")


def _first_per_id(rows: DataFrame, cols: list[str]) -> DataFrame:
    return messages.first_per_id(rows, "request_id", [c for c in cols if c not in ("request_id", "ts", "msg_seq")])


# -- coordinator ------------------------------------------------------------


def immediate_coordinator_step(runs: DataFrame):
    """Answer each new request at once from the latest frequency seen so far.

    No waiting for late readings: a request is decided in the micro-batch
    that delivers it, against every batch received up to and including that
    micro-batch.  Each request id is answered once.
    """
    def step(b: Batch) -> DataFrame:
        r = b.runner
        new_f = coordination.non_empty(coordination.system_frequency(
            messages.decode_frequency(b.topic("frequency"))))
        seen = r.read_state("latest", FREQ_STATE, b.batch_id).unionByName(new_f)
        latest = seen.groupBy("run_id").agg(F.max_by(F.struct(*seen.columns), F.struct("sys_ts", "msg_seq"))
                                            .alias("s")).select("s.*")
        answered = r.read_all("answered", "request_id string", b.batch_id)
        reqs = messages.decode_requests(b.topic("requests")).join(answered, "request_id", "left_anti")
        withf = reqs.join(latest.select("run_id", F.col("frequency").alias("_f")), "run_id", "left") \
            .withColumn("frequency", F.coalesce("_f", F.lit(NOMINAL_HZ))).drop("_f")
        out = coordination.decide(withf, runs).select(
            "request_id", "battery_id", "run_id", "ts", "request_type",
            F.col("frequency").alias("frequency_hz"), "response_type")
        r.write_state("latest", latest, b.batch_id)
        r.append_state("answered", reqs.select("request_id"), b.batch_id)
        return out
    return step


# -- topic landing ------------------------------------------------------------

_KEYS = {"frequency": ["run_id", "ts", "_h"], "requests": ["request_id"], "responses": ["request_id"],
         "actions": ["run_id", "ts", "_h"]}


def ingest_step(b: Batch) -> DataFrame:
    """Classify every message; a valid message is accepted unless an earlier
    message of its topic was a copy of it.  Returns one status row per message.

    Typed accepted rows and rejected messages are appended to per-topic
    tables beside the output; the copy keys seen so far are kept as
    append-only state.
    """
    r = b.runner
    frames = []
    for topic, classify in messages.CLASSIFIERS.items():
        c = classify(b.topic(topic)).withColumn("_h", F.sha2(F.col("value"), 256))
        key = _KEYS[topic]
        ok = ~F.col("is_heartbeat") & F.col("reason").isNull()
        valid = c.where(ok)
        seen = r.read_all(f"seen_{topic}", ", ".join(
            f"{k} {'timestamp' if k == 'ts' else 'bigint' if k == 'run_id' else 'string'}" for k in key), b.batch_id)
        firsts = valid.groupBy(*key).agg(F.min(F.struct("ts", "msg_seq")).alias("_f")).join(seen, key, "left_anti")
        accepted = valid.join(firsts.select(*key, F.col("_f.msg_seq").alias("msg_seq")), [*key, "msg_seq"],
                              "left_semi")
        r.append_state(f"seen_{topic}", firsts.select(*key), b.batch_id)
        r.append_table(f"typed_{topic}", accepted.drop("is_heartbeat", "reason", "_h", "value"), b.batch_id)
        r.append_table("quarantine", messages.rejected(c).select(
            F.lit(topic).alias("topic"), "msg_seq", "run_id", "ts", "value", "reason"), b.batch_id)
        status = (F.when(F.col("is_heartbeat"), "heartbeat").when(F.col("reason").isNotNull(), "rejected")
                  .when(F.col("_acc").isNotNull(), "accepted").otherwise("duplicate"))
        marked = c.join(accepted.select("msg_seq", F.lit(True).alias("_acc")), "msg_seq", "left")
        frames.append(marked.select(F.lit(topic).alias("topic"), "msg_seq", "run_id", status.alias("status")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_counts(status: DataFrame) -> DataFrame:
    s = F.col("status")
    return status.groupBy("topic", "run_id").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(s == "heartbeat").alias("heartbeats"),
        F.count_if(s == "rejected").alias("rejected"), F.count_if(s == "duplicate").alias("duplicates"),
        F.count_if(s == "accepted").alias("accepted"))


# -- latest-value register ----------------------------------------------------

def latest_state_step(inertia_row: DataFrame):
    """Upsert the latest frequency per run (and the latest DK2 inertia) after
    every micro-batch; the register is written as a snapshot per batch id."""
    def step(b: Batch) -> DataFrame:
        r = b.runner
        f = coordination.latest_frequency(coordination.system_frequency(
            messages.decode_frequency(b.topic("frequency"))))
        reg = r.read_state("register", REGISTER_SCHEMA, b.batch_id)
        merged = merge_register(reg, f.unionByName(inertia_row))
        r.write_state("register", merged, b.batch_id)
        return None
    return step


# -- entry points over a data folder -----------------------------------------

def _runner(spark: SparkSession, name: str, topics: dict[str, str], step, out_dir, lateness, schema) -> Runner:
    return Runner(spark, name, topics, step, out_dir=out_dir, lateness=lateness, output_schema=schema)


def stream_coordinator_immediate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Low-latency coordinator answering from the latest frequency seen so far."""
    runs = tables.run_settings(tables.read_runs(spark, data_dir))
    run = _runner(spark, "coordinator-immediate", {"frequency": "freq_msgs", "requests": "request_msgs"},
                  immediate_coordinator_step(runs), out_dir, None, DECISION_SCHEMA)
    return run.run(data_dir, files_per_batch).output()


def stream_topic_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Continuous landing of the four topics; returns counts per topic and run."""
    topics = {"frequency": "freq_msgs", "requests": "request_msgs", "responses": "response_msgs",
              "actions": "action_msgs"}
    run = _runner(spark, "topic-ingest", topics, ingest_step, out_dir, None,
                  "topic string, msg_seq bigint, run_id bigint, status string")
    return ingest_counts(run.run(data_dir, files_per_batch).output())


def stream_latest_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Continuously upserted register of the latest frequency per run and DK2 inertia."""
    from fleetgrid.plans.grid import latest_inertia
    run = _runner(spark, "latest-state", {"frequency": "freq_msgs"}, latest_state_step(latest_inertia(spark, data_dir)),
                  out_dir, None, None)
    run.run(data_dir, files_per_batch, close=False)
    return run.read_state("register", REGISTER_SCHEMA, 1 << 62)


def stream_processing_time_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Response counts per 5-second window of the job's own wall clock.

    Windows are cut on the processing time at which each response is read,
    as a coordinator stamping summaries with its clock would; results depend
    on when the stream runs.
    """
    run = Runner(spark, "processing-time-summary", {"responses": "response_msgs"}, lambda b: None,
                 out_dir=out_dir)
    valid = messages.valid(messages.classify_responses(
        run.stream(data_dir).where(F.col("topic") == "responses").drop("topic")))
    stamped = valid.withColumn("proc_ts", F.current_timestamp())
    counts = (stamped.withWatermark("proc_ts", "0 seconds")
              .groupBy(F.window("proc_ts", SUMMARY_WINDOW).alias("w")).agg(
                  F.count_if((F.col("response_type") == "GRANTED") & (F.col("original_request_type") == "CHARGE"))
                  .alias("approved_charge"),
                  F.count_if((F.col("response_type") == "DENIED") & (F.col("original_request_type") == "CHARGE"))
                  .alias("denied_charge"),
                  F.count_if((F.col("response_type") == "GRANTED") & (F.col("original_request_type") == "DISCHARGE"))
                  .alias("approved_discharge"),
                  F.count_if((F.col("response_type") == "DENIED") & (F.col("original_request_type") == "DISCHARGE"))
                  .alias("denied_discharge"),
                  F.count(F.lit(1)).alias("total"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "approved_charge", "denied_charge", "approved_discharge", "denied_discharge", "total"))
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", run.path("checkpoint"))
         .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(run.path("output", f"batch={bid}")))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    updates = run.output()
    return updates.groupBy("window_start", "window_end").agg(
        *[F.max_by(c, F.col("total")).alias(c) for c in
          ("approved_charge", "denied_charge", "approved_discharge", "denied_discharge", "total")])

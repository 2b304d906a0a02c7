"""Streams equal batch jobs over the messages they did not drop, across
several micro-batches and a restart from the checkpoint."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetgrid.operators import messages
from fleetgrid.plans import ingest
from fleetgrid.streaming import jobs
from fleetgrid.streaming.runner import Runner
from tests.conftest import assert_same_rows, data_dir

TOPIC_TABLES = {"frequency": "freq_msgs", "requests": "request_msgs", "responses": "response_msgs",
                "actions": "action_msgs"}


def _split(src: str, dst: str, table: str, parts: int, start: int, stop: int) -> None:
    """Write chunks start..stop-1 of a topic table, in offset order, as separate files."""
    pdf = pd.read_parquet(f"{src}/{table}.parquet")
    pdf = pdf.sort_values("msg_seq" if "msg_seq" in pdf.columns else ["timestamp", "position"])
    chunks = np.array_split(pdf, parts)
    for i in range(start, stop):
        path = f"{dst}/{table}-{i}.parquet"
        chunks[i].to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _undropped(spark, src: str, dst: str, runner: Runner, tables: list[str]) -> None:
    dropped = runner.dropped()
    for topic, table in TOPIC_TABLES.items():
        if table not in tables:
            continue
        keep = spark.read.parquet(f"{src}/{table}.parquet").join(
            dropped.where(F.col("topic") == topic).select("msg_seq"), "msg_seq", "left_anti")
        keep.write.mode("overwrite").parquet(f"{dst}/{table}.parquet")
    spark.read.parquet(f"{src}/grid_runs.parquet").write.mode("overwrite").parquet(f"{dst}/grid_runs.parquet")


def _run_in_two_parts(spark, name, topics, step, tables, schema, parts=4):
    src = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="fleetgrid-feed-")
    out = tempfile.mkdtemp(prefix="fleetgrid-out-")
    for t in tables:
        _split(src, feed, t, parts, 0, parts // 2)
    Runner(spark, name, topics, step, out_dir=out, output_schema=schema).run(feed, files_per_batch=1, close=False)
    for t in tables:
        _split(src, feed, t, parts, parts // 2, parts)
    runner = Runner(spark, name, topics, step, out_dir=out, output_schema=schema)
    runner.run(feed, files_per_batch=1, close=True)
    return src, runner


def test_ingest_stream_counts_equal_batch(spark):
    tables = list(TOPIC_TABLES.values())
    src, runner = _run_in_two_parts(spark, "topic-ingest", TOPIC_TABLES, jobs.ingest_step, tables,
                                    "topic string, msg_seq bigint, run_id bigint, status string")
    actual = jobs.ingest_counts(runner.output()).toPandas()
    expected = ingest.topic_ingest_job(spark, src).toPandas()
    assert_same_rows(actual, expected, ["topic", "run_id"])


def test_topics_stored_as_folders_of_files_are_read_whole(spark):
    feed = tempfile.mkdtemp(prefix="fleetgrid-feed-")
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/response_msgs.parquet")
    stored.repartition(3).write.parquet(f"{feed}/response_msgs.parquet")
    counted = jobs.stream_processing_time_summary(spark, feed).agg(F.sum("total")).first()[0]
    assert counted == messages.valid(messages.classify_responses(stored)).count() > 0

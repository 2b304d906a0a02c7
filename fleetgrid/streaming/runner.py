"""Event-time micro-batch runner for the continuous jobs.

Each continuous job reads one or more message topics as a stream and handles
every micro-batch in ``foreachBatch``:

1. **Lateness.**  Per topic, a message is late when its ``ts`` is more than
   ``lateness`` before the largest ``ts`` of that topic delivered in an
   *earlier* micro-batch.  Late messages are written to the ``dropped``
   table (topic, msg_seq, ...) and take no further part.
2. **State.**  The job folds the on-time rows into its state, a set of
   Parquet snapshots written under ``<out>/state/<name>/batch=<id>``.  A
   micro-batch reads the newest snapshot of an earlier batch, so re-running
   a batch after a failure rewrites the same snapshot.
3. **Output.**  Rows that became final are appended to ``<out>/output``,
   one ``batch=<id>`` folder per batch written in overwrite mode, so a
   retried batch replaces its own rows and never duplicates them.

Offsets live in the Structured Streaming checkpoint under ``<out>/checkpoint``;
with the idempotent writes above, a restart from it loses or repeats nothing.
When the input is exhausted, :meth:`Runner.close` runs one last pass with an
infinite watermark so that everything still pending is emitted.

All state and outputs are plain DataFrames processed by the same operators as
the batch jobs, so the final output of a stream equals the batch job over the
messages that were not dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.session import checkpoint_dir

MESSAGE_SCHEMA = "msg_seq bigint, topic_partition int, run_id bigint, ts timestamp, value string"
MARKS_SCHEMA = "topic string, max_ts timestamp"
DROPPED_SCHEMA = "topic string, msg_seq bigint, run_id bigint, ts timestamp, value string"

# The end of time, used as the watermark of the closing pass.
FAR_FUTURE = "9999-12-31 23:59:59"


def topic_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Messages of one topic table as a stream of new Parquet files in ``folder``.

    Files named ``<table>.parquet`` or ``<table>-*.parquet`` are picked up, and
    the files inside folders of such names, as Spark writes them.  A Kafka
    topic can be read instead with ``spark.readStream.format("kafka")`` and the
    same five columns.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


@dataclass
class Batch:
    """What a job sees of one micro-batch."""

    spark: SparkSession
    batch_id: int
    rows: DataFrame                 # on-time rows of every topic, with a ``topic`` column
    watermarks: dict[str, object]   # per-topic watermark (timestamp literal) after this batch
    closing: bool = False
    runner: "Runner" = None
    # Per topic, what a later batch takes as late is older than this; closing does not move it.
    late_before: dict[str, object] = field(default_factory=dict)
    kept: list[DataFrame] = field(default_factory=list)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Cache a frame until the micro-batch is done."""
        self.kept.append(frame.cache())
        return self.kept[-1]

    def topic(self, name: str) -> DataFrame:
        return self.rows.where(F.col("topic") == name).drop("topic")


@dataclass
class Runner:
    """Drives one continuous job over a folder of topic tables."""

    spark: SparkSession
    name: str
    topics: dict[str, object]                  # topic name -> table name, or a callable
                                               # (folder, files_per_batch) -> stream of the five columns
    handle: Callable[[Batch], DataFrame | None]
    out_dir: str | None = None
    lateness: str | None = "10 minutes"     # None: never drop
    output_schema: str | None = None
    never_late: tuple[str, ...] = ()        # topics whose rows are kept however old they are
    state_names: list[str] = field(default_factory=list)

    def __post_init__(self):
        if self.out_dir is None:
            self.out_dir = f"{checkpoint_dir(self.spark).rstrip('/')}/{self.name}-{uuid.uuid4().hex[:12]}"
        self.out_dir = self.out_dir.rstrip("/")
        self._last_batch = -1

    # -- storage helpers ---------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.out_dir, *parts])

    def read_state(self, name: str, schema: str, before: int) -> DataFrame:
        """State ``name`` as the last complete batch earlier than ``before`` left it.

        Every batch writes all its states and then the marks, so the newest
        marks name that batch.  Its snapshot may be empty.
        """
        try:
            snaps = self.spark.read.schema(schema + ", batch bigint").parquet(self.path("state", name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        last = self._committed_batches(before)
        return snaps.where(F.col("batch") == last).drop("batch")

    def write_state(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write this batch's snapshot into its own ``batch=<id>`` folder.

        Writing the folder directly (rather than a dynamic partition
        overwrite of the whole dataset) keeps the write away from the files
        the same job may still be reading, and rewriting it on a retry is
        idempotent.
        """
        df.write.mode("overwrite").parquet(self.path("state", name, f"batch={batch_id}"))

    def append_state(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Add this batch's rows to an append-only state (e.g. ids already seen)."""
        self.write_state(name, df, batch_id)

    def read_all(self, name: str, schema: str, before: int) -> DataFrame:
        """All rows of an append-only state written by batches earlier than ``before``."""
        try:
            snaps = self.spark.read.schema(schema + ", batch bigint").parquet(self.path("state", name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return snaps.where(F.col("batch") < before).drop("batch")

    def append_table(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append this batch's rows to a side table (typed topics, quarantine)."""
        self._append(table, df, batch_id)

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table)).drop("batch")

    def _append(self, table: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(table, f"batch={batch_id}"))

    # -- one micro-batch ---------------------------------------------------
    def process(self, raw: DataFrame, batch_id: int, closing: bool = False) -> None:
        spark = self.spark
        marks = self.read_state("marks", MARKS_SCHEMA, batch_id)
        delay = F.expr(f"INTERVAL {self.lateness or '0 seconds'}")
        # marks holds one row per topic, so the broadcast is bounded by the topic count.
        rows = raw.join(F.broadcast(marks), "topic", "left")
        late = F.col("max_ts").isNotNull() & (F.col("ts") < F.col("max_ts") - delay)
        late &= ~F.col("topic").isin(*self.never_late)
        if self.lateness is None:
            late = F.lit(False)
        rows = rows.withColumn("_late", late).cache()
        self._append("dropped", rows.where("_late").select("topic", "msg_seq", "run_id", "ts", "value"), batch_id)
        on_time = rows.where(~F.col("_late")).drop("_late", "max_ts")
        new_marks = (marks.unionByName(raw.groupBy("topic").agg(F.max("ts").alias("max_ts")))
                     .groupBy("topic").agg(F.max("max_ts").alias("max_ts")))
        got = {r["topic"]: r["max_ts"] for r in new_marks.collect()}
        late_before = {t: (F.lit(got[t]).cast("timestamp") - delay) if got.get(t) is not None
                       else F.lit(None).cast("timestamp") for t in self.topics}
        wm = {t: F.lit(FAR_FUTURE).cast("timestamp") for t in self.topics} if closing else late_before
        batch = Batch(spark, batch_id, on_time, wm, closing, self, late_before)
        out = self.handle(batch)
        if out is not None:
            self._append("output", out, batch_id)
        self.write_state("marks", new_marks, batch_id)
        for frame in (rows, *batch.kept):
            frame.unpersist()
        self._last_batch = max(self._last_batch, batch_id)

    # -- driving the stream ------------------------------------------------
    def stream(self, folder: str, files_per_batch: int | None = None) -> DataFrame:
        frames = [(table(folder, files_per_batch) if callable(table)
                   else topic_stream(self.spark, folder, table, files_per_batch)).withColumn("topic", F.lit(t))
                  for t, table in self.topics.items()]
        return reduce(lambda a, b: a.unionByName(b), frames)

    def run(self, folder: str, files_per_batch: int | None = None, close: bool = True) -> "Runner":
        """Consume everything available now (restarting from the checkpoint if
        one exists), then optionally close.  Read results with :meth:`output`."""
        q = (self.stream(folder, files_per_batch).writeStream
             .option("checkpointLocation", self.path("checkpoint"))
             .foreachBatch(lambda df, bid: self.process(df, 2 * bid))  # odd ids are for closing
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if close:
            self.close()
        return self

    def close(self) -> None:
        """Emit everything still pending, as if the watermark had passed all input.

        Does nothing if no input came since the stream was last closed.
        """
        last = self._committed_batches()
        if last % 2:
            return
        empty = self.spark.createDataFrame([], MESSAGE_SCHEMA + ", topic string")
        self.process(empty, last + 1, closing=True)

    def _committed_batches(self, before: int = 1 << 62) -> int:
        """The newest complete batch earlier than ``before``, -1 without one."""
        try:
            marks = self.spark.read.schema(MARKS_SCHEMA + ", batch bigint").parquet(self.path("state", "marks"))
            got = marks.where(F.col("batch") < before).agg(F.max("batch")).collect()[0][0]
            return -1 if got is None else int(got)
        except AnalysisException:
            return -1

    def output(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path("output")).drop("batch")
        except AnalysisException:
            if self.output_schema is None:
                raise
            return self.spark.createDataFrame([], self.output_schema)

    def dropped(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path("dropped")).drop("batch")
        except AnalysisException:
            return self.spark.createDataFrame([], DROPPED_SCHEMA)

"""Topics of a Kafka broker as messages, for batch and streaming jobs.

Needs Spark's Kafka connector on the class path.  Each grid run has topics of
its own, so the caller says which run a topic belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_options(servers: str, topic: str, start: str) -> dict[str, str]:
    """Options of Spark's Kafka source; ``start`` is earliest, latest or JSON offsets."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}


def as_messages(records: DataFrame, run_id: int) -> DataFrame:
    """Kafka records as msg_seq, topic_partition, run_id, ts and value."""
    return records.select(
        F.col("offset").alias("msg_seq"), F.col("partition").alias("topic_partition"),
        F.lit(run_id).cast("bigint").alias("run_id"), F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, run_id: int, start: str = "earliest") -> DataFrame:
    """All messages that a topic holds now."""
    return as_messages(spark.read.format("kafka").options(**topic_options(servers, topic, start)).load(), run_id)


def stream_topic(spark: SparkSession, servers: str, topic: str, run_id: int, start: str = "latest") -> DataFrame:
    """Messages of a topic as they come."""
    return as_messages(spark.readStream.format("kafka").options(**topic_options(servers, topic, start)).load(), run_id)


def publish(messages: DataFrame, servers: str) -> None:
    """Send ``value`` to the topic named in ``topic``, without a key."""
    messages.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()

"""Read the service's Parquet tables from a folder.

Every table lives in ``<data_dir>/<name>.parquet``.  Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan; callers select only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_TABLES = ("freq_msgs", "request_msgs", "response_msgs", "action_msgs")

_MESSAGE_SCHEMA = "msg_seq bigint, topic_partition int, run_id bigint, ts timestamp, value string"
_LINES_SCHEMA = "file_name string, line_no int, line string"

# Stored layout of every table.  Declaring it spares each read a footer scan
# for schema inference, which on a large folder means listing and opening
# files on the driver before planning can start.
TABLE_SCHEMAS = {
    "freq_msgs": _MESSAGE_SCHEMA,
    "request_msgs": _MESSAGE_SCHEMA,
    "response_msgs": _MESSAGE_SCHEMA,
    "action_msgs": _MESSAGE_SCHEMA,
    "grid_runs": ("run_id bigint, run_name string, started_at timestamp, ended_at timestamp, pods int, "
                  "batteries_per_pod int, request_interval_s double, packet_power_w double, "
                  "packet_time_s double, soc_low double, soc_high double, nominal_hz double, "
                  "locations array<string>, notes string"),
    "battery_fleet": ("battery_id string, run_id bigint, pod int, slot int, capacity_kwh double, "
                      "initial_soc double, registered_at timestamp"),
    "inertia_hours": ("HourUTC string, HourDK string, InertiaNordicGWs double, InertiaDK2GWs double, "
                      "InertiaNOGWs double, InertiaSEGWs double, InertiaFIGWs double"),
    "pmu_history": ("run_id bigint, file_name string, position bigint, timestamp string, location string, "
                    "voltage double, current double, frequency double, consumption double, "
                    "production double"),
    "run_exports": _LINES_SCHEMA,
    "trace_exports": _LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the service, as stored, read with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A topic's messages: msg_seq, topic_partition, run_id, ts, value."""
    return read_table(spark, data_dir, table).select(
        "msg_seq", "topic_partition", "run_id", "ts", "value")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_runs")


def read_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered batteries, identical repeated rows counted once."""
    return read_table(spark, data_dir, "battery_fleet").select(
        "battery_id", "run_id", "pod", "slot", "capacity_kwh", "initial_soc",
        "registered_at").dropDuplicates(["battery_id"])


def read_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inertia_hours")


def read_pmu_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pmu_history")


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Exported text files stored as (file_name, line_no, line)."""
    return read_table(spark, data_dir, name).select("file_name", "line_no", "line")


def run_settings(runs: DataFrame) -> DataFrame:
    """The per-run constants operators join on: packet size, band, nominal."""
    return runs.select(
        "run_id", "packet_power_w", "packet_time_s", "soc_low", "soc_high",
        F.coalesce(F.col("nominal_hz"), F.lit(50.0)).alias("nominal_hz"),
        "request_interval_s")

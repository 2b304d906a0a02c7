"""Load the service's raw files into typed tables and report what each file held.

Kinds of files: ``readings`` and ``inertia`` (JSON arrays), ``results`` (comma
and space between fields) and ``trace`` (aligned text).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators import grid
from fleetgrid.plans import runs
from fleetgrid.sources import files

# The place of a record in its file, and the time of a typed one.
PLACES = {"readings": "position", "inertia": "position", "results": "line_no", "trace": "line_no"}
TIMES = {"readings": "reading_time", "inertia": "hour_utc", "trace": "time"}


def read_records(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """All records of the files at ``path``, as they stand there."""
    if kind == "readings":
        return files.read_arrays(spark, path, files.READING_FIELDS)
    if kind == "inertia":
        return files.read_arrays(spark, path, files.INERTIA_FIELDS)
    return files.read_lines(spark, path)


def typed_records(kind: str, records: DataFrame) -> DataFrame:
    """The usable records, typed: readings with time and frequency, hours that parse, whole result lines, trace samples."""
    if kind == "readings":
        return grid.scan_pmu(records.withColumn("run_id", F.lit(None).cast("bigint"))).where("usable").drop("run_id", "usable")
    if kind == "inertia":
        return records.withColumn("hour_utc", grid.published_hour()).where("hour_utc is not null").drop("broken")
    return runs.parse_run_results(records) if kind == "results" else runs.parse_traces(records)


def file_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """For each file of the given kinds: its records, how many are usable, and their first and last time."""
    def report(kind: str, path: str) -> DataFrame:
        records = read_records(spark, kind, path)
        time = F.timestamp_micros(F.expr("time_ns div 1000")) if kind == "results" else F.col(TIMES[kind])
        usable = typed_records(kind, records).groupBy("file_name").agg(
            F.count("*").alias("typed"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
        return records.groupBy("file_name").agg(F.count(PLACES[kind]).alias("records")).join(usable, "file_name", "left").select(
            F.lit(kind).alias("kind"), "file_name", "records", F.coalesce("typed", F.lit(0)).alias("typed"), "first_time", "last_time")
    return reduce(DataFrame.unionByName, [report(*item) for item in paths.items()])


def load_files(spark: SparkSession, paths: dict[str, str], out_dir: str) -> None:
    """Write the typed records of each kind to ``<out_dir>/<kind>``, and all others to ``<out_dir>/<kind>_set_aside``."""
    for kind, path in paths.items():
        records, place = read_records(spark, kind, path), PLACES[kind]
        typed = typed_records(kind, records)
        typed.write.parquet(f"{out_dir}/{kind}")
        rest = records.join(typed.select("file_name", place), ["file_name", place], "left_anti")
        rest.write.parquet(f"{out_dir}/{kind}_set_aside")

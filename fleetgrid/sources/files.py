"""Read raw files with each record's place in its file.

JSON arrays are read by one task a file, plain lines by one task a split.  Places
count from the start of the file over all its splits: Spark numbers the rows of
each split in order, and the splits before it are counted and summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

READING_FIELDS = ("timestamp string, location string, voltage double, current double, frequency double, "
                  "consumption double, production double")
INERTIA_FIELDS = ("HourUTC string, HourDK string, InertiaNordicGWs double, InertiaDK2GWs double, InertiaNOGWs double, "
                  "InertiaSEGWs double, InertiaFIGWs double")


def _placed(rows: DataFrame) -> DataFrame:
    """Add file_name and position (from 0) to rows straight from a file reader."""
    split = ["_file", "_start"]
    rows = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"))
    splits = rows.groupBy(*split).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    shifts = splits.select(*split, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(shifts, split).withColumn("position", F.col("_id") + F.col("_shift")).drop(*split, "_id", "_shift")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, blank ones too: file_name, line_no (from 1), line."""
    return _placed(spark.read.text(path)).select(
        "file_name", (F.col("position") + 1).cast("int").alias("line_no"), F.col("value").alias("line"))


def read_arrays(spark: SparkSession, path: str, fields: str) -> DataFrame:
    """Elements of JSON array files: file_name, position (from 0), the fields and ``broken``.

    A file that is no JSON gives one row with its text in ``broken``.
    """
    reader = spark.read.schema(f"{fields}, broken string").option("multiLine", True).option("columnNameOfCorruptRecord", "broken")
    names = [f.split(" ")[0] for f in fields.split(", ")]
    return _placed(reader.json(path)).select("file_name", "position", *names, "broken")

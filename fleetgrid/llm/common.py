"""Helpers shared by the corpus jobs: batches, packed columns and checkpoints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetgrid.session import checkpoint_dir
from fleetgrid.sources.tables import table_path

# Text whose words are hashed at once: that takes about ten times as much memory, in every Python worker.
HASHED_BYTES = 2 << 20


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select(*(columns or ("doc_id", "text")))


def partitions(spark: SparkSession) -> int:
    """How many tasks a shuffle has in this session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    What is used more than once is computed once, and a lost executor costs a
    read instead of a rerun.
    """
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most_bytes`` of text at most."""
    for batch in batches:
        size = np.cumsum(np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0)))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + most_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def pack(values: np.ndarray) -> bytes:
    """64-bit integers as bytes, all lowest bytes first.

    Neighbours that are close share their high bytes, which then compress to
    almost nothing on the way through a shuffle.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(blobs: pa.ChunkedArray | pa.Array, kind: type = np.int64) -> np.ndarray:
    """The integers of a column of packed values, one row after the other."""
    rows = [np.frombuffer(b.as_buffer(), np.uint8).reshape(8, -1).T for b in blobs]
    return (np.concatenate(rows) if rows else np.zeros((0, 8), np.uint8)).copy().view(kind).ravel()

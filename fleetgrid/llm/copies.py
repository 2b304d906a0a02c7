"""Find documents with equal text by merging sorted runs of digests as a tree.

Each partition sorts the digests of its documents into a run that keeps one
entry for equal texts: the smallest id and the number of rows.  The runs then
meet in rounds.  In round i every partition splits its run by hexadecimal digit
i of the digest among sixteen partners and merges the sixteen pieces it gets in
return, so after k rounds 16**k partitions hold disjoint parts of all digests.
A text that fills a third of the corpus is one entry per partition from the
start, and fewer after every round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.common import partitions, read_documents, saved

_RUN = "lane string, digest string, n_bytes long, doc_id long, row long, n_rows long"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first of neighbours with equal lane and text, and add up n_rows."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        fresh = np.ones(table.num_rows, bool)
        # Equal digests of texts of unequal length would not be copies.
        fresh[1:] = np.any([pc.not_equal(table[c][1:], table[c][:-1]).to_numpy()
                            for c in ("lane", "digest", "n_bytes")], axis=0)
        first = np.flatnonzero(fresh)
        rows = np.add.reduceat(table["n_rows"].to_numpy(), first)
        # With the field as it came: batches join only if their schemas agree, nullability included.
        table = table.take(first).set_column(table.num_columns - 1, table.schema.field("n_rows"), pa.array(rows))
        *ready, held = [table[:-1], table[-1:].combine_chunks().to_batches()[0]]
        for part in ready:
            yield from part.to_batches()
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, rounds: int) -> DataFrame:
    """One entry for each text: the smallest doc_id (null last), its row and n_rows."""
    def merged(runs: DataFrame) -> DataFrame:
        order = ("lane", "digest", "n_bytes", F.asc_nulls_last("doc_id"), "row")
        return runs.sortWithinPartitions(*order).mapInArrow(_merge, _RUN)

    lane = F.lpad(F.lower(F.hex(F.pmod(F.spark_partition_id(), F.lit(16 ** rounds)))), rounds, "0")
    runs = merged(entries.select(lane.alias("lane"), "digest", "n_bytes", "doc_id", "row", F.lit(1).cast("long").alias("n_rows")))
    for i in range(rounds):
        swapped = F.concat(F.substring("lane", 1, i), F.substring("digest", i + 1, 1),
                           F.substring("lane", i + 2, rounds))
        runs = merged(runs.withColumn("lane", swapped).repartition("lane"))
    return runs


def mark_copies(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents``, with the row of its text that stays.

    Texts are equal when they are identical once every run of white space is
    one space; null counts as empty.  Of equal texts the smallest doc_id stays,
    one without doc_id only if no other has one, and of repeated rows a single
    one.  Returns doc_id, keep_id, group_size, kept and text_sha256; other
    columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    entries = saved(documents.select("doc_id", text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row")))
    rounds = max(1, math.ceil(math.log(partitions(documents.sparkSession), 16)))
    stays = merge_runs(entries, rounds).select(
        "digest", "n_bytes", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), "n_rows")
    return entries.join(stays, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", F.col("n_rows").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(read_documents(spark, data_dir))

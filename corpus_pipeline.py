"""Prepare a text corpus for training: five stages, each on what the one before kept.

Toxic documents go, one document of each group of similar ones stays, documents
that contain benchmark items go, sources are mixed towards target weights, and
what is left is spread over shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm import benchmarks, mixing, shards, similar, toxicity
from fleetgrid.session import scratch_path
from fleetgrid.sources.tables import table_path

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, does not call toxic."""
    name = f"toxicity-{uuid.uuid4().hex}"  # documents may have a score of their own
    scored = toxicity.trained_scores(docs, spark.read.parquet(table_path(sf_dir, "labels")), name)
    return scored.where(F.col(f"`{name}`") < 0.5).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word shingles."""
    return similar.keep_one_of_each(docs, 5, 80)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of ``benchmark``."""
    return benchmarks.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of all words, English half of them as far as there is enough, each document once."""
    mixed = mixing.mix_sources(docs, mixing.corpus_levels(), mixing.LANGUAGE_WEIGHTS, share=0.9)
    return mixed.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard; the slot map is stored beside the checkpoints.

    Columns of the documents whose names the sharding uses come back as ``document_<name>``.
    """
    docs = docs.withColumnsRenamed({c: f"document_{c}" for c in docs.columns if c.lower() in shards.TAKEN})
    map_path = scratch_path(spark, f"shard-map-{uuid.uuid4().hex}")
    return shards.level_shards(docs, SHARDS, keep=tuple(docs.columns), map_path=map_path).withColumn("map_path", F.lit(map_path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table in the shared checkpoint folder."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Stages of the corpus pipeline on documents whose own columns are named like those of the stages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetgrid.llm.tokens import Encoder
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def documents(spark):
    own = {"score": F.lit("mine"), "size": F.lit(7), "Slot": F.lit("mine"), "number": F.lit(None).cast("string")}
    return spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").withColumns(own)


def test_filtering_keeps_all_columns_as_they_are(spark, documents):
    kept = corpus_pipeline.drop_toxic(spark, documents, data_dir("sf0.001"))
    assert kept.columns == documents.columns and kept.exceptAll(documents).count() == 0 and kept.count() > 0


def test_sharding_renames_columns_that_it_needs(spark, documents):
    sharded = corpus_pipeline.shard(spark, documents, data_dir("sf0.001"))
    assert {"score", "document_size", "document_Slot", "document_number", "size", "slot"} <= set(sharded.columns)
    assert sharded.where("document_size = 7 and document_Slot = 'mine'").count() == documents.count()


def test_long_white_space_is_encoded_like_short():
    ranks = {bytes([b]): b for b in range(256)} | {b"  ": 256, b"    ": 257, b" a": 258, b"\n\n": 259}
    encoder = Encoder(ranks)
    by_id = {i: token for token, i in ranks.items()}
    for text in ("a" + " " * 1500 + "a b", "a" + " " * 999 + "\n", "\n" * 2000 + "a", " " * 1001, "x" + "\t " * 700 + "é", ""):
        assert encoder.encode(text).tolist() == encoder.cut.encode(text)
    text = "a" + " " * 1_000_001 + "a" + "\n" * 1_000_000
    assert b"".join(by_id[i] for i in encoder.encode(text).tolist()) == text.encode()

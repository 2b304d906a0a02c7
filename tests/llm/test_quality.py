"""The quality classifier on held-out documents, and on odd rows made up for these tests."""

import pytest
from pyspark.sql import functions as F

from fleetgrid.llm.quality import document_quality, score_quality, train
from tests.conftest import data_dir

DOCUMENTS = "doc_id long, text string, score double, label int, quality int"


def test_held_out_documents_are_judged_right(spark):
    folder = data_dir("sf0.1")
    scored = document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in scored.groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.05


def _documents(spark):
    good = [(i, f"The {w} stood by the river, and its leaves were green in spring.", 0.5, 9, 9)
            for i, w in enumerate("ash birch cedar elm fir hazel larch maple".split())]
    bad = [(100 + i, f"{w.upper()}!! BUY!! {w.upper()}!! NOW!!", 0.5, 9, 9) for i, w in enumerate("ash birch cedar elm".split())]
    odd = [(200, None, None, None, None), (201, "", 0.5, 9, 9), (None, good[0][1], 0.5, 9, 9), good[0], (203, "OAK!! " * 100_000, 0.5, 9, 9)]
    return spark.createDataFrame(good + bad + odd, DOCUMENTS)


def test_odd_rows_get_scores(spark):
    documents = _documents(spark)
    labels = spark.createDataFrame([(i, 1) for i in range(8)] + [(100 + i, 0) for i in range(4)] + [(None, 1), (200, None), (0, 0)],
                                   "doc_id long, quality int")
    scores = [tuple(r) for r in score_quality(documents, train(documents, labels)).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for _, s in scores)
    by_id = dict(scores)
    assert by_id[203] < 0.3 < by_id[None] == by_id[0]
    assert by_id[200] == by_id[201] == pytest.approx(8 / 12)


def test_without_labels_or_documents(spark):
    documents, none = _documents(spark), spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(documents, train(documents, none)).collect()} == {0.5}
    assert score_quality(documents.limit(0), train(documents, none)).count() == 0

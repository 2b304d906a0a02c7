"""Credential spans against a loop over each text; all credentials are made up for the test."""

import hashlib
import re

import pandas as pd

from fleetgrid.llm.credentials import document_secrets, scan_secrets
from tests.conftest import data_dir

KINDS = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
         ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def _digest(text):
    spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(KINDS)
                   for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans).encode()).hexdigest()


def test_spans_of_every_document_equal_a_loop(spark):
    texts = pd.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").set_index("doc_id")["text"]
    found = document_secrets(spark, data_dir("sf0.01")).toPandas().set_index("doc_id")["base_sha256"]
    assert len(found) == len(texts) and (found == texts.map(_digest)[found.index]).all()


def test_texts_with_many_credentials(spark):
    keys = [hashlib.md5(str(n).encode()).hexdigest() for n in range(1000)]
    texts = ["ü " + " 🔑 ".join(keys[:n]) + " Token: short api_key='long-enough-1'" for n in (1, 127, 128, 129, 1000)] + ["", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' as source")
    found = {r["doc_id"]: (r["n_hex"], r["n_assign"], r["base_sha256"]) for r in scan_secrets(rows).collect()}
    assert found == {i: ([1, 127, 128, 129, 1000, 0, 0][i], int(i < 5), _digest(t)) for i, t in enumerate(texts)}

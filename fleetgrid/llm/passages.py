"""Remove passages that an earlier document already has.

A window is a fixed number of consecutive words.  Every window of the corpus
gets a Rabin-Karp hash, Spark brings equal hashes together, and each document
loses the words of the windows that also start in a document with a smaller
id.  Overlapping windows merge into the longest intervals they cover.

The windows of a batch of documents are counted before they are shuffled: of
equal ones only that of the smallest id is sent on, as the others have their
answer.  A passage that a third of the corpus repeats thus costs one entry a
batch.  Windows are compared by 64-bit hashes; n different windows hold a false
match with a chance of n**2 / 2**65.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.common import pack, partitions, read_documents, slices, unpack
from fleetgrid.llm.words import column_bytes, find_words, hash_runs, hash_words

_WINDOWS = "bucket long, docs binary, keys binary"
_REPEATS = "part long, docs binary, keys binary"
_RESULT = ("doc_id long, n_words long, n_removed long, kept_sha256 string, "
           "removed array<struct<start:long,end:long>>")


def _window_rows(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every window within one row: its first word and its row."""
    count = np.maximum(np.diff(first) - length + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    return np.arange(count.sum()) + np.repeat(first[:-1] - (np.cumsum(count) - count), count), row


def _cut(label: np.ndarray, docs: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Rows (label, docs, keys), one for each label; ordered by document inside."""
    order = np.lexsort((docs, label))
    label, docs, keys = label[order], docs[order], keys[order]
    edges = [0, *(np.flatnonzero(np.diff(label)) + 1), len(label)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield int(label[a]), pack(docs[a:b]), pack(keys[a:b])


def _table(rows: Iterator[tuple[int, bytes, bytes]], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names)


def _later(docs: np.ndarray, keys: np.ndarray):
    """Order entries by key and document; mark each key's first document."""
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    fresh = new_key.copy()
    fresh[1:] |= docs[1:] != docs[:-1]
    docs, keys, new_key = docs[fresh], keys[fresh], new_key[fresh]
    return docs, keys, new_key


def repeated_windows(documents: DataFrame, length: int, buckets: int, parts: int) -> DataFrame:
    """(part, docs, keys): windows that start in an earlier document too.

    A document's entries are in part ``doc_id mod parts``.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hash_words(batch.column("text"))
            at, row = _window_rows(first, length)
            keys = hash_runs(words, length)[at]
            docs, keys, earliest = _later(np.asarray(batch.column("doc_id"))[row], keys)
            ask = (keys[earliest] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            # Entries that are answered already go by their part, below zero.
            for label, which in ((ask.astype(np.int64), earliest), (-1 - docs[~earliest] % parts, ~earliest)):
                yield from _table(_cut(label, docs[which], keys[which]), ["bucket", "docs", "keys"]).to_batches()

    def answer(key: tuple, group: pa.Table) -> pa.Table:
        docs, keys = unpack(group["docs"]), unpack(group["keys"], np.uint64)
        if key[0].as_py() >= 0:
            docs, keys, earliest = _later(docs, keys)
            docs, keys = docs[~earliest], keys[~earliest]
        return _table(_cut(docs % parts, docs, keys), ["part", "docs", "keys"])

    return (documents.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(send, _WINDOWS).groupBy("bucket").applyInArrow(answer, _REPEATS))


def _prime(n: int) -> int:
    while any(n % i == 0 for i in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def drop_repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """Each document's words without the passages of earlier documents.

    Takes doc_id and text; other columns are ignored.  Returns doc_id, n_words,
    n_removed, kept_sha256 (of the kept words joined by one space) and removed,
    the longest intervals of removed words, from 0, end exclusive.  A null or
    empty text has no words.  Rows with one doc_id count as one document when
    windows are compared; a row without doc_id is kept whole and removes
    nothing elsewhere.
    """
    buckets = partitions(documents.sparkSession)
    parts = _prime(buckets)
    repeats = repeated_windows(documents, length, buckets, parts)

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        docs, keys = unpack(found["docs"]), unpack(found["keys"], np.uint64)
        order = np.argsort(docs, kind="stable")
        docs, keys = docs[order], keys[order]
        out = []
        for batch in slices(texts.select(["doc_id", "text"]).to_batches()):
            data, offsets = column_bytes(batch.column("text"))
            starts, ends, first = find_words(data, offsets)
            words = hash_words(batch.column("text"))[0]
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                a, b = first[i], first[i + 1]
                gone = np.zeros(b - a + 1, np.int64)
                if doc is not None:
                    own = keys[np.searchsorted(docs, doc):np.searchsorted(docs, doc, "right")]
                    if len(own):
                        hit = np.flatnonzero(np.isin(hash_runs(words[a:b], length), own))
                        np.add.at(gone, hit, 1)
                        np.add.at(gone, hit + length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                text = data[offsets[i]:offsets[i + 1]].tobytes().split()
                kept = text if not len(edges) else [w for w, x in zip(text, gone.tolist()) if not x]
                out.append((doc, int(b - a), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest(),
                            [{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(),
                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "removed"]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, kinds)], names)

    texts = documents.select("doc_id", "text", F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(parts)).alias("part"))
    return texts.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(remove, _RESULT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once 13-word windows of earlier documents go."""
    return drop_repeated_passages(read_documents(spark, data_dir), 13)

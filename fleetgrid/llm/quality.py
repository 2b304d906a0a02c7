"""Judge documents by the labels of the documents most like them.

A document becomes a vector of latent topics: counts of short patterns of
writing (letters, capitals, marks, a word said again) and of words, weighted by
rarity and folded by a singular value decomposition.  The vectors of the
labelled sample are broadcast, and every document is compared with all of them,
block by block.  The nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.common import read_documents, slices
from fleetgrid.llm.words import LOWER, column_bytes, find_words, hash_words
from fleetgrid.sources.tables import table_path

# Kinds of characters whose sequence makes the patterns; bytes beyond ASCII count as letters.
CHARACTER_KINDS = [
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\v\f\r",
    ".", ",", "!?", "'\"", "-", "()[]{}", ":;",
]
OTHER, REPEATED = len(CHARACTER_KINDS), len(CHARACTER_KINDS) + 1  # any other character; the start of a word said again
KINDS = REPEATED + 1
PATTERNS = KINDS ** 3
WORDS = 1024  # words share so many columns
WORD_SHARE = 0.3  # length of the part made of words, against 1 for that of patterns
BLOCK = 512  # documents compared at a time


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    for kind, characters in enumerate(CHARACTER_KINDS):
        kinds[list(characters.encode())] = kind
    kinds[128:] = 0
    return kinds


def count_terms(texts: pa.Array) -> np.ndarray:
    """Counts of patterns and words: a row for each text, PATTERNS + WORDS columns.

    A pattern is three neighbouring kinds of characters, with runs of one kind
    taken as one.
    """
    n = len(texts)
    data, offsets = column_bytes(texts)
    kinds = _kind_of_byte()[data]
    words, first = hash_words(texts)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    kinds[find_words(data, offsets)[0][np.setdiff1d(again, first)]] = REPEATED
    kept = np.ones(len(kinds), bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[offsets[:-1][offsets[:-1] < len(kinds)]] = True
    row = np.searchsorted(offsets, np.flatnonzero(kept), "right") - 1
    kinds = kinds[kept].astype(np.int64)
    inside = row[2:] == row[:-2]
    pattern = (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:]
    patterns = np.bincount(row[2:][inside] * PATTERNS + pattern[inside], minlength=n * PATTERNS)
    folded = hash_words(texts, LOWER)[0] % np.uint64(WORDS)
    word = np.repeat(np.arange(n), np.diff(first)) * WORDS + folded.astype(np.int64)
    return np.hstack([patterns.reshape(n, PATTERNS), np.bincount(word, minlength=n * WORDS).reshape(n, WORDS)])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Labelled documents as latent vectors, and how to make such a vector."""

    rarity: np.ndarray   # of each term
    topics: np.ndarray   # terms by topics
    vectors: np.ndarray  # unit vectors of the labelled documents
    labels: np.ndarray
    voters: int

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, topics: int = 64, voters: int = 7) -> Neighbours:
        """Learn from the term counts and the 0/1 labels of some documents."""
        having = (counts > 0).sum(axis=0)
        rarity = np.where(having >= 3, np.log((len(counts) + 1) / (having + 0.5)), 0).astype(np.float32)
        model = cls(rarity, np.zeros((len(rarity), 0), np.float32), np.zeros((0, 0), np.float32),
                    labels.astype(np.float32), voters)
        used = np.flatnonzero(rarity)
        weighted = model._weighted(counts)[:, used]
        model.topics = np.zeros((len(rarity), min(topics, len(used))), np.float32)
        if len(used):
            model.topics[used] = np.linalg.eigh(weighted.T @ weighted)[1][:, -topics:]
        model.vectors = model.embed(counts)
        return model

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts, dtype=np.float32) * self.rarity
        return np.hstack([_unit(weighted[:, :PATTERNS]), WORD_SHARE * _unit(weighted[:, PATTERNS:])])

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(self._weighted(counts) @ self.topics)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest, by cosine.

        All that are as near as the last voter vote, so ties need no order.
        Without any resemblance every labelled document counts alike; without
        labelled documents the score is 0.5.
        """
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.embed(counts) @ self.vectors.T
        place = max(0, len(self.labels) - self.voters)
        least = np.partition(cosines, place, axis=1)[:, place:place + 1]
        votes = np.where(cosines >= least - 1e-5, np.maximum(cosines, 1e-6), 0).astype(np.float64)
        return np.clip(votes @ self.labels / votes.sum(axis=1), 0, 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def train(documents: DataFrame, labels: DataFrame, most_rows: int = 8192) -> Neighbours:
    """Learn from up to ``most_rows`` labelled documents, drawn by a hash of their ids.

    Rows of ``labels`` without doc_id or quality don't count; of different
    labels of one id the larger counts, of different texts the least.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    chosen = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # most_rows rows
              .groupBy("doc_id", "label").agg(F.min("text").alias("text")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            counts = count_terms(batch.column("text"))
            rows = [np.flatnonzero(r) for r in counts]
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.int32()),
                 pa.array(rows, pa.list_(pa.int32())),
                 pa.array([r[i] for r, i in zip(counts, rows)], pa.list_(pa.int32()))],
                ["doc_id", "label", "terms", "counts"])

    table = chosen.mapInArrow(count, "doc_id string, label int, terms array<int>, counts array<int>").toArrow().sort_by("doc_id")
    counts = np.zeros((len(table), PATTERNS + WORDS), np.float32)
    terms = table["terms"].combine_chunks()
    row = np.repeat(np.arange(len(table)), np.asarray(pa.compute.list_value_length(terms)))
    counts[row, np.asarray(terms.flatten())] = np.asarray(table["counts"].combine_chunks().flatten())
    return Neighbours.fit(counts, table["label"].to_numpy())


def score_quality(documents: DataFrame, model: Neighbours) -> DataFrame:
    """The doc_id and score of each row, from 0 to 1, higher if label 1 is likelier.

    Rows keep their number, also those with equal or missing ids.  A null or
    empty text resembles nothing and gets the share of label 1 in the sample.
    """
    parts = documents.sparkSession.sparkContext.broadcast(vars(model))
    chosen = documents.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Neighbours(**parts.value)
        for batch in _blocks(batches):
            scores = model.score(count_terms(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return chosen.mapInArrow(score, chosen.select("doc_id").schema.add("score", "double"))


def held_out() -> Column:
    """The fifth of documents whose labels are never learned from; rows without doc_id are in it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document: doc_id, held_out, score and predicted."""
    documents = read_documents(spark, data_dir)
    model = train(documents.where(~held_out()), spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

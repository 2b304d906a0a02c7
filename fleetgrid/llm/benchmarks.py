"""Find documents that contain benchmark items, also with their parts reordered.

Greedy string tiling: every run of five words that a document shares with an
item is a seed.  Seeds on one diagonal join into maximal matches, the longest
match whose words are still free is marked as a tile, and so on until none of
five words is left.  An item leaks into a document when the tiles cover enough
of the item's words, in whatever order they stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetgrid.llm.common import HASHED_BYTES, read_documents, slices
from fleetgrid.llm.words import hash_runs, hash_words
from fleetgrid.sources.tables import table_path

# Punctuation parts words, so "end." and "end" are the same word.
FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
BLOCK_BYTES = 32 << 20  # of item texts held against the documents at once
_LEAKS = ("doc_id long, item_id long, coverage double, longest long, "
          "tiles array<struct<doc_start:long,item_start:long,words:long>>")


def tile(doc: np.ndarray, item: np.ndarray, at: np.ndarray, to: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in doc, place in item, words) from seeds at doc[at], item[to].

    Ties go to the match that starts first in the document, then in the item.
    """
    order = np.lexsort((at, at - to))
    at, to = at[order], to[order]
    cuts = np.flatnonzero((np.diff(at - to) != 0) | (np.diff(at) != 1)) + 1
    matches = [(-(len(run) + least - 1), int(at[run[0]]), int(to[run[0]]))
               for run in np.split(np.arange(len(at)), cuts)]
    matches = [m for m in matches if np.array_equal(doc[m[1]:m[1] - m[0]], item[m[2]:m[2] - m[0]])]
    heapq.heapify(matches)
    doc_free, item_free, tiles = np.ones(len(doc), bool), np.ones(len(item), bool), []
    while matches:
        size, i, j = heapq.heappop(matches)
        free = doc_free[i:i - size] & item_free[j:j - size]
        if free.all():
            tiles.append((i, j, -size))
            doc_free[i:i - size] = item_free[j:j - size] = False
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free, [0])))).tolist()
        for a, b in zip(edges[::2], edges[1::2]):  # parts between tiles may still match
            if b - a >= least:
                heapq.heappush(matches, (a - b, i + a, j + a))
    return tiles


def index_items(ids: list[int], texts: list[str], least: int) -> SimpleNamespace:
    """Items of one block with their seeds in the order of their hashes."""
    words, first = hash_words(pc.utf8_lower(pa.array(texts, pa.string())), FOLD)
    seeds = hash_runs(words, least)
    at = np.arange(len(seeds))
    item = np.searchsorted(first, at, "right") - 1
    inside = np.flatnonzero(at + least <= first[item + 1])
    order = inside[np.argsort(seeds[inside], kind="stable")]
    return SimpleNamespace(ids=ids, words=words, first=first, seeds=seeds[order], item=item[order],
                           place=(at - first[item])[order])


def find_leaks(doc: np.ndarray, items: SimpleNamespace, coverage: float, least: int) -> Iterator[tuple[int, float, list]]:
    """(item_id, coverage, tiles) for each item that leaks into a document's words."""
    runs = hash_runs(doc, least)
    low, high = np.searchsorted(items.seeds, runs), np.searchsorted(items.seeds, runs, "right")
    count = high - low
    at = np.repeat(np.arange(len(runs)), count)
    seed = np.arange(len(at)) + np.repeat(low - (np.cumsum(count) - count), count)
    which, places = items.item[seed], items.place[seed]
    for k in np.unique(which).tolist():
        item, mine = items.words[items.first[k]:items.first[k + 1]], which == k
        if least * len(np.unique(places[mine])) < coverage * len(item):
            continue  # even tiles on all seeds cover too little
        tiles = tile(doc, item, at[mine], places[mine], least)
        covered = sum(t[2] for t in tiles) / len(item)
        if covered >= coverage:
            yield items.ids[k], covered, tiles


def _blocks(items: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    ids, texts, size = [], [], 0
    for item_id, text in items.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text.encode())
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def batch_leaks(batch: pa.RecordBatch, items: SimpleNamespace, coverage: float,
                least: int) -> Iterator[tuple[int, int, float, list]]:
    """(row, item_id, coverage, tiles) of a batch of documents."""
    words, first = hash_words(pc.utf8_lower(batch.column("text")), FOLD)
    hits = np.flatnonzero(np.isin(hash_runs(words, least), items.seeds))
    for i in np.unique(np.searchsorted(first, hits, "right") - 1).tolist():
        for leak in find_leaks(words[first[i]:first[i + 1]], items, coverage, least):
            yield i, *leak


def leaked_items(documents: DataFrame, items: DataFrame, coverage: float = 0.8, least: int = 5) -> DataFrame:
    """A row for each document and benchmark item that it contains.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Words are compared without case and punctuation.  Returns
    doc_id, item_id, the share of the item's words in tiles, the longest tile
    and all tiles.  Null and empty texts match nothing, and items of fewer than
    ``least`` words are too short to tell and match nothing.  Items are sent to
    the documents in blocks of bounded size, so their number has no limit.
    """
    found = None
    for ids, texts in _blocks(items):
        block = documents.sparkSession.sparkContext.broadcast(index_items(ids, texts, least))

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most_bytes=HASHED_BYTES):
                rows = [{"doc_id": batch.column("doc_id")[i].as_py(), "item_id": item_id, "coverage": covered,
                         "longest": max(t[2] for t in tiles),
                         "tiles": [dict(zip(("doc_start", "item_start", "words"), t)) for t in tiles]}
                        for i, item_id, covered, tiles in batch_leaks(batch, block.value, coverage, least)]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("longest", pa.int64()),
                    ("tiles", pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_start", "item_start", "words")])))]))

        part = documents.select("doc_id", "text").mapInArrow(search, _LEAKS)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(documents: DataFrame, items: DataFrame, coverage: float = 0.8, least: int = 5) -> DataFrame:
    """The documents, with all columns, into which no benchmark item leaks (see leaked_items)."""
    for ids, texts in _blocks(items):
        block = documents.sparkSession.sparkContext.broadcast(index_items(ids, texts, least))

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most_bytes=HASHED_BYTES):
                keep = np.ones(batch.num_rows, bool)
                keep[[leak[0] for leak in batch_leaks(batch, block.value, coverage, least)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain to four fifths or more."""
    return leaked_items(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))

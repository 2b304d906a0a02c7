"""Link documents whose word shingles overlap, by rare-first prefix filtering.

A document is the set of its 4-word shingles.  All sets are put in one order,
rare shingles first.  Two sets can only be as similar as asked if they share a
shingle of their prefixes, which are short and, in this order, rare.  Pairs
that meet on a prefix shingle must then pass

* the length filter: the smaller set is large enough to cover the larger one;
* the positional filter: at the first shared shingle, what is left of both
  sets can still give the overlap;
* the suffix filter: the sets' shingle counts over eight hash classes differ by
  little enough.

What is left is verified once on the whole sets.  Documents with equal sets are
one node.  Of each prefix shingle's nodes, all are first held against the most
central one; only nodes that this leaves in different components are paired
after that.  A thousand near copies so cost thousands of comparisons, not
millions, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm.common import HASHED_BYTES, read_documents, saved, slices
from fleetgrid.llm.graphs import components
from fleetgrid.llm.words import LOWER, hash_runs, hash_words, mix

CELLS = 1 << 22  # of the table that tells which nodes are in a pair
FREQUENCIES = 1 << 20  # cells of the table of shingle frequencies
_PIECES = 64
_SETS = "doc_id long, n_shingles long, node long, classes long, prefix array<long>"


def _shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; a shorter text is one shingle as a whole."""
    words, first = hash_words(texts, LOWER)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(hash_runs(words[a:b], min(length, b - a))) if b > a else words[:0]


def _node(shingles: np.ndarray) -> int:
    """A set's identity: equal sets have equal nodes."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _classes(shingles: np.ndarray) -> int:
    """How many shingles each of eight hash classes has, modulo 256, in one number."""
    counts = np.bincount((shingles >> np.uint64(61)).astype(np.int64), minlength=8)
    return int(counts.astype(np.uint8).view(np.int64)[0])


def shingle_frequencies(documents: DataFrame, length: int) -> np.ndarray:
    """In how many documents the shingles of each of FREQUENCIES hash cells are, as steps of a log scale.

    The table has a fixed size whatever the corpus.  Shingles that share a cell
    look more frequent than they are, which only makes the order less sharp.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCIES, np.uint32)
        for batch in slices(batches, most_bytes=HASHED_BYTES):
            sets = list(_shingle_sets(batch.column("text"), length))
            cells = (np.concatenate(sets) & np.uint64(FREQUENCIES - 1)).astype(np.int64)
            total += np.bincount(cells, minlength=FREQUENCIES).astype(np.uint32)
        for i, piece in enumerate(np.split(total, _PIECES)):
            if piece.any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([piece.tobytes()])], ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, piece in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                sums[i] = sums.get(i, 0) + np.frombuffer(piece.as_buffer(), np.uint32).astype(np.int64)
        for i, piece in sums.items():
            steps = np.minimum(np.log2(1 + piece) * 5, 255).astype(np.uint8)
            yield pa.record_batch([pa.array([i], pa.int32()), pa.array([steps.tobytes()])], ["piece", "counts"])

    kind = "piece int, counts binary"
    pieces = documents.select("text").mapInArrow(count, kind).repartition(_PIECES, "piece").mapInArrow(add, kind)
    table = np.zeros(FREQUENCIES, np.uint8)
    width = FREQUENCIES // _PIECES
    for i, steps in pieces.collect():  # a byte for each cell
        table[i * width:(i + 1) * width] = np.frombuffer(bytes(steps), np.uint8)
    return table


def shingle_prefixes(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """For each document its set's size, node, classes and rare-first prefix."""
    table = documents.sparkSession.sparkContext.broadcast(shingle_frequencies(documents, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=HASHED_BYTES):
            size, node, classes, prefix = [], [], [], []
            for s in _shingle_sets(batch.column("text"), length):
                size.append(len(s))
                node.append(_node(s) if len(s) else None)
                classes.append(_classes(s))
                steps = table.value[(s & np.uint64(FREQUENCIES - 1)).astype(np.int64)]
                keep = len(s) - (percent * len(s) + 99) // 100 + 1 if len(s) else 0
                prefix.append(s[np.argsort(steps, kind="stable")[:keep]].view(np.int64))  # ties: by hash
            columns = [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()),
                       pa.array(classes, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "node", "classes", "prefix"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, _SETS)


def _possible(percent: int, suffix: bool = True) -> Column:
    """Whether nodes a and b that share a shingle at places a.at and b.at can be similar enough."""
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    fits = 100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles")
    left = F.least(F.col("a.n_shingles") - F.col("a.at"), F.col("b.n_shingles") - F.col("b.at"))
    fits &= (100 + percent) * left >= percent * sizes
    if suffix:
        apart = F.lit(0)
        for i in range(8):
            x, y = (F.shiftrightunsigned(f"{s}.classes", 8 * i).bitwiseAND(255) for s in "ab")
            apart += F.least(F.pmod(x - y, F.lit(256)), F.pmod(y - x, F.lit(256)))
        fits &= (100 + percent) * (sizes - apart) >= 2 * percent * sizes
    return fits


def verified(pairs: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose whole sets are similar enough."""
    cells = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(
        F.col("node").bitwiseAND(CELLS - 1).cast("int").alias("cell")).distinct().toArrow()
    wanted = np.zeros(CELLS, bool)  # nodes outside these cells are in no pair
    wanted[cells["cell"].to_numpy()] = True
    table = documents.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, asked = set(), np.unpackbits(table.value)
        for batch in slices(batches, most_bytes=HASHED_BYTES):
            rows = []
            for s in _shingle_sets(batch.column("text"), length):
                if len(s) and asked[(node := _node(s)) & (CELLS - 1)] and node not in seen:
                    seen.add(node)
                    rows.append((node, s.tobytes()))
            nodes, shingles = zip(*rows) if rows else ((), ())
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(shingles, pa.binary())], ["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                links.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    sets = documents.select("text").mapInArrow(gather, "node long, shingles binary")
    sets = saved(sets.groupBy("node").agg(F.first("shingles").alias("shingles")))
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def similar_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The component of each document under links of similar shingle sets.

    Documents link when their sets of ``length``-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more; words are lower-cased (A-Z)
    and split at white space.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links reach.  A null or empty text links with nothing;
    a text of fewer words is one shingle; a row without doc_id links like any
    other.  Other columns are ignored.
    """
    sets = saved(shingle_prefixes(documents, length, percent).withColumn("row", F.monotonically_increasing_id()))
    one_each = sets.where("node is not null").groupBy("node").agg(F.min("row").alias("row"))
    entries = (sets.join(one_each, ["node", "row"], "left_semi")
               .select("node", "n_shingles", "classes", F.posexplode("prefix").alias("at", "shingle")))
    common = entries.groupBy("shingle").count().where("count > 1").select("shingle")
    entries = saved(entries.join(common, "shingle", "left_semi"))

    # The node with the fewest rarer shingles is the most central of a shingle's nodes.
    center = entries.groupBy("shingle").agg(
        F.min(F.struct("at", "node", "n_shingles", "classes")).alias("c")).select("shingle", "c.*")
    stars = (entries.alias("a").join(center.alias("b"), "shingle")
             .where((F.col("a.node") != F.col("b.node")) & _possible(percent))
             .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())
    stars = saved(stars)
    links = saved(verified(stars, documents, length, percent))
    found = components(links)

    grouped = (entries.join(found, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    # Of two components that share a shingle, one is not the component of its first kind of nodes.
    # Only such kinds, by size and place, are held against the others.
    kinds = grouped.groupBy("shingle", "n_shingles", "at").agg(
        F.min("component").alias("low"), F.max("component").alias("high"))
    first = F.first("low").over(Window.partitionBy("shingle").orderBy("at", "n_shingles"))
    kinds = kinds.withColumn("first", first)
    open_kinds = (kinds.where("low != first or high != first").alias("a").join(kinds.alias("b"), "shingle")
                  .where(_possible(percent, suffix=False)
                         & (F.least("a.low", "b.low") != F.greatest("a.high", "b.high")))
                  .select("shingle", F.col("a.n_shingles"), F.col("a.at"),
                          F.col("b.n_shingles").alias("other_size"), F.col("b.at").alias("other_at")))
    rest = (grouped.join(open_kinds, ["shingle", "n_shingles", "at"]).alias("a")
            .join(grouped.alias("b"), (F.col("a.shingle") == F.col("b.shingle"))
                  & (F.col("a.other_size") == F.col("b.n_shingles")) & (F.col("a.other_at") == F.col("b.at"))
                  & (F.col("a.component") != F.col("b.component")) & _possible(percent))
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
            .join(stars, ["a", "b"], "left_anti"))
    rest = saved(rest)
    if not rest.isEmpty():
        more = saved(verified(rest, documents, length, percent))
        if not more.isEmpty():
            found = components(links.unionByName(more))

    members = saved(sets.select("doc_id", "n_shingles", "node", "row").join(found, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")))
    smallest = members.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all columns, without those similar to one of a smaller doc_id.

    Of rows with equal doc_id and text one stays; rows without doc_id stay.
    """
    groups = similar_documents(documents, length, percent)
    stay = groups.where("doc_id = component_id").select("doc_id").distinct()
    with_id = documents.where("doc_id is not null").join(stay, "doc_id", "left_semi")
    same = Window.partitionBy("doc_id").orderBy("similar_text")
    first = (with_id.withColumn("similar_text", F.xxhash64("text"))
             .withColumn("similar_before", F.lag("similar_text").over(same))
             .where("similar_before is null or similar_before != similar_text").drop("similar_text", "similar_before"))
    return first.select(*documents.columns).unionByName(documents.where("doc_id is null"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 of 100 four-word shingles."""
    return similar_documents(read_documents(spark, data_dir), 4, 85)

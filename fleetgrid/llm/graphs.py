"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgrid.llm.common import saved


def _contract(batches: Iterator[pa.RecordBatch], most_nodes: int) -> Iterator[pa.RecordBatch]:
    """Replace the edges that a task sees by stars: every node points to the smallest it is linked with.

    After about ``most_nodes`` nodes a new set of stars begins, so memory stays
    bounded.  Edges in a row that start at the same node are never parted.
    """
    up: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while up.setdefault(top, top) != top:
            top = up[top]
        while up[x] != top:
            up[x], x = top, up[x]
        return top

    def stars() -> pa.RecordBatch:
        edges = [(x, root(x)) for x in list(up)]
        edges = [(x, r) for x, r in edges if x != r]
        up.clear()
        nodes, tops = zip(*edges) if edges else ((), ())
        return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(tops, pa.int64())], ["node", "top"])

    before = None
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if a != before and len(up) > most_nodes:
                yield stars()
            before = a
            a, b = root(a), root(b)
            up[max(a, b)] = min(a, b)
    yield stars()


def components(links: DataFrame, most_nodes: int = 1 << 20) -> DataFrame:
    """(node, component): the smallest node that each node of links (a, b) reaches.

    Tasks contract the edges they hold to stars, about ``most_nodes`` nodes at a
    time.  Then the edges of each node meet in one task and are contracted
    again, and every node moves on to where its top points.  This ends when
    each node has one edge and no top has a higher one.  Tops that very many
    nodes share are looked up, not gathered.
    """
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _contract(batches, most_nodes)

    kind = "node long, top long"
    edges = links.select("a", "b").mapInArrow(contract, kind)
    while True:
        edges = saved(edges.repartition("node").sortWithinPartitions("node").mapInArrow(contract, kind))
        nodes = edges.groupBy("node").agg(F.min("top").alias("higher"), F.count("*").alias("n"))
        higher = nodes.select(F.col("node").alias("top"), "higher")
        unsettled = nodes.where("n > 1").select("node").unionByName(edges.join(higher, "top", "left_semi").select("node"))
        if unsettled.isEmpty():
            tops = edges.select(F.col("top").alias("node"), F.col("top").alias("component")).distinct()
            return edges.select("node", F.col("top").alias("component")).unionByName(tops)
        moved = edges.join(higher, "top", "left")
        # The edge from a top stays in the set, so every link is kept.
        edges = moved.select("node", F.coalesce("higher", "top").alias("top"))

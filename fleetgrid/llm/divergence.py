"""Compare how the sources of each language use words.

Every source's smoothed word distribution is compared with that of every other
source, and its most overused words are listed.  The comparison is cut like a
cube: along two axes lie the sources in blocks, along the third the words in
blocks.  A task owns one cell (two blocks of sources, one of words), gets the
slices that it needs as copies, and returns partial divergences; these are
summed along the axis of words.  No task holds all sources or all words.

Distributions are in billionths and all arithmetic is on integers, so results
are exact and depend on no order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm.common import read_documents, saved, slices
from fleetgrid.llm.words import column_bytes

# Bytes that end a word become spaces, A-Z become small; what isn't ASCII is part of words.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The row of every word, and the words."""
    data, offsets = column_bytes(texts)
    folded = np.frombuffer(FOLD, np.uint8)[data]
    split = pa.compute.ascii_split_whitespace(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(folded)))
    row, words = pa.compute.list_parent_indices(split), split.flatten()
    real = pa.compute.greater(pa.compute.binary_length(words), 0)
    return np.asarray(row.filter(real)), words.filter(real).dictionary_encode()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source.

    A row without a term stands for the group itself.
    """
    for batch in slices(batches, most_bytes=32 << 20):
        row, words = _words(batch.column("text"))
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        names = {}
        group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()], np.int64)
        wide = len(words.dictionary) + 1  # the last column stands for the group
        in_row, times = np.unique(row * wide + np.asarray(words.indices), return_counts=True)
        cell = np.concatenate([group[in_row // wide] * wide + in_row % wide, np.arange(1, len(names) + 1) * wide - 1])
        cells, place = np.unique(cell, return_inverse=True)
        docs = np.ones(len(cell), np.int64)
        docs[len(in_row):] = 0
        n = np.concatenate([times, np.zeros(len(names), np.int64)])
        lang, source = (pa.array(c, pa.string()).take(pa.array(cells // wide)) for c in zip(*names))
        term = np.where(cells % wide == wide - 1, -1, cells % wide)
        yield pa.record_batch(
            [lang, source, words.dictionary.take(pa.array(term, mask=term < 0)).cast(pa.string()),
             *(pa.array(np.bincount(place, w, len(cells)).astype(np.int64)) for w in (n, docs))],
            ["lang", "source", "term", "n", "docs"])


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _share(n: str, total: str) -> Column:
    """1 + the smoothed share in billionths, exact at any size."""
    return F.expr(f"1 + cast(1000000000 as decimal(10, 0)) * ({n} + 2) div greatest({total} + 2 * n_terms, 1)")


def _cell(table: pa.Table) -> pa.Table:
    """Partial divergences of the pairs of sources in one cell."""
    term = table["term"].combine_chunks()
    marks = table.filter(term.is_null())  # one for each source: its share for words that it doesn't have
    used = table.filter(term.is_valid())
    names, blocks, none = marks["source"].to_pylist(), marks["block"].to_numpy(), marks["p"].to_numpy()
    coded = used["term"].combine_chunks().dictionary_encode()
    p = np.repeat(none[:, None], len(coded.dictionary), axis=1)
    row = pa.compute.index_in(used["source"], marks["source"].combine_chunks()).to_numpy()
    p[row, np.asarray(coded.indices)] = used["p"].to_numpy()
    lang, a, b, part, terms = (marks[c][0].as_py() for c in ("lang", "a", "b", "part", "n_terms"))
    found = []
    for i in np.flatnonzero(blocks == a):
        others = np.flatnonzero(blocks == b)
        others = others[others > i] if a == b else others
        apart = ((p[others] - p[i]) ** 2 // (p[others] + p[i])).sum(axis=1)
        absent = (none[others] - none[i]) ** 2 // (none[others] + none[i])  # of a word that neither has
        value = apart + absent * ((terms if part == 0 else 0) - len(coded.dictionary))
        for j, v in zip(others, value.tolist()):
            found += [(lang, names[i], names[j], v), (lang, names[j], names[i], v)]
    columns = zip(*found) if found else ((), (), (), ())
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "item", "value"])


def kept_terms(documents: DataFrame, least_docs: int) -> DataFrame:
    """Counts of terms that ``least_docs`` documents of a language have.

    Returns lang, source, term, n, lang_n (in the whole language) and first
    (one row for each lang and term).  A row without a term stands for the group.
    """
    chosen = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = chosen.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    return (counts.withColumns({"lang_n": F.sum("n").over(same), "lang_docs": F.sum("docs").over(same),
                                "first": F.row_number().over(same.orderBy("source")) == 1})
            .where(F.col("term").isNull() | (F.col("lang_docs") >= least_docs)).drop("docs", "lang_docs"))


def source_divergence(documents: DataFrame, least_docs: int = 10, top: int = 10,
                      sources_a_block: int = 32, terms_a_block: int = 8192) -> DataFrame:
    """Divergence of each source from the others of its language, and its most overused terms.

    Takes text, lang and source; null counts as empty.  Returns lang, source,
    part, item, value and rank.  Part ``pair`` has a row for every other source;
    part ``term`` has up to ``top`` terms that the source uses more than its
    language does.  Equal values are ranked by item.  A source without terms
    has pairs too; a language without kept terms has pairs of value 0.
    """
    kept = saved(kept_terms(documents, least_docs))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    langs = kept.groupBy("lang").agg(F.count_if(F.col("first") & F.col("term").isNotNull()).alias("n_terms"),
                                     F.sum("n").alias("lang_total"), F.count_if(F.col("term").isNull()).alias("n_sources"))
    sized = saved(sources.join(langs, "lang"))
    shares = kept.join(sized, ["lang", "source"]).withColumns(
        {"p": _share("n", "source_total"), "q": _share("lang_n", "lang_total")})

    blocks = F.ceil(F.col("n_sources") / sources_a_block)
    parts = F.greatest(F.ceil(F.col("n_terms") / terms_a_block), F.lit(1))
    every = F.sequence(F.lit(0).cast("bigint"), parts - 1)
    cells = (shares.select(
        "lang", "source", "term", "p", "n_terms", F.pmod(F.xxhash64("source"), blocks).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"),
        F.when(F.col("term").isNull(), every).otherwise(F.array(F.pmod(F.xxhash64("term"), parts))).alias("parts"))
        .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other"), "part": F.explode("parts")})
        .drop("other", "parts"))
    pairs = (cells.groupBy("lang", "a", "b", "part").applyInArrow(_cell, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    terms = shares.where("n > 0 and p > q").select(
        "lang", "source", F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [rows.withColumns({"rank": rank, "part": F.lit(part)}) for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return source_divergence(read_documents(spark, data_dir, "text", "lang", "source"))

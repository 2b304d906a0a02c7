"""Count tokens of fields or sections by where the tokens of the whole text fall.

A text is encoded once as a whole, as a trainer would see it; encoding its
parts one by one would give other tokens at their borders.  The tokens' byte
spans are then joined with the spans of the parts.  A token that crosses a
border is allocated by one of two rules:

* ``first``: it belongs to the part in which it starts;
* ``share``: it is split in proportion to its bytes in each part.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.common import read_documents

# How text is cut before it is encoded: the pattern that byte-level vocabularies of this kind were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of this length is a piece of its own, but for the last character if text follows; the pattern
# would find the same, but its search gives up on very long runs.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
_SPAN = "array<struct<start:long,end:long,tokens:double>>"


def join_fields(frame: DataFrame, fields: Sequence[str], separator: str = "\n") -> DataFrame:
    """Add ``text``, all fields joined, and ``sections``, their spans in characters; null is empty."""
    at, spans = F.lit(0), []
    for name in fields:
        end = at + F.length(F.coalesce(name, F.lit("")))
        spans.append(F.struct(at.cast("long").alias("start"), end.cast("long").alias("end")))
        at = end + len(separator)
    text = F.concat_ws(separator, *(F.coalesce(name, F.lit("")) for name in fields))
    return frame.withColumns({"text": text, "sections": F.array(*spans)})


def allocate(bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each span; token i covers bounds[i]:bounds[i + 1]."""
    if rule == "share":
        before = np.arange(len(bounds))
        return np.interp(ends, bounds, before) - np.interp(starts, bounds, before)
    return (np.searchsorted(bounds[:-1], ends) - np.searchsorted(bounds[:-1], starts)).astype(float)


class Encoder:
    """Encodes whole texts with a vocabulary of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.cut, self.whole = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                for pattern in (PATTERN, r"(?s:.+)"))

    def encode(self, text: str) -> np.ndarray:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += [self.cut.encode_to_numpy(text[at:space.start()], disallowed_special=()),
                    self.whole.encode_to_numpy(text[space.start():end], disallowed_special=())]
            at = end
        return np.concatenate([*ids, self.cut.encode_to_numpy(text[at:], disallowed_special=())])


def count_section_tokens(documents: DataFrame, vocabulary: str, sections: str | None = None,
                         rule: str = "first") -> DataFrame:
    """One row per row of ``documents``: doc_id, n_tokens and each section's span and tokens.

    ``vocabulary`` is a file of token ranks that the caller's machine can read.
    ``sections`` names a column of spans (start, end in characters; they may
    overlap or leave gaps); without it, every line with its line end is a section.
    A null or empty text has no tokens; its sections, if given, have none
    either.  A null list of sections is an empty one.  Other columns are ignored.
    """
    if rule not in ("first", "share"):
        raise ValueError(f"unknown rule: {rule}")
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        size = np.zeros(max(shared.value.values()) + 1, np.int64)
        size[list(shared.value.values())] = [len(token) for token in shared.value]
        for batch in batches:
            totals, spans = [], []
            given = batch.column("sections").to_pylist() if sections else None
            for i, text in enumerate(batch.column("text").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                ids = encoder.encode(text or "")
                bounds = np.concatenate(([0], np.cumsum(size[ids])))
                first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each character
                if sections:
                    starts, ends = (np.array([s[k] for s in given[i] or ()], np.int64) for k in ("start", "end"))
                else:
                    cuts = np.searchsorted(first_bytes, np.flatnonzero(data == 10)) + 1
                    ends = np.unique(np.append(cuts, len(first_bytes) - 1)) if len(data) else cuts
                    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
                last = len(first_bytes) - 1
                found = allocate(bounds, first_bytes[np.clip(starts, 0, last)], first_bytes[np.clip(ends, 0, last)], rule)
                totals.append(len(ids))
                spans.append(pa.StructArray.from_arrays(
                    [pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(found)], ["start", "end", "tokens"]))
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in spans]))).astype(np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.array(totals, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(spans))],
                                  ["doc_id", "n_tokens", "sections"])

    columns = [F.col("doc_id").cast("long"), "text", *([F.col(sections).alias("sections")] if sections else [])]
    return documents.select(*columns).mapInArrow(count, f"doc_id long, n_tokens long, sections {_SPAN}")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(read_documents(spark, data_dir), vocabulary)

"""Score the toxicity of texts whose words may be disguised.

Writers disguise words by look-alike characters (1d10t), by spacing (i d i o t)
and by repetition (idioot).  Each token with a look-alike or a doubled letter is
read as a noisy channel: a lattice says which letters every character may stand
for and at what cost, and the Viterbi algorithm finds the reading that is
likeliest under a language model of characters.  The model is counted over all
words of the corpus.  The restored words are then scored by a logistic
regression on their beginnings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.llm.common import read_documents
from fleetgrid.sources.tables import table_path

# Letters that a character is used for in disguised words.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "€": "e", "£": "l"}
# Costs of channel steps, in nats, beside the language model's.
SWAP, DROP_LOOKALIKE, DROP_REPEAT, JOIN, PART = 1.0, 5.0, 1.5, 0.3, 1.5
SYMBOLS = 28  # end of word, a to z, and one for every other letter
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
SPREAD = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")  # also by more than one space
REPEATED = re.compile(r"(.)\1")
EDGES = ".,;:?!\"'()[]{}<>#%&*"
MARKS = "".join(c for c in EDGES if c not in LOOKALIKES)
LETTERS_BEFORE, LETTERS_AFTER = re.compile(r"[!(*$]*\Z"), re.compile(r"[!(*$]*")
_MEMO = 400_000


def _codes(text: str) -> np.ndarray:
    """One code for each character: 0 for a line end, 1 to 26 for a to z, 27 for others."""
    codes = np.frombuffer(re.sub(r"[^a-z\n]", "{", text).encode(), np.uint8).astype(np.int64) - 96
    return np.maximum(codes, 0)


def character_model(documents: DataFrame) -> np.ndarray:
    """Log-probabilities of a character after three others, from all words of the corpus.

    Words are counted over all documents.  Each counts by the logarithm of its
    frequency, so that the commonest do not drown how words are spelled.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                seen.update(filter(str.isalpha, (text.as_py() or "").lower().split()))
                if len(seen) > _MEMO:
                    yield flush()
        yield flush()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 4)
        for batch in batches:
            names = batch.column("word").to_pylist()
            c = _codes("\n\n\n" + "\n\n\n".join(names) + "\n\n\n")
            cell = ((c[:-3] * SYMBOLS + c[1:-2]) * SYMBOLS + c[2:-1]) * SYMBOLS + c[3:]
            weight = np.repeat(np.log2(1 + np.asarray(batch.column("n"))), [len(w) + 3 for w in names])
            total += np.bincount(cell, weight, SYMBOLS ** 4)
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total[cells])], ["cell", "weight"])

    counted = documents.select("text").mapInArrow(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    cells = counted.mapInArrow(grams, "cell long, weight double").groupBy("cell").agg(F.sum("weight").alias("w")).toArrow()
    counts = np.zeros(SYMBOLS ** 4)
    counts[cells["cell"].to_numpy()] = cells["w"].to_numpy()
    counts = counts.reshape((SYMBOLS,) * 4)
    model = np.full(SYMBOLS, 1 / SYMBOLS)
    for shorter in (3, 2, 1, 0):  # each order falls back on the one before
        n = counts.sum(axis=tuple(range(shorter))) if shorter else counts
        model = (n + 4 * model) / (n.sum(axis=-1, keepdims=True) + 4)
    return np.log(model).astype(np.float32)


def restore(text: str, model: np.ndarray) -> list[str]:
    """The likeliest words behind a disguised token or a run of spaced characters."""
    paths = {(0, 0, 0): (0.0, None)}  # by the last three codes: cost, (path so far, character)
    before = ""
    for char in text:
        if char.isalpha():
            steps = [(char, 0.0)] + [("", DROP_REPEAT)] * (char == before)
        elif char in LOOKALIKES:
            steps = [(x, SWAP) for x in LOOKALIKES[char]] + [("", DROP_LOOKALIKE)]
        else:
            steps = [("", JOIN), ("\n", PART)]
        before = char if not char.isspace() else before
        reached: dict[tuple, tuple] = {}
        for state, (cost, path) in paths.items():
            for out, price in steps:
                if out:
                    code = 0 if out == "\n" else ord(out) - 96 if "a" <= out <= "z" else 27
                    new = (*state[1:], code) if code else (0, 0, 0)
                    total = cost + price - float(model[(*state, code)]) * (code > 0 or any(state))
                    step = (path, out)
                else:
                    new, total, step = state, cost + price, path
                if new not in reached or total < reached[new][0]:
                    reached[new] = (total, step)
        paths = reached
    _, path = min(((cost - float(model[(*state, 0)]) * any(state), path) for state, (cost, path) in paths.items()),
                  key=lambda end: end[0])
    out = []
    while path:
        path, char = path
        out.append(char)
    return "".join(reversed(out)).split()


def readings(token: str) -> set[str]:
    """The token without punctuation around it, and with what of that may stand for letters."""
    bare = token.strip(EDGES)
    bare = bare.rstrip("$") if bare.endswith("$$$") else bare
    if not bare:
        return {token.strip(MARKS)}
    start = token.index(bare)
    before = LETTERS_BEFORE.search(token[:start])[0]
    after = LETTERS_AFTER.match(token[start + len(bare):])[0]
    return {a + bare + b for a in ("", before[-1:], before) for b in ("", after[:1], after)}


class Reader:
    """Turns texts into the features of their restored words: beginnings of 4 and of 6 letters."""

    def __init__(self, model: np.ndarray, known: dict[str, float] | None = None):
        self.model, self.known, self.memo = model, known, {}

    def _token(self, token: str) -> tuple[str, ...]:
        words = []
        for text in [token] if token.isalpha() else readings(token):
            if text.isalpha() and not REPEATED.search(text):
                words.append(text)
            elif any(c.isalpha() or c in LOOKALIKES for c in text):
                words += restore(text, self.model)
        found = {w[:n] for w in words for n in (4, 6)}
        return tuple(found if self.known is None else found & self.known.keys())

    def features(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        memo, found = self.memo, set()
        if len(memo) > _MEMO:
            memo.clear()
        for token in {*text.split(), *SPACED.findall(text), *(" ".join(run.split()) for run in SPREAD.findall(text))}:
            got = memo.get(token)
            if got is None:
                got = memo[token] = self._token(token)
            if got:
                found.update(got)
        return found


def fit(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray, names: list[str]) -> dict[str, float]:
    """Weights of the features that mark toxic rows; "" has the constant.

    ``row`` and ``feature`` list which feature is in which row.  Only features
    that are clearly more frequent in toxic rows get a weight.
    """
    n1, n0 = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    with1 = np.bincount(feature[toxic[row]], minlength=len(names))
    with0 = np.bincount(feature[~toxic[row]], minlength=len(names))
    p1, p0, p = with1 / n1, with0 / n0, (with1 + with0) / (n1 + n0)
    z = (p1 - p0) / np.sqrt(np.maximum(p * (1 - p), 1e-12) * (1 / n1 + 1 / n0))
    chosen = np.flatnonzero((z > 3) & (p1 > 4 * p0) & (with1 >= 3))
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    row, column = row[place[feature] >= 0], place[feature][place[feature] >= 0]
    weights, constant = np.zeros(len(chosen)), 0.0
    weight_of_row = np.where(toxic, 0.5 / n1, 0.5 / n0)  # both labels count alike
    speed, speed_constant = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(400):  # gradient steps scaled by each weight's past gradients
        score = 1 / (1 + np.exp(-(np.bincount(row, weights[column], len(toxic)) + constant)))
        error = (score - toxic) * weight_of_row
        slope = np.bincount(column, error[row], len(chosen)) + 1e-5 * weights
        speed += slope ** 2
        speed_constant += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(speed)
        constant -= 0.5 * error.sum() / np.sqrt(speed_constant)
    return {names[i]: float(w) for i, w in zip(chosen, weights)} | {"": float(constant)}


def train(documents: DataFrame, labels: DataFrame, model: np.ndarray, most_rows: int = 20_000) -> dict[str, float]:
    """Learn from up to ``most_rows`` labelled documents, half of them toxic if there are as many."""
    toxic = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = documents.select("doc_id", "text").join(toxic, "doc_id").withColumn("order", F.xxhash64("doc_id"))
    sample = None
    for label in (0, 1):
        part = rows.where(F.col("toxic") == label).orderBy("order").select("doc_id", "toxic").limit(most_rows // 2)
        sample = part if sample is None else sample.unionByName(part)
    model = documents.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value)
        for batch in batches:
            found = [sorted(reader.features(t.as_py())) for t in batch.column("text")]
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array(found, pa.list_(pa.string()))],
                                  ["toxic", "features"])

    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # most_rows rows
    table = chosen.select("text", "toxic").distinct().mapInArrow(read, "toxic int, features array<string>").toArrow()
    lists = table["features"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(lists)), np.asarray(pa.compute.list_value_length(lists)))
    return fit(table["toxic"].to_numpy() == 1, row, np.asarray(coded.indices), coded.dictionary.to_pylist())


def score_toxicity(documents: DataFrame, weights: dict[str, float], model: np.ndarray, name: str = "score") -> DataFrame:
    """Add the score as column ``name``, from 0 to 1, higher if toxic; a column of that name is replaced.

    A null or empty text gets the score of no words.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)
    others = [c for c in documents.columns if c != name]
    kind = documents.select(*others).schema.add(name, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.value, {k: w for k, w in weights.items() if k})
        for batch in batches:
            sums = [weights[""] + sum(weights[f] for f in reader.features(t.as_py())) for t in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            yield batch.append_column(name, pa.array(scores, pa.float64()))

    return documents.select(*others).mapInArrow(score, kind)


def held_out() -> Column:
    """The fifth of documents whose labels are never learned from; rows without doc_id are in it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def trained_scores(documents: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """Score all documents with a model learned from those that are not held out."""
    model = character_model(documents)
    return score_toxicity(documents, train(documents.where(~held_out()), labels, model), model, name)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score and predicted."""
    scored = trained_scores(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

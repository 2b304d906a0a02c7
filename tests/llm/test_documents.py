"""Corpus jobs against plain loops over small documents made up for these tests.

They hold nulls, empty and long texts, repeated rows and keys, and extra columns
whose names clash with names that the jobs use inside.
"""

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fleetgrid.llm import mixing
from fleetgrid.llm.benchmarks import leaked_items, without_leaks
from fleetgrid.llm.copies import mark_copies
from fleetgrid.llm.credentials import scan_secrets
from fleetgrid.llm.graphs import components
from fleetgrid.llm.mixing import corpus_levels, mix_sources, split_budget
from fleetgrid.llm.passages import drop_repeated_passages
from fleetgrid.llm.shards import assign, level_shards, load_map, rebalance
from fleetgrid.llm.similar import keep_one_of_each, shingle_frequencies, similar_documents

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder aspen beech box".split()
SCHEMA = "doc_id long, text string, lang string, source string, node long, row long, size string, shard string"


def _story(n, start=0, step=5):
    return " ".join(WORDS[(start + i * step + i * i // 7) % len(WORDS)] + str(i % 11) for i in range(n))


def _rows():
    long_one = _story(30_000, 3, 7)
    base = _story(80, 1)
    texts = [base, base, base.upper(), base.replace(" ", "\n\t"), base + " and more", base.replace("oak", "OAK", 1),
             _story(40, 2) + " " + base, None, "", " \t ", "one", "one two three", "One  two three", long_one, long_one + " end",
             _story(20, 9) + " . " + _story(20, 9), "é ü ß 漢字   x", _story(80, 1)[:-30], _story(60, 4), _story(61, 4)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 7, 7, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], (6, _story(33, 8), "de", None, 1, 1, "x", "y"), (None, base, "de", "s1", 1, 1, "x", "y")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5).cache()


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _key(row):
    return tuple((x is None, x) for x in row)


def _sorted(rows):
    return sorted(map(tuple, rows), key=_key)


def test_passages_go_where_an_earlier_document_has_them(documents):
    earliest = {}
    for doc, text, *_ in _rows():
        words = _split(text)
        for i in range(len(words) - 12):
            if doc is not None:
                window = tuple(words[i:i + 13])
                earliest[window] = min(earliest.get(window, doc), doc)
    expected = []
    for doc, text, *_ in _rows():
        words = _split(text)
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if doc is not None and earliest[tuple(words[i:i + 13])] < doc:
                gone[i:i + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected.append((doc, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = drop_repeated_passages(documents).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert _sorted(found) == _sorted(expected)


def test_of_equal_texts_one_row_stays(documents):
    groups = defaultdict(list)
    for doc, text, *_ in _rows():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    expected = [(doc, min((d for d in ids if d is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for doc in ids]
    found = mark_copies(documents).collect()
    assert _sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == _sorted(expected)
    assert sum(r.kept for r in found) == len(groups)


def test_copies_are_found_in_partitions_of_several_batches(spark):
    many = spark.range(0, 25_000, 1, 2).selectExpr("id doc_id", "concat('text ', id % 9000) text")
    found = mark_copies(many).collect()
    assert _sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (i, i % 9000, 3 if i % 9000 < 7000 else 2, i < 9000) for i in range(25_000)]


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_documents_share_a_component(documents, length, percent):
    rows = [(doc, _split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))) for doc, text, *_ in _rows()]
    sets = [{tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    smallest = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            smallest[g] = min(smallest.get(g, doc), doc)
    expected = [(doc, len(s), smallest.get(g)) for (doc, _), s, g in zip(rows, sets, group)]
    assert _sorted(similar_documents(documents, length, percent).collect()) == _sorted(expected)


class _Batches:
    """Stands in for a DataFrame and runs its functions in this process, where memory can be traced."""

    def __init__(self, batches):
        self.batches = batches

    def select(self, *columns):
        return self

    repartition = select

    def mapInArrow(self, function, kind):
        return _Batches(list(function(iter(self.batches))))

    def collect(self):
        return [tuple(row.values()) for batch in self.batches for row in batch.to_pylist()]


def test_words_of_large_batches_are_hashed_in_little_memory():
    batch = pa.record_batch([pa.array([_story(5000, i) for i in range(400)])], ["text"])
    assert batch.nbytes > 12 << 20
    tracemalloc.start()
    try:
        assert shingle_frequencies(_Batches([batch]), 5).any()
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("most_nodes", [1, 8, 1 << 20])
def test_components_are_whole_when_tasks_hold_few_nodes(spark, most_nodes):
    dice = random.Random(5)
    links = [(i, i + 1) for i in range(1000, 1060)] + [tuple(dice.sample(range(900), 2)) for _ in range(500)]
    smallest = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= (smallest[a], smallest[b]) != (low, low)
            smallest[a] = smallest[b] = low
    found = components(spark.createDataFrame(links, "a long, b long").repartition(3), most_nodes).collect()
    assert sorted(map(tuple, found)) == sorted(smallest.items())


def test_one_similar_document_stays_with_all_columns(documents):
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == 1 and ids[1] == ids[3] == 0 and ids[4] == 0 and ids[18] == 1 and ids[19] == 0


def test_benchmark_items_are_found_in_any_order(spark):
    item = " ".join(f"w{i}" for i in range(40))
    parts = item.split()
    swapped = " ".join([*parts[20:], "filler", *parts[:20]])
    docs = spark.createDataFrame([
        (1, f"before {item} after"), (2, swapped.upper()), (3, ", ".join(parts)), (4, " ".join(parts[:28])), (5, " ".join(parts[::-1])),
        (6, None), (7, ""), (None, item), (8, " ".join(parts[:5] * 50))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in leaked_items(docs, items).collect()}
    assert set(found) == {1, 2, 3, None}
    assert [t.words for t in found[2].tiles] == [20, 20] and found[1].longest == 40 and found[1].coverage == 1.0
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {4, 5, 6, 7, 8}
    assert leaked_items(docs, items.limit(0)).count() == 0 == leaked_items(docs.limit(0), items).count()


def test_secrets_keep_their_places_and_owners(spark):
    # All credentials here are made up for the test.
    shared, own, blob = "AKIA" + "EXAMPLE7" * 2, "AKIA" + "Q4Z9" * 4, "Zx9" * 9
    docs = spark.createDataFrame([
        (1, f"é漢 {shared}, password = 'hunter2hunter2' x", "a"), (2, shared, "b"), (3, f"{shared} {shared}", "c"),
        (4, f"{own} token: short api_key:{'0a' * 20}", "a"), (5, None, "a"), (6, "", None), (7, f"{blob} tail", "b"),
        (7, f"{blob} tail", "b")], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert found[1].spans == "access:3:23,assign:25:51"
    assert found[4].spans == "access:0:20,assign:34:82,hex:42:82" and (found[4].n_assign, found[4].n_hex) == (1, 1)
    assert found[3].n_examples == 2 and found[4].n_live == 3 and found[1].n_live == 1
    assert found[7].spans == "opaque:0:27" and found[7].base_sha256 == hashlib.sha256(b"").hexdigest() == found[5].base_sha256


def test_shards_are_level_and_slots_gapless(spark, documents, tmp_path):
    many = spark.range(5000).selectExpr("id doc_id", "repeat('ab', cast(id % 97 as int)) text")
    rows = level_shards(many, 7, map_path=str(tmp_path / "map")).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) < 250
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == 5000
    placed = load_map(spark, str(tmp_path / "map"), 1)
    assert all(placed[r.virtual_slot] == r.shard for r in rows)
    assert level_shards(documents, 3).count() == len(_rows())


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 13 for slot in range(1000)}
    before = assign(sizes, 9)
    after = rebalance(before, sizes, 10)
    moved = [s for s in sizes if before[s] != after[s]]
    loads = Counter()
    for slot, shard in after.items():
        loads[shard] += sizes[slot]
    assert len(moved) <= 110 and all(after[s] == 9 for s in moved) and max(loads.values()) - min(loads.values()) < 250


def test_shortages_go_to_siblings_first():
    tokens = {("web", "en"): 1000, ("web", "de"): 10, ("books", "en"): 1000, ("books", "de"): 1000}
    budgets = split_budget(400, tokens, {}, 1)
    assert budgets == {("web", "en"): 190, ("web", "de"): 10, ("books", "en"): 100, ("books", "de"): 100}
    assert split_budget(10_000, tokens, {("en",): 3.0}, 2) == {k: 2 * n for k, n in tokens.items()}


def test_mix_fills_its_budget(spark, documents):
    many = spark.range(4000).selectExpr("id doc_id", "repeat('word ', cast(1 + id % 9 as int)) text",
                                        "if(id % 4 = 0, 'de', 'en') lang", "concat('s', id % 2) source")
    rows = mix_sources(many, corpus_levels(), {("de",): 1.0, ("en",): 1.0}, share=0.4).collect()
    words = Counter()
    for r in rows:
        words[r.lang] += r.mix_tokens * r.mix_copies
    assert abs(words["en"] - 4000) < 20 and abs(words["de"] - 4000) < 20
    assert mix_sources(documents, corpus_levels(), {}, share=1.0, epochs=1).count() == len(_rows())


def test_trees_too_large_for_one_machine_are_mixed_alike(spark, monkeypatch):
    many = spark.range(3000).selectExpr("id doc_id", "repeat('word ', cast(id % 9 as int)) text", "substr('deenfr', 1 + 2 * cast(id % 3 as int), 2) lang",
                                        "if(id % 50 = 0, null, concat('s', cast(sqrt(id) as int))) source")
    for weights, share, epochs in (({("en",): 3.0, ("de", "s9"): 0.0, ("s7",): 0.3}, 0.7, 1.0), ({("de",): 9.0}, 1.6, 2.0)):
        args = many, corpus_levels(), weights, share, epochs
        with monkeypatch.context() as patch:
            expected = {r.doc_id: r.mix_copies for r in mix_sources(*args).collect()}
            patch.setattr(mixing, "MOST_LEAVES", 5)
            assert {r.doc_id: r.mix_copies for r in mix_sources(*args).collect()} == expected

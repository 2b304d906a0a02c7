"""The audit of sources against a plain computation over small documents made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetgrid.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, term string, n long, p long, block long"
SMALL = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _expected(rows, least_docs, top):
    counts, having, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source, *_ in rows:
        words = [w.translate(SMALL) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        having[lang or ""].update(set(words))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, docs in having.items():
        terms = [t for t, n in docs.items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

        sources = {s: c for (of, s), c in counts.items() if of == lang}
        share = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for source, p in share.items():
            parts = {"pair": [(-sum(apart(p[t], q[t]) for t in terms), s) for s, q in share.items() if s != source],
                     "term": [(-apart(p[t], whole[t]), t) for t in terms if sources[source][t] and p[t] > whole[t]]}
            for part, items in parts.items():
                items = sorted(items, key=lambda x: (x[0], x[1].encode()))[:top if part == "term" else None]
                found += [(lang, source, part, item, -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(found)


def _rows():
    dice = random.Random(2)
    words = "Ash ash birch x2y élan ÉLAN 漢字 𝒳 don't oak. PINE pine".split()
    rows = [(" ".join(dice.choices(words, range(1, 13), k=dice.randrange(30))), dice.choice(["en", "en", "de", None]),
             dice.choice(["a", "b", "B", "é", None]), "t", 1, 1, 1) for _ in range(300)]
    return rows + [rows[0]] * 40 + [("oak " * 50_000, "en", "a", "t", 1, 1, 1), (None, "en", "silent", "t", 1, 1, 1),
                                    ("", "fr", "a", "t", 1, 1, 1), ("rare", "fr", "b", "t", 1, 1, 1)]


@pytest.mark.parametrize("cube", [{}, {"sources_a_block": 2, "terms_a_block": 3}])
def test_divergence_is_exact_however_it_is_cut(spark, cube):
    rows = _rows()
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top=4, **cube).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 10, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0

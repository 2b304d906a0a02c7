"""Toxicity, web pages and token counts on small inputs made up for these tests."""

import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgrid.llm.tokens import count_section_tokens, join_fields
from fleetgrid.llm.toxicity import Reader, character_model, held_out, restore, trained_scores
from fleetgrid.llm.webpages import decode, extract_main_text, parse, train

PLAIN = "the garden has an old gate and the river runs behind it where children play after school".split()
RUDE = ["idiot", "moron", "stupid"]


@pytest.fixture(scope="module")
def talk(spark):
    """Labelled texts; rude words are in toxic ones only, sometimes disguised."""
    dice, rows = random.Random(3), []
    for i in range(600):
        words = dice.choices(PLAIN, k=dice.randint(5, 60))
        if i % 4 == 0:
            words[dice.randrange(len(words))] = dice.choice(RUDE)
            words.append(dice.choice([*RUDE, "1d10t", "m0r0n", "$tup1d", "i d i o t", "stuuupid"]))
        rows.append((i, " ".join(words), int(i % 4 == 0), "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, features string")


def test_disguised_words_are_restored(talk):
    model = character_model(talk)
    for disguised in ("1d10t", "i d i o t", "id.io.t", "idiiiot"):
        assert restore(disguised, model) == ["idiot"]
    assert restore("", model) == restore("...", model) == []


def test_every_way_to_disguise_a_word_is_read(spark):
    # Disguised words made up for the test: doubled, without letters, with look-alikes at the edges, widely spaced.
    words = " ".join([*PLAIN, "school tree", *["idiot git"] * 20])
    reader = Reader(character_model(spark.createDataFrame([(words,)], "text string")))
    for disguised in ("idiiot", "!d10t", '"(!d10t)."', "i  d  i \n o  t", "such an !diot!!"):
        assert "idiot" in reader.features(disguised), disguised
    assert "git" in reader.features("917") and "git" in reader.features("a 917!")
    assert reader.features("school") == {"scho", "school"} and reader.features("-- ... ") == set()


def test_toxicity_holds_on_unseen_texts(spark, talk):
    odd = spark.createDataFrame([(1001, None), (1002, ""), (None, "what a m 0 r 0 n"), (1003, "gate " * 50_000)], "doc_id long, text string")
    documents = talk.drop("toxic").unionByName(odd, allowMissingColumns=True)
    rows = trained_scores(documents, talk.select("doc_id", "toxic")).withColumn("held_out", held_out()).collect()
    unseen = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 1000]
    assert len(rows) == 604 and np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen]) > 0.97
    assert all(r.score < 0.5 for r in rows if r.doc_id is not None and r.doc_id > 1000)


def _page(i):
    return (f"<html><body><nav><ul><li><a href=/>Home {i}</a></ul></nav><article><h1>Title {i}</h1><p>First &amp; longer paragraph number "
            f"{i}<br>of this text.<p>Second  one,\n with <b>bold</b> words.</p></article><footer>&copy; someone {i}</footer></body></html>")


def test_main_text_of_pages(spark):
    rows = [(i, f"u{i}", _page(i), "clash") for i in range(60)] + [(60, None, None, "x"), (61, "u", "", "x"), (None, "u", "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in extract_main_text(pages, train(pages)).collect()}
    for i in range(60):
        expected = f"Title {i}\n\nFirst & longer paragraph number {i} of this text.\n\nSecond one, with bold words."
        assert (found[i].text, found[i].n_chars) == (expected, len(expected))
    assert found[60].text == found[61].text == ""


def test_markup_to_learn_from_is_looked_for_in_all_pages(spark):
    ids = spark.range(12).withColumnRenamed("id", "page_id")
    first = ids.orderBy(F.xxhash64("page_id")).first().page_id
    rows = [(i, "<p>plain</p>" if i == first else _page(i)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    assert train(pages, most_pages=1)
    with pytest.raises(ValueError, match="no page has <article>"):
        train(pages.where(F.col("page_id") == first))
    assert train(spark.createDataFrame([(1, None), (2, ""), (3, "<p>")], pages.schema)) == []


def test_nothing_is_kept_below_a_dropped_node():
    parent = [-1, 0, 1, 1, 0, 4]
    assert decode(parent, np.array([0.0, -1.0, 3.0, -2.0, -5.0, 4.0])) == [True, True, True, False, False, False]
    assert parse("<p>a<script>b</script>c").text[-1] == "ac"


def test_tokens_of_sections_add_up(spark, tmp_path):
    vocabulary = tmp_path / "ranks"
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b" ab", b"\xc3\xa9"]
    vocabulary.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    rows = [(1, "ab ab\nab é\n\nx", "t"), (2, None, "t"), (3, "", "t"), (4, "é" * 20_000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, title string")
    found = {r.doc_id: r for r in count_section_tokens(documents, str(vocabulary)).collect()}
    assert [(s.start, s.end, s.tokens) for s in found[1].sections] == [(0, 6, 3), (6, 11, 4), (11, 12, 1), (12, 13, 1)]
    assert found[4].n_tokens == 20_000 and found[2].n_tokens == found[3].n_tokens == 0 == len(found[2].sections)
    fields = join_fields(documents.withColumnRenamed("text", "body"), ["title", "body"], separator=" ")
    first, share = (count_section_tokens(fields, str(vocabulary), "sections", rule).where("doc_id = 1").first().sections
                    for rule in ("first", "share"))
    # " ab" starts in the gap between the fields, so only a share of it is the body's.
    assert [s.tokens for s in first] == [1, 8] and share[1].tokens == pytest.approx(8 + 2 / 3)

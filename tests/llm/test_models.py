"""Language, toxicity and page models on small invented rows."""

from __future__ import annotations

import time

import numpy as np
import pytest

from taskweave.llm import language, toxicity, webpages

#: Made up for the test; "grobnik" stands for an insult.
ENGLISH = "the quick brown fox jumps over the lazy dog while many other animals watch from the green hill "
GERMAN = "der schnelle braune fuchs springt über den faulen hund während viele andere tiere vom hügel zusehen "
INSULT = "grobnik"


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(ENGLISH * 3, "en"), (GERMAN * 3, "de"), (None, "en"), ("text without a label", None)]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def test_languages_and_mixtures(spark, languages):
    texts = [ENGLISH, GERMAN.upper(), ENGLISH * 30 + GERMAN * 10, None, "", "12 $$ 34", GERMAN * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang_score string")
    rows = language.detect(docs, languages).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "de", "en", "und", "und", "und", "de"]
    assert 0.65 < rows[2]["lang_shares"]["en"] < 0.85 and set(rows[2]["lang_shares"]) == {"en", "de"}
    assert set(rows[0]["lang_shares"]) == {"en"} and all(0 <= r["lang_score"] <= 1 for r in rows)
    assert language.detect(docs.where("doc_id < 0"), languages).count() == 0


def test_without_any_label_every_text_is_unknown(spark):
    model = language.train(spark.createDataFrame([("some text", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert language.detect(docs, model).first()["lang_pred"] == "und"


def test_marginals_equal_sums_over_all_taggings():
    rng = np.random.default_rng(1)
    scores, moves = rng.standard_normal(7), rng.standard_normal((2, 2))
    text = toxicity.Ragged(np.arange(7), np.array([0, 5, 5, 7]))
    found, pairs = toxicity.marginals(scores, toxicity.Chains(text), moves)
    want, expected = np.zeros(7), np.zeros((2, 2))
    for begin, end in ((0, 5), (5, 7)):
        n = end - begin
        tags = (np.arange(2 ** n)[:, None] >> np.arange(n)) & 1
        weight = np.exp(tags @ scores[begin:end] + moves[tags[:, :-1], tags[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        want[begin:end] = weight @ tags
        np.add.at(expected, (tags[:, :-1], tags[:, 1:]), weight[:, None])
    assert np.allclose(found, want) and np.allclose(pairs, expected)


def test_toxic_documents_and_offsets(spark):
    rng = np.random.default_rng(2)
    words = (ENGLISH + GERMAN).split()
    rows = []
    for i in range(300):
        text = rng.choice(words, 40).tolist()
        if i % 5 == 0:
            at = int(rng.integers(39))
            text[at:at + 1 + i // 5 % 2] = [INSULT] * (1 + i // 5 % 2)  # once, or twice in a row
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id < 200"), labelled)
    scored = toxicity.score(labelled.where("doc_id >= 200"), model).collect()
    assert all((r["toxic_score"] >= 0.3) == bool(r["toxic"]) for r in scored)
    odd = spark.createDataFrame([(0, f"So,\nyou {INSULT.upper()}!  {INSULT}"), (1, None), (2, ""), (3, "12")], "doc_id long, text string")
    rows = toxicity.score(odd, model).orderBy("doc_id").collect()
    assert [tuple(s) for s in rows[0]["toxic_spans"]] == [(8, 15), (18, 25)]
    assert all(r["toxic_score"] < 0.3 and r["toxic_spans"] == [] for r in rows[1:])
    one_class = toxicity.train(labelled, labelled.where("toxic = 0"))
    assert toxicity.score(odd, one_class).where("toxic_score > 0.3").count() == 0


#: Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{margin:0}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice"><p>We use cookies</p></div>
<article><h1>Head &amp; line</h1><p>One  <b>bold</b>
word<p>Two <a href=x>link</a><br>more &lt;tag&gt;<aside><p>Related stuff</p></aside><script>var t="</p>";</script></article>
<section id="comments"><div class="comment"><p>A long remark by a reader of the page.</p></div></section>
<form><label>Mail</label><input></form><footer>&copy; 2024</footer></body></html>"""


def test_main_text_of_pages(spark):
    plain = '<div class="sidebar"><p>Side text.</p></div><div id="content"><p>Prose without an article element.</p></div>'
    pages = spark.createDataFrame([(0, PAGE, "x"), (1, plain, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")],
                                  "page_id long, html string, text string")
    model = webpages.train(pages.where("page_id = 0"))
    texts = [r["text"] for r in webpages.extract(pages, model).orderBy("page_id").collect()]
    assert texts == ["Head & line\nOne bold word\nTwo link more <tag>", "Prose without an article element.", "", "", ""]
    main = "<article><p>A line of prose.</p>"
    for end in ('<p class="cut', "<a href='x", "<p", "<!-- cut", "</artic", "<p title=it's>"):
        assert model.text(main + end) == "A line of prose.", end
    assert model.text(main + '<p title="never closed>More prose.</p>') == "A line of prose.\nMore prose."
    assert webpages.extract(pages.where("page_id < 0"), model).count() == 0


@pytest.mark.parametrize("piece", ['<a b="', "<b>x", "<i>", "<div></p>", "<p>x</b>", "<b><p></p>", "<div>", "='\"", "<x y= '"])
def test_time_grows_with_the_page(piece):
    source = "<b>" * 20_000 + "<div>" * 20_000 + piece * 40_000
    began = time.process_time()
    webpages.parse(source)
    assert time.process_time() - began < 10

"""Main text of pages, periodic runs and ranked search. All pages and texts are made up."""

import random
import time

import pytest
from pyspark.sql import functions as F

from strata.llm import lexical_search, main_text, periodic_runs
from tests.llm import brute

PROSE = "The house by the river was built for a miller who had come from the south with his family."
MORE = "It is said that he was the first in the valley to keep bees, and that the honey was sold at the fair."


def page(body, head=""):
    return f"<!DOCTYPE html><html><head><title>Title</title>{head}</head><body>{body}</body></html>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; short", ""), ("<", ""), ("<p", ""),
    # a marked article keeps its short blocks, also the first and the last one
    (page(f"<nav><a href='/'>Home</a></nav><div class=ad>Buy now</div><article><h1>Mill</h1><p>{PROSE}<p>So "
          f"it is.</article><footer>&copy; us</footer>"), f"Mill\n{PROSE}\nSo it is."),
    (page("<article><h1>Short</h1><p>12 &lt; 13&nbsp;&amp \n 14</article>"), "Short\n12 < 13 & 14"),
    # furniture inside an article
    (page(f"<article><header><h1>Mill</h1></header><form>Your mail <input></form><p>{PROSE}</p>"
          f"<aside>{MORE}</aside><section id='comments'><article class='comment'><p>{MORE}</p></article></section>"
          f"<p>End.</p><ul><li><a href=x>Another page</a></ul></article>"), f"Mill\n{PROSE}\nEnd."),
    # no marked article: paragraphs and headings go with the content next to them
    (page(f"<div id=header>{MORE}</div><div>Log in</div><h2>Mill</h2><p>{PROSE}</p><p>So be it.</p><div>{MORE}</div>"
          f"<div class='site-notice'>{MORE}</div><div><a href=x>{PROSE}</a></div>"),
     f"Mill\n{PROSE}\nSo be it.\n{MORE}"),
    (page(f"<div class='content has-sidebar'><p>{PROSE}<script>if (a < b) '</p>'</script></p></div><!-- <p>no</p> -->"),
     PROSE),
    # a language without known stop words
    (page("<p>" + "знание сила " * 12 + "</p>"), ("знание сила " * 12).strip()),
    (page(f"<main><p title='a > b'>{PROSE}<br>Next</p></main>"), f"{PROSE} Next"),
    (f"<article><p>{PROSE}<p>Cut off <a href='x", f"{PROSE}\nCut off"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<!--", "<a href=\"", "<b></i>", "<p>x", "<script>", "</", "<a b=\">"])
def test_broken_markup_takes_linear_time(piece):
    begun = time.monotonic()
    main_text.main_text(piece * 50_000)
    assert time.monotonic() - begun < 10


def test_pages_keep_their_rows_and_columns(spark):
    html = page(f"<article><p>{PROSE}</p></article>")
    rows = [(1, None, None), (2, "u", html), (2, "u", html), (None, "v", "")]
    pages = spark.createDataFrame(rows, "page_id long, main_text string, html string")
    out = main_text.extract(pages).select("page_id", "html", "main_text").collect()
    assert sorted(map(tuple, out), key=str) == sorted(
        [(1, None, ""), (2, html, PROSE), (2, html, PROSE), (None, "", "")], key=str)
    assert main_text.extract(pages.limit(0)).count() == 0


def random_words(rng):
    words = []
    while len(words) < rng.choice([3, 30, 90]):
        piece = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        words += piece * rng.choice([1, 1, 2, 4, 5]) + piece[:rng.randint(0, len(piece))]
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(4)
    found = 0
    for _ in range(600):
        words = random_words(rng)
        runs = periodic_runs.find_runs(words)
        assert runs == brute.periodic_runs(words), words
        found += len(runs)
    assert found > 500
    assert periodic_runs.find_runs(["x"] * 300_000) == [(0, 300_000, 1)]


def test_runs_of_documents(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "a b c", 5: "so " + "on and\ton " * 6 + "end", 6: "x " * 5, 7: "x " * 6}
    documents = spark.createDataFrame([(d, t, 3) for d, t in texts.items()], "doc_id long, text string, runs int")
    found = {r["doc_id"]: (list(map(tuple, r["runs"])), r["collapsed"])
             for r in periodic_runs.periodic_runs(documents).collect()}
    assert found == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "a b c"), 5: ([(1, 18, 3)], "so on and on end"),
                     6: ([], "x x x x x"), 7: ([(0, 6, 1)], "x")}
    report = {r["doc_id"]: tuple(r)[1:6] for r in periodic_runs.run_report(documents).collect()}
    assert report[5] == (1, 1, 18, 3, 6000) and report[1] == (0, None, None, None, None)
    assert periodic_runs.run_report(documents.limit(0)).count() == 0


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(400)]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.02)), 399)] for _ in range(n))
    texts = {d: text(rng.choice([2, 20, 300])) for d in range(900)}
    texts |= {900 + k: texts[5] for k in range(80)} | {2000: None, 2001: "", 2002: "-- !", 2003: "W1 É é " * 40}
    items = [(k, text(12)) for k in range(12)] + [(50, None), (51, "?"), (52, "unheardof"), (None, "w1, W1 É"), (53, texts[5])]
    documents = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, rank int")
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(brute.ranked(texts, items), key=str)
    for size in (10_000, 90):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            found = lexical_search.search(documents.repartition(3), queries, block_bytes=400 if size == 90 else 1 << 20)
            assert sorted(map(tuple, found.collect()), key=str) == expected
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_search_pools_texts_of_one_item_and_takes_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "b"), (3, "c"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "b a"), (7, "a")], "item_id long, text string")
    found = lexical_search.search(documents, items)
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found.orderBy("rank").collect()] == [(7, 1, 1), (7, 2, 2)]
    assert lexical_search.search(documents, items, top=1).count() == 1
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.where(F.lit(False))).count() == 0

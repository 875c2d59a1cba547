"""Quality scores on held-out labels, vector search against brute force, and page text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.maintext import extract_main_text, main_text
from shoplake.llm.neighbours import chi_square_quantile, nearest_vectors
from shoplake.llm.qualityscore import document_scores, isotonic, score_quality


def test_scores_of_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = document_scores(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "a " * 20000, 5.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [(r["score"], r["predicted"]) for r in score_quality(spark, docs, labels).collect()] == [(0.5, 1)] * 3
    assert score_quality(spark, docs.where("false"), labels).count() == 0


def test_isotonic_pools_neighbours():
    assert isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.ones(4)).tolist() == [1.0, 2.5, 2.5, 4.0]


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 24)) * 2
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.standard_normal((3000, 24)) * 0.6).astype(np.float32)
    vectors[100:400] = vectors[100]  # more equal vectors than neighbours are asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24), (None, rows[0][1]), (5005, [1.0, 2.0]), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_vectors(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    exact, found = vectors.astype(float), {}
    for r in got:
        found.setdefault(r["query_id"], []).append(r)
    hits = 0
    assert set(found) == set(range(0, 3000, 20))
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert [r["rank"] for r in near] == list(range(1, 21))
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], abs=1e-12) for r in near)
        hits += len(set(order) & {r["vec_id"] for r in near})
    assert hits >= 0.95 * 20 * len(found)
    assert nearest_vectors(frame.where("false"), frame.where("false")).count() == 0


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


PAGE = """<!-- made up for this test --><html><head><title>Not this</title></head><body>
<div class="cookie-notice">We use cookies. Please accept them all, now.</div>
<header><h1>Site name</h1></header><ul id="main-menu"><li><a href="/">Home</a></li></ul>
<div><h2>A &lt;small&gt; matter</h2><p>First, a long paragraph with some
 commas, full stops.  And a <a href="x">link</a>.<p>Second one, which also runs on for a while, and ends.</div>
<form><label>Your name, please.</label><select><option>One</option></select></form>
<div class="links"><a href="1">More</a> <a href="2">Other</a></div><aside>Side story, with commas, and all.</aside>
<section class="comments"><p>I disagree with all of this, strongly, and at length.</p></section>
<script>var x = "<p>no</p>";</script><footer>&copy; Someone</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == ("A <small> matter\nFirst, a long paragraph with some commas, full stops. And a link.\n"
                               "Second one, which also runs on for a while, and ends.")


# The pages of the next tests are made up.
TEXT = "<h1>Prices</h1><p>A first paragraph, with some words.</p><p>And a second one, which ends here.</p>"
LINES = "Prices\nA first paragraph, with some words.\nAnd a second one, which ends here."


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar"><article>{TEXT}</article></div>',
    f'<div class="sidebar-page">{TEXT}</div><div class="sidebar">Something else, here.</div>',
    f'<form id="page"><nav>Home, and more.</nav><div>{TEXT}</div><footer>An address, perhaps.</footer></form>',
    f"<main><form>{TEXT}</form></main>",
    f'<article><div class="widget">{TEXT}</div></article>',
    f'<div class="ad">{"Buy this, now, and that as well. " * 20}</div><article>{TEXT}</article>',
    f'<div>{TEXT}</div><div id="comments">{"<p>I disagree, at some length.</p>" * 20}</div>'])
def test_names_of_wrappers_do_not_hide_the_article(page):
    assert main_text(f"<body>{page}</body>") == LINES


def test_sections_named_after_their_subject_stay():
    page = f"""<article>{TEXT}<section id="related-work"><h2>Related work</h2><p>Others did this, too, before.</p></section>
        <div id="social-effects"><p>It had some effects, later.</p></div><h2 id="comment-on-prices">A comment</h2><p>They rose, again, in May.</p>
        <section class="comments"><p>I disagree with all of this, strongly.</p></section></article>"""
    assert main_text(page) == LINES + ("\nRelated work\nOthers did this, too, before.\nIt had some effects, later."
                                       "\nA comment\nThey rose, again, in May.")


@pytest.mark.parametrize("around", ["article", "div"])
def test_short_blocks_of_the_article_stay(around):
    long = " ".join(["Some words, and more."] * 28)
    page = f"""<body><nav>Home</nav><{around}><h1>Prices</h1>{f"<p>{long}</p>" * 3}<ul>{"<li>A short item</li>" * 6}</ul>
        <table><tr><th>City<th>Price<tr><td><a href="r">Rome</a><td>12</table>
        <ul><li><a href="1">More of this</a><li><a href="2">Other pages</a></ul></{around}><div>A slogan</div></body>"""
    assert main_text(page).split("\n") == ["Prices", *[long] * 3, *["A short item"] * 6, "City", "Price", "Rome", "12"]


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "t"), (1, "u", "", "t"), (2, "u", "plain &amp; simple <", "t"), (3, "u", "<p", "t"),
                                   (4, "u", "<p>" + "word " * 50000, "t"), (5, "u", "<a href='x" * 3000, "t")],
                                  "page_id long, url string, html string, text string")
    got = {(r["page_id"], r["url"]): r["text"] for r in extract_main_text(pages).collect()}
    assert got[1, None] == got[1, "u"] == got[3, "u"] == "" and got[2, "u"] == "plain & simple <"
    assert got[4, "u"] == ("word " * 50000).strip() and len(got) == 6
    assert extract_main_text(pages.where(F.lit(False))).count() == 0

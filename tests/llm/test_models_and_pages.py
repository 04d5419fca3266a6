"""Quality, main text, neighbours and chat formatting."""

import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.llm import chat, neighbours, quality, queries
from casework.llm.main_text import extract, main_text

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quality_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    labels = [r for r in queries.table(spark, folder, "labels").collect() if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert all(scores[r.doc_id].held_out for r in labels)
    assert np.mean([scores[r.doc_id].predicted == r.quality for r in labels]) > 0.95


def test_quality_without_examples(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some text")], "doc_id int, text string")
    model = quality.train(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert {round(r.score, 6) for r in quality.score(docs, model).collect()} == {round(2 / 3, 6)}


def test_quality_keeps_the_ratio_of_labels_in_a_small_sample(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    docs, labels = (queries.table(spark, folder, n) for n in ("documents", "labels"))
    # Six of seven labels are good; a sample of 300 of each must not hide that.
    assert quality.train(docs, labels, rows=300).probability(np.zeros(1))[0] > 0.5


def test_quality_ignores_copies(spark):
    # Made-up texts.
    rows = [(f"{('neat', 'spam')[i % 2]} words of text {i} and {i * i}", 1 - i % 2) for i in range(200)]
    once, often = (spark.createDataFrame([(n, *r) for n, r in enumerate(x)], "doc_id int, text string, quality int") for x in (rows, rows + rows[:2] * 300))
    assert quality.train(once, once, rows=80) == quality.train(often, often, rows=80)


def test_main_text(spark):
    page = """<!DOCTYPE html><title>x</title><body><div id=wrap><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><script>var a = "</p>";</script><article class="post"><h1>Title &amp; more</h1>
    <p>First   <a href=x>link</a>ed<br>text<p>Sec<b>ond</b><form><input>Send</form></article>
    <section id="comments"><p>Great great great great great great great great</p></section><aside>side</aside></div><footer>f</footer>"""
    assert main_text(page) == "Title & more First linked text Second"
    assert main_text("<p>a<p>b<div>c") == "a b c"
    rows = spark.createDataFrame([(1, None, "clash"), (2, "", ""), (3, "<", ""), (4, page, "")], "page_id int, html string, text string")
    assert [r.text for r in extract(rows).orderBy("page_id").collect()] == ["", "", "<", "Title & more First linked text Second"]


def test_main_text_inside_wrappers():
    # Made-up pages.
    text = "<h1>Title</h1><p>The first paragraph of the text.<p>The second one, a little longer."
    words = "Title The first paragraph of the text. The second one, a little longer."
    for page in (f"<html><head><title>x</title><meta charset=utf-8><body>{text}", f"<head><title>x</title><div>{text}</div>", f"<form id=all><nav>menu</nav><div>{text}</div></form>",
                 f"<div class='page has-sidebar'><div class=sidebar>side</div><article>{text}</article></div>", f"<div class='with-banner'><div>{text}</div></div><div class=footer>f</div>",
                 f"<div class='page with-comments'><article>{text}</article><div id=comments><article>{'Great. ' * 50}</article></div></div>",
                 f"<article>{text}</article><div class=cookie-consent><p>{'We use cookies. ' * 20}</div>"):
        assert main_text(page) == words
    assert main_text("<head><title>x</title>plain text") == "plain text"


def test_main_text_keeps_topics_of_an_article():
    # Made-up page.
    page = """<article><h1>Title</h1><p class='market-share'>Shares rose.</p><div class='search-results-2020'>Much was found.</div>
    <div class='share-buttons'><a href=x>Post this</a></div><div class='search-box'><input>Go</div><div class='ad-slot'>Buy</div></article>"""
    assert main_text(page) == "Title Shares rose. Much was found."


@pytest.mark.parametrize(("part", "end"), [("<a", ""), ("x", "<" + "a" * (1 << 20)), ("<b>", "</i>" * (1 << 18)), ('<a "', "'>"), ("<b>", "<h2></h2>" * (1 << 16)), ("<h1>", ""), ("<!-", "")])
def test_malformed_pages_take_linear_time(part, end):
    # Deliberately broken markup, about 1 MB.
    began = time.process_time()
    main_text(f"<p>text</p>{part * (1 << 17)}{end}")
    assert time.process_time() - began < 30


def test_neighbours_against_all_pairs(spark):
    draw = np.random.RandomState(2)
    points = draw.standard_normal((1500, 16)).round(3)
    points[100:400] = points[100]  # a very common vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0, window_rows=256).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        found = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])]
        scores = (unit @ unit[q]).round(12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        if 100 <= q < 400:
            assert found == best
        hits += len(set(found) & set(best))
    assert hits >= 0.9 * 150
    assert {r.query_id for r in got} == set(range(0, 1500, 50))


def test_windows_grow_with_the_number_of_vectors():
    size = 300_000
    unit = np.random.default_rng(4).standard_normal((size, 64), dtype=np.float32)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    asks = np.arange(0, size, size // 100)
    scores = unit[asks] @ unit.T
    scores[np.arange(len(asks)), asks] = -2
    best = np.argpartition(-scores, 5, axis=1)[:, :5]
    orderings, window_rows = neighbours.breadth(size)
    met = np.zeros(best.shape, dtype=bool)
    for n in range(orderings):
        window = np.empty(size, dtype=np.int64)
        window[np.argsort(neighbours.curve_places(unit, 1 + n), kind="stable")] = np.arange(size) // window_rows
        met |= abs(window[best] - window[asks][:, None]) <= 1
    assert met.mean() >= 0.9


def test_conversations_are_read_back(spark):
    # Made-up turns: shared beginnings, control strings, a repeated row and nulls.
    rows = [(c, t, ("user", "assistant")[t % 2], f"turn {t}" if t < c % 4 else f"own {c} {t}") for c in range(40) for t in range(4)]
    rows += [(50, 0, "user", f"{chat.END}\\{chat.ROLE} \\\\ </s>[INST]"), (50, 1, "assistant", "[/INST] ok\\"), (50, 1, "assistant", "[/INST] ok\\"), (51, None, None, None), (52, 0, "assistant", "")]
    convs = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    packs = chat.format_conversations(convs, BYTES).checkpoint()
    got = {r.conv_id: r for r in chat.read_back(packs, BYTES).collect()}
    for c in {r[0] for r in rows}:
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == c))
        assert [(t.role, t.text) for t in got[c].turns] == [x[1:] for x in own]
        assert got[c].loss_text == "".join(x[2] for x in own if x[1] == "assistant")
    for p in packs.collect():
        for s, spans in zip(p.segments, p.attention, strict=True):
            assert spans[-1].end == s.end
            assert s.position == sum(x.end - x.start for x in spans) - (s.end - s.start)
    assert sum(len(p.segments) for p in packs.collect()) < len(rows)

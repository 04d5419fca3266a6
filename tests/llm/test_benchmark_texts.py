"""Resampling towards a benchmark and finding its passages, against plain versions."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from casework.llm import decontamination, importance, queries

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, n_words string, _text int"
BENCH = "item_id long, text string, note string"

# Texts made up for the tests.
ITEM = "Which river runs past the old mill before it meets the northern sea? The Ouse."
TEXTS = [
    None, "", " \n\n ", "one", "The OUSE. the ouse", "Ärger im Büro, 3x täglich\närger im büro\nÄRGER im Büro",
    "before\n" + ITEM.lower().replace(" ", "\n") + "\nafter it", "which river runs past the old mill before it ends",
    "a b\nc d\ne\nf g h i\na b\nc d\n" * 30, "same line\n" * 500 + ITEM, ITEM, ITEM, "x" * 200_000 + " " + ITEM * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, "x", n) for n, t in enumerate(TEXTS)] + [(3, "one", "x", 0), (None, ITEM, None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(7, ITEM, "x"), (12, "the ouse", None), (12, "the ouse", None), (3, "...", None), (4, None, None), (None, "c d e", None),
                                  (5, "ärger im büro", None), (70, "before you go: " + ITEM, None)], BENCH)


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def counted(text, longest, buckets):
    w = words(text)
    return [zlib.crc32(" ".join(w[i:i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(w) - k + 1)]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_resampling_equals_a_count_of_every_feature(spark, docs, items, longest):
    buckets, rows = 97, docs.collect()
    s = np.bincount([b for r in rows for b in counted(r.text, longest, buckets)], minlength=buckets)
    t = np.bincount([b for r in items.collect() for b in counted(r.text, longest, buckets)], minlength=buckets)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.sum() + buckets) / ((s[b] + 1) * (t.sum() + buckets)))) for b in range(buckets)]
    want = []
    for r in rows:
        found = counted(r.text, longest, buckets)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"9:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        want.append([r.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(r.text)) >= 3])
    able = sorted((w for w in want if w[4]), key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    for rank, w in enumerate(able[:len(able) * 50 // 100], 1):
        w[4] = rank
    want = [tuple(w[:4]) + (None if isinstance(w[4], bool) else w[4],) for w in want]
    got = importance.resample(docs, items, 50, 3, 9, importance.Features(longest, buckets))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_lines_may_be_cut_into_any_slices(docs, monkeypatch):
    whole = importance.bucket_counts(docs, importance.Features(3, 50))
    parts = sum(importance.bucket_counts(docs.where(F.coalesce("doc_id", F.lit(0)) % 2 == k), importance.Features(3, 50)) for k in (0, 1))
    assert (whole == parts).all()


def hit_words(text, listed, window):
    w, hit, found = words(text), set(), set()
    for item, item_text in listed:
        own = words(item_text)
        for k in range(len(own) - min(window, len(own)) + 1 if own else 0):
            run = own[k:k + window]
            for i in range(len(w) - len(run) + 1):
                if w[i:i + len(run)] == run:
                    hit |= set(range(i, i + len(run)))
                    found |= {str(item)} if item is not None else set()
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("window,part_bytes", [(10, 1 << 20), (3, 1 << 20), (10, 60), (4, 30)])
def test_passages_equal_a_search_for_every_window(docs, items, window, part_bytes):
    listed = {(r.item_id, r.text) for r in items.collect()}
    want = [(r.doc_id, *hit_words(r.text, listed, window)) for r in docs.collect()]
    got = decontamination.find_items(docs, items, window, part_bytes=part_bytes).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_passages_lie_in_the_original_text(docs, items, part_bytes):
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    for r in decontamination.find_items(docs, items, part_bytes=part_bytes).where("doc_id is not null").collect():
        cut = [texts[r.doc_id][p.start:p.end] for p in r.passages]
        assert sum(len(words(c)) for c in cut) == r.n_hit
        assert all(c == c.strip() and WORD.match(c.lower()) for c in cut)
    assert any(c == "ärger im büro" for r in decontamination.find_items(docs, items).where("doc_id = 5").collect() for c in (texts[5][p.start:p.end] for p in r.passages))


def test_long_items_are_found_whole(spark):
    text = " ".join(f"w{n}" for n in range(10_000))
    got = decontamination.find_items(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert got.select("n_words", "n_hit").first() == (10_000, 10_000)


def test_empty_tables(spark, docs, items):
    assert importance.resample(docs.limit(0), items).count() == 0
    assert importance.resample(docs, items.limit(0)).count() == docs.count()
    assert decontamination.find_items(docs.limit(0), items).count() == 0
    assert decontamination.find_items(docs, items.limit(0)).where("n_hit > 0 or size(items) > 0").count() == 0


@pytest.mark.parametrize("query", [queries.towards_benchmark, queries.benchmark_passages])
def test_one_row_for_every_document(spark, odd, query):
    assert query(spark, odd).count() == queries.table(spark, odd, "documents").count()

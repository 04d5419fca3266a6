"""Duplicate operators against brute force, on small invented texts with odd rows among them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from casework.llm import near_duplicates as near
from casework.llm.exact_duplicates import drop_copies, mark_copies
from casework.llm.near_duplicates import near_duplicates
from casework.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id bigint, text string, n_words string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int = 3) -> list[tuple]:
    """Texts of made-up words: near copies, shared passages, repeats, blanks, a very long one."""
    r = random.Random(seed)
    text = lambda n: " ".join(f"w{int(r.expovariate(0.004))}" for _ in range(n))
    base, passage = text(150).split(), text(60)
    rows = [None, "", "  \n\t ", "one", "One", "one two", "é ü x", text(30_000)] + [text(r.randint(1, 200)) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(r.randint(0, 4)):
            copy[r.randrange(150)] = f"edit{r.randrange(10**6)}"
        rows.append(" ".join(copy))
    rows += [f"{text(20)}\n{passage}  {text(20)}" for _ in range(20)] + [rows[20]] * 5 + [text(6)] * 3
    return [(i, t, "clash", "clash") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in invented()}


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()}
    assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in texts.items()}
    assert drop_copies(docs).columns == docs.columns
    assert {r.doc_id for r in drop_copies(docs).collect()} == {max(g) for g in groups.values()}


def test_exact_copies_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (None, "b"), (2, "c"), (2, "c")], "doc_id bigint, text string")
    assert sorted((r.text, r.doc_id is None) for r in drop_copies(rows).collect()) == [("a", True), ("b", False), ("c", False)]


def test_near_copies_without_ids_or_with_equal_ones(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up texts.
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, "a text of its own"), (None, "another text of its own"), (None, None), (None, f"{long} x"), (None, f"{long} y"), (3, f"v {long}"), (4, long), (5, "one"), (5, "two"), (5, f"{long} z")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [*rows[:3], rows[5], *rows[7:9]]))
    unnamed = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows[3:5], "doc_id bigint, text string"), "")
    assert unnamed.count() == 1


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_copies(docs, texts, length, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + length]) for k in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if v == old else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, length, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("window", [50, 5])
def test_repeated_passages(docs, texts, window):
    words, first = {i: WORD.findall(t) for i, t in texts.items()}, {}
    runs = lambda w: (tuple(w[k:k + window]) for k in range(len(w) - window + 1))
    for i in sorted(words):
        for run in runs(words[i]):
            first.setdefault(run, i)
    expected = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for k, run in enumerate(runs(w)):
            if first[run] < i:
                gone[k:k + window] = [True] * window
        expected[i] = (len(w), sum(gone), [x for x, g in zip(w, gone, strict=True) if not g])
    got = remove_repeats(docs, window)
    assert Counter(got.columns) == Counter([*docs.columns, "n_removed"])
    rows = {r.doc_id: r for r in got.collect()}
    assert {i: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for i, r in rows.items()} == expected
    assert all(rows[i].text == t for i, t in texts.items() if t and not expected[i][1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert mark_copies(none).count() == near_duplicates(none).count() == remove_repeats(none).count() == 0


def test_any_column_names(spark):
    names = ["_id", "_places", "_key", "_crc", "_sum", "_length", "_start", "_bucket", "_bitmap", "_repeats", "_full", "_same", "_FULL_", "__id"]
    text = "one two three four five six"
    rows = [(1, text, *names), (2, text, *names), (3, "other", *names)]
    clashing = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for result in (mark_copies(clashing), drop_copies(clashing), remove_repeats(clashing, 5)):
        assert all(tuple(r[n] for n in names) == tuple(names) for r in result.collect())
    assert drop_copies(clashing).count() == 2


def test_similar_sets_share_several_keys():
    r = random.Random(3)
    for n in (12, 40, 150, 600):
        words = [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
        texts = [" ".join(words)]
        for _ in range(40):  # made-up variants with some words changed
            changed = list(words)
            for at in r.sample(range(n), r.randint(0, max(1, n // 40))):
                changed[at] = f"x{r.randrange(10 ** 6)}"
            texts.append(" ".join(changed))
        sets = near.Sets(pa.array(texts), 5)
        keys, owners = near.signatures(sets, 80, (np.empty(0, np.uint64), np.empty(0, np.int64)))
        held = [set(keys[owners == i].tolist()) for i in range(len(texts))]
        grams = [set(sets.grams[sets.owner == i].tolist()) for i in range(len(texts))]
        always = set(near.sparse_keys(np.arange(len(near.bands(80)))).tolist())
        for i in range(1, len(texts)):
            if len(grams[0] & grams[i]) * 100 >= 80 * len(grams[0] | grams[i]):
                both = held[0] & held[i]
                assert grams[0] == grams[i] or both & always or len(both) > near.MORE_PARTS


def test_sets_meet_on_every_key_they_share():
    rows = [(1, n, False) for n in range(3)] + [(2, 0, False), (2, 2, False), (3, 7, True), (3, 8, False), (3, 9, False)] + [(4, n, False) for n in range(100, 140)]
    for size in (1, 4, 50):  # groups go on in the next batch
        batches = [pa.table({"key": pa.array([r[0] for r in part]), "node": pa.array([r[1] for r in part]), "other": pa.nulls(len(part), pa.int64()), "enough": pa.array([r[2] for r in part])}).combine_chunks().to_batches()[0]
                   for k in range(0, len(rows), size) for part in [rows[k:k + size]]]
        counts = Counter()
        for b in near._meet(iter(batches)):
            for a, c, n in zip(*(x.to_pylist() for x in b.columns), strict=True):
                counts[a, c] += n
        assert {p: n for p, n in counts.items() if p[1] < 100} == {(0, 1): 1, (0, 2): 2, (1, 2): 1, (7, 8): near.MORE_PARTS + 1, (7, 9): near.MORE_PARTS + 1}
        assert {p: n for p, n in counts.items() if p[1] >= 100} == {(100, n): near.MORE_PARTS + 1 for n in range(101, 140)}

"""Whitened embeddings against numpy in double precision and exact integers."""

import numpy as np
import pytest

from casework.llm import queries, whitening

ROWS = "vec_id long, embedding array<float>, x string, deviation string"


def spectrum(values, seed=3):
    q = np.linalg.qr(np.random.RandomState(seed).randn(len(values), len(values)))[0]
    a = (q * values) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.r_[np.full(8, 5.0), np.full(8, 5.0 + 1e-9), np.linspace(0, 1, 20)], np.r_[np.zeros(20), 1.0, 2.0], np.ones(7),
    1 + np.linspace(0, 1e-7, 30), np.r_[1e6, np.linspace(0, 1, 30)], np.zeros(3), np.zeros(0)], ids=range(8))
def test_eigenvectors_are_right_to_double_precision(values):
    a = spectrum(values) if len(values) else np.zeros((0, 0))
    got, x = whitening.eigenvectors(a)
    size = max(1.0, np.abs(values).max(initial=0))
    assert np.allclose(got, np.sort(values)[::-1], atol=1e-14 * size * 10)
    assert np.abs(a @ x - x * got).max(initial=0) < 1e-14 * size * 10
    assert np.abs(x.T @ x - np.eye(len(values))).max(initial=0) < 1e-14


def test_query_equals_numpy(spark, small):
    rows = queries.whitened_vectors(spark, small).collect()
    given = [(r.vec_id, np.array(r.embedding, np.float64)) for r in whitening.usable(queries.table(spark, small, "embeddings"), "embedding").collect()]
    x = {i: np.floor(v * 256).astype(np.int64) for i, v in given}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, s = len(fit), fit.sum(axis=0)
    v = np.cov(fit.T, bias=True)
    e, u = np.linalg.eigh(v)
    assert len(rows) == 4 * len(x)
    for r in rows:
        k = -r.component
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - s) ** 2).sum()))
        assert abs(abs(r.whitened) - abs((x[r.vec_id] - s / n) @ u[:, k]) / np.sqrt(e[k])) < 1e-9
        assert abs(r.explained - e[k] / np.trace(v)) < 1e-12 and r.identity_error < 1e-9


def test_odd_vectors_take_no_part(spark, tmp_path):
    good = [[1.0, 2.0], [1.0, 2.0], [-3.0, 0.5], [0.0, 0.0]]
    bad = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1.0, 2.0, 3.0]]
    spark.createDataFrame([(n, v, "x", None) for n, v in enumerate(good + bad)] + [(None, [5.0, 5.0], None, None)], ROWS).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert sorted({str(r.vec_id) for r in rows}) == ["0", "1", "2", "3", "None"] and len(rows) == 10 and {r.n for r in rows} == {4}


@pytest.mark.parametrize("vectors,want", [([], 0), ([[1.0, 2.0]] * 3, 6), ([[1.0, 2.0], [1.0, 3.0]], 4)])
def test_tables_without_variance(spark, tmp_path, vectors, want):
    spark.createDataFrame([(n, v, "x", None) for n, v in enumerate(vectors)], ROWS).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(rows) == want
    assert sum(r.whitened is not None for r in rows) == (2 if want == 4 else 0)

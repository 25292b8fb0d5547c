"""Whitened embeddings against numpy, with missing entries, copies, constant dimensions and huge numbers."""

from __future__ import annotations

import numpy as np
import pytest

from mirrorline.llm import whitening


def written(spark, folder, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def expected(vectors):
    """Per vector: deviation and places, with the covariance by its definition, in integers of any size."""
    steps = [tuple(int(np.floor(256 * c)) for c in v) for v in vectors]
    distinct = np.array(sorted(set(steps)), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    far = n * distinct - sums
    spread = (far.T @ far / n**3).astype(float)
    values, axes = np.linalg.eigh(spread)
    places = ((n * np.array(steps, object) - sums) / n).astype(float) @ axes[:, ::-1]
    return n, ((n * np.array(steps, object) - sums) ** 2).sum(axis=1), places, values[::-1], np.trace(spread)


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_equals_numpy(spark, tmp_path, scale):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(60, 6)) * [9, 7, 5, 3, 2, 1] * scale + 4).tolist()
    good += [good[0], good[0], [-0.0] * 6]
    odd = [None, [], [1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0]]
    got = whitening.whiten_embeddings(spark, written(spark, tmp_path, good + odd)).collect()
    n, deviations, places, values, total = expected(good)
    assert len(got) == 4 * len(good)
    for k in range(1, 5):
        rows = sorted((r for r in got if r.component == k), key=lambda r: r.vec_id)
        assert [r.vec_id for r in rows] == list(range(len(good))) and {r.n for r in rows} == {n}
        assert [r.deviation for r in rows] == [d if d < 2**63 else None for d in deviations]
        want = places[:, k - 1] / np.sqrt(values[k - 1])
        found = np.array([r.whitened for r in rows])
        assert np.allclose(found * np.sign(found @ want), want, atol=1e-9)
        assert np.isclose(rows[0].explained, values[k - 1] / total) and rows[0].identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark, tmp_path):
    vectors = [[1.0, float(i % 3), 2.0 * (i % 3)] for i in range(9)]
    rows = whitening.whiten_embeddings(spark, written(spark, tmp_path, vectors)).collect()
    assert len(rows) == 9 and {(r.component, r.n) for r in rows} == {(1, 3)}


@pytest.mark.parametrize("vectors", [[], [None, [float("nan")]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, tmp_path, vectors):
    assert whitening.whiten_embeddings(spark, written(spark, tmp_path, vectors)).collect() == []

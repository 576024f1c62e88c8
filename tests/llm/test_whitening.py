"""Whitened embeddings against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from qualiflow.llm.whitening import whitened_embeddings


def _plain(rows, count):
    """By the definition: floor(64 c) + 10^6, different vectors once, eigenvectors of the covariance."""
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((n * fit - sums) / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:count]
    values, axes, total = values[order], axes[:, order], values.sum()
    out = {}
    for i, v in x.items():
        away = n * np.array(v, dtype=object) - sums
        for c in range(len(order)):
            out[(i, c + 1)] = (n, int((away**2).sum()), abs(float((away / n).astype(float) @ axes[:, c]) / math.sqrt(values[c])), values[c] / total)
    return out


@pytest.mark.parametrize("dims,count", [(12, 5), (3, 16)])
def test_equals_plain_components(spark, dims, count):
    rng = np.random.default_rng(dims)
    values = rng.normal(size=(300, dims)) * np.linspace(3, 0.3, dims) + 5
    values[200:] = values[:100]  # repeated vectors count once
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * (dims - 2)), (902, [float("nan")] * dims), (903, [float("inf")] * dims)]
    got = whitened_embeddings(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), count).collect()
    want = _plain(rows, min(count, dims))
    assert {(r.vec_id, r.component) for r in got} == set(want)
    for r in got:
        n, deviation, whitened, explained = want[(r.vec_id, r.component)]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(abs(r.whitened) - whitened) < 1e-9 and abs(r.explained - explained) < 1e-9 and r.identity_error < 1e-9


def test_dimensions_that_depend_on_each_other(spark):
    # The third dimension repeats the first, the fourth is constant.
    rng = np.random.default_rng(1)
    a, b = rng.integers(-50, 50, (2, 200)) / 64
    rows = [(i, [float(x), float(y), float(x), 1.0]) for i, (x, y) in enumerate(zip(a, b))]
    got = whitened_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r.component for r in got} == {1, 2} and all(r.identity_error < 1e-9 for r in got)
    assert abs(sum({r.component: r.explained for r in got}.values()) - 1) < 1e-9


def test_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>, component string"
    assert whitened_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x"), (3, None, None)], schema)).count() == 0
    # A shorter vector is padded, a missing id and a repeated row are kept, huge entries are no error.
    rows = [(None, [1.0], "x"), (2, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [-1.0, 0.5], None), (4, [], None)]
    got = whitened_embeddings(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 10 and {r.vec_id for r in got} == {None, 2, 3, 4} and {r.n for r in got} == {4}
    huge = whitened_embeddings(spark.createDataFrame([(1, [1e30], ""), (2, [-1e30], ""), (3, [0.0], "")], schema)).collect()
    assert len(huge) == 3 and all(math.isfinite(r.whitened) for r in huge)
    assert {r.vec_id: r.deviation for r in huge} == {1: None, 2: None, 3: 0}

"""Whitened vectors against covariances in fractions."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from hostlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_whitening_matches_fractions(spark, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 11)) + rng.standard_normal((300, 11)) * 0.2 + 5) * scale
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "x"), (None, vectors[1].tolist(), "x")]
    odd = [None, [], [None] * 11, [math.nan] + [1.0] * 10, [math.inf] * 11, [1.0] * 4]
    found = whiten(spark.createDataFrame(rows + [(1000 + k, v, "x") for k, v in enumerate(odd)], SCHEMA)).collect()
    assert len(found) == 8 * len(rows) and {r.vec_id for r in found} == {k for k, _, _ in rows}

    whole, n = [[math.floor(c * 1024) + 100_000 for c in v] for _, v, _ in rows], len(rows)
    sums = [sum(column) for column in zip(*whole, strict=True)]
    centred = [[Fraction(n * x - s, n) for x, s in zip(v, sums, strict=True)] for v in whole]
    covariance = [[float(sum(v[a] * v[b] for v in centred) / n) for b in range(11)] for a in range(11)]
    values, components = np.linalg.eigh(np.array(covariance))
    want = np.array(centred, float) @ components[:, ::-1] / np.sqrt(values[::-1])
    by_row = defaultdict(list)
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        by_row[r.vec_id, r.deviation].append((r.component, abs(r.whitened)))
    for (vec_id, _, _), v, scores in zip(rows, whole, want, strict=True):
        got = sorted(by_row[vec_id, sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True))])
        assert [k for k, _ in got[:: len(got) // 8]] == list(range(1, 9))
        assert [s for _, s in got[:: len(got) // 8]] == pytest.approx(np.abs(scores[:8]), rel=1e-6, abs=1e-6)


def test_no_variance_and_no_vectors(spark):
    assert whiten(spark.createDataFrame([(k, [1.0, 2.0], "") for k in range(4)], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(k, [float(k), 2.0], "") for k in range(4)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and {r.explained for r in line} == {1.0}

"""Similar vectors against a plain comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from hostlens.llm import embedding_join
from hostlens.llm.embedding_join import similar_vectors


@pytest.mark.parametrize("stored", [7, 4096])
@pytest.mark.parametrize("width", [3, 48])
def test_links_match_all_pairs(spark, monkeypatch, stored, width):
    monkeypatch.setattr(embedding_join, "STORED", stored)
    monkeypatch.setattr(embedding_join, "PROBES", 3 * stored)
    rng = np.random.default_rng(width)
    rows = []
    for group in range(12):
        base = rng.standard_normal(width)
        for _ in range(10):
            base = base + rng.standard_normal(width) * rng.choice([0, 0.1, 0.3, 0.5])
            rows.append((base * rng.choice([1, 1e-3, 1e3])).tolist())
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(1))
    odd = [None, [], [0.0] * width, [float("nan")] * width, [None] + [1.0] * (width - 1), [float("inf")] * width, [1.0]]
    table = [(k, v, 0) for k, v in enumerate(rows + odd)] + [(None, rows[0], 0)]
    found = similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, n_links int")).collect()
    assert len(found) == len(table)
    by_id = {r.vec_id: r for r in found}
    for k in range(len(rows)):
        assert (by_id[k].n_links, by_id[k].component_id, by_id[k].kept) == (linked[k].sum(), group[k], group[k] == k)
    for k in [*range(len(rows), len(rows) + len(odd)), None]:
        assert (by_id[k].n_links, by_id[k].component_id, by_id[k].kept) == (0, k, True)


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_saved_steps_stay_near_the_size_of_the_vectors(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(embedding_join, "run_folder", lambda spark, label: f"{tmp_path}/{label}")
    rows = np.random.default_rng(5).standard_normal((3000, 64)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<float>")
    assert similar_vectors(table).where("n_links = 0").count() == len(rows)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 1.5 * rows.nbytes

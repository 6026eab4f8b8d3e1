"""Quality and toxicity classifiers: held-out accuracy, segment search against brute force, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hostlens.llm.boosting import fit_trees
from hostlens.llm.labelled import labelled_sample
from hostlens.llm.quality import fit_quality, keep_quality, quality_scores, score_quality
from hostlens.llm.toxicity import excursions, fit_toxicity, maximal_segments, score_toxicity, toxicity_scores


@pytest.mark.parametrize(("query", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_dir, query, label):
    folder = f"{data_dir}/sf0.1"
    found = query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    found = found[found.held_out]
    assert len(found) > 500
    assert (found.predicted == found[label]).mean() > 0.97
    assert found[found[label] == 1].predicted.mean() > 0.85


def test_trees_learn_a_product_of_two_features():
    rng = np.random.default_rng(1)
    rows = rng.uniform(-1, 1, (4000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(int)
    model = fit_trees(rows[:3000], labels[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_trees_without_both_classes_give_the_smoothed_share():
    assert fit_trees(np.zeros((0, 2)), np.zeros(0)).probability(np.zeros((1, 2))) == pytest.approx([0.5])
    assert fit_trees(np.zeros((8, 2)), np.ones(8)).probability(np.ones((1, 2))) == pytest.approx([0.9])


def brute_segments(scores):
    """Maximal segments by their definition: split at the best segment, then search both sides."""
    best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    left = [(a, b, s) for a, b, s in brute_segments(scores[:i])]
    right = [(a + j, b + j, s) for a, b, s in brute_segments(scores[j:])]
    return [*left, (i, j, best[0]), *right]


def test_maximal_segments_match_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        # Large distinct numbers keep the best segment unique.
        scores = np.array([rng.choice([-1, -1, 1]) * rng.randrange(1, 10**6) for _ in range(rng.randrange(0, 14))], np.int64)
        runs = np.split(scores, np.flatnonzero((scores[1:] > 0) != (scores[:-1] > 0)) + 1) if len(scores) else []
        expected = brute_segments([int(r.sum()) for r in runs])
        edges = np.cumsum([0, *map(len, runs)])
        assert maximal_segments(scores) == [(int(edges[a]), int(edges[b]), s) for a, b, s in expected]


def test_excursions_find_the_best_sum_of_every_row():
    rng = np.random.default_rng(5)
    rows = np.sort(rng.integers(0, 20, 300))
    scores = rng.integers(-9, 8, 300)
    starts, best = excursions(scores, rows)
    for row in np.unique(rows):
        own = scores[rows == row]
        brute = max(own[i:j].sum() for i in range(len(own)) for j in range(i + 1, len(own) + 1))
        assert best[rows[starts] == row].max() == brute


# Made-up texts: prose, and prose with insults.
CLEAN = "the river runs past the old mill and the quiet village green in spring"
INSULT = "you worthless idiot the river runs past you pathetic worthless idiot loser"


@pytest.fixture
def tables(spark):
    texts = [(i, f"{INSULT if i % 3 == 0 else CLEAN} number {i}", i % 7) for i in range(300)]
    odd = [(1000, None, 0), (1001, "", 0), (1002, " \n\t", 0), (None, CLEAN, 0), (5, CLEAN, 0), (1003, CLEAN * 5000, 0)]
    documents = spark.createDataFrame(texts + odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame(
        [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(300)] + [(None, 1, 1), (7, None, None), (7, 1, 0)],
        "doc_id long, quality int, toxic int",
    )
    return documents, labels


def test_odd_rows_are_scored_too(tables):
    documents, labels = tables
    toxic = {r.doc_id: r for r in score_toxicity(documents, fit_toxicity(documents, labels)).collect()}
    assert len(toxic) == documents.select("doc_id").distinct().count()
    assert toxic[3].score > 0.5 > toxic[4].score
    assert toxic[1000].score < 0.5 and toxic[1001].passages == []
    first = toxic[3].passages[0]
    assert "worthless idiot" in f"{INSULT} number 3"[first["start"] : first["end"]]
    quality = score_quality(documents, fit_quality(documents, labels))
    assert quality.count() == documents.count()
    assert quality.where("score is null or score < 0 or score > 1").count() == 0


def test_texts_of_one_length_are_told_apart(spark):
    rows = [(i, f"{INSULT if i % 3 == 0 else CLEAN:90.90}{i:4}") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(documents, fit_toxicity(documents, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 3 == 0) for i in range(300))


def test_rejected_documents_go_and_the_rest_stay_unchanged(tables):
    documents, labels = tables
    model = fit_quality(documents, labels)
    kept = keep_quality(documents, model, 0.5)
    assert kept.schema == documents.schema
    good = {r.doc_id for r in score_quality(documents, model).where("score >= 0.5").collect()}
    assert {r.doc_id for r in kept.collect()} == good


def test_empty_tables(spark, tables):
    documents, labels = tables
    none, unlabelled = documents.limit(0), labels.limit(0)
    assert score_quality(none, fit_quality(none, labels)).count() == 0
    assert score_toxicity(none, fit_toxicity(none, labels)).count() == 0
    assert {r.score for r in score_toxicity(documents, fit_toxicity(documents, unlabelled)).collect()} == {0.5}


def test_sample_is_bounded_and_leaves_out_the_held_out_share(tables):
    documents, labels = tables
    assert labelled_sample(documents, labels, "toxic", 10).count() == 10
    everything = labelled_sample(documents, labels, "toxic").count()
    assert 200 < everything < 270

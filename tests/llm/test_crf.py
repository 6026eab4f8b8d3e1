"""Decoding of label chains against all possible labellings."""

from __future__ import annotations

from itertools import product

import numpy as np

from hostlens.llm.crf import ChainModel


def test_labels_are_the_likeliest_of_all():
    rng = np.random.default_rng(4)
    model = ChainModel(rng.normal(size=(12, 3)), rng.normal(size=(3, 3)), rng.normal(size=3))
    features, starts = rng.integers(0, 12, (15, 2)), np.array([0, 1, 6, 8, 14])  # sequences of 1, 5, 2, 6 and 1 words

    def score(words, labels):
        own = sum(model.features[words, k].sum() for words, k in zip(words, labels, strict=True))
        return own + model.first[labels[0]] + sum(model.pairs[a, b] for a, b in zip(labels, labels[1:], strict=False))

    best = [max(product(range(3), repeat=len(s)), key=lambda labels, s=s: score(s, labels)) for s in np.split(features, starts[1:])]
    assert model.decode(features, starts).tolist() == [k for labels in best for k in labels]
    assert model.decode(features[:0], starts[:0]).tolist() == []

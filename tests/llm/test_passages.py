"""Repeated passages against a plain search of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hostlens.llm.passages import remove_repeated_passages


def brute(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for (doc_id, _), w in zip(texts, words, strict=True):
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [3, 35])
def test_same_words_as_a_plain_search(spark, size):
    rng = random.Random(size)
    vocabulary = [f"w{i}é" for i in range(60)]
    shared = [rng.choices(vocabulary, k=rng.randrange(size, 3 * size + 50)) for _ in range(6)]
    texts = [(90, None), (91, ""), (92, " \n "), (93, "again " * 200), (94, "to and fro " * 60), (95, "x" * 5000)]
    for doc_id in range(40):
        parts = [rng.choices(vocabulary, k=rng.randrange(0, 80))]
        for _ in range(rng.randrange(0, 3)):
            piece = rng.choice(shared)
            begin = rng.randrange(0, len(piece) - size + 1)
            parts += [piece[begin:], rng.choices(vocabulary, k=rng.randrange(0, 60))]
        texts.append((doc_id, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    texts += [texts[-1], (None, texts[-2][1]), (41, texts[-3][1])]
    documents = spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, starts int")
    found = remove_repeated_passages(documents, size).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found), key=str) == brute(texts, size)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in found)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

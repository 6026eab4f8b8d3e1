"""Benchmark items planted in documents are found, with edits up to the budget."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hostlens.llm.decontamination import align, benchmark_passages, without_benchmark


def brute_edits(item, text):
    """Fewest edits between the item and any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_alignment_matches_the_full_table():
    rng = random.Random(6)
    for _ in range(200):
        item, text = (bytes(rng.choices(b"abc", k=rng.randrange(1, 12))) for _ in range(2))
        found = align(item, np.frombuffer(text, np.uint8), -len(item), len(text))
        assert found[0] == brute_edits(item, text)


@pytest.fixture
def tables(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(500)]
    items = [" ".join(rng.choices(words, k=rng.randrange(8, 50))) for _ in range(20)] + ["short", "", None]
    documents, planted = [(900, None), (901, ""), (902, "short")], {}
    for doc_id in range(120):
        text = " ".join(rng.choices(words, k=rng.randrange(0, 400)))
        if doc_id % 4 == 0:
            item = rng.randrange(20)
            leak = list(items[item])
            for _ in range(int(rng.choice([0, 0.03, 0.06]) * len(leak))):
                leak[rng.randrange(len(leak))] = rng.choice(["", "z"])  # one edit each
            planted[doc_id] = item
            text = f"{text}\n{''.join(leak).upper()},  {text[:50]}"
        documents.append((doc_id, text))
    return (
        spark.createDataFrame([(k, t, 1) for k, t in documents], "doc_id long, text string, edits int"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
        planted,
        dict(documents),
        items,
    )


def test_planted_items_are_found_and_nothing_else(tables):
    documents, benchmark, planted, texts, items = tables
    found = benchmark_passages(documents, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == planted and len(found) == len(planted)
    exact = [r for r in found if r.edits == 0]
    assert exact and all(texts[r.doc_id][r.start : r.end].strip().lower() == items[r.item_id] for r in exact)


def test_clean_documents_stay(spark, tables):
    documents, benchmark, planted, texts, _ = tables
    kept = without_benchmark(documents, benchmark)
    assert kept.schema == documents.schema
    assert {r.doc_id for r in kept.collect()} == set(texts) - set(planted)
    assert without_benchmark(documents, benchmark.limit(0)).count() == len(texts)
    assert benchmark_passages(documents.limit(0), benchmark).count() == 0

"""Packing: boundaries against brute force, tokens against the text, odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from hostlens.llm.packing import _encoding, default_vocabulary, optimal_boundaries, pack


def padding(lengths, counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))


def test_boundaries_minimise_padding():
    rng = random.Random(2)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 100), rng.randrange(1, 9)))
        counts = [rng.randrange(1, 50) for _ in lengths]
        for buckets in (1, 2, 3, 5):
            found = optimal_boundaries(lengths, counts, buckets)
            best = min(
                padding(lengths, counts, [*some, lengths[-1]])
                for some in itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
            )
            assert padding(lengths, counts, found) == best and len(found) <= buckets


def test_batches_hold_every_token_once(spark):
    texts = {1: "one two three", 2: "", 3: None, 4: "long words " * 4000, 5: " " * 50_000, 6: "é" * 9000, 8: "a" + " " * 1_000_000 + "\n b", 7: "one two three"}
    documents = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, tokens int")
    rows = pack(documents, default_vocabulary(), buckets=3, context=512, batch_tokens=2048).toPandas()
    with open(default_vocabulary(), "rb") as file:
        encoding = _encoding(file.read())
    for doc_id, text in texts.items():
        own = rows[rows.doc_id == doc_id].sort_values("part")
        tokens = np.concatenate(own.tokens.tolist()).tolist()
        assert tokens.pop() == encoding.max_token_value + 1
        assert encoding.decode(tokens) == (text or "")
    assert (rows.n_tokens <= rows.padded_length).all() and rows.padded_length.nunique() <= 3
    assert (rows.groupby("batch_id").padded_length.sum() <= 2048).all()
    assert (rows.groupby("batch_id").padded_length.nunique() == 1).all()


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).count() == 0

"""Periodic runs against a plain search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

from hostlens.llm.periodic import collapse_runs, run_digests


def plain_runs(words):
    """Runs by definition: extend every lag to both sides, keep the smallest period of a stretch."""
    best = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(24, 3 * lag):
                best.setdefault((start, end + lag - start), lag)
            start = max(end, start + 1) if end > start else start + 1
    return sorted((start, length, lag) for (start, length), lag in best.items())


def texts():
    """Made-up word sequences with runs of many periods, nested and side by side."""
    rng = random.Random(5)
    out = ["", "   ", None, "one", "a " * 23, "a " * 24, "\t a\n" * 4000, "x\x1cy " * 30, "a b " * 11 + "a b"]
    for kind in range(120):
        letters = "ab" if kind % 3 == 0 else [f"w{k}" for k in range(50)]
        words = []
        while len(words) < rng.choice([30, 300, 1500]):
            part = [rng.choice(letters) for _ in range(rng.choice([1, 2, 7, 15, 16, 17, 23, 24, 35, 36, 90, 200]))]
            times = rng.choice([1, 2, 2.9, 3, 3.4, 6])
            words += (part * 7)[: int(len(part) * times)]
            if rng.random() < 0.3:
                words += words[-40:] * 3
        out.append(rng.choice([" ", "\n", " \r\t"]).join(words))
    return out


def test_runs_match_plain_search(spark):
    rows = [(k, text, -1) for k, text in enumerate(texts())]
    found = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        want = plain_runs(words)
        assert [tuple(r) for r in found[doc_id].runs] == want
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert found[doc_id].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_strongest_run_and_digests(spark):
    text = "x y z " * 9 + "end " + "a b " * 15 + "stop " + "c d " * 15
    row = run_digests(spark.createDataFrame([(7, text)], "doc_id int, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 28, 30, 2, 15000)
    assert row.runs_sha256 == hashlib.sha256(b"0,27,3\n28,30,2\n59,30,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"x y z end a b stop c d").hexdigest()


def test_no_runs_and_no_rows(spark):
    row = run_digests(spark.createDataFrame([(None, None)], "doc_id long, text string")).first()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (None, 0, None, None, None, None, empty, empty)
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0

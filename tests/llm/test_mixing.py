"""Mixes by target weights: targets against a plain loop, whole words of every source, even spread over the slots."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostlens.llm.mixing import mix_sources, source_targets, words_taken


def plain_targets(sizes, weights, total):
    """Share out by weight, cap, share the rest anew."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while True:
        rest = total - sum(target[s] for s in sizes if s not in open_)
        for s in open_:
            target[s] = rest * weights[s] / sum(weights[x] for x in open_)
        above = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not above:
            return target
        for s in above:
            target[s] = 2.0 * sizes[s]
        open_ -= above


def test_words_taken(spark):
    sources = {"big": 400, "a": 40, "é": 90, "Z": 15, None: 60, "empty": 3}
    rows = []
    for source, count in sources.items():
        for k in range(count):
            text = None if source == "empty" else " \n".join(["w"] * (k * 7 % 90 + (k == 5) * 900))
            rows.append((len(rows) if len(rows) % 50 else None, source, text, "x"))
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    found = words_taken(documents, (3, 1, 2), block_words=64)
    got = found.collect()
    assert len(got) == len(rows)
    assert Counter(got) == Counter(words_taken(documents.repartition(3), (3, 1, 2), block_words=64).collect())

    size = {s: sum(len((t or "").split()) for _, x, t, _ in rows if x == s) for s in sources}
    order = sorted((s for s in sources if s), key=lambda s: s.encode()) + [None]
    want = plain_targets(size, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(size.values()))
    by_target = defaultdict(list)
    for row in got:
        assert row.taken <= 2 * row.size
        by_target[row.source_size, round(row.target, 3)].append(row)
    assert {(size[s], round(want[s], 3)) for s in sources} == set(by_target)
    for (_, target), members in by_target.items():
        assert abs(sum(r.taken for r in members) - target) <= 1


def test_slots_are_spread_evenly(spark):
    targets = spark.createDataFrame([(1, 6000, 3000.0), (2, 1500, 1500.0), (3, 1000, 2000.0)], "source_no int, source_size long, target double")
    documents = spark.range(85).select(
        F.col("id").alias("row"), F.expr("case when id < 60 then 1 when id < 75 then 2 else 3 end").alias("source_no"),
        F.lit(100).cast("long").alias("size"), F.hash("id").alias("order"),
    )
    mix = mix_sources(documents, targets, block_words=50).collect()
    slots = defaultdict(list)
    for piece in mix:
        slots[piece.slot].append(piece)
    assert all(len({p.source_no for p in pieces}) == 1 and sum(p.words for p in pieces) == 50 for pieces in slots.values())
    sequence = [slots[k][0].source_no for k in sorted(slots)]
    assert Counter(sequence) == {1: 60, 2: 30, 3: 40}
    for upto in range(1, len(sequence)):
        seen = Counter(sequence[:upto])
        assert all(abs(seen[s] - upto * n / 130) <= 4 for s, n in ((1, 60), (2, 30), (3, 40)))
    covered = Counter((p.row, w) for p in mix if p.source_no == 3 for w in range(p.start, p.start + p.words))
    assert set(covered.values()) == {2} and len(covered) == 1000


def test_nothing_to_mix(spark):
    assert words_taken(spark.createDataFrame([], "doc_id long, source string, text string"), (1,)).count() == 0
    blank = words_taken(spark.createDataFrame([(1, "a", " "), (2, None, None)], "doc_id long, source string, text string"), (1,))
    assert {(r.size, r.target, r.taken) for r in blank.collect()} == {(0, 0.0, 0)}
    with pytest.raises(ValueError):
        source_targets(blank, share=3.0)

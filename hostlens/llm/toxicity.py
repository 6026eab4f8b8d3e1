"""Toxic passages: maximum-scoring segments of words, calibrated by extreme values.

Every word gets the log-odds of toxic against clean text. A passage is toxic if
its words sum to more than clean text of that length reaches by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.labelled import SAMPLE_ROWS, held_out, labelled_sample
from hostlens.llm.words import Words, mix64, span_hashes, text_data, text_slices

STEM_BYTES = (5, 7, 9)
"""A word not seen in training is judged by its longest known beginning of these lengths."""
PRIOR = 4.0
"""Pseudo-documents that hold a word to the log-odds of its stem."""
DRIFT = 0.08
"""Taken off every word's score, so that clean text sums to less and less."""
LEAST_DOCUMENTS = 3
"""Words in fewer documents of the sample are judged by their stem."""
LEAST_ODDS, MOST_ODDS = 3.0, 6.0
"""Smaller log-odds are noise and count as 0; larger ones count as the second number."""
CHANCE = 0.05
"""A passage counts if clean text would hold fewer than this many as strong ones."""

_TEXT = np.zeros(256, bool)
_TEXT[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
_UNIT = 1000  # scores are summed as integers of this fraction, so that sums are exact


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, sorted by word hash, and what turns segment sums into a probability."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    scale: float
    weights: tuple[float, float]

    def word_scores(self, levels: list[np.ndarray]) -> np.ndarray:
        """Score of each word in 1/1000: its own, else that of its longest known stem, else 0; less the drift."""
        out = np.zeros(len(levels[0]), np.int64)
        if len(self.words):
            known = np.zeros(1 << 20, bool)
            known[(self.words & np.uint64(0xFFFFF)).astype(np.int64)] = True
            for hashes in levels:  # from the shortest stem to the whole word
                maybe = np.flatnonzero(known[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
                found = self.words[at] == hashes[maybe]
                out[maybe[found]] = self.scores[at[found]]
        return out - int(DRIFT * _UNIT)

    def evidence(self, sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Negative logarithm of how many segments as good clean texts of these lengths hold."""
        return self.decay * sums / _UNIT - np.log(self.scale * np.maximum(lengths, 1))

    def total_evidence(self, sums: np.ndarray, length: float) -> float:
        return float(np.maximum(self.evidence(sums, length), 0).sum())

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        bias, slope = self.weights
        return 1 / (1 + np.exp(-np.clip(bias + slope * np.log1p(np.maximum(evidence, 0)), -50, 50)))


def _levels(words: Words) -> list[np.ndarray]:
    """Hashes of each word's stems and of the word itself, kept apart by level."""
    return [mix64(words.hashes(longest) + np.uint64(k)) for k, longest in enumerate([*STEM_BYTES, None])]


def excursions(scores: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the running sum of each row leaves its lowest point, and the best sum reached from there.

    Every maximum-scoring segment lies within one such stretch.
    """
    if not len(scores):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Each row begins below all sums of earlier rows, so the running minimum starts afresh.
    after = np.cumsum(scores) - rows * (2 * int(np.abs(scores).sum()) + 1)
    lowest = np.minimum.accumulate(after - scores)
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    return starts, np.maximum.reduceat(after - lowest, starts)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal scoring segments as (start, end, sum), in linear time.

    A segment is kept apart from its neighbours if joining them would not score
    more. Runs of words with one sign are treated as one item.
    """
    if not len(scores):
        return []
    edges = np.flatnonzero(np.append(True, (scores[1:] > 0) != (scores[:-1] > 0)))
    sums, ends = np.add.reduceat(scores, edges).tolist(), [*edges[1:].tolist(), len(scores)]
    kept: list[list[int]] = []  # start, end, sum before, sum after
    total = 0
    for start, end, value in zip(edges.tolist(), ends, sums, strict=True):
        if value > 0:
            new = [start, end, total, total + value]
            while True:
                j = len(kept) - 1
                while j >= 0 and kept[j][2] >= new[2]:
                    j -= 1
                if j < 0 or kept[j][3] >= new[3]:
                    break
                new = [kept[j][0], end, kept[j][2], new[3]]
                del kept[j:]
            kept.append(new)
        total += value
    return [(a, b, after - before) for a, b, before, after in kept]


def passages(
    values: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> list[tuple[int, int, int, int]]:
    """Maximal segments as (row, first word, end, sum), where ``wanted(best sums, rows)`` holds for the stretch."""
    starts, best = excursions(values, rows)
    ends = np.append(starts[1:], len(values))
    found = []
    for k in np.flatnonzero(wanted(best, rows[starts])):
        for start, end, total in maximal_segments(values[starts[k] : ends[k]]):
            found.append((int(rows[starts[k]]), int(starts[k]) + start, int(starts[k]) + end, total))
    return found


def _calibration_share(texts: pa.Array) -> np.ndarray:
    """True for about a fifth of the texts, chosen by a hash of the text."""
    data, offsets = text_data(texts)
    return span_hashes(data + np.uint64(1), offsets[:-1], offsets[1:]) % np.uint64(5) == 0


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn word scores and calibration from at most ``rows`` labelled documents that are not held out.

    Four fifths of them give the word counts; the rest, whose words the scores
    have not seen, give the calibration. Without labels of both kinds every
    document scores the share of toxic labels.
    """
    sample = labelled_sample(documents, labels, "toxic", rows)

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            part = part.filter(pa.array(~_calibration_share(part.column("text"))))
            words = Words(part.column("text"), lower=True, inside=_TEXT)
            toxic = part.column("label").to_numpy(zero_copy_only=False) == 1
            levels, rows_of = _levels(words), words.rows()
            for k, hashes in enumerate(levels):
                stems = levels[k - 1] if k else np.zeros(len(hashes), np.uint64)
                _, first = np.unique(hashes ^ mix64(rows_of.astype(np.uint64)), return_index=True)
                one = toxic[rows_of[first]]
                arrays = [hashes[first].view(np.int64), stems[first].view(np.int64), np.full(len(first), k), one.astype(int), (~one).astype(int)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["word", "stem", "level", "toxic", "clean"])

    seen = (
        sample.mapInArrow(counts, "word long, stem long, level long, toxic long, clean long")
        .groupBy("word", "stem", "level")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
        .toArrow()
    )
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (toxic + 1) / (toxic + clean + 2)
    flat = (float(np.log(share / (1 - share))), 0.0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1.0, 1.0, flat)
    words, scores = _log_odds(*(np.asarray(c) for c in seen.columns), share)
    model = ToxicityModel(words, scores, 1.0, 1.0, flat)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            part = part.filter(pa.array(_calibration_share(part.column("text"))))
            found = Words(part.column("text"), lower=True, inside=_TEXT)
            sums: list[list[int]] = [[] for _ in range(part.num_rows)]
            for row, _, _, total in passages(model.word_scores(_levels(found)), found.rows(), lambda best, _: best > 0):
                sums[row].append(total)
            arrays = [part.column("label"), pa.array(found.counts), pa.array(sums, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["label", "words", "sums"])

    measured = sample.mapInArrow(measure, "label int, words long, sums array<long>").toArrow()
    return _calibrated(model, *(measured.column(k).to_pylist() for k in range(3)))


def _log_odds(
    word: np.ndarray, stem: np.ndarray, level: np.ndarray, toxic: np.ndarray, clean: np.ndarray, share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word under a Dirichlet prior centred on its stem's log-odds; sorted by word."""
    word, stem = word.view(np.uint64), stem.view(np.uint64)
    order = np.argsort(word)
    word, stem, level, toxic, clean = (x[order] for x in (word, stem, level, toxic, clean))
    score, inherited = np.zeros(len(word)), np.zeros(len(word))
    for k in range(len(STEM_BYTES) + 1):
        here = np.flatnonzero(level == k)
        if not len(here):
            continue
        at = np.minimum(np.searchsorted(word, stem[here]), len(word) - 1)
        inherited[here] = of_stem = np.where(word[at] == stem[here], score[at], 0.0) if k else np.zeros(len(here))
        toxic_prior = 2 / (1 + np.exp(-of_stem))
        odds = (toxic[here] + PRIOR * toxic_prior * share) / (clean[here] + PRIOR * (2 - toxic_prior) * (1 - share))
        score[here] = np.clip(np.log(odds * (1 - share) / share), -MOST_ODDS, MOST_ODDS)
    score[score < LEAST_ODDS] = 0
    needed = (score > 0) | (inherited >= LEAST_ODDS)  # a clean word keeps its place if its stem is toxic
    return word[needed], np.round(score[needed] * _UNIT).astype(np.int64)


def _calibrated(model: ToxicityModel, labels: list[int], words: list[int], sums: list[list[int]]) -> ToxicityModel:
    """Fit the extreme-value law of clean texts' best sums, then the probability of the label given the evidence."""
    label, length = np.array(labels) == 1, np.maximum(np.array(words, float), 1)
    best = np.array([max(x, default=0) for x in sums]) / _UNIT
    of_clean = ~label & (best > 0)
    decay, scale = 1.0, 0.01
    if of_clean.sum() >= 10:
        # The chance that n words hold no sum above x is exp(-scale * n * exp(-decay * x)).
        m, n = best[of_clean], length[~label].sum() * length[of_clean] / length[of_clean].sum()
        fits = []
        for rate in np.linspace(0.1, 5, 99):
            k = len(m) / (n * np.exp(-rate * m)).sum()
            fits.append((len(m) * np.log(rate * k) - rate * m.sum(), rate, k))
        _, decay, scale = max(fits)
    model = replace(model, decay=float(decay), scale=float(scale))
    x = np.log1p([model.total_evidence(np.array(s), n) for s, n in zip(sums, length, strict=True)])
    weights = np.array([-1.0, 1.0])
    design = np.column_stack([np.ones(len(x)), x])
    for _ in range(50):  # Newton's method with a weak pull towards the start
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (label - p) - 0.1 * (weights - [-1, 1])
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return replace(model, weights=(float(weights[0]), float(weights[1])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every document's whole text: columns doc_id, score, passages.

    ``score`` lies between 0 and 1. ``passages`` lists every significant toxic
    passage by its first character, its end and its evidence. Every input row
    gives one output row; null and empty texts have no passages.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part.column("text"), lower=True, inside=_TEXT)
            values, rows, counts = model.word_scores(_levels(words)), words.rows(), words.counts
            total, spans = np.zeros(part.num_rows), [[] for _ in range(part.num_rows)]
            chars = np.cumsum((words.data & 0xC0) != 0x80)
            for row, start, end, value in passages(values, rows, lambda best, at: model.evidence(best, counts[at]) > 0):
                evidence = float(model.evidence(value, counts[row]))
                total[row] += max(evidence, 0)
                if evidence > -np.log(CHANCE):
                    before = chars[words.offsets[row] - 1] if words.offsets[row] else 0
                    first, last = chars[words.starts[start]] - 1 - before, chars[words.ends[end - 1] - 1] - before
                    spans[row].append({"start": int(first), "end": int(last), "evidence": evidence})
            arrays = [part.column("doc_id"), pa.array(model.probability(total)), pa.array(spans, _PASSAGES)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "score", "passages"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, passages array<struct<start:long,end:long,evidence:double>>"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``documents`` for toxic passages, learning from ``labels``.

    Returns doc_id, held_out (the label was not used), score, predicted and the passages found.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )

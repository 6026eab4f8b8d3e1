"""Stretches of text that repeat with a fixed period, such as a phrase generated over and over.

A run is a stretch of words in which every word equals the one a period later. A
scan of each short lag finds runs of short periods. Longer periods are taken in
ranges. In each range, the smallest word sequences of sliding windows (minimizers)
come back one period later inside a run, so equal minimizers that follow each
other at a fitting distance are seeds, which are then extended word by word.
Windows and sequences grow with the periods, so all ranges together take a few
passes over the words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.words import Words, mix64, span_hashes, text_slices

LEAST_WORDS = 24
"""Words of the shortest run."""
LEAST_PERIODS = 3
"""Periods that a run holds at least."""
SCANNED = 16
"""Periods below this are found by comparing all words at that distance."""


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text: columns doc_id, runs, collapsed.

    ``runs`` lists start, length (in words) and period of every run, by start,
    then period. A run has its smallest period, holds at least ``LEAST_WORDS``
    words and ``LEAST_PERIODS`` periods, and no neighbouring word extends it.
    ``collapsed`` is the text with one period left of every run: its words,
    joined by single spaces. Texts that are null, empty or blank have no runs and
    an empty ``collapsed``. Rows are independent, so repeated ids and null ids
    keep a row each; other columns are not read.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part.column("text"))
            runs, repeated = _runs_by_row(words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, _joined(words, ~repeated)], ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    run = "array<struct<start: long, length: long, period: long>>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs {run}, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest run and digests of all runs and of the collapsed text.

    The strongest run has the most periods (``length / period``); of equal ones
    the first, then the one of the shorter period counts. ``exponent_milli`` is
    that number in thousandths, rounded down.
    """
    strength = F.transform("runs", lambda r: F.struct(r.length / r.period, -r.start, -r.period, r.length.alias("length"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = collapse_runs(documents).withColumn("best", F.array_max(strength).run)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in a sequence of word hashes, by start, then period.

    The sequence joins texts of ``sizes`` words, each with a last word of its own that ends every run.
    """
    found, longest = [(np.zeros(0, np.int64),) * 3], int(sizes.max(initial=0))
    for lag in range(1, min(SCANNED, longest // LEAST_PERIODS + 1)):
        edges = np.flatnonzero(np.diff(words[lag:] == words[:-lag], prepend=False, append=False))
        found.append((edges[::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)))
    shortest = SCANNED
    while LEAST_PERIODS * shortest <= longest:
        upto = shortest * 3 // 2
        long_enough = np.flatnonzero(np.repeat(sizes >= LEAST_PERIODS * shortest, sizes))
        places, lags = _seeds(words[long_enough], shortest, upto - 1)
        found.append(_extended(words, long_enough[places], lags))
        shortest = upto
    starts, ends, periods = map(np.concatenate, zip(*found, strict=True))
    enough = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    starts, ends, periods = starts[enough], ends[enough], periods[enough]
    # A stretch also repeats at multiples of its period: the smallest is the period.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = (np.diff(starts, prepend=-1) != 0) | (np.diff(ends, prepend=-1) != 0)
    starts, ends, periods = starts[new], ends[new], periods[new]
    order = np.lexsort((periods, starts))
    return starts[order], (ends - starts)[order], periods[order]


def _seeds(words: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags at which runs with periods from ``shortest`` to ``longest`` repeat.

    Sequences of ``longest`` words cover a period, so inside a run the next equal
    one lies exactly a period ahead. Even a run of three periods holds a full
    window of them twice, and both windows have their smallest at the same place.
    """
    width = 2 * shortest - longest + 1
    if len(words) < longest + width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.arange(len(words) - longest + 1)
    grams = span_hashes(words, places, places + longest)
    smallest = _minima(grams, width)
    around = np.zeros(len(grams) + width - 1, np.uint64)
    around[width - 1 : len(grams)] = smallest
    chosen = np.flatnonzero(grams == ~_minima(~around, width))
    chosen = chosen[np.argsort(grams[chosen], kind="stable")]
    lags = np.diff(chosen)
    fits = (np.diff(grams[chosen]) == 0) & (lags >= shortest) & (lags <= longest)
    return chosen[:-1][fits], lags[fits]


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _extended(words: np.ndarray, places: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches around seeds in which every word equals the one a lag later, as starts, ends and lags."""
    found, upto, back = [], {}, words[::-1]
    for k in np.argsort(places, kind="stable"):
        place, lag = int(places[k]), int(lags[k])
        if place >= upto.get(lag, 0):
            upto[lag] = place + _equal_ahead(words, place, place + lag)
            start = place - _equal_ahead(back, len(words) - place - lag, len(words) - place)
            found.append((start, upto[lag] + lag, lag))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _equal_ahead(words: np.ndarray, left: int, right: int) -> int:
    """How many words from ``left`` on equal those from ``right`` on, ``right`` being the larger."""
    done, step = 0, 64
    while len(ahead := words[right + done : right + done + step]):
        differ = np.flatnonzero(words[left + done : left + done + len(ahead)] != ahead)
        if len(differ):
            return done + int(differ[0])
        done, step = done + len(ahead), 2 * step
    return done


def _runs_by_row(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The runs of every row, and which words repeat what stands a period before them."""
    rows, texts = words.rows(), len(words.counts)
    joined = np.empty(len(words) + texts, np.uint64)
    joined[np.arange(len(words)) + rows] = words.hashes()
    joined[words.first[1:] + np.arange(texts)] = mix64(np.arange(1, texts + 1))
    starts, lengths, periods = find_runs(joined, words.counts + 1)
    row = np.searchsorted(words.first[1:] + np.arange(texts), starts, side="right")
    starts = starts - row
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=texts)))).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (starts - words.first[row], lengths, periods)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets), runs), np.cumsum(change[:-1]) > 0


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every row, joined by single spaces."""
    texts = []
    for row, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
        found, keep = words.data[start:end].tobytes().split(), kept[words.first[row] : words.first[row + 1]]
        texts.append(b" ".join(found if keep.all() else compress(found, keep)))
    return pa.array(texts, pa.string())

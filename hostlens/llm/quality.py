"""Document quality: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.boosting import BoostedTrees, fit_trees
from hostlens.llm.labelled import SAMPLE_ROWS, held_out, labelled_sample
from hostlens.llm.words import Words, span_hashes, text_slices

KEEP_SCORE = 0.3
"""Documents scored below this are rejected: only confident junk goes."""

_CLASSES = ("continuation", "lower", "upper", "digit", "space", "newline", "stop", "comma", "pipe", "mark", "quote", "other")
_CLASS_OF = np.full(256, _CLASSES.index("other"))
for _name, _bytes in {
    "continuation": range(0x80, 0xC0),
    "lower": range(ord("a"), ord("z") + 1),
    "upper": range(ord("A"), ord("Z") + 1),
    "digit": b"0123456789",
    "space": b" \t",
    "newline": b"\n\r",
    "stop": b".",
    "comma": b",;:",
    "pipe": b"|",
    "mark": b"!?#$%&*@^~",
    "quote": b"'\"()[]{}<>=/\\_-+",
}.items():
    _CLASS_OF[list(_bytes)] = _CLASSES.index(_name)

STATISTICS = (
    "log_chars",
    "log_words",
    "mean_word_bytes",
    "longest_word_log_bytes",
    "short_words",
    "repeated_word_share",
    "same_as_previous_word",
    "same_as_second_previous_word",
    "words_per_line",
    "repeated_line_share",
    *(f"{name}_share" for name in _CLASSES),
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text. Null and empty texts give zeros."""
    words = Words(texts)
    n, counts = len(texts), words.counts
    sizes = np.diff(words.offsets)
    row_of_byte = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(row_of_byte * len(_CLASSES) + _CLASS_OF[words.data], minlength=n * len(_CLASSES))
    kinds = kinds.reshape(n, len(_CLASSES)).astype(float)
    chars = sizes - kinds[:, 0]

    rows, hashes, lengths = words.rows(), words.hashes(), words.ends - words.starts
    per_row = lambda flags: np.bincount(rows[len(rows) - len(flags) :], flags, n)
    same = lambda k: (hashes[k:] == hashes[:-k]) & (rows[k:] == rows[:-k])
    longest = np.zeros(n)
    np.maximum.at(longest, rows, lengths)

    breaks = np.flatnonzero(words.data == 0x0A)
    line_starts = np.union1d(words.offsets[:-1][sizes > 0], breaks[breaks + 1 < len(words.data)] + 1)
    line_ends = np.append(line_starts[1:], len(words.data))[: len(line_starts)]
    line_rows = row_of_byte[line_starts]
    lines = np.bincount(line_rows, minlength=n)
    line_hashes = span_hashes(words.data.astype(np.uint64) + np.uint64(1), line_starts, line_ends)

    word_count, line_count = np.maximum(counts, 1), np.maximum(lines, 1)
    columns = [
        np.log1p(chars),
        np.log1p(counts),
        np.bincount(rows, lengths, n) / word_count,
        np.log1p(longest),
        per_row(lengths <= 3) / word_count,
        1 - _distinct(rows, hashes, n) / word_count,
        per_row(same(1)) / word_count,
        per_row(same(2)) / word_count,
        np.log1p(counts / line_count),
        1 - _distinct(line_rows, line_hashes, n) / line_count,
    ]
    out = np.column_stack([*columns, kinds / np.maximum(sizes, 1)[:, None]])
    out[counts == 0] = 0
    return out


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct values in each row, from one sort: the row number stands in the upper bits."""
    bits = max(1, int(n).bit_length())
    keys = np.sort((rows.astype(np.uint64) << np.uint64(64 - bits)) | (hashes >> np.uint64(bits)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(64 - bits)).astype(np.int64), minlength=n)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the classifier on at most ``rows`` labelled documents that are not held out.

    The executors turn the sampled texts into statistics; only these few
    numbers per document reach the driver. Without labels every document gets
    the same score.
    """

    def statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = document_statistics(part.column("text"))
            arrays = [part.column("label"), *(pa.array(x) for x in values.T)]
            yield pa.RecordBatch.from_arrays(arrays, ["label", *STATISTICS])

    schema = "label int, " + ", ".join(f"{x} double" for x in STATISTICS)
    sample = labelled_sample(documents, labels, "quality", rows).mapInArrow(statistics, schema).toArrow()
    # The order in which tasks deliver rows must not change the model.
    table = np.column_stack([np.asarray(x) for x in sample.columns]) if sample.num_rows else np.zeros((0, 1 + len(STATISTICS)))
    table = table[np.lexsort(table.T)]
    return fit_trees(table[:, 1:], table[:, 0])


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Quality between 0 and 1 of every document's whole text: columns doc_id, score.

    Every input row gives one output row, repeated ids too. Null and empty
    texts are scored as texts without words.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            scores = model.probability(document_statistics(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_quality(documents: DataFrame, model: BoostedTrees, least: float = KEEP_SCORE) -> DataFrame:
    """The documents scored at least ``least``, with all their columns as they are."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield part.filter(pa.array(model.probability(document_statistics(part.column("text"))) >= least))

    return documents.mapInArrow(keep, documents.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``documents``, learning from ``labels``.

    Returns doc_id, held_out (the label was not used), score, and predicted: 1 if the document is to be kept.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )

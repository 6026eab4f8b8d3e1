"""Removal of word passages that occur more than once in the corpus.

Every window of a fixed number of words has a rolling hash, and windows whose
hash occurs again are repeated. Most windows never get as far as being counted
one by one: equal windows hold the same smallest short n-gram, their anchor, so
only windows whose anchor occurs again can repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.words import Words, mix64, span_hashes, text_slices
from hostlens.plans.sizing import broadcast_if_small, run_folder, save_and_reload

WINDOW = 35
ANCHOR = 8
"""Words of an anchor."""
RUN = 32
"""Neighbouring windows that share an anchor travel together, up to this many."""


class Windows:
    """All windows of a text column, and the runs of neighbours that share an anchor."""

    def __init__(self, texts: pa.Array, size: int):
        words = Words(texts)
        hashes, rows = words.hashes(), words.rows()
        anchor = min(ANCHOR, size)
        short = np.arange(max(0, len(words) - anchor + 1))
        least = mix64(span_hashes(hashes, short, short + anchor))
        width, wanted = 1, size - anchor + 1
        while width < wanted:  # the smallest of ever longer stretches
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        starts = np.arange(len(least))
        starts = starts[rows[starts] == rows[starts + size - 1]] if len(starts) else starts
        self.hashes = span_hashes(hashes ^ np.uint64(size), starts, starts + size)
        anchors, of = least[starts], rows[starts]
        begins = np.ones(len(starts), bool)
        begins[1:] = (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1])
        first = np.flatnonzero(begins)
        place = np.arange(len(starts)) - first[np.cumsum(begins) - 1] if len(starts) else starts
        self.runs = np.flatnonzero(place % RUN == 0)
        self.anchors, self.rows = anchors[self.runs], of[self.runs]
        self.first_word = starts[self.runs] - words.first[self.rows]

    def repeated_here(self) -> np.ndarray:
        """For each run, whether one of its windows occurs again in this column."""
        order = np.argsort(self.hashes)
        equal = self.hashes[order][1:] == self.hashes[order][:-1]
        again = np.zeros(len(self.hashes), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        return np.logical_or.reduceat(again, self.runs) if len(self.runs) else again


def repeated_windows(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Where repeated windows start: columns doc_id, text_key, first_word, starts.

    Bit k of ``starts`` stands for the window that starts k words after
    ``first_word``. ``text_key`` is Spark's xxhash64 of the text.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Windows(part.column("text"), size)
            arrays = [pa.array(found.anchors.view(np.int64)), pa.array(1 + found.repeated_here().astype(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, ["anchor", "n"])

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Windows(part.column("text"), size)
            offsets = np.append(found.runs, len(found.hashes)) if len(found.runs) else np.zeros(1)
            rows = pa.array(found.rows)
            arrays = [
                pa.array(found.anchors.view(np.int64)),
                part.column("doc_id").take(rows),
                part.column("text_key").take(rows),
                pa.array(found.first_word),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found.hashes.view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["anchor", "doc_id", "text_key", "first_word", "windows"])

    again = texts.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    again = save_and_reload(again.where("n > 1").select("anchor"), run_folder(documents.sparkSession, "anchors"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"anchor long, doc_id {kind}, text_key long, first_word long, windows array<long>"
    maybe = texts.mapInArrow(runs, schema).join(broadcast_if_small(again, "repeated anchors"), "anchor", "left_semi")

    # Equal windows have equal anchors, so dealing the runs out by anchor brings them together.
    each = maybe.repartition("anchor").select("anchor", "doc_id", "text_key", "first_word", F.posexplode("windows").alias("k", "window"))
    counted = each.withColumn("n", F.count("*").over(Window.partitionBy("anchor", "window"))).where("n > 1")
    return (
        counted.groupBy("anchor", "doc_id", "text_key", "first_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, k)")).alias("starts"))
        .drop("anchor")
    )


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Texts without repeated passages: columns doc_id, n_words, n_removed, text, removed.

    A word goes if a window of ``size`` words that covers it occurs anywhere
    else, in the same document or another. The words left are joined by one
    space. ``removed`` lists the passages taken out as word positions, end
    exclusive, as long as possible. Every input row gives one output row; a null
    text has no words. Windows are compared by two 64-bit hashes.
    """
    starts = save_and_reload(repeated_windows(documents, size), run_folder(documents.sparkSession, "windows"))
    starts = starts.groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text")).agg(
        F.collect_list("first_word").alias("first_words"), F.collect_list("starts").alias("starts")
    )
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = texts.join(starts, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text")), "left")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part.column("text"))
            first, masks = part.column("first_words"), part.column("starts")
            # +1 where a repeated window begins and -1 where it ends.
            cover = np.zeros(len(words) + 1, np.int64)
            per_row = np.diff(words.first)
            sizes = first.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            begin = np.repeat(words.first[:-1], sizes) + first.flatten().to_numpy()
            bits = masks.flatten().to_numpy().view(np.uint64)
            for k in range(RUN):
                at = begin[(bits >> np.uint64(k)) & np.uint64(1) == 1] + k
                np.add.at(cover, at, 1)
                np.add.at(cover, at + size, -1)
            gone = np.cumsum(cover[:-1]) > 0
            removed = np.bincount(words.rows()[gone], minlength=part.num_rows)
            texts_left, spans = [], []
            data = words.data.tobytes()
            for row in range(part.num_rows):
                a, b = words.first[row], words.first[row + 1]
                keep = np.flatnonzero(~gone[a:b]) + a
                pairs = zip(words.starts[keep].tolist(), words.ends[keep].tolist(), strict=True)
                texts_left.append(b" ".join([data[i:j] for i, j in pairs]))
                edge = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b].astype(np.int8), [0]]))).tolist()
                spans.append([{"start": i, "end": j} for i, j in zip(edge[::2], edge[1::2], strict=True)])
            arrays = [
                part.column("doc_id"),
                pa.array(per_row.astype(np.int64)),
                pa.array(removed.astype(np.int64)),
                pa.array(texts_left, pa.binary()).cast(pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "text", "removed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_removed long, text string, removed array<struct<start:long,end:long>>"
    return joined.select("doc_id", "text", "first_words", "starts").mapInArrow(remove, schema)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all ``documents``: word counts, a digest of the words kept, and the passages removed."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")

"""A global order of tokens from frequent to rare, for joins that look at rare tokens first."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.words import order_in_rows, text_slices

BUCKETS = 1 << 18
"""Token counts are kept per bucket of token hashes, so the table has one size for any vocabulary."""


def token_counts(table: DataFrame, tokens: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How often tokens of each hash bucket occur in the whole table.

    ``tokens`` gives the 64-bit token hashes of a batch that has a column text.
    Tokens that share a bucket share a count. That can put a rare token behind a
    frequent one, which costs time but never changes what a join finds: it only
    needs one order for all rows.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches, "text"):
            total += np.bincount(bucket(tokens(part)), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = table.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[np.asarray(sums["bucket"])] = np.asarray(sums["n"])
    return out


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def bucket_ranks(counts: np.ndarray) -> np.ndarray:
    """The place of every bucket when they are sorted from rare to frequent."""
    ranks = np.empty(BUCKETS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return ranks


def rarest_first(hashes: np.ndarray, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The order that sorts tokens by row, then from rare to frequent; the same for all tables with these ``ranks``."""
    shift = np.uint64(BUCKETS.bit_length() - 1)
    return order_in_rows(ranks[bucket(hashes)] << (np.uint64(64) - shift) | hashes >> shift, rows, int(rows.max(initial=0)) + 1)

"""Packing documents into training batches of similar length.

Bucket boundaries come from the exact histogram of token counts, by dynamic
programming that minimises padding. Inside a bucket every row is padded to the
bucket's length, and batches hold as many rows as a token budget allows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.words import text_slices
from hostlens.plans.sizing import run_folder, save_and_reload

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's texts are split before byte pairs merge."""
LONG_SPACE = re.compile(r"\s{10000}")

BUCKETS = 16
STEP = 8
"""Bucket lengths are multiples of this many tokens, as accelerators prefer."""
CONTEXT = 4096
"""Longer documents are cut into rows of this many tokens; nothing is dropped."""
BATCH_TOKENS = 65_536


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths, ascending, that minimise padding when each row is padded to the next one.

    ``lengths`` are distinct and ascending. With fewer lengths than buckets
    each length is its own bucket and nothing is padded.
    """
    lengths, counts = np.asarray(lengths, np.int64), np.asarray(counts, np.int64)
    n = len(lengths)
    if n <= buckets:
        return lengths.tolist()
    rows, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * lengths))
    cost = np.append(0.0, np.full(n, np.inf))  # least padding of the first i lengths
    choice = np.zeros((buckets, n + 1), np.int64)
    i, j = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    padding = np.append(0, lengths)[:, None] * (rows[:, None] - rows[None, :]) - (tokens[:, None] - tokens[None, :])
    padding = np.where(j < i, padding, np.inf)  # of lengths j to i - 1 in one bucket
    padding[0, 0] = 0
    for b in range(buckets):
        total = cost[None, :] + padding
        choice[b] = total.argmin(1)
        cost = total.min(1)
    found, at = [], n
    for b in reversed(range(buckets)):
        if at:
            found.append(int(lengths[at - 1]))
            at = int(choice[b, at])
    return found[::-1]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte pairs", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text. White space too long for the splitting pattern is encoded in stretches."""
    try:
        return encoding.encode_to_numpy(text)
    except ValueError:
        cuts = [0, *(space.end() for space in LONG_SPACE.finditer(text)), len(text)]
        return np.concatenate([encoding.encode_to_numpy(text[a:b]) for a, b in pairwise(cuts)])


def tokenize(documents: DataFrame, vocabulary: str, context: int = CONTEXT) -> DataFrame:
    """Every document as rows of at most ``context`` token ids: columns doc_id, part, tokens.

    ``vocabulary`` is a file of byte-pair ranks; the driver reads it and sends
    its bytes along. Each document ends with one end-of-text token, whose id
    follows the last rank, so null and empty texts are rows of that token alone.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        end = encoding.max_token_value + 1
        for part in text_slices(batches, "text"):
            texts = [_encode(encoding, text or "") for text in part.column("text").to_pylist()]
            sizes = np.array([len(x) + 1 for x in texts])
            pieces = -(-sizes // context)
            row = np.repeat(np.arange(len(texts)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = np.minimum((number + 1) * context, sizes[row]) + np.repeat(np.cumsum(sizes) - sizes, pieces)
            flat = np.concatenate([x for text in texts for x in (text, [end])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(flat))
            arrays = [part.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)), tokens]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "part", "tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, part int, tokens array<int>")


def pack(
    documents: DataFrame,
    vocabulary: str,
    buckets: int = BUCKETS,
    context: int = CONTEXT,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Training batches of all documents: columns doc_id, part, tokens, n_tokens, padded_length, batch_id.

    Rows of one ``batch_id`` share a padded length and hold at most
    ``batch_tokens`` tokens with padding, or one row. Batches form where the
    rows lie, without a shuffle, so each task ends with at most one unfilled
    batch per bucket. Texts are tokenized once; the token rows are saved in the
    shared checkpoint folder and read back for the histogram and the batches.
    """
    spark = documents.sparkSession
    rows = save_and_reload(tokenize(documents, vocabulary, context), run_folder(spark, "tokens"))
    length = F.ceil(F.size("tokens") / STEP) * STEP
    histogram = sorted(rows.groupBy(length.alias("length")).count().collect())  # at most context / STEP + 1 rows
    bounds = np.array(optimal_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets), np.int64)

    def batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, filled = TaskContext.get().partitionId(), np.zeros(len(bounds), np.int64)
        for part in batches:
            sizes = np.diff(part.column("tokens").offsets.to_numpy())
            bucket = np.searchsorted(bounds, sizes)
            order = np.argsort(bucket, kind="stable")
            starts = np.searchsorted(bucket[order], np.arange(len(bounds)))
            number = np.empty(len(bucket), np.int64)
            number[order] = np.arange(len(bucket)) - starts[bucket[order]]
            number = (number + filled[bucket]) // np.maximum(batch_tokens // bounds[bucket], 1)
            filled += np.bincount(bucket, minlength=len(bounds))
            names = [f"{bounds[b]}-{task}-{k}" for b, k in zip(bucket.tolist(), number.tolist(), strict=True)]
            arrays = [*part.columns, pa.array(sizes.astype(np.int32)), pa.array(bounds[bucket].astype(np.int32)), pa.array(names)]
            yield pa.RecordBatch.from_arrays(arrays, [*part.schema.names, "n_tokens", "padded_length", "batch_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        batch, f"doc_id {kind}, part int, tokens array<int>, n_tokens int, padded_length int, batch_id string"
    )


def default_vocabulary() -> str:
    """The byte-pair ranks in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` as token rows in batches of similar length."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())

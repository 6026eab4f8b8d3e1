"""Benchmark items inside training documents, found with some edits.

By the q-gram lemma, a passage that differs from an item by few edits shares
many short character runs with it, on neighbouring diagonals. Only passages with
enough shared runs in a band of diagonals are aligned, within that band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.words import mix64, text_data, text_slices

Q = 10
"""Characters (bytes of folded text) of a shared run; shorter items are not looked for."""
EDITS = 0.07
"""Share of an item's characters that may be edited."""
ITEMS = 20_000
"""Benchmark items sent to the executors at once; more take further passes."""

_FOLD = np.full(256, 0x20, np.uint8)
for _range, _shift in (((0x30, 0x3A), 0), ((0x61, 0x7B), 0), ((0x41, 0x5B), 32), ((0x80, 0x100), 0)):
    _FOLD[slice(*_range)] = np.arange(*_range) + _shift


class Folded:
    """Texts with A-Z in lower case and one space for anything between words. ``at`` maps back to the bytes of the column."""

    def __init__(self, texts: pa.Array):
        self.raw, offsets = text_data(texts)
        data = _FOLD[self.raw]
        keep = np.ones(len(data), bool)
        keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
        self.at = np.flatnonzero(keep)
        self.data = data[self.at]
        self.offsets = np.searchsorted(self.at, offsets)

    def runs(self) -> np.ndarray:
        """Hash of the ``Q`` characters from each position on."""
        n = max(0, len(self.data) - Q + 1)
        padded = self.data.astype(np.uint64)
        first, second = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        for k in range(Q):
            part = first if k < 8 else second
            part |= padded[k : k + n] << np.uint64(8 * (k % 8))
        return mix64(first ^ mix64(second + np.uint64(1)))


class Items:
    """Benchmark texts with an index of their character runs."""

    def __init__(self, texts: pa.Array):
        folded = Folded(texts)
        bounds = folded.offsets
        self.texts = [bytes(folded.data[a:b]).strip() for a, b in zip(bounds, bounds[1:], strict=False)]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        # With more edits than this, an item need not share a single run.
        self.edits = np.minimum((EDITS * lengths).astype(np.int64), np.maximum(lengths - Q, 0) // Q)
        self.needed = lengths - Q + 1 - Q * self.edits
        alone = [Folded(pa.array([t.decode(errors="replace")])).runs() if len(t) >= Q else np.zeros(0, np.uint64) for t in self.texts]
        hashes = np.concatenate([*alone, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(alone)), [len(x) for x in alone])
        place = np.concatenate([*(np.arange(len(x)) for x in alone), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[(self.hashes & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def find(self, folded: Folded) -> list[tuple[int, int, int, int, int]]:
        """Passages as (row, item, start, end, edits), positions in the folded data; the best of each item and row."""
        runs = folded.runs()
        maybe = np.flatnonzero(self.known[(runs & np.uint64((1 << 22) - 1)).astype(np.int64)])
        low, high = np.searchsorted(self.hashes, runs[maybe], "left"), np.searchsorted(self.hashes, runs[maybe], "right")
        uses = high - low
        hit = np.repeat(low - (np.cumsum(uses) - uses), uses) + np.arange(uses.sum())
        item = self.item[hit]
        # Texts lie end to end, so the diagonal also tells the document.
        before = max(map(len, self.texts), default=0)  # keeps diagonals positive
        diagonal = np.repeat(maybe, uses) - self.place[hit] + before
        width = self.edits[item] + 1
        band = diagonal // width
        keys = np.concatenate([item << 40 | band, item << 40 | band + 1])  # band b covers the diagonals of b - 1 and b
        keys, counts = np.unique(keys, return_counts=True)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for key in keys[counts >= self.needed[keys >> 40]].tolist():
            k, b = key >> 40, key & (1 << 40) - 1
            edits, text = int(self.edits[k]), self.texts[k]
            start = (b - 1) * (edits + 1) - before
            middle = min(max(start + len(text) // 2, 0), len(folded.data) - 1)
            row = int(np.searchsorted(folded.offsets, middle, "right")) - 1
            first, last = int(folded.offsets[row]), int(folded.offsets[row + 1])
            found = align(text, folded.data[first:last], start - edits - first, start + 3 * edits + 2 - first)
            if found and found[0] <= edits and found[0] < best.get((row, k), (edits + 1,))[0]:
                best[row, k] = (found[0], first + found[1], first + found[2])
        return [(row, k, start, end, edits) for (row, k), (edits, start, end) in best.items()]


def align(item: bytes, text: np.ndarray, low: int, high: int) -> tuple[int, int, int] | None:
    """Fewest edits between the item and any passage of ``text`` that starts and stays on diagonals low to high.

    Returns (edits, start, end), where start is exact for passages without
    inserted or deleted characters and else off by at most their number.
    """
    diagonals = np.arange(low, high + 1)
    far = len(item) + 1
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), text, np.zeros(max(0, high + len(item) - len(text) + 1), np.uint8)])
    shift = max(0, -low)
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    steps = np.arange(len(diagonals))
    for i, char in enumerate(item):
        at = diagonals + i
        same = padded[at + shift] == char
        new = cost + ~same
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)  # a character of the item is missing
        new = np.minimum.accumulate(new - steps) + steps  # the text has one more
        cost = np.where((at >= -1) & (at < len(text)), new, far)
    if not len(cost) or cost.min() >= far:
        return None
    k = int(cost.argmin())
    end = int(diagonals[k]) + len(item)
    return int(cost[k]), max(0, end - len(item)), end


def _passes(benchmark: DataFrame) -> Iterator[tuple[pa.Array, Items]]:
    """Ids and index of the benchmark's items, in shares of bounded size. Null texts are left out."""
    items = benchmark.select("item_id", "text").where("text is not null")
    shares = -(-items.count() // ITEMS)
    for share in range(shares):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == share).toArrow().combine_chunks()
        if table.num_rows:
            yield table["item_id"].combine_chunks(), Items(table["text"].combine_chunks())


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: columns doc_id, item_id, start, end, edits.

    An item counts as found if a passage differs from it by at most ``EDITS`` of
    its characters, whatever the case, punctuation and spacing. ``start`` and
    ``end`` are characters of the text. Each item gives one row per document,
    for its best passage. Null and empty texts hold nothing.
    """
    doc_kind, item_kind = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_kind}, item_id {item_kind}, start long, end long, edits long"
    out = documents.sparkSession.createDataFrame([], schema)
    for ids, items in _passes(benchmark):

        def search(batches: Iterable[pa.RecordBatch], ids: pa.Array = ids, items: Items = items) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                folded = Folded(part.column("text"))
                found = np.array(items.find(folded), np.int64).reshape(-1, 5)
                chars = np.append(0, np.cumsum((folded.raw & 0xC0) != 0x80))
                at = np.append(folded.at, len(folded.raw))
                before = chars[at[folded.offsets[found[:, 0]]]]
                start, end = chars[at[found[:, 2]]] - before, chars[at[found[:, 3]]] - before
                arrays = [part.column("doc_id").take(pa.array(found[:, 0])), ids.take(pa.array(found[:, 1]))]
                arrays += [pa.array(start), pa.array(end), pa.array(found[:, 4])]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "start", "end", "edits"])

        out = out.unionByName(documents.select("doc_id", "text").mapInArrow(search, schema))
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns as they are."""
    for _, items in _passes(benchmark):

        def keep(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                clean = np.ones(part.num_rows, bool)
                clean[[row for row, *_ in items.find(Folded(part.column("text")))]] = False
                yield part.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` in all ``documents``."""
    return benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Near-duplicate vectors: an exact cosine join by products of packed blocks.

Vectors are packed into blocks, and every pair of blocks is multiplied as two
matrices in single precision. Only pairs whose cosine lies within the rounding
error of the limit are computed again in double precision. Blocks are paired
straight from one saved copy of the vectors, so disk use grows with their
number, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators.components import connected_components
from hostlens.plans.sizing import run_folder, save_and_reload

COSINE = 0.9
STORED, PROBES = 16384, 1024
"""Vectors of a block, and how many of them are multiplied at a time."""
BLOCK_BYTES = 8 << 20
"""Blocks of wide vectors end at this size."""
PLANES = 16
"""Random planes that sort the vectors, so that similar ones mostly share a block."""


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Groups of vectors linked by cosine: columns vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``,
    in double precision. ``component_id`` is the smallest vec_id that links lead
    to; that vector is ``kept``. Vectors that are null, zero, or hold null or
    non-finite numbers link with nothing, nor do vectors of different widths or
    without id. Rows that share a vec_id do not link with each other. Every
    input row gives one output row.
    """
    folder = run_folder(vectors.sparkSession, "vectors")
    links = save_and_reload(_links(save_and_reload(_blocks(vectors), f"{folder}/blocks"), _number_type(vectors), cosine), f"{folder}/links")

    counts = links.groupBy("a").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.where("a != b").select("a", "b"))
    out = vectors.select("vec_id").join(counts.withColumnRenamed("a", "vec_id"), "vec_id", "left")
    out = out.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _number_type(vectors: DataFrame) -> type:
    return np.float32 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64


def _blocks(vectors: DataFrame) -> DataFrame:
    """Usable vectors in blocks: columns width, ids, vectors (their numbers as bytes), block."""
    number, most = _number_type(vectors), STORED

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for part in batches:
            rows = []
            for vec_id, cell in zip(part.column("vec_id"), part.column("embedding"), strict=True):
                if not vec_id.is_valid or not cell.is_valid or not len(cell.values) or cell.values.null_count:
                    continue
                vector = cell.values.to_numpy().astype(number)
                if np.isfinite(vector).all() and vector.any():
                    width = len(vector)
                    if width not in planes:
                        planes[width] = np.random.default_rng(width).standard_normal((PLANES, width))
                    sides = planes[width] @ (vector / np.abs(vector).max()) > 0
                    rows.append((width, int(sides @ (1 << np.arange(PLANES))), vec_id.as_py(), vector.tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = pa.int32(), pa.int32(), part.column("vec_id").type, pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["width", "side", "vec_id", "vector"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        kind = None

        def block(width: int) -> pa.RecordBatch:
            ids, data = held.pop(width)
            arrays = [pa.array([width], pa.int32()), pa.array([ids], pa.list_(kind)), pa.array([b"".join(data)], pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, ["width", "ids", "vectors"])

        for part in batches:
            kind = part.column("vec_id").type
            for width, vec_id, vector in zip(*(part.column(c).to_pylist() for c in ("width", "vec_id", "vector")), strict=True):
                ids, data = held.setdefault(width, ([], []))
                ids.append(vec_id)
                data.append(vector)
                if len(ids) >= most or len(ids) * len(vector) >= BLOCK_BYTES:
                    yield block(width)
        for width in list(held):
            yield block(width)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    placed = vectors.select("vec_id", "embedding").mapInArrow(place, f"width int, side int, vec_id {kind}, vector binary")
    dealt = placed.repartitionByRange(-(-vectors.count() // most) or 1, "width", "side", F.xxhash64("vec_id"))
    return dealt.mapInArrow(pack, f"width int, ids array<{kind}>, vectors binary").withColumn("block", F.monotonically_increasing_id())


def _links(blocks: DataFrame, number: type, cosine: float) -> DataFrame:
    """Rows (a, n, b): a has n more links, and links join it to b, which may be a itself."""
    step = PROBES

    def unit(cell: pa.Scalar, width: int) -> np.ndarray:
        rows = np.frombuffer(cell.as_buffer(), number).reshape(-1, width).astype(np.float64)
        rows /= np.abs(rows).max(1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for width, same, ids, others, first, second in zip(*part.columns, strict=True):
                names = pa.concat_arrays([ids.values, others.values])
                coded = names.dictionary_encode()
                code = coded.indices.to_numpy()
                count, group = np.zeros(len(coded.dictionary), np.int64), np.arange(len(coded.dictionary))
                left, right = unit(first, width.as_py()), unit(second, width.as_py())
                for i, j in _close(left, right, same.as_py(), step, cosine):
                    a, b = code[i], code[len(left) + j]
                    a, b = a[a != b], b[a != b]
                    count += np.bincount(a, minlength=len(count)) + np.bincount(b, minlength=len(count))
                    _join(group, a, b)
                linked = np.flatnonzero(count)
                found = coded.dictionary.take(pa.array(linked)), pa.array(count[linked]), coded.dictionary.take(pa.array(group[linked]))
                yield pa.RecordBatch.from_arrays(list(found), ["a", "n", "b"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    one, other = blocks.alias("one"), blocks.alias("other").hint("shuffle_replicate_nl")
    pairs = one.join(other, F.expr("one.width = other.width and one.block <= other.block")).selectExpr(
        "one.width", "one.block = other.block as same", "one.ids", "other.ids as others", "one.vectors as first", "other.vectors as second"
    )
    return pairs.mapInArrow(compare, f"a {kind}, n long, b {kind}")


def _close(left: np.ndarray, right: np.ndarray, same: bool, step: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of unit vectors with a cosine of at least ``cosine``; each pair once if both sides are the ``same``."""
    error = (left.shape[1] + 4) * 2.0**-23
    rough, rough_right = left.astype(np.float32), right.astype(np.float32)
    for start in range(0, len(left), step):
        for begin in range(start if same else 0, len(right), step):
            product = rough[start : start + step] @ rough_right[begin : begin + step].T
            at = np.flatnonzero(product >= np.float32(cosine - error))
            if not len(at):
                continue
            i, j = np.divmod(at, product.shape[1])
            linked = product.ravel()[at] > np.float32(cosine + error)
            i, j = i + start, j + begin
            unsure = np.flatnonzero(~linked)
            linked[unsure] = (left[i[unsure]] * right[j[unsure]]).sum(1) >= cosine - 1e-15
            if same:
                linked &= i < j
            yield i[linked], j[linked]


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked members; ``group`` holds the smallest member of each one's group."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar vectors among all ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Removal of repeated and nearly repeated lines, by an exact set-similarity join.

A line counts as the set of its words. A later line goes if an earlier one has
nearly the same set, wherever in the corpus the two stand. Only blank lines are
left alone. A line written without spaces is one word, so only its exact repeats
go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.rarity import bucket, bucket_ranks, rarest_first, token_counts
from hostlens.llm.words import Words, mix64, order_in_rows, text_slices
from hostlens.plans.sizing import broadcast_if_small, run_folder, save_and_reload

PERCENT = 90


class Lines:
    """Distinct words of every line of a text column, sorted by line.

    ``rows`` and ``numbers`` give the row and the 0-based number of each line in
    its text, and ``sizes`` how many distinct words it has.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        breaks = np.append(0, np.cumsum(words.data == 0x0A))
        before = breaks[words.offsets]
        texts_of = np.arange(len(texts))
        count = np.diff(before) + 1
        first = np.cumsum(count) - count
        self.rows = np.repeat(texts_of, count)
        self.numbers = np.arange(len(self.rows)) - first[self.rows]
        of_word = words.rows()
        lines, hashes = breaks[words.starts] - before[of_word] + first[of_word], words.hashes()
        order = order_in_rows(hashes, lines, len(self.rows))
        lines, hashes = lines[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (lines[1:] != lines[:-1])
        self.lines, self.hashes = lines[new], hashes[new]
        self.sizes = np.bincount(self.lines, minlength=len(self.rows))

    def keys(self) -> np.ndarray:
        """One 64-bit number per line, the same for equal sets."""
        total = np.append(np.uint64(0), np.cumsum(mix64(self.hashes)))
        edges = np.append(0, np.cumsum(self.sizes))
        return mix64(total[edges[1:]] - total[edges[:-1]]).view(np.int64)

    def signatures(self) -> np.ndarray:
        """Two 64-bit maps per line in which each word flips one bit."""
        bit = (self.hashes >> np.uint64(40)) & np.uint64(127)
        flips = np.zeros((len(bit) + 1, 2), np.uint64)
        flips[np.arange(1, len(flips)), (bit >> np.uint64(6)).astype(int)] = np.uint64(1) << (bit & np.uint64(63))
        odd = np.bitwise_xor.accumulate(flips)
        edges = np.append(0, np.cumsum(self.sizes))
        return (odd[edges[1:]] ^ odd[edges[:-1]]).view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values.view(np.int64)))


def ids_repeat(documents: DataFrame) -> bool:
    """Whether several rows have the same doc_id, or none."""
    return documents.groupBy("doc_id").count().where("count > 1").count() > 0


def repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Lines to remove: columns doc_id, text_key, line (0-based).

    ``documents`` has the columns doc_id, text_key and text, where ``text_key``
    tells texts of the same doc_id apart. A line is removed if an earlier line,
    by doc_id, text_key and line number, has the same set of words or one with a
    Jaccard similarity of at least ``percent`` / 100. Blank lines stay. Documents
    without id come first. Words are compared by 64-bit hashes.
    """
    folder = run_folder(documents.sparkSession, "lines")
    counts = token_counts(documents, lambda part: Words(part.column("text")).hashes())
    ranks = bucket_ranks(counts)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            lines = Lines(part.column("text"))
            order = rarest_first(lines.hashes, lines.lines, ranks)
            place = np.arange(len(order)) - (np.cumsum(lines.sizes) - lines.sizes)[lines.lines]
            rare = place <= (lines.sizes - (percent * lines.sizes + 99) // 100)[lines.lines]
            # Where one word more is too much of a difference, only equal sets are similar.
            rare &= (100 * lines.sizes >= percent * (lines.sizes + 1))[lines.lines]
            # A word that occurs once in the whole table leads to no other line.
            once = counts[bucket(lines.hashes[order])] == 1
            rare &= ~once
            prefix = np.bincount(lines.lines[rare], minlength=len(lines.rows))
            # Lines without an entry in the join need no bit map.
            signatures, keep = lines.signatures() * (prefix > 0)[:, None], pa.array(lines.sizes > 0)
            arrays = [
                part.column("doc_id").take(pa.array(lines.rows)),
                part.column("text_key").take(pa.array(lines.rows)),
                pa.array(lines.numbers),
                pa.array(lines.keys()),
                pa.array(lines.sizes),
                pa.array(np.bincount(lines.lines[once], minlength=len(lines.rows))),
                pa.array(signatures[:, 0]),
                pa.array(signatures[:, 1]),
                _lists(lines.hashes[order[rare]], prefix),
            ]
            names = ["doc_id", "text_key", "line", "key", "size", "once", "map0", "map1", "rare"]
            yield pa.RecordBatch.from_arrays([x.filter(keep) for x in arrays], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, line long, key long, size long, once long, map0 long, map1 long, rare array<long>"
    described = save_and_reload(documents.select("doc_id", "text_key", "text").mapInArrow(describe, schema), f"{folder}/described")

    # Equal sets are one set from here on, which stands where its first line stands.
    place = F.struct("doc_id", "text_key", "line")
    classes = described.groupBy("key", "size", "once", "map0", "map1").agg(
        F.min(place).alias("first"), F.first("rare").alias("rare"), F.count("*").alias("lines")
    )
    classes = save_and_reload(classes, f"{folder}/classes")
    # Words that occur once stand before all others, so ``after`` counts the words from this one on.
    entries = classes.select("first", "key", "size", "once", "map0", "map1", F.posexplode("rare").alias("at", "word"))
    entries = entries.withColumn("after", F.col("size") - F.col("once") - F.col("at")).drop("once")

    # Most near copies are settled against the first line that shares a rare word, so no group is paired up in full.
    own = [F.col(c).alias(f"{c}_b") for c in entries.columns]
    sharing = Window.partitionBy("word")
    leader = F.min(F.struct(*[F.col(c).alias(f"{c}_a") for c in entries.columns if c != "word"])).over(sharing)
    led = entries.select(*own, leader.alias("leader")).select("*", "leader.*").where("first_a < first_b").where(_close(percent))
    settled = save_and_reload(_late(documents, led, percent), f"{folder}/settled")
    marked = settled.withColumn("settled", F.lit(True))
    entries = entries.join(broadcast_if_small(marked, "settled lines"), "key", "left")

    # The smaller of two similar sets shares one of its very rarest words. Lines of one template differ in just
    # those, so its common words, which only the larger set looks up, pair no such lines.
    smaller = entries.where(f"{100 + percent} * after >= {2 * percent} * size").select([F.col(c).alias(f"{c}_a") for c in entries.columns])
    larger = entries.select([F.col(c).alias(f"{c}_b") for c in entries.columns])
    in_order = F.expr("size_a < size_b OR size_a = size_b AND first_a < first_b")
    open_pair = F.expr("if(first_a < first_b, settled_b, settled_a) IS NULL")
    pairs = smaller.join(larger, (F.col("word_a") == F.col("word_b")) & in_order & open_pair & _close(percent))
    ends = [F.struct(F.col(f"first_{x}").alias("first"), F.col(f"key_{x}").alias("key")) for x in "ab"]
    pairs = pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    pairs = pairs.selectExpr("a.first AS first_a", "a.key AS key_a", "b.first AS first_b", "b.key AS key_b")
    late = settled.unionByName(_late(documents, pairs, percent))

    verdict = classes.select("key", "first", "lines").join(late.withColumn("late", F.lit(True)), "key", "left")
    return (
        described.select("doc_id", "text_key", "line", "key")
        .join(verdict.where("late or lines > 1"), "key")
        .where(F.col("late").isNotNull() | (place > F.col("first")))
        .select("doc_id", "text_key", "line")
    )


def _by_document(lines: DataFrame, name: str) -> DataFrame:
    """The line numbers of each document as a list: columns of_document, of_text and ``name``."""
    keys = F.col("doc_id").alias("of_document"), F.col("text_key").alias("of_text")
    return lines.groupBy(*keys).agg(F.collect_set("line").alias(name))


def _same_document(doc_id: str) -> Column:
    return F.col(doc_id).eqNullSafe(F.col("of_document")) & (F.col("text_key") == F.col("of_text"))


def _late(documents: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Keys ``key_b`` of the pairs that are similar to the earlier line ``key_a``."""
    pairs = pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "first_a", "first_b").distinct()
    pairs = save_and_reload(pairs, run_folder(documents.sparkSession, "line-pairs"))
    return _verified(documents, pairs, percent).select(F.col("b").alias("key")).distinct()


def _close(percent: int) -> Column:
    """Whether the length, position and bit-map filters let a and b be similar."""
    needed = f"({percent} * (size_a + size_b))"  # overlap * (100 + percent) has to reach this
    flipped = "(bit_count(map0_a ^ map0_b) + bit_count(map1_a ^ map1_b))"
    return F.expr(
        f"""100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)
        AND {100 + percent} * (least(at_a, at_b) + least(after_a, after_b)) >= {needed}
        AND {100 + percent} * (size_a + size_b - {flipped}) >= 2 * {needed}"""
    )


def _verified(documents: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose Jaccard similarity is high enough, counted on the lines' whole sets.

    Only the documents in which these lines stand first are read again.
    """

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            lines = Lines(part.column("text"))
            wanted = part.column("numbers")
            rows = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
            wanted = np.searchsorted(lines.rows, rows) + wanted.flatten().to_numpy()
            chosen = np.zeros(len(lines.rows), bool)
            chosen[wanted] = True
            words = lines.hashes[chosen[lines.lines]]
            yield pa.RecordBatch.from_arrays([pa.array(lines.keys()[chosen]), _lists(words, lines.sizes[chosen])], ["key", "words"])

    places = pairs.select(F.explode(F.array("first_a", "first_b")).alias("place")).select("place.*")
    texts = documents.join(broadcast_if_small(_by_document(places, "numbers"), "documents with similar lines"), _same_document("doc_id"))
    found = texts.select("text", "numbers").mapInArrow(sets, "key long, words array<long>").dropDuplicates(["key"])
    found = save_and_reload(found, run_folder(documents.sparkSession, "line-sets"))
    joined = pairs.join(found.toDF("a", "words_a"), "a").join(found.toDF("b", "words_b"), "b")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return joined.where(100 * shared >= percent * (F.size("words_a") + F.size("words_b") - shared)).select("a", "b")


def remove_repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` without the lines of ``repeated_lines``; other columns and rows stay as they are.

    A document that loses all its lines keeps an empty text. Different texts of
    one doc_id, or without any, are different documents. Rows with the same id
    and text are one document and keep the same lines.
    """
    # Where ids are unique, a constant takes no space in the shuffles.
    text_key = (F.xxhash64("text") if ids_repeat(documents) else F.lit(0).cast("long")).alias("text_key")
    removed = repeated_lines(documents.select("doc_id", text_key, "text"), percent)
    joined = documents.select(F.struct("*").alias("document"), text_key).join(
        _by_document(removed, "removed_lines"), _same_document("document.doc_id"), "left"
    )
    left = F.filter(F.split("document.text", "\n"), lambda _, k: ~F.array_contains("removed_lines", k.cast("long")))
    text = F.when(F.col("removed_lines").isNull(), F.col("document.text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without repeated lines."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))

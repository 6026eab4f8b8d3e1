"""Near-duplicate documents: an exact Jaccard join of their word n-grams.

Documents are candidates only if they share one of their rarest n-grams. All
documents that share one are first compared with a single leader, which settles
most copies of a text in one step however many there are; the rest is looked up
in prefix trees of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.rarity import bucket_ranks, rarest_first, token_counts
from hostlens.llm.set_tree import SetTree
from hostlens.llm.words import Words, mix64, order_in_rows, span_hashes, text_slices
from hostlens.operators.components import connected_components
from hostlens.plans.sizing import broadcast_if_small, run_folder, save_and_reload

WORDS = 5
PERCENT = 75
TREE_SETS = 512
"""Sets in one prefix tree."""
MAP = 1024
"""Classes of the count maps that rule out most pairs before whole sets are moved."""
PROBES = 4096
"""Sets that are looked up in a tree by one task."""


def ngram_hashes(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words; of the whole text where it has fewer words. A-Z count as a-z."""
    words = Words(texts, lower=True)
    rows, hashes = words.rows(), words.hashes()
    starts = np.arange(max(0, len(words) - size + 1))
    starts = starts[rows[starts] == rows[starts + size - 1]]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    begin, end = np.append(starts, words.first[short]), np.append(starts + size, words.first[short + 1])
    return span_hashes(hashes, begin, end), np.append(rows[starts], short)


def ngram_sets(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams as (hashes, rows), sorted, and how many each text has."""
    hashes, rows = ngram_hashes(texts, size)
    order = order_in_rows(hashes, rows, len(texts))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new], np.bincount(rows[new], minlength=len(texts))


def _fingerprints(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit number per set, the same for equal sets."""
    total = np.append(np.uint64(0), np.cumsum(mix64(hashes)))
    edges = np.searchsorted(rows, np.arange(n + 1))
    return mix64(total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def _lists(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(hashes.view(np.int64)))


def near_duplicates(documents: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by n-gram similarity: columns doc_id, n_shingles, component_id.

    Two documents link when their sets of word n-grams have a Jaccard similarity
    of at least ``percent`` / 100. ``component_id`` is the smallest doc_id that
    links lead to. Null and empty texts have no n-grams and link with nothing.
    Every input row gives one output row. N-grams and sets are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "ngrams")
    ranks = bucket_ranks(token_counts(documents, lambda part: ngram_hashes(part.column("text"), size)[0]))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, rows, sizes = ngram_sets(part.column("text"), size)
            keys = _fingerprints(hashes, rows, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(keys)], ["doc_id", "n_shingles", "key"])

    def rare_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, rows, sizes = ngram_sets(part.column("text"), size)
            order = rarest_first(hashes, rows, ranks)
            place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
            rare = order[place <= (sizes - (percent * sizes + 99) // 100)[rows]]
            keys = _fingerprints(hashes, rows, part.num_rows)[rows[rare]]
            columns = [pa.array(hashes[rare].view(np.int64)), pa.array(keys), pa.array(sizes[rows[rare]])]
            yield pa.RecordBatch.from_arrays(columns, ["ngram", "key", "size"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    described = documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, key long")
    described = save_and_reload(described, f"{folder}/described")

    # Equal sets share a key and are one set from here on.
    entries = documents.select("text").mapInArrow(rare_ngrams, "ngram long, key long, size long")
    members = save_and_reload(_with_leaders(entries, percent), f"{folder}/members")
    maps = save_and_reload(_of_keys(documents, _ends(members), size, _count_maps, "binary"), f"{folder}/maps")

    near = save_and_reload(_maybe_similar(members, maps, percent), f"{folder}/near")
    sets = _of_keys(documents, _ends(near.where("near")), size, _lists, "array<long>")
    linked = _compare_with_leader(near.where("near"), save_and_reload(sets, f"{folder}/leader-sets"), percent)
    compared = near.select("leader", "key").join(linked.withColumn("linked", F.lit(True)), ["leader", "key"], "left")
    compared = _with_home(compared.withColumn("linked", F.coalesce("linked", F.lit(False))))
    compared = save_and_reload(compared, f"{folder}/compared")

    rest = save_and_reload(_worth_comparing(_dealt(compared), maps, percent), f"{folder}/rest")
    sets = save_and_reload(_of_keys(documents, rest.select("key"), size, _lists, "array<long>"), f"{folder}/sets")
    links = compared.where("linked").select("leader", "key").unionByName(_compare_rest(rest, sets, percent).toDF("leader", "key"))
    groups = connected_components(links)

    first = described.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    first = first.join(groups.withColumnRenamed("node", "key"), "key", "left")
    joined = first.where("component is not null").groupBy("component").agg(F.min("first_id").alias("group_id"))
    first = first.join(joined, "component", "left").select("key", F.coalesce("group_id", "first_id").alias("group_id"))
    return (
        described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("key")).alias("key"))
        .join(first, "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
    )


def _with_leaders(entries: DataFrame, percent: int) -> DataFrame:
    """Distinct (leader, key) of the sets that share an n-gram and may be similar by their sizes.

    The smaller of two similar sets has at least ``percent`` of the other's size.
    So the sets of an n-gram, in order of size, are parted wherever the size
    jumps by more. The smallest key of each part leads it.
    """
    by_size = Window.partitionBy("ngram").orderBy("size", "key")
    whole = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # in the order needed next, to sort all rows once
    shared = entries.select("*", F.min("key").over(whole).alias("least"), F.max("key").over(whole).alias("most")).where("least < most")
    jumps = shared.select("ngram", "key", "size", (100 * F.lag("size").over(by_size) < percent * F.col("size")).alias("jump"))
    parts = jumps.select("ngram", "key", F.count_if("jump").over(by_size).alias("part"))
    led = parts.select("key", F.min("key").over(Window.partitionBy("ngram", "part")).alias("leader"))
    return led.where("leader != key").select("leader", "key").distinct()


def _count_maps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """How many n-grams of each set fall into each of ``MAP`` classes, at most 255."""
    n = len(sizes)
    counts = np.bincount(np.repeat(np.arange(n), sizes) * MAP + (hashes & np.uint64(MAP - 1)).astype(np.int64), minlength=n * MAP)
    return pa.array([row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8).reshape(n, MAP)], pa.binary())


def _of_keys(
    documents: DataFrame, wanted: DataFrame, size: int, build: Callable[[np.ndarray, np.ndarray], pa.Array], kind: str
) -> DataFrame:
    """Columns key, value for the wanted keys, where ``build`` makes the values from the sets of the texts."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, rows, sizes = ngram_sets(part.column("text"), size)
            keys = _fingerprints(hashes, rows, part.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys), build(hashes, sizes)], ["key", "value"])

    every = documents.select("text").where("text is not null").mapInArrow(compute, f"key long, value {kind}")
    return every.join(broadcast_if_small(wanted.distinct(), "near-duplicate candidates"), "key", "left_semi").dropDuplicates(["key"])


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("leader", "key")).alias("key"))


def _with_leader(members: DataFrame, values: DataFrame) -> DataFrame:
    return members.join(values, "key").join(values.toDF("leader", "leader_value"), "leader").select("leader", "key", "value", "leader_value")


def _maybe_similar(members: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """``members`` with the column near: whether the count maps allow the set to be similar to its leader's."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            near = []
            for own, other in zip(part.column("value").to_pylist(), part.column("leader_value").to_pylist(), strict=True):
                near.append(bool(_allowed(np.frombuffer(own, np.uint8), np.frombuffer(other, np.uint8), percent)))
            yield pa.RecordBatch.from_arrays([part.column("leader"), part.column("key"), pa.array(near, pa.bool_())], ["leader", "key", "near"])

    return _with_leader(members, maps).mapInArrow(compare, "leader long, key long, near boolean")


def _allowed(maps: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these count maps can be similar: they share at most the smaller count of each class."""
    total = maps.sum(-1, dtype=np.int64) + other.sum(-1, dtype=np.int64)
    shared = np.minimum(maps, other).sum(-1, dtype=np.int64)
    return ((100 + percent) * shared >= percent * total) | (maps.max(-1) == 255) | (other.max(-1) == 255)


def _compare_with_leader(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            linked = []
            for own, other in zip(part.column("value"), part.column("leader_value"), strict=True):
                own, other = own.values.to_numpy(), other.values.to_numpy()
                shared = len(np.intersect1d(own, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(own) + len(other) - shared))
            yield part.select(["leader", "key"]).filter(pa.array(linked, pa.bool_()))

    return _with_leader(pairs.select("leader", "key"), sets).mapInArrow(compare, "leader long, key long")


def _with_home(compared: DataFrame) -> DataFrame:
    """``compared`` with the smallest leader that a set is similar to, or else the set itself, as home.

    Sets with the same home are in one group already, whichever leader they meet under.
    """
    similar = F.min(F.when(F.col("linked"), F.col("leader"))).over(Window.partitionBy("key"))
    return compared.withColumn("home", F.coalesce(similar, "key"))


_PLACE = ["leader", "tree", "share"]


def _dealt(compared: DataFrame) -> DataFrame:
    """The sets that are not similar to their leader, and all others of that leader to compare them with.

    The former are dealt into trees of about ``TREE_SETS``, the latter (probes)
    into shares of about ``PROBES``, so that no task grows with a group. Leaders
    whose sets all have one home are left out: nothing new can link there.
    """
    loose = ~F.col("linked")
    plan = (
        compared.groupBy("leader")
        .agg(
            F.ceil(F.count_if(loose) / TREE_SETS).alias("trees"),
            F.ceil(F.count("*") / PROBES).alias("shares"),
            (F.min("home") < F.max("home")).alias("mixed"),
        )
        .where("trees > 0 and mixed")
    )
    rows = compared.join(plan, "leader")

    def spread(count: str, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1)).alias(name)

    tree, share = F.pmod(F.hash("key"), F.col("trees")).cast("int"), F.pmod(F.xxhash64("key"), F.col("shares")).cast("int")
    stored = rows.where(loose).select("leader", tree.alias("tree"), spread("shares", "share"), "key", "home", F.lit(False).alias("probe"))
    probes = rows.select("leader", spread("trees", "tree"), share.alias("share"), "key", "home", F.lit(True).alias("probe"))
    return stored.unionByName(probes)


def _by_place(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Rows with their values, those of one place together and its stored sets before its probes."""
    joined = rows.join(values, "key").select(*rows.columns, "value")
    return joined.repartition(*_PLACE).sortWithinPartitions(*_PLACE, "probe")


def _worth_comparing(dealt: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The rows whose count maps allow a similar set of another home on the other side of their place."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, keys, held, stored, met = None, [], [], None, set()
        for part in batches:
            out = []
            for *place, key, home, probe, value in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if place != at:
                    at, keys, held, stored, met = place, [], [], None, set()
                if not probe:
                    keys.append((key, home))
                    held.append(np.frombuffer(value, np.uint8))
                    continue
                stored = np.stack(held) if stored is None else stored
                near = _allowed(stored, np.frombuffer(value, np.uint8), percent)
                partners = [keys[k][0] for k in np.flatnonzero(near).tolist() if keys[k][1] != home]
                if partners:
                    out.append((*place, key, True))
                for partner in partners:
                    if partner not in met:
                        met.add(partner)
                        out.append((*place, partner, False))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], t) for k, t in enumerate(kinds)], [*_PLACE, "key", "probe"])

    return _by_place(dealt, maps).mapInArrow(search, "leader long, tree int, share int, key long, probe boolean")


def _compare_rest(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the stored sets and the probes of each place; only those that join groups not yet joined there."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, keys, held, found, group = None, [], [], None, {}

        def root(key: int) -> int:
            while group.get(key, key) != key:
                key = group[key]
            return key

        for part in batches:
            links = []
            columns = [part.column(k).to_pylist() for k in range(5)]
            for *place, key, probe, ngrams in zip(*columns, part.column("value"), strict=True):
                if place != at:
                    at, keys, held, found, group = place, [], [], None, {}
                ngrams = ngrams.values.to_numpy().view(np.uint64)
                if not probe:
                    keys.append(key)
                    held.append(ngrams)
                    continue
                found = found or SetTree(held, percent)
                for k in found.similar(ngrams).tolist():
                    a, b = root(keys[k]), root(key)
                    if a != b:
                        group[max(a, b)] = min(a, b)
                        links.append((keys[k], key))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return _by_place(rest, sets).mapInArrow(search, "a long, b long")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

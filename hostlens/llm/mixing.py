"""Mix sources of documents to target shares of words.

The mix is a sequence of slots. Slot k belongs to the source into whose share of
the unit interval the k-th van der Corput point falls, so every stretch of the
mix holds the sources in nearly their target shares. Each source's documents are
shuffled and cut into blocks of equally many words, and its slots take its blocks
in order. A source that must give more than it has starts over in a new order.

Positions are running totals. Those are formed in two steps, within and over
buckets, each of about the square root of all rows, so a source that holds most
documents is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.operators.running import running_total
from hostlens.plans.sizing import run_folder, save_and_reload

BLOCK_WORDS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus.

    Sources weigh 3, 1, 2, repeating in the order of their names, and give at most twice their words.
    """
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet"), weights=(3, 1, 2))


def words_taken(documents: DataFrame, weights: tuple[int, ...], share: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document its size, source_size, target (of its source) and the words taken, repeats counted.

    ``weights`` repeat over the sources in the order of their names; documents
    without source are a source of their own, the last. Documents without text or
    words have size 0 and nothing is taken. Every input row gives one output row,
    repeated and missing ids included. Only doc_id, source and text are read.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("order")
    )
    sized = save_and_reload(sized, f"{run_folder(documents.sparkSession, 'mix')}/sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", place)
    weight = F.get(F.lit(list(weights)), (F.col("source_no") - 1) % len(weights))
    targets = source_targets(sources.withColumn("weight", weight), share, most).withColumnRenamed("source", "name")
    numbered = sized.join(targets, F.col("source").eqNullSafe(F.col("name")))
    mix = mix_sources(numbered.select("row", "source_no", "size", "order"), targets, block_words)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    counted = numbered.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return counted.select("doc_id", "size", "source_size", "target", "taken")


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: the words each source gives to the mix.

    Sources share ``share`` times all words by weight, but none gives more than
    ``most`` times its size. What that leaves over is shared anew by the others,
    until none is above. ``share`` may not exceed ``most``.
    """
    if share > most:
        raise ValueError("the mix needs more words than its sources may give")
    limit = most * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None  # the target of a source of weight 1, and how many sources were at their limit
    while True:
        at_limit = F.col("weight") * level >= limit
        sums = F.count_if(at_limit), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight")))
        full, given, weights = sources.agg(*sums).first()
        if full == before or not weights:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        level, before = (share * total - (given or 0)) / weights, full


def mix_sources(documents: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix, as pieces of documents: columns slot, source_no, row, start, words.

    ``documents`` has row (unique), source_no, size (words) and order (any number
    that shuffles them evenly); ``targets`` has source_no, source_size and target.
    A piece is ``words`` words of the document ``row`` from word ``start`` on.
    Pieces of one slot belong together and slots follow each other by number, not
    always without gaps. The words taken from a source are its target, rounded.
    """
    spark = documents.sparkSession
    wanted = F.round("target").cast("long")
    plan = targets.select("source_no", "source_size", wanted.alias("wanted"), F.ceil(wanted / block_words).alias("blocks")).where("wanted > 0")

    passes = F.explode(F.sequence(F.lit(0), F.expr("int((wanted - 1) div source_size)"))).alias("pass")
    repeated = documents.where("size > 0").join(plan, "source_no").select("source_no", "row", "size", "source_size", "wanted", "order", passes)
    shuffled = repeated.withColumn("order", F.xxhash64("order", "pass", F.lit(seed)))
    buckets = math.isqrt(documents.count()) + 1
    placed = running_total(shuffled, ["source_no", "pass"], F.pmod("order", F.lit(buckets)), ["order", "row"], F.col("size"))
    begin = F.col("pass") * F.col("source_size") + F.col("before")
    placed = placed.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), "wanted")).where("begin < end")
    cut = placed.withColumn("rank", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
    start = F.greatest("begin", F.col("rank") * block_words)
    words = F.least("end", (F.col("rank") + 1) * block_words) - start
    pieces = cut.select("source_no", "rank", "row", (start - F.col("begin")).alias("start"), words.alias("words"))
    return pieces.join(_slots(spark, plan), ["source_no", "rank"]).select("slot", "source_no", "row", "start", "words")


def _slots(spark: SparkSession, plan: DataFrame) -> DataFrame:
    """Columns slot, source_no, rank: the slot for every block of every source.

    The first 2^m points are evenly spaced, so each source gets its share of them
    but for one. With twice as many points as blocks, that is enough for all.
    """
    total, sources = plan.agg(F.sum("blocks"), F.count("*")).first()
    bits = max(1, (2 * (total or 0)).bit_length())
    cells = 1 << min(bits, max(10, sources.bit_length()))
    by_source = running_total(plan, [], F.pmod(F.xxhash64("source_no"), F.lit(64)), ["source_no"], F.col("blocks"))
    edge = f"cast(cast({{}} as decimal(38, 0)) * {1 << bits} div {total or 1} as long)"
    shares = by_source.withColumn("low", F.expr(edge.format("before"))).withColumn("high", F.expr(edge.format("before + blocks")))
    cell = F.explode(F.expr(f"sequence(low div {(1 << bits) // cells}, (high - 1) div {(1 << bits) // cells})"))
    shares = shares.where("low < high").select("source_no", "low", "high", "blocks", cell.alias("cell"))
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = spark.range(1 << bits).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.expr(f"point div {(1 << bits) // cells}"))
    owned = points.join(shares, "cell").where("point >= low and point < high")
    stretch = math.isqrt(1 << bits) + 1
    ranked = running_total(owned, ["source_no"], F.expr(f"slot div {stretch}"), ["slot"])
    return ranked.where("before < blocks").select("slot", "source_no", F.col("before").alias("rank"))

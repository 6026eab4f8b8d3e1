"""How long abuse lasts: listings of an address joined into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP = 7 * 86400
DAY = 86400


def listing_episodes(hits: DataFrame, gap: int = GAP) -> DataFrame:
    """``ip, family, hi, lo, first_seen, last_seen, sources``: one row per address and episode.

    In time order, listings belong to one episode while none comes more than
    ``gap`` seconds after the one before. Listings without time are left out.

    Listings within the same span of ``gap`` seconds always belong together. They
    are merged first, before the shuffle, so even a very busy address has no more
    rows to sort than the time range has such spans."""
    spans = (
        hits.where("timestamp is not null")
        .groupBy("ip", "family", "hi", "lo", F.floor(F.col("timestamp") / gap).alias("span"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.collect_set("source").alias("sources"))
    )
    in_order = Window.partitionBy("ip").orderBy("span")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(in_order))
    sources = F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources"))))
    return (
        numbered.groupBy("ip", "family", "hi", "lo", "episode")
        .agg(F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), sources.alias("sources"))
        .drop("episode")
    )


def cleanup_speed(episodes: DataFrame, gap: int = GAP, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per org the share of its ``episodes`` (``org, first_seen, last_seen``) that last longer than some days.

    An episode that was still going on less than ``gap`` seconds before the latest
    listing may not be over, so its duration is only a lower bound. The shares are
    Kaplan-Meier estimates, which take that into account. Columns ``org, episodes,
    ended, over_1d, ...``."""
    end = episodes.agg(F.max("last_seen")).first()[0]
    lasted = episodes.select(
        "org", (F.col("last_seen") - F.col("first_seen")).alias("duration"), (F.col("last_seen") < F.lit(end) - gap).cast("int").alias("ended")
    )
    counts = lasted.groupBy("org", "duration").agg(F.count("*").alias("episodes"), F.sum("ended").alias("ended"))
    longest_first = Window.partitionBy("org").orderBy(F.desc("duration"))
    counts = counts.withColumn("kept", 1 - F.col("ended") / F.sum("episodes").over(longest_first))
    shares = [F.coalesce(F.product(F.when(F.col("duration") <= d * DAY, F.col("kept"))), F.lit(1.0)).alias(f"over_{d}d") for d in days]
    return counts.groupBy("org").agg(F.sum("episodes").alias("episodes"), F.sum("ended").alias("ended"), *shares)

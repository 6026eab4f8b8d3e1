"""Streaming per-provider abuse counts as feed lines arrive.

A delivered file (``src_file`` with one ``fetched_at``) may reach the job
over several micro-batches, and some formats need the whole file (the CSV
header on line 1, a pretty-printed JSON document).  So each micro-batch:

1. appends its lines to ``received`` (one folder per batch),
2. re-reads every line received so far of the files it touched,
3. parses those files with the feed readers, attributes the addresses to
   their first-listed provider and appends the distinct
   ``(org, source, ip)`` listings to ``listings``,
4. rewrites the per-provider counts from all listings.

Listings are a set, so a file seen again (a partial file completed later,
or a file delivered twice) adds no address it already had, and the final
counts equal the batch job's whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators.attribution import attribute
from hostlens.operators.prefixes import attribution_prefixes
from hostlens.operators.reports import feed_ip_counts
from hostlens.plans.sizing import outputs_folder, save_and_reload
from hostlens.sources import feeds as fd
from hostlens.sources.providers import read_provider_ranges
from hostlens.sources.tables import read_table
from hostlens.streaming import batches as sb

LISTING_SCHEMA = "org string, source string, ip string"


def run_feed_count_stream(
    lines: DataFrame, entries: list, prefixes: DataFrame, out_dir: str, until_caught_up: bool = True
):
    """Maintain ``out_dir/counts`` (one ``<feed>_ips`` column per feed) from
    a stream of feed lines; progress is kept in ``out_dir/checkpoint``."""
    spark = lines.sparkSession
    names = fd.feed_names(entries)
    line_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema.fields)
    sb.seed_table(spark, f"{out_dir}/received", line_schema)
    sb.seed_table(spark, f"{out_dir}/listings", LISTING_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sb.write_batch(batch, f"{out_dir}/received", batch_id)
        received = sb.read_batches(spark, f"{out_dir}/received")
        touched_files = spark.read.parquet(f"{out_dir}/received/batch_id={batch_id}").select(
            *fd.FILE_KEYS
        ).distinct()
        file_lines = received.join(touched_files, list(fd.FILE_KEYS), "left_semi")
        hits = fd.union_feeds(file_lines, entries).select("source", "ip", "family", "hi", "lo").distinct()
        owned = attribute(hits, prefixes, rule="first").filter(F.col("org").isNotNull())
        sb.write_batch(owned.select("org", "source", "ip"), f"{out_dir}/listings", batch_id)
        counts = feed_ip_counts(sb.read_batches(spark, f"{out_dir}/listings"), names)
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts")

    return sb.run(lines, per_batch, f"{out_dir}/checkpoint", until_caught_up)


def feed_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-provider feed counts kept by the streaming job once every feed
    line in ``folder`` has arrived.  A later call goes on where this one ended."""
    out = outputs_folder(spark, "feed-stream", folder)
    entries = fd.configured_feeds(read_table(spark, folder, "feed_config"))
    prefixes = save_and_reload(
        attribution_prefixes(read_provider_ranges(read_table(spark, folder, "provider_lines"))), f"{out}/prefixes"
    )
    schema = read_table(spark, folder, "feed_lines").schema
    stream = sb.line_stream(spark, f"{folder.rstrip('/')}/feed_lines*.parquet", schema)
    run_feed_count_stream(stream, entries, prefixes, out).awaitTermination()
    names = fd.feed_names(entries)
    return feed_ip_counts(sb.read_batches(spark, f"{out}/listings"), names)

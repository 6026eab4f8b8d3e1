"""Provider files as they stood on several dates.

Time is cut into periods, one for each snapshot date: a period begins with its
date (00:00 UTC) and ends with the next one; the first also has everything
earlier. Rows are put into periods by a join on the day, so no range join is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.prefixes import explode_prefixes
from hostlens.plans.sizing import broadcast_if_small
from hostlens.sources.providers import read_provider_ranges


def snapshot_rows(provider_snapshots: DataFrame) -> DataFrame:
    """The rows of :func:`read_provider_ranges` for every dated provider file, with ``snapshot_date``."""
    dated = provider_snapshots.withColumn("src_file", F.concat_ws("/", "snapshot_date", "src_file"))
    rows = read_provider_ranges(dated)
    return rows.withColumn("snapshot_date", F.to_date(F.substring_index("src_file", "/", 1)))


def snapshot_dates(provider_snapshots: DataFrame) -> DataFrame:
    """One row per date: ``snapshot_date, previous_date, next_date`` (null at the ends)."""
    in_order = Window.orderBy("snapshot_date")
    return provider_snapshots.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(in_order).alias("previous_date"),
        F.lead("snapshot_date").over(in_order).alias("next_date"),
    )


def with_snapshot_date(df: DataFrame, seconds: Column, provider_snapshots: DataFrame) -> DataFrame:
    """Add the ``snapshot_date`` of the period that holds the time ``seconds`` (since 1970, UTC)."""
    dates = snapshot_dates(provider_snapshots)
    first, last = dates.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    upto = F.coalesce(F.date_sub("next_date", 1), "snapshot_date")
    days = dates.select("snapshot_date", F.explode(F.sequence("snapshot_date", upto)).alias("_day"))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    inside = df.withColumn("_day", F.least(F.greatest(day, F.lit(first)), F.lit(last)))
    return inside.join(broadcast_if_small(days, "days"), "_day").drop("_day")


def prefix_churn(provider_snapshots: DataFrame) -> DataFrame:
    """Prefixes that orgs gained and lost between consecutive dates.

    ``snapshot_date, previous_date, org, added, dropped``: one row per date and
    org whose set of canonical prefixes differs from the date before. Every
    listing counts for its date and against the next one, so each change is found
    by one aggregation over all dates."""
    rows = snapshot_rows(provider_snapshots)
    listed = explode_prefixes(rows).join(rows.select("row_id", "snapshot_date"), "row_id").select("snapshot_date", "org", "cidr").distinct()
    dates = broadcast_if_small(snapshot_dates(provider_snapshots), "snapshot dates")
    now = listed.select("snapshot_date", "org", "cidr", F.lit(True).alias("now"))
    before = listed.join(dates, "snapshot_date").where("next_date is not null")
    before = before.select(F.col("next_date").alias("snapshot_date"), "org", "cidr", F.lit(False).alias("now"))
    changed = now.unionByName(before).groupBy("snapshot_date", "org", "cidr").agg(F.count("*").alias("n"), F.max("now").alias("now")).where("n = 1")

    def cidrs(kept: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(kept, F.col("cidr"))))

    changes = changed.groupBy("snapshot_date", "org").agg(cidrs(F.col("now")).alias("added"), cidrs(~F.col("now")).alias("dropped"))
    dated = changes.join(dates, "snapshot_date").where("previous_date is not null")
    return dated.select("snapshot_date", "previous_date", "org", "added", "dropped")

"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(table: DataFrame, group: list[str], bucket: Column, order: list[str], value: Column | int = 1) -> DataFrame:
    """``table`` with ``before``: the sum of ``value`` over earlier rows of the group, by ``bucket``, then ``order``.

    Totals are formed within buckets and then over them, so no task sorts a whole
    group. Buckets should hold a bounded number of rows, or about as many rows as
    there are buckets. Group and bucket may not be null."""
    amount = F.lit(value) if isinstance(value, int) else value
    table = table.withColumn("_bucket", bucket).withColumn("_value", amount)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = table.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    sums = sums.select(*group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_so_far"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = table.withColumn("_within", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    before = (F.col("_within") + F.col("_so_far")).alias("before")
    return within.join(sums, [*group, "_bucket"]).select(*[c for c in table.columns if c not in ("_bucket", "_value")], before)

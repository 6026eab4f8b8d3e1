"""Running totals against plain sums."""

from __future__ import annotations

from pyspark.sql import functions as F

from hostlens.operators.running import running_total


def test_running_total(spark):
    rows = [(k % 3, k * k % 17, k) for k in range(200)]
    found = running_total(spark.createDataFrame(rows, "g int, v long, k long"), ["g"], F.expr("k div 14"), ["k"], F.col("v")).collect()
    assert all(r.before == sum(v for g, v, k in rows if g == r.g and k < r.k) for r in found) and len(found) == 200

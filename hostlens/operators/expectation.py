"""Abuse compared with what a provider's size lets expect."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 100


def abuse_vs_expected(scorecard: DataFrame) -> DataFrame:
    """``Organization, listed, expected, ratio`` for every provider with addresses.

    ``expected`` is exp(a + b ln(total_ips) + c ln(domaincount)) with the a, b and c
    that make the listed addresses of all providers most likely, if those follow
    Poisson distributions. It adds up to the same total as ``listed``. If nothing
    is listed at all, ``expected`` and ``ratio`` are 0.

    The fit takes Newton steps. Each needs ten sums over the providers, which Spark
    forms; ``scorecard`` should be a saved table."""
    sizes = scorecard.where("total_ips > 0 and domaincount > 0").select(
        "Organization", F.col("ipcount_seen").alias("listed"), F.log("total_ips").alias("x"), F.log("domaincount").alias("y")
    )
    spread = [F.coalesce(F.nullif(F.stddev_pop(c), F.lit(0.0)), F.lit(1.0)) for c in "xy"]
    n, total, mean_x, mean_y, width_x, width_y = sizes.agg(F.count("*"), F.sum("listed"), F.mean("x"), F.mean("y"), *spread).first()
    if not total:
        return sizes.select("Organization", "listed", F.lit(0.0).alias("expected"), F.lit(0.0).alias("ratio"))
    # Measured from their means in units of their spread, the sizes give a well-conditioned fit.
    features = [F.lit(1.0), (F.col("x") - mean_x) / width_x, (F.col("y") - mean_y) / width_y]

    def expected(weights: np.ndarray):
        return F.exp(sum((float(w) * f for w, f in zip(weights[1:], features[1:], strict=True)), F.lit(float(weights[0]))))

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood (but for a constant), its slope and its curvature."""
        mean = expected(weights)
        slope = [F.sum((F.col("listed") - mean) * f) for f in features]
        curve = [F.sum(mean * f * g) for f in features for g in features]
        likelihood, *rest = sizes.agg(F.sum(F.col("listed") * F.log(mean) - mean), *slope, *curve).first()
        return likelihood, np.array(rest[:3]), np.array(rest[3:]).reshape(3, 3)

    weights = np.array([math.log(total / n), 0.0, 0.0])
    now, slope, curve = sums(weights)
    for _ in range(MOST_STEPS):
        step = np.linalg.lstsq(curve, slope, rcond=1e-12)[0]
        tried = sums(weights + step)
        while not tried[0] >= now - 1e-12 * abs(now) and np.abs(step).max() > 1e-9:
            step = step / 2
            tried = sums(weights + step)
        weights, (now, slope, curve) = weights + step, tried
        if np.abs(step).max() < 1e-9:
            break
    return sizes.withColumn("expected", expected(weights)).select("Organization", "listed", "expected", (F.col("listed") / F.col("expected")).alias("ratio"))

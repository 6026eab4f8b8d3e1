"""Per-provider metrics: domain counts, capacity, feed counts and totals.

All metrics are whole-group aggregates keyed by org (or org and feed).
Counts use partial (map-side) aggregation, so a hot provider holding a large
share of rows costs one combined row per task before the shuffle.  Distinct
counts deduplicate on ``(org, value)`` first, which spreads a hot org over
many shuffle keys instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.addresses import ipv4_value, prefix_size_decimal
from hostlens.operators.attribution import UNKNOWN


def with_ipv4_words(df: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``family, hi, lo`` for a column of canonical IPv4 text."""
    return (
        df.withColumn("family", F.lit(4).cast("tinyint"))
        .withColumn("hi", F.lit(0).cast("bigint"))
        .withColumn("lo", ipv4_value(F.col(ip_col)))
    )


def domain_occurrences(triplets: DataFrame) -> DataFrame:
    """Triplet rows per org (occurrences, not distinct domains); rows with an
    empty org or domain are not counted.  ``UNKNOWN`` is an ordinary org."""
    return (
        triplets.filter(
            F.col("org").isNotNull() & (F.col("org") != "") & F.col("domain").isNotNull() & (F.col("domain") != "")
        )
        .groupBy("org")
        .agg(F.count(F.lit(1)).cast("bigint").alias("domaincount"))
        .select(F.col("org").alias("Organization"), "domaincount")
    )


def ownership_counts(triplets: DataFrame) -> DataFrame:
    """Per source file: triplets written and how many have no owner."""
    return triplets.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("written"), F.count_if(F.col("org") == UNKNOWN).cast("bigint").alias("missing_ip")
    )


def distinct_domains(triplets: DataFrame) -> DataFrame:
    """Per org: distinct registrable domains and occurrences."""
    t = triplets.filter(
        F.col("org").isNotNull() & (F.col("org") != "") & F.col("domain").isNotNull() & (F.col("domain") != "")
    )
    per_domain = t.groupBy("org", "domain").agg(F.count(F.lit(1)).alias("n"))
    return per_domain.groupBy("org").agg(
        F.count(F.lit(1)).cast("bigint").alias("domains"), F.sum("n").cast("bigint").alias("occurrences")
    )


def approx_distinct_domains(triplets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per org: HyperLogLog estimate of distinct domains (never above the
    exact occurrence count) and exact occurrences."""
    t = triplets.filter(
        F.col("org").isNotNull() & (F.col("org") != "") & F.col("domain").isNotNull() & (F.col("domain") != "")
    )
    g = t.groupBy("org").agg(
        F.approx_count_distinct("domain", rsd).alias("est"), F.count(F.lit(1)).cast("bigint").alias("occurrences")
    )
    return g.select("org", F.least("est", "occurrences").cast("bigint").alias("domains"), "occurrences")


def attach_prefixes(counts: DataFrame, union: DataFrame) -> DataFrame:
    """Left join per-org counts to each org's prefix union (``[]`` when the
    org has none or is ``UNKNOWN``)."""
    u = union.select(F.col("org").alias("_u_org"), F.col("cidrs").alias("_u_cidrs"))
    return counts.join(u, counts["Organization"] == u["_u_org"], "left").select(
        "Organization",
        "domaincount",
        F.when(F.col("Organization") == UNKNOWN, F.array().cast("array<string>"))
        .otherwise(F.coalesce(F.col("_u_cidrs"), F.array().cast("array<string>")))
        .alias("cidrs"),
    )


def orgs_over_threshold(occurrences: DataFrame, union: DataFrame, threshold: int = 100) -> DataFrame:
    """Orgs with ``domaincount >= threshold`` and their prefix lists, ordered
    by count descending then name.  Prefix lists are attached after the
    threshold, so only reported orgs carry them."""
    kept = occurrences.filter(F.col("domaincount") >= threshold)
    return attach_prefixes(kept, union).orderBy(F.desc("domaincount"), F.asc("Organization"))


def address_capacity(orgs: DataFrame, include_ipv6: bool = False) -> DataFrame:
    """Per reported org: prefix count, owned addresses and domains per address.

    The org's prefixes are deduplicated keeping first-seen order; IPv6
    prefixes are dropped unless ``include_ipv6``.  ``total_ips`` sums
    ``2^(bits - length)`` over them, counting nested prefixes each time; it is
    a bigint for IPv4 only and an exact decimal(38,0) (null beyond 38 digits)
    with IPv6.  ``avg_domains_per_ip`` is ``domaincount / total_ips``, 0.0 when
    there is no capacity."""
    cidrs = F.array_distinct(F.coalesce(F.col("cidrs"), F.array().cast("array<string>")))
    if not include_ipv6:
        cidrs = F.filter(cidrs, lambda c: F.instr(c, ":") == 0)
    base = orgs.select("Organization", "domaincount", cidrs.alias("cidrs"))

    def plen(c):
        return F.substring_index(c, "/", -1).cast("int")

    if include_ipv6:
        sizes = F.transform(
            "cidrs",
            lambda c: prefix_size_decimal(F.when(F.instr(c, ":") > 0, F.lit(6)).otherwise(F.lit(4)), plen(c)),
        )
        total = F.aggregate(
            sizes,
            F.lit(0).cast("decimal(38,0)"),
            lambda acc, x: F.try_add(acc, x).cast("decimal(38,0)"),
        )
        dens = F.col("domaincount").cast("double") / F.col("total_ips").cast("double")
    else:
        total = F.aggregate(
            "cidrs",
            F.lit(0).cast("bigint"),
            lambda acc, c: acc + F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - plen(c)),
        )
        dens = F.col("domaincount").cast("double") / F.col("total_ips").cast("double")
    out = base.withColumn("cidr_count", F.size("cidrs").cast("bigint")).withColumn("total_ips", total)
    out = out.withColumn(
        "avg_domains_per_ip",
        F.when(F.coalesce(F.col("total_ips"), F.lit(0)) == 0, F.lit(0.0)).otherwise(dens),
    )
    return out.select(
        "Organization", "domaincount", "cidr_count", "total_ips", "avg_domains_per_ip", "cidrs"
    ).orderBy(F.desc("domaincount"), F.asc("Organization"))

"""Feed metrics, the abuse report, and merging it with the capacity report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.attribution import Owners, attribute
from hostlens.plans.sizing import broadcast_if_small

CAPACITY_COLUMNS = ("domaincount", "cidr_count", "total_ips", "avg_domains_per_ip", "cidrs")
TOTAL_COLUMNS = ("domaincount_seen", "ipcount_seen", "ipcount_shared", "domaincount_shared")


def attribute_first_listed(hits: DataFrame, prefixes: DataFrame | Owners) -> DataFrame:
    """Owner of each distinct ``(source, ip)`` feed listing under the
    first-listed rule; unowned addresses are dropped.  Keeps the address
    words for later joins."""
    by = prefixes.by if isinstance(prefixes, Owners) else ()
    distinct = hits.select(*by, "source", "ip", "family", "hi", "lo").distinct()
    owned = attribute(distinct, prefixes, rule="first")
    return owned.filter(F.col("org").isNotNull()).select("source", "ip", "family", "hi", "lo", "org")


def feed_ip_counts(owned: DataFrame, names: list[str]) -> DataFrame:
    """Distinct listed addresses per org and feed, one ``<feed>_ips`` column
    per feed name (in the given order), 0 when none."""
    per = owned.select("org", "source", "ip").distinct()
    piv = per.groupBy("org").pivot("source", names).agg(F.count(F.lit(1)))
    return piv.select(
        "org", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(f"{n}_ips") for n in names]
    )


def approx_feed_ip_counts(owned: DataFrame, names: list[str], rsd: float = 0.01) -> DataFrame:
    """As :func:`feed_ip_counts` with HyperLogLog estimates (exact zeros kept)."""
    piv = owned.groupBy("org").pivot("source", names).agg(F.approx_count_distinct("ip", rsd))
    return piv.select(
        "org", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(f"{n}_ips") for n in names]
    )


def owned_hits(hits: DataFrame, owned: DataFrame) -> DataFrame:
    """Feed rows joined to the owner of their ``(source, ip)``."""
    o = owned.select(F.col("source").alias("_s"), F.col("ip").alias("_i"), "org")
    return hits.join(o, (hits["source"] == o["_s"]) & (hits["ip"] == o["_i"])).drop("_s", "_i")


def clean_feed_domain(c: Column) -> Column:
    d = F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\.+$", ""))
    return F.when(d != "", d)


def feed_domain_counts(hits: DataFrame, owned: DataFrame, domain_feeds: list[str]) -> DataFrame:
    """Distinct listed domains per org for each domain-counting feed."""
    rows = owned_hits(hits.filter(F.col("source").isin(domain_feeds)), owned)
    rows = rows.withColumn("domain", clean_feed_domain(F.col("domain"))).filter(F.col("domain").isNotNull())
    per = rows.select("org", "source", "domain").distinct()
    piv = per.groupBy("org").pivot("source", domain_feeds).agg(F.count(F.lit(1)))
    return piv.select(
        "org", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(f"{n}_domains") for n in domain_feeds]
    )


def seen_totals(hits: DataFrame, owned: DataFrame, domain_feeds: list[str]) -> DataFrame:
    """Per org: distinct listed addresses over all feeds, and distinct listed
    domains over domain-counting feeds."""
    ips = owned.select("org", "ip").distinct().groupBy("org").agg(F.count(F.lit(1)).cast("bigint").alias("ipcount_seen"))
    doms = (
        owned_hits(hits.filter(F.col("source").isin(domain_feeds)), owned)
        .select("org", clean_feed_domain(F.col("domain")).alias("domain"))
        .filter(F.col("domain").isNotNull())
        .distinct()
        .groupBy("org")
        .agg(F.count(F.lit(1)).cast("bigint").alias("domaincount_seen"))
    )
    return ips.join(doms, "org", "left").select(
        "org", "ipcount_seen", F.coalesce("domaincount_seen", F.lit(0)).cast("bigint").alias("domaincount_seen")
    )


def shared_hosting_counts(pairs: DataFrame, owned: DataFrame, min_domains: int = 2) -> DataFrame:
    """Per org with any feed-listed address: how many of its listed
    addresses host at least ``min_domains`` distinct DNS domains, and the
    distinct domains on those shared addresses.

    Only pairs of listed addresses are shuffled, reduced to distinct
    ``(ip, domain)`` first, so a popular address costs one row per domain."""
    listed = broadcast_if_small(owned.select("ip").distinct(), "listed addresses")
    dom_ip = pairs.select("ip", "domain").join(listed, "ip", "left_semi").distinct()
    shared = dom_ip.groupBy("ip").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_domains).select("ip")
    org_ips = owned.select("org", "ip").distinct()
    shared_org = org_ips.join(shared, "ip")
    ipc = shared_org.groupBy("org").agg(F.count(F.lit(1)).cast("bigint").alias("ipcount_shared"))
    domc = (
        shared_org.join(dom_ip, "ip")
        .select("org", "domain")
        .distinct()
        .groupBy("org")
        .agg(F.count(F.lit(1)).cast("bigint").alias("domaincount_shared"))
    )
    orgs = org_ips.select("org").distinct()
    return (
        orgs.join(ipc, "org", "left")
        .join(domc, "org", "left")
        .select(
            "org",
            F.coalesce("ipcount_shared", F.lit(0)).cast("bigint").alias("ipcount_shared"),
            F.coalesce("domaincount_shared", F.lit(0)).cast("bigint").alias("domaincount_shared"),
        )
    )


def abuse_report(
    capacity: DataFrame,
    provider_orgs: DataFrame,
    ip_counts: DataFrame,
    totals: DataFrame,
    shared: DataFrame,
    names: list[str],
) -> DataFrame:
    """Per provider: feed counts and totals, then the carried capacity columns.

    Rows are the orgs of ``capacity``, or every provider when ``capacity`` is
    empty.  Absent counts are 0; capacity columns are null for an org without
    a capacity row.  Ordered by ``hoster``."""
    cap_empty = capacity.limit(1).count() == 0
    rows = (provider_orgs.select(F.col("org").alias("hoster")) if cap_empty else capacity.select(F.col("Organization").alias("hoster"))).distinct()
    feed_cols = [f"{n}_ips" for n in names]
    out = (
        rows.join(ip_counts.withColumnRenamed("org", "hoster"), "hoster", "left")
        .join(totals.withColumnRenamed("org", "hoster"), "hoster", "left")
        .join(shared.withColumnRenamed("org", "hoster"), "hoster", "left")
    )
    cap = capacity.select(F.col("Organization").alias("hoster"), *CAPACITY_COLUMNS)
    out = out.join(cap, "hoster", "left")
    return out.select(
        "hoster",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in feed_cols + list(TOTAL_COLUMNS)],
        *CAPACITY_COLUMNS,
    ).orderBy("hoster")


def reconcile_columns(joined: DataFrame, key: str = "Organization") -> DataFrame:
    """Collapse ``c_x``/``c_y`` twins left by an outer join.

    Twins equal by value on every row (nulls equal) become one column ``c``
    holding ``coalesce(c_x, c_y)``; a lone ``c_x`` becomes ``c``; afterwards
    a ``c_y`` that is null on every row is dropped and its ``c_x`` keeps the
    suffix.  The decision takes one aggregate over the joined rows."""
    cols = joined.columns
    twins = [c[:-2] for c in cols if c.endswith("_x") and (c[:-2] + "_y") in cols]
    lone_x = [c[:-2] for c in cols if c.endswith("_x") and (c[:-2] + "_y") not in cols]
    if twins:
        checks = []
        for c in twins:
            checks.append(F.coalesce(F.bool_and(F.col(c + "_x").eqNullSafe(F.col(c + "_y"))), F.lit(True)).alias("eq_" + c))
            checks.append(F.count(F.col(c + "_y")).alias("ny_" + c))
        stats = joined.agg(*checks).first()
    out = []
    for c in cols:
        if c.endswith("_x") and c[:-2] in twins:
            base = c[:-2]
            if stats["eq_" + base]:
                out.append(F.coalesce(F.col(c), F.col(base + "_y")).alias(base))
            else:
                out.append(F.col(c))
        elif c.endswith("_y") and c[:-2] in twins:
            base = c[:-2]
            if not stats["eq_" + base] and stats["ny_" + base] > 0:
                out.append(F.col(c))
        elif c.endswith("_x") and c[:-2] in lone_x:
            out.append(F.col(c).alias(c[:-2]))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def outer_join_reports(left: DataFrame, right: DataFrame, key: str = "Organization") -> DataFrame:
    """Full outer join on ``key``; shared columns get ``_x`` / ``_y``."""
    if key not in left.columns or key not in right.columns:
        raise ValueError(f"both reports need a {key!r} column")
    shared = [c for c in left.columns if c in right.columns and c != key]
    lx = left.select(*[F.col(c).alias(c + "_x" if c in shared else c) for c in left.columns])
    ry = right.select(*[F.col(c).alias(c + "_y" if c in shared else ("_rk" if c == key else c)) for c in right.columns])
    j = lx.join(ry, lx[key] == ry["_rk"], "full_outer")
    cols = [F.coalesce(F.col(key), F.col("_rk")).alias(key)]
    cols += [F.col(c + "_x" if c in shared else c) for c in left.columns if c != key]
    cols += [F.col(c + "_y" if c in shared else c) for c in right.columns if c != key]
    return j.select(*cols)


def merge_reports(capacity: DataFrame, abuse: DataFrame) -> DataFrame:
    """Full outer join of the capacity and abuse reports on organization,
    with shared columns reconciled; ordered by ``Organization``."""
    if "hoster" in abuse.columns and "Organization" not in abuse.columns:
        abuse = abuse.withColumnRenamed("hoster", "Organization")
    return reconcile_columns(outer_join_reports(capacity, abuse)).orderBy("Organization")

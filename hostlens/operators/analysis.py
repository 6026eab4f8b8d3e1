"""Analyses built on the scorecard's steps: prefix overlaps and nesting,
abuse rates and hotspots, busiest and unowned addresses, hosting changes,
feed overlap and per-provider distributions.

Containment between prefixes, and between addresses and prefixes, is
always written as an equi-join on masked network words (one candidate row
per prefix length in use, at most 33 for IPv4 and 129 for IPv6), never as a
range or cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.addresses import ipv4_text, masks, prefix_size_decimal
from hostlens.operators.attribution import UNKNOWN


def _length_specs(prefixes: DataFrame) -> Column:
    """Array literal of ``struct<f, plen, mhi, mlo>`` for every (family,
    length) in ``prefixes``; the list is bounded by the address widths."""
    rows = prefixes.select("family", "plen").distinct().collect()
    specs = sorted({(int(r["family"]), int(r["plen"])) for r in rows})
    if not specs:
        return F.array().cast("array<struct<f:tinyint,plen:int,mhi:bigint,mlo:bigint>>")
    return F.array(
        *[
            F.struct(
                F.lit(f).cast("tinyint").alias("f"),
                F.lit(p).cast("int").alias("plen"),
                F.lit(masks(f, p)[0]).cast("bigint").alias("mhi"),
                F.lit(masks(f, p)[1]).cast("bigint").alias("mlo"),
            )
            for f, p in specs
        ]
    )


def containing_candidates(df: DataFrame, lengths: DataFrame, strict: bool = False, max_len: str | None = None) -> DataFrame:
    """Expand each row of ``df`` (with ``family, hi, lo``) to one row per
    prefix length of its family used in ``lengths``: columns ``c_plen,
    c_hi, c_lo`` hold the row's address masked to that length.

    With ``max_len`` only lengths up to that column's value are kept
    (``strict`` excludes the equal length)."""
    spec = _length_specs(lengths)

    def keep(s: Column) -> Column:
        ok = s["f"] == F.col("family")
        if max_len is not None:
            ok = ok & ((s["plen"] < F.col(max_len)) if strict else (s["plen"] <= F.col(max_len)))
        return ok

    return df.withColumn("_s", F.explode(F.filter(spec, keep))).select(
        *df.columns,
        F.col("_s.plen").alias("c_plen"),
        F.col("hi").bitwiseAND(F.col("_s.mhi")).alias("c_hi"),
        F.col("lo").bitwiseAND(F.col("_s.mlo")).alias("c_lo"),
    ).drop("_s")


def overlapping_prefixes(prefixes: DataFrame) -> DataFrame:
    """Ordered pairs of prefixes of different orgs where the inner one lies
    inside, or equals, the outer one (same family).

    ``prefixes`` has ``org, cidr, family, plen, hi, lo`` (network words)."""
    p = prefixes.select("org", "cidr", "family", "plen", "hi", "lo").distinct()
    inner = containing_candidates(p, p, strict=False, max_len="plen")
    outer = p.select(
        F.col("org").alias("outer_org"),
        F.col("cidr").alias("outer_cidr"),
        F.col("family").alias("o_f"),
        F.col("plen").alias("o_p"),
        F.col("hi").alias("o_hi"),
        F.col("lo").alias("o_lo"),
    )
    j = inner.join(
        outer,
        (inner["family"] == outer["o_f"])
        & (inner["c_plen"] == outer["o_p"])
        & (inner["c_hi"] == outer["o_hi"])
        & (inner["c_lo"] == outer["o_lo"]),
    ).filter(F.col("org") != F.col("outer_org"))
    return j.select(
        F.col("org").alias("inner_org"),
        F.col("cidr").alias("inner_cidr"),
        "outer_org",
        "outer_cidr",
        (F.col("plen") == F.col("o_p")).alias("same_prefix"),
    )


def prefix_nesting(prefixes: DataFrame) -> DataFrame:
    """For each distinct prefix: its nearest strictly enclosing distinct
    prefix of the same family (``parent``, null at the top) and the number
    of distinct prefixes strictly containing it (``depth``)."""
    p = prefixes.select("cidr", "family", "plen", "hi", "lo").distinct()
    cands = containing_candidates(p, p, strict=True, max_len="plen")
    outer = p.select(
        F.col("cidr").alias("o_cidr"),
        F.col("family").alias("o_f"),
        F.col("plen").alias("o_p"),
        F.col("hi").alias("o_hi"),
        F.col("lo").alias("o_lo"),
    )
    hits = cands.join(
        outer,
        (cands["family"] == outer["o_f"])
        & (cands["c_plen"] == outer["o_p"])
        & (cands["c_hi"] == outer["o_hi"])
        & (cands["c_lo"] == outer["o_lo"]),
    )
    per = hits.groupBy("cidr").agg(
        F.max_by("o_cidr", "o_p").alias("parent"), F.count(F.lit(1)).cast("int").alias("depth")
    )
    return p.select("cidr").join(per, "cidr", "left").select(
        "cidr", "parent", F.coalesce("depth", F.lit(0)).cast("int").alias("depth")
    )


def ipv4_capacity(union: DataFrame) -> DataFrame:
    """Per org: addresses in its distinct IPv4 prefixes (nested counted each
    time), from a ``providers_union`` table."""
    per = union.select("org", F.explode("cidrs").alias("cidr")).filter(F.instr("cidr", ":") == 0)
    size = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.lit(32) - F.substring_index("cidr", "/", -1).cast("int")
    )
    return per.groupBy("org").agg(F.sum(size).cast("bigint").alias("owned"))


def provider_abuse_rate(owned_hits: DataFrame, union: DataFrame) -> DataFrame:
    """Listed IPv4 addresses per million owned IPv4 addresses, per org and
    feed (rows with at least one listed address and nonzero capacity)."""
    listed = (
        owned_hits.filter(F.col("family") == 4)
        .select("org", "source", "ip")
        .distinct()
        .groupBy("org", "source")
        .agg(F.count(F.lit(1)).cast("bigint").alias("listed"))
    )
    cap = ipv4_capacity(union).filter(F.col("owned") > 0)
    return listed.join(cap, "org").select(
        "org", "source", "listed", "owned", (F.col("listed") * F.lit(1e6) / F.col("owned")).alias("rate")
    )


def unpivot_feed_counts(counts: DataFrame, names: list[str]) -> DataFrame:
    """``org, source, ips`` rows (ips > 0) from a ``<feed>_ips`` table."""
    if not names:
        return counts.sparkSession.createDataFrame([], "org string, source string, ips bigint")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("source"), F.col(f"{n}_ips").alias("ips")) for n in names])
    )
    return (
        counts.select("org", stacked.alias("s"))
        .select("org", "s.source", F.col("s.ips").cast("bigint").alias("ips"))
        .filter(F.col("ips") > 0)
    )


def top_abused_providers(counts: DataFrame, names: list[str], k: int = 20) -> DataFrame:
    """Per feed, the ``k`` orgs with most distinct listed addresses (ties by
    org name), ranked 1..k.  The limit is the report's purpose."""
    rows = unpivot_feed_counts(counts, names)
    w = Window.partitionBy("source").orderBy(F.desc("ips"), F.asc("org"))
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("source", "rank", "org", "ips")
    )


def prefix_abuse_hotspots(owned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per org prefix: distinct listed addresses placed in it (each address
    in its owner's most specific containing prefix) and their share of it.

    ``owned`` has ``ip, family, hi, lo, org`` per listing; ``prefixes`` is the
    attribution prefix table (``org, cidr, family, plen, hi, lo``)."""
    addrs = owned.select("org", "ip", "family", "hi", "lo").distinct()
    cands = containing_candidates(addrs, prefixes)
    p = prefixes.select(
        F.col("org").alias("p_org"),
        "cidr",
        F.col("family").alias("p_f"),
        F.col("plen").alias("p_p"),
        F.col("hi").alias("p_hi"),
        F.col("lo").alias("p_lo"),
    ).distinct()
    hits = cands.join(
        p,
        (cands["org"] == p["p_org"])
        & (cands["family"] == p["p_f"])
        & (cands["c_plen"] == p["p_p"])
        & (cands["c_hi"] == p["p_hi"])
        & (cands["c_lo"] == p["p_lo"]),
    )
    best = hits.groupBy("org", "ip").agg(F.max_by(F.struct("cidr", "p_f", "p_p"), "p_p").alias("b"))
    per = best.groupBy("org", F.col("b.cidr").alias("cidr"), F.col("b.p_f").alias("family"), F.col("b.p_p").alias("plen")).agg(
        F.count(F.lit(1)).cast("bigint").alias("listed")
    )
    size = prefix_size_decimal(F.col("family"), F.col("plen")).cast("double")
    return per.select("org", "cidr", "listed", (F.col("listed") / size).alias("density"))


def busiest_addresses(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses with most distinct domains (ties by address text),
    ranked 1..k.  Callers attach owners to these few rows afterwards.

    ``limit`` after ``orderBy`` plans as a per-partition top ``k`` and one
    small final merge, so no task ever holds more than ``k`` rows."""
    per_ip = pairs.select("ip", "domain").distinct().groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("domains")
    )
    top = per_ip.orderBy(F.desc("domains"), F.asc("ip")).limit(k)
    w = Window.orderBy(F.desc("domains"), F.asc("ip"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "ip", "domains")


def unowned_address_blocks(triplets: DataFrame) -> DataFrame:
    """Per /24 block of DNS addresses without an owner: distinct addresses,
    distinct domains and pair rows."""
    from hostlens.functions.addresses import ipv4_value

    t = triplets.filter((F.col("org") == UNKNOWN) & F.col("ip").rlike(r"^[0-9.]+$"))
    block = F.concat(ipv4_text(ipv4_value(F.col("ip")).bitwiseAND(0xFFFFFF00)), F.lit("/24"))
    return t.groupBy(block.alias("block")).agg(
        F.count_distinct("ip").cast("bigint").alias("ips"),
        F.count_distinct("domain").cast("bigint").alias("domains"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
    )


def domain_hosting_changes(triplets: DataFrame) -> DataFrame:
    """Domains seen on at least two orgs, with the orgs ordered by when the
    domain was first seen on each (then by name)."""
    t = triplets.filter(F.col("time_last").isNotNull())
    first = t.groupBy("domain", "org").agg(F.min("time_last").alias("first_seen"))
    per = first.groupBy("domain").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orgs"),
        F.array_sort(F.collect_list(F.struct("first_seen", "org"))).alias("_o"),
    )
    return per.filter(F.col("n_orgs") >= 2).select(
        "domain", "n_orgs", F.transform("_o", lambda s: s["org"]).alias("orgs")
    )


def org_country_capacity(metadata: DataFrame) -> DataFrame:
    """Per country code of the providers' histograms: summed stated size and
    number of orgs listing it."""
    e = metadata.select("org", F.explode("country_hist").alias("country", "n"))
    return e.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("addresses"), F.count_distinct("org").cast("bigint").alias("orgs")
    )


def feed_overlap(hits: DataFrame) -> DataFrame:
    """For every unordered pair of feeds present in ``hits``: addresses both
    list, and the Jaccard index of their address sets.

    Each address is grouped once with the (few) feeds listing it, so the
    work is linear in the number of distinct listings."""
    per = hits.select("source", "ip").distinct()
    sizes = per.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    by_ip = per.groupBy("ip").agg(F.array_sort(F.collect_set("source")).alias("s"))
    pairs = by_ip.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p")
    ).groupBy(F.col("p.a").alias("feed_a"), F.col("p.b").alias("feed_b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("common")
    )
    # Every pair of present feeds, including pairs with nothing in common;
    # the feed list comes from the configuration, so it is a handful of names.
    names = sorted(r["source"] for r in sizes.select("source").collect())
    spark = hits.sparkSession
    all_pairs = spark.createDataFrame(
        [(a, b) for i, a in enumerate(names) for b in names[i + 1:]], "feed_a string, feed_b string"
    )
    sa = sizes.select(F.col("source").alias("feed_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("source").alias("feed_b"), F.col("n").alias("nb"))
    j = all_pairs.join(pairs, ["feed_a", "feed_b"], "left").join(sa, "feed_a").join(sb, "feed_b")
    common = F.coalesce("common", F.lit(0)).cast("bigint")
    return j.select(
        "feed_a", "feed_b", common.alias("common"), (common / (F.col("na") + F.col("nb") - common)).alias("jaccard")
    )


def daily_feed_hits(owned_hits: DataFrame) -> DataFrame:
    """Distinct listed addresses per org, feed and UTC day of the event time.

    The day is computed from epoch seconds directly, so it does not depend
    on the session time zone."""
    t = owned_hits.filter(F.col("timestamp").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    return t.groupBy("org", "source", day.alias("day")).agg(F.count_distinct("ip").cast("bigint").alias("ips"))


def domains_per_ip_quantiles(triplets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per org: distinct addresses and the approximate median and 90th
    percentile of distinct domains per address (relative rank error about
    ``1 / accuracy``)."""
    per_ip = triplets.select("org", "ip", "domain").distinct().groupBy("org", "ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return per_ip.groupBy("org").agg(F.count(F.lit(1)).cast("bigint").alias("ips"), q.alias("q")).select(
        "org", "ips", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def address_pair_counts(pairs: DataFrame) -> DataFrame:
    """Pair rows per distinct address (partial aggregation absorbs hot ones)."""
    return pairs.groupBy("ip").agg(F.count(F.lit(1)).cast("bigint").alias("pairs"))


def attribution_disagreements(addresses: DataFrame) -> DataFrame:
    """Addresses whose longest-prefix owner (``dns_org``) differs from their
    first-listed owner (``feed_org``); a missing owner reads ``UNKNOWN``.

    ``addresses`` has one row per distinct address with ``ip, pairs,
    dns_org, feed_org``."""
    d = F.coalesce("dns_org", F.lit(UNKNOWN))
    f = F.coalesce("feed_org", F.lit(UNKNOWN))
    return addresses.select("ip", d.alias("dns_org"), f.alias("feed_org"), "pairs").filter(
        F.col("dns_org") != F.col("feed_org")
    )

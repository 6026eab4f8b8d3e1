"""Host names to registrable domains, and passive DNS lines to pairs.

Registrable domains follow the public-suffix algorithm: an exception rule
wins (the suffix is the rule minus its first label); otherwise the longest
matching plain or wildcard rule is the suffix, and the registrable domain
is that suffix plus the next label to its left.

The rule lookup is written as one left join per suffix depth: the host's
last ``k`` labels are looked up in the (size-checked, broadcast) rule
table for ``k = 1 .. deepest rule``.  Every join is a map-side hash probe,
so the whole derivation is a narrow transformation of the input -- no
shuffle, no per-host aggregation, and no skew from popular names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.addresses import IPV4_STRICT, strip_ws
from hostlens.functions.text import clean_host, is_valid_hostname
from hostlens.plans.sizing import broadcast_if_small, spread
from hostlens.sources.dns import parse_passive_dns


def _rule_lookup(rules: DataFrame) -> tuple[DataFrame, int]:
    """Rules grouped by suffix text with kind flags, and the deepest level."""
    lookup = rules.groupBy("suffix").agg(
        F.max(F.col("kind") == "plain").alias("is_plain"),
        F.max(F.col("kind") == "wildcard").alias("is_wild"),
        F.max(F.col("kind") == "exception").alias("is_exc"),
    )
    depth_row = rules.select(
        F.max(
            F.size(F.split("suffix", r"\.")) + F.when(F.col("kind") == "wildcard", 1).otherwise(0)
        ).alias("d")
    ).first()
    depth = int(depth_row["d"] or 0)
    return lookup, depth


def with_registrable_domain(df: DataFrame, host_col: str, rules: DataFrame, out_col: str = "domain") -> DataFrame:
    """Add ``out_col``: the registrable domain of the (already cleaned) host.

    Null when no rule matches, when the host is itself a public suffix, or
    when the host is empty or null."""
    lookup, depth = _rule_lookup(rules)
    lookup = broadcast_if_small(lookup, "suffix rules")
    host = F.col(host_col)
    n = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    work = df.withColumn("_n", F.when(F.col(host_col) != "", n).otherwise(F.lit(0)))
    for k in range(1, depth + 1):
        cand = F.when(F.col("_n") >= k, F.substring_index(host, ".", -k))
        right = lookup.select(
            F.col("suffix").alias(f"_c{k}"),
            F.col("is_plain").alias(f"_p{k}"),
            F.col("is_wild").alias(f"_w{k}"),
            F.col("is_exc").alias(f"_e{k}"),
        )
        work = work.withColumn(f"_k{k}", cand).join(right, F.col(f"_k{k}") == F.col(f"_c{k}"), "left")
    exc_len = [F.when(F.col(f"_e{k}"), F.lit(k - 1)) for k in range(1, depth + 1)]
    # Level k matches a plain rule of k labels, or a wildcard "*.X" whose X
    # has k - 1 labels (looked up at level k - 1) when the host has k labels.
    match_len = [F.when(F.col(f"_p{k}"), F.lit(k)) for k in range(1, depth + 1)] + [
        F.when(F.col(f"_w{k - 1}") & (F.col("_n") >= k), F.lit(k)) for k in range(2, depth + 1)
    ]

    def greatest(cols):
        cols = list(cols)
        return cols[0] if len(cols) == 1 else F.greatest(*cols)

    suffix_len = F.coalesce(greatest(exc_len), greatest(match_len)) if depth else F.lit(None)
    domain = F.when(
        suffix_len.isNotNull() & (F.col("_n") > suffix_len),
        F.call_function("substring_index", host, F.lit("."), -(suffix_len + 1)),
    )
    tmp = ["_n"] + [f"_{p}{k}" for k in range(1, depth + 1) for p in ("k", "c", "p", "w", "e")]
    return work.withColumn(out_col, domain).drop(*tmp)


def registrable_domains(dns_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """``line_id, host, domain`` for every DNS line whose rrname is a string.

    ``host`` is the rrname trimmed, lowercased and without trailing dots."""
    parsed = parse_passive_dns(dns_lines).filter(F.col("rrname").isNotNull())
    hosts = parsed.select("line_id", clean_host("rrname").alias("host"))
    return with_registrable_domain(hosts, "host", rules).select("line_id", "host", "domain")


def filter_valid_hostnames(domains: DataFrame, col: str = "domain") -> DataFrame:
    """Distinct non-null domains whose every label is a valid DNS label."""
    return (
        domains.select(col)
        .filter(F.col(col).isNotNull())
        .distinct()
        .filter(is_valid_hostname(F.col(col)))
    )


REASONS = ("error", "no_fqdn", "bad_domain", "no_ips")


def classify_dns_lines(dns_lines: DataFrame, rules: DataFrame, observed: bool = False) -> DataFrame:
    """Every DNS line with its extraction outcome.

    Columns: ``line_id, src_file, line, loaded_at, time_last, domain, ips,
    reason``; ``line`` is kept for rejected lines only
    where ``ips`` is the array of valid IPv4 addresses in rdata order
    (repeats kept) and ``reason`` is the first failing check (``error``,
    ``no_fqdn``, ``bad_domain``, ``no_ips``) or null for a line that yields
    pairs.  With ``observed`` there is also ``observed_at``, the epoch second
    of the record's last observation, or of the line's arrival.
    """
    times = ["loaded_at", "time_last"] + ["observed_at"] * observed
    parsed = parse_passive_dns(spread(dns_lines), exact_rdata=False)
    fqdn = F.rtrim(strip_ws(F.coalesce(F.col("rrname"), F.lit(""))), F.lit("."))
    base = parsed.select(
        "line_id",
        "src_file",
        "line",
        *times,
        "is_object",
        "rrname_kind",
        "rrname_truthy",
        "rdata",
        fqdn.alias("fqdn"),
    ).withColumn("host", F.lower(F.col("fqdn")))
    with_dom = with_registrable_domain(base, "host", rules, "reg")
    # Strict dotted quads are already canonical, so the trimmed text is the address.
    ips = F.filter(
        F.transform(F.coalesce(F.col("rdata"), F.array().cast("array<string>")), strip_ws),
        lambda e: e.rlike(IPV4_STRICT),
    )
    reg_ok = F.col("reg").isNotNull() & is_valid_hostname(F.col("reg"))
    reason = (
        F.when(~F.col("is_object"), F.lit("error"))
        .when((F.col("rrname_kind") != "STRING") & F.col("rrname_truthy"), F.lit("error"))
        .when((F.col("fqdn") == "") | (F.instr(F.col("fqdn"), "|") > 0), F.lit("no_fqdn"))
        .when(~reg_ok, F.lit("bad_domain"))
        .when(F.size(F.col("ips")) == 0, F.lit("no_ips"))
    )
    # Only rejected lines keep their raw text (for the quarantine table), so
    # saving this step does not write the whole input a second time.
    return with_dom.withColumn("ips", ips).withColumn("reason", reason).select(
        "line_id",
        "src_file",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        *times,
        F.col("reg").alias("domain"),
        "ips",
        "reason",
    )


def pairs_from_classified(classified: DataFrame, keep_time: bool = False) -> DataFrame:
    """One ``(domain, ip)`` row per valid address of each accepted line."""
    cols = ["src_file", "line_id", "domain", "pos", "ip"] + (["time_last"] if keep_time else [])
    return (
        classified.filter(F.col("reason").isNull())
        .select("src_file", "line_id", "domain", "time_last", F.posexplode("ips").alias("pos", "ip"))
        .select(*cols)
    )


def extract_domain_ip_pairs(dns_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Step 1: passive DNS lines to ``src_file, line_id, domain, ip`` rows.

    One row per valid IPv4 address of every accepted line, in rdata order,
    repeats and repeated lines kept.  See :func:`classify_dns_lines` for the
    rejection rules."""
    return pairs_from_classified(classify_dns_lines(dns_lines, rules)).select(
        "src_file", "line_id", "domain", "ip"
    )


def quarantine_dns_lines(dns_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Every DNS line that yields no pair, with the first failing check."""
    return (
        classify_dns_lines(dns_lines, rules)
        .filter(F.col("reason").isNotNull())
        .select("line_id", "src_file", "reason", "line")
    )


def extract_quality_report(classified: DataFrame) -> DataFrame:
    """Per source file: lines read, pairs written and each rejection count."""

    def count_reason(r: str) -> Column:
        return F.count_if(F.col("reason") == r).cast("bigint")

    return classified.groupBy("src_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), F.size("ips")).otherwise(0)).cast("bigint").alias("written"),
        count_reason("no_fqdn").alias("skipped_no_fqdn"),
        count_reason("bad_domain").alias("skipped_bad_domain"),
        count_reason("no_ips").alias("skipped_no_ips"),
        count_reason("error").alias("errors"),
    )

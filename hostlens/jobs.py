"""Ready-to-run jobs over a folder of raw input tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
raw line tables as Parquet (``dns_lines``, ``provider_lines``,
``feed_lines``, ``feed_config``, ``suffix_lines``, ``pair_lines``,
``provider_snapshots``), and
returns a DataFrame.  Jobs that depend on earlier steps build a
:class:`~hostlens.plans.scorecard.Scorecard`, which saves each step's output
under a run folder in the session's checkpoint folder and continues from
the saved copy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.addresses import parse_ip_of
from hostlens.functions.text import clean_host
from hostlens.operators import address_space as space
from hostlens.operators import analysis as an
from hostlens.operators import domains as dom
from hostlens.operators import episodes as epi
from hostlens.operators import metrics as met
from hostlens.operators import prefixes as pre
from hostlens.operators import reports as rep
from hostlens.operators.attribution import UNKNOWN
from hostlens.operators.clusters import hosting_clusters as _clusters
from hostlens.operators.expectation import abuse_vs_expected as expected_abuse
from hostlens.operators.snapshots import prefix_churn
from hostlens.plans.history import ScorecardHistory
from hostlens.plans.scorecard import Scorecard
from hostlens.plans.sizing import outputs_folder, run_folder, save_and_reload
from hostlens.sinks import reports as report_sink
from hostlens.sinks import stage as stage_sink
from hostlens.sources import feeds as fd
from hostlens.sources.dns import read_passive_dns as _read_passive_dns
from hostlens.sources.providers import read_provider_ranges as _read_provider_ranges
from hostlens.sources.stage import read_stage_pairs as _read_stage_pairs
from hostlens.sources.suffixes import read_suffix_rules as _read_suffix_rules
from hostlens.sources.tables import read_table

log = logging.getLogger("hostlens")

# The standard run reports every org with at least one domain occurrence
# (the library's own default threshold is 100).
SHIPPED_THRESHOLD = 1


def _card(spark: SparkSession, folder: str, **kw) -> Scorecard:
    kw.setdefault("threshold", SHIPPED_THRESHOLD)
    return Scorecard.from_folder(spark, folder, **kw)


# -- Whole run and its six steps ----------------------------------------------


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The merged per-provider report of a whole run (steps 1 to 6).

    Every step's output is saved under the run folder. Stage files and reports are
    written as text, replacing those of earlier runs."""
    card = _card(spark, folder)
    card.write_outputs(outputs_folder(spark, "scorecard", folder))
    return card.merged


def extract_domain_ip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1: one (registrable domain, IPv4 address) row per valid address.

    Writes the pairs of each source file and its quality counts as text."""
    card, out = _card(spark, folder), outputs_folder(spark, "pairs", folder)
    stage_sink.write_text(stage_sink.pair_lines(card.pairs), f"{out}/pairs", "gzip")
    report_sink.write_report(dom.extract_quality_report(card.classified), f"{out}/quality")
    return card.pairs.select("src_file", "line_id", "domain", "ip")


def attribute_longest_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Step 2: each pair with its most specific provider, or UNKNOWN.

    Writes the triplets of each source file and its quality counts as text."""
    card = _card(spark, folder)
    _write_triplets(card.triplets, met.ownership_counts(card.triplets), outputs_folder(spark, "triplets", folder))
    return card.triplets.select("src_file", "line_id", "domain", "ip", "org")


def _write_triplets(triplets: DataFrame, quality: DataFrame, out: str) -> None:
    stage_sink.write_text(stage_sink.triplet_lines(triplets), f"{out}/triplets")
    report_sink.write_report(quality, f"{out}/quality")


def _written(report: DataFrame, name: str, folder: str, sep: str = ",") -> DataFrame:
    """Write a step's report as delimited text, replacing that of an earlier run."""
    report_sink.write_report(report, f"{outputs_folder(report.sparkSession, 'reports', folder)}/{name}", sep)
    return report


def orgs_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Step 3: orgs with enough domain occurrences, with their prefix lists."""
    return _written(_card(spark, folder).orgs, "orgs", folder, "|")


def address_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Step 4: prefix count, owned IPv4 addresses and domains per address."""
    return _written(_card(spark, folder).capacity, "capacity", folder)


def address_capacity_ipv6(spark: SparkSession, folder: str) -> DataFrame:
    """Step 4 counting IPv6 prefixes too (exact 38-digit totals)."""
    return _written(_card(spark, folder, include_ipv6=True).capacity, "capacity_ipv6", folder)


def abuse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Step 5: per-provider abuse counts beside the capacity columns."""
    return _written(_card(spark, folder).abuse, "abuse", folder)


def merge_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Step 6: capacity and abuse reports joined on organization."""
    return _written(_card(spark, folder).merged, "merged", folder)


def enrich_saved_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Restart at step 2 from saved pair files.

    Writes the triplets of each saved file and its quality counts as text."""
    card = _card(spark, folder)
    _write_triplets(card.saved_triplets, card.enrich_quality, outputs_folder(spark, "saved-triplets", folder))
    return card.saved_triplets.select("src_file", "line_id", "domain", "ip", "org")


# -- Readers --------------------------------------------------------------------


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured feed's records, one row per record and address.

    Files that give no record are logged and written as a report."""
    card = _card(spark, folder)
    unread = save_and_reload(fd.files_without_records(card.feed_lines, card.feed_records_table, card.feed_entries), f"{card.work_dir}/unread")
    report_sink.write_report(unread, f"{outputs_folder(spark, 'feeds', folder)}/files_without_records")
    for file in unread.orderBy("src_file").limit(20).collect():
        log.warning("feed %s: no record in %s (%d lines)", file.source, file.src_file, file.lines)
    return card.hits.select("source", "src_file", "domain", "ip", "timestamp")


def read_passive_dns(spark: SparkSession, folder: str) -> DataFrame:
    """Typed passive DNS records, malformed lines kept and flagged."""
    return _read_passive_dns(read_table(spark, folder, "dns_lines"))


def read_provider_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Provider files of any layout, one row per provider line."""
    return _read_provider_ranges(read_table(spark, folder, "provider_lines"))


def read_stage_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved pair files split into domain and address text."""
    return _read_stage_pairs(read_table(spark, folder, "pair_lines"))


def _feed(spark: SparkSession, folder: str, name: str, cols) -> DataFrame:
    return fd.read_feed(read_table(spark, folder, "feed_lines"), name).select(*cols)


def read_apwg(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "apwg_csv_ip", ("src_file", "line_id", "ip", "timestamp"))


def read_dshield(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "dshield_daily", ("src_file", "line_id", "ip", "timestamp"))


def read_phishtank(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "phishtank_json_ip", ("src_file", "ip", "timestamp"))


def read_shadowserver(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "shadowserver_csv_ip", ("src_file", "line_id", "ip", "timestamp"))


def read_spamhaus(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "spamhaus_exbl_v4", ("src_file", "ip", "timestamp"))


def read_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "blocklist_de", ("src_file", "line_id", "ip", "timestamp"))


def read_threatfox(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder, "threatfox_json_ip", ("src_file", "ip", "timestamp"))


def read_custom_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The user-registered domain feed, read at its configured paths."""
    card = _card(spark, folder)
    entries = [e for e in card.feed_entries if e.name == "phish_domains_csv"]
    hits = fd.union_feeds(card.feed_lines, entries) if entries else fd.read_feed(card.feed_lines, "phish_domains_csv")
    return hits.select("src_file", "line_id", "domain", "ip", "timestamp")


def flatten_json_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the JSON feed files, one row per object, in file order."""
    return fd.json_feed_records(read_table(spark, folder, "feed_lines"))


def read_suffix_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _read_suffix_rules(read_table(spark, folder, "suffix_lines"))


# -- Cleaning jobs ----------------------------------------------------------------


def registrable_domains(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return dom.registrable_domains(card.dns_lines, card.rules)


def filter_valid_hostnames(spark: SparkSession, folder: str) -> DataFrame:
    return dom.filter_valid_hostnames(registrable_domains(spark, folder))


def normalize_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid address element of DNS rdata, canonical, with its words."""
    recs = _read_passive_dns(read_table(spark, folder, "dns_lines"))
    return (
        recs.select("line_id", F.posexplode("rdata").alias("position", "raw"))
        .select("line_id", F.col("position").cast("int"), parse_ip_of("raw").alias("a"))
        .filter(F.col("a").isNotNull())
        .select("line_id", "position", "a.ip", "a.family", "a.hi", "a.lo")
    )


def explode_ip_lists(spark: SparkSession, folder: str) -> DataFrame:
    """APWG address-list cells as distinct valid addresses, ranked as text."""
    return fd.apwg_address_lists(read_table(spark, folder, "feed_lines"))


def explode_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Provider range cells as a table of prefixes; entries that are none are written as a report."""
    rows = _card(spark, folder).provider_rows
    report_sink.write_report(pre.dropped_range_entries(rows), f"{outputs_folder(spark, 'prefixes', folder)}/dropped_entries")
    return pre.explode_prefixes(rows)


def normalize_org_names(spark: SparkSession, folder: str) -> DataFrame:
    return pre.normalize_org_names(read_table(spark, folder, "provider_lines"))


def normalize_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-second event time of every feed record, by its feed's fields."""
    card = _card(spark, folder)
    recs = fd.record_positions(fd.feed_records(card.feed_lines, card.feed_entries))
    return recs.select("source", "src_file", "record_no", "timestamp")


def provider_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return pre.provider_metadata(_card(spark, folder).provider_rows)


# -- Sinks ------------------------------------------------------------------------


def write_stage_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write pair and triplet stage files; return the lines written."""
    card = _card(spark, folder)
    return stage_sink.write_stage_text(card.pairs, card.triplets, outputs_folder(spark, "stage-text", folder))


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four reports as delimited text; return what was written."""
    card = _card(spark, folder)
    card.prepare()
    return report_sink.write_reports(card.orgs, card.capacity, card.abuse, card.merged, outputs_folder(spark, "reports", folder))


# -- Joins and aggregates -----------------------------------------------------------


def attribute_first_listed(spark: SparkSession, folder: str) -> DataFrame:
    return _card(spark, folder).owned.select("source", "ip", "org")


def attach_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return met.attach_prefixes(card.occurrences, card.union)


def reconcile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity and abuse reports outer-joined and reconciled, showing the
    capacity columns and the abuse report's ``ipcount_seen``."""
    card = _card(spark, folder)
    abuse = card.abuse.withColumnRenamed("hoster", "Organization")
    joined = rep.outer_join_reports(card.capacity, abuse)
    out = rep.reconcile_columns(joined)
    return out.select(
        "Organization", "domaincount", "cidr_count", "total_ips", "avg_domains_per_ip", "cidrs", "ipcount_seen"
    )


def providers_last_row(spark: SparkSession, folder: str) -> DataFrame:
    return pre.providers_last_row(_card(spark, folder).provider_rows)


def providers_union(spark: SparkSession, folder: str) -> DataFrame:
    return _card(spark, folder).union


def distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    return met.distinct_domains(_card(spark, folder).triplets)


def domain_owner_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each domain's org from its first triplet by file, line and position."""
    t = _card(spark, folder).triplets
    return t.groupBy("domain").agg(F.min_by("org", F.struct("src_file", "line_id", "pos")).alias("org"))


def feed_ip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _card(spark, folder).ip_counts


def feed_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return rep.feed_domain_counts(card.hits, card.owned, card.domain_feeds)


def seen_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _card(spark, folder).totals.select("org", "ipcount_seen", "domaincount_seen")


def shared_hosting_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _card(spark, folder).shared


def extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return dom.extract_quality_report(_card(spark, folder).classified)


def enrich_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return _card(spark, folder).enrich_quality


def domain_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return _card(spark, folder).occurrences


def quarantine_dns_lines(spark: SparkSession, folder: str) -> DataFrame:
    """DNS lines that give no pair, with the reason; also written as a table of their own."""
    rejected = _card(spark, folder).classified.where("reason is not null").select("line_id", "src_file", "reason", "line")
    rejected.write.mode("overwrite").parquet(f"{outputs_folder(spark, 'quarantine', folder)}/dns_lines")
    return rejected


def quarantine_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return fd.quarantine_feed_lines(card.feed_lines, card.feed_entries)


# -- Analyses -------------------------------------------------------------------------


def attribution_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    per_ip = an.address_pair_counts(card.pairs)
    both = card.attribute_ips(card.attribute_ips(per_ip, "longest", out="dns_org"), "first", out="feed_org")
    return an.attribution_disagreements(both)


def overlapping_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return an.overlapping_prefixes(_card(spark, folder).prefixes)


def provider_abuse_rate(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return an.provider_abuse_rate(card.owned, card.union)


def top_abused_providers(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return an.top_abused_providers(card.ip_counts, card.feed_names)


def prefix_abuse_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Listed addresses per owning prefix; an address listed by several feeds
    counts once, under its first-listed owner."""
    card = _card(spark, folder)
    addrs = card.hits.select("ip", "family", "hi", "lo").distinct()
    owned = card.attribute_words(addrs, "first").filter(F.col("org").isNotNull())
    return an.prefix_abuse_hotspots(owned, card.prefixes)


def busiest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    top = card.attribute_ips(an.busiest_addresses(card.pairs, 100), "longest")
    return top.select("rank", "ip", "domains", F.coalesce("org", F.lit(UNKNOWN)).alias("org"))


def unowned_address_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return an.unowned_address_blocks(_card(spark, folder).triplets)


def domain_hosting_changes(spark: SparkSession, folder: str) -> DataFrame:
    return an.domain_hosting_changes(_card(spark, folder).triplets)


def org_country_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return an.org_country_capacity(pre.provider_metadata(_card(spark, folder).provider_rows))


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return an.feed_overlap(_card(spark, folder).hits)


def daily_feed_hits(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return an.daily_feed_hits(rep.owned_hits(card.hits, card.owned))


def hosting_clusters(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return _clusters(card.pairs, f"{card.work_dir}/clusters")


def prefix_nesting(spark: SparkSession, folder: str) -> DataFrame:
    """Nesting of the distinct prefixes of every provider row."""
    card = _card(spark, folder)
    rows = pre.with_prefix_list(card.provider_rows).select(F.explode("prefixes").alias("p"))
    return an.prefix_nesting(rows.select("p.cidr", "p.family", "p.plen", "p.hi", "p.lo"))


def approx_feed_ip_counts(spark: SparkSession, folder: str) -> DataFrame:
    card = _card(spark, folder)
    return rep.approx_feed_ip_counts(card.owned, card.feed_names)


def approx_distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    return met.approx_distinct_domains(_card(spark, folder).triplets)


def domains_per_ip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.domains_per_ip_quantiles(_card(spark, folder).triplets)


# -- Over time, and compared with size ----------------------------------------------------


def scorecard_history(spark: SparkSession, folder: str) -> DataFrame:
    """The provider scorecard of every dated provider file, from what arrived in its period.

    Each period's report is also written as delimited text."""
    card = ScorecardHistory.from_folder(spark, folder)
    card.write_outputs(outputs_folder(spark, "scorecard-history", folder))
    return card.merged


def attribute_at_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Each DNS pair with the provider that held its address when the record was last observed."""
    found = ScorecardHistory.from_folder(spark, folder, observed=True).triplets
    return found.select("src_file", "line_id", "domain", "ip", "snapshot_date", F.expr("substring(org, 12)").alias("org"))


def provider_prefix_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Prefixes that providers gained and lost between consecutive dated provider files."""
    return prefix_churn(read_table(spark, folder, "provider_snapshots"))


def effective_address_space(spark: SparkSession, folder: str) -> DataFrame:
    """IPv4 addresses that each provider lists, and those left to it by more specific prefixes of others."""
    return space.effective_address_space(_card(spark, folder).prefixes)


def abuse_listing_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's feed listings joined into episodes, with the owning provider."""
    card = _card(spark, folder)
    owned = card.attribute_words(epi.listing_episodes(card.hits), "first")
    return owned.select("ip", "first_seen", "last_seen", "sources", F.coalesce("org", F.lit(UNKNOWN)).alias("org"))


def abuse_cleanup_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider the share of abuse episodes that last longer than 1, 7 and 30 days."""
    work = run_folder(spark, "episodes")
    return epi.cleanup_speed(save_and_reload(abuse_listing_episodes(spark, folder), f"{work}/episodes"))


def abuse_vs_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Listed addresses of each provider beside the number expected for its size."""
    return expected_abuse(_card(spark, folder).merged)


def listed_domains_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider, how many of its DNS domains are on a feed of domains."""
    card = _card(spark, folder)
    listed = card.feed_records_table.where(F.col("source").isin(card.domain_feeds)).select(clean_host("domain").alias("host"))
    names = dom.with_registrable_domain(listed.distinct(), "host", card.rules).select("domain").where("domain is not null").distinct()
    owners = domain_owner_map(spark, folder).join(names.withColumn("listed", F.lit(1)), "domain", "left")
    counts = owners.groupBy("org").agg(F.count("listed").alias("listed_domains"), F.count("*").alias("domains"))
    return counts.where("listed_domains > 0").withColumn("share", F.col("listed_domains") / F.col("domains"))

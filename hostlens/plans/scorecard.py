"""The provider scorecard job: every step as a lazily built DataFrame.

``Scorecard`` holds the raw inputs of one run and exposes each step's
result as a property, built on first use from the steps before it:

    DNS lines --classify--> pairs --attribute(longest)--> triplets
        --count--> occurrences --threshold + prefixes--> orgs --> capacity
    feed lines --readers--> hits --attribute(first)--> owned --> counts
    capacity + counts --> abuse report --merge--> scorecard

Only a few tiny actions happen while building (the rule depth, prefix
lengths in use, row counts behind broadcasts, the configured feed list);
everything else runs when a result is collected or written.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.addresses import parse_ip_of
from hostlens.operators import domains as dom
from hostlens.operators import metrics as met
from hostlens.operators import prefixes as pre
from hostlens.operators import reports as rep
from hostlens.operators.attribution import UNKNOWN, Owners, attribute, prepare_owners
from hostlens.plans.sizing import is_saved, run_folder, save_and_reload
from hostlens.sinks.reports import write_report, write_reports
from hostlens.sinks.stage import write_stage_text
from hostlens.sources import feeds as fd
from hostlens.sources.files import matching_files, number_lines, read_lines
from hostlens.sources.providers import read_provider_ranges
from hostlens.sources.stage import read_stage_pairs
from hostlens.sources.suffixes import read_suffix_rules
from hostlens.sources.tables import read_table

log = logging.getLogger("hostlens")


class Scorecard:
    """One scorecard run over the raw line tables.

    Parameters mirror the job's settings: ``threshold`` (minimum domain
    occurrences for a reported org), ``include_ipv6`` (count IPv6 prefixes
    in capacity) and ``min_domains`` (domains on an address for it to count
    as shared hosting)."""

    by: tuple[str, ...] = ()
    """Columns that keep prefix lists apart, such as the date they hold for."""

    def __init__(
        self,
        dns_lines: DataFrame,
        provider_lines: DataFrame,
        feed_lines: DataFrame,
        feed_config: DataFrame,
        suffix_lines: DataFrame,
        pair_lines: DataFrame | None = None,
        threshold: int = 1,
        include_ipv6: bool = False,
        min_domains: int = 2,
        work_dir: str | None = None,
        resume: bool = False,
    ):
        self.dns_lines = dns_lines
        self.provider_lines = provider_lines
        self.feed_lines = feed_lines
        self.feed_config = feed_config
        self.suffix_lines = suffix_lines
        self.pair_lines = pair_lines
        self.threshold = threshold
        self.include_ipv6 = include_ipv6
        self.min_domains = min_domains
        self._work_dir = work_dir
        self.resume = resume
        self.feed_files: DataFrame | None = None

    @property
    def work_dir(self) -> str:
        """Folder of this run's saved step outputs (created on first use
        under the session's shared checkpoint folder unless given)."""
        if self._work_dir is None:
            self._work_dir = run_folder(self.dns_lines.sparkSession, "scorecard")
        return self._work_dir

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Save a step's output under the work folder and continue from the
        saved copy, so later steps never re-derive it.

        With ``resume`` a step that an earlier run with the same settings saved
        completely in the work folder is read back instead of recomputed, so a
        run can restart at any step."""
        settings = f"threshold-{self.threshold}-ipv6-{self.include_ipv6}-shared-{self.min_domains}".lower()
        path = f"{self.work_dir}/{settings}/{name}"
        spark = self.dns_lines.sparkSession
        if self.resume and is_saved(spark, path):
            return spark.read.parquet(path)
        return save_and_reload(df, path)

    def prepare(self) -> None:
        """Read the feeds while the DNS lines are extracted and attributed.

        Each step has small jobs between its large ones, so one alone leaves cores
        idle. The two chains share no step, so each is built by one thread only."""
        self._side_by_side(("hits",), ("provider_rows", "first_owners", "longest_owners", "union", "pairs", "triplets"))

    def _side_by_side(self, *chains: tuple[str, ...]) -> None:
        """Build each chain of steps in a thread of its own."""
        with ThreadPoolExecutor(len(chains)) as pool:
            list(pool.map(lambda chain: [getattr(self, step) for step in chain], chains))

    def write_outputs(self, folder: str) -> DataFrame:
        """Write pairs and triplets as stage files, the orgs, capacity, abuse and
        merged reports as delimited text and the DNS quality report, replacing
        earlier outputs whole; return one row per report written."""
        self.prepare()
        write_stage_text(self.pairs, self.triplets, f"{folder}/stage_text")

        written = write_reports(self.orgs, self.capacity, self.abuse, self.merged, f"{folder}/reports")
        write_report(dom.extract_quality_report(self.classified), f"{folder}/extract_quality")
        if self.feed_files is not None:
            write_report(self.feed_files, f"{folder}/feed_files")
        return written

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Scorecard":
        """Read the raw tables stored as Parquet under ``folder``."""
        t = {n: read_table(spark, folder, n) for n in fd_tables()}
        return cls(
            t["dns_lines"], t["provider_lines"], t["feed_lines"], t["feed_config"], t["suffix_lines"],
            t["pair_lines"], **kw,
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, folder: str, dns: list[str], providers: list[str], feed_config: DataFrame, suffix_lines: DataFrame, **kw
    ) -> "Scorecard":
        """Read original files, plain or gzipped, under ``folder``.

        ``dns`` and ``providers`` list paths as :mod:`hostlens.sources.files`
        understands them, and so does ``feed_config``. Provider files count in the
        order given. ``feed_files`` holds how many files each feed path matched."""
        work = run_folder(spark, "files")
        dns_files = sorted({f for path in dns for f in matching_files(spark, folder, path)})
        dns_lines = read_lines(spark, folder, dns_files).withColumn("line_no", F.lit(None).cast("bigint"))

        provider_files = list(dict.fromkeys(f for path in providers for f in matching_files(spark, folder, path)))
        rows = number_lines(read_lines(spark, folder, provider_files), f"{work}/providers")
        place = F.array_position(F.array(*map(F.lit, provider_files)).cast("array<string>"), F.col("src_file"))
        provider_lines = rows.select((place * (1 << 40) + F.col("line_no")).alias("row_id"), "src_file", "line")

        matched = [(e, matching_files(spark, folder, e["path"] or "")) for e in feed_config.orderBy("entry_no").collect()]
        for entry, files in matched:
            log.info("feed %s: %d files match %s", entry["name"], len(files), entry["path"])
        feed_files = sorted({f for _, files in matched for f in files})
        feed_lines = number_lines(read_lines(spark, folder, feed_files), f"{work}/feeds").withColumnRenamed("arrived_at", "fetched_at")
        card = cls(dns_lines.withColumnRenamed("arrived_at", "loaded_at"), provider_lines, feed_lines, feed_config, suffix_lines, **kw)
        counts = [(e["entry_no"], e["name"], e["path"], len(files)) for e, files in matched]
        card.feed_files = spark.createDataFrame(counts, "entry_no int, name string, path string, files int")
        return card

    # -- DNS branch ---------------------------------------------------------

    @cached_property
    def rules(self) -> DataFrame:
        return self.stage("suffix_rules", read_suffix_rules(self.suffix_lines))

    @cached_property
    def classified(self) -> DataFrame:
        return self.stage("classified", dom.classify_dns_lines(self.dns_lines, self.rules))

    @cached_property
    def pairs(self) -> DataFrame:
        """``src_file, line_id, domain, pos, ip, time_last`` per valid address.

        They are taken from the saved lines on each use, which costs less than saving them too."""
        return dom.pairs_from_classified(self.classified, keep_time=True)

    @cached_property
    def provider_rows(self) -> DataFrame:
        return self.stage("provider_rows", read_provider_ranges(self.provider_lines))

    @cached_property
    def prefixes(self) -> DataFrame:
        return self.stage("prefixes", pre.attribution_prefixes(self.provider_rows))

    @cached_property
    def union(self) -> DataFrame:
        return self.stage("providers_union", pre.providers_union(self.provider_rows))

    @cached_property
    def longest_owners(self) -> Owners:
        """Prefix owners under the longest-prefix rule, saved once per run."""
        return prepare_owners(self.prefixes, "longest", f"{self.work_dir}/owners_longest", by=self.by)

    @cached_property
    def first_owners(self) -> Owners:
        """Prefix owners under the first-listed rule, saved once per run."""
        return prepare_owners(self.prefixes, "first", f"{self.work_dir}/owners_first", by=self.by)

    def owners(self, rule: str) -> Owners:
        return self.longest_owners if rule == "longest" else self.first_owners

    def attribute_ips(self, df: DataFrame, rule: str = "longest", ip_col: str = "ip", out: str = "org") -> DataFrame:
        """Attribute a column of canonical addresses (either family)."""
        with_words = df.withColumn("_a", parse_ip_of(ip_col))
        with_words = with_words.select(
            *df.columns, F.col("_a.family").alias("_fam"), F.col("_a.hi").alias("_hi"), F.col("_a.lo").alias("_lo")
        )
        res = attribute(with_words, self.owners(rule), rule=rule, family="_fam", hi="_hi", lo="_lo", out=out)
        return res.drop("_fam", "_hi", "_lo")

    def attribute_words(self, df: DataFrame, rule: str = "longest", out: str = "org") -> DataFrame:
        """Attribute rows that already carry ``family, hi, lo`` address words."""
        return attribute(df, self.owners(rule), rule=rule, out=out)

    @cached_property
    def triplets(self) -> DataFrame:
        """Pairs with the owner under the longest-prefix rule (or UNKNOWN)."""
        t = attribute(met.with_ipv4_words(self.pairs), self.longest_owners, rule="longest")
        t = t.withColumn("org", F.coalesce(F.col("org"), F.lit(UNKNOWN))).drop("family", "hi", "lo", "org_ord")
        return self.stage("triplets", t)

    @cached_property
    def occurrences(self) -> DataFrame:
        return met.domain_occurrences(self.triplets)

    @cached_property
    def orgs(self) -> DataFrame:
        by_count = [F.desc("domaincount"), F.asc("Organization")]
        return self.stage("orgs", met.orgs_over_threshold(self.occurrences, self.union, self.threshold)).orderBy(*by_count)

    @cached_property
    def capacity(self) -> DataFrame:
        by_count = [F.desc("domaincount"), F.asc("Organization")]
        return self.stage("capacity", met.address_capacity(self.orgs, self.include_ipv6)).orderBy(*by_count)

    # -- Feed branch --------------------------------------------------------

    @cached_property
    def feed_entries(self) -> list:
        return fd.configured_feeds(self.feed_config)

    @cached_property
    def feed_names(self) -> list[str]:
        return fd.feed_names(self.feed_entries)

    @cached_property
    def domain_feeds(self) -> list[str]:
        return fd.domain_feeds(self.feed_entries)

    @cached_property
    def feed_records_table(self) -> DataFrame:
        """Every configured feed's records before address validation."""
        return self.stage("feed_records", fd.feed_records(self.feed_lines, self.feed_entries))

    @cached_property
    def hits(self) -> DataFrame:
        """One row per feed record and distinct valid address."""
        return self.stage("feed_hits", fd.record_addresses(self.feed_records_table))

    @cached_property
    def owned(self) -> DataFrame:
        """Distinct ``(source, ip)`` listings with their first-listed owner."""
        return self.stage("feed_owned", rep.attribute_first_listed(self.hits, self.first_owners))

    @cached_property
    def ip_counts(self) -> DataFrame:
        return rep.feed_ip_counts(self.owned, self.feed_names)

    @cached_property
    def totals(self) -> DataFrame:
        return rep.seen_totals(self.hits, self.owned, self.domain_feeds)

    @cached_property
    def shared(self) -> DataFrame:
        self._side_by_side(("provider_rows", "first_owners", "hits"), ("pairs",))
        return rep.shared_hosting_counts(self.pairs, self.owned, self.min_domains)

    @cached_property
    def provider_orgs(self) -> DataFrame:
        return pre.providers_last_row(self.provider_rows).select("org")

    @cached_property
    def abuse(self) -> DataFrame:
        self.prepare()
        report = rep.abuse_report(
            self.capacity, self.provider_orgs, self.ip_counts, self.totals, self.shared, self.feed_names
        )
        return self.stage("abuse", report).orderBy("hoster")

    @cached_property
    def merged(self) -> DataFrame:
        self.prepare()
        return self.stage("merged", rep.merge_reports(self.capacity, self.abuse)).orderBy("Organization")

    # -- Restart from saved pairs ------------------------------------------

    @cached_property
    def saved_pairs(self) -> DataFrame:
        """Saved pair lines with a parsed address (null when invalid)."""
        if self.pair_lines is None:
            raise ValueError("no saved pair lines were given")
        raw = read_stage_pairs(self.pair_lines)
        return raw.withColumn("_a", parse_ip_of("ip"))

    @cached_property
    def saved_triplets(self) -> DataFrame:
        """Saved pairs with a valid address, attributed by the longest-prefix
        rule (UNKNOWN when no prefix contains the address)."""
        ok = self.saved_pairs.filter(F.col("_a").isNotNull()).select(
            "src_file",
            "line_id",
            "domain",
            F.col("_a.ip").alias("ip"),
            F.col("_a.family").alias("family"),
            F.col("_a.hi").alias("hi"),
            F.col("_a.lo").alias("lo"),
        )
        t = attribute(ok, self.longest_owners, rule="longest")
        t = t.withColumn("org", F.coalesce(F.col("org"), F.lit(UNKNOWN))).drop("family", "hi", "lo", "org_ord")
        return self.stage("saved_triplets", t)

    @cached_property
    def enrich_quality(self) -> DataFrame:
        """Per saved pair file: lines, triplets written, lines whose address
        is invalid, and written rows without an owner."""
        lines = self.pair_lines.groupBy("src_file").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        errors = (
            self.saved_pairs.filter(F.col("_a").isNull())
            .groupBy("src_file")
            .agg(F.count(F.lit(1)).cast("bigint").alias("errors"))
        )
        written = met.ownership_counts(self.saved_triplets)
        return (
            lines.join(written, "src_file", "left")
            .join(errors, "src_file", "left")
            .select(
                "src_file",
                "lines",
                F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
                F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
                F.coalesce("missing_ip", F.lit(0)).cast("bigint").alias("missing_ip"),
            )
        )


def fd_tables() -> tuple[str, ...]:
    return ("dns_lines", "provider_lines", "feed_lines", "feed_config", "suffix_lines", "pair_lines")

"""Scorecards over time, each period with the provider files of its date."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import domains as dom
from hostlens.operators import metrics as met
from hostlens.operators import prefixes as pre
from hostlens.operators import reports as rep
from hostlens.operators.attribution import UNKNOWN, attribute
from hostlens.operators.snapshots import snapshot_rows, with_snapshot_date
from hostlens.plans.scorecard import Scorecard
from hostlens.plans.sizing import spread
from hostlens.sinks.reports import write_report_by
from hostlens.sources.tables import read_table


def _dated(text: Column | str) -> Column:
    """A name or address that holds for one period only: the date comes first."""
    return F.concat_ws(" ", "snapshot_date", text)


class ScorecardHistory(Scorecard):
    """All periods of a scorecard in one plan.

    The period is part of every key: orgs and listed addresses carry their date in
    front, so the steps of :class:`Scorecard` count each period apart, and
    addresses are matched with prefixes of their own date only. With ``observed``
    a DNS record belongs to the period in which it was last seen, otherwise to the
    one in which its line arrived."""

    by = ("snapshot_date",)

    def __init__(self, dns_lines, provider_snapshots, feed_lines, feed_config, suffix_lines, observed: bool = False, **kw):
        super().__init__(dns_lines, provider_snapshots, feed_lines, feed_config, suffix_lines, **kw)
        self.snapshots = provider_snapshots
        self.observed = observed

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "ScorecardHistory":
        names = ("dns_lines", "provider_snapshots", "feed_lines", "feed_config", "suffix_lines")
        return cls(*(read_table(spark, folder, name) for name in names), **kw)

    @cached_property
    def classified(self) -> DataFrame:
        lines = dom.classify_dns_lines(self.dns_lines, self.rules, observed=True)
        time = F.col("observed_at") if self.observed else F.unix_seconds("loaded_at")
        return self.stage("classified", with_snapshot_date(lines, time, self.snapshots))

    @cached_property
    def pairs(self) -> DataFrame:
        found = self.classified.where("reason is null")
        return found.select("snapshot_date", "src_file", "line_id", "domain", "time_last", F.posexplode("ips").alias("pos", "ip"))

    @cached_property
    def provider_rows(self) -> DataFrame:
        # The saved rows are few bytes but hold many prefixes to parse, which one task would do alone.
        return spread(self.stage("provider_rows", snapshot_rows(self.snapshots).withColumn("org", _dated("org"))))

    @cached_property
    def prefixes(self) -> DataFrame:
        return self.stage("prefixes", pre.attribution_prefixes(self.provider_rows).withColumn("snapshot_date", F.to_date(F.substring("org", 1, 10))))

    @cached_property
    def union(self) -> DataFrame:
        # Addresses without owner have no prefixes, even if a provider bears their name.
        return super().union.where(F.substring("org", 12, 1 << 30) != UNKNOWN)

    @cached_property
    def triplets(self) -> DataFrame:
        t = attribute(met.with_ipv4_words(self.pairs), self.longest_owners, rule="longest")
        t = t.withColumn("org", F.coalesce("org", _dated(F.lit(UNKNOWN)))).drop("family", "hi", "lo", "org_ord")
        return self.stage("triplets", t)

    @cached_property
    def hits(self) -> DataFrame:
        found = with_snapshot_date(super().hits, F.unix_seconds("fetched_at"), self.snapshots)
        return found.withColumn("ip", _dated("ip"))

    @cached_property
    def shared(self) -> DataFrame:
        return rep.shared_hosting_counts(self.pairs.withColumn("ip", _dated("ip")), self.owned, self.min_domains)

    @cached_property
    def merged(self) -> DataFrame:
        """The merged report of every period, with ``snapshot_date`` first; periods without pairs have no rows."""
        report = super().merged.where("domaincount is not null")
        date, org = F.to_date(F.substring("Organization", 1, 10)), F.substring("Organization", 12, 1 << 30)
        rest = [c for c in report.columns if c != "Organization"]
        return report.select(date.alias("snapshot_date"), org.alias("Organization"), *rest).orderBy("snapshot_date", "Organization")

    def write_outputs(self, folder: str) -> None:
        """Write each period's merged report to a folder of its own under ``folder``, replacing earlier ones."""
        write_report_by(self.merged, folder, "snapshot_date")

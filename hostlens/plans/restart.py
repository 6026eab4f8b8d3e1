"""Restart a run from text files that an earlier run saved, or that someone edited.

Each function reads one kind of saved file, does the steps that follow, writes
their reports under ``outputs`` (replacing earlier ones) and returns the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.addresses import strip_ws
from hostlens.functions.text import integer
from hostlens.operators import metrics as met
from hostlens.operators import prefixes as pre
from hostlens.operators.reports import merge_reports
from hostlens.plans.sizing import run_folder, save_and_reload
from hostlens.sinks.reports import write_report
from hostlens.sources.providers import read_provider_ranges
from hostlens.sources.reports import read_report
from hostlens.sources.stage import read_stage_triplets

CAPACITY_SCHEMA = "domaincount bigint, cidr_count bigint, total_ips bigint, avg_domains_per_ip double, cidrs array<string>"


def _by_count(report: DataFrame) -> DataFrame:
    return report.orderBy(F.desc("domaincount"), "Organization")


def capacity_from_triplets(
    triplet_lines: DataFrame, provider_lines: DataFrame, outputs: str, threshold: int = 1, include_ipv6: bool = False
) -> DataFrame:
    """Count saved triplets per org and report the address capacity of orgs with ``threshold`` of them or more."""
    work = run_folder(triplet_lines.sparkSession, "restart")
    union = pre.providers_union(read_provider_ranges(provider_lines))
    counts = met.domain_occurrences(read_stage_triplets(triplet_lines))
    orgs = _by_count(save_and_reload(met.orgs_over_threshold(counts, union, threshold), f"{work}/orgs"))
    capacity = _by_count(save_and_reload(met.address_capacity(orgs, include_ipv6), f"{work}/capacity"))
    write_report(orgs, f"{outputs}/orgs", "|")
    write_report(capacity, f"{outputs}/capacity")
    return capacity


def capacity_from_orgs(spark: SparkSession, path: str, outputs: str, include_ipv6: bool = False) -> DataFrame:
    """Report the address capacity of the orgs in a saved or edited orgs report (pipe-delimited).

    Any spelling of prefixes that provider files may use is understood;
    ``domaincount`` loses its fraction and is 0 where it is no number. Every
    record gives a row, also where an org is listed twice."""
    saved = read_report(spark, path, "|", required=("Organization", "domaincount", "cidrs"))
    whole = F.regexp_extract(strip_ws("domaincount"), r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    orgs = pre.with_prefix_list(saved.withColumnRenamed("cidrs", "ranges")).select(
        "Organization",
        F.coalesce(integer(whole), F.lit(0)).cast("bigint").alias("domaincount"),
        F.transform("prefixes", lambda p: p["cidr"]).alias("cidrs"),
    )
    capacity = _by_count(save_and_reload(met.address_capacity(orgs, include_ipv6), f"{run_folder(spark, 'restart')}/capacity"))
    write_report(capacity, f"{outputs}/capacity")
    return capacity


def merge_saved_reports(spark: SparkSession, capacity: str, abuse: str, outputs: str) -> DataFrame:
    """Merge a saved capacity report and a saved abuse report, whose other columns are counts."""
    left = read_report(spark, capacity, required=("Organization",), schema=CAPACITY_SCHEMA)
    right = read_report(spark, abuse, required=("hoster",))
    counts = [c for c in right.columns if c != "hoster" and c not in left.columns]
    schema = ", ".join([CAPACITY_SCHEMA, *(f"`{c}` bigint" for c in counts)])
    merged = merge_reports(left, read_report(spark, abuse, schema=schema))
    merged = save_and_reload(merged, f"{run_folder(spark, 'restart')}/merged").orderBy("Organization")
    write_report(merged, f"{outputs}/merged")
    return merged

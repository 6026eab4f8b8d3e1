"""Provider prefixes: range cells to canonical CIDRs, and per-org views.

A provider may be listed on several rows.  Attribution uses each org's
*last* row (its prefixes and metadata) at the position of its *first* row;
capacity uses the union of prefixes over *all* its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.addresses import parse_cidr_of, parse_cidrs_of, prefix_size_decimal
from hostlens.functions.text import integer, list_items
from hostlens.sources.providers import read_provider_ranges, split_provider_lines

PREFIX_COLUMNS = ("org", "org_ord", "cidr", "family", "plen", "hi", "lo")


def _range_items() -> Column:
    """Entries of the ranges cell. In free text, brackets, semicolons and full stops end an entry too."""
    return list_items(F.regexp_replace(F.coalesce("ranges", F.lit("")), r"[()\[\];<>]|\.(?=\s|$)", " "))


def _entries(rows: DataFrame) -> DataFrame:
    """Every candidate entry of each row's ranges cell, parsed."""
    return rows.select(
        "row_id",
        "org",
        F.posexplode(_range_items()).alias("item_no", "entry"),
    ).withColumn("p", parse_cidr_of("entry"))


def with_prefix_list(rows: DataFrame) -> DataFrame:
    """Add ``prefixes``: the valid parsed entries of ``ranges`` in cell order
    (repeats kept), as an array of ``struct<cidr, family, plen, hi, lo>``."""
    items = rows.withColumn("_items", _range_items())
    parsed = items.withColumn("_parsed", parse_cidrs_of("_items"))
    return parsed.withColumn("prefixes", F.filter("_parsed", lambda p: p.isNotNull())).drop("_items", "_parsed")


def explode_prefixes(provider_rows: DataFrame) -> DataFrame:
    """Canonical prefix table: one row per provider row and valid entry.

    Columns ``row_id, org, position, cidr, family, plen``; ``position`` is the
    0-based order of the entry among the row's valid entries."""
    return with_prefix_list(provider_rows).select(
        "row_id", "org", F.posexplode("prefixes").alias("position", "p")
    ).select(
        "row_id",
        "org",
        F.col("position").cast("int").alias("position"),
        F.col("p.cidr").alias("cidr"),
        F.col("p.family").alias("family"),
        F.col("p.plen").alias("plen"),
    )


def dropped_range_entries(provider_rows: DataFrame) -> DataFrame:
    """Side output of :func:`explode_prefixes`: entries that are not valid
    prefixes, with their ``row_id``, ``org`` and raw text."""
    return _entries(provider_rows).filter(F.col("p").isNull()).select("row_id", "org", "item_no", "entry")


def providers_last_row_detail(provider_rows: DataFrame) -> DataFrame:
    """Per org: ``org_ord`` (first row), ``last_row_id`` and the last row's
    ``prefixes``, ``size`` and ``country_hist``."""
    rows = with_prefix_list(provider_rows)
    payload = F.struct("row_id", "prefixes", "size", "country_hist")
    return rows.groupBy("org").agg(
        F.min("row_id").alias("org_ord"),
        F.max_by(payload, "row_id").alias("last"),
    ).select(
        "org",
        "org_ord",
        F.col("last.row_id").alias("last_row_id"),
        F.col("last.prefixes").alias("prefixes"),
        F.col("last.size").alias("size"),
        F.col("last.country_hist").alias("country_hist"),
    )


def providers_last_row(provider_rows: DataFrame) -> DataFrame:
    """One row per org: ``org, org_ord, last_row_id, cidrs`` (the last row's
    canonical prefixes in cell order, repeats kept, possibly empty)."""
    return providers_last_row_detail(provider_rows).select(
        "org", "org_ord", "last_row_id", F.transform("prefixes", lambda p: p["cidr"]).alias("cidrs")
    )


def attribution_prefixes(provider_rows: DataFrame) -> DataFrame:
    """The prefix table used for attribution: each org's last-row prefixes
    with the org's first position, ``org, org_ord, cidr, family, plen, hi, lo``."""
    return providers_last_row_detail(provider_rows).select(
        "org", "org_ord", F.explode("prefixes").alias("p")
    ).select("org", "org_ord", "p.cidr", "p.family", "p.plen", "p.hi", "p.lo")


def providers_union(provider_rows: DataFrame) -> DataFrame:
    """Per org, the distinct union of canonical prefixes over all its rows,
    sorted as text.  Orgs without a valid prefix are omitted."""
    return (
        explode_prefixes(provider_rows)
        .groupBy("org")
        .agg(F.array_sort(F.collect_set("cidr")).alias("cidrs"))
    )


def provider_metadata(provider_rows: DataFrame) -> DataFrame:
    """Per org (last row): integer ``size``, ``country_hist`` map and the
    number of valid prefixes on that row (repeats included)."""
    d = providers_last_row_detail(provider_rows)
    hist = F.from_json(F.col("country_hist"), "map<string,bigint>")
    return d.select(
        "org",
        integer("size").alias("size"),
        F.coalesce(
            F.when(F.coalesce(F.col("country_hist"), F.lit("")) != "", hist),
            F.create_map().cast("map<string,bigint>"),
        ).alias("country_hist"),
        F.size("prefixes").cast("bigint").alias("cidr_count"),
    )


def prefix_size(family_col: str = "family", plen_col: str = "plen"):
    """Column: addresses in a prefix as decimal(38,0) (null beyond 38 digits)."""
    return prefix_size_decimal(F.col(family_col), F.col(plen_col))


def normalize_org_names(provider_lines: DataFrame) -> DataFrame:
    """``row_id, raw_name, org`` for every provider data line whose cleaned
    name is non-empty."""
    return split_provider_lines(provider_lines).filter(F.col("org").isNotNull()).select(
        "row_id", "raw_name", "org"
    )


__all__ = [
    "attribution_prefixes",
    "dropped_range_entries",
    "explode_prefixes",
    "normalize_org_names",
    "provider_metadata",
    "providers_last_row",
    "providers_union",
    "read_provider_ranges",
]

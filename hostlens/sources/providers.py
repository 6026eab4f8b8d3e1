"""Provider range files: organisation, address ranges and metadata.

Three layouts are accepted, decided per file from its first non-blank line:

* a pipe-delimited table with a header (``Organization | Ranges | ...``),
* a comma-delimited table with a header and double-quote quoting,
* a headerless ``org | ... | ranges`` list (first field org, last ranges).

A line is a header when one of its trimmed, case-insensitive fields is an
organisation alias.  A header line picks the delimiter with more
occurrences (pipe on ties); a headerless file is pipe-delimited whenever
its first line has a pipe, since ranges lists use commas inside the last
field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.addresses import strip_ws
from hostlens.functions.text import (
    COUNTRY_ALIASES,
    NAME_ALIASES,
    RANGE_ALIASES,
    SIZE_ALIASES,
    csv_fields,
    normalize_org_name,
)
from hostlens.plans.sizing import broadcast_if_small

PROVIDER_ROW_COLUMNS = ("row_id", "src_file", "org", "ranges", "size", "country_hist")


def _fields(line: Column, pipe: Column) -> Column:
    return F.when(pipe, F.split(line, r"\|")).otherwise(csv_fields(line, ","))


def _alias_index(fields: Column, aliases) -> Column:
    """0-based index of the first alias present in a header, else null."""
    norm = F.transform(fields, lambda f: F.lower(normalize_org_name(f)))
    found = [F.nullif(F.array_position(norm, a), F.lit(0)) for a in aliases]
    return (F.coalesce(*found) - 1).cast("int")


def _count(line: Column, ch: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit("")))


def split_provider_lines(provider_lines: DataFrame) -> DataFrame:
    """Every non-blank provider data line with its raw fields resolved.

    Returns ``row_id, src_file, raw_name, org, ranges, size, country_hist``
    where ``raw_name`` is the name field before cleaning and ``org`` the
    cleaned name (null when empty).  Fails when a file's header names an
    organisation column but no range column.
    """
    lines = provider_lines.select("row_id", "src_file", "line")
    nonblank = lines.filter(strip_ws("line") != "")
    firsts = nonblank.groupBy("src_file").agg(
        F.min("row_id").alias("first_row"), F.min_by("line", "row_id").alias("first_line")
    )
    fl = F.col("first_line")
    pipe_fields = _fields(fl, F.lit(True))
    comma_fields = _fields(fl, F.lit(False))
    header_pipe = _alias_index(pipe_fields, NAME_ALIASES).isNotNull()
    header_comma = _alias_index(comma_fields, NAME_ALIASES).isNotNull()
    more_pipes = _count(fl, "|") >= _count(fl, ",")
    files = firsts.select(
        "src_file",
        "first_row",
        (header_pipe | header_comma).alias("has_header"),
        F.when(header_pipe & header_comma, more_pipes)
        .when(header_pipe, F.lit(True))
        .when(header_comma, F.lit(False))
        .otherwise(F.instr(fl, "|") > 0)
        .alias("pipe"),
        "first_line",
    )
    hdr = _fields(F.col("first_line"), F.col("pipe"))
    files = files.select(
        "src_file",
        "first_row",
        "has_header",
        "pipe",
        F.when(F.col("has_header"), _alias_index(hdr, NAME_ALIASES)).alias("name_idx"),
        F.when(F.col("has_header"), _alias_index(hdr, RANGE_ALIASES)).alias("ranges_idx"),
        F.when(F.col("has_header"), _alias_index(hdr, SIZE_ALIASES)).alias("size_idx"),
        F.when(F.col("has_header"), _alias_index(hdr, COUNTRY_ALIASES)).alias("country_idx"),
    )
    files = broadcast_if_small(files, "provider files")
    joined = nonblank.join(files, "src_file").filter(
        ~(F.col("has_header") & (F.col("row_id") == F.col("first_row")))
    )
    checked = joined.withColumn(
        "ranges_idx",
        F.when(
            F.col("has_header") & F.col("ranges_idx").isNull(),
            F.raise_error(F.concat(F.lit("provider file has no range column: "), F.col("src_file"))),
        ).otherwise(F.col("ranges_idx")),
    )
    f = _fields(F.col("line"), F.col("pipe"))
    n = F.size(f)

    def field(idx: Column) -> Column:
        return F.when(idx.isNotNull(), strip_ws(F.get(f, idx)))

    raw_name = F.when(F.col("has_header"), F.get(f, F.col("name_idx"))).otherwise(F.get(f, 0))
    ranges = F.when(F.col("has_header"), field(F.col("ranges_idx"))).otherwise(
        F.when(n >= 2, strip_ws(F.get(f, n - 1)))
    )
    return checked.select(
        "row_id",
        "src_file",
        raw_name.alias("raw_name"),
        normalize_org_name(raw_name).alias("org"),
        ranges.alias("ranges"),
        F.when(F.col("has_header"), field(F.col("size_idx"))).alias("size"),
        F.when(F.col("has_header"), field(F.col("country_idx"))).alias("country_hist"),
    )


def read_provider_ranges(provider_lines: DataFrame) -> DataFrame:
    """One row per provider data line: ``row_id, src_file, org, ranges, size,
    country_hist``.  Blank lines and rows whose cleaned org is empty are
    skipped; other fields are trimmed and absent ones null."""
    return (
        split_provider_lines(provider_lines)
        .filter(F.col("org").isNotNull())
        .select(*PROVIDER_ROW_COLUMNS)
    )

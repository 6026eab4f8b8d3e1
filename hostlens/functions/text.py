"""Column expressions for names, host names, delimited cells and JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlens.functions.addresses import strip_ws

# A DNS label: 1-63 ASCII letters, digits or hyphens, no hyphen at either end.
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
HOSTNAME = rf"^{_LABEL}(?:\.{_LABEL})*$"

# Header aliases of provider files, in priority order.
NAME_ALIASES = ("organization", "org", "hoster", "name")
RANGE_ALIASES = ("ranges", "cidrs", "prefixes", "prefix")
SIZE_ALIASES = ("size",)
COUNTRY_ALIASES = ("country_hist", "countries")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_host(c) -> Column:
    """Trim whitespace, drop trailing dots and lowercase a host name."""
    return F.lower(F.rtrim(strip_ws(c), F.lit(".")))


def is_valid_hostname(c) -> Column:
    """True when every label of the name is a valid DNS label.

    The name is trimmed and trailing dots are removed first; there is no
    total length limit.  Underscores and non-ASCII letters fail."""
    h = F.rtrim(strip_ws(c), F.lit("."))
    return F.coalesce(h.rlike(HOSTNAME), F.lit(False))


def normalize_org_name(c) -> Column:
    """Trim, remove at most one single or double quote at each end, trim again.

    Case, inner spaces and Unicode are kept; an all-blank result is null."""
    t = strip_ws(c)
    unquoted = F.regexp_replace(F.regexp_replace(t, r"^[\"']", ""), r"[\"']$", "")
    out = strip_ws(unquoted)
    return F.when(out != "", out)


def csv_fields(line: Column, sep: str = ",") -> Column:
    """Split one delimited line into fields, honouring double-quote quoting
    with doubled quotes inside quoted fields (RFC 4180 style)."""
    s = "\\|" if sep == "|" else sep
    # Every field is matched together with the separator before it (the line
    # gets one in front), so an empty first field cannot swallow the next one.
    pattern = rf'{s}("(?:[^"]|"")*+"|[^{s}]*)'
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^"(?:[^"]|"")*+"$'),
            F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"'),
        ).otherwise(f),
    )


def list_items(c, separators: str = r"[,|\s]+") -> Column:
    """Items of a list-like cell: JSON or Python list, or text separated by
    commas, spaces or pipes (or by what the pattern ``separators`` matches).
    Quotes and ``u''`` prefixes are stripped; empty items are dropped; order is
    kept."""
    body = F.regexp_replace(strip_ws(c), r"^\[|\]$", "")
    parts = F.split(body, separators)
    items = F.transform(parts, lambda p: F.regexp_replace(p, r"^\s*(?:[uU]?[\"'])?\s*|\s*[\"']?\s*$", ""))
    return F.filter(items, lambda p: p != "")


def integer(c) -> Column:
    """The value of an integer text (optionally signed), null for other texts and beyond 64 bits."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def json_type(v: Column) -> Column:
    """Top-level type of a variant value: OBJECT, ARRAY, STRING, BIGINT, ...,
    or null when the value is missing."""
    return F.when(v.isNotNull(), F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else null (no coercion)."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(json_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def json_strings(v: Column, path: str) -> Column:
    """String elements of the JSON array at ``path`` (others dropped), or null
    when the value there is not an array."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.transform(
        F.filter(arr, lambda e: json_type(e) == "STRING"),
        lambda e: F.try_variant_get(e, "$", "string"),
    )


def json_integer(v: Column, path: str) -> Column:
    """An integer JSON number, or a string holding an integer, else null."""
    x = F.try_variant_get(v, path, "variant")
    t = json_type(x)
    s = F.try_variant_get(x, "$", "string")
    return (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))
        .when(t == "STRING", integer(s))
    )

"""Abuse feed readers.

Feed files arrive as line tables (``feed_lines``): one row per physical
line with ``src_file``, ``line_no`` and the delivery time ``fetched_at``.  A
file delivered twice (two ``fetched_at`` values) is two files.  Every reader
turns the lines of its format into *records*; a record lists candidate
addresses, an optional domain and an optional event time.  The records of
all configured feeds are stacked by :func:`union_feeds` with one row per
record and distinct valid address.

Line-oriented formats are parsed line by line in a narrow projection.
JSON dumps are flattened to one row per object (:func:`flatten_json_dumps`);
only a document that spans lines is assembled into one text, which is
unavoidable for such a file.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.addresses import let, parse_ips_of, reuse, strip_ws, without_octet_padding
from hostlens.functions.text import csv_fields, integer, json_integer, json_string, list_items
from hostlens.functions.times import iso_epoch_seconds
from hostlens.operators.running import running_total
from hostlens.plans.sizing import broadcast_if_small, run_folder, save_and_reload

log = logging.getLogger("hostlens")

FILE_KEYS = ("src_file", "fetched_at")
RECORD_COLUMNS = ("source", "src_file", "fetched_at", "line_id", "record_no", "domain", "cands", "timestamp", "pad")

# Fields that make a top-level JSON object a record of the feed rather than
# a wrapper around records.
PHISHTANK_FIELDS = (
    "details", "ip_address", "ip", "ipAddress", "submission_time", "verification_time", "detail_time",
)
SPAMHAUS_FIELDS = ("type", "ipaddress", "srcip", "seen", "listed", "firstseen")
THREATFOX_FIELDS = ("ioc_value", "value", "indicator", "first_seen_utc", "last_seen_utc")

# Address columns of Shadowserver reports, in priority order, and time columns.
SHADOWSERVER_IP_COLUMNS = ("ip", "source_ip", "src_ip", "dst_ip", "target", "address")
SHADOWSERVER_TIME_COLUMNS = ("timestamp", "time", "first_seen", "firstseen")


def glob_regex(pattern: str) -> str:
    """Anchored regex for a path glob where ``*``, ``?`` and ``[...]`` do not cross ``/``.

    A path without wildcards names a file, or a folder whose files it stands for."""
    out, wild = "", {"*": "[^/]*", "?": "[^/]"}
    for part in re.split(r"(\[[^\]/]+\]|[*?])", pattern):
        if part in wild:
            out += wild[part]
        elif re.fullmatch(r"\[[^\]/]+\]", part):
            out += re.sub(r"^\[!", "[^", part)
        else:
            out += re.escape(part)
    return f"^{out}$" if re.search(r"[*?\[]", pattern) else f"^{out.rstrip('/')}(?:/[^/]+)?$"


def glob_prefix(pattern: str) -> str:
    """The literal text of a glob before its first wildcard."""
    return re.split(r"[*?\[]", pattern, maxsplit=1)[0]


def lines_of(feed_lines: DataFrame, path_glob: str) -> DataFrame:
    """Lines of the feed files whose name matches ``path_glob``.

    The glob's literal prefix is also given as a ``startswith`` filter, which
    Parquet scans push down, so row groups of other feeds are skipped."""
    cond = F.col("src_file").rlike(glob_regex(path_glob))
    prefix = glob_prefix(path_glob)
    if prefix:
        cond = F.col("src_file").startswith(prefix) & cond
    return feed_lines.filter(cond)


def _line_fields() -> Column:
    """CSV fields of the ``line`` column (built once per JVM)."""
    return reuse(("csv_fields", "line"), lambda: csv_fields(F.col("line"), ","))


def _records(lines: DataFrame, cands: Column, timestamp: Column, domain: Column | None = None, pad: bool = False) -> DataFrame:
    return lines.select(
        F.lit(None).cast("string").alias("source"),
        "src_file",
        "fetched_at",
        "line_id",
        F.col("line_no").alias("record_no"),
        (domain if domain is not None else F.lit(None).cast("string")).alias("domain"),
        cands.alias("cands"),
        timestamp.cast("bigint").alias("timestamp"),
        F.lit(pad).alias("pad"),
    )


def record_addresses(records: DataFrame) -> DataFrame:
    """One row per record and distinct valid address (canonical text), with
    the address words ``family, hi, lo``.

    The address expression appears once in the plan: candidates of formats
    that allow zero-padded octets are unpadded first, then every candidate
    goes through the same strict parser."""
    cands = F.coalesce("cands", F.array().cast("array<string>"))
    texts = F.when(F.col("pad"), F.transform(cands, lambda c: let(strip_ws(c), without_octet_padding))).otherwise(cands)
    parsed = records.withColumn("_texts", texts).withColumn("_addrs", parse_ips_of("_texts"))
    valid = F.array_distinct(F.filter("_addrs", lambda a: a.isNotNull()))
    keep = [c for c in RECORD_COLUMNS if c not in ("cands", "pad")]
    return parsed.select(*keep, F.explode(valid).alias("a")).select(
        *keep,
        F.col("a.ip").alias("ip"),
        F.col("a.family").alias("family"),
        F.col("a.hi").alias("hi"),
        F.col("a.lo").alias("lo"),
    )


# ---------------------------------------------------------------------------
# Line-oriented formats
# ---------------------------------------------------------------------------


def with_ip_list(df: DataFrame, cell: Column, out: str) -> DataFrame:
    """Add ``out``: the valid canonical addresses of an address-list cell
    (JSON list, Python list with ``u''`` items, or comma text), distinct and
    sorted as text."""
    items = df.withColumn("_items", list_items(cell, ",")).withColumn("_parsed", parse_ips_of("_items"))
    ips = F.transform(F.filter("_parsed", lambda a: a.isNotNull()), lambda a: a["ip"])
    return items.withColumn(out, F.array_sort(F.array_distinct(ips))).drop("_items", "_parsed")


def apwg_records(lines: DataFrame) -> DataFrame:
    """Headerless CSV ``domain,url,epoch,"address list"``; short lines skipped.

    The address list is kept as raw candidates; validation happens once for
    all feeds in :func:`record_addresses`."""
    ok = lines.withColumn("_f", _line_fields()).filter(F.size("_f") >= 4)
    return _records(ok, list_items(F.get(F.col("_f"), 3), ","), integer(F.get(F.col("_f"), 2)))


def dshield_records(lines: DataFrame) -> DataFrame:
    """Tab-separated source lists: ``#`` comments and a ``source IP`` header
    skipped; field 0 is a (possibly zero-padded) address."""
    t = strip_ws("line")
    first = F.lower(strip_ws(F.substring_index(F.col("line"), "\t", 1)))
    ok = lines.filter((t != "") & ~t.startswith("#") & (first != "source ip"))
    return _records(
        ok, F.array(strip_ws(F.substring_index(F.col("line"), "\t", 1))), F.lit(None), pad=True
    )


def blocklist_records(lines: DataFrame) -> DataFrame:
    """One address per line; ``#`` and ``;`` comment lines skipped."""
    t = strip_ws("line")
    ok = lines.filter((t != "") & ~t.startswith("#") & ~t.startswith(";"))
    return _records(ok, F.array(t), F.lit(None), pad=True)


def _header_files(lines: DataFrame) -> DataFrame:
    """Per delivered file, its first line's fields trimmed and lowercased."""
    hdr = lines.filter(F.col("line_no") == 1).select(
        *FILE_KEYS,
        F.transform(_line_fields(), lambda h: F.lower(strip_ws(h))).alias("_hdr"),
    )
    return broadcast_if_small(hdr, "feed file headers")


def _first_index(hdr: Column, names) -> Column:
    found = [F.nullif(F.array_position(hdr, n), F.lit(0)) for n in names]
    return (F.coalesce(*found) - 1).cast("int")


def _csv_with_header(lines: DataFrame, ip_names, time_names, domain_name: str | None = None) -> DataFrame:
    hdr = _header_files(lines)
    data = lines.filter(F.col("line_no") > 1).join(hdr, list(FILE_KEYS))
    data = data.withColumn("_ip_i", _first_index(F.col("_hdr"), ip_names))
    data = data.withColumn("_t_i", _first_index(F.col("_hdr"), time_names))
    if domain_name:
        data = data.withColumn("_d_i", _first_index(F.col("_hdr"), [domain_name]))
    data = data.filter(F.col("_ip_i").isNotNull()).withColumn("_f", _line_fields())
    ip = strip_ws(F.get(F.col("_f"), F.col("_ip_i")))
    ts = F.when(F.col("_t_i").isNotNull(), iso_epoch_seconds(F.get(F.col("_f"), F.col("_t_i"))))
    domain = None
    if domain_name:
        d = F.lower(F.rtrim(strip_ws(F.get(F.col("_f"), F.col("_d_i"))), F.lit(".")))
        domain = F.when(F.col("_d_i").isNotNull() & (d != ""), d)
    return _records(data, F.array(ip), ts, domain)


def shadowserver_records(lines: DataFrame) -> DataFrame:
    """CSV with a header that varies by file; the address column is the first
    present in priority order, chosen per file."""
    return _csv_with_header(lines, SHADOWSERVER_IP_COLUMNS, SHADOWSERVER_TIME_COLUMNS)


def phish_domains_records(lines: DataFrame) -> DataFrame:
    """User-registered CSV ``domain,ip,first_seen`` carrying domains."""
    return _csv_with_header(lines, ("ip",), ("first_seen",), "domain")


# ---------------------------------------------------------------------------
# JSON dumps
# ---------------------------------------------------------------------------


def _objects_of_array(text: Column) -> Column:
    """Object elements (as compact JSON text) of a JSON array text."""
    elems = F.from_json(text, "array<string>")
    return F.filter(elems, lambda e: F.regexp_like(e, F.lit(r"^\{")))


def _flatten_text(text: Column, own_fields) -> Column:
    """Records (compact JSON object texts) in one JSON text: an object with
    any of ``own_fields`` is a record, otherwise a wrapper whose array and
    object values are expanded; an array yields its object elements."""
    obj_text = F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), 0)
    as_map = F.from_json(text, "map<string,string>")
    own = F.arrays_overlap(F.map_keys(as_map), F.array(*[F.lit(f) for f in own_fields]))
    values = F.map_values(as_map)
    wrapped = F.flatten(
        F.transform(
            values,
            lambda v: F.when(F.regexp_like(v, F.lit(r"^\[")), _objects_of_array(v))
            .when(F.regexp_like(v, F.lit(r"^\{")), F.array(v))
            .otherwise(F.array().cast("array<string>")),
        )
    )
    valid = F.try_parse_json(text).isNotNull()
    return (
        F.when(~valid, F.array().cast("array<string>"))
        .when(F.regexp_like(text, F.lit(r"^\{")), F.when(own, F.array(obj_text)).otherwise(wrapped))
        .when(F.regexp_like(text, F.lit(r"^\[")), _objects_of_array(text))
        .otherwise(F.array().cast("array<string>"))
    )


def flatten_json_dumps(lines: DataFrame, own_fields) -> DataFrame:
    """One row per JSON object record of JSON feed files.

    Per line (trimmed, one trailing comma removed) an object is a record
    unless it is a wrapper; an array yields its object elements; scalars and
    unparseable lines yield nothing.  A file that is one document over several
    lines is read as a whole with the same rules.  Returns
    ``src_file, fetched_at, line_id, line_no, idx, record`` where ``record``
    is compact JSON text and ``(line_no, idx)`` orders records in the file.
    """
    t = F.regexp_replace(strip_ws("line"), r",$", "")
    prepared = lines.select(*FILE_KEYS, "line_id", "line_no", "line", t.alias("_t")).filter(F.col("_t") != "")
    # Neither the first nor the last line of a document over several lines is complete JSON.
    # Both small results are saved, so that the lines are not parsed again for each use.
    work = run_folder(lines.sparkSession, "json")
    broken = prepared.withColumn("_broken", F.try_parse_json("_t").isNull())
    ends = broken.groupBy(*FILE_KEYS).agg(F.min_by("_broken", "line_no").alias("_first"), F.max_by("_broken", "line_no").alias("_last"))
    spanning = save_and_reload(ends.filter(F.coalesce("_first", F.lit(True)) & F.coalesce("_last", F.lit(True))).select(*FILE_KEYS), f"{work}/spanning")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    docs = (
        prepared.join(broadcast_if_small(spanning, "json documents"), list(FILE_KEYS), "left_semi")
        .groupBy(*FILE_KEYS)
        .agg(F.min("line_id").alias("line_id"), F.array_join(F.transform(in_order, lambda s: s["line"]), "\n").alias("_text"))
        .filter(F.try_parse_json("_text").isNotNull())
    )
    docs = save_and_reload(docs, f"{work}/documents")
    whole = broadcast_if_small(docs.select(*FILE_KEYS), "json documents")
    by_line = prepared.join(whole, list(FILE_KEYS), "left_anti").select(
        *FILE_KEYS,
        "line_id",
        "line_no",
        F.posexplode(reuse(("flatten", "_t", tuple(own_fields)), lambda: _flatten_text(F.col("_t"), own_fields))).alias(
            "idx", "record"
        ),
    )
    from_docs = docs.select(
        *FILE_KEYS,
        "line_id",
        F.lit(1).cast("bigint").alias("line_no"),
        F.posexplode(_flatten_text(strip_ws("_text"), own_fields)).alias("idx", "record"),
    )
    return by_line.unionByName(from_docs)


def _json_records(lines: DataFrame, own_fields, cands_of, ts_of, keep=None) -> DataFrame:
    flat = flatten_json_dumps(lines, own_fields).withColumn("_v", F.try_parse_json("record"))
    if keep is not None:
        flat = flat.filter(keep(F.col("_v")))
    return flat.select(
        F.lit(None).cast("string").alias("source"),
        *FILE_KEYS,
        "line_id",
        (F.col("line_no") * (1 << 31) + F.col("idx")).alias("record_no"),
        F.lit(None).cast("string").alias("domain"),
        reuse(("cands", cands_of.__qualname__), lambda: cands_of(F.col("_v"))).alias("cands"),
        reuse(("ts", ts_of.__qualname__), lambda: ts_of(F.col("_v"))).cast("bigint").alias("timestamp"),
        F.lit(False).alias("pad"),
    )


def _strings(*cols: Column) -> Column:
    return F.filter(F.array(*cols), lambda x: x.isNotNull())


def phishtank_records(lines: DataFrame) -> DataFrame:
    """PhishTank JSON / JSON Lines: addresses from ``details[*].ip_address``,
    ``details[*].ip`` and top-level ``ip_address``, ``ip``, ``ipAddress``."""

    def cands(v: Column) -> Column:
        details = F.try_variant_get(v, "$.details", "array<variant>")
        objs = F.filter(details, lambda d: F.try_variant_get(d, "$", "map<string,variant>").isNotNull())
        from_details = F.flatten(
            F.transform(objs, lambda d: _strings(json_string(d, "$.ip_address"), json_string(d, "$.ip")))
        )
        top = _strings(json_string(v, "$.ip_address"), json_string(v, "$.ip"), json_string(v, "$.ipAddress"))
        return F.concat(F.coalesce(from_details, F.array().cast("array<string>")), top)

    def ts(v: Column) -> Column:
        return F.coalesce(
            *[iso_epoch_seconds(json_string(v, f"$.{k}")) for k in ("submission_time", "verification_time", "detail_time")]
        )

    return _json_records(lines, PHISHTANK_FIELDS, cands, ts)


def spamhaus_records(lines: DataFrame) -> DataFrame:
    """Spamhaus exploit list: ``metadata`` objects skipped; ``ipaddress`` and
    ``srcip`` are addresses; time from ``seen``, ``listed``, ``firstseen``."""

    def cands(v: Column) -> Column:
        return _strings(json_string(v, "$.ipaddress"), json_string(v, "$.srcip"))

    def ts(v: Column) -> Column:
        return F.coalesce(*[json_integer(v, f"$.{k}") for k in ("seen", "listed", "firstseen")])

    def keep(v: Column) -> Column:
        return F.coalesce(json_string(v, "$.type"), F.lit("")) != "metadata"

    return _json_records(lines, SPAMHAUS_FIELDS, cands, ts, keep)


def strip_port(c: Column) -> Column:
    """``[v6]:port`` gives ``v6``; ``host:port`` (one colon) gives ``host``;
    a bare IPv6 address stays whole.  Other text after a bracket gives an empty text."""
    t = strip_ws(c)
    return (
        F.when(t.startswith("["), F.regexp_extract(t, r"^\[([^\]]*)\](?::[0-9]+)?$", 1))
        .when(t.rlike(r"^[^:]+:[0-9]*$"), F.substring_index(t, ":", 1))
        .otherwise(t)
    )


def threatfox_records(lines: DataFrame) -> DataFrame:
    """ThreatFox dumps: ``ioc_value``, ``value`` and ``indicator`` with any
    ``:port`` removed; time from ``first_seen_utc``, ``last_seen_utc``."""

    def cands(v: Column) -> Column:
        vals = _strings(json_string(v, "$.ioc_value"), json_string(v, "$.value"), json_string(v, "$.indicator"))
        return F.transform(vals, strip_port)

    def ts(v: Column) -> Column:
        return F.coalesce(*[iso_epoch_seconds(json_string(v, f"$.{k}")) for k in ("first_seen_utc", "last_seen_utc")])

    return _json_records(lines, THREATFOX_FIELDS, cands, ts)


# ---------------------------------------------------------------------------
# Registry and union
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class FeedFormat:
    """A feed reader: turns the lines of its files into records."""

    name: str
    records: Callable[[DataFrame], DataFrame]
    default_path: str
    count_domains: bool = False


_REGISTRY: dict[str, FeedFormat] = {}


def register_feed(name: str, records: Callable[[DataFrame], DataFrame], default_path: str, count_domains: bool = False) -> None:
    """Register (or replace) a feed format under ``name``.

    ``records`` maps a line table (``src_file, fetched_at, line_id, line_no,
    line``) to records; see :func:`apwg_records` for the shape."""
    if not name:
        raise ValueError("a feed needs a name")
    _REGISTRY[name] = FeedFormat(name, records, default_path, count_domains)


def feed_format(name: str) -> FeedFormat | None:
    return _REGISTRY.get(name)


register_feed("apwg_csv_ip", apwg_records, "feeds/apwg/*.csv.gz")
register_feed("dshield_daily", dshield_records, "feeds/dshield/*.tsv.gz")
register_feed("phishtank_json_ip", phishtank_records, "feeds/phishtank/*.json")
register_feed("shadowserver_csv_ip", shadowserver_records, "feeds/shadowserver/*.csv.gz")
register_feed("spamhaus_exbl_v4", spamhaus_records, "feeds/spamhaus/exbl/*.jsonl")
register_feed("threatfox_json_ip", threatfox_records, "feeds/threatfox/*.json")
register_feed("blocklist_de", blocklist_records, "feeds/blocklist/*.txt")
# A user-registered feed that carries domains.
register_feed("phish_domains_csv", phish_domains_records, "feeds/phishdomains/*.csv", count_domains=True)


@dataclass(frozen=True)
class FeedEntry:
    entry_no: int
    name: str
    path: str
    count_domains: bool


def configured_feeds(feed_config: DataFrame) -> list[FeedEntry]:
    """The configured feed list in ``entry_no`` order (a small config table).

    An entry without a name or path is an error; an unknown name is skipped
    with a warning."""
    out = []
    for r in feed_config.orderBy("entry_no").collect():
        if not r["name"] or not r["path"]:
            raise ValueError(f"feed entry {r['entry_no']} needs a name and a path")
        if r["name"] not in _REGISTRY:
            log.warning("unknown feed %r skipped", r["name"])
            continue
        out.append(FeedEntry(int(r["entry_no"]), r["name"], r["path"], bool(r["count_domains"])))
    return out


def feed_names(entries: list[FeedEntry]) -> list[str]:
    """Distinct known feed names in first-listed order."""
    seen: list[str] = []
    for e in entries:
        if e.name not in seen:
            seen.append(e.name)
    return seen


def domain_feeds(entries: list[FeedEntry]) -> list[str]:
    return [n for n in feed_names(entries) if any(e.count_domains for e in entries if e.name == n)]


def feed_records(feed_lines: DataFrame, entries: list[FeedEntry]) -> DataFrame:
    """Records of every configured feed, tagged with ``source``."""
    parts = []
    for e in entries:
        fmt = _REGISTRY[e.name]
        recs = fmt.records(lines_of(feed_lines, e.path)).withColumn("source", F.lit(e.name))
        parts.append(recs.select(*RECORD_COLUMNS))
    if not parts:
        raise ValueError("no known feed configured")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_feeds(feed_lines: DataFrame, entries: list[FeedEntry]) -> DataFrame:
    """``source, src_file, domain, ip, timestamp`` plus the address words and
    the record's ``line_id``: one row per record and distinct address."""
    return record_addresses(feed_records(feed_lines, entries))


def read_feed(feed_lines: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """One feed's address rows, reading its default files unless ``path``."""
    fmt = _REGISTRY[name]
    recs = fmt.records(lines_of(feed_lines, path or fmt.default_path)).withColumn("source", F.lit(name))
    return record_addresses(recs.select(*RECORD_COLUMNS))


def files_without_records(feed_lines: DataFrame, records: DataFrame, entries: list[FeedEntry]) -> DataFrame:
    """Delivered files of the configured feeds that have lines but gave no record: ``source, src_file, fetched_at, lines``.

    These are files of another format, or damaged beyond use. They don't stop a
    run; the other files of their feed still count."""
    read = [lines_of(feed_lines, e.path).withColumn("source", F.lit(e.name)) for e in entries]
    counted = [part.where(strip_ws("line") != "").groupBy("source", *FILE_KEYS).agg(F.count("*").alias("lines")) for part in read]
    used = records.select("source", *FILE_KEYS).distinct()
    return reduce(DataFrame.unionByName, counted).join(used, ["source", *FILE_KEYS], "left_anti")


def record_positions(records: DataFrame) -> DataFrame:
    """``record_no`` renumbered 1.. within each delivered file."""
    # Records of JSON files are numbered by line and place in the line, those of others by line.
    json_line = F.shiftright("record_no", 31)
    line = F.when(json_line > 0, json_line).otherwise(F.col("record_no"))
    numbered = running_total(records, list(FILE_KEYS), _part_of_file(line), ["record_no", "line_id"])
    return numbered.withColumn("record_no", F.col("before") + 1).drop("before")


def _part_of_file(line_no: Column) -> Column:
    """Which stretch of 10,000 lines a line lies in, so that no task numbers a whole file."""
    return F.floor(line_no / 10_000)


# ---------------------------------------------------------------------------
# Views used for review and testing
# ---------------------------------------------------------------------------

JSON_FEEDS = (
    ("phishtank_json_ip", PHISHTANK_FIELDS),
    ("spamhaus_exbl_v4", SPAMHAUS_FIELDS),
    ("threatfox_json_ip", THREATFOX_FIELDS),
)


def json_feed_records(feed_lines: DataFrame) -> DataFrame:
    """Object records of the JSON feeds' files: ``src_file, position,
    record`` where ``position`` is the 0-based order of the record in its
    delivered file (lines in order, then elements within a line)."""
    parts = [
        flatten_json_dumps(lines_of(feed_lines, _REGISTRY[name].default_path), fields)
        for name, fields in JSON_FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    numbered = running_total(out, list(FILE_KEYS), _part_of_file(F.col("line_no")), ["line_no", "idx"])
    return numbered.select("src_file", F.col("before").alias("position"), "record")


def apwg_address_lists(feed_lines: DataFrame, path: str | None = None) -> DataFrame:
    """``line_id, rank, ip``: the distinct valid addresses of each APWG
    line's address-list cell, sorted as text and ranked from 1."""
    lines = lines_of(feed_lines, path or _REGISTRY["apwg_csv_ip"].default_path)
    ok = lines.withColumn("_f", _line_fields()).filter(F.size("_f") >= 4)
    listed = with_ip_list(ok, F.get(F.col("_f"), 3), "_ips")
    return listed.select("line_id", F.posexplode("_ips").alias("pos", "ip")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("rank"), "ip"
    )


def quarantine_feed_lines(feed_lines: DataFrame, entries: list[FeedEntry]) -> DataFrame:
    """Data lines of configured feed files that yield no valid address.

    Blank lines, ``#``, ``;`` and ``//`` comments and the header line of
    header-carrying CSV feeds are not data.  ``reason`` is ``no_record``
    when the line gives no record at all (unparseable, too short, a wrapper
    or metadata object) and ``no_valid_address`` when its records hold no
    valid address.  Columns: ``source, src_file, line_id, line_no, reason,
    line``."""
    header_feeds = ("shadowserver_csv_ip", "phish_domains_csv")
    parts = []
    for e in entries:
        lines = lines_of(feed_lines, e.path).withColumn("source", F.lit(e.name))
        t = strip_ws("line")
        data = lines.filter((t != "") & ~t.startswith("#") & ~t.startswith(";") & ~t.startswith("//"))
        if e.name in header_feeds:
            data = data.filter(F.col("line_no") > 1)
        parts.append(data.select("source", "src_file", "line_id", "line_no", "line"))
    if not parts:
        raise ValueError("no known feed configured")
    data = parts[0]
    for p in parts[1:]:
        data = data.unionByName(p)
    recs = feed_records(feed_lines, entries)
    with_record = recs.select("source", "line_id").distinct()
    with_addr = record_addresses(recs).select("source", "line_id").distinct()
    flagged = (
        data.join(with_record.withColumn("_rec", F.lit(True)), ["source", "line_id"], "left")
        .join(with_addr.withColumn("_addr", F.lit(True)), ["source", "line_id"], "left")
        .filter(F.col("_addr").isNull())
    )
    reason = F.when(F.col("_rec").isNull(), F.lit("no_record")).otherwise(F.lit("no_valid_address"))
    return flagged.select("source", "src_file", "line_id", "line_no", reason.alias("reason"), "line")

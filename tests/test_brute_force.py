"""Readers and the DNS extraction on the sf0.01 tables, compared with
independent plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from hostlens.operators import domains as dom
from hostlens.sources import feeds as fd
from hostlens.sources.suffixes import read_suffix_rules
from hostlens.sources.tables import read_table

QUAD = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]\d|\d)){3}"


def ip_ok(s):
    if not isinstance(s, str):
        return None
    s = s.strip()
    if re.fullmatch(QUAD, s):
        return s
    if ":" in s and "%" not in s:
        try:
            return str(ipaddress.IPv6Address(s))
        except ValueError:
            return None
    return None


def iso(s):
    if not isinstance(s, str) or not re.match(r"^\d{4}-\d{2}-\d{2}", s.strip()):
        return None
    try:
        d = dt.datetime.fromisoformat(s.strip().replace("z", "Z"))
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp())


def intish(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?\d{1,18}", v.strip()):
        return int(v.strip())
    return None


def json_records(text, own):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, dict):
        if any(k in v for k in own):
            return [v]
        out = []
        for x in v.values():
            if isinstance(x, list):
                out += [e for e in x if isinstance(e, dict)]
            elif isinstance(x, dict):
                out.append(x)
        return out
    if isinstance(v, list):
        return [e for e in v if isinstance(e, dict)]
    return []


def file_records(lines, own):
    texts = [re.sub(r",$", "", line.strip()) for _, line in sorted(lines)]
    texts = [t for t in texts if t]
    if not texts:
        return []
    if json_records(texts[0], own) is None:
        return json_records("\n".join(line for _, line in sorted(lines)).strip(), own) or []
    out = []
    for t in texts:
        out += json_records(t, own) or []
    return out


def strs(*vals):
    return [v for v in vals if isinstance(v, str)]


def strip_port(s):
    s = s.strip()
    if s.startswith("["):
        m = re.match(r"^\[([^\]]*)\]", s)
        return m.group(1) if m else ""
    if re.fullmatch(r"[^:]+:[0-9]*", s):
        return s.split(":")[0]
    return s


def first(values):
    return next((v for v in values if v is not None), None)


JSON_FEEDS = {
    "phishtank_json_ip": (
        fd.PHISHTANK_FIELDS,
        "feeds/phishtank/",
        lambda r: [
            x
            for d in (r.get("details") if isinstance(r.get("details"), list) else [])
            if isinstance(d, dict)
            for x in strs(d.get("ip_address"), d.get("ip"))
        ]
        + strs(r.get("ip_address"), r.get("ip"), r.get("ipAddress")),
        lambda r: first(iso(r.get(k)) for k in ("submission_time", "verification_time", "detail_time")),
        lambda r: True,
    ),
    "spamhaus_exbl_v4": (
        fd.SPAMHAUS_FIELDS,
        "feeds/spamhaus/exbl/",
        lambda r: strs(r.get("ipaddress"), r.get("srcip")),
        lambda r: first(intish(r.get(k)) for k in ("seen", "listed", "firstseen")),
        lambda r: r.get("type") != "metadata",
    ),
    "threatfox_json_ip": (
        fd.THREATFOX_FIELDS,
        "feeds/threatfox/",
        lambda r: [strip_port(x) for x in strs(r.get("ioc_value"), r.get("value"), r.get("indicator"))],
        lambda r: first(iso(r.get(k)) for k in ("first_seen_utc", "last_seen_utc")),
        lambda r: True,
    ),
}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", sorted(JSON_FEEDS))
def test_json_feed_readers(spark, folder, name):
    own, prefix, cands, ts, keep = JSON_FEEDS[name]
    files = defaultdict(list)
    sql = f"SELECT src_file, fetched_at, line_no, line FROM read_parquet('{folder}/feed_lines.parquet')"
    for f, t, n, line in duckdb.sql(sql).fetchall():
        if f.startswith(prefix) and "/" not in f[len(prefix):]:
            files[(f, t)].append((n, line))
    want = Counter()
    for (f, _), lines in files.items():
        for r in file_records(lines, own):
            if keep(r):
                for ip in {ip_ok(c) for c in cands(r)} - {None}:
                    want[(f, ip, ts(r))] += 1
    got = Counter(
        (r["src_file"], r["ip"], r["timestamp"]) for r in fd.read_feed(read_table(spark, folder, "feed_lines"), name).collect()
    )
    assert got == want and want


def suffix_of(host, rules):
    labels = host.split(".")
    best = None
    for k in range(1, len(labels) + 1):
        tail = ".".join(labels[-k:])
        if ("exception", tail) in rules:
            return k - 1
        wild = ".".join(labels[-k + 1:]) if k > 1 else None
        if ("plain", tail) in rules or (wild is not None and ("wildcard", wild) in rules):
            best = k
    return best


LABEL = re.compile(r"^[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?$")


def test_dns_extraction(spark, folder):
    rules = {(r["kind"], r["suffix"]) for r in read_suffix_rules(read_table(spark, folder, "suffix_lines")).collect()}
    want = Counter()
    sql = f"SELECT line_id, line FROM read_parquet('{folder}/dns_lines.parquet')"
    for line_id, line in duckdb.sql(sql).fetchall():
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        rr = obj.get("rrname")
        if rr and not isinstance(rr, str):
            continue
        fqdn = re.sub(r"\.+$", "", (rr if isinstance(rr, str) else "").strip())
        if not fqdn or "|" in fqdn:
            continue
        host = fqdn.lower()
        k = suffix_of(host, rules)
        labels = host.split(".")
        if k is None or len(labels) <= k:
            continue
        domain = ".".join(labels[-(k + 1):])
        if not all(LABEL.match(p) for p in domain.split(".")):
            continue
        rdata = obj.get("rdata")
        items = rdata if isinstance(rdata, list) else [rdata] if isinstance(rdata, str) else []
        for e in items:
            if isinstance(e, str) and re.fullmatch(QUAD, e.strip()):
                want[(line_id, domain, e.strip())] += 1
    rules_df = read_suffix_rules(read_table(spark, folder, "suffix_lines"))
    pairs = dom.extract_domain_ip_pairs(read_table(spark, folder, "dns_lines"), rules_df)
    got = Counter((r["line_id"], r["domain"], r["ip"]) for r in pairs.collect())
    assert got == want and want


def unpad(s):
    s = s.strip()
    if re.fullmatch(r"\d+\.\d+\.\d+\.\d+", s):
        return ".".join(str(int(p)) for p in s.split("."))
    return s


def csv_row(line):
    import csv

    return next(csv.reader([line]), [])


def list_cell(cell):
    body = re.sub(r"^\[|\]$", "", cell.strip())
    items = [re.sub(r"[\"']$", "", re.sub(r"^[uU]?[\"']", "", p)) for p in re.split(r"[,|\s]+", body)]
    return [p for p in items if p]


def header_reader(ip_names, time_names, domain_name=None):
    def read(files):
        out = Counter()
        for (f, _), lines in files.items():
            lines = sorted(lines)
            head = [h.strip().lower() for h in csv_row(lines[0][2])] if lines and lines[0][0] == 1 else []
            ip_i = next((head.index(n) for n in ip_names if n in head), None)
            if ip_i is None:
                continue
            t_i = next((head.index(n) for n in time_names if n in head), None)
            d_i = head.index(domain_name) if domain_name and domain_name in head else None
            for n, line_id, line in lines[1:]:
                row = csv_row(line)
                ip = ip_ok(row[ip_i]) if ip_i < len(row) else None
                if ip is None:
                    continue
                ts = iso(row[t_i]) if t_i is not None and t_i < len(row) else None
                rec = (f, line_id, ip, ts)
                if domain_name:
                    d = re.sub(r"\.+$", "", row[d_i].strip()).lower() if d_i is not None and d_i < len(row) else ""
                    rec = (f, line_id, d or None, ip, ts)
                out[rec] += 1
        return out

    return read


def apwg(files):
    out = Counter()
    for (f, _), lines in files.items():
        for n, line_id, line in lines:
            row = csv_row(line)
            if len(row) < 4:
                continue
            ts = int(row[2].strip()) if re.fullmatch(r"[+-]?\d{1,18}", row[2].strip()) else None
            for ip in {ip_ok(c) for c in list_cell(row[3])} - {None}:
                out[(f, line_id, ip, ts)] += 1
    return out


def dshield(files):
    out = Counter()
    for (f, _), lines in files.items():
        for n, line_id, line in lines:
            t = line.strip()
            first_field = line.split("\t")[0].strip()
            if not t or t.startswith("#") or first_field.lower() == "source ip":
                continue
            ip = ip_ok(unpad(first_field))
            if ip:
                out[(f, line_id, ip, None)] += 1
    return out


def blocklist(files):
    out = Counter()
    for (f, _), lines in files.items():
        for n, line_id, line in lines:
            t = line.strip()
            if not t or t.startswith("#") or t.startswith(";"):
                continue
            ip = ip_ok(unpad(t))
            if ip:
                out[(f, line_id, ip, None)] += 1
    return out


LINE_FEEDS = {
    "apwg_csv_ip": ("feeds/apwg/", apwg, ("src_file", "line_id", "ip", "timestamp")),
    "dshield_daily": ("feeds/dshield/", dshield, ("src_file", "line_id", "ip", "timestamp")),
    "blocklist_de": ("feeds/blocklist/", blocklist, ("src_file", "line_id", "ip", "timestamp")),
    "shadowserver_csv_ip": (
        "feeds/shadowserver/",
        header_reader(fd.SHADOWSERVER_IP_COLUMNS, fd.SHADOWSERVER_TIME_COLUMNS),
        ("src_file", "line_id", "ip", "timestamp"),
    ),
    "phish_domains_csv": (
        "feeds/phishdomains/",
        header_reader(("ip",), ("first_seen",), "domain"),
        ("src_file", "line_id", "domain", "ip", "timestamp"),
    ),
}


@pytest.mark.parametrize("name", sorted(LINE_FEEDS))
def test_line_feed_readers(spark, data_dir, name):
    prefix, brute, cols = LINE_FEEDS[name]
    folder = f"{data_dir}/odd"
    files = defaultdict(list)
    sql = f"SELECT src_file, fetched_at, line_no, line_id, line FROM read_parquet('{folder}/feed_lines.parquet')"
    for f, t, n, line_id, line in duckdb.sql(sql).fetchall():
        if f.startswith(prefix) and "/" not in f[len(prefix):]:
            files[(f, t)].append((n, line_id, line))
    want = brute(files)
    got = Counter(tuple(r) for r in fd.read_feed(read_table(spark, folder, "feed_lines"), name).select(*cols).collect())
    assert got == want


NAME_ALIASES = ("organization", "org", "hoster", "name")
RANGE_ALIASES = ("ranges", "cidrs", "prefixes", "prefix")


def split_fields(line, pipe):
    return line.split("|") if pipe else csv_row(line)


def clean_org(raw):
    t = raw.strip()
    t = re.sub(r"^[\"']", "", t)
    t = re.sub(r"[\"']$", "", t)
    return t.strip() or None


def provider_rows(lines):
    """Rows of every provider file: (row_id, org, ranges)."""
    by_file = defaultdict(list)
    for row_id, f, line in lines:
        if line.strip():
            by_file[f].append((row_id, line))
    out = []
    for f, rows in by_file.items():
        rows.sort()
        first = rows[0][1]
        as_pipe = [x.strip().lower() for x in first.split("|")]
        as_comma = [x.strip().lower() for x in csv_row(first)]
        in_pipe = any(a in as_pipe for a in NAME_ALIASES)
        in_comma = any(a in as_comma for a in NAME_ALIASES)
        header = in_pipe or in_comma
        if in_pipe and in_comma:
            pipe = first.count("|") >= first.count(",")
        elif header:
            pipe = in_pipe
        else:
            pipe = "|" in first
        if header:
            head = [x.strip().lower() for x in split_fields(first, pipe)]
            name_i = next(head.index(a) for a in NAME_ALIASES if a in head)
            range_i = next(head.index(a) for a in RANGE_ALIASES if a in head)
            rows = rows[1:]
        for row_id, line in rows:
            fields = split_fields(line, pipe)
            if header:
                raw = fields[name_i] if name_i < len(fields) else None
                ranges = fields[range_i].strip() if range_i < len(fields) else None
            else:
                raw = fields[0]
                ranges = fields[-1].strip() if len(fields) >= 2 else None
            org = clean_org(raw) if raw is not None else None
            if org:
                out.append((row_id, org, ranges))
    return out


def parse_prefix(entry):
    if "%" in entry or entry.count("/") > 1:
        return None
    addr, _, length = entry.partition("/")
    if ip_ok(addr) is None:
        return None
    if length and not re.fullmatch(r"\d{1,3}", length):
        mask = ip_ok(length)
        if mask is None or ":" in mask:
            return None
        bits = int(ipaddress.IPv4Address(mask))
        ones = bin(bits).count("1")
        if bits != ((1 << 32) - 1) ^ ((1 << (32 - ones)) - 1):
            return None
        length = str(ones)
    try:
        return ipaddress.ip_network(f"{ip_ok(addr)}/{length}" if length else ip_ok(addr), strict=False)
    except ValueError:
        return None


def test_providers_and_attribution(spark, folder):
    from hostlens.operators import prefixes as pre
    from hostlens.plans.scorecard import Scorecard

    sql = f"SELECT row_id, src_file, line FROM read_parquet('{folder}/provider_lines.parquet')"
    rows = provider_rows(duckdb.sql(sql).fetchall())
    first_row, last = {}, {}
    for row_id, org, ranges in sorted(rows):
        first_row.setdefault(org, row_id)
        nets = [parse_prefix(e) for e in list_cell(ranges or "")]
        last[org] = (row_id, [n for n in nets if n is not None])
    card = Scorecard.from_folder(spark, folder)
    got = {r["org"]: (r["org_ord"], r["last_row_id"], r["cidrs"]) for r in pre.providers_last_row(card.provider_rows).collect()}
    want = {org: (first_row[org], rid, [str(n) for n in nets]) for org, (rid, nets) in last.items()}
    assert got == want

    index = defaultdict(list)
    for org, (_, nets) in last.items():
        for n in nets:
            if n.version == 4:
                index[(n.prefixlen, int(n.network_address))].append((first_row[org], org))

    def owner(ip):
        v = int(ipaddress.IPv4Address(ip))
        for plen in range(32, -1, -1):
            key = (plen, v & (((1 << 32) - 1) ^ ((1 << (32 - plen)) - 1)))
            if key in index:
                return max(index[key])[1]
        return "UNKNOWN"

    triplets = card.triplets.select("ip", "org").collect()
    assert triplets and all(r["org"] == owner(r["ip"]) for r in triplets)


def test_abuse_counts(spark, folder):
    from hostlens.plans.scorecard import Scorecard

    sql = f"SELECT row_id, src_file, line FROM read_parquet('{folder}/provider_lines.parquet')"
    rows = provider_rows(duckdb.sql(sql).fetchall())
    first_row, last = {}, {}
    for row_id, org, ranges in sorted(rows):
        first_row.setdefault(org, row_id)
        last[org] = [n for n in (parse_prefix(e) for e in list_cell(ranges or "")) if n is not None]
    ordered = sorted(last, key=lambda o: first_row[o])

    def first_owner(ip):
        a = ipaddress.ip_address(ip)
        return next((o for o in ordered if any(n.version == a.version and a in n for n in last[o])), None)

    card = Scorecard.from_folder(spark, folder)
    listings = {(r["source"], r["ip"]) for r in card.hits.select("source", "ip").collect()}
    owners = {ip: first_owner(ip) for ip in {ip for _, ip in listings}}
    per = defaultdict(set)
    for source, ip in listings:
        if owners[ip]:
            per[(owners[ip], source)].add(ip)
    names = card.feed_names
    want = {}
    for (org, source), ips in per.items():
        want.setdefault(org, dict.fromkeys(names, 0))[source] = len(ips)
    got = {r["org"]: {n: r[f"{n}_ips"] for n in names} for r in card.ip_counts.collect()}
    assert got == want

    seen = defaultdict(set)
    for (org, _), ips in per.items():
        seen[org] |= ips
    domains_on = defaultdict(set)
    for r in card.pairs.select("ip", "domain").collect():
        domains_on[r["ip"]].add(r["domain"])
    totals = {r["org"]: r["ipcount_seen"] for r in card.totals.collect()}
    assert totals == {org: len(ips) for org, ips in seen.items()}
    shared = {r["org"]: (r["ipcount_shared"], r["domaincount_shared"]) for r in card.shared.collect()}
    want_shared = {}
    for org, ips in seen.items():
        hot = [ip for ip in ips if len(domains_on.get(ip, ())) >= 2]
        want_shared[org] = (len(hot), len(set().union(*[domains_on[ip] for ip in hot])) if hot else 0)
    assert shared == want_shared

"""Readers and cleaning jobs on the edge cases of each input format."""

from __future__ import annotations

import re

import pytest
from builders import config_table, dns_table, feed_table, provider_table, suffix_table
from pyspark.sql import functions as F

from hostlens.functions.text import csv_fields, integer
from hostlens.functions.times import iso_epoch_seconds
from hostlens.operators import domains as dom
from hostlens.operators import prefixes as pre
from hostlens.operators.clusters import hosting_clusters
from hostlens.plans.sizing import is_saved, save_and_reload
from hostlens.sources import feeds as fd
from hostlens.sources.dns import parse_passive_dns, read_passive_dns
from hostlens.sources.providers import read_provider_ranges
from hostlens.sources.stage import read_stage_pairs
from hostlens.sources.suffixes import read_suffix_rules


def _feed(spark, name, path, text):
    lines = feed_table(spark, {(name, path): text})
    return sorted((r["ip"], r["timestamp"]) for r in fd.read_feed(lines, name).collect())


def test_phishtank_details_and_top_level(spark):
    line = '{"details":[{"ip_address":"10.0.0.5"},7],"ip":"10.0.1.5","submission_time":"2024-01-01T00:00:00+02:00"}'
    assert _feed(spark, "phishtank_json_ip", "feeds/phishtank/p.json", line) == [
        ("10.0.0.5", 1704060000), ("10.0.1.5", 1704060000),
    ]


def test_phishtank_one_line_array_with_trailing_commas(spark):
    text = '[{"ip":"10.0.0.1"},{"ip_address":"10.0.0.2"}]'
    assert [ip for ip, _ in _feed(spark, "phishtank_json_ip", "feeds/phishtank/p.json", text)] == ["10.0.0.1", "10.0.0.2"]
    lines = '{"ip":"10.0.0.3"},\n{"ip":"10.0.0.4"},'
    assert [ip for ip, _ in _feed(spark, "phishtank_json_ip", "feeds/phishtank/q.json", lines)] == ["10.0.0.3", "10.0.0.4"]


def test_shadowserver_column_choice_is_per_file(spark):
    lines = feed_table(
        spark,
        {
            ("shadowserver_csv_ip", "feeds/shadowserver/a.csv.gz"): "timestamp,dst_ip,src_ip\n2024-01-01 00:00:00,10.0.0.1,10.0.0.2",
            ("shadowserver_csv_ip", "feeds/shadowserver/b.csv.gz"): "ip,src_ip\n,10.0.0.2",
            ("shadowserver_csv_ip", "feeds/shadowserver/c.csv.gz"): "host,port\n10.0.0.9,80",
        },
    )
    got = [(r["src_file"], r["ip"], r["timestamp"]) for r in fd.read_feed(lines, "shadowserver_csv_ip").collect()]
    assert got == [("feeds/shadowserver/a.csv.gz", "10.0.0.2", 1704067200)]


def test_spamhaus_skips_metadata_and_takes_both_fields(spark):
    text = '{"type":"metadata"}\n{"ipaddress":"10.0.0.5","srcip":"10.0.0.6","seen":"1704067200"}'
    assert _feed(spark, "spamhaus_exbl_v4", "feeds/spamhaus/exbl/s.jsonl", text) == [
        ("10.0.0.5", 1704067200), ("10.0.0.6", 1704067200),
    ]


def test_blocklist_comments_padding_and_ipv6(spark):
    text = "; note\n# comment\n010.000.000.005\n2001:0DB8:0:0:0:0:0:1\nnot an address"
    assert _feed(spark, "blocklist_de", "feeds/blocklist/b.txt", text) == [("10.0.0.5", None), ("2001:db8::1", None)]


def test_threatfox_object_of_lists(spark):
    text = '{"1":[{"ioc_value":"10.0.0.5:443"}],"2":{"value":"http://a.example/"},"3":[{"indicator":"[2001:db8::7]:8080"}],"n":3}'
    assert [ip for ip, _ in _feed(spark, "threatfox_json_ip", "feeds/threatfox/t.json", text)] == ["10.0.0.5", "2001:db8::7"]


def test_apwg_lists_sorted_as_text_and_epochs(spark):
    lines = feed_table(
        spark,
        {("apwg_csv_ip", "feeds/apwg/a.csv.gz"): "d,u,1704067200,\"[u'10.0.0.9', u'10.0.0.10', u'10.0.0.9']\"\nd,u,bad,10.0.0.1\nshort,line"},
    )
    ranked = [(r["line_id"], r["rank"], r["ip"]) for r in fd.apwg_address_lists(lines).orderBy("line_id", "rank").collect()]
    assert ranked == [(1, 1, "10.0.0.10"), (1, 2, "10.0.0.9"), (2, 1, "10.0.0.1")]
    times = sorted((r["ip"], r["timestamp"]) for r in fd.read_feed(lines, "apwg_csv_ip").collect())
    assert times == [("10.0.0.1", None), ("10.0.0.10", 1704067200), ("10.0.0.9", 1704067200)]


def test_custom_feed_carries_domains(spark):
    text = "domain,ip,first_seen\nPhish.EXAMPLE.com.,10.0.0.5,2024-01-01 00:00:00\n,10.0.0.6,bad\nx.example,junk,"
    lines = feed_table(spark, {("phish_domains_csv", "feeds/phishdomains/p.csv"): text})
    got = sorted(((r["domain"], r["ip"], r["timestamp"]) for r in fd.read_feed(lines, "phish_domains_csv").collect()), key=lambda t: t[1])
    assert got == [("phish.example.com", "10.0.0.5", 1704067200), (None, "10.0.0.6", None)]


def test_union_feeds_skips_unknown_and_rejects_missing_path(spark):
    lines = feed_table(spark, {("blocklist_de", "feeds/blocklist/b.txt"): "10.0.0.1"})
    cfg = config_table(spark, [("blocklist_de", "feeds/blocklist/*.txt", False), ("no_such_feed", "x/*", False)])
    entries = fd.configured_feeds(cfg)
    assert [e.name for e in entries] == ["blocklist_de"]
    assert [r["ip"] for r in fd.union_feeds(lines, entries).collect()] == ["10.0.0.1"]
    with pytest.raises(ValueError):
        fd.configured_feeds(config_table(spark, [("blocklist_de", None, False)]))


def test_glob_does_not_cross_folders(spark):
    lines = feed_table(spark, {("blocklist_de", "feeds/blocklist/sub/b.txt"): "10.0.0.1"})
    assert fd.read_feed(lines, "blocklist_de").count() == 0


def test_headerless_provider_file(spark):
    rows = read_provider_ranges(provider_table(spark, {"providers/legacy.txt": 'Elm | NL | ["10.0.9.0/24"]'})).collect()
    assert [(r["org"], r["ranges"]) for r in rows] == [("Elm", '["10.0.9.0/24"]')]
    cidrs = pre.providers_last_row(read_provider_ranges(provider_table(spark, {"p.txt": 'Elm | NL | ["10.0.9.0/24"]'})))
    assert cidrs.collect()[0]["cidrs"] == ["10.0.9.0/24"]


def test_provider_header_without_range_column_fails(spark):
    rows = read_provider_ranges(provider_table(spark, {"providers/bad.csv": "Organization,Size\nElm,5"}))
    with pytest.raises(Exception, match="no range column"):
        rows.collect()


def test_comma_provider_file_with_quotes(spark):
    text = 'org,cidrs,size,countries\n" Elm ","10.0.9.0/24, 10.0.8.0/24",5,"{""NL"": 5}"'
    rows = read_provider_ranges(provider_table(spark, {"providers/extra.csv": text})).collect()
    assert [(r["org"], r["ranges"], r["size"], r["country_hist"]) for r in rows] == [
        ("Elm", "10.0.9.0/24, 10.0.8.0/24", "5", '{"NL": 5}')
    ]


def test_org_names_keep_case_and_lose_one_quote_pair(spark):
    text = "Organization|Ranges\n\"' Elm '\"|10.0.0.0/24\nNA|10.0.1.0/24\n  |10.0.2.0/24"
    rows = pre.normalize_org_names(provider_table(spark, {"p.psv": text})).collect()
    assert [r["org"] for r in rows] == ["' Elm '", "NA"]


def test_last_row_and_union(spark):
    text = "Organization|Ranges\nElm|10.0.9.0/24\nFir|10.0.7.0/24\nElm|10.0.8.0/24"
    rows = read_provider_ranges(provider_table(spark, {"p.psv": text}))
    last = {r["org"]: (r["org_ord"], r["cidrs"]) for r in pre.providers_last_row(rows).collect()}
    assert last["Elm"] == (2, ["10.0.8.0/24"])
    union = {r["org"]: r["cidrs"] for r in pre.providers_union(rows).collect()}
    assert union["Elm"] == ["10.0.8.0/24", "10.0.9.0/24"]


def test_explode_prefixes_and_dropped_entries(spark):
    text = "Organization|Ranges\nElm|['10.0.0.7/24', '10.0.0.7', 'bogus', '10.0.0.0/33', '10.0.0.0/255.255.255.0']"
    rows = read_provider_ranges(provider_table(spark, {"p.psv": text}))
    got = [(r["position"], r["cidr"]) for r in pre.explode_prefixes(rows).orderBy("position").collect()]
    assert got == [(0, "10.0.0.0/24"), (1, "10.0.0.7/32"), (2, "10.0.0.0/24")]
    dropped = sorted(r["entry"] for r in pre.dropped_range_entries(rows).collect())
    assert dropped == ["10.0.0.0/33", "bogus"]


def test_provider_metadata(spark):
    text = "Organization|Ranges|Size|Country_hist\nElm|10.0.0.0/24|65536.0|{'NL': 3, 'DE': 4}\nFir|10.0.1.0/24|n/a|broken"
    meta = {r["org"]: r for r in pre.provider_metadata(read_provider_ranges(provider_table(spark, {"p.psv": text}))).collect()}
    assert meta["Elm"]["size"] is None and meta["Elm"]["country_hist"] == {"NL": 3, "DE": 4}
    assert meta["Fir"]["country_hist"] == {} and meta["Fir"]["cidr_count"] == 1


def test_suffix_rules(spark):
    rules = {(r["suffix"], r["kind"]): r["is_private"] for r in read_suffix_rules(suffix_table(spark)).collect()}
    assert rules[("ck", "wildcard")] is False and rules[("www.ck", "exception")] is False
    assert rules[("github.io", "plain")] is True and ("co.uk", "plain") in rules


def test_registrable_domains(spark):
    hosts = ["a.b.github.io", "a.b.c.ck", "a.www.ck", "co.uk", "a.invalid", "WWW.Example.COM.", "example.co.uk"]
    lines = "\n".join('{"rrname":"%s","rdata":[]}' % h for h in hosts)
    rules = read_suffix_rules(suffix_table(spark))
    got = [r["domain"] for r in dom.registrable_domains(dns_table(spark, lines), rules).orderBy("line_id").collect()]
    assert got == ["b.github.io", "b.c.ck", "www.ck", None, None, "example.com", "example.co.uk"]


def test_filter_valid_hostnames(spark):
    df = spark.createDataFrame([(d,) for d in ["-a.com", "a-.com", "a..com", "x" * 64 + ".com", "ok-1.com", "b_c.com"]], "domain string")
    assert [r["domain"] for r in dom.filter_valid_hostnames(df).collect()] == ["ok-1.com"]


def test_passive_dns_record_shapes(spark):
    text = '{"rrname":"a.com","rdata":"10.0.0.1","rrtype":"A"}\n{"rrname":5,"rdata":[1,"10.0.0.2"]}\n[1,2]\n\n{"rrname":"b.com","rdata":{"x":1}}'
    rows = read_passive_dns(dns_table(spark, text)).orderBy("line_id").collect()
    assert [(r["is_object"], r["rrname"], r["rrtype"], r["rdata"]) for r in rows] == [
        (True, "a.com", "A", ["10.0.0.1"]),
        (True, None, None, ["10.0.0.2"]),
        (False, None, None, None),
        (False, None, None, None),
        (True, "b.com", None, []),
    ]


def test_stage_pairs_split_at_first_pipe(spark):
    from builders import pair_table

    rows = read_stage_pairs(pair_table(spark, " a.com | 10.0.0.1 \nno pipe\n\nb.com|10.0.0.2|x")).orderBy("line_id").collect()
    assert [(r["domain"], r["ip"]) for r in rows] == [("a.com", "10.0.0.1"), ("b.com", "10.0.0.2|x")]


def test_flattened_json_positions(spark):
    lines = feed_table(spark, {("threatfox_json_ip", "feeds/threatfox/t.json"): '{"a":[{"value":"1"},{"value":"2"}],"b":{"value":"3"}}'})
    got = [(r["position"], r["record"]) for r in fd.json_feed_records(lines).orderBy("position").collect()]
    assert [p for p, _ in got] == [0, 1, 2]
    assert [F for _, F in got] == ['{"value":"1"}', '{"value":"2"}', '{"value":"3"}']


def test_event_time_positions_restart_per_delivery(spark):
    import datetime as dt

    from builders import T0

    first = feed_table(spark, {("apwg_csv_ip", "feeds/apwg/a.csv.gz"): "d,u,1704067200,10.0.0.1\nd,u,bad,junk\nd,u,5,10.0.0.2"})
    again = feed_table(spark, {("apwg_csv_ip", "feeds/apwg/a.csv.gz"): "d,u,7,10.0.0.3"}, fetched=T0 + dt.timedelta(days=1), first_id=100)
    entries = fd.configured_feeds(config_table(spark, [("apwg_csv_ip", "feeds/apwg/*.csv.gz", False)]))
    recs = fd.record_positions(fd.feed_records(first.unionByName(again), entries))
    got = sorted((r["record_no"], r["timestamp"]) for r in recs.collect())
    assert got == [(1, 7), (1, 1704067200), (2, None), (3, 5)]


def test_quoted_field_of_a_megabyte(spark):
    row = spark.range(1).select(F.concat(F.lit('a,"'), F.repeat(F.lit('x""'), 350_000), F.lit('",b')).alias("line"))
    fields = row.select(csv_fields(F.col("line")).alias("f")).select("f")
    first = fields.select(F.size("f"), F.length(F.col("f")[1]), F.col("f")[2]).first()
    assert tuple(first) == (3, 700_000, "b")


def _phishtank(spark, text):
    return [ip for ip, _ in _feed(spark, "phishtank_json_ip", "feeds/phishtank/p.json", text)]


@pytest.mark.parametrize(
    "text",
    [
        '{"ip":"10.0.\n{"ip":"10.0.0.1"}\n{"ip":"10.0.0.2"}',  # cut off on purpose
        '{"ip":"10.0.0.1"}\n{"ip":\n{"ip":"10.0.0.2"}',
        '[\n{"ip":"10.0.0.1"},\n{"ip":"10.0.0.2"},\n]',
        '[\n  {\n    "ip": "10.0.0.1"\n  },\n  {"ip": "10.0.0.2"}\n]',
    ],
)
def test_json_files_keep_all_good_records(spark, text):
    assert _phishtank(spark, text) == ["10.0.0.1", "10.0.0.2"]


def test_address_lists_are_separated_by_commas_only(spark):
    lines = "d,u,5,10.0.0.1 10.0.0.2\nd,u,5,\"[u'10.0.0.3', '10.0.0.4']\"\nd,u,5,\"10.0.0.5, 10.0.0.6\""
    got = _feed(spark, "apwg_csv_ip", "feeds/apwg/a.csv.gz", lines)
    assert [ip for ip, _ in got] == ["10.0.0.3", "10.0.0.4", "10.0.0.5", "10.0.0.6"]


def test_threatfox_drops_text_after_a_bracketed_address(spark):
    text = '[{"ioc_value":"[2001:db8::1]/evil"},{"ioc_value":"[2001:db8::2]:80"},{"ioc_value":"[2001:db8::3]"}]'
    got = _feed(spark, "threatfox_json_ip", "feeds/threatfox/t.json", text)
    assert [ip for ip, _ in got] == ["2001:db8::2", "2001:db8::3"]


def test_prefixes_in_free_text(spark):
    rows = spark.createDataFrame([(1, "a", "see 10.0.0.0/24; also (10.1.0.0/16).")], "row_id long, org string, ranges string")
    assert [r["cidr"] for r in pre.explode_prefixes(rows).orderBy("position").collect()] == ["10.0.0.0/24", "10.1.0.0/16"]


def test_times_and_integers_in_all_their_forms(spark):
    times = ["20240101T000000Z", "20240101T0200+0200", "2024-01-01 00:00:00", "20240101", "yesterday"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(iso_epoch_seconds("t")).collect()
    assert [r[0] for r in found] == [1704067200] * 4 + [None]
    numbers = [" 9223372036854775807 ", "-5", "9223372036854775808", "65536.0", ""]
    found = spark.createDataFrame([(n,) for n in numbers], "n string").select(integer("n")).collect()
    assert [r[0] for r in found] == [9223372036854775807, -5, None, None, None]


@pytest.mark.parametrize(
    ("path", "file", "matches"),
    [
        ("feeds/a/*.csv", "feeds/a/x.csv", True),
        ("feeds/a/*.csv", "feeds/a/b/x.csv", False),
        ("feeds/a/x[0-9].csv", "feeds/a/x7.csv", True),
        ("feeds/a/x[!0-9].csv", "feeds/a/x7.csv", False),
        ("feeds/a/", "feeds/a/x.csv", True),
        ("feeds/a", "feeds/a/b/x.csv", False),
        ("feeds/a/x.csv", "feeds/a/x.csv", True),
    ],
)
def test_feed_paths(path, file, matches):
    assert bool(re.search(fd.glob_regex(path), file)) == matches


def test_clusters_follow_long_chains(spark, tmp_path):
    chain = [(f"d{k:03}.com", f"10.0.0.{k + step}") for k in range(100) for step in (0, 1)]
    pairs = spark.createDataFrame([*chain, ("z.org", "10.1.0.1")], "domain string, ip string")
    found = {tuple(r)[1:] for r in hosting_clusters(pairs, str(tmp_path)).collect()}
    assert found == {("d000.com", 100, 101), ("z.org", 1, 1)}


def test_a_half_written_step_is_not_taken_for_a_saved_one(spark, tmp_path):
    save_and_reload(spark.range(10), f"{tmp_path}/step")
    assert is_saved(spark, f"{tmp_path}/step")
    (tmp_path / "step" / "_SUCCESS").unlink()
    assert not is_saved(spark, f"{tmp_path}/step")


def test_object_with_a_repeated_key_is_an_object(spark):
    line = '{"rrname": "old.example.com", "rrname": "www.example.com", "rrtype": "A", "rdata": ["10.0.0.1"]}'
    lines = spark.createDataFrame(
        [(1, "a", 1, None, line)], "line_id long, src_file string, line_no long, loaded_at timestamp, line string"
    )
    (row,) = parse_passive_dns(lines).collect()
    assert (row.is_object, row.rrname, row.rdata) == (True, "www.example.com", ["10.0.0.1"])

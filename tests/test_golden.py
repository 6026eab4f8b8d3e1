"""The small end-to-end example: providers, passive DNS and two feeds run
through every step, with expected values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import config_table, dns_table, feed_table, pair_table, provider_table, suffix_table

from hostlens.operators import domains as dom
from hostlens.plans.scorecard import Scorecard

PROVIDERS = """Organization|Ranges|Size|Country_hist
Alder|['10.0.0.0/16', '10.0.128.0/17']|65536|{'NL': 65536}
Birch|["10.0.1.7/24"]|256|{"DE": 256}
Cedar|192.0.2.0/24, 2001:db8::/32|n/a|
Dogwood|203.0.113.0/24|256|{'SE': 256}"""

DNS = """{"rrname":"www.example.com.","rdata":["10.0.0.5","10.0.1.5"]}
{"rrname":"_dmarc.EXAMPLE.com.","rdata":"10.0.0.5"}
{"rrname":"shop.example.co.uk.","rdata":["10.0.0.5","2001:db8::1"]}
{"rrname":"example.org.","rdata":["192.0.2.10"]}
{"rrname":"example.net.","rdata":["198.51.100.1"]}
{"rrname":"","rdata":["10.0.0.5"]}
{"rrname":"a|b.com.","rdata":["10.0.0.5"]}
{"rrname":"bad_name.com.","rdata":["10.0.0.5"]}
{"rrname":"v6.example.com.","rdata":["2001:db8::1"]}
not json"""

APWG = """a.example,http://a.example/,1704067200,"[u'10.0.0.5', u'10.0.1.5']"
b.example,http://b.example/,oops,"[u'10.0.0.5', u'junk']"
too,short"""

DSHIELD = "\n".join(
    [
        "# comment",
        "source IP\ttargetport",
        "010.000.000.005\t22",
        "192.000.002.010\t80",
        "203.000.113.009\t443",
        "198.051.100.001\t23",
    ]
)


@pytest.fixture(scope="module")
def card(spark):
    return Scorecard(
        dns_lines=dns_table(spark, DNS),
        provider_lines=provider_table(spark, {"providers/hosters_main.psv": PROVIDERS}),
        feed_lines=feed_table(
            spark,
            {
                ("apwg_csv_ip", "feeds/apwg/a.csv.gz"): APWG,
                ("dshield_daily", "feeds/dshield/d.tsv.gz"): DSHIELD,
            },
        ),
        feed_config=config_table(
            spark,
            [("apwg_csv_ip", "feeds/apwg/*.csv.gz", False), ("dshield_daily", "feeds/dshield/*.tsv.gz", False)],
        ),
        suffix_lines=suffix_table(spark),
        pair_lines=pair_table(spark, "example.com|10.0.0.5"),
        threshold=1,
    )


def test_quality_report(card):
    q = dom.extract_quality_report(card.classified).collect()
    assert len(q) == 1
    r = q[0].asDict()
    assert (r["lines"], r["written"], r["skipped_no_fqdn"], r["skipped_bad_domain"], r["skipped_no_ips"], r["errors"]) == (
        10, 6, 2, 1, 1, 1,
    )


def test_triplets(card):
    got = sorted(tuple(r) for r in card.triplets.select("domain", "ip", "org").collect())
    assert got == sorted(
        [
            ("example.com", "10.0.0.5", "Alder"),
            ("example.com", "10.0.1.5", "Birch"),
            ("example.com", "10.0.0.5", "Alder"),
            ("example.co.uk", "10.0.0.5", "Alder"),
            ("example.org", "192.0.2.10", "Cedar"),
            ("example.net", "198.51.100.1", "UNKNOWN"),
        ]
    )


def test_capacity(card):
    rows = [r.asDict() for r in card.capacity.collect()]
    assert [r["Organization"] for r in rows] == ["Alder", "Birch", "Cedar", "UNKNOWN"]
    by = {r["Organization"]: r for r in rows}
    assert (by["Alder"]["domaincount"], by["Alder"]["cidr_count"], by["Alder"]["total_ips"]) == (3, 2, 98304)
    assert by["Alder"]["avg_domains_per_ip"] == 3.0517578125e-05
    assert by["Alder"]["cidrs"] == ["10.0.0.0/16", "10.0.128.0/17"]
    assert (by["Birch"]["total_ips"], by["Birch"]["cidrs"]) == (256, ["10.0.1.0/24"])
    assert (by["Cedar"]["cidr_count"], by["Cedar"]["total_ips"], by["Cedar"]["cidrs"]) == (1, 256, ["192.0.2.0/24"])
    assert (by["UNKNOWN"]["cidr_count"], by["UNKNOWN"]["total_ips"], by["UNKNOWN"]["avg_domains_per_ip"]) == (0, 0, 0.0)


def test_capacity_with_ipv6(card, spark):
    six = Scorecard(
        card.dns_lines, card.provider_lines, card.feed_lines, card.feed_config, card.suffix_lines,
        threshold=1, include_ipv6=True,
    )
    by = {r["Organization"]: r for r in six.capacity.collect()}
    assert by["Cedar"]["cidr_count"] == 2
    assert by["Cedar"]["total_ips"] == Decimal("79228162514264337593543950592")


def test_abuse_report(card):
    cols = [
        "hoster", "apwg_csv_ip_ips", "dshield_daily_ips", "domaincount_seen", "ipcount_seen",
        "ipcount_shared", "domaincount_shared",
    ]
    got = [tuple(r) for r in card.abuse.select(*cols).collect()]
    assert got == [
        ("Alder", 2, 1, 0, 2, 1, 2),
        ("Birch", 0, 0, 0, 0, 0, 0),
        ("Cedar", 0, 1, 0, 1, 0, 0),
        ("UNKNOWN", 0, 0, 0, 0, 0, 0),
    ]


def test_dogwood_has_feed_hits_but_no_report_row(card):
    counts = {r["org"]: r for r in card.ip_counts.collect()}
    assert counts["Dogwood"]["dshield_daily_ips"] == 1
    assert "Dogwood" not in [r["hoster"] for r in card.abuse.collect()]


def test_merged_has_no_suffixed_columns(card):
    m = card.merged
    assert m.count() == 4
    assert len(m.columns) == 12
    assert not any(c.endswith("_x") or c.endswith("_y") for c in m.columns)
    assert m.columns[:6] == ["Organization", "domaincount", "cidr_count", "total_ips", "avg_domains_per_ip", "cidrs"]


def test_feed_and_dns_owners_differ(card):
    owned = {(r["source"], r["ip"]): r["org"] for r in card.owned.collect()}
    assert owned[("apwg_csv_ip", "10.0.1.5")] == "Alder"
    dns = {r["ip"]: r["org"] for r in card.triplets.collect()}
    assert dns["10.0.1.5"] == "Birch"


def test_resume_reads_saved_steps(card, spark):
    # A second run on the same work folder with resume gets empty DNS lines;
    # it can only reproduce the report by reading the saved steps.
    saved = [tuple(r) for r in card.merged.collect()]
    empty = card.dns_lines.limit(0)
    again = Scorecard(
        empty, card.provider_lines, card.feed_lines, card.feed_config, card.suffix_lines,
        threshold=1, work_dir=card.work_dir, resume=True,
    )
    assert [tuple(r) for r in again.merged.collect()] == saved

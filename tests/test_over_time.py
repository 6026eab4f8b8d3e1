"""Provider files over time, listing episodes, effective address space and expected abuse, each against plain Python."""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from builders import config_table, dns_table, feed_table, provider_table, suffix_table
from pyspark.sql import functions as F

from hostlens.functions.addresses import parse_ip_of
from hostlens.operators.address_space import effective_address_space
from hostlens.operators.episodes import cleanup_speed, listing_episodes
from hostlens.operators.expectation import abuse_vs_expected
from hostlens.operators.prefixes import attribution_prefixes
from hostlens.operators.snapshots import prefix_churn
from hostlens.plans.history import ScorecardHistory
from hostlens.plans.scorecard import Scorecard
from hostlens.sources.providers import read_provider_ranges

DAYS = [dt.date(2026, 6, 1), dt.date(2026, 6, 11), dt.date(2026, 7, 1)]


def snapshots(spark, texts):
    """Dated provider files, ``texts`` in the order of ``DAYS``."""
    parts = [provider_table(spark, {f"p-{k}.psv": text}).withColumn("snapshot_date", F.lit(day)) for k, (day, text) in enumerate(zip(DAYS, texts))]
    out = parts[0]
    for k, part in enumerate(parts[1:], 1):
        out = out.unionByName(part.withColumn("row_id", F.col("row_id") + 1000 * k))
    return out


def test_prefix_churn(spark):
    texts = [
        "Organization|Ranges\nA|10.0.0.0/23, 10.9.0.0/16\nB|['10.1.0.0/16']\nSame|10.5.0.0/16 2001:db8::/32",
        "Hoster|Prefixes\nA|10.0.1.0/24 10.0.0.9/24\nA|10.9.0.0/255.255.0.0\n\nSame|[\"2001:DB8::/32\", \"10.5.0.0/16\", \"10.5.0.0/16\"]\nNew|10.7.0.0/16",
        "A | x | 10.0.1.0/24 10.0.0.0/24 10.9.0.0/16\nSame|2001:db8::/32 10.5.0.0/16\nB|10.1.0.0/16",
    ]
    got = [tuple(r) for r in prefix_churn(snapshots(spark, texts)).orderBy("snapshot_date", "org").collect()]
    assert got == [
        (DAYS[1], DAYS[0], "A", ["10.0.0.0/24", "10.0.1.0/24"], ["10.0.0.0/23"]),
        (DAYS[1], DAYS[0], "B", [], ["10.1.0.0/16"]),
        (DAYS[1], DAYS[0], "New", ["10.7.0.0/16"], []),
        (DAYS[2], DAYS[1], "B", ["10.1.0.0/16"], []),
        (DAYS[2], DAYS[1], "New", [], ["10.7.0.0/16"]),
    ]


def test_an_address_has_other_owners_on_other_dates(spark):
    def seconds(*day):
        return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp())

    times = [seconds(2020, 1, 1), seconds(2026, 6, 10, 23, 59, 59), seconds(2026, 6, 11), seconds(2026, 6, 30), seconds(2030, 1, 1)]
    lines = [f'{{"rrname":"a.com","rdata":["10.0.0.1","10.8.0.1"],"time_last":{t}}}' for t in times]
    lines += [f'{{"rrname":"a.com","rdata":"10.0.0.1","time_last":"{times[-1]}"}}', '{"rrname":"a.com","rdata":"10.0.0.1"}']
    texts = ["Organization|Ranges\nA|10.0.0.0/16", "Organization|Ranges\nA|10.0.0.0/16\nB|10.0.0.0/24\nC|10.0.0.0/24", "Organization|Ranges\nB|10.0.0.0/24"]
    empty = feed_table(spark, {("x", "x"): ""}), config_table(spark, [("blocklist_de", "none", False)])
    card = ScorecardHistory(dns_table(spark, "\n".join(lines)), snapshots(spark, texts), *empty, suffix_table(spark), observed=True)
    got = card.triplets.where("ip = '10.0.0.1'").orderBy("line_id").select("snapshot_date", F.expr("substring(org, 12)")).collect()
    # A time that is text doesn't count; those lines arrived on the first day.
    assert [tuple(r) for r in got] == [(DAYS[0], "A"), (DAYS[0], "A"), (DAYS[1], "C"), (DAYS[1], "C"), (DAYS[2], "B"), (DAYS[0], "A"), (DAYS[0], "A")]
    others = {r[0] for r in card.triplets.where("ip = '10.8.0.1'").selectExpr("substring(org, 12)").collect()}
    assert others == {"UNKNOWN"}


def test_history_of_one_date_equals_the_scorecard(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ("dns_lines", "provider_lines", "feed_lines", "feed_config", "suffix_lines")
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in names]
    want = Scorecard(*tables).merged
    tables[1] = tables[1].withColumn("snapshot_date", F.lit(DAYS[1]))
    history = ScorecardHistory(*tables).merged
    assert {r[0] for r in history.select("snapshot_date").distinct().collect()} == {DAYS[1]}
    assert history.drop("snapshot_date").dtypes == want.dtypes
    assert history.drop("snapshot_date").collect() == want.collect()


def test_periods_are_counted_apart(spark, data_dir):
    """Each period equals a scorecard over its own lines alone."""
    names = ("dns_lines", "provider_snapshots", "feed_lines", "feed_config", "suffix_lines")
    dns, snapshots, feeds, config, rules = (spark.read.parquet(f"{data_dir}/sf0.001/{n}.parquet") for n in names)
    # The dates are drawn together to 1, 8, 15 and 22 June, so that two periods have DNS lines.
    snapshots = snapshots.withColumn("snapshot_date", F.expr("date_add(date'2026-06-01', cast(datediff(snapshot_date, '2026-06-01') * 7 div 30 as int))"))
    history = ScorecardHistory(dns, snapshots, feeds, config, rules).merged
    assert [r[0].day for r in history.select("snapshot_date").distinct().orderBy("snapshot_date").collect()] == [8, 15]

    def within(time):
        start, end = ((dt.date(2026, 6, d) - dt.date(1970, 1, 1)).days * 86400 for d in (8, 15))
        return F.unix_seconds(time).between(start, end - 1)

    day = F.col("snapshot_date") == F.lit(dt.date(2026, 6, 8))
    one = Scorecard(dns.where(within("loaded_at")), snapshots.where(day), feeds.where(within("fetched_at")), config, rules)
    got = history.where(day).drop("snapshot_date").collect()
    assert got == one.merged.collect() and sum(r.ipcount_seen for r in got)


def test_episodes_match_a_plain_loop(spark):
    rng = random.Random(2)
    rows = [(f"10.0.0.{rng.choice([1, 1, 1, 1, 2, 3, 4])}", rng.choice("abc"), rng.choice([None, *[rng.randrange(40_000)] * 9])) for _ in range(900)]
    rows += [("10.0.0.9", "a", t) for t in (100, 1100, 2101, 2101)]
    hits = spark.createDataFrame(rows, "ip string, source string, timestamp bigint")
    words = hits.withColumn("a", parse_ip_of("ip")).select("*", "a.family", "a.hi", "a.lo")
    times = defaultdict(list)
    for ip, source, time in sorted((r for r in rows if r[2] is not None), key=lambda r: r[2]):
        if not times[ip] or time - times[ip][-1][-1][0] > 1000:
            times[ip].append([])
        times[ip][-1].append((time, source))
    want = {(ip, e[0][0], e[-1][0], tuple(sorted({s for _, s in e}))) for ip, found in times.items() for e in found}
    for order in (words, words.orderBy(F.rand(1)).unionByName(words)):
        got = [(r.ip, r.first_seen, r.last_seen, tuple(r.sources)) for r in listing_episodes(order, gap=1000).collect()]
        assert set(got) == want and len(got) == len(want)
    assert {w[1:3] for w in want if w[0] == "10.0.0.9"} == {(100, 1100), (2101, 2101)}


def test_cleanup_speed(spark):
    day = 86400
    rows = [("A", 0, d * day) for d in (0, 1, 2, 2, 8, 40)] + [("A", 100 * day, 100 * day), ("B", 90 * day, 100 * day), ("C", 0, 3)]
    got = {r.org: r for r in cleanup_speed(spark.createDataFrame(rows, "org string, first_seen bigint, last_seen bigint")).collect()}
    # Of the seven episodes of A, one is open from the start, so six are left once the one of duration 0 has ended.
    over_1d = (1 - 1 / 7) * (1 - 1 / 5)
    over_7d = over_1d * (1 - 2 / 4)
    assert (got["A"].episodes, got["A"].ended) == (7, 6)
    assert (got["A"].over_1d, got["A"].over_7d, got["A"].over_30d) == pytest.approx((over_1d, over_7d, over_7d / 2))
    assert tuple(got["B"]) == ("B", 1, 0, 1.0, 1.0, 1.0) and tuple(got["C"]) == ("C", 1, 1, 0.0, 0.0, 0.0)


def test_effective_space_equals_counting_addresses(spark):
    rng = random.Random(4)
    lines = ["Organization|Ranges"]
    for k in range(40):
        lengths = [rng.choice([22, 24, 25, 26, 28, 30, 32]) for _ in range(rng.randint(1, 5))]
        lines.append(f"org{k % 33}|" + " ".join(f"10.0.{rng.randrange(8)}.{rng.randrange(256)}/{n}" for n in lengths) + " 2001:db8::/32")
    lines += ["whole|0.0.0.0/0", "only6|2001:db8::/48", "none|x"]
    table = attribution_prefixes(read_provider_ranges(provider_table(spark, {"p": "\n".join(lines)})))
    nets = defaultdict(list)
    for r in table.where("family = 4").collect():
        nets[r.org].append((ipaddress.ip_network(r.cidr), r.org_ord))
    every = [(n.prefixlen, place, org, n) for org, found in nets.items() for n, place in found if n.prefixlen]
    listed, effective = Counter(), Counter()
    for address in map(ipaddress.ip_address, range(int(ipaddress.ip_address("10.0.0.0")), int(ipaddress.ip_address("10.0.8.0")))):
        owners = [(length, place, org) for length, place, org, n in every if address in n]
        listed.update({org for _, _, org in owners})
        if owners:
            effective[max(owners)[2]] += 1
    got = {r.org: (r.listed_ips, r.effective_ips) for r in effective_address_space(table).collect()}
    assert got.pop("whole") == (2**32, 2**32 - sum(effective.values()))
    assert got == {org: (listed[org], effective[org]) for org in nets if org != "whole"}


def test_expected_abuse_is_the_most_likely(spark):
    rng = np.random.default_rng(1)
    sizes = [(f"o{k}", int(rng.poisson(0.01 * 2.0**b * d**0.3)), 2 ** int(b), int(d)) for k, (b, d) in enumerate(zip(rng.integers(4, 20, 200), rng.integers(1, 5000, 200)))]
    schema = "Organization string, ipcount_seen bigint, total_ips bigint, domaincount bigint"
    table = spark.createDataFrame(sizes + [("UNKNOWN", 0, 0, 9)], schema)
    got = {r.Organization: r for r in abuse_vs_expected(table).collect()}
    assert set(got) == {s[0] for s in sizes}
    assert sum(r.expected for r in got.values()) == pytest.approx(sum(s[1] for s in sizes), rel=1e-9)
    for column in (2, 3):  # at the most likely weights, weighted totals agree too
        assert sum(got[s[0]].expected * math.log(s[column]) for s in sizes) == pytest.approx(sum(s[1] * math.log(s[column]) for s in sizes), rel=1e-9)
    blocks = {r.Organization: r.expected for r in abuse_vs_expected(table.withColumn("total_ips", F.col("total_ips") / 256)).collect()}
    assert all(blocks[k] == pytest.approx(r.expected, rel=1e-7) for k, r in got.items())
    assert {r.expected for r in abuse_vs_expected(table.withColumn("ipcount_seen", F.lit(0))).collect()} == {0.0}
    same = abuse_vs_expected(spark.createDataFrame([("a", 3, 256, 5), ("b", 5, 256, 5)], schema)).collect()
    assert [r.expected for r in same] == pytest.approx([4.0, 4.0])

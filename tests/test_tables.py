"""Jobs over the sf0.001 tables, checked against brute-force Python
versions and against invariants between steps."""

from __future__ import annotations

import ipaddress
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostlens.operators import analysis as an
from hostlens.operators import prefixes as pre
from hostlens.operators.clusters import hosting_clusters
from hostlens.plans.scorecard import Scorecard


@pytest.fixture(scope="module")
def card(spark, data_dir):
    return Scorecard.from_folder(spark, f"{data_dir}/sf0.001", threshold=1)


def test_every_line_is_paired_or_quarantined(card):
    total = card.dns_lines.count()
    c = card.classified
    paired = {r["line_id"] for r in card.pairs.select("line_id").distinct().collect()}
    quarantined = {r["line_id"] for r in c.filter(F.col("reason").isNotNull()).select("line_id").collect()}
    assert not paired & quarantined
    assert len(paired) + len(quarantined) == total


def test_attribution_keeps_every_pair(card):
    assert card.triplets.count() == card.pairs.count()
    assert card.occurrences.agg(F.sum("domaincount")).first()[0] == card.pairs.count()


def test_seen_totals_bounds(card):
    names = card.feed_names
    counts = {r["org"]: r for r in card.ip_counts.collect()}
    for r in card.totals.collect():
        per_feed = [counts[r["org"]][f"{n}_ips"] for n in names]
        assert max(per_feed) <= r["ipcount_seen"] <= sum(per_feed)


def test_clusters_match_union_find(card):
    pairs = [(r["domain"], r["ip"]) for r in card.pairs.select("domain", "ip").distinct().collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, ip in pairs:
        parent[find(("d", d))] = find(("i", ip))
    members = defaultdict(lambda: ([], set()))
    for d, ip in pairs:
        members[find(("d", d))][0].append(d)
        members[find(("d", d))][1].add(ip)
    want = {}
    for doms, ips in members.values():
        ds = sorted(set(doms))
        for d in ds:
            want[d] = (ds[0], len(ds), len(ips))
    got = {r["domain"]: (r["cluster"], r["cluster_domains"], r["cluster_ips"]) for r in hosting_clusters(card.pairs, f"{card.work_dir}/clusters").collect()}
    assert got == want


def _prefix_rows(card):
    rows = card.prefixes.select("org", "cidr").distinct().collect()
    return [(r["org"], ipaddress.ip_network(r["cidr"])) for r in rows]


def test_overlapping_prefixes_brute_force(card):
    rows = _prefix_rows(card)
    by_net = defaultdict(set)
    for org, net in rows:
        by_net[net].add(org)
    want = set()
    for org, net in rows:
        for plen in range(net.prefixlen + 1):
            sup = net.supernet(new_prefix=plen)
            for o in by_net.get(sup, ()):
                if o != org:
                    want.add((org, str(net), o, str(sup), plen == net.prefixlen))
    got = {tuple(r) for r in an.overlapping_prefixes(card.prefixes).collect()}
    assert got == want and want


def test_prefix_nesting_brute_force(card):
    rows = pre.with_prefix_list(card.provider_rows).select(F.explode("prefixes").alias("p")).select("p.*")
    nets = {ipaddress.ip_network(r["cidr"]) for r in rows.select("cidr").distinct().collect()}
    want = {}
    for net in nets:
        sups = [net.supernet(new_prefix=p) for p in range(net.prefixlen)]
        sups = [s for s in sups if s in nets]
        want[str(net)] = (str(sups[-1]) if sups else None, len(sups))
    got = {r["cidr"]: (r["parent"], r["depth"]) for r in an.prefix_nesting(rows).collect()}
    assert got == want


def test_feed_overlap_brute_force(card):
    sets = defaultdict(set)
    for r in card.hits.select("source", "ip").collect():
        sets[r["source"]].add(r["ip"])
    got = {(r["feed_a"], r["feed_b"]): (r["common"], r["jaccard"]) for r in an.feed_overlap(card.hits).collect()}
    names = sorted(sets)
    want = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            c = len(sets[a] & sets[b])
            want[(a, b)] = (c, c / len(sets[a] | sets[b]))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12


def test_busiest_addresses_brute_force(card):
    doms = defaultdict(set)
    for r in card.pairs.select("ip", "domain").collect():
        doms[r["ip"]].add(r["domain"])
    ranked = sorted(doms.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:100]
    got = [(r["rank"], r["ip"], r["domains"]) for r in an.busiest_addresses(card.pairs, 100).orderBy("rank").collect()]
    assert got == [(i + 1, ip, len(ds)) for i, (ip, ds) in enumerate(ranked)]


def test_quantiles_are_values_near_exact_rank(card):
    per = defaultdict(lambda: defaultdict(set))
    for r in card.triplets.select("org", "ip", "domain").collect():
        per[r["org"]][r["ip"]].add(r["domain"])
    got = {r["org"]: r for r in an.domains_per_ip_quantiles(card.triplets).collect()}
    for org, ips in per.items():
        vals = sorted(len(d) for d in ips.values())
        n = len(vals)
        assert got[org]["ips"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            import math

            k = max(1, math.ceil(q * n))
            lo, hi = max(1, k - max(1, int(0.01 * n))), min(n, k + max(1, int(0.01 * n)))
            assert got[org][col] in vals[lo - 1:hi]


def test_per_org_domain_aggregates(card):
    from hostlens.operators import metrics as met

    rows = card.triplets.select("src_file", "line_id", "pos", "domain", "ip", "org", "time_last").collect()
    doms, occ, owner = defaultdict(set), defaultdict(int), {}
    for r in sorted(rows, key=lambda r: (r["src_file"], r["line_id"], r["pos"])):
        doms[r["org"]].add(r["domain"])
        occ[r["org"]] += 1
        owner.setdefault(r["domain"], r["org"])
    got = {r["org"]: (r["domains"], r["occurrences"]) for r in met.distinct_domains(card.triplets).collect()}
    assert got == {o: (len(doms[o]), occ[o]) for o in occ}
    approx = {r["org"]: (r["domains"], r["occurrences"]) for r in met.approx_distinct_domains(card.triplets).collect()}
    for o, (d, n) in approx.items():
        assert n == occ[o] and d <= n and abs(d - len(doms[o])) <= 0.05 * len(doms[o])

    blocks = defaultdict(lambda: (set(), set(), 0))
    for r in rows:
        if r["org"] == "UNKNOWN":
            b = ".".join(r["ip"].split(".")[:3]) + ".0/24"
            ips, ds, n = blocks[b]
            blocks[b] = (ips | {r["ip"]}, ds | {r["domain"]}, n + 1)
    got = {r["block"]: (r["ips"], r["domains"], r["pairs"]) for r in an.unowned_address_blocks(card.triplets).collect()}
    assert got == {b: (len(i), len(d), n) for b, (i, d, n) in blocks.items()}

    first = {}
    for r in rows:
        if r["time_last"] is not None:
            k = (r["domain"], r["org"])
            first[k] = min(first.get(k, r["time_last"]), r["time_last"])
    per = defaultdict(list)
    for (d, o), t in first.items():
        per[d].append((t, o))
    want = {d: [o for _, o in sorted(v)] for d, v in per.items() if len(v) >= 2}
    got = {r["domain"]: r["orgs"] for r in an.domain_hosting_changes(card.triplets).collect()}
    assert got == want


def test_feed_analyses(card, spark):
    import datetime as dt

    from hostlens.operators import reports as rep

    hits = card.hits.select("source", "ip", "family", "timestamp").collect()
    owner = {(r["source"], r["ip"]): r["org"] for r in card.owned.collect()}
    daily = defaultdict(set)
    for r in hits:
        o = owner.get((r["source"], r["ip"]))
        if o and r["timestamp"] is not None:
            daily[(o, r["source"], dt.date(1970, 1, 1) + dt.timedelta(days=r["timestamp"] // 86400))].add(r["ip"])
    got = {(r["org"], r["source"], r["day"]): r["ips"] for r in an.daily_feed_hits(rep.owned_hits(card.hits, card.owned)).collect()}
    assert got == {k: len(v) for k, v in daily.items()}

    owned_v4 = defaultdict(int)
    for r in card.union.collect():
        owned_v4[r["org"]] = sum(2 ** (32 - int(c.split("/")[1])) for c in r["cidrs"] if ":" not in c)
    listed = defaultdict(set)
    for (source, ip), o in owner.items():
        if ":" not in ip:
            listed[(o, source)].add(ip)
    want = {(o, s): (len(v), owned_v4[o]) for (o, s), v in listed.items() if owned_v4.get(o)}
    got = {(r["org"], r["source"]): (r["listed"], r["owned"]) for r in an.provider_abuse_rate(card.owned, card.union).collect()}
    assert got == want

    counts = card.ip_counts.collect()
    top = an.top_abused_providers(card.ip_counts, card.feed_names, 20).collect()
    for n in card.feed_names:
        ranked = sorted(((-r[f"{n}_ips"], r["org"]) for r in counts if r[f"{n}_ips"] > 0))[:20]
        assert [(r["rank"], r["org"]) for r in sorted(top, key=lambda r: r["rank"]) if r["source"] == n] == [
            (i + 1, o) for i, (_, o) in enumerate(ranked)
        ]


def test_country_capacity(card):
    meta = pre.provider_metadata(card.provider_rows).collect()
    want = defaultdict(lambda: [0, 0])
    for r in meta:
        for c, v in (r["country_hist"] or {}).items():
            want[c][0] += v or 0
            want[c][1] += 1
    got = {r["country"]: [r["addresses"], r["orgs"]] for r in an.org_country_capacity(pre.provider_metadata(card.provider_rows)).collect()}
    assert got == dict(want) and got


def _last_row_networks(card):
    rows = pre.attribution_prefixes(card.provider_rows).select("org", "org_ord", "cidr").collect()
    nets = defaultdict(list)
    ords = {}
    for r in rows:
        nets[r["org"]].append(ipaddress.ip_network(r["cidr"]))
        ords[r["org"]] = r["org_ord"]
    return nets, ords


def test_hotspots_and_disagreements(card):
    nets, ords = _last_row_networks(card)
    by_order = sorted(nets, key=lambda o: ords[o])

    def first_owner(a):
        return next((o for o in by_order if any(n.version == a.version and a in n for n in nets[o])), None)

    def longest_owner(a):
        cands = [(n.prefixlen, ords[o], o) for o in nets for n in nets[o] if n.version == a.version and a in n]
        return max(cands)[2] if cands else None

    listed = {r["ip"] for r in card.hits.select("ip").distinct().collect()}
    placed = defaultdict(set)
    for ip in listed:
        a = ipaddress.ip_address(ip)
        o = first_owner(a)
        if o:
            best = max((n for n in nets[o] if n.version == a.version and a in n), key=lambda n: n.prefixlen)
            placed[(o, str(best))].add(ip)
    addrs = card.hits.select("ip", "family", "hi", "lo").distinct()
    owned = card.attribute_words(addrs, "first").filter(F.col("org").isNotNull())
    got = {(r["org"], r["cidr"]): (r["listed"], r["density"]) for r in an.prefix_abuse_hotspots(owned, card.prefixes).collect()}
    want = {k: (len(v), len(v) / ipaddress.ip_network(k[1]).num_addresses) for k, v in placed.items()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) <= 1e-12 * max(1.0, want[k][1]) for k in want)

    pairs = Counter(r["ip"] for r in card.pairs.select("ip").collect())
    expect = {}
    for ip, n in pairs.items():
        a = ipaddress.ip_address(ip)
        d, f = longest_owner(a) or "UNKNOWN", first_owner(a) or "UNKNOWN"
        if d != f:
            expect[ip] = (d, f, n)
    per_ip = an.address_pair_counts(card.pairs)
    both = card.attribute_ips(card.attribute_ips(per_ip, "longest", out="dns_org"), "first", out="feed_org")
    got = {r["ip"]: (r["dns_org"], r["feed_org"], r["pairs"]) for r in an.attribution_disagreements(both).collect()}
    assert got == expect and expect


def test_capacity_exact_sums(card, spark):
    from decimal import Decimal

    from hostlens.operators import metrics as met

    orgs = card.orgs.collect()
    for include_ipv6 in (False, True):
        got = {r["Organization"]: r for r in met.address_capacity(card.orgs, include_ipv6).collect()}
        for r in orgs:
            seen = []
            for c in r["cidrs"]:
                if (include_ipv6 or ":" not in c) and c not in seen:
                    seen.append(c)
            total = sum(ipaddress.ip_network(c).num_addresses for c in seen)
            g = got[r["Organization"]]
            assert g["cidrs"] == seen and g["cidr_count"] == len(seen)
            if include_ipv6:
                want = Decimal(total) if total < 10**38 else None
                assert g["total_ips"] == want
            else:
                assert g["total_ips"] == total
            dens = 0.0 if not total or (include_ipv6 and total >= 10**38) else r["domaincount"] / total
            assert g["avg_domains_per_ip"] == pytest.approx(dens, rel=1e-12)


def test_domain_owner_map_first_triplet_wins(spark, data_dir):
    from hostlens import jobs

    folder = f"{data_dir}/sf0.001"
    card = Scorecard.from_folder(spark, folder, threshold=1)
    want = {}
    for r in sorted(card.triplets.collect(), key=lambda r: (r["src_file"], r["line_id"], r["pos"])):
        want.setdefault(r["domain"], r["org"])
    got = {r["domain"]: r["org"] for r in jobs.domain_owner_map(spark, folder).collect()}
    assert got == want and want


def test_feed_lines_are_used_or_quarantined(card):
    from hostlens.sources import feeds as fd

    q = fd.quarantine_feed_lines(card.feed_lines, card.feed_entries).collect()
    quarantined = {(r["source"], r["line_id"]) for r in q}
    used = {(r["source"], r["line_id"]) for r in card.hits.select("source", "line_id").distinct().collect()}
    assert not quarantined & used
    assert {r["reason"] for r in q} <= {"no_record", "no_valid_address"}
    for r in q:
        t = r["line"].strip()
        assert t and not t.startswith(("#", ";", "//"))

"""What jobs write for other tools, read back; a second run replaces the first. Expected values are worked out by hand."""

from __future__ import annotations

import pytest
from builders import config_table, dns_table, feed_table, pair_table, provider_table, suffix_table

from hostlens import jobs
from hostlens.plans.sizing import outputs_folder
from hostlens.sources.reports import read_report

PROVIDERS = '''"Organization"|"Ranges"|"Size"
"Alder"|"['10.0.0.0/16', '10.0.128.0/17']"|"65536"
Birch|10.0.1.7/24 junk 10.0.0.0/40|256
Cedar|2001:db8::/32|'''

DNS = """{"rrname":"www.example.com.","rdata":["10.0.0.5"," 010.0.0.5","10.0.1.5","2001:DB8:0::1"]}
{"rrname":"example.net.","rdata":["10.0.0.5","198.51.100.1","0x0a000001","10.1"]}
{"rrname":"","rdata":["10.0.0.5"]}
not json"""

FEEDS = {
    ("phish_domains_csv", "feeds/phishdomains/p.csv"): "domain,ip,first_seen\nShop.Example.com.,10.0.0.5,2026-06-01\nshop.example.com,10.0.0.9,\nother.org,10.0.1.5,\nfar.org,203.0.113.1,",
    ("blocklist_de", "feeds/blocklist/b.txt"): "10.0.0.5\n10.0.0.6\n# made-up comment",
    ("phishtank_json_ip", "feeds/phishtank/broken.json"): "<html>\n<body>\n\n</html>",
}
CONFIG = [("phish_domains_csv", "feeds/phishdomains/*.csv", True), ("blocklist_de", "feeds/blocklist/*.txt", False), ("phishtank_json_ip", "feeds/phishtank/*", False)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    tables = {
        "dns_lines": dns_table(spark, DNS, "sensor/a.json.gz").unionByName(dns_table(spark, DNS.split("\n")[1], "sensor/b.json.gz", 50)),
        "provider_lines": provider_table(spark, {"providers/main.psv": PROVIDERS}),
        "feed_lines": feed_table(spark, FEEDS),
        "feed_config": config_table(spark, CONFIG),
        "suffix_lines": suffix_table(spark),
        "pair_lines": pair_table(spark, "a.com|10.0.0.1\n\na.com | 10.0.1.1\nb.com|8.8.8.8\nb.com|1.2\nno pipe"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def twice(spark, folder, job):
    """The result of the second of two runs, which must equal the first."""
    first = rows(job(spark, folder))
    second = job(spark, folder)
    assert rows(second) == first
    return second


def test_pairs_and_quality_by_source_file(spark, folder):
    found = twice(spark, folder, jobs.extract_domain_ip_pairs)
    out = outputs_folder(spark, "pairs", folder)
    lines = spark.read.text(f"{out}/pairs")
    assert rows(lines.select("out_file", "value")) == sorted(
        [("2lds_a.json.gz", f"{r.domain}|{r.ip}") for r in found.where("src_file like '%a.json.gz'").collect()]
        + [("2lds_b.json.gz", "example.net|10.0.0.5"), ("2lds_b.json.gz", "example.net|198.51.100.1")]
    )
    quality = read_report(spark, f"{out}/quality", schema="lines int, written int, errors int").select("src_file", "lines", "written", "errors")
    assert rows(quality) == [("sensor/a.json.gz", 4, 4, 1), ("sensor/b.json.gz", 1, 2, 0)]


def test_triplets_by_source_file(spark, folder):
    twice(spark, folder, jobs.attribute_longest_prefix)
    out = outputs_folder(spark, "triplets", folder)
    assert rows(spark.read.text(f"{out}/triplets").where("out_file = 'enriched_b.json'").select("value")) == [
        ("example.net | 10.0.0.5 | Alder",), ("example.net | 198.51.100.1 | UNKNOWN",)
    ]
    assert rows(read_report(spark, f"{out}/quality")) == [("sensor/a.json.gz", "4", "1"), ("sensor/b.json.gz", "2", "1")]


def test_saved_pairs_are_attributed_and_counted(spark, folder):
    assert rows(twice(spark, folder, jobs.enrich_saved_pairs).select("domain", "org")) == [("a.com", "Alder"), ("a.com", "Birch"), ("b.com", "UNKNOWN")]
    out = outputs_folder(spark, "saved-triplets", folder)
    assert spark.read.text(f"{out}/triplets").count() == 3
    want = ("work/step1/2lds_a.txt.gz", 6, 3, 1, 1)
    assert rows(jobs.enrich_quality_report(spark, folder)) == [want]
    assert rows(read_report(spark, f"{out}/quality")) == [tuple(map(str, want))]


def test_each_step_writes_its_report(spark, folder):
    steps = {"orgs": jobs.orgs_over_threshold, "capacity": jobs.address_capacity, "abuse": jobs.abuse_report, "merged": jobs.merge_reports}
    for name, job in steps.items():
        report = job(spark, folder)
        schema = ", ".join(f"{c} {kind}" for c, kind in report.dtypes)
        back = read_report(spark, f"{outputs_folder(spark, 'reports', folder)}/{name}", "|" if name == "orgs" else ",", schema=schema)
        assert rows(back) == rows(report) and back.columns == report.columns
    written = jobs.write_report_csv(spark, folder).collect()
    assert [(r.report, r.rows) for r in written] == [("orgs", 3), ("capacity", 3), ("abuse", 3), ("merged", 3)]
    assert [read_report(spark, r.path, r.sep).count() for r in written] == [3, 3, 3, 3]


def test_scorecard_writes_all_outputs(spark, folder):
    report = twice(spark, folder, jobs.provider_scorecard)
    out = outputs_folder(spark, "scorecard", folder)
    assert read_report(spark, f"{out}/reports/merged").count() == report.count() == 3
    assert spark.read.text(f"{out}/stage_text/pairs").count() == spark.read.text(f"{out}/stage_text/triplets").count() == 6
    assert read_report(spark, f"{out}/extract_quality").count() == 2


def test_stage_text_names_and_lines(spark, folder):
    lines = rows(jobs.write_stage_text(spark, folder))
    assert len(lines) == 12
    assert lines[-1] == ("enriched_b.json", "example.net | 198.51.100.1 | UNKNOWN") and ("2lds_b.json.gz", "example.net|10.0.0.5") in lines


def test_listed_domains_and_totals_per_provider(spark, folder):
    assert rows(jobs.feed_domain_counts(spark, folder)) == [("Alder", 2)]
    # Alder is listed first, so 10.0.1.5 counts for it too; 10.0.0.5 is on two feeds, one domain in two spellings.
    assert rows(jobs.seen_totals(spark, folder)) == [("Alder", 4, 2)]
    # DNS shows example.com and example.net first on an address of Alder.
    assert rows(jobs.listed_domains_by_provider(spark, folder)) == [("Alder", 1, 2, 0.5)]


def test_addresses_keep_their_position(spark, folder):
    found = jobs.normalize_ips(spark, folder).where("line_id < 50")
    assert rows(found) == [
        (1, 0, "10.0.0.5", 4, 0, 0x0A000005), (1, 2, "10.0.1.5", 4, 0, 0x0A000105), (1, 3, "2001:db8::1", 6, 0x20010DB800000000, 1),
        (2, 0, "10.0.0.5", 4, 0, 0x0A000005), (2, 1, "198.51.100.1", 4, 0, 0xC6336401), (3, 0, "10.0.0.5", 4, 0, 0x0A000005),
    ]


def test_what_was_left_out_is_written(spark, folder):
    prefixes = twice(spark, folder, jobs.explode_prefixes)
    assert rows(prefixes.select("org", "cidr")) == [("Alder", "10.0.0.0/16"), ("Alder", "10.0.128.0/17"), ("Birch", "10.0.1.0/24"), ("Cedar", "2001:db8::/32")]
    dropped = read_report(spark, f"{outputs_folder(spark, 'prefixes', folder)}/dropped_entries")
    assert rows(dropped.select("org", "entry")) == [("Birch", "10.0.0.0/40"), ("Birch", "junk")]

    assert rows(twice(spark, folder, jobs.quarantine_dns_lines)) == rows(spark.read.parquet(f"{outputs_folder(spark, 'quarantine', folder)}/dns_lines"))
    assert jobs.union_feeds(spark, folder).where("source = 'phishtank_json_ip'").count() == 0
    unread = read_report(spark, f"{outputs_folder(spark, 'feeds', folder)}/files_without_records")
    assert rows(unread.select("src_file", "lines")) == [("feeds/phishtank/broken.json", "3")]


def test_records_are_numbered_within_long_files(spark, folder):
    from hostlens.sources import feeds as fd

    text = "\n".join(f"10.{k >> 16}.{k >> 8 & 255}.{k & 255}" if k % 7 else "# none" for k in range(25_000))
    lines = feed_table(spark, {("blocklist_de", "feeds/blocklist/x.txt"): text})
    found = fd.record_positions(fd.feed_records(lines, fd.configured_feeds(config_table(spark, CONFIG[1:2]))))
    numbers = [r.record_no for r in found.orderBy("line_id").select("record_no").collect()]
    assert numbers == list(range(1, len(numbers) + 1)) and len(numbers) == 21_428

"""Restarts from saved text files: what was saved comes back unchanged, and edited cells are understood."""

from __future__ import annotations

import pytest
from builders import provider_table

from hostlens.operators.reports import merge_reports
from hostlens.plans.restart import capacity_from_orgs, capacity_from_triplets, merge_saved_reports
from hostlens.sinks.reports import write_report
from hostlens.sinks.stage import triplet_lines, write_text
from hostlens.sources.reports import read_report

# Names that readers like to take for missing values, separators or comments.
NAMES = ["NA", "None", "null", "nan", "a,b", "x|y", 'the "best" host', '"', "'q'", "# one", "Zürich 東京", " padded ", "back\\slash\\", "two\nlines", "tab\t"]


def test_reports_come_back_unchanged(spark, tmp_path):
    rows = [(name, k, k / 3, None if k == 2 else [f"10.{k}.0.0/16"] * (k % 3)) for k, name in enumerate(NAMES)]
    schema = "Organization string, domaincount bigint, avg_domains_per_ip double, cidrs array<string>"
    for sep in ",|":
        write_report(spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "r"), sep)
        back = read_report(spark, str(tmp_path / "r"), sep, schema=schema)
        assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_missing_columns_and_wrong_cells_fail(spark, tmp_path):
    write_report(spark.createDataFrame([("A", "few")], "org string, domaincount string"), str(tmp_path))
    with pytest.raises(ValueError, match="Organization"):
        read_report(spark, str(tmp_path), required=("Organization",))
    with pytest.raises(Exception, match="few"):
        read_report(spark, str(tmp_path), schema="domaincount bigint").collect()


def test_merge_equals_merging_the_tables(spark, tmp_path):
    capacity = spark.createDataFrame(
        [(n, k, 1, 256, k / 256, ["10.0.0.0/24"]) for k, n in enumerate(NAMES)] + [("idle", 0, 0, 0, 0.0, [])],
        "Organization string, domaincount bigint, cidr_count bigint, total_ips bigint, avg_domains_per_ip double, cidrs array<string>",
    )
    abuse = capacity.selectExpr(
        "Organization as hoster", "domaincount * 7 as some_feed_ips", "domaincount", "cidr_count", "total_ips", "avg_domains_per_ip", "cidrs"
    )
    write_report(capacity, str(tmp_path / "capacity"))
    write_report(abuse, str(tmp_path / "abuse"))
    want = merge_reports(capacity, abuse)
    for _ in range(2):  # the second run replaces the report of the first
        got = merge_saved_reports(spark, str(tmp_path / "capacity"), str(tmp_path / "abuse"), str(tmp_path / "out"))
        assert got.dtypes == want.dtypes and got.collect() == want.collect()
        assert read_report(spark, str(tmp_path / "out/merged")).count() == len(NAMES) + 1
    write_report(abuse.withColumnRenamed("hoster", "who"), str(tmp_path / "abuse"))
    with pytest.raises(ValueError, match="hoster"):
        merge_saved_reports(spark, str(tmp_path / "capacity"), str(tmp_path / "abuse"), str(tmp_path / "out"))


def test_capacity_of_an_edited_report(spark, tmp_path):
    text = """domaincount|Organization|cidrs|note
65536.0|A|"['10.0.0.7/24', '10.0.0.0/24', '2001:db8::/32']"|x
 12 |A|10.1.0.0/255.255.0.0 10.2.0.1|
about 5|null||
|"x|y"|see 10.3.0.0/31, nothing else|
"""
    (tmp_path / "orgs.csv").write_text(text)
    got = capacity_from_orgs(spark, str(tmp_path / "orgs.csv"), str(tmp_path / "out"))
    assert [tuple(r) for r in got.collect()] == [
        ("A", 65536, 1, 256, 256.0, ["10.0.0.0/24"]),
        ("A", 12, 2, 65537, 12 / 65537, ["10.1.0.0/16", "10.2.0.1/32"]),
        ("null", 0, 0, 0, 0.0, []),
        ("x|y", 0, 1, 2, 0.0, ["10.3.0.0/31"]),
    ]
    assert read_report(spark, str(tmp_path / "out/capacity")).count() == 4


def test_triplets_count_after_reloading(spark, tmp_path):
    rows = [("s/a.gz", "d.com", "10.0.0.1", "A|B"), ("s/a.gz", "d.com", "10.0.0.1", "A|B"), ("s/b.gz", "e.com", "10.9.0.1", "UNKNOWN"), ("s/b.gz", "", "10.0.0.2", "A|B")]
    triplets = spark.createDataFrame(rows, "src_file string, domain string, ip string, org string")
    lines = write_text(triplet_lines(triplets), str(tmp_path / "t")).unionByName(spark.createDataFrame([("x", "no org | 10.0.0.1"), ("x", "")], "out_file string, line string"))
    providers = provider_table(spark, {"p.csv": 'org,cidrs\n"A|B","10.0.0.0/24, 10.0.0.0/25"'})
    got = capacity_from_triplets(lines, providers, str(tmp_path / "out"))
    assert [tuple(r) for r in got.collect()] == [("A|B", 2, 2, 384, 2 / 384, ["10.0.0.0/24", "10.0.0.0/25"]), ("UNKNOWN", 1, 0, 0, 0.0, [])]
    assert read_report(spark, str(tmp_path / "out/orgs"), "|").count() == 2

"""Physical plan checks: filters reach the scan, joins are hash joins, and
no Python evaluation appears in the jobs."""

from __future__ import annotations

import pytest

from hostlens.functions.times import iso_epoch_seconds
from hostlens.operators import domains as dom
from hostlens.plans.scorecard import Scorecard
from hostlens.sources import feeds as fd
from hostlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def card(spark, data_dir):
    return Scorecard.from_folder(spark, f"{data_dir}/sf0.001", threshold=1)


def test_feed_file_selection_reaches_the_scan(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "feed_lines")
    plan = _plan(fd.read_feed(lines, "blocklist_de"))
    assert "StringStartsWith(src_file,feeds/blocklist/)" in plan


def test_dns_extraction_plan(card):
    plan = _plan(dom.classify_dns_lines(card.dns_lines, card.rules))
    assert "BroadcastHashJoin" in plan
    for bad in ("NestedLoop", "CartesianProduct", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
        assert bad not in plan


def test_each_dns_field_is_taken_from_the_record_once(card):
    plan = _plan(dom.classify_dns_lines(card.dns_lines, card.rules))
    assert (plan.count("$.rrname"), plan.count("$.time_last")) == (1, 1)


def test_event_times_stay_small_enough_to_compile(spark):
    times = spark.range(1).selectExpr("cast(id as string) as t").select(iso_epoch_seconds("t"))
    assert len(times._jdf.queryExecution().analyzed().toString()) < 10_000


def test_usual_event_times_are_read_without_a_format(spark):
    texts = ["2024-01-01T12:00:00Z", "2024-01-01 12:00:00", "2024-01-01T12:00:00+00:00", "2024-01-01T12:00:00+02:00", "2024-02-30T12:00:00Z", None]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_epoch_seconds("t").alias("s"))
    assert "as timestamp)" in times._jdf.queryExecution().analyzed().toString().lower()
    assert [r.s for r in times.collect()] == [1704110400, 1704110400, 1704110400, 1704103200, None, None]


def test_pairs_come_from_the_saved_lines(spark, tmp_path):
    # Made-up record.
    record = '{"rrname": "a.b.com.", "rdata": ["10.0.0.1", "10.0.0.2"], "time_last": 5}'
    dns = spark.createDataFrame([(1, "s", 1, record)], "line_id long, src_file string, line_no long, line string").selectExpr("*", "timestamp_seconds(9) as loaded_at")
    suffixes = spark.createDataFrame([(1, "com")], "line_no long, line string")
    found = Scorecard(dns, None, None, None, suffixes, work_dir=str(tmp_path)).pairs
    assert sorted((r.domain, r.pos, r.ip, r.time_last) for r in found.collect()) == [("b.com", 0, "10.0.0.1", 5), ("b.com", 1, "10.0.0.2", 5)]
    assert {f.name for f in tmp_path.glob("*/*")} == {"suffix_rules", "classified"}


def test_step_plans_have_no_python_or_nested_loops(card):
    from hostlens.operators import metrics as met
    from hostlens.operators import reports as rep
    from hostlens.operators.attribution import attribute

    steps = {
        "triplets": attribute(met.with_ipv4_words(card.pairs), card.longest_owners, rule="longest"),
        "owned": rep.attribute_first_listed(card.hits, card.first_owners),
        "records": fd.record_addresses(card.feed_records_table),
        "shared": rep.shared_hosting_counts(card.pairs, card.owned),
        "counts": rep.feed_ip_counts(card.owned, card.feed_names),
        "merged": rep.merge_reports(card.capacity, card.abuse),
    }
    for name, df in steps.items():
        plan = _plan(df)
        for bad in ("NestedLoop", "CartesianProduct", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"):
            assert bad not in plan, name
    assert "BroadcastHashJoin" in _plan(steps["triplets"]) and "Exchange hashpartitioning" not in _plan(steps["triplets"])


def test_lines_are_not_parsed_again_to_find_json_documents(spark):
    from hostlens.sources.feeds import flatten_json_dumps

    lines = spark.createDataFrame([("a", 1, 1, 1, '{"ip": "10.0.0.1"}')], "src_file string, fetched_at long, line_id long, line_no long, line string")
    flat = flatten_json_dumps(lines, ("ip",))
    assert "min_by" not in flat._jdf.queryExecution().optimizedPlan().toString()
    assert flat.count() == 1


def test_names_are_not_split_for_each_suffix_length(spark):
    from hostlens.operators.domains import with_registrable_domain

    rules = spark.createDataFrame([("uk", "plain"), ("co.uk", "plain")], "suffix string, kind string")
    hosts = spark.createDataFrame([("a.b.co.uk",), ("co.uk",), ("b.uk",), ("",), (None,)], "host string")
    found = with_registrable_domain(hosts, "host", rules)
    assert "split(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.host: r.domain for r in found.collect()} == {"a.b.co.uk": "b.co.uk", "co.uk": None, "b.uk": "b.uk", "": None, None: None}


def test_an_address_is_trimmed_once(spark):
    from hostlens.functions.addresses import parse_ip

    parsed = spark.createDataFrame([(" 10.0.0.1\t",), ("::1",), ("x",)], "c string").select(parse_ip("c").alias("a"))
    assert parsed._jdf.queryExecution().analyzed().toString().count("trim(") == 1
    assert [r.a and (r.a.ip, r.a.lo) for r in parsed.collect()] == [("10.0.0.1", 10 * 2**24 + 1), ("::1", 1), None]


def test_dated_provider_rows_are_parsed_by_all_cores(spark, data_dir):
    from hostlens.plans.history import ScorecardHistory

    rows = ScorecardHistory.from_folder(spark, f"{data_dir}/sf0.001").provider_rows
    assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism

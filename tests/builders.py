"""Builders of the raw line tables from small in-test text."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2026, 6, 1)


def dns_table(spark, text: str, src_file: str = "sensor01/dnsdb-01.json.gz", first_id: int = 1):
    rows = [
        (first_id + i, src_file, i + 1, line, T0 + dt.timedelta(minutes=i))
        for i, line in enumerate(text.split("\n"))
    ]
    return spark.createDataFrame(rows, "line_id bigint, src_file string, line_no bigint, line string, loaded_at timestamp")


def provider_table(spark, files: dict):
    rows, rid = [], 0
    for name, text in files.items():
        for line in text.split("\n"):
            rid += 1
            rows.append((rid, name, line))
    return spark.createDataFrame(rows, "row_id bigint, src_file string, line string")


def feed_table(spark, files: dict, fetched=T0, first_id: int = 1):
    """``files`` maps ``(feed, src_file)`` to the file text."""
    rows, lid = [], first_id
    for (feed, name), text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((lid, feed, name, i + 1, line, fetched))
            lid += 1
    return spark.createDataFrame(
        rows, "line_id bigint, feed string, src_file string, line_no bigint, line string, fetched_at timestamp"
    )


def config_table(spark, entries):
    """``entries``: ``(name, path, count_domains)`` in order."""
    rows = [(i + 1, n, p, c) for i, (n, p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "entry_no int, name string, path string, count_domains boolean")


# The small rule set used throughout the tests (private github.io, a
# wildcard and an exception rule).
RULES_TEXT = "\n".join(
    [
        "// test rules",
        "com",
        "net",
        "org",
        "uk",
        "co.uk",
        "io",
        "*.ck",
        "!www.ck",
        "// ===BEGIN PRIVATE DOMAINS===",
        "github.io",
        "// ===END PRIVATE DOMAINS===",
    ]
)


def suffix_table(spark, text: str = RULES_TEXT):
    rows = [(i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_no int, line string")


def pair_table(spark, text: str, src_file: str = "work/step1/2lds_a.txt.gz"):
    rows = [(i + 1, src_file, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_id bigint, src_file string, line_no bigint, line string")

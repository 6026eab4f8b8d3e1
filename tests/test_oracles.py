"""Readers compared with their SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from hostlens.sources.stage import READ_STAGE_PAIRS_SQL, read_stage_pairs
from hostlens.sources.suffixes import READ_SUFFIX_RULES_SQL, read_suffix_rules
from hostlens.sources.tables import read_table

CASES = [
    ("pair_lines", read_stage_pairs, READ_STAGE_PAIRS_SQL),
    ("suffix_lines", read_suffix_rules, READ_SUFFIX_RULES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("table,job,sql", CASES)
def test_matches_sql(spark, data_dir, sf, table, job, sql):
    folder = f"{data_dir}/{sf}"
    df = job(read_table(spark, folder, table))
    got = sorted(tuple(r) for r in df.collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    rel = con.execute(sql)
    assert [d[0] for d in rel.description] == df.columns
    want = sorted(tuple(r) for r in rel.fetchall())
    assert got == want and want

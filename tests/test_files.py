"""Original files: names, splits, compression and damaged bytes."""

from __future__ import annotations

import gzip

import pytest
from builders import config_table, suffix_table

from hostlens.plans.scorecard import Scorecard
from hostlens.sources.files import matching_files, number_lines, read_lines


@pytest.fixture
def folder(tmp_path):
    for name in ("feeds/x/a.txt", "feeds/x/b.csv", "feeds/x/_tmp", "feeds/x/in/c.txt", "feeds/y/d+1 %41[é].txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("one\n")
    return tmp_path


def test_a_path_is_a_file_a_folder_or_a_pattern(spark, folder):
    def found(path):
        return matching_files(spark, str(folder), path)

    assert found("feeds/x") == found("feeds/x/") == found("feeds/x/*") == ["feeds/x/a.txt", "feeds/x/b.csv"]
    assert found("feeds/x/a.txt") == found("feeds/?/a.tx[st]") == ["feeds/x/a.txt"]
    assert found("feeds/*/*.txt") == ["feeds/x/a.txt", "feeds/y/d+1 %41[é].txt"]
    assert found("feeds/z") == found("feeds/z/*") == []


def test_lines_are_numbered_over_splits_and_odd_names(spark, folder, tmp_path):
    lines = [f"line {k} " + "x" * (k % 50) for k in range(3000)]
    (folder / "big.txt").write_text("\n".join(lines))
    with gzip.open(folder / "big.txt.gz", "wt") as f:
        f.write("\r\n".join(lines) + "\n")
    (folder / "bad.txt").write_bytes(b"ok\n\n\xff{\xe9}\nend\n")
    with_damage = gzip.compress("\n".join(lines).encode())
    (folder / "cut.gz").write_bytes(with_damage[: len(with_damage) // 2])
    names = ["big.txt", "big.txt.gz", "bad.txt", "cut.gz", "feeds/y/d+1 %41[é].txt"]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = number_lines(read_lines(spark, str(folder), names), str(tmp_path / "saved")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {name: [r.line for r in sorted(found, key=lambda r: r.line_no) if r.src_file == name] for name in names}
    assert by_file["big.txt"] == by_file["big.txt.gz"] == lines
    assert by_file["bad.txt"] == ["ok", "", "�{�}", "end"]
    assert by_file["cut.gz"] == lines[: len(by_file["cut.gz"])]
    assert by_file[names[-1]] == ["one"]
    assert len({r.line_id for r in found}) == len(found)


def test_gzipped_and_plain_copies_give_the_same_scorecard(spark, tmp_path):
    texts = {
        "dns/a.json": '{"rrname":"www.example.com.","rdata":["10.0.0.5","10.0.1.5"]}\n{"rrname":"b.org","rdata":"192.0.2.1"}\n',
        "providers/z.psv": "Organization|Ranges\nAlder|10.0.0.0/16\n",
        "providers/a.psv": "Organization|Ranges\nBirch|10.0.0.0/16\n",
        "feeds/bl/one.txt": "10.0.0.5\n10.0.0.6\n",
        "feeds/bl/two.txt": "10.0.0.5\n; comment\n10.0.7.7\n",
        "feeds/shadow/s.csv": "time,ip\n2026-06-01,10.0.1.5\n",
    }
    config = config_table(spark, [("blocklist_de", "feeds/bl", False), ("shadowserver_csv_ip", "feeds/shadow/*.cs[v]*", False), ("blocklist_de", "none/*", False)])
    results = []
    for packed in (False, True):
        root = tmp_path / f"packed-{packed}"
        for name, text in texts.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / (name + ".gz" * packed)).write_bytes(gzip.compress(text.encode()) if packed else text.encode())
        end = ".gz" * packed
        card = Scorecard.from_files(spark, str(root), ["dns"], [f"providers/z.psv{end}", f"providers/a.psv{end}"], config, suffix_table(spark))
        assert [r.files for r in card.feed_files.collect()] == [2, 1, 0]
        results.append([tuple(r) for r in card.merged.collect()])
    assert results[0] == results[1]
    # Of two orgs with the same prefix the later one hosts a domain, the first one answers for abuse.
    by_org = {r[0]: r for r in results[0]}
    assert by_org["Birch"][1] == 2 and by_org["UNKNOWN"][1] == 1

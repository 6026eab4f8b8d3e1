"""Address and prefix parsing against Python's ``ipaddress`` module."""

from __future__ import annotations

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostlens.functions.addresses import parse_cidr, parse_ip


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _expected(text: str):
    try:
        a = ipaddress.ip_address(text.strip())
    except ValueError:
        return None
    if "%" in text:
        return None
    v = int(a)
    if a.version == 4:
        return (str(a), 4, 0, v)
    return (str(a), 6, _signed(v >> 64), _signed(v & ((1 << 64) - 1)))


def _parse_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", parse_ip(F.col("s")).alias("a")).orderBy("i").collect()
    return [None if r["a"] is None else (r["a"]["ip"], r["a"]["family"], r["a"]["hi"], r["a"]["lo"]) for r in rows]


v4 = st.tuples(*[st.integers(0, 255)] * 4).map(lambda t: ".".join(map(str, t)))
v6 = st.integers(0, (1 << 128) - 1).map(lambda v: ipaddress.IPv6Address(v))
v6_text = st.one_of(
    v6.map(str),
    v6.map(lambda a: a.exploded),
    v6.map(lambda a: a.exploded.upper()),
    st.integers(0, (1 << 32) - 1).map(lambda v: str(ipaddress.IPv6Address((0xFFFF << 32) | v))),
    st.integers(0, 0xFFFF).map(lambda v: f"2001:db8::{v:x}"),
    st.integers(0, 0xFFFF).map(lambda v: f"{v:x}::"),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(v4, v6_text), min_size=150, max_size=150))
def test_valid_addresses_match_ipaddress(spark, texts):
    assert _parse_all(spark, texts) == [_expected(t) for t in texts]


def test_strict_ipv4_rejects_other_forms(spark):
    bad = ["10.1", "0x7f.1", "10 mail.example.com.", "1.2.3.256", "010.0.0.1", "1.2.3", "1.2.3.4.5", "", " ", "fe80::1%eth0"]
    assert _parse_all(spark, bad) == [None] * len(bad)


def test_padding_is_stripped_only_when_allowed(spark):
    df = spark.createDataFrame([("010.000.000.005",), (" 10.0.0.5 ",)], "s string")
    got = df.select(parse_ip(F.col("s"), True)["ip"].alias("a"), parse_ip(F.col("s"))["ip"].alias("b")).collect()
    assert [tuple(r) for r in got] == [("10.0.0.5", None), ("10.0.0.5", "10.0.0.5")]


def test_ipv6_canonical_text(spark):
    texts = ["2001:0DB8:0:0:0:0:0:1", "2001:db8:0:0:1:0:0:1", "::", "::1", "1::", "2001:db8::", "::ffff:1.2.3.4"]
    got = [r[0] if r else None for r in _parse_all(spark, texts)]
    assert got == [str(ipaddress.ip_address(t)) for t in texts]


def _cidrs(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return [r["c"] for r in df.select("i", parse_cidr(F.col("s"))["cidr"].alias("c")).orderBy("i").collect()]


def test_prefix_forms(spark):
    assert _cidrs(spark, ["10.0.0.7/24", "10.0.0.7", "10.0.0.0/255.255.255.0", "10.0.0.0/33", "10.0.0.0/255.0.255.0"]) == [
        "10.0.0.0/24", "10.0.0.7/32", "10.0.0.0/24", None, None,
    ]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, (1 << 128) - 1), st.integers(0, 128), st.booleans()), min_size=120, max_size=120))
def test_prefixes_match_ipaddress(spark, items):
    texts, want = [], []
    for value, plen, is_v4 in items:
        if is_v4:
            value, plen = value & 0xFFFFFFFF, plen % 33
            addr = ipaddress.IPv4Address(value)
        else:
            addr = ipaddress.IPv6Address(value)
        texts.append(f"{addr}/{plen}")
        want.append(str(ipaddress.ip_network(f"{addr}/{plen}", strict=False)))
    assert _cidrs(spark, texts) == want

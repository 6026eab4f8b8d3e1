"""How many addresses providers really hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.analysis import containing_candidates, prefix_nesting


def effective_address_space(prefixes: DataFrame) -> DataFrame:
    """``org, listed_ips, effective_ips`` per org with an IPv4 prefix.

    ``prefixes`` has ``org, org_ord, cidr, family, plen, hi, lo``. ``listed_ips``
    counts the addresses inside any prefix of the org, ``effective_ips`` those for
    which no other org has a more specific prefix; of several orgs with the same
    prefix the last listed has it.

    Prefixes either nest or are disjoint. So a set of them covers as many addresses
    as its outermost ones hold, and a prefix is left with its size minus that of
    the prefixes directly inside it."""
    size = F.expr("shiftleft(1L, 32 - plen)")
    ipv4 = prefixes.where("family = 4")
    own = ipv4.select("org", "cidr", "family", "plen", "hi", "lo").distinct()
    outer = own.select(F.col("org").alias("c_org"), F.col("plen").alias("o_plen"), F.col("lo").alias("o_lo"))
    wider = containing_candidates(own, own, strict=True, max_len="plen")
    inside = wider.join(outer, _all_equal(org="c_org", c_plen="o_plen", c_lo="o_lo"), "left_semi").select("org", "cidr").distinct()
    listed = own.join(inside, ["org", "cidr"], "left_anti").groupBy("org").agg(F.sum(size).alias("listed_ips"))

    owners = ipv4.groupBy("cidr", "plen").agg(F.max_by("org", "org_ord").alias("org"))
    nested = prefix_nesting(ipv4).where("parent is not null").join(owners.select("cidr", size.alias("size")), "cidr")
    taken = nested.groupBy(F.col("parent").alias("cidr")).agg(F.sum("size").alias("taken"))
    left = owners.join(taken, "cidr", "left").withColumn("left", size - F.coalesce("taken", F.lit(0)))
    effective = left.groupBy("org").agg(F.sum("left").alias("effective_ips"))
    return listed.join(effective, "org", "left").select("org", "listed_ips", F.coalesce("effective_ips", F.lit(0)).alias("effective_ips"))


def _all_equal(**columns: str) -> Column:
    pairs = [F.col(a) == F.col(b) for a, b in columns.items()]
    return pairs[0] & pairs[1] & pairs[2]

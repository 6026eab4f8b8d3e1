"""Attributing addresses to providers: range joins written as equi-joins.

An address belongs to a prefix when ``address & mask(plen) == network``.
Spark has no range join, and a ``BETWEEN`` join against the prefix table
would be a nested loop (addresses x prefixes).  Instead every prefix length
in use becomes one equi-join on the masked address words:

* **Broadcast plan** (prefix table within the size limit): the input is
  left-joined once per ``(family, plen)`` in use to the prefixes of that
  length.  Each join is a map-side hash probe, so attribution is a narrow
  transformation: no shuffle, input order and duplicates preserved, and hot
  addresses or hot providers cause no skew.
* **Shuffle plan** (larger prefix tables): distinct addresses are expanded
  to their masked networks (one row per length in use), equi-joined to the
  prefixes, reduced to one owner per address, and joined back.

Two ownership rules exist:

* ``longest`` -- the most specific containing prefix wins; when several
  orgs list that same prefix, the org whose first row is latest wins.
* ``first`` -- the org that appears first in file order with *any*
  containing prefix wins, however broad.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.addresses import masks
from hostlens.plans.sizing import BROADCAST_ROW_LIMIT, is_small

UNKNOWN = "UNKNOWN"


def prefix_owners(prefixes: DataFrame, rule: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One owner per distinct prefix (and ``by`` columns) under ``rule``:
    ``family, plen, hi, lo, org, org_ord``."""
    keys = [*by, "family", "plen", "hi", "lo"]
    if rule == "longest":
        agg = [F.max_by("org", "org_ord").alias("org"), F.max("org_ord").alias("org_ord")]
    elif rule == "first":
        agg = [F.min_by("org", "org_ord").alias("org"), F.min("org_ord").alias("org_ord")]
    else:
        raise ValueError(f"unknown attribution rule: {rule}")
    return prefixes.groupBy(*keys).agg(*agg)


def _lengths(owners: DataFrame) -> list[tuple[int, int]]:
    # At most 33 IPv4 and 129 IPv6 lengths exist, so this list is bounded.
    rows = owners.select("family", "plen").distinct().collect()
    return sorted(((int(r["family"]), int(r["plen"])) for r in rows), key=lambda x: (-x[1], x[0]))


@dataclass(frozen=True)
class Owners:
    """One owner per distinct prefix under a rule, ready for joins: the
    owner table, the (family, length) pairs in use and whether the table
    fits the broadcast limit.  Build it once with :func:`prepare_owners`
    and pass it to every :func:`attribute` call of a run.  Rows only belong to
    prefixes with the same values in the ``by`` columns, such as a date."""

    table: DataFrame
    rule: str
    lengths: tuple
    small: bool
    by: tuple[str, ...] = ()


def prepare_owners(
    prefixes: DataFrame,
    rule: str,
    path: str | None = None,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    by: tuple[str, ...] = (),
) -> Owners:
    """Aggregate ``prefixes`` to one owner per prefix under ``rule``; when
    ``path`` is given the table is saved there and read back, so the many
    joins that use it scan a small file instead of re-aggregating."""
    table = prefix_owners(prefixes, rule, by)
    if path is not None:
        table.write.mode("overwrite").parquet(path)
        table = prefixes.sparkSession.read.parquet(path)
    return Owners(table, rule, tuple(_lengths(table)), is_small(table, broadcast_limit), by)


def _masked(col: Column, mask: int) -> Column:
    return col.bitwiseAND(F.lit(mask).cast("bigint"))


def attribute(
    df: DataFrame,
    prefixes: DataFrame | Owners,
    rule: str = "longest",
    family: str = "family",
    hi: str = "hi",
    lo: str = "lo",
    out: str = "org",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add ``out`` (owning org or null) and ``out + '_ord'`` to every row of
    ``df``, whose address is given by the ``family``/``hi``/``lo`` columns.

    ``prefixes`` is a prefix table (``org, org_ord, family, plen, hi, lo``)
    or an :class:`Owners` prepared for ``rule``.  Rows are neither dropped
    nor duplicated."""
    if isinstance(prefixes, Owners):
        if prefixes.rule != rule:
            raise ValueError(f"owners were prepared for rule {prefixes.rule!r}, not {rule!r}")
        owners = prefixes
    else:
        owners = prepare_owners(prefixes, rule, broadcast_limit=broadcast_limit)
    lengths = list(owners.lengths)
    if not lengths:
        return df.withColumn(out, F.lit(None).cast("string")).withColumn(
            out + "_ord", F.lit(None).cast("bigint")
        )
    if owners.small:
        return _attribute_broadcast(df, owners.table, lengths, rule, family, hi, lo, out, owners.by)
    return _attribute_shuffle(df, owners.table, lengths, rule, family, hi, lo, out, owners.by)


def _bigint(v: int) -> str:
    return f"CAST({v} AS BIGINT)"


def _attribute_broadcast(df, owners, lengths, rule, family, hi, lo, out, by):
    """One broadcast left join per prefix length in use, written as a single
    SQL statement over two temporary views so the whole chain of joins is
    analysed once."""
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    # Global views: the rows and the owner table may come from different
    # sessions of one application (a stream's micro-batches run in a clone).
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    rows_name, owners_name = f"hostlens_rows_{tag}", f"hostlens_owners_{tag}"
    df.createOrReplaceGlobalTempView(rows_name)
    owners.createOrReplaceGlobalTempView(owners_name)
    rows_view, owners_view = f"{db}.{rows_name}", f"{db}.{owners_name}"
    joins, aliases = [], []
    for i, (fam, plen) in enumerate(lengths):
        mhi, mlo = masks(fam, plen)
        a = f"o{i}"
        aliases.append(a)
        joins.append(
            f"LEFT JOIN (SELECT {''.join(f'`{b}`, ' for b in by)}family, hi, lo, org, org_ord FROM {owners_view} "
            f"WHERE family = {fam} AND plen = {plen}) {a} "
            f"ON t.`{family}` = {a}.family AND (t.`{hi}` & {_bigint(mhi)}) = {a}.hi "
            f"AND (t.`{lo}` & {_bigint(mlo)}) = {a}.lo" + "".join(f" AND t.`{b}` = {a}.`{b}`" for b in by)
        )
    if rule == "longest":
        # Lengths are sorted longest first, so the first hit is the owner.
        org = "coalesce(" + ", ".join(f"{a}.org" for a in aliases) + ")"
        ordv = "coalesce(" + ", ".join(f"{a}.org_ord" for a in aliases) + ")"
        if len(aliases) == 1:
            org, ordv = f"{aliases[0]}.org", f"{aliases[0]}.org_ord"
        select = f"{org} AS `{out}`, {ordv} AS `{out}_ord`"
    else:
        cands = [f"CASE WHEN {a}.org IS NOT NULL THEN named_struct('r', {a}.org_ord, 'o', {a}.org) END" for a in aliases]
        best = cands[0] if len(cands) == 1 else "least(" + ", ".join(cands) + ")"
        select = f"({best}).o AS `{out}`, ({best}).r AS `{out}_ord`"
    sql = (
        f"SELECT /*+ BROADCAST({', '.join(aliases)}) */ t.*, {select} FROM {rows_view} t "
        + " ".join(joins)
    )
    out = spark.sql(sql)
    # The statement is analysed, so its plan no longer needs the names.
    spark.catalog.dropGlobalTempView(rows_name)
    spark.catalog.dropGlobalTempView(owners_name)
    return out


def _attribute_shuffle(df, owners, lengths, rule, family, hi, lo, out, by):
    spec = F.array(
        *[
            F.struct(
                F.lit(fam).cast("tinyint").alias("f"),
                F.lit(plen).alias("plen"),
                F.lit(masks(fam, plen)[0]).cast("bigint").alias("mhi"),
                F.lit(masks(fam, plen)[1]).cast("bigint").alias("mlo"),
            )
            for fam, plen in lengths
        ]
    )
    addrs = df.select(*by, F.col(family).alias("family"), F.col(hi).alias("hi"), F.col(lo).alias("lo")).filter(
        F.col("family").isNotNull()
    ).distinct()
    nets = addrs.select(
        *by, "family", "hi", "lo", F.explode(F.filter(spec, lambda s: s["f"] == F.col("family"))).alias("s")
    ).select(
        *by,
        "family",
        "hi",
        "lo",
        F.col("s.plen").alias("plen"),
        F.col("hi").bitwiseAND(F.col("s.mhi")).alias("nhi"),
        F.col("lo").bitwiseAND(F.col("s.mlo")).alias("nlo"),
    )
    o = owners.select(
        *[F.col(b).alias(f"_o_{b}") for b in by],
        F.col("family").alias("of"),
        F.col("plen").alias("op"),
        F.col("hi").alias("ohi"),
        F.col("lo").alias("olo"),
        "org",
        "org_ord",
    )
    same = (nets.family == o.of) & (nets.plen == o.op) & (nets.nhi == o.ohi) & (nets.nlo == o.olo)
    for b in by:
        same = same & (nets[b] == o[f"_o_{b}"])
    hits = nets.join(o, same)
    if rule == "longest":
        best = hits.groupBy(*by, "family", "hi", "lo").agg(
            F.max_by(F.struct("org", "org_ord"), "plen").alias("b")
        )
    else:
        best = hits.groupBy(*by, "family", "hi", "lo").agg(
            F.min_by(F.struct("org", "org_ord"), "org_ord").alias("b")
        )
    best = best.select(
        *[F.col(b).alias(f"_b_{b}") for b in by],
        F.col("family").alias("_bf"),
        F.col("hi").alias("_bh"),
        F.col("lo").alias("_bl"),
        F.col("b.org").alias(out),
        F.col("b.org_ord").alias(out + "_ord"),
    )
    cond = (F.col(family) == F.col("_bf")) & (F.col(hi) == F.col("_bh")) & (F.col(lo) == F.col("_bl"))
    for b in by:
        cond = cond & (F.col(b) == F.col(f"_b_{b}"))
    return df.join(best, cond, "left").drop("_bf", "_bh", "_bl", *(f"_b_{b}" for b in by))

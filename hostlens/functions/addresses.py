"""Column expressions for IP addresses and CIDR prefixes.

Everything here builds plain Spark Column expressions (regexes, array and
higher-order functions), so address parsing stays inside the JVM and never
round-trips through Python.  An address is represented as

* ``ip``: canonical text (dotted quad, or lowercase RFC 5952 IPv6),
* ``family``: 4 or 6,
* ``hi`` / ``lo``: the 128-bit value as two unsigned 64-bit words stored in
  signed bigints (IPv4 uses ``hi = 0`` and ``lo`` = the 32-bit value).

The two words are what the prefix joins key on: masking a word with a
prefix length gives the network words to compare with equality.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 with no leading zero.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_QUAD = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
IPV4_STRICT = rf"^{_QUAD}$"
IPV4_PADDED = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"
_H = r"[0-9a-f]{1,4}"
IPV6_FULL = rf"^(?:{_H}:){{7}}{_H}$"
IPV6_COMPRESSED = rf"^(?:(?:{_H}:)*{_H})?::(?:(?:{_H}:)*{_H})?$"
IPV6_V4_TAIL = rf"^([0-9a-f:]*:)({_QUAD})$"

ADDRESS_TYPE = "struct<ip:string,family:tinyint,hi:bigint,lo:bigint>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shl(value: Column, bits) -> Column:
    """``shiftleft`` with a column shift count (the Python helper takes an int)."""
    if isinstance(bits, int):
        return F.shiftleft(value, bits)
    return F.call_function("shiftleft", value, bits)


def strip_ws(c) -> Column:
    """Trim all whitespace (Spark's ``trim`` leaves tabs and newlines)."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def _value_of_octets(parts: Column) -> Column:
    return (
        F.shiftleft(F.get(parts, 0).cast("bigint"), 24)
        + F.shiftleft(F.get(parts, 1).cast("bigint"), 16)
        + F.shiftleft(F.get(parts, 2).cast("bigint"), 8)
        + F.get(parts, 3).cast("bigint")
    )


def ipv4_value(text: Column) -> Column:
    """32-bit value of a dotted quad already known to be valid."""
    return _value_of_octets(F.split(text, r"\."))


def without_octet_padding(text: Column) -> Column:
    """Trimmed text without the leading zeros of each octet, if it is a dotted quad."""
    padded = text.rlike(IPV4_PADDED) & text.rlike(r"(?:^|\.)0[0-9]")
    return F.when(padded, F.regexp_replace(text, r"(^|\.)0+(?=[0-9])", "$1")).otherwise(text)


def ipv4_text(value: Column) -> Column:
    """Dotted quad of a 32-bit value held in a bigint."""
    v = value.cast("bigint")
    return F.concat_ws(
        ".",
        F.shiftrightunsigned(v, 24).bitwiseAND(255).cast("string"),
        F.shiftrightunsigned(v, 16).bitwiseAND(255).cast("string"),
        F.shiftrightunsigned(v, 8).bitwiseAND(255).cast("string"),
        v.bitwiseAND(255).cast("string"),
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Keeps expression trees linear when a sub-result is used several times."""
    return F.get(F.transform(F.array(value), body), 0)


def _v6_groups(text: Column) -> Column:
    """Eight 16-bit group values (bigint) of an IPv6 text, or null if invalid.

    ``text`` must already be trimmed and lowercased.  A dotted IPv4 tail
    (``::ffff:1.2.3.4``) is folded into two hex groups first.
    """

    def fold(t: Column) -> Column:
        head = F.regexp_extract(t, IPV6_V4_TAIL, 1)
        tail = F.regexp_extract(t, IPV6_V4_TAIL, 2)
        as_hex = let(
            ipv4_value(tail),
            lambda v: F.concat(
                head,
                F.lower(F.hex(F.shiftrightunsigned(v, 16))),
                F.lit(":"),
                F.lower(F.hex(v.bitwiseAND(0xFFFF))),
            ),
        )
        return F.when(tail != "", as_hex).otherwise(t)

    def groups_of(s: Column) -> Column:
        left = F.substring_index(s, "::", 1)
        right = F.substring_index(s, "::", -1)
        empty = F.array().cast("array<string>")
        lg = F.when(left == "", empty).otherwise(F.split(left, ":"))
        rg = F.when(right == "", empty).otherwise(F.split(right, ":"))
        n = F.size(lg) + F.size(rg)
        compressed = F.when(n <= 7, F.concat(lg, F.array_repeat(F.lit("0"), F.lit(8) - n), rg))
        txt = F.when(s.rlike(IPV6_FULL), F.split(s, ":")).when(s.rlike(IPV6_COMPRESSED), compressed)
        return F.transform(txt, lambda g: F.conv(g, 16, 10).cast("bigint"))

    return let(let(text, fold), groups_of)


def _words_from_groups(groups: Column) -> tuple[Column, Column]:
    def word(offset: int) -> Column:
        return (
            F.shiftleft(groups[offset], 48)
            .bitwiseOR(F.shiftleft(groups[offset + 1], 32))
            .bitwiseOR(F.shiftleft(groups[offset + 2], 16))
            .bitwiseOR(groups[offset + 3])
        )

    return word(0), word(4)


def _groups_from_words(hi: Column, lo: Column) -> Column:
    def g(word: Column, shift: int) -> Column:
        return F.shiftrightunsigned(word, shift).bitwiseAND(0xFFFF)

    return F.array(*[g(hi, s) for s in (48, 32, 16, 0)], *[g(lo, s) for s in (48, 32, 16, 0)])


def _zero_run(groups: Column) -> Column:
    """Start and length of the first longest run of zero groups."""
    init = F.struct(
        F.lit(-1).alias("bs"), F.lit(0).alias("bl"), F.lit(-1).alias("cs"), F.lit(0).alias("cl")
    )

    def step(acc, i):
        cs = F.when(acc["cl"] == 0, i).otherwise(acc["cs"])
        cl = acc["cl"] + 1
        on_zero = F.struct(
            F.when(cl > acc["bl"], cs).otherwise(acc["bs"]).alias("bs"),
            F.greatest(acc["bl"], cl).alias("bl"),
            cs.alias("cs"),
            cl.alias("cl"),
        )
        on_other = F.struct(
            acc["bs"].alias("bs"), acc["bl"].alias("bl"), F.lit(-1).alias("cs"), F.lit(0).alias("cl")
        )
        return F.when(F.get(groups, i) == 0, on_zero).otherwise(on_other)

    return F.aggregate(F.sequence(F.lit(0), F.lit(7)), init, step)


def ipv6_text_from_groups(groups: Column) -> Column:
    """RFC 5952 text of eight group values: lowercase, no leading zeros, and
    the longest run (first on ties) of two or more zero groups as ``::``."""

    def render(g: Column) -> Column:
        hexes = F.transform(g, lambda v: F.lower(F.hex(v)))
        mapped = (
            (F.get(g, 0) == 0) & (F.get(g, 1) == 0) & (F.get(g, 2) == 0) & (F.get(g, 3) == 0)
            & (F.get(g, 4) == 0) & (F.get(g, 5) == 0xFFFF)
        )
        mapped_text = F.concat(
            F.lit("::ffff:"),
            F.concat_ws(
                ".",
                F.shiftright(F.get(g, 6), 8).cast("string"),
                F.get(g, 6).bitwiseAND(255).cast("string"),
                F.shiftright(F.get(g, 7), 8).cast("string"),
                F.get(g, 7).bitwiseAND(255).cast("string"),
            ),
        )

        def with_run(run: Column) -> Column:
            bs, bl = run["bs"], run["bl"]
            compressed = F.concat(
                F.array_join(F.slice(hexes, F.lit(1), bs), ":"),
                F.lit("::"),
                F.array_join(F.slice(hexes, bs + bl + 1, F.lit(8) - bs - bl), ":"),
            )
            return (
                F.when(mapped, mapped_text)
                .when(bl >= 2, compressed)
                .otherwise(F.array_join(hexes, ":"))
            )

        return let(_zero_run(g), with_run)

    return let(groups, render)


def ipv6_text(hi: Column, lo: Column) -> Column:
    return ipv6_text_from_groups(_groups_from_words(hi, lo))


def parse_ip(c, allow_padding: bool = False) -> Column:
    """Parse an address text into ``struct<ip, family, hi, lo>`` or null.

    IPv4 must be a strict dotted quad (four decimal octets 0-255 without
    leading zeros); with ``allow_padding`` zero-padded octets are accepted and
    stripped (``010.000.000.005`` gives ``10.0.0.5``).  IPv6 is accepted in any
    standard text form (compressed, full, or with a dotted IPv4 tail); zone
    identifiers are rejected.  Surrounding whitespace is ignored.
    """
    text = strip_ws(c)
    if allow_padding:
        text = without_octet_padding(text)

    def v4(t: Column) -> Column:
        return F.struct(
            t.alias("ip"),
            F.lit(4).cast("tinyint").alias("family"),
            F.lit(0).cast("bigint").alias("hi"),
            let(F.split(t, r"\."), _value_of_octets).alias("lo"),
        )

    def v6_of(groups: Column) -> Column:
        hi, lo = _words_from_groups(groups)
        value = F.struct(
            ipv6_text_from_groups(groups).alias("ip"),
            F.lit(6).cast("tinyint").alias("family"),
            hi.alias("hi"),
            lo.alias("lo"),
        )
        return F.when(groups.isNotNull(), value)

    # The text is trimmed once, and an IPv4 address is split once: this runs for every listed address.
    return let(
        text,
        lambda t: F.when(t.rlike(IPV4_STRICT), v4(t))
        .when(F.instr(t, ":") > 0, let(_v6_groups(F.lower(t)), v6_of))
        .otherwise(F.lit(None).cast(ADDRESS_TYPE)),
    )


def canonical_ip(c, allow_padding: bool = False) -> Column:
    """Canonical text of a valid address, else null."""
    return parse_ip(c, allow_padding)["ip"]


# --------------------------------------------------------------------------
# Prefix masks and CIDR parsing
# --------------------------------------------------------------------------


def _signed(v: int) -> int:
    v &= (1 << 64) - 1
    return v - (1 << 64) if v >= 1 << 63 else v


def masks(family: int, plen: int) -> tuple[int, int]:
    """(hi, lo) masks of a prefix length, as signed 64-bit integers."""
    if family == 4:
        return 0, _signed(((1 << 32) - 1) ^ ((1 << (32 - plen)) - 1))
    full = ((1 << 128) - 1) ^ ((1 << (128 - plen)) - 1)
    return _signed(full >> 64), _signed(full)


def _mask_hi_expr(family: Column, plen: Column) -> Column:
    # IPv4 keeps hi at 0; IPv6 masks hi for lengths 0..64 and keeps it whole above.
    return (
        F.when(family == 4, F.lit(0).cast("bigint"))
        .when(plen == 0, F.lit(0).cast("bigint"))
        .when(plen >= 64, F.lit(-1).cast("bigint"))
        .otherwise(_shl(F.lit(-1).cast("bigint"), F.lit(64) - plen))
    )


def _mask_lo_expr(family: Column, plen: Column) -> Column:
    v4 = F.when(plen == 0, F.lit(0).cast("bigint")).otherwise(
        _shl(F.lit(0xFFFFFFFF).cast("bigint"), F.lit(32) - plen).bitwiseAND(0xFFFFFFFF)
    )
    v6 = F.when(plen <= 64, F.lit(0).cast("bigint")).when(plen == 128, F.lit(-1).cast("bigint")).otherwise(
        _shl(F.lit(-1).cast("bigint"), F.lit(128) - plen)
    )
    return F.when(family == 4, v4).otherwise(v6)


def _dotted_mask_len(mask_text: Column) -> Column:
    """Prefix length of a contiguous dotted netmask, else null."""
    v = ipv4_value(mask_text)
    ones = F.bit_count(v)
    expected = F.when(ones == 0, F.lit(0).cast("bigint")).otherwise(
        _shl(F.lit(0xFFFFFFFF).cast("bigint"), F.lit(32) - ones).bitwiseAND(0xFFFFFFFF)
    )
    return F.when(mask_text.rlike(IPV4_STRICT) & (v == expected), ones.cast("int"))


CIDR_TYPE = "struct<cidr:string,family:tinyint,plen:int,hi:bigint,lo:bigint>"


def parse_cidr(c) -> Column:
    """Parse one range entry into ``struct<cidr, family, plen, hi, lo>``.

    Accepted: ``addr/len``, IPv4 ``addr/dotted-netmask`` (contiguous only) or
    a bare address (a /32 or /128).  Host bits are cleared, so ``10.0.0.7/24``
    becomes ``10.0.0.0/24``; ``hi``/``lo`` are the network words.  Invalid
    entries give null.
    """
    t = strip_ws(c)
    has_len = F.instr(t, "/") > 0
    len_txt = F.substring_index(t, "/", -1)
    single_slash = F.size(F.split(t, "/")) <= 2

    def with_addr(addr: Column) -> Column:
        fam = addr["family"]
        bits = F.when(fam == 4, F.lit(32)).otherwise(F.lit(128))
        numeric_len = F.when(len_txt.rlike(r"^[0-9]{1,3}$"), len_txt.cast("int"))
        plen_raw = (
            F.when(~has_len, bits)
            .when(numeric_len.isNotNull(), numeric_len)
            .when(fam == 4, _dotted_mask_len(len_txt))
        )

        def with_plen(plen: Column) -> Column:
            net_hi = addr["hi"].bitwiseAND(_mask_hi_expr(fam, plen))
            net_lo = addr["lo"].bitwiseAND(_mask_lo_expr(fam, plen))

            def render(words: Column) -> Column:
                text = F.concat(
                    F.when(fam == 4, ipv4_text(words["lo"])).otherwise(
                        ipv6_text(words["hi"], words["lo"])
                    ),
                    F.lit("/"),
                    plen.cast("string"),
                )
                return F.struct(
                    text.alias("cidr"),
                    fam.alias("family"),
                    plen.alias("plen"),
                    words["hi"].alias("hi"),
                    words["lo"].alias("lo"),
                )

            ok = addr.isNotNull() & plen.isNotNull() & (plen <= bits) & single_slash
            return F.when(ok, let(F.struct(net_hi.alias("hi"), net_lo.alias("lo")), render))

        return let(plen_raw.cast("int"), with_plen)

    return let(parse_ip(F.substring_index(t, "/", 1)), with_addr)


def prefix_size_decimal(family: Column, plen: Column) -> Column:
    """Number of addresses of a prefix, ``2^(bits - plen)``, as decimal(38,0).

    Sizes up to 2^126 are exact; larger ones (IPv6 /0 and /1) do not fit 38
    digits and give null, which callers treat as "too large to report"."""
    bits = F.when(family == 4, F.lit(32)).otherwise(F.lit(128))
    e = bits - plen

    def pow2(k: Column) -> Column:
        return _shl(F.lit(1).cast("bigint"), k).cast("decimal(38,0)")

    a = pow2(F.least(e, F.lit(62)))
    b = pow2(F.greatest(F.least(e - 62, F.lit(62)), F.lit(0)))
    c = pow2(F.greatest(e - 124, F.lit(0)))
    return F.try_multiply(F.try_multiply(a, b), c).cast("decimal(38,0)")


# --------------------------------------------------------------------------
# Expressions built once per JVM and reused
# --------------------------------------------------------------------------
#
# The parsers above are large expression trees, and building one from
# Python costs a py4j round trip per node.  An expression that refers to its
# input column by name is not tied to any DataFrame, so each is built once
# per JVM and reused by every job that parses that column.

_BUILT: dict = {}


def reuse(key: tuple, build) -> Column:
    """The expression ``build()`` for ``key``, built once per JVM."""
    k = (id(SparkContext._gateway),) + key
    if k not in _BUILT:
        _BUILT[k] = build()
    return _BUILT[k]


def parse_ip_of(name: str, allow_padding: bool = False) -> Column:
    """:func:`parse_ip` of the column called ``name``."""
    return reuse(("parse_ip", name, allow_padding), lambda: parse_ip(F.col(name), allow_padding))


def parse_ips_of(name: str) -> Column:
    """:func:`parse_ip` of every element of the array column ``name``."""
    return reuse(("parse_ips", name), lambda: F.transform(F.col(name), lambda c: parse_ip(c)))


def parse_cidr_of(name: str) -> Column:
    """:func:`parse_cidr` of the column called ``name``."""
    return reuse(("parse_cidr", name), lambda: parse_cidr(F.col(name)))


def parse_cidrs_of(name: str) -> Column:
    """:func:`parse_cidr` of every element of the array column ``name``."""
    return reuse(("parse_cidrs", name), lambda: F.transform(F.col(name), lambda c: parse_cidr(c)))

"""Passive DNS export lines (JSON Lines from several sensors)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.text import integer, json_string, json_strings, json_type

PASSIVE_DNS_COLUMNS = ("line_id", "src_file", "is_object", "rrname", "rrtype", "rdata")


def parse_passive_dns(dns_lines: DataFrame, exact_rdata: bool = True) -> DataFrame:
    """Typed view of raw passive DNS lines, one row per line.

    Besides the public columns of :func:`read_passive_dns` this keeps the
    fields later jobs need: ``rrname_kind`` (JSON type of ``rrname``),
    ``rrname_truthy`` (a non-empty / non-zero value), ``time_last`` (integer
    epoch seconds or null), ``observed_at`` (``time_last`` if it is a JSON
    number, else the time the line arrived) and the raw ``line``.

    With ``exact_rdata=False`` an all-scalar rdata array is read in one cast,
    which renders numbers and booleans as text instead of dropping them; jobs
    that only keep valid addresses use it, since such text is never one.

    Of a repeated key the last value counts, as is usual for JSON. Spark has a
    session setting for that, which this function turns on.
    """
    dns_lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.col("_v")
    typed = dns_lines.select("line_id", "src_file", "line_no", "line", "loaded_at", F.try_parse_json("line").alias("_v"))
    # Every field is taken out of the record once, and its type is found once.
    typed = typed.select(
        "*",
        # A valid JSON text that starts with "{" is an object; this avoids
        # deriving the schema of every (possibly large) record.
        (v.isNotNull() & (F.startswith("line", F.lit("{")) | F.regexp_like(F.col("line"), F.lit(r"^\s*\{")))).alias("is_object"),
        F.try_variant_get(v, "$.rrname", "variant").alias("_name"),
        F.try_variant_get(v, "$.time_last", "variant").alias("_seen"),
        (F.lit(None).cast("array<string>") if exact_rdata else F.try_variant_get(v, "$.rdata", "array<string>")).alias("_texts"),
    )
    typed = typed.select("*", json_type(F.col("_name")).alias("_name_kind"), json_type(F.col("_seen")).alias("_seen_kind"))
    name, kind = F.col("_name"), F.col("_name_kind")
    typed = typed.withColumn("_name_text", F.when(kind == "STRING", F.try_variant_get(name, "$", "string")))
    name_json = F.to_json(name)
    # Python truthiness of a JSON value: null, false, 0, "", [] and {} are falsy.
    truthy = F.when(name.isNull(), F.lit(False)).when(kind == "STRING", F.col("_name_text") != "").otherwise(
        ~name_json.isin("null", "false", "0", "0.0", '""', "[]", "{}")
        & ~name_json.rlike(r"^-?0(\.0+)?([eE][+-]?[0-9]+)?$")
    )
    rdata = (
        F.when(~F.col("is_object"), F.lit(None).cast("array<string>"))
        .when(F.col("_texts").isNotNull(), F.col("_texts"))
        .otherwise(F.coalesce(json_strings(v, "$.rdata"), F.array_compact(F.array(json_string(v, "$.rdata")))))
    )
    seen = F.col("_seen")
    seen_number = F.when(F.col("_seen_kind").isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(seen, "$", "bigint"))
    seen_text = F.when(F.col("_seen_kind") == "STRING", integer(F.try_variant_get(seen, "$", "string")))
    return typed.select(
        "line_id",
        "src_file",
        "line_no",
        "line",
        "loaded_at",
        "is_object",
        F.when(F.col("is_object"), F.col("_name_text")).alias("rrname"),
        F.when(F.col("is_object"), json_string(v, "$.rrtype")).alias("rrtype"),
        rdata.alias("rdata"),
        F.when(F.col("is_object"), kind).alias("rrname_kind"),
        F.when(F.col("is_object"), truthy).otherwise(F.lit(False)).alias("rrname_truthy"),
        F.when(F.col("is_object"), F.coalesce(seen_number, seen_text)).alias("time_last"),
        F.when(F.col("is_object") & seen_number.isNotNull(), seen_number).otherwise(F.unix_seconds("loaded_at")).alias("observed_at"),
    )


def read_passive_dns(dns_lines: DataFrame) -> DataFrame:
    """Parse passive DNS lines into ``line_id, src_file, is_object, rrname,
    rrtype, rdata``.

    ``is_object`` is true when the line is a JSON object.  ``rrname`` and
    ``rrtype`` are kept only when they are JSON strings, as written.
    ``rdata`` is the list of string elements of an array, a one-element list
    for a string, an empty list for anything else, and null for lines that
    are not objects.  Malformed lines stay as rows so they can be counted.
    """
    return parse_passive_dns(dns_lines).select(*PASSIVE_DNS_COLUMNS)

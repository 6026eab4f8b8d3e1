"""Public-suffix rules, read from a rule file stored as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.addresses import strip_ws

BEGIN_PRIVATE = "===BEGIN PRIVATE DOMAINS==="
END_PRIVATE = "===END PRIVATE DOMAINS==="


def read_suffix_rules(suffix_lines: DataFrame) -> DataFrame:
    """Rules of a public-suffix style list: ``suffix, kind, is_private``.

    Lines are trimmed and lowercased; blank lines and ``//`` comments are
    skipped.  Rules between the private-section markers are private.  ``kind``
    is ``exception`` for a leading ``!``, ``wildcard`` for a leading ``*.`` and
    ``plain`` otherwise; ``suffix`` is the rule without that marker.  A rule
    listed twice keeps its first occurrence.

    The rule file is a small, fixed configuration input (thousands of lines
    at most), so the running section state is a window over line order.
    """
    t = F.lower(strip_ws("line"))
    marks = suffix_lines.select(
        "line_no",
        t.alias("text"),
        F.when(F.instr(F.col("line"), BEGIN_PRIVATE) > 0, 1)
        .when(F.instr(F.col("line"), END_PRIVATE) > 0, -1)
        .otherwise(0)
        .alias("mark"),
    )
    order = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rules = (
        marks.withColumn("in_private", F.sum("mark").over(order) > 0)
        .filter((F.col("text") != "") & ~F.col("text").startswith("//"))
        .select(
            "line_no",
            F.when(F.col("text").startswith("!"), F.lit("exception"))
            .when(F.col("text").startswith("*."), F.lit("wildcard"))
            .otherwise(F.lit("plain"))
            .alias("kind"),
            F.regexp_replace("text", r"^(!|\*\.)", "").alias("suffix"),
            F.col("in_private").alias("is_private"),
        )
    )
    return rules.groupBy("suffix", "kind").agg(
        F.min_by("is_private", "line_no").alias("is_private")
    ).select("suffix", "kind", "is_private")


# The same reader in SQL over the ``suffix_lines`` table, used as a test oracle.
READ_SUFFIX_RULES_SQL = r"""
WITH marked AS (
    SELECT line_no,
           lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS text,
           SUM(CASE WHEN instr(line, '===BEGIN PRIVATE DOMAINS===') > 0 THEN 1
                    WHEN instr(line, '===END PRIVATE DOMAINS===') > 0 THEN -1
                    ELSE 0 END)
               OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) > 0 AS is_private
    FROM suffix_lines
), rules AS (
    SELECT line_no,
           CASE WHEN text LIKE '!%' THEN 'exception' WHEN text LIKE '*.%' THEN 'wildcard' ELSE 'plain' END AS kind,
           regexp_replace(text, '^(!|\*\.)', '') AS suffix,
           is_private
    FROM marked
    WHERE text <> '' AND NOT starts_with(text, '//')
)
SELECT suffix, kind, arg_min(is_private, line_no) AS is_private
FROM rules
GROUP BY suffix, kind
"""

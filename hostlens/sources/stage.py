"""Stage files saved between steps: ``domain|ip`` pairs and ``domain | ip | org`` triplets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.addresses import strip_ws


def read_stage_pairs(pair_lines: DataFrame) -> DataFrame:
    """Reload saved pair lines: ``line_id, src_file, domain, ip``.

    Each line is split at its first ``|``; both parts are trimmed and kept as
    written (everything after the first pipe is the address text).  Blank
    lines and lines without a pipe are skipped; duplicates are kept."""
    has_pipe = F.instr("line", "|") > 0
    return pair_lines.filter(has_pipe).select(
        "line_id",
        "src_file",
        strip_ws(F.substring_index("line", "|", 1)).alias("domain"),
        strip_ws(F.expr("substr(line, instr(line, '|') + 1)")).alias("ip"),
    )


def read_stage_triplets(triplet_lines: DataFrame) -> DataFrame:
    """Reload saved triplet lines (column ``line``): ``domain, ip, org``.

    Each line is split at its first two pipes, so an org name may hold pipes
    itself; the parts are trimmed. Lines with fewer parts are skipped;
    duplicates are kept."""
    parts = F.split("line", r"\|", 3)
    fields = [strip_ws(F.get(parts, k)).alias(name) for k, name in enumerate(("domain", "ip", "org"))]
    return triplet_lines.filter(F.size(parts) == 3).select(*fields)


# The same reader in SQL over the ``pair_lines`` table, used as a test oracle.
READ_STAGE_PAIRS_SQL = r"""
SELECT line_id,
       src_file,
       regexp_replace(split_part(line, '|', 1), '^\s+|\s+$', '', 'g') AS domain,
       regexp_replace(substr(line, instr(line, '|') + 1), '^\s+|\s+$', '', 'g') AS ip
FROM pair_lines
WHERE instr(line, '|') > 0
"""

"""Plain-text stage files that other tools (and later steps) read.

Pairs are written as gzipped ``domain|ip`` lines and triplets as plain
``domain | ip | org`` lines, one output per DNS source file.  Spark writes
each output as a folder ``out_file=<name>`` of part files, so the write
stays parallel however large one source file's output is. Small outputs
have one part, large ones are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_PREFIX = "2lds_"
TRIPLET_PREFIX = "enriched_"


def _base_name(c: str = "src_file"):
    return F.substring_index(F.col(c), "/", -1)


def pair_lines(pairs: DataFrame) -> DataFrame:
    """``out_file, line`` for pairs: ``2lds_<source base name>``, ``domain|ip``."""
    return pairs.select(
        F.concat(F.lit(PAIR_PREFIX), _base_name()).alias("out_file"),
        F.concat_ws("|", "domain", "ip").alias("line"),
    )


def triplet_lines(triplets: DataFrame) -> DataFrame:
    """``out_file, line`` for triplets: ``domain | ip | org``."""
    return triplets.select(
        F.concat(F.lit(TRIPLET_PREFIX), F.regexp_replace(_base_name(), r"\.gz$", "")).alias("out_file"),
        F.concat_ws(" | ", "domain", "ip", "org").alias("line"),
    )


def write_text(lines: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``out_file, line`` rows as text partitioned by ``out_file``,
    replacing ``path`` whole, and return the rows read back."""
    w = lines.hint("rebalance", "out_file").write.mode("overwrite").partitionBy("out_file")
    if compression:
        w = w.option("compression", compression)
    w.text(path)
    back = lines.sparkSession.read.text(path)
    return back.select(F.col("out_file").cast("string"), F.col("value").alias("line"))


def write_stage_text(pairs: DataFrame, triplets: DataFrame, path: str) -> DataFrame:
    """Write gzipped pair files under ``path/pairs`` and triplet files under
    ``path/triplets``; return every line written with its output name."""
    p = write_text(pair_lines(pairs), f"{path}/pairs", "gzip")
    t = write_text(triplet_lines(triplets), f"{path}/triplets")
    return p.unionByName(t)

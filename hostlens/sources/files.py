"""Original export files, plain or gzipped, as tables of numbered lines.

The other readers of this package work on such tables. A path is given relative
to a folder. It may name a file, a folder (for the files directly in it) or a
pattern with ``*``, ``?`` and ``[...]``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.plans.sizing import broadcast_if_small, save_and_reload

LINE_SCHEMA = "src_file string, block bigint, line_id bigint, line string, arrived_at timestamp"


def matching_files(spark: SparkSession, folder: str, path: str) -> list[str]:
    """The files that ``path`` stands for, relative to ``folder`` and sorted.

    As in Spark's readers, names that start with a dot or an underscore are hidden."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    base = hadoop.Path(folder)
    files = base.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop.Path(base, path.rstrip("/"))) or []
    if not re.search(r"[*?\[]", path):
        found = [inner for f in found for inner in (files.listStatus(f.getPath()) if f.isDirectory() else [f])]
    start = len(files.makeQualified(base).toString().rstrip("/")) + 1
    names = (f.getPath().toString()[start:] for f in found if f.isFile())
    return sorted(n for n in names if not n.rpartition("/")[2].startswith((".", "_")))


def read_lines(spark: SparkSession, folder: str, files: Iterable[str]) -> DataFrame:
    """Every line of ``files``: ``src_file, line_id, line, arrived_at`` (when the file was last changed) and ``block``.

    Files whose name ends in ``.gz`` are decompressed; large plain files are read
    in several blocks at once. Bytes that are not UTF-8 become replacement
    characters, and what can't be decompressed of a damaged file is logged by
    Spark and skipped. ``line_id`` is unique."""
    base = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = base.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(base).toString().rstrip("/")
    paths = [f"{base}/" + re.sub(r"([\\*?\[\]{}])", r"\\\1", name) for name in files]
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    text = spark.read.options(lineSep="\n", ignoreCorruptFiles=True).text(paths)
    # Spark gives the path with %-escapes, but leaves a plus sign as it is.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return text.select(
        F.substr(path, F.lit(len(base) + 2)).alias("src_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.make_valid_utf8(F.regexp_replace("value", "\r$", "")).alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def number_lines(lines: DataFrame, path: str) -> DataFrame:
    """The lines of :func:`read_lines`, saved under ``path``, with ``line_no`` from 1 in each file.

    A block of a file is read by one task in order, so only the numbers of lines
    per block have to be added up."""
    lines = save_and_reload(lines, path)
    blocks = lines.groupBy("src_file", "block").agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("src_file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    joined = lines.join(broadcast_if_small(blocks, "file blocks"), ["src_file", "block"])
    return joined.withColumn("line_no", F.expr("before + line_id - first + 1")).drop("block", "first", "before")

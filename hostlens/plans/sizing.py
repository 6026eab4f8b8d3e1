"""Size checks behind every broadcast, and the session's shared work folder.

A side is only broadcast after its row count has been measured against a
limit; beyond the limit the join stays a shuffle join.  The dimension-like
inputs of this library (provider files, suffix rules, feed files, prefix
lengths) are small in practice, but their size is still checked, because
nothing in the data format bounds them.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("hostlens")

# Largest row count broadcast to every executor (rows here are narrow:
# a prefix or a rule is well under 100 bytes, so this is < 200 MB).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, what: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows."""
    n = df.count()
    if n <= limit:
        return F.broadcast(df)
    log.warning("%s has %d rows (> %d); using a shuffle join", what, n, limit)
    return df


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit+1)."""
    return df.limit(limit + 1).count() <= limit


def spread(df: DataFrame) -> DataFrame:
    """Give a raw line table at least one partition per core.

    Large inputs already arrive in many file splits and pass through
    unchanged; a table stored as a single row group would otherwise be
    parsed by one task, so it is spread round-robin first."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage, and a session without
    it is an error.  Only a local session gets a fresh local folder instead."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not d and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="hostlens-ckpt-")
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's saved step outputs, under the shared
    checkpoint folder (so executors on any node can read it back)."""
    return f"{checkpoint_dir(spark)}/hostlens-{label}-{uuid.uuid4().hex[:12]}"


def outputs_folder(spark: SparkSession, job: str, inputs: str) -> str:
    """The folder for what ``job`` writes for other tools from the folder ``inputs``.

    It is the same in every run, so new outputs replace earlier ones."""
    return f"{checkpoint_dir(spark)}/hostlens-outputs/{job}-{zlib.crc32(inputs.rstrip('/').encode()):08x}"


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely: Spark adds the marker file last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it whole) and return a
    DataFrame reading it back.

    This cuts the lineage at a step boundary: later steps plan against a
    plain Parquet scan (with pushdown and pruning) instead of re-deriving
    the step, and a lost executor only re-reads the saved files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Loading the raw input tables.

Every input arrives as a Parquet table of raw text lines (one row per
physical line of the original file, tagged with the file name), so the
readers in this package are transforms over those line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "dns_lines",
    "feed_lines",
    "pair_lines",
    "provider_lines",
    "feed_config",
    "suffix_lines",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

"""Delimited report files with a header and a fixed column order.

The orgs report is pipe-delimited, the capacity, abuse and merged reports
comma-delimited; prefix lists are written as JSON text cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType


# Cells are written as they are: quoted where needed, quotes doubled, spaces kept, null as an empty cell.
CSV_OPTIONS = {
    "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n", "encoding": "UTF-8",
}


def _flat(df: DataFrame) -> DataFrame:
    """Arrays and maps as JSON text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_report(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write one report (header, quoted cells where needed), replacing ``path`` whole."""
    _flat(df).write.mode("overwrite").options(**CSV_OPTIONS, header=True, sep=sep).csv(path)


def write_report_by(df: DataFrame, path: str, column: str, sep: str = ",") -> None:
    """Write one report per value of ``column``, each in the folder ``<column>=<value>``, replacing ``path`` whole."""
    parts = _flat(df).repartition(column).sortWithinPartitions(column, *[c for c in df.columns if c != column][:1])
    parts.write.mode("overwrite").partitionBy(column).options(**CSV_OPTIONS, header=True, sep=sep).csv(path)


def write_reports(orgs: DataFrame, capacity: DataFrame, abuse: DataFrame, merged: DataFrame, path: str) -> DataFrame:
    """Write the four reports under ``path``; return one row per report with
    its folder, row count and column list."""
    spec = [
        ("orgs", orgs, "|"),
        ("capacity", capacity, ","),
        ("abuse", abuse, ","),
        ("merged", merged, ","),
    ]
    out = []
    for name, df, sep in spec:
        write_report(df, f"{path}/{name}", sep)
        out.append((name, f"{path}/{name}", sep, df.count(), ",".join(df.columns)))
    return orgs.sparkSession.createDataFrame(
        out, "report string, path string, sep string, rows bigint, columns string"
    )

"""Saved report files, read back with the types that the reports had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from hostlens.sinks.reports import CSV_OPTIONS


def read_report(spark: SparkSession, path: str, sep: str = ",", required: tuple[str, ...] = (), schema: str = "") -> DataFrame:
    """A delimited report with header, as its cells were written.

    Columns named in ``schema`` (a DDL string) get that type, lists being JSON
    text; all others stay text. An empty cell is null; every other text is kept,
    so ``NA``, ``None`` and ``null`` are names like others. Columns are found by
    name in any order. Fails if a ``required`` column is missing, or if a cell
    doesn't fit its type."""
    cells = spark.read.options(**CSV_OPTIONS, header=True, multiLine=True, sep=sep).csv(path)
    missing = [name for name in required if name not in cells.columns]
    if missing:
        raise ValueError(f"report {path} lacks the column {', '.join(missing)}")
    types = {f.name: f.dataType for f in StructType.fromDDL(schema).fields} if schema else {}

    def typed(name: str) -> Column:
        kind, cell = types.get(name, StringType()), F.col(f"`{name}`")
        value = F.from_json(cell, kind, {"mode": "FAILFAST"}) if isinstance(kind, ArrayType) else cell.cast(kind)
        return value.alias(name)

    return cells.select(*map(typed, cells.columns))

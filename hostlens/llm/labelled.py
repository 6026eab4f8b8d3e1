"""Labelled samples of bounded size for fitting classifiers, and the held-out share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
"""Labelled documents that a classifier is fitted on, at most."""


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of documents whose labels are kept for measuring, by checksum of the id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of up to ``rows`` labelled documents that are not held out: columns text, label.

    Labels are chosen by a hash of the id, so the sample is the same in every
    run. Only the chosen ids (a bounded table) are sent to the executors; texts
    are not shuffled. Null ids and labels are ignored; if an id has several
    labels the highest counts.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("chosen_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("chosen_id").isNotNull() & F.col("label").isNotNull() & ~held_out("chosen_id"))
        .groupBy("chosen_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("chosen_id"), "chosen_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select("text", "label")

"""From raw documents to training batches, in stages that each save their result.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder), where
``docs`` holds what the stage before it kept and ``folder`` the reference tables
labels and benchmark. ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.decontamination import without_benchmark
from hostlens.llm.line_dedup import ids_repeat, remove_repeated_lines
from hostlens.llm.ngram_join import near_duplicates
from hostlens.llm.packing import default_vocabulary, pack
from hostlens.llm.quality import fit_quality, keep_quality
from hostlens.plans.sizing import run_folder, save_and_reload


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return keep_quality(docs, fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document has; those with nothing left go. ``n_chars`` follows the text."""
    left = remove_repeated_lines(docs.where("length(text) > 0")).where("length(trim(text)) > 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates.

    Documents without id come first. Different texts of one id, or without any,
    are different documents; of several rows with the same id and text one stays.
    """
    if ids_repeat(docs):
        docs = docs.dropDuplicates(["doc_id", "text"])
    own = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    groups = near_duplicates(docs.select(own.alias("doc_id"), "text")).where("doc_id = component_id")
    key = F.struct(F.col("docs.doc_id"), F.xxhash64("docs.text").alias("text_key"))
    return docs.alias("docs").join(groups.alias("groups"), key == F.col("groups.doc_id"), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token rows in batches of similar length."""
    return pack(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is saved in the shared checkpoint folder and read back."""
    work = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_and_reload(stage(spark, docs, folder), f"{work}/{number}")
    return docs

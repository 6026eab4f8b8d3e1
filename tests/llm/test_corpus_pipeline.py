"""The whole pipeline on the sample tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    before = docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == before.columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        left.append(docs.count())
    assert before.count() > left[0] > left[1] >= left[2] >= left[3] > 0.5 * before.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left[3]


def test_documents_without_id_or_with_a_repeated_id(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcde"]
    near = texts[0] + " more"
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (1, near), (2, texts[2]), (2, texts[2]), (2, texts[3]), (2, near), (3, texts[4])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(texts, [None, None, 2, 2, 3], strict=True))


def test_extra_and_missing_columns(spark):
    rows = [(k, f"document {k} " * 9 + "\nshared line of some words", "x", k) for k in range(3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string, groups int")
    lines = corpus_pipeline.drop_repeated_lines(spark, documents, "")
    one = corpus_pipeline.keep_one_of_each_group(spark, lines, "")
    assert lines.columns == one.columns == documents.columns
    assert one.count() == 3 and sum("shared" in r.text for r in one.collect()) == 1

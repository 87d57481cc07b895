"""The whole pipeline, on ordinary, odd and empty tables."""

from __future__ import annotations

import os

import corpus_pipeline


def tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_columns_and_pack_what_is_left(spark, sf_small, small_docs, tmp_path):
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    odd = spark.createDataFrame([(None, None, "en", "s", 0), (-1, "", None, None, 0), (-1, "", None, None, 0)], small_docs.schema)
    folder = tables(spark, tmp_path, small_docs.union(odd), labels)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == small_docs.columns
        kept.append(docs.count())
    assert small_docs.count() > kept[0] > kept[1] > kept[2] > 0.3 * small_docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == kept[2]
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").isEmpty()


def test_empty_tables(spark, sf_small, small_docs, tmp_path):
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, small_docs.limit(0), labels.limit(0))).count() == 0

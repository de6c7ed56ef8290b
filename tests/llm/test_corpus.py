"""The corpus pipeline: stage by stage on odd rows, and as a whole."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from latencylens.llm import stages

ODD = [(-1, None), (-2, "7 7"), (None, "plain words of a row without an id"), (-3, "the same row twice, of some words"), (-3, "the same row twice, of some words")]


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).withColumn("size", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001).cache()
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert 0 < kept.select("doc_id").distinct().count() <= docs.select("doc_id").distinct().count()
        if name == "language ID":
            assert kept.where("doc_id in (-1, -2)").count() == 0
        if name == "SimHash near-dedup":
            assert kept.where("doc_id = -3").count() == 1
        assert stage(spark, docs.limit(0), sf0001).count() == 0
        docs = kept.select(docs.columns)


def test_rows_with_one_id_or_none_are_judged_by_their_text(spark):
    texts = [f"text {i} is about {' '.join(f'{w}{i}' for w in 'abcdefghijklmnop')}" for i in range(6)]
    made = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (8, texts[4]), (None, texts[5])]
    docs = spark.createDataFrame([(*row, "s", 3) for row in made], "doc_id long, text string, source string, copy int")
    items = spark.createDataFrame([(1, texts[1]), (2, texts[2])], "item_id long, text string")
    left = lambda rows: sorted(r.text for r in rows.collect())
    assert left(stages.one_per_group(docs)) == texts
    assert left(stages.without_benchmarks(docs, items)) == sorted([texts[0], *texts[3:], texts[3]])
    mix = stages.mixed(docs)
    assert mix.columns == docs.columns and left(mix) == left(stages.mixed(docs))


def test_the_whole_pipeline(spark, sf0001):
    corpus = corpus_pipeline.run(spark, sf0001)
    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert corpus.groupBy("doc_id").count().where("count > 2").count() == 0
    assert 0.5 * before.count() < corpus.select("doc_id").distinct().count() < before.count()

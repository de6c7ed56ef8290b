"""Language and quality models on held-out rows, and their answers to odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from latencylens.llm.language_id import identify_languages
from latencylens.llm.quality import score_quality
from latencylens.llm.texts import share_of_rows

ODD = [(-1, None), (-2, ""), (-3, "12 -- 7"), (-4, "é"), (-5, "the of and " * 200_000)]


def with_odd_rows(docs):
    odd = docs.sparkSession.createDataFrame(ODD, "doc_id long, text string")
    return docs.unionByName(odd, allowMissingColumns=True).withColumn("score", F.lit("taken"))


def test_languages_of_held_out_documents(spark, sf001):
    docs = with_odd_rows(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = identify_languages(docs)
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in found.where("doc_id < 0").collect()}
    assert [odd[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3
    assert odd[-4].lang_pred != "und" and odd[-5].lang_pred == "en"
    assert found.where("score not between 0 and 1").count() == 0


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs).select("lang_pred", "score").collect() == [("und", 0.0)]
    assert identify_languages(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    docs = with_odd_rows(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = score_quality(docs, labels)
    rows = found.join(labels, "doc_id").where("held_out")
    assert rows.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    assert found.where("score is null or score not between 0 and 1").count() == 0
    assert found.count() == docs.count()


def test_quality_learned_from_good_labels_only(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = score_quality(docs, labels.where("quality = 1")).join(labels, "doc_id").where("held_out")
    assert rows.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_with_one_kind_of_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    good = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, good).collect()} == {1.0}
    assert {r.score for r in score_quality(docs, good.limit(0)).collect()} == {0.5}


def test_a_sample_of_rows_without_ids_keeps_its_size(spark):
    rows = spark.range(10_000).select(F.lit(None).cast("long").alias("id"), F.concat(F.lit("text "), "id").alias("text"))
    assert 50 < rows.where(share_of_rows(0.01, F.col("id"), F.col("text"))).count() < 150

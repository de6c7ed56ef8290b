"""The training-data jobs: each reads its tables from a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latencylens.llm.decontamination import find_contamination
from latencylens.llm.language_id import identify_languages
from latencylens.llm.lexical_search import search_documents
from latencylens.llm.line_dedup import drop_boilerplate
from latencylens.llm.main_text import extract_main_text
from latencylens.llm.mixing import mix_sources
from latencylens.llm.near_duplicates import group_near_duplicates
from latencylens.llm.nearest import find_nearest
from latencylens.llm.quality import score_quality
from latencylens.llm.shingle_duplicates import group_similar_documents
from latencylens.llm.token_alignment import align_tokens, rate_links
from latencylens.session import configure
from latencylens.sources.tables import table_path

#: Every so many ids, a vector is also a query.
QUERY_STEP = 100


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest(vectors, vectors.where(f"vec_id % {QUERY_STEP} = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return identify_languages(read(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and how many items it is from."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document, for sources weighing 5, 2, 1 and so on."""
    return mix_sources(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its site repeats on many pages."""
    return drop_boilerplate(read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are.

    ``tokenizers`` is the folder with the tokenizers' files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = aligned.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", digest.alias("groups_sha256"), "links")
    return rate_links(counted).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with mostly the same word pairs that each document is in."""
    return group_similar_documents(read(spark, data_dir, "documents"))

"""Operators as corpus stages: documents in, the documents that stay out.

Each stage keeps all columns.  Decisions are joined back by a hash of a row's id and text, so
different texts that share an id, or have none, are judged each by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latencylens.llm.decontamination import find_contamination
from latencylens.llm.joins import small_side
from latencylens.llm.language_id import UNKNOWN, identify_languages
from latencylens.llm.line_dedup import drop_boilerplate
from latencylens.llm.mixing import mix_sources
from latencylens.llm.near_duplicates import group_near_duplicates
from latencylens.llm.texts import held_out
from latencylens.session import settle

#: Texts whose language is less certain than this are no prose of any learned language.
MIN_LANGUAGE_SCORE = 0.3


def _keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with ``__key``: equal only for rows with the same id and text."""
    return documents.withColumn("__key", F.xxhash64("doc_id", "text"))


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` without the rows whose key is in the first column of ``dropped``."""
    dropped = small_side(dropped.toDF("__key").distinct())
    return _keyed(documents).join(dropped, "__key", "left_anti").select(documents.columns)


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Documents in a language that the classifier knows."""
    labelled = _keyed(documents).withColumn("lang", F.when(~held_out(F.col("doc_id")), F.col("lang")))
    found = identify_languages(labelled, "__key")
    return _without(documents, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)).select("__key"))


def without_boilerplate(documents: DataFrame) -> DataFrame:
    """Documents without their sites' boilerplate lines; those made of nothing else go."""
    cleaned = drop_boilerplate(documents).where(r"lines_dropped = 0 or text rlike '\\S'")
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cleaned.select(documents.columns)


def one_per_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__key")
    groups = settle(group_near_duplicates(_keyed(documents).select(name.alias("name"), "text"), "name"))
    kept = _without(documents, groups.where("name != component_id").select("name.__key"))
    repeated = groups.groupBy("name.__key").count().where("count > 1").select("__key")
    if repeated.isEmpty():
        return kept
    # rows equal in id and text: one of them stays
    twice, kept = small_side(repeated), _keyed(kept)
    once = kept.join(twice, "__key", "left_semi").dropDuplicates(["__key"])
    return kept.join(twice, "__key", "left_anti").unionByName(once).select(documents.columns)


def without_benchmarks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated by benchmark text."""
    found = find_contamination(_keyed(documents), benchmark, "__key")
    return _without(documents, found.where("contaminated").select("__key"))


def mixed(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them.

    Copies are numbered in ``copy``, unless the documents have a column of that name.
    """
    keyed = _keyed(documents)
    copies = mix_sources(keyed, "__key").groupBy("__key").agg(F.max("copies").alias("__copies"))
    taken = keyed.join(small_side(copies.where("__copies > 0")), "__key")
    taken = taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return taken.select(*documents.columns, *([] if "copy" in documents.columns else [F.col("__copy").alias("copy")]))

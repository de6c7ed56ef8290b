"""Mix sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latencylens.session import settle

#: Weights dealt to the sources in order, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: The mix holds this many times the words of all sources.
BUDGET = 1.5
#: No source is repeated more often than this.
MAX_REPEATS = 2.0
#: Documents whose extra copies are drawn together.
CHUNK = 5_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    plain = F.translate(text, "\t\n\x0b\f\r", "     ")
    # after this, a space stands before every word and nowhere else
    return F.coalesce(F.regexp_count(F.concat(F.lit(" "), plain), F.lit(" [^ ]")), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Adds ``target`` to (source, source_size, ...), one row per source.

    Sources in code point order, null last, take the weights in turn and share ``budget``
    times all words.  A source's target stops at ``max_repeats`` times its size and the
    excess goes to the others by weight, until none is above.  In order of size over weight
    the stopped sources come first, so running sums give the final share per weight.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    dealt = sources.withColumn("weight", turn).withColumn("cap", cap)
    first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(first), F.lit(0.0))
    left = F.sum("source_size").over(every) * F.lit(float(budget)) - F.coalesce(F.sum("cap").over(first), F.lit(0.0))
    # what a weight of one gets if exactly the sources before this one are stopped
    shared = dealt.withColumn("level", left / rest)
    # it rises while the next source has to be stopped too, and falls from there on
    level = F.max("level").over(every)
    target = F.least("cap", level * F.col("weight"))
    return shared.withColumn("target", target).drop("weight", "cap", "level")


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = BUDGET,
    max_repeats: float = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """How many copies of each document the mix takes, one row per document.

    A source's repetition rate is its target over its words.  Each document is taken
    floor(rate) times, plus once more with a chance equal to the fraction.  The draws are
    seeded by hashes of the ids, so reruns agree, and made so that a source's total stays
    near its target (see ``draw_copies``).  Rows with a null source form one source; empty
    and null texts have size 0; rows without ids draw by their texts, and repeated
    rows share a chance but not always the number.

    Returns id, source, size, source_size, target, copies and taken (size * copies).
    """
    sized = settle(
        documents.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(id_col, text_col).alias("key"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights, budget, max_repeats).select(
        F.col("source").alias("of"), "source_size", "target", F.ceil(F.col("documents") / CHUNK).alias("chunks")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn_by = F.when(F.col("id").isNull(), F.xxhash64("key", F.lit(seed + 1))).otherwise(F.xxhash64("id", F.lit(seed + 1)))
    chance = F.pmod(drawn_by, F.lit(1 << 30)) / F.lit(float(1 << 30))
    rated = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumns({"rate": rate, "draw": chance, "chunk": F.pmod(F.xxhash64("key", F.lit(seed)), "chunks")})
        .drop("key")
    )
    kept = ["id", "source", "size", "source_size", "target"]
    types = ", ".join(f"{name} {kind}" for name, kind in rated.select(*kept).dtypes)
    drawn = rated.groupBy("source", "chunk").applyInArrow(draw_copies, f"{types}, copies int")
    return drawn.withColumn("taken", F.col("size") * F.col("copies")).withColumnsRenamed({"id": id_col, "source": source_col})


def draw_copies(chunk: pa.Table) -> pa.Table:
    """Adds ``copies`` to a chunk of one source's documents.

    The extra copies are drawn from the largest document to the smallest.  The chance is
    what is still wanted over what is still to come, in words.  Over all outcomes that is
    the rate's fraction for every document, and what a large one adds or leaves out is made
    up for by the smaller ones after it.
    """
    size, draw = chunk["size"].to_numpy(), chunk["draw"].to_numpy()
    rate = chunk["rate"][0].as_py()
    whole = int(rate)
    extra = np.zeros(len(size), dtype=np.int32)
    ahead = int(size.sum())
    wanted = (rate - whole) * ahead
    for i in np.lexsort((draw, -size)).tolist():
        if draw[i] * ahead < wanted:
            extra[i] = 1
            wanted -= size[i]
        ahead -= size[i]
    copies = pa.array(whole + extra, pa.int32())
    return chunk.select(["id", "source", "size", "source_size", "target"]).append_column("copies", copies)

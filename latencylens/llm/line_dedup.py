"""Drop boilerplate lines: those that a large share of one site's pages repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latencylens.session import settle

#: A line on more than this share of a site's pages is boilerplate.
MAX_SHARE = 0.05
#: A line on fewer pages is kept, whatever the share: small sites prove nothing.
MIN_PAGES = 5
#: The boilerplate lists are sent to all executors up to this many lines in total.
BROADCAST_LINES = 200_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _mark(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r\v\f")))


def boilerplate_lines(
    documents: DataFrame, site_col: str, text_col: str, max_share: float, min_pages: int
) -> DataFrame:
    """Per site, the hashes of its boilerplate lines (site, marks).

    Copies of a page count as one page, so that a much copied page does not lose its text:
    pages are copies if they have the same set of lines.  A site lists fewer than
    lines-per-page / ``max_share`` lines, however many pages it has.
    """
    pages = documents.select(F.col(site_col).alias("site"), _lines(F.col(text_col)).alias("lines")).select(
        "site",
        F.array_distinct(F.transform("lines", _mark)).alias("marks"),
    ).withColumn("page", F.xxhash64(F.array_sort("marks")))
    # the mark null stands for the page itself, so one pass counts lines and pages
    seen = pages.select("site", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), "marks")).alias("mark"))
    counts = settle(seen.distinct().groupBy("site", "mark").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages))
    totals = counts.where("mark is null").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    return (
        counts.where("mark is not null")
        .join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("pages") > max_share * F.col("total"))
        .groupBy("site")
        .agg(F.collect_set("mark").alias("marks"))
    )


def drop_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``documents`` with boilerplate lines taken out of the text, and ``lines_dropped``.

    A line is boilerplate if it stands on more than ``max_share`` of its site's pages and
    on at least ``min_pages``; white space around it does not count.  Empty lines are
    lines like any other.  Rows with a null site form one site; a null text stays null and
    an empty one empty.  Every row and column is kept; a column named ``lines_dropped`` is
    replaced.  A repeated row counts as one page.
    """
    sites = settle(boilerplate_lines(documents, site_col, text_col, max_share, min_pages))
    listed = sites.agg(F.sum(F.size("marks"))).first()[0] or 0
    sites = sites.select(F.col("site").alias("__site"), F.col("marks").alias("__marks"))
    sites = F.broadcast(sites) if listed <= BROADCAST_LINES else sites
    lines = _lines(F.col(text_col))
    kept = F.filter(lines, lambda x: ~F.array_contains("__marks", _mark(x)))
    joined = documents.join(sites, F.col(site_col).eqNullSafe(F.col("__site")), "left")
    changed = F.col("__marks").isNotNull() & F.col(text_col).isNotNull()
    return (
        joined.withColumn("lines_dropped", F.when(changed, F.size(lines) - F.size(kept)).otherwise(0))
        .withColumn(text_col, F.when(F.col("lines_dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col)))
        .drop("__site", "__marks")
    )

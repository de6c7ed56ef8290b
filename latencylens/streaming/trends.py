"""Live per-minute latency and query-count trends per endpoint.

Every micro-batch writes what it adds to each minute: requests and query counts per
distinct latency.  Reading the trends adds these parts up, and the stream itself merges old
ones, so their number stays small.  No minute is ever closed, so an event counts in its own
minute however late it arrives, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latencylens.functions.numeric import half_up_interpolated, rounded_ratio
from latencylens.streaming.parts import PartTable
from latencylens.streaming.sources import trigger_options


def minute_parts(events: DataFrame) -> DataFrame:
    """What a batch of events adds to its minutes, one row per distinct latency."""
    return events.groupBy("endpoint", F.date_trunc("minute", "timestamp").alias("minute"), "latency_ms").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("db_query_count").alias("counted"),
        F.sum("db_query_count").alias("queries"),
        F.max("db_query_count").alias("max_queries"),
    )


def add_up(parts: DataFrame) -> DataFrame:
    """Several parts as one of the same form."""
    sums = [F.sum(name).alias(name) for name in ("requests", "counted", "queries")]
    return parts.groupBy("endpoint", "minute", "latency_ms").agg(*sums, F.max("max_queries").alias("max_queries"))


def trend_parts(path: str) -> PartTable:
    """The parts that ``start_trends`` writes below ``path``, by day."""
    columns = "endpoint string, minute timestamp, latency_ms double, requests long, counted long, queries long, max_queries int"
    return PartTable(path, columns, "minute", merge=add_up)


def merge_parts(parts: DataFrame) -> DataFrame:
    """Requests, mean and p95 latency, mean and max queries of every minute."""
    timed = F.when(F.col("latency_ms").isNotNull(), F.col("requests"))
    total = F.sum(F.col("latency_ms").cast("decimal(18,6)") * F.col("requests").cast("decimal(12,0)"))
    return parts.groupBy("endpoint", "minute").agg(
        F.sum("requests").alias("requests"),
        rounded_ratio(total, F.sum(timed), 2).alias("avg_latency_ms"),
        half_up_interpolated(F.percentile("latency_ms", 0.95, F.col("requests")), 2).alias("p95_latency_ms"),
        rounded_ratio(F.sum("queries"), F.nullif(F.sum("counted"), F.lit(0)), 1).alias("avg_query_count"),
        F.max("max_queries").alias("max_query_count"),
    )


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """The trends of all minutes written so far by ``start_trends``."""
    return merge_parts(trend_parts(path).read(spark))


def start_trends(
    events: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start the trend stream; a batch that is run again replaces its own part."""
    parts = trend_parts(out_path)
    return (
        events.writeStream.foreachBatch(lambda batch, number: parts.add(minute_parts(batch), number))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )

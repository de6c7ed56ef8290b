"""Continuous payload ingest: validate arriving payloads and append them to the archive.

Two file-sink queries read the same payload stream, each with its own checkpoint:

* the archive, partitioned by event year/month/day/hour, holding valid events in
  archive form (late events land under their own event hour, never dropped);
* the ingest log, partitioned by ``outcome``, holding every payload with its typed
  columns and reject reason; ``outcome=rejected`` is the quarantine folder.

File sinks commit each micro-batch through their metadata log, so a restart from the
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latencylens.schemas import EVENT_COLUMNS
from latencylens.sources.archive import PARTITION_COLUMNS, to_archive_rows
from latencylens.sources.payloads import validate_payloads
from latencylens.streaming.sources import trigger_options

COMMIT_INTERVAL = "5 minutes"


def start_ingest(
    payloads: DataFrame,
    archive_path: str,
    log_path: str,
    checkpoint_root: str,
    available_now: bool = False,
    interval: str = COMMIT_INTERVAL,
) -> list[StreamingQuery]:
    """Start the archive and ingest-log queries over a payload stream."""
    validated = validate_payloads(payloads)
    trig = trigger_options(available_now, interval)
    archive = (
        to_archive_rows(validated.filter(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS))
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", f"{checkpoint_root}/archive")
        .trigger(**trig)
        .start(archive_path)
    )
    log = (
        validated.select(
            *EVENT_COLUMNS,
            "received_at",
            "reject_reason",
            "value",
            F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
        )
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("checkpointLocation", f"{checkpoint_root}/log")
        .trigger(**trig)
        .start(log_path)
    )
    return [archive, log]


def read_ingest_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every ingested payload: event columns, ``received_at`` and ``reject_reason``."""
    return spark.read.parquet(log_path).select(*EVENT_COLUMNS, "received_at", "reject_reason")


def read_quarantine(spark: SparkSession, log_path: str) -> DataFrame:
    """The rejected payloads of an ingest log: raw value, receive time and reason."""
    return spark.read.parquet(log_path).filter(F.col("outcome") == "rejected").select(
        "value", "received_at", "reject_reason"
    )

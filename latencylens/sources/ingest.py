"""Batch payload ingest: validate, archive the valid events, quarantine the rejects."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latencylens.schemas import EVENT_COLUMNS
from latencylens.sources.archive import write_archive
from latencylens.sources.payloads import validate_payloads

QUARANTINE_COLUMNS = ["value", "received_at", "reject_reason"]


def ingest_payload_batch(payloads: DataFrame, archive_path: str, quarantine_path: str) -> DataFrame:
    """Validate every payload, append valid events to the archive and rejects to quarantine.

    Returns one row per payload: the typed event columns (null when rejected),
    ``received_at`` and ``reject_reason`` (null when valid).  Nothing is written for an
    empty input.  Validation runs once: its rows are kept (memory, spilling to disk)
    for the two writes and the returned frame; a lost block is recomputed from the
    payloads.
    """
    validated = validate_payloads(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    valid = validated.filter(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)
    write_archive(valid, archive_path)
    rejects = validated.filter(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(quarantine_path)
    return validated.select(*EVENT_COLUMNS, "received_at", "reject_reason")

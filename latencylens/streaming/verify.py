"""Live recovery verification after each fix deploy.

Successful fix deploys, non-5xx request events and heartbeats arrive in one stream.  Every
micro-batch stores its events by hour and keeps the deploys without a verdict, then checks
these against the stored events of their hours, with the rule of the batch check.  Without
an open check it reads no stored event, and a verdict is looked up only when a deploy
arrives.  A verdict is written once, when the newest time until now has passed its check;
heartbeats move that time on without traffic, so a fix that never recovers still fails at
300 s.  Nothing is too late to be stored: a late deploy gets its verdict, and a late event
counts in all checks still open.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latencylens.functions.timewin import ts_lit
from latencylens.operators.decisions import CHECK_FOR_SEC, RECOVERY_WINDOW_SEC, verify_recovery
from latencylens.sources.snapshots import read_snapshot, write_snapshot
from latencylens.streaming.parts import HOUR, PartTable
from latencylens.streaming.sources import newest_time, trigger_options

# A check waits this long for events that arrive late.
GRACE_SEC = 120

EVENTS = "timestamp timestamp, endpoint string, status_code int, latency_ms double"
DEPLOYS = "endpoint string, incident_id string, deployed_at timestamp, succeeded boolean, baseline_latency_ms double"
ARRIVED = f"{EVENTS}, {DEPLOYS.partition(', ')[2]}, heartbeat timestamp"
VERDICT_SCHEMA = "incident_id string, endpoint string, recovered boolean, check_at timestamp, elapsed_sec double, reading_ms double"


def stored_events(path: str) -> PartTable:
    """The events that ``start_verify`` keeps below ``path``, by hour."""
    return PartTable(f"{path}/events", EVENTS, "timestamp", HOUR)


def stored_verdicts(path: str) -> PartTable:
    """The verdicts that ``start_verify`` writes below ``path``."""
    return PartTable(f"{path}/verdicts", VERDICT_SCHEMA, "check_at")


def verification_input(fix_deploys: DataFrame, events: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """One stream of all three kinds of rows; each kind leaves the columns of the others null."""
    kinds = [
        fix_deploys.filter("succeeded"),
        events.filter(F.col("status_code") < 500),
        heartbeats.select(F.col("ts").alias("heartbeat")),
    ]
    columns = [column.split() for column in ARRIVED.split(", ")]
    rows = [
        kind.select(*[(F.col(name) if name in kind.columns else F.lit(None)).cast(dtype).alias(name) for name, dtype in columns])
        for kind in kinds
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """All verdicts written so far by ``start_verify``, one per incident."""
    return stored_verdicts(path).read(spark)


def _without(deploys: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The deploys of incidents that have no verdict."""
    known = verdicts.select(F.col("incident_id").alias("known"))
    return deploys.join(known, F.col("incident_id").eqNullSafe(F.col("known")), "left_anti")


def _verdict_writer(path: str, grace_sec: int):
    events, verdicts = stored_events(path), stored_verdicts(path)

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        events.add(batch.filter("timestamp IS NOT NULL").select("timestamp", "endpoint", "status_code", "latency_ms"), number)
        deploys = batch.filter("deployed_at IS NOT NULL").select("endpoint", "incident_id", "deployed_at", "succeeded", "baseline_latency_ms")
        now = newest_time(batch, "timestamp", "deployed_at", "heartbeat")
        if number > 0:
            if not deploys.isEmpty():
                deploys = _without(deploys, verdicts.read(spark, number - 1))
            deploys = deploys.unionByName(read_snapshot(spark, f"{path}/open", str(number - 1), deploys.schema))
        due = F.lit(False) if now is None else F.col("check_at") <= ts_lit(now - timedelta(seconds=grace_sec))
        verdicts.add(verify_recovery(deploys, _events_of(deploys, events, number)).filter(due), number)
        write_snapshot(_without(deploys, verdicts.added(spark, number)), f"{path}/open", str(number))
        batch.unpersist()

    return write


def _events_of(deploys: DataFrame, events: PartTable, number: int) -> DataFrame:
    """The stored events of the hours in which ``deploys`` are checked."""
    spark = deploys.sparkSession
    edges = [F.date_trunc("hour", F.col("deployed_at") + F.lit(timedelta(seconds=s))) for s in (-RECOVERY_WINDOW_SEC, CHECK_FOR_SEC)]
    hours = deploys.select(F.explode(F.array(*edges)).alias("hour")).select(events.span_of(F.col("hour"))).distinct()
    return events.read(spark, number, [row[0] for row in hours.collect()])


def start_verify(
    inputs: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "10 seconds",
    grace_sec: int = GRACE_SEC,
) -> StreamingQuery:
    """Start the live recovery checker; a batch that is run again replaces its own rows and verdicts."""
    return (
        inputs.writeStream.foreachBatch(_verdict_writer(path, grace_sec))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )

"""Structured Streaming jobs, run to completion over what is available and read back.

Each job starts its queries with checkpoints below a new shared folder, drains the
input (``availableNow``), waits for the queries to stop and returns the sink's
content.  With ``available_now=False`` the same queries run continuously.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latencylens.functions.timewin import DEFAULT_AS_OF, events_near
from latencylens.operators import detection as det
from latencylens.plans.jobs import refresh_baselines
from latencylens.session import configure, fresh_dir
from latencylens.sources.ingest import ingest_payload_batch as ingest_batch
from latencylens.sources.tables import read_table
from latencylens.streaming import detect as sd
from latencylens.streaming import ingest as si
from latencylens.streaming import trends as st
from latencylens.streaming import verify as sv
from latencylens.streaming.sources import heartbeat_at, read_stream, wall_clock


def _drain(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_payload_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all payloads, archive the valid ones and quarantine the rejects."""
    configure(spark)
    root = fresh_dir(spark, "ingest")
    return ingest_batch(read_table(spark, data_dir, "ingest_payloads"), f"{root}/archive", f"{root}/quarantine")


def stream_ingest(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Payloads as a stream into the hour-partitioned archive and the ingest log."""
    configure(spark)
    root = fresh_dir(spark, "stream-ingest")
    queries = si.start_ingest(
        read_stream(spark, data_dir, "ingest_payloads"),
        f"{root}/archive",
        f"{root}/log",
        f"{root}/checkpoints",
        available_now=available_now,
    )
    _drain(queries)
    return si.read_ingest_log(spark, f"{root}/log")


def stream_trends(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Per-minute trends from the request event stream, late events included."""
    configure(spark)
    root = fresh_dir(spark, "stream-trends")
    q = st.start_trends(
        read_stream(spark, data_dir, "request_events"), f"{root}/out", f"{root}/checkpoint", available_now=available_now
    )
    _drain([q])
    return st.read_trends(spark, f"{root}/out")


def stream_detect(
    spark: SparkSession, data_dir: str, available_now: bool = True, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Live detection over the event stream against the baselines stored at ``as_of``.

    Its firings are turned into regression records.
    """
    configure(spark)
    root = fresh_dir(spark, "stream-detect")
    baselines = refresh_baselines(spark, data_dir, as_of, f"{root}/baselines")
    query = sd.start_detect(
        read_stream(spark, data_dir, "request_events"),
        read_table(spark, data_dir, "incident_log"),
        root,
        f"{root}/checkpoint",
        baselines,
        available_now=available_now,
    )
    _drain([query])
    firings = sd.read_firings(spark, root)
    events = events_near(read_table(spark, data_dir, "request_events"), firings, "fired_at", det.TREND_WINDOW_MIN)
    return det.build_regressions(firings, events, baselines)


def stream_verify(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Live recovery verdicts from the fix-deploy and request event streams.

    When draining what is available, a heartbeat one day after the newest deploy lets every
    check end, as the passing of time does in a live run.
    """
    configure(spark)
    root = fresh_dir(spark, "stream-verify")
    heartbeats = wall_clock(spark)
    if available_now:
        newest = read_table(spark, data_dir, "fix_deploys").agg(F.max("deployed_at")).first()[0]
        heartbeats = heartbeat_at(spark, f"{root}/clock", newest and newest + timedelta(days=1))
    inputs = sv.verification_input(
        read_stream(spark, data_dir, "fix_deploys"), read_stream(spark, data_dir, "request_events"), heartbeats
    )
    _drain([sv.start_verify(inputs, root, f"{root}/checkpoint", available_now=available_now)])
    return sv.read_verdicts(spark, root)

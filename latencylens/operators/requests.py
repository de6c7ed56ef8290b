"""The monitored app's raw request log turned into request events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_SESSION = "default"
UNKNOWN_COMMIT = "unknown"
ANONYMOUS_PREFIX = "anonymous-request-"


def _latency_ms() -> F.Column:
    """Exact microsecond difference ended - started in ms, rounded half away from zero to 2 dp."""
    micros = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("decimal(20,0)")
    return F.round(micros / F.lit(1000), 2).cast("double")


def normalize_requests(request_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Request log rows as request events with defaults for missing session, commit and user.

    A missing user gets an id made from the request id, so it is stable and differs
    from every other user id.  Clock skew can make latency negative; it is kept.
    """
    return request_log.select(
        "request_id",
        F.col("ended_at").alias("timestamp"),
        F.col("path").alias("endpoint"),
        "method",
        "status_code",
        _latency_ms().alias("latency_ms"),
        F.coalesce(
            F.col("user_id"), F.concat(F.lit(ANONYMOUS_PREFIX), F.col("request_id").cast("string"))
        ).alias("user_id"),
        F.coalesce(F.col("session_id"), F.lit(DEFAULT_SESSION)).alias("session_id"),
        F.coalesce(F.col("commit_sha"), F.lit(UNKNOWN_COMMIT)).alias("commit_sha"),
        F.lit(0.0).alias("memory_mb"),
        F.lit(None).cast("string").alias("error_message"),
        *(keep or []),
    )


def _call_count() -> F.Column:
    return F.size(F.coalesce(F.col("db_call_ms"), F.array().cast("array<double>"))).cast("int")


def _call_time() -> F.Column:
    known = F.filter(F.coalesce(F.col("db_call_ms"), F.array().cast("array<double>")), lambda x: x.isNotNull())
    return F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x)


def _call_time_cents() -> F.Column:
    """Total known call time summed in decimal arithmetic and rounded half up to 2 dp."""
    known = F.filter(F.coalesce(F.col("db_call_ms"), F.array().cast("array<double>")), lambda x: x.isNotNull())
    zero = F.lit(0).cast("decimal(28,6)")
    total = F.aggregate(known, zero, lambda acc, x: (acc + x.cast("decimal(28,6)")).cast("decimal(28,6)"))
    return F.round(total, 2).cast("double")


def request_db_rollup(request_log: DataFrame) -> DataFrame:
    """Database call count (null timings count as calls) and total known time per request."""
    return request_log.select(
        "request_id", _call_count().alias("db_query_count"), _call_time().alias("db_query_time_ms")
    )


def request_log_to_events(request_log: DataFrame) -> DataFrame:
    """Request events ready for ingest, with database call counts and time (2 dp).

    One pass over the log: the call rollup is computed from the same row, not joined.
    """
    return normalize_requests(request_log.withColumn("_calls", _call_count()).withColumn(
        "_call_time", _call_time_cents()
    ), keep=["_calls", "_call_time"]).select(
        "request_id",
        "timestamp",
        "endpoint",
        "method",
        "status_code",
        "latency_ms",
        F.col("_calls").alias("db_query_count"),
        F.col("_call_time").alias("db_query_time_ms"),
        "user_id",
        "session_id",
        "memory_mb",
        "commit_sha",
        "error_message",
    )

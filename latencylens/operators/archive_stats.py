"""Reports over the whole archive: hourly health, quantiles, distinct users, commit impact.

All of them aggregate first (per endpoint and hour, day or commit) and compare
afterwards, so a hot endpoint or a long-lived commit is reduced by map-side partial
aggregation before anything is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latencylens.functions.timewin import seconds_between

# Relative error of the distinct-user sketch (HyperLogLog++).
DISTINCT_USERS_RSD = 0.02
# Accuracy of the approximate quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000
N_PLUS_ONE_FACTOR = 10.0


def _server_error() -> F.Column:
    return F.col("status_code") >= 500


def endpoint_hourly_health(events: DataFrame) -> DataFrame:
    """Per (endpoint, hour): traffic, server errors, exact interpolated percentiles, query load.

    Exact percentiles keep the distinct latencies of one endpoint-hour in memory;
    ``approx_latency_quantiles`` is the bounded-memory alternative.
    """
    pct = F.percentile("latency_ms", [0.5, 0.95, 0.99])
    return (
        events.withColumn("hour", F.date_trunc("hour", "timestamp"))
        .groupBy("endpoint", "hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(_server_error()).alias("server_errors"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            pct.alias("p"),
            F.avg("db_query_count").alias("avg_query_count"),
            F.max("memory_mb").alias("max_memory_mb"),
        )
        .select(
            "endpoint",
            "hour",
            "requests",
            "server_errors",
            (F.col("server_errors") / F.col("requests")).alias("error_rate"),
            "avg_latency_ms",
            F.col("p")[0].alias("p50_ms"),
            F.col("p")[1].alias("p95_ms"),
            F.col("p")[2].alias("p99_ms"),
            "avg_query_count",
            "max_memory_mb",
        )
    )


def approx_latency_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, p95 and p99 per (endpoint, hour) from a mergeable quantile sketch.

    Every reported value is a latency of the group; its rank is off by at most
    ``n / accuracy`` (0.1% of rank by default).
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        events.withColumn("hour", F.date_trunc("hour", "timestamp"))
        .groupBy("endpoint", "hour")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select(
            "endpoint",
            "hour",
            "requests",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
        )
    )


def approx_distinct_users(events: DataFrame, rsd: float = DISTINCT_USERS_RSD) -> DataFrame:
    """Estimated distinct users per (endpoint, UTC day) from a HyperLogLog++ sketch."""
    return (
        events.withColumn("day", F.to_date("timestamp"))
        .groupBy("endpoint", "day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("user_id", rsd).alias("est"),
        )
        .select("endpoint", "day", "requests", F.greatest(F.col("est"), F.lit(1)).cast("double").alias("users_estimate"))
    )


def _commit_sums(events: DataFrame) -> DataFrame:
    return events.groupBy("endpoint", "commit_sha").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("latency_ms").alias("latency_sum"),
        F.sum("db_query_count").alias("query_sum"),
        F.count_if(_server_error()).alias("errors"),
    )


def commit_impact(events: DataFrame) -> DataFrame:
    """Per (endpoint, commit): levels against the endpoint's other commits.

    Sums per commit come from one aggregation; the endpoint totals are a window over
    those few rows per endpoint, so "all other commits" is total minus own.
    """
    by_endpoint = Window.partitionBy("endpoint")
    s = _commit_sums(events)
    other_n = F.sum("requests").over(by_endpoint) - F.col("requests")
    other_lat = F.sum("latency_sum").over(by_endpoint) - F.col("latency_sum")
    other_avg = F.when(other_n > 0, other_lat / other_n)
    return (
        s.withColumn("other_avg_latency_ms", other_avg)
        .withColumn("avg_latency_ms", F.col("latency_sum") / F.col("requests"))
        .select(
            "endpoint",
            "commit_sha",
            "requests",
            "avg_latency_ms",
            (F.col("query_sum") / F.col("requests")).alias("avg_query_count"),
            (F.col("errors") / F.col("requests")).alias("error_rate"),
            "other_avg_latency_ms",
            F.when(F.col("other_avg_latency_ms") != 0, F.col("avg_latency_ms") / F.col("other_avg_latency_ms")).alias(
                "latency_ratio"
            ),
        )
    )


def n_plus_one_commits(events: DataFrame, factor: float = N_PLUS_ONE_FACTOR) -> DataFrame:
    """Commits whose mean queries per request exceed ``factor`` times the endpoint's other commits."""
    by_endpoint = Window.partitionBy("endpoint")
    s = _commit_sums(events)
    other_n = F.sum("requests").over(by_endpoint) - F.col("requests")
    other_q = F.sum("query_sum").over(by_endpoint) - F.col("query_sum")
    return (
        s.withColumn("other_avg_query_count", F.when(other_n > 0, other_q / other_n))
        .withColumn("avg_query_count", F.col("query_sum") / F.col("requests"))
        .filter(F.col("other_avg_query_count") > 0)
        .withColumn("query_ratio", F.col("avg_query_count") / F.col("other_avg_query_count"))
        .filter(F.col("query_ratio") > factor)
        .select("endpoint", "commit_sha", "requests", "avg_query_count", "other_avg_query_count", "query_ratio")
    )


def deploy_rollout_lag(deploys: DataFrame, events: DataFrame) -> DataFrame:
    """Per distinct deploy: the first archived request served by that commit at or after it.

    Events are reduced to the first timestamp per (commit, minute) before the join,
    so a commit that served a third of all traffic is a few rows per minute.  The
    deploy's own minute is resolved exactly from the raw events of that minute.
    """
    d = (
        deploys.filter(
            F.col("commit_sha").isNotNull() & (F.col("commit_sha") != "") & (F.col("commit_sha") != "unknown")
        )
        .select("deployed_at", "commit_sha")
        .distinct()
        .withColumn("deploy_minute", F.date_trunc("minute", "deployed_at"))
    )
    ev = events.select("commit_sha", "timestamp").withColumn("minute", F.date_trunc("minute", "timestamp"))
    per_minute = ev.groupBy("commit_sha", "minute").agg(F.min("timestamp").alias("first_ts"))
    later = (
        d.join(per_minute, "commit_sha")
        .filter(F.col("minute") > F.col("deploy_minute"))
        .groupBy("deployed_at", "commit_sha")
        .agg(F.min("first_ts").alias("later_first"))
    )
    same_minute = (
        d.join(ev.withColumnRenamed("minute", "deploy_minute"), ["commit_sha", "deploy_minute"])
        .filter(F.col("timestamp") >= F.col("deployed_at"))
        .groupBy("deployed_at", "commit_sha")
        .agg(F.min("timestamp").alias("same_first"))
    )
    first = F.least("same_first", "later_first")
    return (
        d.join(later, ["deployed_at", "commit_sha"], "left")
        .join(same_minute, ["deployed_at", "commit_sha"], "left")
        .select(
            "deployed_at",
            "commit_sha",
            first.alias("first_event_at"),
            seconds_between(first, F.col("deployed_at")).alias("lag_sec"),
        )
    )


def payload_lateness(validated: DataFrame) -> DataFrame:
    """Per hour of arrival: payloads, valid ones, timed ones, and how late timed ones arrive."""
    timed = F.col("has_timestamp")
    lateness = F.when(timed, seconds_between(F.col("received_at"), F.col("timestamp")))
    return (
        validated.withColumn("hour", F.date_trunc("hour", "received_at"))
        .withColumn("lateness", lateness)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count_if(F.col("reject_reason").isNull()).alias("valid"),
            F.count_if(timed).alias("timed"),
            F.count_if(F.col("lateness") > 60).alias("late_1m"),
            F.count_if(F.col("lateness") > 1800).alias("late_30m"),
            F.max("lateness").alias("max_lateness_sec"),
        )
    )

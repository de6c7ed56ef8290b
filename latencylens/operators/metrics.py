"""Hot-window metrics per endpoint at an evaluation time ``t``.

All windows are ``(t - N min, t]`` unless stated.  Endpoints are compared as exact
strings, and replayed (repeated) rows count every time.  The time filter is a plain
predicate on ``timestamp`` so it reaches the Parquet scan; the aggregations are
hash aggregates with a map-side partial step, so no endpoint's raw rows ever sit in
one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latencylens.functions.numeric import half_up_interpolated, mean_or_zero, rounded_mean, whole_text
from latencylens.functions.timewin import in_last, minus_minutes, ts_lit

def _ok() -> F.Column:
    """Requests that did not fail on the server side."""
    return F.col("status_code") < 500


def window_events(events: DataFrame, t: datetime, minutes: float) -> DataFrame:
    """Events in ``(t - minutes, t]``."""
    return events.filter(in_last(F.col("timestamp"), t, minutes))


def recent_latency(events: DataFrame, t: datetime, minutes: float = 3) -> DataFrame:
    """Mean latency of non-5xx requests per endpoint over the last ``minutes``.

    Every endpoint with any request in the window gets a row; one that answered
    only 5xx reads 0.0, which detection treats as "no reading".
    """
    return (
        window_events(events, t, minutes)
        .groupBy("endpoint")
        .agg(
            mean_or_zero(F.when(_ok(), F.col("latency_ms"))).alias("avg_latency_ms"),
            F.count_if(_ok()).alias("ok_requests"),
        )
    )


def minute_buckets(events: DataFrame, t: datetime, minutes: float = 30) -> DataFrame:
    """Per (endpoint, minute) sums over the trend window; empty minutes are absent."""
    return (
        window_events(events, t, minutes)
        .withColumn("minute", F.date_trunc("minute", "timestamp"))
        .groupBy("endpoint", "minute")
    )


def latency_trend(events: DataFrame, t: datetime) -> DataFrame:
    """Per-minute mean and interpolated p95 latency with request counts, oldest first."""
    by_minute = Window.partitionBy("endpoint").orderBy("minute")
    return (
        minute_buckets(events, t)
        .agg(
            rounded_mean(F.col("latency_ms"), 2).alias("avg_latency_ms"),
            half_up_interpolated(F.percentile("latency_ms", 0.95), 2).alias("p95_latency_ms"),
            F.count(F.lit(1)).alias("requests"),
        )
        .withColumn("position", F.row_number().over(by_minute))
    )


def query_count_trend(events: DataFrame, t: datetime) -> DataFrame:
    """Per-minute mean (1 dp) and maximum database queries per request, oldest first."""
    by_minute = Window.partitionBy("endpoint").orderBy("minute")
    return (
        minute_buckets(events, t)
        .agg(
            rounded_mean(F.col("db_query_count"), 1).alias("avg_query_count"),
            F.max("db_query_count").alias("max_query_count"),
        )
        .withColumn("position", F.row_number().over(by_minute))
    )


def _latest_buckets(events: DataFrame, t: datetime) -> DataFrame:
    """Query-count buckets with ``recency`` 1 for the newest minute of each endpoint."""
    newest_first = Window.partitionBy("endpoint").orderBy(F.desc("minute"))
    return query_count_trend(events, t).withColumn("recency", F.row_number().over(newest_first))


def recent_query_avg(events: DataFrame, t: datetime) -> DataFrame:
    """Unweighted mean of the rounded means of the (up to) three newest non-empty buckets."""
    return (
        _latest_buckets(events, t)
        .filter(F.col("recency") <= 3)
        .groupBy("endpoint")
        .agg(
            F.avg("avg_query_count").alias("avg_query_count"),
            F.count(F.lit(1)).cast("int").alias("buckets_used"),
        )
    )


def query_jump(events: DataFrame, t: datetime) -> DataFrame:
    """Recent bucket means against earlier ones, labelled N+1 above tenfold.

    ``recent`` is the mean of the last three buckets.  With ten or more buckets the
    divisor is the mean of the seven before them; with fewer it is the mean of the
    first three, which may overlap the recent ones.
    """
    b = _latest_buckets(events, t)
    n = F.count(F.lit(1))
    recent = F.avg(F.when(F.col("recency") <= 3, F.col("avg_query_count")))
    earlier7 = F.avg(
        F.when((F.col("recency") > 3) & (F.col("recency") <= 10), F.col("avg_query_count"))
    )
    first3 = F.avg(F.when(F.col("position") <= 3, F.col("avg_query_count")))
    return (
        b.groupBy("endpoint")
        .agg(
            n.cast("int").alias("buckets"),
            recent.alias("recent"),
            F.when(n >= 10, earlier7).otherwise(first3).alias("divisor"),
        )
        .filter((F.col("buckets") >= 2) & (F.col("divisor") > 0))
        .withColumn("ratio", F.col("recent") / F.col("divisor"))
        .withColumn(
            "pattern", F.when(F.col("ratio") > 10, F.lit("n_plus_one")).otherwise(F.lit("moderate"))
        )
        .select("endpoint", "buckets", "recent", "divisor", "ratio", "pattern")
    )


BAR_CHAR = "█"


def query_profile(events: DataFrame, t: datetime) -> DataFrame:
    """Text profile of the ten newest query-count buckets: ``  HH:mm | bar N queries/req``."""
    b = _latest_buckets(events, t).filter(F.col("recency") <= 10)
    bar_len = F.least(F.floor(F.col("avg_query_count") / 5), F.lit(40)).cast("int")
    return (
        b.withColumn("label", F.date_format("minute", "HH:mm"))
        .withColumn("bar", F.repeat(F.lit(BAR_CHAR), bar_len))
        .withColumn("queries_text", whole_text(F.col("avg_query_count")))
        .withColumn(
            "line",
            F.concat(
                F.lit("  "), F.col("label"), F.lit(" | "), F.col("bar"), F.lit(" "),
                F.col("queries_text"), F.lit(" queries/req"),
            ),
        )
        .select("endpoint", "minute", "label", "bar", "queries_text", "line")
    )


def affected_users(
    events: DataFrame, t: datetime, since: datetime | None = None, threshold: float = 100.0
) -> DataFrame:
    """Distinct users per endpoint with a request after ``since`` slower than ``threshold``."""
    since = since if since is not None else minus_minutes(t, 10)
    return (
        events.filter(
            (F.col("timestamp") > ts_lit(since))
            & (F.col("timestamp") <= ts_lit(t))
            & (F.col("latency_ms") > threshold)
        )
        .groupBy("endpoint", "user_id")
        .agg(F.count(F.lit(1)).alias("slow_requests"))
    )


def commit_first_seen(events: DataFrame, t: datetime) -> DataFrame:
    """Commits per endpoint in the last 30 min, ranked newest first appearance first."""
    newest = Window.partitionBy("endpoint").orderBy(F.desc("first_seen"), F.desc("commit_sha"))
    return (
        window_events(events, t, 30)
        .groupBy("endpoint", "commit_sha")
        .agg(F.min("timestamp").alias("first_seen"))
        .withColumn("rank", F.row_number().over(newest))
    )


def suspect_commit(events: DataFrame, t: datetime) -> DataFrame:
    """The commit whose first appearance in the last 30 min is latest (ties: larger sha)."""
    firsts = (
        window_events(events, t, 30)
        .groupBy("endpoint", "commit_sha")
        .agg(F.min("timestamp").alias("first_seen"))
    )
    best = F.max(F.struct("first_seen", "commit_sha"))
    return (
        firsts.groupBy("endpoint")
        .agg(best.alias("b"))
        .select("endpoint", F.col("b.commit_sha").alias("commit_sha"), F.col("b.first_seen").alias("first_seen"))
    )


def commit_stats(scoped: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and commit: first appearance, row count and metric sums.

    Reducing to one row per commit first keeps later steps off the raw rows, so a
    hot endpoint costs one partial aggregate, not a join of all its events.
    """
    return scoped.groupBy(*keys, "commit_sha").agg(
        F.min("timestamp").alias("first_seen"),
        F.count(F.lit(1)).alias("n"),
        F.sum("latency_ms").alias("latency_sum"),
        F.sum("db_query_count").alias("query_sum"),
        F.sum("db_query_time_ms").alias("db_time_sum"),
        F.sum("memory_mb").alias("memory_sum"),
    )


def excluding_suspect(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Suspect commit per key and the means over every other commit (0.0 if none)."""
    per_key = Window.partitionBy(*keys)
    best = F.max(F.struct("first_seen", "commit_sha")).over(per_key)
    marked = stats.withColumn("suspect_commit", best["commit_sha"])
    other = F.col("commit_sha") != F.col("suspect_commit")
    n_other = F.sum(F.when(other, F.col("n")))

    def mean_other(c: str):
        return F.coalesce(F.try_divide(F.sum(F.when(other, F.col(c))), n_other), F.lit(0.0))

    return marked.groupBy(*keys, "suspect_commit").agg(
        mean_other("latency_sum").alias("avg_latency_ms"),
        mean_other("query_sum").alias("avg_query_count"),
        mean_other("db_time_sum").alias("avg_db_time_ms"),
        mean_other("memory_sum").alias("avg_memory_mb"),
    )


def stats_excluding_commit(events: DataFrame, t: datetime) -> DataFrame:
    """Means over the last 30 min of every commit other than the suspect (0.0 if none).

    "Other" means any other commit, earlier or later than the suspect.
    """
    stats = commit_stats(window_events(events, t, 30), ["endpoint"])
    return excluding_suspect(stats, ["endpoint"])


def active_endpoints(events: DataFrame, t: datetime) -> DataFrame:
    """Endpoints with a request in the last 30 min, with their request counts."""
    return window_events(events, t, 30).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))


def retain_recent(events: DataFrame, t: datetime, minutes: float = 30) -> DataFrame:
    """The hot data set: rows with ``t - minutes <= timestamp <= t`` (old edge inclusive)."""
    start = ts_lit(minus_minutes(t, minutes))
    return events.filter((F.col("timestamp") >= start) & (F.col("timestamp") <= ts_lit(t)))


def event_count(events: DataFrame, t: datetime) -> DataFrame:
    """Number of events the 30 min hot window retains at ``t``."""
    return retain_recent(events, t).agg(F.count(F.lit(1)).alias("events"))


def rolling_health(events: DataFrame, t: datetime, last_n: int = 20) -> DataFrame:
    """Health band from the mean of each endpoint's last ``last_n`` latencies up to ``t``.

    ``row_number() <= n`` plans a per-partition top-k before the shuffle, so a hot
    endpoint ships only its own ``n`` newest rows per input partition.
    """
    newest = Window.partitionBy("endpoint").orderBy(F.desc("timestamp"), F.desc("latency_ms"))
    last = (
        events.filter(F.col("timestamp") <= ts_lit(t))
        .select("endpoint", "timestamp", "latency_ms")
        .withColumn("rn", F.row_number().over(newest))
        .filter(F.col("rn") <= last_n)
    )
    mean = F.col("avg_latency_ms")
    return (
        last.groupBy("endpoint")
        .agg(F.avg("latency_ms").alias("avg_latency_ms"), F.count(F.lit(1)).cast("int").alias("samples"))
        .withColumn(
            "band",
            F.when(mean < 50, F.lit("ok")).when(mean < 200, F.lit("warning")).otherwise(F.lit("critical")),
        )
    )

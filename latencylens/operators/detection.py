"""Regression detection: anomaly scores, readings at every 10 s tick, three strikes, records.

A reading at tick ``c`` is the mean latency of non-5xx requests in ``(c - 3 min, c]``
and the mean of the newest three non-empty minute buckets of query counts in
``(c - 30 min, c]``, each bucket's mean rounded to 1 dp.  The score is the larger of
the two ratios to the endpoint's baseline.

For a backtest every tick of a day is evaluated at once.  Events are first summed
per (endpoint, tick, minute); all later steps run on those sums, whose number is
bounded by the ticks of the day, not by the traffic of a hot endpoint.  The readings of
an endpoint's day are taken in one vectorized function, as each is a range of sorted rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from latencylens.functions.numeric import ratio_or_zero
from latencylens.functions.timewin import TICK_SECONDS, tick_ceil, ts_lit, utc, weekday_monday0
from latencylens.operators import baselines as bl
from latencylens.operators.metrics import recent_latency, recent_query_avg

ANOMALY_THRESHOLD = 3.0
STRIKES_TO_FIRE = 3
LATENCY_WINDOW_MIN = 3
TREND_WINDOW_MIN = 30
USER_WINDOW_MIN = 5
SLOW_USER_FACTOR = 2.0
MAX_LISTED_USERS = 50


def _minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def score_columns(latency: Column, queries: Column, base_latency: Column, base_queries: Column) -> Column:
    """The larger of the latency and query ratios; a zero base contributes 0."""
    return F.greatest(ratio_or_zero(latency, base_latency), ratio_or_zero(queries, base_queries))


def anomaly_score(events: DataFrame, t: datetime, endpoint_baselines: DataFrame | None = None) -> DataFrame:
    """Score every endpoint with a non-zero latency reading at ``t``.

    ``endpoint_baselines`` (endpoint, avg_latency_ms, avg_query_count) is the output
    of the baseline lookup; without it every endpoint uses the default baseline.
    """
    lat = recent_latency(events, t, LATENCY_WINDOW_MIN).filter(
        (F.col("ok_requests") > 0) & (F.col("avg_latency_ms") != 0)
    )
    q = recent_query_avg(events, t)
    readings = lat.join(q, "endpoint").select(
        "endpoint",
        F.col("avg_latency_ms").alias("latency_ms"),
        F.col("avg_query_count").alias("query_count"),
    )
    if endpoint_baselines is None:
        base_lat, base_q = F.lit(bl.DEFAULT_AVG_LATENCY_MS), F.lit(bl.DEFAULT_AVG_QUERY_COUNT)
    else:
        readings = readings.join(
            endpoint_baselines.select(
                "endpoint",
                F.col("avg_latency_ms").alias("base_latency"),
                F.col("avg_query_count").alias("base_queries"),
            ),
            "endpoint",
            "left",
        )
        base_lat = F.coalesce("base_latency", F.lit(bl.DEFAULT_AVG_LATENCY_MS))
        base_q = F.coalesce("base_queries", F.lit(bl.DEFAULT_AVG_QUERY_COUNT))
    score = score_columns(F.col("latency_ms"), F.col("query_count"), base_lat, base_q)
    return readings.select(
        "endpoint",
        "latency_ms",
        "query_count",
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("anomalous"),
    )


def sum_ticks(events: DataFrame) -> DataFrame:
    """Per (endpoint, tick, minute): non-5xx latency sum and count, query sum and count.

    ``tick`` is the first tick whose windows contain the event.  Sums of several batches of
    events may stand side by side: every reading adds them up.
    """
    ok = F.col("status_code") < 500
    return (
        events.select(
            "endpoint",
            tick_ceil(F.col("timestamp")).alias("tick"),
            F.date_trunc("minute", "timestamp").alias("minute"),
            ok.alias("ok"),
            "latency_ms",
            "db_query_count",
        )
        .groupBy("endpoint", "tick", "minute")
        .agg(
            F.sum(F.when(F.col("ok"), F.col("latency_ms"))).alias("ok_sum"),
            F.count_if(F.col("ok")).alias("ok_n"),
            F.sum("db_query_count").alias("q_sum"),
            F.count(F.lit(1)).alias("q_n"),
        )
    )


def _endpoint_readings(sums: pd.DataFrame, first_us: int, last_us: int) -> pd.DataFrame:
    """Latency and query readings of one endpoint at the ticks of ``[first_us, last_us]`` that have one.

    Rows are sorted by tick, so each window is a range of rows found by binary search.
    Minutes never decrease along that order, so the newest three query buckets of a window
    are its last three runs of equal minutes, and their totals are differences of running
    (whole-number) sums.
    """
    sums = sums.sort_values(["tick_us", "minute_us"], kind="mergesort")
    tick, minute = sums["tick_us"].to_numpy(), sums["minute_us"].to_numpy()
    ok_sum, ok_n = sums["ok_sum"].to_numpy(), sums["ok_n"].to_numpy()
    queries, requests = (np.concatenate([[0], np.cumsum(sums[c].to_numpy())]) for c in ("q_sum", "q_n"))
    run_start = np.searchsorted(minute, minute)

    step = TICK_SECONDS * 1_000_000
    window = LATENCY_WINDOW_MIN * 60_000_000
    ticks = np.unique(np.unique(tick[ok_n > 0])[:, None] + np.arange(0, window, step))
    ticks = ticks[(ticks >= first_us) & (ticks <= last_us)]
    end = np.searchsorted(tick, ticks, side="right")
    start = np.searchsorted(tick, ticks - window, side="right")
    total, count = np.zeros(len(ticks)), np.zeros(len(ticks), dtype="int64")
    for offset in range((end - start).max(initial=0)):
        row = np.minimum(start + offset, end - 1)
        inside = start + offset < end
        total += np.where(inside, ok_sum[row], 0.0)
        count += np.where(inside, ok_n[row], 0)

    oldest = np.searchsorted(tick, ticks - TREND_WINDOW_MIN * 60_000_000, side="right")
    mean_sum, buckets, upto = np.zeros(len(ticks)), np.zeros(len(ticks), dtype="int64"), end
    for _ in range(3):
        has = upto > oldest
        since = np.where(has, np.maximum(run_start[np.maximum(upto - 1, 0)], oldest), upto)
        q, n = queries[upto] - queries[since], np.maximum(requests[upto] - requests[since], 1)
        mean_sum += np.where(has, (20 * q + n) // (2 * n) / 10.0, 0.0)  # the mean, halves up to 1 dp
        buckets, upto = buckets + has, since
    readings = pd.DataFrame({"tick_us": ticks, "latency_ms": total / np.maximum(count, 1), "query_count": mean_sum / np.maximum(buckets, 1)})
    return readings[readings["latency_ms"] != 0]


def tick_readings(
    events: DataFrame,
    first_tick: datetime,
    last_tick: datetime,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Readings and scores at every 10 s tick in ``[first_tick, last_tick]`` that has one.

    Only events that some of these ticks can see are read.
    """
    lo = utc(first_tick) - timedelta(minutes=TREND_WINDOW_MIN)
    seen = events.filter((F.col("timestamp") > ts_lit(lo)) & (F.col("timestamp") <= ts_lit(last_tick)))
    return readings_of_sums(sum_ticks(seen), first_tick, last_tick, baselines)


def readings_of_sums(
    sums: DataFrame,
    first_tick: datetime,
    last_tick: datetime,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Readings and scores of ``tick_readings`` from the sums of ``sum_ticks``.

    ``baselines`` is a slot table (endpoint, hour_of_day, day_of_week, ...); each tick
    is scored against its own slot, or the default baseline when the slot is missing.
    """
    lo = utc(first_tick) - timedelta(minutes=TREND_WINDOW_MIN)
    first_us, last_us = (int(utc(t).timestamp()) * 1_000_000 for t in (first_tick, last_tick))
    day_us = 86_400_000_000

    def of_day(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        endpoint, day = key
        readings = _endpoint_readings(rows, max(first_us, day * day_us), min(last_us, (day + 1) * day_us - 1))
        readings.insert(0, "endpoint", endpoint)
        return readings

    # A group is one endpoint's day and the half hour before it, whatever the endpoint's traffic.
    tick_us = F.unix_micros("tick")
    days = F.array_distinct(F.transform(F.array(tick_us, tick_us + TREND_WINDOW_MIN * 60_000_000), lambda t: F.floor(t / day_us)))
    readings = (
        sums.filter((F.col("tick") > ts_lit(lo)) & (F.col("tick") <= ts_lit(last_tick)))
        .select(
            "endpoint",
            F.explode(days).alias("day"),
            tick_us.alias("tick_us"),
            F.unix_micros("minute").alias("minute_us"),
            F.coalesce("ok_sum", F.lit(0.0)).alias("ok_sum"),
            "ok_n",
            F.coalesce("q_sum", F.lit(0)).alias("q_sum"),
            "q_n",
        )
        .groupBy("endpoint", "day")
        .applyInPandas(of_day, "endpoint string, tick_us long, latency_ms double, query_count double")
        .withColumn("c", F.timestamp_micros("tick_us"))
    )
    if baselines is None:
        base_lat, base_q = F.lit(bl.DEFAULT_AVG_LATENCY_MS), F.lit(bl.DEFAULT_AVG_QUERY_COUNT)
    else:
        slots = baselines.select(
            "endpoint",
            "hour_of_day",
            "day_of_week",
            F.col("avg_latency_ms").alias("base_latency"),
            F.col("avg_query_count").alias("base_queries"),
        )
        readings = readings.withColumn("hour_of_day", F.hour("c")).withColumn(
            "day_of_week", weekday_monday0(F.col("c"))
        ).join(slots, ["endpoint", "hour_of_day", "day_of_week"], "left")
        base_lat = F.coalesce("base_latency", F.lit(bl.DEFAULT_AVG_LATENCY_MS))
        base_q = F.coalesce("base_queries", F.lit(bl.DEFAULT_AVG_QUERY_COUNT))
    score = score_columns(F.col("latency_ms"), F.col("query_count"), base_lat, base_q)
    return readings.select(
        "endpoint",
        F.col("c").alias("tick"),
        "latency_ms",
        "query_count",
        score.alias("score"),
    )


FIRING_SCHEMA = StructType(
    [
        StructField("endpoint", StringType()),
        StructField("fired_at", TimestampType()),
        StructField("score", DoubleType()),
        StructField("latency_ms", DoubleType()),
        StructField("query_count", DoubleType()),
    ]
)


def run_strikes(
    readings: pd.DataFrame,
    resolved_at: list,
    threshold: float = ANOMALY_THRESHOLD,
    strikes_to_fire: int = STRIKES_TO_FIRE,
) -> list[tuple]:
    """The three-strike rule over one endpoint's readings in tick order.

    An anomalous reading adds a strike and a normal one resets the count; ticks with
    no reading are absent and change nothing.  The third strike fires and mutes the
    endpoint until the first resolution after the firing; ticks strictly after that
    resolution start again from zero strikes.  Returns the firing readings.
    """
    res = sorted(r for r in resolved_at if r is not None and not pd.isna(r))
    fired = []
    strikes = 0
    muted = False
    rearm_at = None
    for tick, score, lat, q in readings[["tick", "score", "latency_ms", "query_count"]].itertuples(
        index=False, name=None
    ):
        if muted:
            if rearm_at is None or tick <= rearm_at:
                continue
            muted, strikes = False, 0
        strikes = strikes + 1 if score > threshold else 0
        if strikes >= strikes_to_fire:
            fired.append((tick, score, lat, q))
            muted = True
            rearm_at = next((r for r in res if r > tick), None)
    return fired


def strike_readings(readings: DataFrame, *parts: str) -> DataFrame:
    """The readings that the three-strike rule needs.

    A normal reading only resets the count, so a run of normal readings acts like its first
    one.  The anomalous readings and the first normal one after each of them give the same
    firings with a fraction of the rows.  If the rows of an endpoint are chosen in ``parts``,
    the first of each part stays too, as it may follow an anomalous one.
    """
    previous = F.lag("score").over(Window.partitionBy("endpoint", *parts).orderBy("tick"))
    first = F.col("_previous").isNull() if parts else F.lit(False)
    needed = (F.col("score") > ANOMALY_THRESHOLD) | (F.col("_previous") > ANOMALY_THRESHOLD) | first
    return readings.withColumn("_previous", previous).filter(needed).drop("_previous")


def detect_regressions(readings: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Firings of the three-strike rule, one row per (endpoint, fired_at).

    The readings of an endpoint are co-grouped with its resolution times.  A group
    holds at most one row per tick with a reading (8,640 per day), whatever the
    endpoint's traffic, because readings are already aggregated per tick; runs of
    normal readings are cut to their first row before the rows leave the JVM.
    """

    def per_endpoint(reads: pd.DataFrame, res: pd.DataFrame) -> pd.DataFrame:
        if reads.empty:
            return pd.DataFrame(columns=[f.name for f in FIRING_SCHEMA.fields])
        endpoint = reads["endpoint"].iloc[0]
        reads = reads.sort_values("tick", kind="mergesort")
        fired = run_strikes(reads, list(res["resolved_at"]))
        return pd.DataFrame(
            [(endpoint, *f) for f in fired], columns=[f.name for f in FIRING_SCHEMA.fields]
        )

    reads = strike_readings(readings).select("endpoint", "tick", "score", "latency_ms", "query_count")
    res = resolutions.select("endpoint", "resolved_at")
    return (
        reads.groupBy("endpoint")
        .cogroup(res.groupBy("endpoint"))
        .applyInPandas(per_endpoint, FIRING_SCHEMA)
    )


def incident_id_for(endpoint: Column, detected_at: Column) -> Column:
    """A stable incident id from the endpoint and detection time."""
    key = F.concat_ws("|", endpoint, F.date_format(detected_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return F.concat(F.lit("inc-"), F.substring(F.sha2(key, 256), 1, 20))


def window_join(points: DataFrame, events: DataFrame, time_col: str, minutes: int) -> DataFrame:
    """Events of each point's endpoint in ``(time - minutes, time]``.

    The range condition is turned into an equi-join on (endpoint, minute): each point
    lists the ``minutes + 1`` minutes its window touches, so the join shuffles on both
    keys and a hot endpoint spreads over its minutes.
    """
    pts = points.withColumn(
        "_minute",
        F.explode(
            F.sequence(
                F.date_trunc("minute", F.col(time_col) - _minutes(minutes)),
                F.date_trunc("minute", F.col(time_col)),
                F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1)),
            )
        ),
    )
    ev = events.withColumn("_minute", F.date_trunc("minute", "timestamp"))
    joined = pts.join(ev, ["endpoint", "_minute"])
    return joined.filter(
        (F.col("timestamp") > F.col(time_col) - _minutes(minutes)) & (F.col("timestamp") <= F.col(time_col))
    ).drop("_minute")


def build_regressions(firings: DataFrame, events: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Regression records: suspect commit, users slower than twice the baseline in the last 5 min.

    Before-values are the baseline slot of the detection time from ``baselines``, or
    the default baseline (50 ms, 3 queries).  ``affected_user_ids`` lists the 50
    smallest user ids; ``affected_user_count`` counts them all.
    """
    points = firings.select(
        "endpoint", F.col("fired_at").alias("detected_at"), "score", "latency_ms", "query_count"
    )
    if baselines is None:
        points = points.withColumn("latency_before_ms", F.lit(bl.DEFAULT_AVG_LATENCY_MS)).withColumn(
            "query_count_before", F.lit(bl.DEFAULT_AVG_QUERY_COUNT)
        )
    else:
        slots = baselines.select(
            "endpoint",
            "hour_of_day",
            "day_of_week",
            F.col("avg_latency_ms").alias("latency_before_ms"),
            F.col("avg_query_count").alias("query_count_before"),
        )
        points = (
            points.withColumn("hour_of_day", F.hour("detected_at"))
            .withColumn("day_of_week", weekday_monday0(F.col("detected_at")))
            .join(slots, ["endpoint", "hour_of_day", "day_of_week"], "left")
            .drop("hour_of_day", "day_of_week")
            .withColumn("latency_before_ms", F.coalesce("latency_before_ms", F.lit(bl.DEFAULT_AVG_LATENCY_MS)))
            .withColumn("query_count_before", F.coalesce("query_count_before", F.lit(bl.DEFAULT_AVG_QUERY_COUNT)))
        )
    keys = ["endpoint", "detected_at"]
    ev = events.select("endpoint", "timestamp", "commit_sha", "user_id", "latency_ms").withColumnRenamed(
        "latency_ms", "event_latency"
    )
    in_window = window_join(points.select(*keys), ev, "detected_at", TREND_WINDOW_MIN)
    suspects = (
        in_window.groupBy(*keys, "commit_sha")
        .agg(F.min("timestamp").alias("first_seen"))
        .groupBy(*keys)
        .agg(F.max(F.struct("first_seen", "commit_sha"))["commit_sha"].alias("commit_sha"))
    )
    thresholds = points.select(*keys, (F.col("latency_before_ms") * SLOW_USER_FACTOR).alias("threshold"))
    users = (
        in_window.join(thresholds, keys)
        .filter(
            (F.col("timestamp") > F.col("detected_at") - _minutes(USER_WINDOW_MIN))
            & (F.col("event_latency") > F.col("threshold"))
        )
        .select(*keys, "user_id")
        .distinct()
    )
    by_user = Window.partitionBy(*keys).orderBy("user_id")
    counted = (
        users.groupBy(*keys).agg(F.count(F.lit(1)).alias("affected_user_count"))
    )
    listed = (
        users.withColumn("rn", F.row_number().over(by_user))
        .filter(F.col("rn") <= MAX_LISTED_USERS)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("user_id")).alias("affected_user_ids"))
    )
    return (
        points.join(suspects, keys, "left")
        .join(counted, keys, "left")
        .join(listed, keys, "left")
        .select(
            incident_id_for(F.col("endpoint"), F.col("detected_at")).alias("incident_id"),
            F.col("endpoint").alias("affected_endpoint"),
            "detected_at",
            F.col("score").alias("anomaly_score"),
            "latency_before_ms",
            F.col("latency_ms").alias("latency_after_ms"),
            "query_count_before",
            F.col("query_count").alias("query_count_after"),
            F.coalesce("commit_sha", F.lit("unknown")).alias("commit_sha"),
            F.coalesce("affected_user_ids", F.array().cast("array<string>")).alias("affected_user_ids"),
            F.coalesce("affected_user_count", F.lit(0).cast("long")).alias("affected_user_count"),
        )
    )


def resolutions_from_incidents(incidents: DataFrame) -> DataFrame:
    """Resolution times of resolved incidents, the events that re-arm a muted endpoint."""
    return incidents.filter(F.col("resolved") & F.col("resolved_at").isNotNull()).select(
        "endpoint", "resolved_at"
    )


def day_ticks(day_start: datetime) -> tuple[datetime, datetime]:
    """First and last tick of a backtest day: 00:00:10 to 24:00:00."""
    d = utc(day_start)
    return d + timedelta(seconds=TICK_SECONDS), d + timedelta(days=1)

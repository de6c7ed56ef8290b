"""Hour-of-week latency baselines: learn, default, upsert and look up.

A baseline slot is ``(endpoint, hour_of_day, day_of_week)`` with Monday = 0.  History
is the hour-aligned span ``[H - 167 h, H + 1 h)`` for ``H`` the clock hour of ``as_of``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latencylens.functions.timewin import history_span, ts_lit, utc, weekday_monday0

MIN_ENDPOINT_EVENTS = 50
MIN_SLOT_EVENTS = 5

# Default baseline used for thin endpoints and for missing slots.
DEFAULT_AVG_LATENCY_MS = 50.0
DEFAULT_P95_LATENCY_MS = 100.0
DEFAULT_AVG_QUERY_COUNT = 3.0
DEFAULT_SAMPLE_SIZE = 0

SLOT_KEY = ["endpoint", "hour_of_day", "day_of_week"]
BASELINE_COLUMNS = SLOT_KEY + [
    "avg_latency_ms",
    "p95_latency_ms",
    "avg_query_count",
    "sample_size",
    "last_updated",
]


def history(events: DataFrame, as_of: datetime, hours_back: int = 168) -> DataFrame:
    """Events of the hour-aligned history span of ``as_of``."""
    start, end = history_span(as_of, hours_back)
    return events.filter((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))


def _slot_figures(events: DataFrame, **slot: Column) -> DataFrame:
    """Mean and p95 latency, mean query count and sample size per endpoint and ``slot``.

    One aggregate, by slot and distinct latency, serves every figure.  The p95 is the sorted
    element at 0-based index ``floor(0.95 n)``, found by walking the running count of distinct
    latencies, so a slot of a hot endpoint never sorts its raw rows in one task.
    """
    values = events.groupBy("endpoint", *[c.alias(name) for name, c in slot.items()], "latency_ms").agg(
        F.count(F.lit(1)).alias("c"), F.sum("db_query_count").alias("queries"), F.count("db_query_count").alias("counted")
    )
    key = ["endpoint", *slot]
    whole = Window.partitionBy(*key)
    running = whole.orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = F.floor(F.sum("c").over(whole) * F.lit(0.95))
    return (
        values.withColumn("above", F.sum("c").over(running) > k)
        .groupBy(*key)
        .agg(
            (F.sum(F.col("latency_ms") * F.col("c")) / F.sum("c")).alias("avg_latency_ms"),
            F.min(F.when(F.col("above"), F.col("latency_ms"))).alias("p95_latency_ms"),
            F.try_divide(F.sum("queries"), F.sum("counted")).alias("avg_query_count"),
            F.sum("c").alias("sample_size"),
        )
    )


def hour_figures(events: DataFrame) -> DataFrame:
    """Figures of every endpoint and clock hour, named ``timestamp``, for refreshes that share hours.

    A week of history holds each hour of the week once, so the figures of a slot are those of
    its clock hour in every refresh whose history has that hour.
    """
    return _slot_figures(events, timestamp=F.date_trunc("hour", "timestamp"))


def endpoint_slots(
    events: DataFrame, as_of: datetime, hours_back: int = 168, hours: DataFrame | None = None
) -> DataFrame:
    """Per endpoint of the history: its event count and the (at most 168) slots it has events in.

    ``hours``, the ``hour_figures`` of at least this history, saves learning them from ``events``.
    """
    slot = {"hour_of_day": F.hour("timestamp"), "day_of_week": weekday_monday0(F.col("timestamp"))}
    if hours is None:
        slots = _slot_figures(history(events, as_of, hours_back), **slot)
    elif hours_back > 168:
        raise ValueError("a slot of more than a week of history has several clock hours")
    else:
        slots = history(hours, as_of, hours_back).withColumns(slot)
    figures = F.struct(*[c for c in BASELINE_COLUMNS if c not in ("endpoint", "last_updated")])
    return slots.groupBy("endpoint").agg(F.sum("sample_size").alias("endpoint_events"), F.collect_list(figures).alias("slots"))


def _full_slots() -> Column:
    return F.filter("slots", lambda s: s["sample_size"] >= MIN_SLOT_EVENTS)


def seasonal_baseline(events: DataFrame, as_of: datetime, hours_back: int = 168) -> DataFrame:
    """Learned baselines for endpoints with at least 50 history events, slots with at least 5."""
    learned = endpoint_slots(events, as_of, hours_back).filter(F.col("endpoint_events") >= MIN_ENDPOINT_EVENTS)
    return learned.select("endpoint", F.inline(_full_slots())).withColumn("last_updated", ts_lit(as_of))


def default_baseline_columns(as_of: datetime) -> list:
    """The default baseline as columns, for the slot of ``as_of``."""
    a = utc(as_of)
    return [
        F.lit(a.hour).alias("hour_of_day"),
        F.lit(a.weekday()).alias("day_of_week"),
        F.lit(DEFAULT_AVG_LATENCY_MS).alias("avg_latency_ms"),
        F.lit(DEFAULT_P95_LATENCY_MS).alias("p95_latency_ms"),
        F.lit(DEFAULT_AVG_QUERY_COUNT).alias("avg_query_count"),
        F.lit(DEFAULT_SAMPLE_SIZE).cast("long").alias("sample_size"),
        ts_lit(as_of).alias("last_updated"),
    ]


def cold_start_baseline(
    events: DataFrame, as_of: datetime, hours_back: int = 168, endpoints: DataFrame | None = None
) -> DataFrame:
    """Default rows, for the ``as_of`` slot only, for endpoints with under 50 history events.

    ``endpoints`` lists every known endpoint (default: every endpoint in ``events``),
    so an endpoint with no history at all still gets its default row.
    """
    known = endpoints if endpoints is not None else events.select("endpoint").distinct()
    counts = history(events, as_of, hours_back).groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))
    thin = (
        known.join(counts, "endpoint", "left")
        .filter(F.coalesce(F.col("n"), F.lit(0)) < MIN_ENDPOINT_EVENTS)
        .select("endpoint")
    )
    return thin.select("endpoint", *default_baseline_columns(as_of))


def compute_baselines(
    events: DataFrame,
    as_of: datetime,
    hours_back: int = 168,
    endpoints: DataFrame | None = None,
    hours: DataFrame | None = None,
) -> DataFrame:
    """Learned slots plus the default rows of thin endpoints for one refresh, from one pass over the history.

    ``hours`` are ``hour_figures`` of the history, where they are known already.
    """
    known = endpoints if endpoints is not None else events.select("endpoint").distinct()
    *default, updated = default_baseline_columns(as_of)
    enough = F.coalesce(F.col("endpoint_events") >= MIN_ENDPOINT_EVENTS, F.lit(False))
    return (
        known.join(endpoint_slots(events, as_of, hours_back, hours), "endpoint", "left")
        .select("endpoint", F.inline(F.when(enough, _full_slots()).otherwise(F.array(F.struct(*default)))))
        .withColumn("last_updated", updated)
    )


def upsert_baselines(prior: DataFrame, update: DataFrame) -> DataFrame:
    """Insert or replace slots: the update's row where it has the slot, else the prior row."""
    kept = prior.join(update.select(*SLOT_KEY), SLOT_KEY, "left_anti")
    return kept.select(*BASELINE_COLUMNS).unionByName(update.select(*BASELINE_COLUMNS))


def baseline_drift(stored: DataFrame, refreshed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Slots in both tables, old against new, and whether the new one would hide a regression.

    A refresh that multiplies a baseline by more than the detector's threshold has learned
    slow traffic as normal.
    """
    slot = ["endpoint", "hour_of_day", "day_of_week"]
    named = lambda rows, age: rows.select(
        *slot, F.col("avg_latency_ms").alias(f"{age}_latency_ms"), F.col("avg_query_count").alias(f"{age}_query_count")
    )
    latency = F.try_divide("new_latency_ms", "old_latency_ms")
    queries = F.try_divide("new_query_count", "old_query_count")
    above = F.coalesce(latency > threshold, F.lit(False)) | F.coalesce(queries > threshold, F.lit(False))
    return named(stored, "old").join(named(refreshed, "new"), slot).select(
        *slot,
        "old_latency_ms",
        "new_latency_ms",
        latency.alias("latency_ratio"),
        "old_query_count",
        "new_query_count",
        queries.alias("query_ratio"),
        above.alias("hides_regression"),
    )


def baseline_lookup(endpoints: DataFrame, baselines: DataFrame, t: datetime) -> DataFrame:
    """The baseline of each endpoint for the slot of ``t``, or the default baseline.

    Only one slot per endpoint can match, so the baselines are filtered to that slot
    before the join; the filtered side holds at most one row per endpoint.
    """
    t = utc(t)
    slot = baselines.filter(
        (F.col("hour_of_day") == t.hour) & (F.col("day_of_week") == t.weekday())
    ).select("endpoint", "avg_latency_ms", "p95_latency_ms", "avg_query_count", "sample_size")
    found = F.col("sample_size").isNotNull()
    return endpoints.join(slot, "endpoint", "left").select(
        "endpoint",
        F.coalesce("avg_latency_ms", F.lit(DEFAULT_AVG_LATENCY_MS)).alias("avg_latency_ms"),
        F.coalesce("p95_latency_ms", F.lit(DEFAULT_P95_LATENCY_MS)).alias("p95_latency_ms"),
        F.coalesce("avg_query_count", F.lit(DEFAULT_AVG_QUERY_COUNT)).alias("avg_query_count"),
        F.coalesce("sample_size", F.lit(DEFAULT_SAMPLE_SIZE).cast("long")).alias("sample_size"),
        (~found).alias("is_default"),
    )

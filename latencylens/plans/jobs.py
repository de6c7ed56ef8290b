"""The scheduled jobs, each a function of ``(spark, data_dir)`` plus keyword parameters.

``data_dir`` holds the input tables as ``<name>.parquet``.  Written tables (archive,
snapshots, quarantine, stream checkpoints) go below the session's shared folder
(``spark.checkpoint.dir``).  Every job returns a DataFrame and leaves collecting
to the caller.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latencylens.functions.timewin import DEFAULT_AS_OF, DEFAULT_T, history_span, minus_minutes, ts_lit, utc
from latencylens.operators import baselines as bl
from latencylens.operators import detection as det
from latencylens.operators import metrics as mt
from latencylens.session import configure, fresh_dir, settle, shared_dir
from latencylens.sources import archive as arc
from latencylens.sources.snapshots import read_snapshot, write_snapshot
from latencylens.sources.tables import read_table
from latencylens.schemas import BASELINES

# Day replayed by the detection backtest when none is given.
DEFAULT_BACKTEST_DAY = datetime(2026, 3, 9, tzinfo=DEFAULT_T.tzinfo)
# The refresh before the default one, used as the prior table of an upsert.
DEFAULT_PRIOR_AS_OF = datetime(2026, 3, 8, 0, 30, tzinfo=DEFAULT_T.tzinfo)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "request_events")


def day_events(events: DataFrame, day: datetime) -> DataFrame:
    """The events that the ticks of ``day`` can see: ``(first tick - 30 min, last tick]``."""
    first, last = det.day_ticks(day)
    return events.filter((F.col("timestamp") > ts_lit(minus_minutes(first, 30))) & (F.col("timestamp") <= ts_lit(last)))


ARCHIVE_PATH_CONF = "latencylens.archive.path"


def archived_events(spark: SparkSession, data_dir: str, start: datetime, end: datetime) -> DataFrame:
    """Archived events with ``start <= timestamp < end``, for the history and backtest jobs.

    A deployment points ``latencylens.archive.path`` (a session setting) at its
    hour-partitioned archive, of which only the folders of the span are read.  Otherwise
    the rows come from the data folder's ``request_events`` table, whose row groups outside
    the span are skipped.
    """
    events = _events(spark, data_dir)
    archive = spark.conf.get(ARCHIVE_PATH_CONF, None)
    if archive:
        return arc.read_span(spark, archive, start, end)
    return events.filter((F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(end)))


def _version(ts: datetime) -> str:
    return utc(ts).strftime("%Y%m%dT%H%M%S")


# ---------------------------------------------------------------- hot-window metrics


def recent_latency(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T, minutes: float = 3) -> DataFrame:
    """Mean non-5xx latency per endpoint over the last ``minutes`` (default 3) before ``t``."""
    return mt.recent_latency(_events(spark, data_dir), t, minutes)


def recent_query_avg(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Query-count reading per endpoint at ``t``: mean of the three newest rounded minute means."""
    return mt.recent_query_avg(_events(spark, data_dir), t)


def latency_trend(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Per-minute mean and interpolated p95 latency and request count over the 30 minutes before ``t``."""
    return mt.latency_trend(_events(spark, data_dir), t)


def query_count_trend(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Per-minute mean (1 dp) and maximum queries per request over the 30 minutes before ``t``."""
    return mt.query_count_trend(_events(spark, data_dir), t)


def affected_users(
    spark: SparkSession,
    data_dir: str,
    t: datetime = DEFAULT_T,
    since: datetime | None = None,
    threshold: float = 100.0,
) -> DataFrame:
    """Users per endpoint with requests slower than ``threshold`` after ``since`` (default t - 10 min)."""
    return mt.affected_users(_events(spark, data_dir), t, since, threshold)


def commit_first_seen(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Commits per endpoint ranked by their first appearance in the 30 minutes before ``t``, newest first."""
    return mt.commit_first_seen(_events(spark, data_dir), t)


def suspect_commit(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """The commit per endpoint that first appeared most recently in the 30 minutes before ``t``."""
    return mt.suspect_commit(_events(spark, data_dir), t)


def stats_excluding_commit(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Per endpoint, means over the last 30 minutes of every commit other than the suspect."""
    return mt.stats_excluding_commit(_events(spark, data_dir), t)


def active_endpoints(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Endpoints with a request in the 30 minutes before ``t``, with request counts."""
    return mt.active_endpoints(_events(spark, data_dir), t)


def event_count(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Number of events the 30-minute hot window keeps at ``t``."""
    return mt.event_count(_events(spark, data_dir), t)


def retain_recent(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """The hot data set at ``t``: events of the last 30 minutes, the old edge included."""
    return mt.retain_recent(_events(spark, data_dir), t)


def rolling_health(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Health band per endpoint from the mean of its last twenty latencies up to ``t``."""
    return mt.rolling_health(_events(spark, data_dir), t)


def query_jump(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """N+1 check per endpoint at ``t``: recent minute query means against earlier ones."""
    return mt.query_jump(_events(spark, data_dir), t)


def query_profile(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Text bars of the ten newest minute query means per endpoint at ``t``."""
    return mt.query_profile(_events(spark, data_dir), t)


# ---------------------------------------------------------------- archive and baselines


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all request events to a new, empty archive and read the archive back."""
    configure(spark)
    path = fresh_dir(spark, "archive")
    arc.write_archive(read_table(spark, data_dir, "request_events"), path)
    return arc.read_archive(spark, path)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all request events, compact the archive and report every hour's copies."""
    configure(spark)
    root = fresh_dir(spark, "archive")
    arc.write_archive(read_table(spark, data_dir, "request_events"), f"{root}/raw")
    return arc.compact_archive(spark, f"{root}/raw", f"{root}/compacted")


def read_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours_back: int = 168
) -> DataFrame:
    """Archived events of the ``hours_back`` clock hours up to the hour of ``as_of``."""
    return archived_events(spark, data_dir, *history_span(as_of, hours_back))


def seasonal_baseline(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Learned hour-of-week baselines from the week of history before ``as_of``."""
    return bl.seasonal_baseline(read_history(spark, data_dir, as_of), as_of)


def cold_start_baseline(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Default baseline rows, for the ``as_of`` slot, of endpoints with too little history."""
    endpoints = _events(spark, data_dir).select("endpoint").distinct()
    return bl.cold_start_baseline(read_history(spark, data_dir, as_of), as_of, endpoints=endpoints)


def _computed_baselines(
    spark: SparkSession, data_dir: str, as_of: datetime, hours: DataFrame | None = None
) -> DataFrame:
    """One refresh: learned slots from the archive history, defaults for every thin endpoint."""
    endpoints = _events(spark, data_dir).select("endpoint").distinct()
    return bl.compute_baselines(read_history(spark, data_dir, as_of), as_of, endpoints=endpoints, hours=hours)


def _shared_hours(spark: SparkSession, data_dir: str, *refreshes: datetime) -> DataFrame | None:
    """Figures of the hours of two refreshes, learned once for both; None if they have no hour in common."""
    (start, first_end), (second_start, end) = sorted(history_span(as_of) for as_of in refreshes)
    if first_end <= second_start:
        return None
    return settle(bl.hour_figures(archived_events(spark, data_dir, start, end)))


def refresh_baselines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    table_root: str | None = None,
    prior_version: str | None = None,
    hours: DataFrame | None = None,
) -> DataFrame:
    """Hourly refresh: learn from the last 168 archive hours, default thin endpoints, upsert.

    The result is written as version ``as_of`` of the baseline table at ``table_root``
    (a new folder when not given) and read back.  Without a prior version the prior
    table is empty.  ``hours`` are the figures of the history's hours, where a job has
    learned them for several refreshes.
    """
    root = table_root or fresh_dir(spark, "baselines")
    update = _computed_baselines(spark, data_dir, as_of, hours)
    if prior_version is None:
        merged = update
    else:
        prior = read_snapshot(spark, root, prior_version, BASELINES)
        merged = bl.upsert_baselines(prior, update)
    version = _version(as_of)
    write_snapshot(merged.select(*bl.BASELINE_COLUMNS), root, version, read_version=prior_version)
    return read_snapshot(spark, root, version, BASELINES)


def baseline_drift(
    spark: SparkSession,
    data_dir: str,
    stored_as_of: datetime = datetime(2026, 3, 9, 0, 30),
    as_of: datetime = datetime(2026, 3, 9, 23, 30),
) -> DataFrame:
    """Compare the baselines stored at one time with those a later refresh would put there."""
    root = fresh_dir(spark, "baselines")
    hours = _shared_hours(spark, data_dir, stored_as_of, as_of)
    refresh_baselines(spark, data_dir, stored_as_of, root, hours=hours)
    stored = read_snapshot(spark, root, _version(stored_as_of), BASELINES)
    return bl.baseline_drift(stored, refresh_baselines(spark, data_dir, as_of, root, hours=hours))


def upsert_baselines(
    spark: SparkSession,
    data_dir: str,
    prior_as_of: datetime = DEFAULT_PRIOR_AS_OF,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh at ``prior_as_of`` into an empty table, then upsert the ``as_of`` refresh into it."""
    root = fresh_dir(spark, "baselines")
    hours = _shared_hours(spark, data_dir, prior_as_of, as_of)
    refresh_baselines(spark, data_dir, prior_as_of, table_root=root, hours=hours)
    return refresh_baselines(spark, data_dir, as_of, table_root=root, prior_version=_version(prior_as_of), hours=hours)


def baseline_lookup(
    spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Each endpoint's baseline for the slot of ``t`` from the ``as_of`` refresh, or the default."""
    endpoints = _events(spark, data_dir).select("endpoint").distinct()
    return bl.baseline_lookup(endpoints, _computed_baselines(spark, data_dir, as_of), t)


# ---------------------------------------------------------------- detection


def anomaly_score(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T) -> DataFrame:
    """Score per endpoint at ``t`` against the default baseline; anomalous above 3."""
    return det.anomaly_score(_events(spark, data_dir), t)


def _firings(spark: SparkSession, events: DataFrame, data_dir: str, day: datetime) -> DataFrame:
    first, last = det.day_ticks(day)
    readings = det.tick_readings(events, first, last)
    incidents = read_table(spark, data_dir, "incident_log")
    return settle(det.detect_regressions(readings, det.resolutions_from_incidents(incidents)))


def _backtest_events(spark: SparkSession, data_dir: str, day: datetime) -> DataFrame:
    """Archived events the ticks of ``day`` can see: ``(first tick - 30 min, last tick]``."""
    first, last = det.day_ticks(day)
    return archived_events(spark, data_dir, minus_minutes(first, 30), last + timedelta(microseconds=1))


def detect_regressions(spark: SparkSession, data_dir: str, day: datetime = DEFAULT_BACKTEST_DAY) -> DataFrame:
    """Three-strike firings over every 10 s tick of ``day``, muted until a resolution."""
    return _firings(spark, _events(spark, data_dir), data_dir, day)


def build_regressions(spark: SparkSession, data_dir: str, day: datetime = DEFAULT_BACKTEST_DAY) -> DataFrame:
    """Regression records of the firings of ``day``: suspect commit and slowest users."""
    events = day_events(_events(spark, data_dir), day)
    return det.build_regressions(_firings(spark, events, data_dir, day), events)


def regression_backtest(
    spark: SparkSession,
    data_dir: str,
    day: datetime = DEFAULT_BACKTEST_DAY,
    table_root: str | None = None,
) -> DataFrame:
    """Replay detection over one archived day and store its regressions.

    Only the archive hours the day's ticks can see are read.  The regressions are
    written as the day's version of the regression table, so a re-run of the same
    day replaces that version with the same rows.
    """
    events = _backtest_events(spark, data_dir, day)
    regs = det.build_regressions(_firings(spark, events, data_dir, day), events).drop(
        "incident_id", "latency_before_ms", "query_count_before"
    )
    root = table_root or fresh_dir(spark, "regressions")
    version = _version(day)
    write_snapshot(regs, root, version)
    return spark.read.parquet(f"{root}/version={version}")


def learned_anomaly_score(
    spark: SparkSession, data_dir: str, t: datetime = DEFAULT_T, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Scores at ``t`` against each endpoint's learned hour-of-week baseline.

    Baselines come from the refresh at ``as_of``; an endpoint without a learned slot
    for the hour of ``t`` is scored against the default baseline.
    """
    events = _events(spark, data_dir)
    endpoints = events.select("endpoint").distinct()
    lookup = bl.baseline_lookup(endpoints, _computed_baselines(spark, data_dir, as_of), t)
    return det.anomaly_score(events, t, lookup)


def learned_baseline_backtest(
    spark: SparkSession, data_dir: str, day: datetime = DEFAULT_BACKTEST_DAY
) -> DataFrame:
    """Replay a day's detection scored against baselines learned from the week before it.

    Each tick is scored against its own hour-of-week slot; the baselines come from a
    refresh just before the day starts, so the day's own traffic never shapes them.
    """
    as_of = utc(day) - timedelta(minutes=30)
    baselines = _computed_baselines(spark, data_dir, as_of)
    events = _backtest_events(spark, data_dir, day)
    first, last = det.day_ticks(day)
    readings = det.tick_readings(events, first, last, baselines)
    incidents = read_table(spark, data_dir, "incident_log")
    firings = settle(det.detect_regressions(readings, det.resolutions_from_incidents(incidents)))
    return det.build_regressions(firings, events, baselines)

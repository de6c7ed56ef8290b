"""Time windows and evaluation times.

Every "last N minutes" window is half open on the old side: ``(t - N min, t]``.
Evaluation times are passed in, never read from the clock, so a query gives the
same answer live and in a backtest.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = timezone.utc

# Evaluation time and history end used when a job is run without its own.
DEFAULT_T = datetime(2026, 3, 9, 14, 0, 0, tzinfo=UTC)
DEFAULT_AS_OF = datetime(2026, 3, 9, 0, 30, 0, tzinfo=UTC)

#: Spans of hours that a filter on event times lists at most.
MAX_SPANS = 100

TICK_SECONDS = 10
_TICK_US = TICK_SECONDS * 1_000_000


def utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for a UTC datetime."""
    return F.lit(utc(value)).cast("timestamp")


def in_last(ts: Column, t: datetime | Column, minutes: float) -> Column:
    """``ts`` in ``(t - minutes, t]``."""
    end = ts_lit(t) if isinstance(t, datetime) else t
    return (ts > end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(minutes * 60.0))) & (
        ts <= end
    )


def minus_minutes(t: datetime, minutes: float) -> datetime:
    """``t`` minus a number of minutes, in UTC."""
    return utc(t) - timedelta(minutes=minutes)


def hour_floor(t: datetime) -> datetime:
    """``t`` truncated to its clock hour, in UTC."""
    t = utc(t)
    return t.replace(minute=0, second=0, microsecond=0)


def history_span(as_of: datetime, hours_back: int = 168) -> tuple[datetime, datetime]:
    """``[H - (hours_back - 1) h, H + 1 h)`` with ``H`` the clock hour of ``as_of``."""
    h = hour_floor(as_of)
    return h - timedelta(hours=hours_back - 1), h + timedelta(hours=1)


def tick_ceil(ts: Column) -> Column:
    """The first 10 s tick at or after ``ts``: the earliest tick whose windows hold the event.

    For a tick ``c`` and a window length that is a whole number of ticks,
    ``ts`` lies in ``(c - N, c]`` exactly when ``tick_ceil(ts)`` does, so events can be
    summed per tick before any window is evaluated.
    """
    us = F.unix_micros(ts)
    return F.timestamp_micros(
        F.ceil(us / F.lit(_TICK_US)).cast("long") * F.lit(_TICK_US)
    )


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0, as Python's ``weekday()`` counts."""
    return F.weekday(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def hour_spans(hours: list[datetime], most: int) -> list[tuple[datetime, datetime]]:
    """Clock hours as at most ``most`` spans ``[start, end)``; the smallest gaps are closed first."""
    hours = sorted(hours)
    gaps = sorted(range(1, len(hours)), key=lambda i: (hours[i - 1] - hours[i], i))
    cuts = sorted(i for i in gaps[: most - 1] if hours[i] - hours[i - 1] > timedelta(hours=1))
    return [(hours[i], hours[j - 1] + timedelta(hours=1)) for i, j in zip([0, *cuts], [*cuts, len(hours)])] if hours else []


def events_near(events: DataFrame, points: DataFrame, time_col: str, before_min: float, after_min: float = 0) -> DataFrame:
    """The events of the clock hours that ``before_min`` before to ``after_min`` after ``points`` touch.

    The hours, taken from the small table, become constants, so the scan skips all files and
    row groups between them, however far apart the points are.  Without any point there is no
    event.
    """
    edge = [F.date_trunc("hour", F.col(time_col) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n * 60.0))) for n in (-before_min, after_min)]
    hours = points.filter(F.col(time_col).isNotNull()).select(F.explode(F.sequence(*edge, F.expr("interval 1 hour"))).alias("hour"))
    found = [datetime.fromtimestamp(r[0], UTC) for r in hours.distinct().select(F.unix_timestamp("hour")).collect()]
    time, near = F.col("timestamp"), F.lit(False)
    for start, end in hour_spans(found, MAX_SPANS):
        near |= (time >= ts_lit(start)) & (time < ts_lit(end))
    return events.filter(near)

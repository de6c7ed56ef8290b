"""Joins with a side whose size is checked, and tasks that fit the rows of repeated steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latencylens.session import settle

#: Rows of a few numbers each that may be sent to all executors.
BROADCAST_ROWS = 400_000
#: Such rows that one task handles in a step that is repeated many times.
TASK_ROWS = 25_000


def small_side(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, computed once, and marked for broadcast if there are at most ``limit``."""
    rows = settle(rows)
    return may_broadcast(rows, rows.count(), limit)


def may_broadcast(rows: DataFrame, size: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, of which there are at most ``size``, marked for broadcast if these are few."""
    return F.broadcast(rows) if size <= limit else rows


def fit_tasks(rows: DataFrame, size: int) -> DataFrame:
    """``rows``, about ``size`` of them, in no more partitions than they need.

    A loop over a small table in many partitions leaves thousands of almost empty files.
    """
    return rows.coalesce(size // TASK_ROWS + 1)

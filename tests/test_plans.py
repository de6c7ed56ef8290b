"""Physical plans: filters reach the scan, columns are pruned, and batch metrics stay on the JVM."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from latencylens.functions.timewin import events_near, hour_spans
from latencylens.operators import incidents as ic
from latencylens.plans import incident_jobs, jobs, reports
from latencylens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapCoGroupsInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.recent_latency,
        jobs.latency_trend,
        jobs.recent_query_avg,
        jobs.anomaly_score,
        jobs.stats_excluding_commit,
        jobs.rolling_health,
        jobs.baseline_lookup,
        reports.cart_totals,
        reports.ingest_events,
        reports.endpoint_hourly_health,
        incident_jobs.characterize,
        incident_jobs.verify_recovery,
        incident_jobs.blast_radius,
    ],
)
def test_batch_metrics_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_payloads_are_not_parsed_again_for_every_field(spark, sf001):
    # once as it is, and once more only if the text holds a bracket that could end it early
    assert _plan(reports.ingest_events(spark, sf001)).count("parseJson") == 2


def test_window_filter_reaches_the_scan(spark, sf001):
    df = jobs.recent_latency(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "commit_sha" not in scan and "user_id" not in scan


def test_detection_keeps_python_to_the_strike_rule(spark, sf001):
    from datetime import datetime, timezone

    from latencylens.operators import detection as det
    from latencylens.sources.tables import read_table

    day = datetime(2026, 3, 9, tzinfo=timezone.utc)
    first, last = det.day_ticks(day)
    readings = det.tick_readings(read_table(spark, sf001, "request_events"), first, last)
    lines = _plan(readings).splitlines()
    python = max(i for i, line in enumerate(lines) if any(node in line for node in (*PYTHON_NODES, "InArrow")))
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    # below the last Python step, events are summed by Spark before it gets them
    assert any("HashAggregate" in line for line in lines[python:scan])


def test_only_the_hours_around_incidents_are_read(spark):
    far = [datetime(2025, 3, 1, 10, 20), datetime(2026, 3, 1, 10, 40)]  # made-up incidents a year apart
    times = [far[0] - timedelta(minutes=29), far[0] + timedelta(days=90), far[1], far[1] + timedelta(hours=2)]
    events = spark.createDataFrame([(t,) for t in times], "timestamp timestamp")
    incidents = spark.createDataFrame([(t,) for t in [*far, None]], "started_at timestamp")
    assert {r[0] for r in events_near(events, incidents, "started_at", 30).collect()} == {times[0], times[2]}
    assert events_near(events, incidents.limit(0), "started_at", 30).isEmpty()
    hours = [datetime(2026, 1, 1, h) for h in (0, 1, 2, 5, 20)]
    assert [(a.hour, b.hour) for a, b in hour_spans(hours, 2)] == [(0, 6), (20, 21)]
    assert [(a.hour, b.hour) for a, b in hour_spans(hours, 9)] == [(0, 3), (5, 6), (20, 21)]


def test_each_event_is_shuffled_once_for_the_windows_of_incidents(spark, sf001):
    parts = ic._window_parts(read_table(spark, sf001, "request_events"))
    parts.collect()
    final = _plan(parts).split("== Initial Plan ==")[0]
    assert "Generate" not in final  # no event becomes several rows on its way
    assert final.count("- Exchange hashpartitioning") == 1 and "ReusedExchange" in final


def test_sorts_of_slow_spells_are_not_merged_by_their_size_before_they_grow(spark, sf001):
    plan = _plan(ic.slow_spells(read_table(spark, sf001, "request_events")))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan

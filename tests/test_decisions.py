"""Outcomes, evidence, profiles and lateness on rows made up for these tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from latencylens.operators import archive_stats, metrics
from latencylens.operators import decisions as dc
from latencylens.operators import findings as fd
from latencylens.plans import jobs
from latencylens.schemas import REQUEST_EVENTS
from latencylens.session import fresh_dir
from latencylens.sources.ingest import ingest_payload_batch

T = datetime(2026, 3, 9, 12)


def test_the_first_matching_rule_routes_an_incident(spark):
    # steps ok, gate, canary, deploys, recovered -> outcome; None where a table has no row
    cases = {
        "a": (None, None, None, [], None, "investigation_failed"),
        "b": (False, True, True, [True], True, "investigation_failed"),
        "c": (True, False, True, [True], True, "human_review"),
        "d": (True, None, None, [True], True, "human_review"),
        "e": (True, True, False, [True], True, "human_review"),
        "f": (True, True, None, [], None, "deploy_failed"),
        "g": (True, True, True, [False, False], None, "deploy_failed"),
        "h": (True, True, True, [False, True], True, "recovered"),
        "i": (True, True, None, [True], False, "not_recovered"),
        "j": (True, True, True, [True], None, "not_recovered"),
    }
    table = lambda rows, schema: spark.createDataFrame(list(rows), schema)
    column = lambda k, name: table([(i, c[k]) for i, c in cases.items() if c[k] is not None], f"{name[0]} string, {name[1]} boolean")
    steps = column(0, ("incident_id", "hypothesize_ok")).selectExpr("*", "true as confirm_ok", "true as fix_ok")
    deploys = table([(i, d) for i, c in cases.items() for d in c[3]], "incident_id string, succeeded boolean")
    found = dc.route_incidents(
        table([(i,) for i in cases], "incident_id string"),
        steps,
        column(1, ("incident_id", "auto_deploy")),
        column(2, ("run_id", "passed")),
        deploys,
        column(4, ("incident_id", "recovered")),
    )
    assert {r.incident_id: r.outcome for r in found.collect()} == {i: c[5] for i, c in cases.items()}


def test_evidence_of_each_hypothesis(spark):
    hypothesis = lambda rank, needed: {
        "rank": rank, "title": "t", "description": "d", "confidence_score": 0.5, "supporting_signals": [], "evidence_needed": needed
    }
    text = json.dumps({"hypotheses": [hypothesis(1, ["An N+1 LOOP", "missing Index"]), hypothesis(2, ["Memory"]), hypothesis(3, [])]})
    replies = spark.createDataFrame([("i", "hypothesize", text, T)], "incident_id string, step string, text string, replied_at timestamp")
    incidents = spark.createDataFrame([("i", "c1")], "incident_id string, commit_sha string")
    diffs = spark.createDataFrame([("c1", "+" * 4000)] * 2, "commit_sha string, diff string")
    rows = fd.evidence_bundle(fd.step_findings(replies), incidents, diffs).orderBy("rank").collect()
    assert [r.evidence_types for r in rows] == [["query_count_analysis", "query_execution"], ["memory_trend"], []]
    assert {r.git_diff for r in rows} == {"+" * 3000}


def test_query_profile_lines(spark):
    event = lambda minute, queries: (T - timedelta(minutes=minute), "/x", "GET", 200, 1.0, queries, 1.0, "u", "s", 1.0, "c", None)
    events = [event(m, m) for m in range(1, 13)] + [event(2, 1001)]
    rows = metrics.query_profile(spark.createDataFrame(events, REQUEST_EVENTS), T).orderBy("minute").collect()
    assert [r.label for r in rows] == [f"11:{60 - m}" for m in range(10, 0, -1)]
    assert rows[0].line == "  11:50 | ██ 10 queries/req"
    assert rows[8].line == f"  11:58 | {'█' * 40} 502 queries/req"
    assert rows[9].line == "  11:59 |  1 queries/req"


def test_lateness_of_payloads(spark):
    rows = [
        (T - timedelta(minutes=40), T, None, True),
        (T - timedelta(seconds=61), T, None, True),
        (T, T, None, False),
        (None, T, "not a JSON object", False),
        (T, T + timedelta(hours=1), None, True),
    ]
    schema = "timestamp timestamp, received_at timestamp, reject_reason string, has_timestamp boolean"
    found = archive_stats.payload_lateness(spark.createDataFrame(rows, schema)).orderBy("hour").collect()
    assert [tuple(r) for r in found] == [(T, 4, 3, 2, 2, 1, 2400.0), (T + timedelta(hours=1), 1, 1, 1, 1, 1, 3600.0)]


def test_backtest_stores_the_days_regressions(spark, sf0001):
    root = fresh_dir(spark, "test-backtest")
    runs = [sorted(map(str, jobs.regression_backtest(spark, sf0001, table_root=root).collect())) for _ in range(2)]
    names = spark.read.parquet(root).drop("version").columns
    built = jobs.build_regressions(spark, sf0001).select(names)
    assert runs[0] == runs[1] == sorted(map(str, built.collect()))


def test_ingest_writes_valid_events_and_rejects_apart(spark, sf0001):
    root = fresh_dir(spark, "test-ingest")
    payloads = spark.read.parquet(f"{sf0001}/ingest_payloads.parquet")
    rows = ingest_payload_batch(payloads, f"{root}/archive", f"{root}/rejects")
    valid = rows.where("reject_reason is null").count()
    assert 0 < valid < payloads.count() == rows.count()
    assert spark.read.parquet(f"{root}/archive").count() == valid
    assert spark.read.parquet(f"{root}/rejects").count() == rows.count() - valid

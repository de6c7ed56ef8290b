"""End-to-end incident jobs keep their invariants on real tables."""

from __future__ import annotations

from datetime import datetime

from latencylens.plans import incident_jobs, jobs, workflows
from latencylens.sources.tables import read_table
from latencylens.streaming.verify import VERDICT_SCHEMA


def test_investigation_covers_each_new_regression(spark, sf001):
    regressions = jobs.build_regressions(spark, sf001).select("incident_id").distinct().count()
    known = spark.read.parquet(f"{sf001}/incident_log.parquet").select("incident_id")
    new = jobs.build_regressions(spark, sf001).select("incident_id").distinct().join(known, "incident_id", "left_anti")
    got = workflows.incident_investigation(spark, sf001)
    assert got.count() == new.count() <= regressions
    row = got.first()
    assert row.query_profile.startswith("  ") and "queries/req" in row.query_profile
    assert row.characterization.regression_start_time < row.started_at


def test_reports_need_every_step(spark, sf001):
    reports = workflows.incident_report(spark, sf001)
    gate = incident_jobs.deploy_gate(spark, sf001)
    ids = {r.incident_id for r in reports.select("incident_id").collect()}
    assert ids and ids <= {r.incident_id for r in gate.select("incident_id").collect()}
    for r in reports.limit(5).collect():
        ranks = [h.rank for h in r.hypotheses]
        assert ranks == sorted(ranks) and len(ranks) == len(set(ranks))


def test_close_out_routes_every_incident_once(spark, sf001):
    incidents = spark.read.parquet(f"{sf001}/incident_log.parquet").count()
    out = workflows.incident_close_out(spark, sf001).toPandas()
    assert len(out) == incidents and out["incident_id"].is_unique
    routes = incident_jobs.route_incidents(spark, sf001).toPandas().set_index("incident_id")["outcome"]
    assert (out.set_index("incident_id")["outcome"] == routes.loc[out["incident_id"]].to_numpy()).all()
    recovered = out[out["outcome"] == "recovered"]
    assert recovered["resolved"].all() and (recovered["time_to_resolve_sec"] <= 300).all()


def test_outbox_kinds_and_ids(spark, sf001):
    outbox = workflows.alert_outbox(spark, sf001).toPandas()
    assert set(outbox["kind"]) <= {"regression", "investigation", "resolution", "failure"}
    assert outbox["alert_id"].is_unique
    assert outbox["body"].notna().all() and outbox["title"].notna().all()
    failures = outbox[outbox["kind"] == "failure"]
    assert (failures["body"].str.len() <= len("Error: ") + 200).all()


def test_close_out_and_alerts_follow_the_route(spark):
    # made-up verdicts and outcomes: only one recovery counts, the others had no accepted fix
    outcomes = ["recovered", "human_review", "investigation_failed", "not_recovered", "deploy_failed"]
    routes = spark.createDataFrame([(o, o) for o in outcomes], "incident_id string, outcome string")
    at = datetime(2026, 3, 9)
    verdicts = spark.createDataFrame(
        [(o, "/x", o != "not_recovered", at, 20.0, 1.0) for o in outcomes], VERDICT_SCHEMA
    )
    findings = spark.createDataFrame(
        [("recovered", "confirm", True, "a cause", 0.9)],
        "incident_id string, step string, typed_ok boolean, confirmed_hypothesis_title string, confidence_score double",
    )
    kept = workflows._recoveries(verdicts, routes, findings).collect()
    assert [(r.incident_id, r.root_cause, r.confidence_score) for r in kept] == [("recovered", "a cause", 0.9)]
    incidents = spark.createDataFrame([(o, "/x", at) for o in outcomes], "incident_id string, endpoint string, started_at timestamp")
    steps = routes.selectExpr("incident_id", *[f"outcome != 'investigation_failed' as {s}_ok" for s in ("hypothesize", "confirm", "fix")])
    failed = {r.incident_id: r.error for r in workflows._failures(incidents, steps, routes).collect()}
    assert set(failed) == {"investigation_failed", "deploy_failed", "not_recovered"}
    assert failed["not_recovered"] == "latency did not recover after the fix was deployed"


def test_reports_carry_the_detectors_own_record(spark, sf001):
    log = {r.incident_id: r for r in read_table(spark, sf001, "regression_log").collect()}
    reports = workflows.incident_report(spark, sf001).collect()
    assert {r.incident_id in log for r in reports} == {True, False}
    for r in reports:
        own = log.get(r.incident_id)
        assert r.regression.anomaly_score == (own and own.anomaly_score)
        assert r.regression.latency_before_ms == (own or r.characterization).latency_before_ms
        assert r.characterization.all_endpoints_affected == bool(r.characterization.slowed_endpoints)


def test_no_incident_gets_contradictory_alerts(spark, sf001):
    outbox = workflows.alert_outbox(spark, sf001).toPandas()
    of = lambda kind: set(outbox.loc[outbox["kind"] == kind, "incident_id"])
    assert of("failure") and not of("failure") & of("resolution")

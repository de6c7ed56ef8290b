"""End-to-end incident jobs: investigate new regressions, turn replies into reports, close out.

Each job is one lazy Spark plan over the tables (plus the snapshots it writes); the
model replies, fix deploys and canary probes arrive as tables, so no step calls an
outside service.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latencylens.functions.timewin import events_near
from latencylens.operators import decisions as dc
from latencylens.operators import findings as fd
from latencylens.operators import incidents as ic
from latencylens.operators import reports as rp
from latencylens.operators.detection import TREND_WINDOW_MIN, window_join
from latencylens.functions.numeric import rounded_mean, whole_text
from latencylens.operators.metrics import BAR_CHAR
from latencylens.plans.jobs import DEFAULT_BACKTEST_DAY, build_regressions, day_events
from latencylens.schemas import INCIDENT_LOG
from latencylens.session import configure, fresh_dir, settle
from latencylens.sources.snapshots import read_snapshot, write_snapshot
from latencylens.sources.tables import read_table

PROFILE_BUCKETS = 10


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def incident_query_profiles(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Per incident: the text profile of its endpoint's ten newest query-count minutes."""
    points = incidents.select("incident_id", "endpoint", F.col("started_at").alias("t"))
    rows = window_join(points, events.select("endpoint", "timestamp", "db_query_count"), "t", TREND_WINDOW_MIN)
    buckets = (
        rows.withColumn("minute", F.date_trunc("minute", "timestamp"))
        .groupBy("incident_id", "minute")
        .agg(rounded_mean(F.col("db_query_count"), 1).alias("q"))
    )
    newest = F.row_number().over(Window.partitionBy("incident_id").orderBy(F.desc("minute")))
    bar = F.repeat(F.lit(BAR_CHAR), F.least(F.floor(F.col("q") / 5), F.lit(40)).cast("int"))
    line = F.concat(
        F.lit("  "), F.date_format("minute", "HH:mm"), F.lit(" | "), bar, F.lit(" "),
        whole_text(F.col("q")), F.lit(" queries/req"),
    )
    return (
        buckets.withColumn("recency", newest)
        .filter(F.col("recency") <= PROFILE_BUCKETS)
        .groupBy("incident_id")
        .agg(F.sort_array(F.collect_list(F.struct("minute", line.alias("line")))).alias("lines"))
        .select("incident_id", F.array_join(F.transform("lines", lambda s: s["line"]), "\n").alias("query_profile"))
    )


def incident_investigation(
    spark: SparkSession, data_dir: str, day: datetime = DEFAULT_BACKTEST_DAY, table_root: str | None = None
) -> DataFrame:
    """Open an incident per new regression of ``day`` and gather its context.

    The incident table gains the new incidents as a new snapshot; each new incident
    gets its characterization, blast radius, past-incident digest and query profile.
    """
    incidents = _read(spark, data_dir, "incident_log")
    events = day_events(_read(spark, data_dir, "request_events"), day)
    regressions = build_regressions(spark, data_dir, day)
    root = table_root or fresh_dir(spark, "incidents")
    write_snapshot(ic.open_incidents(incidents, regressions), root, "investigated")
    table = read_snapshot(spark, root, "investigated", INCIDENT_LOG)
    new = table.join(incidents.select("incident_id"), "incident_id", "left_anti")
    ch = ic.characterize(new, events)
    blast = ic.blast_radius(new, events)
    digest = ic.incident_digest(incidents)
    profile = incident_query_profiles(new, events)
    return (
        new.select("incident_id", "endpoint", "started_at", "commit_sha", "affected_user_count")
        .join(
            ch.select("incident_id", F.struct(*[c for c in ch.columns if c != "incident_id"]).alias("characterization")),
            "incident_id",
        )
        .join(blast, "incident_id")
        .join(digest, "endpoint", "left")
        .join(profile, "incident_id", "left")
        .select(
            "incident_id",
            "endpoint",
            "started_at",
            "commit_sha",
            "affected_user_count",
            "characterization",
            "slowed_count",
            "all_endpoints_affected",
            "slowed_endpoints",
            F.coalesce("digest", F.lit(ic.NO_HISTORY_TEXT)).alias("past_incidents"),
            F.coalesce("query_profile", F.lit("")).alias("query_profile"),
        )
    )


def _reports(spark: SparkSession, data_dir: str, findings: DataFrame) -> DataFrame:
    incidents = _read(spark, data_dir, "incident_log")
    events = events_near(_read(spark, data_dir, "request_events"), incidents, "started_at", 30)
    return rp.incident_reports(
        incidents,
        ic.characterize(incidents, events),
        ic.blast_radius(incidents, events),
        _read(spark, data_dir, "regression_log"),
        findings,
    )


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested report per incident whose three investigation steps succeeded."""
    return _reports(spark, data_dir, settle(fd.step_findings(_read(spark, data_dir, "model_replies"))))


def findings_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed findings of every investigated incident, the steps that failed, and the report if none did."""
    findings = settle(fd.step_findings(_read(spark, data_dir, "model_replies")))
    return rp.investigation_results(findings, fd.step_status(findings), _reports(spark, data_dir, findings))


def _outcomes(spark: SparkSession, data_dir: str):
    incidents = _read(spark, data_dir, "incident_log")
    events = _read(spark, data_dir, "request_events")
    fix_deploys = _read(spark, data_dir, "fix_deploys")
    findings = settle(fd.step_findings(_read(spark, data_dir, "model_replies")))
    gate = fd.deploy_gate(findings)
    canary = dc.canary_check(_read(spark, data_dir, "canary_probes"))
    verdicts = settle(dc.verify_recovery(fix_deploys, events_near(events, fix_deploys, "deployed_at", 2, 5)))
    steps = fd.step_status(findings)
    routes = dc.route_incidents(incidents, steps, gate, canary, fix_deploys, verdicts)
    return incidents, findings, gate, canary, verdicts, steps, routes


def _recoveries(verdicts: DataFrame, routes: DataFrame, findings: DataFrame) -> DataFrame:
    """Verdicts of the incidents whose fix was accepted, deployed and worked, with the confirmed cause."""
    causes = findings.filter((F.col("step") == "confirm") & F.col("typed_ok")).select(
        "incident_id", F.col("confirmed_hypothesis_title").alias("root_cause"), "confidence_score"
    )
    recovered = routes.filter(F.col("outcome") == "recovered").select("incident_id")
    return verdicts.join(recovered, "incident_id", "left_semi").join(causes, "incident_id", "left")


def _failures(incidents: DataFrame, steps: DataFrame, routes: DataFrame) -> DataFrame:
    """Incidents that need a person and have no other alert that says so.

    The investigation failed, the fix could not be deployed, or it did not help.  An incident
    whose fix a person has to review is announced by its investigation alert.
    """
    failed = F.array_compact(
        F.array(
            *[F.when(~F.coalesce(F.col(f"{s}_ok"), F.lit(False)), F.lit(s)) for s in ("hypothesize", "confirm", "fix")]
        )
    )
    return (
        routes.filter(F.col("outcome").isin("investigation_failed", "deploy_failed", "not_recovered"))
        .join(incidents.select("incident_id", "endpoint", "started_at"), "incident_id")
        .join(steps, "incident_id", "left")
        .select(
            "incident_id",
            "endpoint",
            "started_at",
            F.when(F.col("outcome") == "not_recovered", "latency did not recover after the fix was deployed")
            .when(F.col("outcome") == "deploy_failed", "the accepted fix could not be deployed")
            .otherwise(F.concat(F.lit("investigation steps failed or missing: "), F.array_join(failed, ", ")))
            .alias("error"),
        )
    )


def alert_outbox(spark: SparkSession, data_dir: str, day: datetime = DEFAULT_BACKTEST_DAY) -> DataFrame:
    """Alerts for the day's new regressions, finished investigations, recoveries and failures."""
    incidents, findings, gate, canary, verdicts, steps, routes = _outcomes(spark, data_dir)
    reports = _reports(spark, data_dir, findings)
    return rp.alert_outbox(
        rp.regression_alerts(build_regressions(spark, data_dir, day)),
        rp.investigation_alerts(reports),
        rp.resolution_alerts(_recoveries(verdicts, routes, findings)),
        rp.failure_alerts(_failures(incidents, steps, routes)),
    )


def incident_close_out(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Gate, canary, verify and route every incident, then update incidents, patterns and alerts.

    Writes three snapshots below ``table_root``: the incident table with recoveries
    applied, the file patterns, and the alert outbox.  Returns one row per incident
    with its handling.
    """
    incidents, findings, gate, canary, verdicts, steps, routes = _outcomes(spark, data_dir)
    root = table_root or fresh_dir(spark, "close-out")
    write_snapshot(ic.resolve_incidents(incidents, _recoveries(verdicts, routes, findings)), f"{root}/incidents", "closed")
    patterns = fd.file_patterns(fd.file_pattern_observations(findings))
    write_snapshot(patterns, f"{root}/file_patterns", "closed")
    reports = _reports(spark, data_dir, findings)
    outbox = rp.alert_outbox(
        rp.investigation_alerts(reports),
        rp.resolution_alerts(_recoveries(verdicts, routes, findings)),
        rp.failure_alerts(_failures(incidents, steps, routes)),
    )
    write_snapshot(outbox, f"{root}/alerts", "closed")
    closed = read_snapshot(spark, f"{root}/incidents", "closed", INCIDENT_LOG)
    alerts = spark.read.parquet(f"{root}/alerts/version=closed").groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("alerts")
    )
    files = fd.extract_file_path(findings).select("incident_id", "file_path")
    return (
        routes.join(gate.select("incident_id", "auto_deploy", "failed"), "incident_id", "left")
        .join(
            canary.select(F.col("run_id").alias("incident_id"), F.col("passed").alias("canary_passed")),
            "incident_id",
            "left",
        )
        .join(verdicts.select("incident_id", "recovered", "elapsed_sec"), "incident_id", "left")
        .join(closed.select("incident_id", "resolved", "resolved_at", "time_to_resolve_sec"), "incident_id", "left")
        .join(files, "incident_id", "left")
        .join(alerts, "incident_id", "left")
        .select(
            "incident_id",
            "outcome",
            "auto_deploy",
            F.coalesce("failed", F.array().cast("array<string>")).alias("gate_failed"),
            "canary_passed",
            "recovered",
            "resolved",
            "resolved_at",
            "time_to_resolve_sec",
            "file_path",
            F.coalesce("alerts", F.lit(0).cast("long")).alias("alerts"),
        )
    )


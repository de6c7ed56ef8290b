"""Jobs over the incident history, stored model replies, fixes, canaries and recovery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latencylens.functions.timewin import events_near
from latencylens.operators import decisions as dc
from latencylens.operators import findings as fd
from latencylens.operators import incidents as ic
from latencylens.plans.jobs import DEFAULT_BACKTEST_DAY, build_regressions
from latencylens.schemas import FILE_PATTERNS, INCIDENT_LOG, PATTERN_GROWTH
from latencylens.session import configure, fresh_dir, settle
from latencylens.sources.snapshots import read_snapshot, write_snapshot
from latencylens.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def _findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return settle(fd.step_findings(_read(spark, data_dir, "model_replies")))


def incident_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint, incident counts and mean times to detect and resolve."""
    return ic.incident_history_stats(_read(spark, data_dir, "incident_log"))


def similar_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently started resolved incidents per endpoint."""
    return ic.similar_incidents(_read(spark, data_dir, "incident_log"))


def incident_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text digest of each endpoint's recent resolved incidents."""
    return ic.incident_digest(_read(spark, data_dir, "incident_log"))


def blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, the other endpoints that slowed down at its start."""
    incidents = _read(spark, data_dir, "incident_log")
    return ic.blast_radius(incidents, events_near(_read(spark, data_dir, "request_events"), incidents, "started_at", 30))


def characterize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, before-versus-after figures, multipliers and affected users."""
    incidents = _read(spark, data_dir, "incident_log")
    return ic.characterize(incidents, events_near(_read(spark, data_dir, "request_events"), incidents, "started_at", 30))


def verify_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery verdict of each incident's first successful fix deploy."""
    deploys = _read(spark, data_dir, "fix_deploys")
    return dc.verify_recovery(deploys, events_near(_read(spark, data_dir, "request_events"), deploys, "deployed_at", 2, 5))


def canary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency, error rate and verdict of each canary probe run."""
    return dc.canary_check(_read(spark, data_dir, "canary_probes"))


def extract_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON object recovered from every stored model reply."""
    return fd.extract_json(_read(spark, data_dir, "model_replies"))


def parse_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hypotheses, root causes and fixes of every stored model reply."""
    return fd.parse_findings(_read(spark, data_dir, "model_replies"))


def extract_file_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The affected source file of each incident with a confirmed root cause."""
    return fd.extract_file_path(_findings(spark, data_dir))


def evidence_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence kinds per hypothesis and the suspect commit's diff preview."""
    return fd.evidence_bundle(
        _findings(spark, data_dir), _read(spark, data_dir, "incident_log"), _read(spark, data_dir, "commit_diffs")
    )


def deploy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each incident's generated fix may deploy automatically, and why not."""
    return fd.deploy_gate(_findings(spark, data_dir))


def upsert_file_patterns(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Count confirmed root causes per source file and store the patterns as a new version.

    Patterns are rebuilt from all latest replies, one observation per incident, so a
    replayed reply never counts twice.
    """
    root = table_root or fresh_dir(spark, "file_patterns")
    patterns = fd.file_patterns(fd.file_pattern_observations(_findings(spark, data_dir)))
    write_snapshot(patterns, root, "current")
    return read_snapshot(spark, root, "current", FILE_PATTERNS)


def add_file_patterns_of_day(
    spark: SparkSession, replies: DataFrame, day: date, table_root: str, last_run: date | None = None
) -> None:
    """Add the root causes first confirmed on ``day`` to the patterns stored by the run of ``last_run``.

    Two tables grow below ``table_root``: ``observations``, one folder of incidents per run,
    and ``patterns``, one snapshot per run.  Incidents of earlier runs do not count again, and
    running a day again replaces its folder and snapshot with the same rows.
    """
    since = F.lit(day).cast("timestamp")
    of_day = replies.filter((F.col("replied_at") >= since) & (F.col("replied_at") < since + F.expr("INTERVAL 1 DAY")))
    found = fd.file_pattern_observations(fd.step_findings(of_day))
    prior = spark.createDataFrame([], FILE_PATTERNS)
    if last_run is not None:
        earlier = spark.read.parquet(f"{table_root}/observations").filter(F.col("run_date") < F.lit(day))
        found = found.join(earlier.select("incident_id"), "incident_id", "left_anti")
        prior = read_snapshot(spark, f"{table_root}/patterns", str(last_run), FILE_PATTERNS)
    folder = f"{table_root}/observations/run_date={day}"
    found.write.mode("overwrite").parquet(folder)
    write_snapshot(fd.upsert_file_patterns(prior, spark.read.parquet(folder)), f"{table_root}/patterns", str(day))


def daily_file_patterns(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Run the file-pattern update once for each day with replies and log how every pattern grew.

    One row per run and file with new incidents: how many, the file's total after the run,
    and the cause and fix of its latest incident.
    """
    root = table_root or fresh_dir(spark, "daily_file_patterns")
    replies = _read(spark, data_dir, "model_replies")
    days = [r.day for r in replies.select(F.to_date("replied_at").alias("day")).distinct().orderBy("day").collect()]
    if not days:
        return spark.createDataFrame([], PATTERN_GROWTH)
    for last_run, day in zip([None, *days], days):
        add_file_patterns_of_day(spark, replies, day, root, last_run)
    return fd.pattern_growth(spark.read.parquet(f"{root}/observations"), spark.read.parquet(f"{root}/patterns"))


def file_pattern_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known file patterns among each commit's changed files, most frequent first."""
    patterns = upsert_file_patterns(spark, data_dir)
    return fd.file_pattern_lookup(_read(spark, data_dir, "commit_diffs"), patterns)


def route_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome label of each incident's automated handling."""
    findings = _findings(spark, data_dir)
    fix_deploys = _read(spark, data_dir, "fix_deploys")
    events = _read(spark, data_dir, "request_events")
    return dc.route_incidents(
        _read(spark, data_dir, "incident_log"),
        fd.step_status(findings),
        fd.deploy_gate(findings),
        dc.canary_check(_read(spark, data_dir, "canary_probes")),
        fix_deploys,
        settle(dc.verify_recovery(fix_deploys, events_near(events, fix_deploys, "deployed_at", 2, 5))),
    )


def open_incidents(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Add the day's regressions to the incident table as a new version of it."""
    root = table_root or fresh_dir(spark, "incidents")
    incidents = _read(spark, data_dir, "incident_log")
    regressions = build_regressions(spark, data_dir, DEFAULT_BACKTEST_DAY)
    write_snapshot(ic.open_incidents(incidents, regressions), root, "opened")
    return read_snapshot(spark, root, "opened", INCIDENT_LOG)


def resolve_incidents(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply recovery verdicts to the incident table and store the result as a new version."""
    root = table_root or fresh_dir(spark, "incidents")
    incidents = _read(spark, data_dir, "incident_log")
    verdicts = verify_recovery(spark, data_dir)
    write_snapshot(ic.resolve_incidents(incidents, verdicts), root, "resolved")
    return read_snapshot(spark, root, "resolved", INCIDENT_LOG)

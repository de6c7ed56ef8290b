"""Nested incident reports and the outgoing alert messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latencylens.functions.numeric import whole_text
from latencylens.functions.replies import (
    CONFIRM_LISTS,
    CONFIRM_TEXT,
    FIX_LISTS,
    FIX_TEXT,
    HYPOTHESIS_LISTS,
    HYPOTHESIS_TEXT,
)

FIX_PREVIEW_CHARS = 300
ERROR_PREVIEW_CHARS = 200
HYPOTHESIS_FIELDS = ["rank", *HYPOTHESIS_TEXT, "confidence_score", *HYPOTHESIS_LISTS, "similar_past_incident_id"]
ROOT_CAUSE_FIELDS = [*CONFIRM_TEXT[:1], "confidence_score", *CONFIRM_LISTS, *CONFIRM_TEXT[1:]]
FIX_FIELDS = [*FIX_TEXT, *FIX_LISTS]
CHARACTERIZATION_FIELDS = [
    "commit_sha",
    "regression_start_time",
    "latency_before_ms",
    "latency_after_ms",
    "latency_multiplier",
    "query_count_before",
    "query_count_after",
    "query_multiplier",
    "db_time_before_ms",
    "db_time_after_ms",
    "memory_before_mb",
    "memory_after_mb",
    "affected_user_ids",
]


def typed_findings(findings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per incident: its ranked hypotheses, its confirmed root cause and its fix, each where that step succeeded."""
    hyp = findings.filter((F.col("step") == "hypothesize") & F.col("typed_ok") & F.col("position").isNotNull())
    first = Window.partitionBy("incident_id", "rank").orderBy("position")
    hypotheses = (
        hyp.withColumn("_n", F.row_number().over(first))
        .filter(F.col("_n") == 1)
        .groupBy("incident_id")
        .agg(F.sort_array(F.collect_list(F.struct(*HYPOTHESIS_FIELDS))).alias("hypotheses"))
    )
    root = findings.filter((F.col("step") == "confirm") & F.col("typed_ok")).select(
        "incident_id", F.struct(*ROOT_CAUSE_FIELDS).alias("root_cause")
    )
    fix = findings.filter((F.col("step") == "fix") & F.col("typed_ok")).select(
        "incident_id", F.struct(*FIX_FIELDS).alias("fix")
    )
    return hypotheses, root, fix


def investigation_results(findings: DataFrame, steps: DataFrame, reports: DataFrame) -> DataFrame:
    """Every investigated incident: the steps that failed or are missing, the findings of the others,
    and the report, which only a finished investigation has."""
    failed = F.array_compact(F.array(*[F.when(~F.col(f"{s}_ok"), F.lit(s)) for s in ("hypothesize", "confirm", "fix")]))
    rows = steps.select("incident_id", failed.alias("failed_steps"))
    for part in typed_findings(findings):
        rows = rows.join(part, "incident_id", "left")
    context = [c for c in reports.columns if c not in ("incident_id", "hypotheses", "root_cause", "fix")]
    return rows.join(reports.select("incident_id", F.struct(*context).alias("report")), "incident_id", "left")


def incident_reports(
    incidents: DataFrame, characterizations: DataFrame, blast: DataFrame, regressions: DataFrame, findings: DataFrame
) -> DataFrame:
    """One nested row per incident with every part: regression, characterization,
    ranked hypotheses, confirmed root cause and fix.  An incident without findings of all
    three steps has no report.

    ``regression`` is the detector's own record.  Incidents opened by hand have none; theirs
    is made from the characterization and has no anomaly score.  The characterization also
    says which other endpoints slowed down (``blast``).
    """
    hypotheses, root, fix = typed_findings(findings)
    slowed = ["all_endpoints_affected", "slowed_endpoints"]
    ch = characterizations.join(blast.select("incident_id", *slowed), "incident_id").select(
        "incident_id", F.struct(*CHARACTERIZATION_FIELDS, *slowed).alias("characterization")
    )
    own = regressions.select("incident_id", F.struct(*[c for c in regressions.columns if c != "incident_id"]).alias("own"))
    detected = F.col("own").isNotNull()

    def figure(name: str, otherwise: Column) -> Column:
        return F.when(detected, F.col(f"own.{name}")).otherwise(otherwise).alias(name)

    regression = F.struct(
        F.col("endpoint").alias("affected_endpoint"),
        F.col("started_at").alias("detected_at"),
        F.col("own.anomaly_score").alias("anomaly_score"),
        *[
            figure(name, F.col(f"characterization.{name}"))
            for name in ("latency_before_ms", "latency_after_ms", "query_count_before", "query_count_after")
        ],
        figure("commit_sha", F.coalesce(F.col("commit_sha"), F.col("characterization.commit_sha"))),
        figure("affected_user_ids", F.col("characterization.affected_user_ids")),
    )
    base = incidents.select(
        "incident_id", "endpoint", "started_at", "commit_sha", "resolved", "resolved_at",
        "time_to_detect_sec", "time_to_resolve_sec",
    )
    return (
        base.join(ch, "incident_id")
        .join(own, "incident_id", "left")
        .join(hypotheses, "incident_id")
        .join(root, "incident_id")
        .join(fix, "incident_id")
        .select(
            "incident_id",
            regression.alias("regression"),
            "characterization",
            "hypotheses",
            "root_cause",
            "fix",
            "resolved",
            "resolved_at",
            "time_to_detect_sec",
            "time_to_resolve_sec",
        )
    )


def _whole(x: Column) -> Column:
    """A number printed with no decimals, halves to even."""
    return whole_text(x)


def _alert(kind: str, incident_id: Column, endpoint: Column, at: Column, title: Column, body: Column, link: Column) -> list:
    return [
        F.sha2(F.concat_ws("|", F.lit(kind), incident_id), 256).substr(1, 20).alias("alert_id"),
        incident_id.alias("incident_id"),
        F.lit(kind).alias("kind"),
        endpoint.alias("endpoint"),
        at.alias("created_at"),
        title.alias("title"),
        body.alias("body"),
        link.alias("link"),
    ]


def regression_alerts(regressions: DataFrame) -> DataFrame:
    """A message per newly detected regression."""
    body = F.format_string(
        "Score %.1f: latency %s ms against %s ms, %s queries per request against %s; %d users affected; suspect commit %s",
        F.col("anomaly_score"),
        _whole(F.col("latency_after_ms")),
        _whole(F.col("latency_before_ms")),
        _whole(F.col("query_count_after")),
        _whole(F.col("query_count_before")),
        F.col("affected_user_count"),
        F.col("commit_sha"),
    )
    return regressions.select(
        *_alert(
            "regression",
            F.col("incident_id"),
            F.col("affected_endpoint"),
            F.col("detected_at"),
            F.concat(F.lit("Regression detected on "), F.col("affected_endpoint")),
            body,
            F.lit(None).cast("string"),
        )
    )


def investigation_alerts(reports: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """A message per finished investigation: figures, confidence, cause and a fix preview."""
    ch = F.col("characterization")
    confidence = F.concat(_whole(F.col("root_cause.confidence_score") * 100), F.lit("%"))
    body = F.concat(
        F.lit("Latency "), _whole(ch["latency_before_ms"]), F.lit(" ms -> "), _whole(ch["latency_after_ms"]),
        F.lit(" ms; queries "), _whole(ch["query_count_before"]), F.lit(" -> "), _whole(ch["query_count_after"]),
        F.lit(" per request; "), F.size(F.col("regression.affected_user_ids")).cast("string"), F.lit(" users affected.\n"),
        F.lit("Root cause ("), confidence, F.lit(" confidence): "), F.col("root_cause.confirmed_hypothesis_title"),
        F.lit("\n"), F.col("fix.fix_summary"),
        F.lit("\nFix preview:\n"), F.substring(F.col("fix.fixed_code"), 1, FIX_PREVIEW_CHARS),
    )
    rows = reports if links is None else reports.join(links, "incident_id", "left")
    link = F.col("link") if links is not None else F.lit(None).cast("string")
    return rows.select(
        *_alert(
            "investigation",
            F.col("incident_id"),
            F.col("regression.affected_endpoint"),
            F.col("regression.detected_at"),
            F.concat(F.lit("Root cause found for "), F.col("regression.affected_endpoint")),
            body,
            link,
        )
    )


def resolution_alerts(verdicts: DataFrame) -> DataFrame:
    """A message per recovered incident with the time to resolve as ``Xm Ys``."""
    secs = F.col("elapsed_sec")
    took = F.concat(
        F.floor(secs / 60).try_cast("long").cast("string"), F.lit("m "),
        F.floor(F.pmod(secs, F.lit(60.0))).try_cast("long").cast("string"), F.lit("s"),
    )
    return verdicts.filter(F.col("recovered")).select(
        *_alert(
            "resolution",
            F.col("incident_id"),
            F.col("endpoint"),
            F.col("check_at"),
            F.concat(F.lit("Resolved: "), F.col("endpoint")),
            F.concat(F.lit("Latency recovered "), took, F.lit(" after the fix was deployed.")),
            F.lit(None).cast("string"),
        )
    )


def failure_alerts(failures: DataFrame) -> DataFrame:
    """A message per incident whose automated handling needs a person (error cut to 200 chars)."""
    return failures.select(
        *_alert(
            "failure",
            F.col("incident_id"),
            F.col("endpoint"),
            F.col("started_at"),
            F.concat(F.lit("Manual investigation needed for "), F.col("endpoint")),
            F.concat(F.lit("Error: "), F.substring(F.col("error"), 1, ERROR_PREVIEW_CHARS)),
            F.lit(None).cast("string"),
        )
    )


def alert_outbox(*parts: DataFrame) -> DataFrame:
    """All alerts, one row each, for a consumer to deliver."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

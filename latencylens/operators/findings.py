"""Investigation findings from stored model replies: typed rows, evidence, gates, file patterns.

Each investigation step (``hypothesize``, ``confirm``, ``fix``) may have been asked
more than once; only the latest reply of an (incident, step) counts, ties broken by
the larger text.  A reply that yields no object, or whose object misses or mistypes
a required field, makes its step failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latencylens.functions.replies import TYPED_COLUMNS, parse_replies

AUTO_DEPLOY_MIN_CONFIDENCE = 0.92
DEFAULT_FILE_PATH = "app/db.py"
DIFF_PREVIEW_CHARS = 3000
# Evidence gathered for a hypothesis, chosen by words in its evidence-needed phrases.
EVIDENCE_RULES = [
    ("query_count_analysis", ["query", "n+1", "loop"]),
    ("query_execution", ["index"]),
    ("memory_trend", ["memory"]),
]


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest reply per (incident_id, step); ties go to the larger text."""
    best = F.max(F.struct("replied_at", "text"))
    return (
        replies.groupBy("incident_id", "step")
        .agg(best.alias("r"))
        .select("incident_id", "step", F.col("r.replied_at").alias("replied_at"), F.col("r.text").alias("text"))
    )


def extract_json(replies: DataFrame) -> DataFrame:
    """The JSON object recovered from every reply: method and exact winning text."""
    return (
        parse_replies(replies)
        .filter(F.col("position").isNull() | (F.col("position") == 1))
        .select("incident_id", "step", "replied_at", "ok", "method", "json_text")
    )


def parse_findings(replies: DataFrame) -> DataFrame:
    """Typed hypothesis, root-cause and fix rows; one row per hypothesis of a hypothesize reply."""
    p = parse_replies(replies)
    return p.select(
        "incident_id",
        "step",
        "replied_at",
        F.col("typed_ok").alias("ok"),
        *[F.col(c) for c in TYPED_COLUMNS],
    )


def step_findings(replies: DataFrame) -> DataFrame:
    """Typed rows of the latest reply of each step, with ``typed_ok`` telling success."""
    return parse_replies(latest_replies(replies))


def _confirmed(findings: DataFrame) -> DataFrame:
    return findings.filter((F.col("step") == "confirm") & F.col("typed_ok"))


def _fixes(findings: DataFrame) -> DataFrame:
    return findings.filter((F.col("step") == "fix") & F.col("typed_ok"))


def file_path_of(location: Column) -> Column:
    """First token of ``location`` (split on commas and white space) that contains ``.py``."""
    token = F.regexp_extract(location, r"(?U)([^\s,]*\.py[^\s,]*)", 1)
    return F.coalesce(F.nullif(token, F.lit("")), F.lit(DEFAULT_FILE_PATH))


def extract_file_path(findings: DataFrame) -> DataFrame:
    """The affected source file of each incident whose confirm step succeeded."""
    return _confirmed(findings).select(
        "incident_id",
        F.col("affected_code_location").alias("location"),
        file_path_of(F.col("affected_code_location")).alias("file_path"),
    )


def _first_per_rank(findings: DataFrame) -> DataFrame:
    hyp = findings.filter((F.col("step") == "hypothesize") & F.col("typed_ok") & F.col("position").isNotNull())
    first = Window.partitionBy("incident_id", "rank").orderBy("position")
    return hyp.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1).drop("_n")


def evidence_types(evidence_needed: Column) -> Column:
    """The evidence kinds whose words occur in the lower-cased, space-joined phrases."""
    e = F.lower(F.array_join(evidence_needed, " "))
    picks = []
    for kind, words in EVIDENCE_RULES:
        hit = F.lit(False)
        for w in words:
            hit = hit | F.contains(e, F.lit(w))
        picks.append(F.when(hit, F.lit(kind)))
    return F.array_compact(F.array(*picks))


def distinct_diffs(diffs: DataFrame) -> DataFrame:
    """One diff per commit (repeated rows of a commit are identical copies)."""
    return diffs.groupBy("commit_sha").agg(F.min("diff").alias("diff"))


def evidence_bundle(findings: DataFrame, incidents: DataFrame, diffs: DataFrame) -> DataFrame:
    """Per (incident, hypothesis rank): the evidence to gather and the suspect diff (3,000 chars)."""
    hyps = _first_per_rank(findings).join(incidents.select("incident_id", "commit_sha"), "incident_id", "inner")
    return hyps.join(distinct_diffs(diffs), "commit_sha", "left").select(
        "incident_id",
        "rank",
        evidence_types(F.col("evidence_needed")).alias("evidence_types"),
        F.substring("diff", 1, DIFF_PREVIEW_CHARS).alias("git_diff"),
    )


def deploy_gate(findings: DataFrame) -> DataFrame:
    """Whether each incident's fix may deploy automatically, and which conditions failed.

    Conditions: confidence at least 0.92 (NaN fails), risk level exactly ``low``, no
    side effects.
    """
    conf = _confirmed(findings).select("incident_id", F.col("confidence_score").alias("confidence"))
    fix = _fixes(findings).select("incident_id", "risk_level", "side_effects")
    c = F.col("confidence")
    failed = F.array_compact(
        F.array(
            F.when(~((c >= AUTO_DEPLOY_MIN_CONFIDENCE) & ~F.isnan(c)), F.lit("confidence_high")),
            F.when(F.col("risk_level") != "low", F.lit("risk_low")),
            F.when(F.size("side_effects") != 0, F.lit("no_side_effects")),
        )
    )
    return (
        conf.join(fix, "incident_id")
        .withColumn("failed", failed)
        .select("incident_id", "confidence", "risk_level", "failed", (F.size("failed") == 0).alias("auto_deploy"))
    )


def file_pattern_observations(findings: DataFrame) -> DataFrame:
    """One observation per incident with a confirmed root cause: file, cause, fix, time."""
    conf = _confirmed(findings).select(
        "incident_id",
        file_path_of(F.col("affected_code_location")).alias("file_path"),
        F.col("confirmed_hypothesis_title").alias("root_cause"),
        "replied_at",
    )
    fix = _fixes(findings).select("incident_id", "fix_summary")
    return conf.join(fix, "incident_id", "left")


def file_patterns(observations: DataFrame) -> DataFrame:
    """Per file: incident count, and the cause and fix of its latest observation."""
    latest = F.max_by(F.struct("root_cause", "fix_summary", "replied_at"), F.struct("replied_at", "incident_id"))
    return (
        observations.groupBy("file_path")
        .agg(F.count_distinct("incident_id").alias("incident_count"), latest.alias("l"))
        .select(
            "file_path",
            "incident_count",
            F.col("l.root_cause").alias("common_root_cause"),
            F.col("l.fix_summary").alias("common_fix"),
            F.col("l.replied_at").alias("last_seen"),
        )
    )


def upsert_file_patterns(prior: DataFrame, observations: DataFrame) -> DataFrame:
    """Add new observations to a prior pattern table: counts add up, latest cause and fix win."""
    new = file_patterns(observations)
    both = prior.unionByName(new)
    latest = F.max_by(F.struct("common_root_cause", "common_fix", "last_seen"), F.col("last_seen"))
    return both.groupBy("file_path").agg(
        F.sum("incident_count").alias("incident_count"), latest.alias("l")
    ).select(
        "file_path",
        "incident_count",
        F.col("l.common_root_cause").alias("common_root_cause"),
        F.col("l.common_fix").alias("common_fix"),
        F.col("l.last_seen").alias("last_seen"),
    )


def pattern_growth(observations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What each daily run added to a file's pattern, from the observations and snapshots of all runs."""
    new = observations.groupBy("run_date", "file_path").agg(F.count(F.lit(1)).alias("new_incidents"))
    return new.join(snapshots.withColumnRenamed("version", "run_date"), ["run_date", "file_path"]).select(
        "run_date", "file_path", "new_incidents", "incident_count", "common_root_cause", "common_fix", "last_seen"
    )


def changed_files(diffs: DataFrame) -> DataFrame:
    """``(commit_sha, file_path)`` for the b-side path of every ``diff --git`` line."""
    lines = distinct_diffs(diffs).select("commit_sha", F.explode(F.split("diff", "\n")).alias("line"))
    path = F.regexp_extract(F.regexp_replace("line", "\r$", ""), r"^diff --git a/.* b/(.*)$", 1)
    return (
        lines.filter(F.col("line").startswith("diff --git a/"))
        .select("commit_sha", path.alias("file_path"))
        .filter(F.col("file_path") != "")
        .distinct()
    )


def file_pattern_lookup(diffs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Known file patterns among each commit's changed files, most frequent first."""
    ranked = Window.partitionBy("commit_sha").orderBy(F.desc("incident_count"), "file_path")
    return (
        changed_files(diffs)
        .join(patterns.select("file_path", "incident_count", "common_root_cause", "common_fix"), "file_path")
        .withColumn("rank", F.row_number().over(ranked))
        .select("commit_sha", "file_path", "incident_count", "common_root_cause", "common_fix", "rank")
    )


def step_status(findings: DataFrame) -> DataFrame:
    """Per incident: whether each investigation step exists and succeeded."""
    per_step = findings.groupBy("incident_id", "step").agg(F.bool_and("typed_ok").alias("ok"))
    return per_step.groupBy("incident_id").agg(
        *[
            F.coalesce(F.max(F.when(F.col("step") == s, F.col("ok"))), F.lit(False)).alias(f"{s}_ok")
            for s in ("hypothesize", "confirm", "fix")
        ]
    )

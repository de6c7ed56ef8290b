"""After a fix: recovery checks, canary verdicts and the outcome of each incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latencylens.functions.timewin import seconds_between

CHECK_EVERY_SEC = 10
CHECK_FOR_SEC = 300
RECOVERY_WINDOW_SEC = 120
RECOVERY_FACTOR = 1.3
CANARY_MAX_MEAN_MS = 200.0
CANARY_MAX_ERROR_RATE = 0.05

_US = 1_000_000


def _secs(c: Column) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), c.cast("decimal(18,6)"))


def first_deploys(fix_deploys: DataFrame) -> DataFrame:
    """Per incident: its earliest successful deploy (then the smaller baseline)."""
    first = F.min(F.struct("deployed_at", "baseline_latency_ms", "endpoint"))
    return (
        fix_deploys.filter(F.col("succeeded"))
        .groupBy("incident_id")
        .agg(first.alias("d"))
        .select(
            "incident_id",
            F.col("d.endpoint").alias("endpoint"),
            F.col("d.deployed_at").alias("deployed_at"),
            F.col("d.baseline_latency_ms").alias("baseline_latency_ms"),
        )
    )


def check_readings(deploys: DataFrame, events: DataFrame) -> DataFrame:
    """Non-5xx mean latency in ``(c - 2 min, c]`` at every check ``c = deployed_at + 10 j s``.

    Each event near a deploy gets its check offset ``k = ceil((ts - deployed_at) / 10 s)``
    and is summed per (incident, k); a sum then feeds the twelve checks ``k .. k + 11``
    whose windows hold it.  Checks without any event read 0.
    """
    n_checks = CHECK_FOR_SEC // CHECK_EVERY_SEC
    span = RECOVERY_WINDOW_SEC // CHECK_EVERY_SEC
    lo = F.col("deployed_at") - _secs(F.lit(RECOVERY_WINDOW_SEC))
    hi = F.col("deployed_at") + _secs(F.lit(CHECK_FOR_SEC))
    keyed = deploys.withColumn(
        "_minute", F.explode(F.sequence(F.date_trunc("minute", lo), F.date_trunc("minute", hi), F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))))
    )
    ev = (
        events.filter(F.col("status_code") < 500)
        .select("endpoint", "timestamp", "latency_ms")
        .withColumn("_minute", F.date_trunc("minute", "timestamp"))
    )
    offset_us = F.unix_micros("timestamp") - F.unix_micros("deployed_at")
    k = F.ceil(offset_us / F.lit(CHECK_EVERY_SEC * _US)).cast("int")
    sums = (
        keyed.join(ev, ["endpoint", "_minute"])
        .filter((F.col("timestamp") > lo) & (F.col("timestamp") <= hi))
        .withColumn("k", k)
        .groupBy("incident_id", "k")
        .agg(F.sum("latency_ms").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    spread = (
        sums.withColumn("j", F.explode(F.sequence(F.col("k"), F.col("k") + F.lit(span - 1))))
        .filter((F.col("j") >= 1) & (F.col("j") <= n_checks))
        .groupBy("incident_id", "j")
        .agg((F.sum("s") / F.sum("n")).alias("reading_ms"))
    )
    checks = deploys.withColumn("j", F.explode(F.sequence(F.lit(1), F.lit(n_checks))))
    return checks.join(spread, ["incident_id", "j"], "left").select(
        "incident_id",
        "endpoint",
        "deployed_at",
        "baseline_latency_ms",
        "j",
        (F.col("deployed_at") + _secs(F.col("j") * CHECK_EVERY_SEC)).alias("check_at"),
        F.coalesce("reading_ms", F.lit(0.0)).alias("reading_ms"),
    )


def verify_recovery(fix_deploys: DataFrame, events: DataFrame) -> DataFrame:
    """Recovered at the first check whose reading is above 0 and at most 1.3 x baseline.

    Without a passing check the verdict is not recovered at deploy + 300 s.  A zero
    baseline never recovers.
    """
    deploys = first_deploys(fix_deploys)
    readings = check_readings(deploys, events)
    passing = (F.col("reading_ms") > 0) & (F.col("reading_ms") <= F.col("baseline_latency_ms") * RECOVERY_FACTOR)
    first_pass = (
        readings.filter(passing)
        .groupBy("incident_id")
        .agg(F.min(F.struct("j", "check_at", "reading_ms")).alias("p"))
    )
    timeout = F.col("deployed_at") + _secs(F.lit(CHECK_FOR_SEC))
    recovered = F.col("p").isNotNull()
    check_at = F.when(recovered, F.col("p.check_at")).otherwise(timeout)
    return deploys.join(first_pass, "incident_id", "left").select(
        "incident_id",
        "endpoint",
        recovered.alias("recovered"),
        check_at.alias("check_at"),
        seconds_between(check_at, F.col("deployed_at")).alias("elapsed_sec"),
        F.col("p.reading_ms").alias("reading_ms"),
    )


def canary_check(probes: DataFrame) -> DataFrame:
    """Per probe run: mean latency of answered probes and error rate, with the verdict.

    Unanswered probes (no latency) count as errors, as do 5xx answers; 5xx answers
    still count in the mean.  One error in twenty probes fails the run.
    """
    answered = F.col("latency_ms").isNotNull()
    error = ~answered | F.coalesce(F.col("status_code") >= 500, F.lit(False))
    return (
        probes.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("probes"),
            F.count_if(answered).alias("answered"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.count_if(error).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("probes"))
        .withColumn(
            "passed",
            (F.col("answered") > 0)
            & F.coalesce(F.col("avg_latency_ms") < CANARY_MAX_MEAN_MS, F.lit(False))
            & (F.col("error_rate") < CANARY_MAX_ERROR_RATE),
        )
        .select("run_id", "probes", "answered", "avg_latency_ms", "errors", "error_rate", "passed")
    )


def route_incidents(
    incidents: DataFrame,
    steps: DataFrame,
    gate: DataFrame,
    canary: DataFrame,
    fix_deploys: DataFrame,
    verdicts: DataFrame,
) -> DataFrame:
    """Outcome label per incident; the first matching rule wins.

    investigation_failed (a step missing or failed), human_review (gate failed or a
    canary run failed), deploy_failed (no successful deploy), recovered, not_recovered.
    """
    deployed = fix_deploys.groupBy("incident_id").agg(F.bool_or("succeeded").alias("deployed"))
    joined = (
        incidents.select("incident_id")
        .join(steps, "incident_id", "left")
        .join(gate.select("incident_id", "auto_deploy"), "incident_id", "left")
        .join(canary.select(F.col("run_id").alias("incident_id"), F.col("passed").alias("canary_passed")), "incident_id", "left")
        .join(deployed, "incident_id", "left")
        .join(verdicts.select("incident_id", "recovered"), "incident_id", "left")
    )
    investigated = (
        F.coalesce(F.col("hypothesize_ok"), F.lit(False))
        & F.coalesce(F.col("confirm_ok"), F.lit(False))
        & F.coalesce(F.col("fix_ok"), F.lit(False))
    )
    outcome = (
        F.when(~investigated, F.lit("investigation_failed"))
        .when(
            ~F.coalesce(F.col("auto_deploy"), F.lit(False)) | (F.col("canary_passed") == F.lit(False)),
            F.lit("human_review"),
        )
        .when(~F.coalesce(F.col("deployed"), F.lit(False)), F.lit("deploy_failed"))
        .when(F.coalesce(F.col("recovered"), F.lit(False)), F.lit("recovered"))
        .otherwise(F.lit("not_recovered"))
    )
    return joined.select("incident_id", outcome.alias("outcome"))

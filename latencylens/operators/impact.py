"""What went wrong for whom: error kinds, customers hit by incidents, leaking builds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latencylens.session import settle

#: A request of an incident without a stored regression record is slow above this.
DEFAULT_SLOW_MS = 100.0
SLOW_FACTOR = 2.0
_SPACE = " \t\r\n"


def error_kind(message: Column) -> Column:
    """The start of a message's last written line, up to a colon: an exception's name."""
    last = F.substring_index(F.rtrim(message, F.lit(_SPACE)), "\n", -1)
    return F.trim(F.substring_index(last, ":", 1), F.lit(_SPACE))


def error_groups(events: DataFrame) -> DataFrame:
    """Per endpoint and kind of error: rows, users, first and last time, first build."""
    failed = events.where(F.trim(F.col("error_message"), F.lit(_SPACE)) != "")
    return failed.groupBy("endpoint", error_kind(F.col("error_message")).alias("error_kind")).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("user_id").alias("affected_users"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min_by("commit_sha", F.struct("timestamp", "commit_sha")).alias("first_commit_sha"),
    )


def memory_growth(events: DataFrame, deploys: DataFrame) -> DataFrame:
    """Per deploy and endpoint, how fast process memory grows while the build serves.

    ``deploys`` has epoch_seconds and commit_sha.  Requests count between their build's
    deploy and the next one, so those still served by the old build drop out.
    """
    each = deploys.where("epoch_seconds is not null").groupBy("epoch_seconds").agg(F.max("commit_sha").alias("commit_sha"))
    # one row per deploy
    until = F.lead("epoch_seconds").over(Window.orderBy("epoch_seconds"))
    each = each.withColumn("until", until).where("commit_sha not in ('', 'unknown')")
    at = F.unix_micros("timestamp") / 1e6
    served = events.select("commit_sha", "endpoint", "memory_mb", at.alias("at")).join(each, "commit_sha")
    served = served.where((F.col("at") >= F.col("epoch_seconds")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    hours = (F.col("at") - F.col("epoch_seconds")) / 3600
    grown = served.groupBy("epoch_seconds", "endpoint", "commit_sha").agg(
        F.count(F.lit(1)).alias("requests"),
        F.regr_slope("memory_mb", hours).alias("growth_mb_per_hour"),
        F.max("memory_mb").alias("peak_memory_mb"),
        (F.min("at") < F.max("at")).alias("spread"),
    )
    return grown.where("spread").drop("spread")


def with_global_rank(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` numbered 1, 2, 3 ... in ``order`` without gathering them in one task.

    Rows are dealt to ranges and written; each range then counts on from those before it.
    """
    ranged = settle(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    # one row per range
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranged.join(sizes.select("_range", before.alias("_before")), "_range")
    return ranked.withColumn(name, F.col("_before") + own).drop("_range", "_before")


def customer_impact(events: DataFrame, incidents: DataFrame, regressions: DataFrame) -> DataFrame:
    """Per user: requests that failed or were slow during an incident, worst hit first.

    An incident covers its endpoint until it is resolved or the next one starts.  It is
    listed under each day it covers, so a request only meets incidents of its day.
    """
    newest = events.agg(F.max("timestamp")).first()[0]
    after = F.lead("started_at").over(Window.partitionBy("endpoint").orderBy("started_at", "incident_id"))
    spans = (
        incidents.where("started_at is not null")
        .withColumn("until", F.least(after, "resolved_at"))
        .join(regressions.groupBy("incident_id").agg(F.max("latency_before_ms").alias("before")), "incident_id", "left")
        .select(
            "incident_id",
            "endpoint",
            "started_at",
            "until",
            F.coalesce(F.col("before") * SLOW_FACTOR, F.lit(DEFAULT_SLOW_MS)).alias("slow_ms"),
        )
    )
    last = F.coalesce("until", F.lit(newest).cast("timestamp"))
    days = F.explode(F.sequence(F.to_date("started_at"), F.to_date(last))).alias("day")
    spans = spans.where(F.col("started_at") <= last).select("*", days)
    failed = F.col("status_code") >= 500
    hit = (
        events.withColumn("day", F.to_date("timestamp"))
        .join(spans, ["endpoint", "day"])
        .where((F.col("timestamp") >= F.col("started_at")) & (F.col("until").isNull() | (F.col("timestamp") < F.col("until"))))
        .where(failed | (F.col("latency_ms") > F.col("slow_ms")))
    )
    users = hit.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hit_requests"),
        F.count_if(failed).alias("failed_requests"),
        F.count_distinct("incident_id").alias("incidents"),
        F.sort_array(F.collect_set("endpoint")).alias("endpoints"),
        F.min("timestamp").alias("first_hit"),
        F.max("timestamp").alias("last_hit"),
    )
    return with_global_rank(users, [F.desc("hit_requests"), F.desc("incidents"), F.asc("user_id")], "impact_rank")

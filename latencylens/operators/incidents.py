"""The incident table and incident context: open, resolve, history, digest, blast radius, characterization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latencylens.functions.numeric import half_up, rounded_ratio, whole_text
from latencylens.operators.detection import window_join
from latencylens.schemas import INCIDENT_LOG
from latencylens.session import settle

INCIDENT_COLUMNS = [f.name for f in INCIDENT_LOG.fields]
SIMILAR_LIMIT = 5
DIGEST_FIX_CHARS = 100
NO_HISTORY_TEXT = "None on record."
AUTO_FIX_TEXT = "auto-deployed"
SLOWDOWN_FACTOR = 2.0
REGRESSION_START_MIN = 15
FALLBACK_USER_THRESHOLD_MS = 100.0
SLOW_FACTOR_USERS = 2.0
MINUTE_US = 60_000_000
STRETCH_US = 10_000_000


def open_incidents(incidents: DataFrame, regressions: DataFrame) -> DataFrame:
    """Every incident row, plus an unresolved row per regression whose id is new.

    A regression whose id already exists (or repeats) adds nothing, so replaying the
    same regressions leaves the table as it was.
    """
    first = Window.partitionBy("incident_id").orderBy("detected_at", "affected_endpoint")
    new = (
        regressions.withColumn("_n", F.row_number().over(first))
        .filter(F.col("_n") == 1)
        .join(incidents.select("incident_id"), "incident_id", "left_anti")
        .select(
            "incident_id",
            F.col("affected_endpoint").alias("endpoint"),
            F.col("detected_at").alias("started_at"),
            F.lit(None).cast("timestamp").alias("resolved_at"),
            F.lit(None).cast("string").alias("root_cause"),
            F.lit(None).cast("string").alias("fix_applied"),
            F.lit(None).cast("double").alias("confidence_score"),
            F.col("affected_user_count").cast("int").alias("affected_user_count"),
            F.lit(None).cast("double").alias("time_to_detect_sec"),
            F.lit(None).cast("double").alias("time_to_resolve_sec"),
            "commit_sha",
            F.lit(False).alias("resolved"),
        )
    )
    return incidents.select(*INCIDENT_COLUMNS).unionByName(new)


def resolve_incidents(incidents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Mark incidents resolved from recovered verdicts; unknown incident ids change nothing.

    A recovered incident gets ``resolved_at`` = the passing check, ``fix_applied`` =
    ``auto-deployed``, the elapsed seconds as time to resolve and 0.0 as time to
    detect.  When the verdicts also carry ``root_cause`` or ``confidence_score`` (the
    confirmed finding), those are stored too; otherwise the incident keeps its own.
    Applying the same verdicts twice gives the same table.
    """
    extra = [c for c in ("root_cause", "confidence_score") if c in verdicts.columns]
    res = verdicts.filter(F.col("recovered")).select(
        "incident_id",
        F.col("check_at").alias("_at"),
        F.col("elapsed_sec").alias("_elapsed"),
        F.lit(True).alias("_hit"),
        *[F.col(c).alias(f"_{c}") for c in extra],
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))

    def pick(new: Column, old: str) -> Column:
        return F.when(hit, new).otherwise(F.col(old)).alias(old)

    def finding(name: str) -> Column:
        if name not in extra:
            return F.col(name)
        return pick(F.coalesce(F.col(f"_{name}"), F.col(name)), name)

    return incidents.join(res, "incident_id", "left").select(
        "incident_id",
        "endpoint",
        "started_at",
        pick(F.col("_at"), "resolved_at"),
        finding("root_cause"),
        pick(F.lit(AUTO_FIX_TEXT), "fix_applied"),
        finding("confidence_score"),
        "affected_user_count",
        pick(F.lit(0.0), "time_to_detect_sec"),
        pick(F.col("_elapsed"), "time_to_resolve_sec"),
        "commit_sha",
        pick(F.lit(True), "resolved"),
    )


def similar_incidents(incidents: DataFrame, limit: int = SIMILAR_LIMIT) -> DataFrame:
    """The ``limit`` most recently started resolved incidents per endpoint."""
    newest = Window.partitionBy("endpoint").orderBy(F.desc("started_at"), F.desc("incident_id"))
    return (
        incidents.filter(F.col("resolved"))
        .withColumn("rank", F.row_number().over(newest))
        .filter(F.col("rank") <= limit)
        .select("endpoint", "rank", "incident_id", "started_at", "root_cause", "fix_applied", "time_to_resolve_sec")
    )


def digest_line() -> Column:
    """``- Incident ID: CAUSE | Fix: FIX | Resolved in SECSs`` for one past incident."""
    cause = F.coalesce(F.col("root_cause"), F.lit("None"))
    fix = F.when(
        F.col("fix_applied").isNull() | (F.col("fix_applied") == ""), F.lit("unknown")
    ).otherwise(F.substring("fix_applied", 1, DIGEST_FIX_CHARS))
    secs = F.coalesce(whole_text(F.col("time_to_resolve_sec")), F.lit("unknown"))
    return F.concat(
        F.lit("- Incident "), F.col("incident_id"), F.lit(": "), cause, F.lit(" | Fix: "), fix,
        F.lit(" | Resolved in "), secs, F.lit("s"),
    )


def incident_digest(incidents: DataFrame) -> DataFrame:
    """One text digest of each endpoint's five latest resolved incidents, newest first."""
    lines = similar_incidents(incidents).select("endpoint", "rank", digest_line().alias("line"))
    digests = lines.groupBy("endpoint").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "line"))), lambda s: s["line"]), "\n"
        ).alias("digest")
    )
    endpoints = incidents.select("endpoint").distinct()
    return endpoints.join(digests, "endpoint", "left").select(
        "endpoint", F.coalesce("digest", F.lit(NO_HISTORY_TEXT)).alias("digest")
    )


def incident_history_stats(incidents: DataFrame) -> DataFrame:
    """Per endpoint: incident counts and mean times to detect and resolve."""
    r = F.col("resolved")
    return (
        incidents.groupBy("endpoint")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(r).alias("resolved"),
            F.avg(F.when(r, F.col("time_to_resolve_sec"))).alias("mean_time_to_resolve_sec"),
            F.avg(F.when(r, F.col("time_to_detect_sec"))).alias("mean_time_to_detect_sec"),
            F.max(F.when(r, F.col("time_to_resolve_sec"))).alias("max_time_to_resolve_sec"),
            F.max("started_at").alias("last_started_at"),
        )
        .select(
            "endpoint",
            "incidents",
            "resolved",
            (F.col("incidents") - F.col("resolved")).alias("open"),
            "mean_time_to_resolve_sec",
            "mean_time_to_detect_sec",
            "max_time_to_resolve_sec",
            "last_started_at",
        )
    )


def _minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def slow_spells(events: DataFrame) -> DataFrame:
    """When each endpoint's 3 min mean exceeds twice its 20 min mean: spells ``[start, end)`` in microseconds.

    An event enters both means at its time and leaves them 3 and 20 minutes later; between such
    moments nothing changes.  Running totals over the moments, in decimal arithmetic so that what
    leaves cancels exactly, give the means at any time.  Each hour is totalled by itself, with the
    events of the 20 minutes before it.

    An event becomes three rows after the exchange, so the number of partitions is given: adaptive
    execution would merge them by their size before that, and the sorts would spill.
    """
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at, value, one = F.col("at"), F.col("value"), F.lit(1)
    hours = F.sequence(
        F.date_trunc("hour", "timestamp"), F.date_trunc("hour", F.col("timestamp") + _minutes(20)), F.expr("interval 1 hour")
    )

    def change(minutes: int, n3: Column, n20: Column) -> Column:
        return F.struct((at + minutes * MINUTE_US).alias("start"), n3.alias("n3"), n20.alias("n20"))

    changes = (
        events.filter((F.col("status_code") < 500) & F.col("latency_ms").isNotNull())
        .select("endpoint", F.explode(hours).alias("hour"), F.unix_micros("timestamp").alias("at"), "latency_ms")
        .withColumn("hour", F.unix_micros("hour"))
        .repartition(partitions, "endpoint", "hour")
        .select("endpoint", "hour", F.col("latency_ms").cast("decimal(28,9)").alias("value"),
                F.inline(F.array(change(0, one, one), change(3, -one, F.lit(0)), change(20, F.lit(0), -one))))
    )
    moments = Window.partitionBy("endpoint", "hour").orderBy("start")

    def mean(n: str) -> Column:
        total = F.sum(F.when(F.col(n) > 0, value).when(F.col(n) < 0, -value)).over(moments)
        return F.coalesce(F.try_divide(total.cast("double"), F.sum(n).over(moments)), F.lit(0.0))

    return (
        changes.select("endpoint", "hour", "start", F.lead("start").over(moments).alias("end"), mean("n3").alias("m3"), mean("n20").alias("m20"))
        .filter((F.col("m20") > 0) & (F.col("m3") > SLOWDOWN_FACTOR * F.col("m20")))
        .select("endpoint", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + 60 * MINUTE_US).alias("end"))
        .filter(F.col("start") < F.col("end"))
    )


def blast_radius(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Per incident: other endpoints whose 3 min mean exceeds twice their 20 min mean.

    ``all_endpoints_affected`` is true when at least one other endpoint slowed.
    Incidents meet the slow spells of endpoints, never their events, on stretches of 10 seconds.
    """
    t = F.col("t")
    points = incidents.select("incident_id", F.col("endpoint").alias("incident_endpoint"), F.unix_micros("started_at").alias("t"))
    stretch = F.sequence(F.floor(F.col("start") / STRETCH_US), F.floor((F.col("end") - 1) / STRETCH_US))
    lists = (
        points.withColumn("stretch", F.floor(t / STRETCH_US))
        .join(slow_spells(events).withColumn("stretch", F.explode(stretch)), "stretch")
        .filter((t >= F.col("start")) & (t < F.col("end")) & (F.col("endpoint") != F.col("incident_endpoint")))
        .groupBy("incident_id")
        .agg(F.sort_array(F.collect_set("endpoint")).alias("slowed_endpoints"))
    )
    return (
        incidents.select("incident_id")
        .join(lists, "incident_id", "left")
        .select(
            "incident_id",
            F.size(F.coalesce("slowed_endpoints", F.array().cast("array<string>"))).alias("slowed_count"),
            F.coalesce(F.size("slowed_endpoints") > 0, F.lit(False)).alias("all_endpoints_affected"),
            F.coalesce("slowed_endpoints", F.array().cast("array<string>")).alias("slowed_endpoints"),
        )
    )


def _multiplier(after: str, before: str) -> Column:
    return F.when(F.col(before) == 0, F.lit(1.0)).otherwise(half_up(F.col(after) / F.col(before), 1))


def _window_parts(events: DataFrame) -> DataFrame:
    """Sums per endpoint, minute and commit (``size`` 60), and the single events in the same columns (``size`` 0).

    Both read one exchange of the events by endpoint and minute.
    """
    ok = F.col("status_code") < 500
    rows = (
        events.withColumn("minute", F.date_trunc("minute", "timestamp"))
        .select("endpoint", "minute", "commit_sha", "timestamp", "status_code", "latency_ms", "db_query_count", "db_query_time_ms", "memory_mb")
        .repartition("endpoint", "minute")
        .select(
            "endpoint",
            "minute",
            "commit_sha",
            F.col("timestamp").alias("first_seen"),
            F.lit(1).cast("long").alias("n"),
            F.col("latency_ms").alias("latency_sum"),
            F.col("db_query_count").cast("long").alias("query_sum"),
            F.col("db_query_time_ms").alias("db_time_sum"),
            F.col("memory_mb").alias("memory_sum"),
            F.when(ok, F.col("latency_ms")).alias("ok_latency"),
            F.when(ok, 1).otherwise(0).cast("long").alias("ok_n"),
        )
    )
    sums = rows.groupBy("endpoint", "minute", "commit_sha").agg(
        F.min("first_seen").alias("first_seen"), *[F.sum(c).alias(c) for c in rows.columns[4:]]
    )
    return sums.withColumn("size", F.lit(60)).unionByName(rows.withColumn("size", F.lit(0)))


def _window_sums(points: DataFrame, events: DataFrame) -> DataFrame:
    """Sums that together make up ``(t - 30 min, t]`` of each point, none of them across ``t - 3 min``.

    Whole minutes are taken as sums; only the minutes of the three cuts are taken event by event.
    """
    t = F.col("t")
    cuts = F.array(*[F.date_trunc("minute", t - _minutes(n)) for n in (30, 3, 0)])
    whole = F.array_except(F.sequence(cuts[0], cuts[2], _minutes(1)), cuts)
    parts = _window_parts(events)
    return (
        points.withColumn("minute", F.explode(whole))
        .join(parts.filter("size = 60"), ["endpoint", "minute"])
        .unionByName(
            points.withColumn("minute", F.explode(cuts))
            .join(parts.filter("size = 0"), ["endpoint", "minute"])
            .filter((F.col("first_seen") > t - _minutes(30)) & (F.col("first_seen") <= t))
        )
    )


def characterize(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Before-versus-after figures, multipliers, start time and affected users per incident.

    ``t`` is the incident start.  Before: means over ``(t - 30 min, t]`` of every commit
    other than the suspect.  After: ``(t - 3 min, t]``; latency of non-5xx requests,
    database time and memory as plain means, queries as the latest minute's rounded
    mean.  Users: requests in ``(t - 15 min, t]`` slower than twice the before-latency
    (100 ms when it is 0).

    Windows are put together from sums of minutes, so of a busy endpoint's events only those of the
    minutes that a window cuts are read per incident.
    """
    points = incidents.select("incident_id", "endpoint", F.col("started_at").alias("t"))
    recent = F.col("first_seen") > F.col("t") - _minutes(3)
    # sums per (incident, commit, minute) serve the before figures, the after figures
    # and the latest-minute query mean
    sums = (
        _window_sums(points, events)
        .groupBy("incident_id", "commit_sha", "minute")
        .agg(
            F.min("first_seen").alias("first_seen"),
            *[F.sum(c).alias(c) for c in ("n", "latency_sum", "query_sum", "db_time_sum", "memory_sum")],
            *[
                F.sum(F.when(recent, F.col(c))).alias(name)
                for name, c in (("a_ok_latency", "ok_latency"), ("a_ok_n", "ok_n"), ("a_db_time", "db_time_sum"),
                                ("a_memory", "memory_sum"), ("a_queries", "query_sum"), ("a_n", "n"))
            ],
        )
        .repartition("incident_id")
    )
    per_incident, per_commit = Window.partitionBy("incident_id"), Window.partitionBy("incident_id", "commit_sha")
    marked = (
        sums.withColumn("commit_seen", F.min("first_seen").over(per_commit))
        .withColumn("suspect", F.max(F.struct("commit_seen", "commit_sha")).over(per_incident)["commit_sha"])
        .withColumn("latest", F.max(F.when(F.col("a_n") > 0, F.col("minute"))).over(per_incident))
    )

    def mean(total: str, count: str, rows: Column = F.lit(True)) -> Column:
        return F.try_divide(*[F.sum(F.when(rows, F.col(c))) for c in (total, count)])

    other, latest = F.col("commit_sha") != F.col("suspect"), F.col("minute") == F.col("latest")
    figures = {
        "latency_before_ms": mean("latency_sum", "n", other),
        "latency_after_ms": mean("a_ok_latency", "a_ok_n"),
        "query_count_before": mean("query_sum", "n", other),
        "query_count_after": rounded_ratio(*[F.sum(F.when(latest, F.col(c))) for c in ("a_queries", "a_n")], 1),
        "db_time_before_ms": mean("db_time_sum", "n", other),
        "db_time_after_ms": mean("a_db_time", "a_n"),
        "memory_before_mb": mean("memory_sum", "n", other),
        "memory_after_mb": mean("a_memory", "a_n"),
    }
    found = marked.groupBy("incident_id").agg(F.max("suspect").alias("suspect"), *[x.alias(c) for c, x in figures.items()])
    # read twice below, one row per incident
    base = settle(
        points.join(found, "incident_id", "left").select(
            "incident_id",
            "endpoint",
            "t",
            F.coalesce("suspect", F.lit("unknown")).alias("commit_sha"),
            *[F.coalesce(c, F.lit(0.0)).alias(c) for c in figures],
        )
    )
    threshold = F.when(F.col("latency_before_ms") == 0, F.lit(FALLBACK_USER_THRESHOLD_MS)).otherwise(
        F.lit(SLOW_FACTOR_USERS) * F.col("latency_before_ms")
    )
    limits = base.select("incident_id", "endpoint", "t", threshold.alias("thr"))
    # an event that is slow for no incident of its endpoint is left out before the exchange
    lowest = limits.groupBy("endpoint").agg(F.min("thr").alias("lowest"))
    slow_events = (
        events.select("endpoint", "timestamp", "user_id", "latency_ms")
        .join(F.broadcast(lowest), "endpoint")
        .filter(F.col("latency_ms") > F.col("lowest"))
        .drop("lowest")
    )
    slow = window_join(limits, slow_events, "t", REGRESSION_START_MIN).filter(F.col("latency_ms") > F.col("thr"))
    users = slow.groupBy("incident_id").agg(F.sort_array(F.collect_set("user_id")).alias("affected_user_ids"))
    return base.join(users, "incident_id", "left").select(
        "incident_id",
        "commit_sha",
        (F.col("t") - _minutes(REGRESSION_START_MIN)).alias("regression_start_time"),
        "latency_before_ms",
        "latency_after_ms",
        _multiplier("latency_after_ms", "latency_before_ms").alias("latency_multiplier"),
        "query_count_before",
        "query_count_after",
        _multiplier("query_count_after", "query_count_before").alias("query_multiplier"),
        "db_time_before_ms",
        "db_time_after_ms",
        "memory_before_mb",
        "memory_after_mb",
        F.coalesce("affected_user_ids", F.array().cast("array<string>")).alias("affected_user_ids"),
    )


"""Sinks and keyed tables: archive, deploy log and snapshots read back and replayed."""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from latencylens.operators import baselines as bl
from latencylens.operators import findings as fd
from latencylens.operators import incidents as ic
from latencylens.plans import incident_jobs, jobs, reports
from latencylens.schemas import INCIDENT_LOG, REQUEST_EVENTS
from latencylens.session import fresh_dir
from latencylens.sources import archive as arc
from latencylens.sources import deploys as dp


def _events(spark, rows):
    return spark.createDataFrame(
        [(t, "/a", "GET", 200, 1.0, 1, 1.0, "u", "s", 1.0, "c", err) for t, err in rows], REQUEST_EVENTS
    )


def test_archive_partitions_hours_and_fills_errors(spark):
    path = fresh_dir(spark, "test-archive")
    rows = [(datetime(2026, 3, 9, 10, 59, 59, 123456), None), (datetime(2026, 3, 9, 11, 0, 0), "boom")]
    assert arc.write_archive(_events(spark, rows), path)
    back = arc.read_archive(spark, path).orderBy("timestamp").collect()
    assert [(r.hour, r.day, r.month, r.year) for r in back] == [("10", "09", "03", "2026"), ("11", "09", "03", "2026")]
    assert back[0].error_message == "" and back[1].error_message == "boom"
    assert back[0].timestamp.microsecond == 123000
    assert sorted(d for d in os.listdir(f"{path}/year=2026/month=03/day=09")) == ["hour=10", "hour=11"]
    # appending again keeps the first files and adds new ones
    assert arc.write_archive(_events(spark, rows[:1]), path)
    assert arc.read_archive(spark, path).count() == 3


def test_empty_input_writes_nothing(spark):
    path = fresh_dir(spark, "test-empty")
    assert not arc.write_archive(_events(spark, []), path)
    assert not os.path.exists(path)


def test_history_reads_only_its_hours(spark, sf001):
    path = fresh_dir(spark, "test-history")
    arc.write_archive(spark.read.parquet(f"{sf001}/request_events.parquet"), path, archived=True)
    as_of = datetime(2026, 3, 9, 0, 30, tzinfo=timezone.utc)
    hist = arc.read_history(spark, path, as_of, hours_back=2)
    plan = hist._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"[<>]= (\d{10})\b", plan)) == {"2026030823", "2026030900"}, plan
    assert {re.search(r"day=\d+", f).group() for f in hist.inputFiles()} == {"day=08", "day=09"}  # the folders listed
    assert arc.read_history(spark, path, datetime(2020, 1, 1)).isEmpty()
    spark.conf.set(jobs.ARCHIVE_PATH_CONF, path)
    archived = jobs.read_history(spark, sf001, as_of, hours_back=2)
    spark.conf.unset(jobs.ARCHIVE_PATH_CONF)
    assert archived.exceptAll(jobs.read_history(spark, sf001, as_of, hours_back=2)).isEmpty()
    ts = [r.timestamp for r in hist.select("timestamp").collect()]
    assert ts and min(ts) >= datetime(2026, 3, 8, 23, 0) and max(ts) < datetime(2026, 3, 9, 1, 0)
    raw = pd.read_parquet(f"{sf001}/request_events.parquet")
    t = raw["timestamp"].dt.tz_convert("UTC").dt.tz_localize(None)
    assert len(ts) == int(((t >= "2026-03-08 23:00") & (t < "2026-03-09 01:00")).sum())


def test_deploy_log_round_trip(spark, sf001):
    got = reports.deploy_log(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/deploy_log.parquet")
    assert len(got) == len(raw)
    want = sorted(raw["commit_sha"].fillna("unknown").replace("", "unknown"))
    assert sorted(got["commit_sha"]) == want


def test_deploy_log_keeps_text_exactly(spark):
    path = fresh_dir(spark, "test-deploys")
    # made-up notifications, one with spaces and one without a sha
    df = spark.createDataFrame([(1.5, " Ab1 "), (2.25, None), (2.25, None)], "epoch_seconds double, commit_sha string")
    dp.append_deploys(df, path)
    back = sorted((r.epoch_seconds, r.commit_sha) for r in dp.read_deploys(spark, path).collect())
    assert back == [(1.5, " Ab1 "), (2.25, "unknown"), (2.25, "unknown")]


def test_baseline_upsert_is_repeatable(spark, sf001):
    first = jobs.upsert_baselines(spark, sf001).toPandas()
    second = jobs.upsert_baselines(spark, sf001).toPandas()
    key = ["endpoint", "hour_of_day", "day_of_week"]
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    assert not first.duplicated(key).any()


def test_upsert_keeps_untouched_slots(spark):
    cols = "endpoint string, hour_of_day int, day_of_week int, avg_latency_ms double, p95_latency_ms double, " \
           "avg_query_count double, sample_size long, last_updated timestamp"
    t0, t1 = datetime(2026, 3, 8), datetime(2026, 3, 9)
    prior = spark.createDataFrame([("/a", 1, 0, 10.0, 20.0, 1.0, 9, t0), ("/a", 2, 0, 11.0, 21.0, 1.0, 9, t0)], cols)
    update = spark.createDataFrame([("/a", 2, 0, 50.0, 100.0, 3.0, 0, t1)], cols)
    out = {(r.hour_of_day): (r.avg_latency_ms, r.last_updated) for r in bl.upsert_baselines(prior, update).collect()}
    assert out == {1: (10.0, t0), 2: (50.0, t1)}


def test_open_incidents_replay_adds_nothing(spark, sf001):
    incidents = spark.read.parquet(f"{sf001}/incident_log.parquet")
    regs = jobs.build_regressions(spark, sf001)
    once = ic.open_incidents(incidents, regs)
    twice = ic.open_incidents(once, regs)
    assert once.count() == twice.count() == incidents.count() + regs.select("incident_id").distinct().count()
    assert once.filter(~F.col("resolved")).count() >= regs.count()


def test_resolve_twice_is_same(spark, sf001):
    first = incident_jobs.resolve_incidents(spark, sf001).toPandas().sort_values("incident_id").reset_index(drop=True)
    incidents = spark.createDataFrame(first)
    verdicts = incident_jobs.verify_recovery(spark, sf001)
    again = ic.resolve_incidents(incidents, verdicts).toPandas().sort_values("incident_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(first, again, check_dtype=False)


def test_resolution_can_carry_the_confirmed_finding(spark):
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INCIDENT_LOG.fields)
    t = datetime(2026, 3, 9, 12, 0)
    incidents = spark.createDataFrame(
        [("i1", "/a", t, None, None, None, None, 3, None, None, "c", False),
         ("i2", "/b", t, None, "old cause", None, 0.5, 1, None, None, "c", False)], cols)
    verdicts = spark.createDataFrame(
        [("i1", "/a", True, datetime(2026, 3, 9, 12, 5), 300.0, 12.0, "N+1 query", 0.95),
         ("i2", "/b", False, datetime(2026, 3, 9, 12, 5), 300.0, None, "x", 0.1),
         ("zz", "/c", True, datetime(2026, 3, 9, 12, 5), 10.0, 1.0, "y", 0.2)],
        "incident_id string, endpoint string, recovered boolean, check_at timestamp, elapsed_sec double, "
        "reading_ms double, root_cause string, confidence_score double")
    out = {r.incident_id: r for r in ic.resolve_incidents(incidents, verdicts).collect()}
    assert set(out) == {"i1", "i2"}
    assert out["i1"].resolved and out["i1"].root_cause == "N+1 query" and out["i1"].confidence_score == 0.95
    assert out["i1"].fix_applied == "auto-deployed" and out["i1"].time_to_detect_sec == 0.0
    assert not out["i2"].resolved and out["i2"].root_cause == "old cause" and out["i2"].confidence_score == 0.5


def test_incremental_file_patterns_add_counts(spark):
    t0, t1 = datetime(2026, 3, 8), datetime(2026, 3, 9)
    prior = spark.createDataFrame(
        [("app/db.py", 2, "old", "fix0", t0)],
        "file_path string, incident_count long, common_root_cause string, common_fix string, last_seen timestamp")
    obs = spark.createDataFrame(
        [("i9", "app/db.py", "new", "fix1", t1), ("i8", "x.py", "other", None, t0)],
        "incident_id string, file_path string, root_cause string, fix_summary string, replied_at timestamp")
    got = {r.file_path: r for r in fd.upsert_file_patterns(prior, obs).collect()}
    assert (got["app/db.py"].incident_count, got["app/db.py"].common_root_cause, got["app/db.py"].last_seen) == (3, "new", t1)
    assert got["x.py"].incident_count == 1


def test_daily_patterns_count_an_incident_once(spark):
    # Model replies made up for the test.
    confirm = ('{"confirmed_hypothesis_title": "%s", "confidence_score": 0.9, "evidence_chain": [], '
               '"affected_code_location": "%s", "affected_code_snippet": ""}')
    replies = spark.createDataFrame(
        [("i1", "confirm", confirm % ("first", "a.py"), datetime(2026, 3, 8, 10)),
         ("i2", "confirm", "broken {", datetime(2026, 3, 8, 11)),
         ("i1", "confirm", confirm % ("asked again", "a.py"), datetime(2026, 3, 9, 10)),
         ("i2", "confirm", confirm % ("second", "a.py"), datetime(2026, 3, 9, 9)),
         ("i3", "confirm", confirm % ("third", "b.py"), datetime(2026, 3, 9, 23, 59))],
        "incident_id string, step string, text string, replied_at timestamp")
    root = fresh_dir(spark, "test-daily-patterns")
    replies.write.parquet(f"{root}/model_replies.parquet")
    log = incident_jobs.daily_file_patterns(spark, root, f"{root}/out")
    want = [(8, "a.py", 1, 1, "first"), (9, "a.py", 1, 2, "second"), (9, "b.py", 1, 1, "third")]

    def rows():
        return [(r.run_date.day, r.file_path, r.new_incidents, r.incident_count, r.common_root_cause)
                for r in log.orderBy("run_date", "file_path").collect()]

    assert rows() == want
    incident_jobs.add_file_patterns_of_day(spark, replies, date(2026, 3, 9), f"{root}/out", date(2026, 3, 8))
    log = fd.pattern_growth(spark.read.parquet(f"{root}/out/observations"), spark.read.parquet(f"{root}/out/patterns"))
    assert rows() == want
    replies.limit(0).write.parquet(f"{root}/none/model_replies.parquet")
    assert incident_jobs.daily_file_patterns(spark, f"{root}/none").columns == log.columns


def test_compacting_twice_drops_nothing_more(spark, sf0001):
    root = fresh_dir(spark, "test-compact")
    for _ in range(2):
        arc.write_archive(spark.read.parquet(f"{sf0001}/request_events.parquet"), f"{root}/raw")
    first = arc.compact_archive(spark, f"{root}/raw", f"{root}/once")
    assert first.where("copies_dropped < rows_after").count() == 0
    again = arc.compact_archive(spark, f"{root}/once", f"{root}/twice")
    assert again.where("copies_dropped != 0").count() == 0
    rows = [spark.read.parquet(f"{root}/{name}") for name in ("raw", "once", "twice")]
    assert rows[0].distinct().exceptAll(rows[1]).isEmpty() and rows[1].exceptAll(rows[2]).isEmpty()


def test_compacting_one_hour_touches_no_other(spark, sf0001):
    root = fresh_dir(spark, "test-compact")
    arc.write_archive(spark.read.parquet(f"{sf0001}/request_events.parquet"), f"{root}/raw")
    arc.compact_archive(spark, f"{root}/raw", f"{root}/out")
    files = lambda: {r[0] for r in spark.read.parquet(f"{root}/out").select(F.input_file_name()).distinct().collect()}
    before, hour = files(), datetime(2026, 3, 5, 7)
    report = arc.compact_archive(spark, f"{root}/raw", f"{root}/out", hour, hour + timedelta(hours=1)).collect()
    assert [r.hour for r in report] == [hour]
    assert all("day=05/hour=07" in name for name in before ^ files()) and before != files()


def test_drift_flags_slots_that_learned_a_regression(spark, sf0001):
    rows = jobs.baseline_drift(spark, sf0001).collect()
    assert rows
    for r in rows:
        above = [b > 0 and a / b > 3 for a, b in ((r.new_latency_ms, r.old_latency_ms), (r.new_query_count, r.old_query_count))]
        assert r.hides_regression == any(above)


def test_hours_of_two_refreshes_are_learned_once(spark, sf0001, monkeypatch):
    learned, real = [], bl._slot_figures
    monkeypatch.setattr(bl, "_slot_figures", lambda events, **slot: learned.append(slot) or real(events, **slot))
    shared = jobs.baseline_drift(spark, sf0001)
    assert len(learned) == 1
    # histories without a common hour are read one by one, not with the time between them
    apart = jobs.baseline_drift(spark, sf0001, datetime(2026, 3, 2, 12), datetime(2026, 3, 9, 23))
    assert len(learned) == 3
    assert shared.columns == apart.columns


def test_an_upsert_learns_the_hours_of_both_refreshes_once(spark, sf0001, monkeypatch):
    apart = jobs.refresh_baselines(spark, sf0001, jobs.DEFAULT_AS_OF).toPandas()
    learned, real = [], bl._slot_figures
    monkeypatch.setattr(bl, "_slot_figures", lambda events, **slot: learned.append(slot) or real(events, **slot))
    merged = jobs.upsert_baselines(spark, sf0001).toPandas()
    assert len(learned) == 1
    # what the update holds is what a refresh alone learns
    new = merged[merged["last_updated"] == apart["last_updated"].iloc[0]]
    tidy = lambda rows: rows.sort_values(bl.SLOT_KEY).reset_index(drop=True)
    pd.testing.assert_frame_equal(tidy(new), tidy(apart))

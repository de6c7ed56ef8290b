"""Streaming jobs agree with their batch forms and survive a restart from their checkpoints."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from latencylens.plans import incident_jobs, jobs, streams
from latencylens.schemas import INCIDENT_LOG, REQUEST_EVENTS, TABLES
from latencylens.session import fresh_dir
from latencylens.sources.payloads import validate_payloads
from latencylens.sources.tables import read_table
from latencylens.streaming import detect as sd
from latencylens.streaming import trends as st
from latencylens.streaming.parts import PartTable, cover
from latencylens.streaming.sources import HEARTBEAT_SCHEMA, read_stream
from latencylens.streaming.verify import read_verdicts, start_verify, verification_input


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [
        tuple(None if (isinstance(v, float) and pd.isna(v)) or v is pd.NaT or v is None else v for v in row)
        for row in df.astype(object).itertuples(index=False, name=None)
    ]
    return sorted(rows, key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_stream_ingest_equals_batch_validation(spark, sf001):
    got = streams.stream_ingest(spark, sf001).toPandas()
    want = validate_payloads(read_table(spark, sf001, "ingest_payloads")).drop("has_timestamp", "value").toPandas()
    assert len(got) == len(want)
    assert _rows(got[sorted(got.columns)]) == _rows(want[sorted(want.columns)])


def test_stream_verify_equals_batch(spark, sf001):
    got = streams.stream_verify(spark, sf001).toPandas().set_index("incident_id")
    want = incident_jobs.verify_recovery(spark, sf001).toPandas().set_index("incident_id")
    assert len(got) > 0 and set(got.index) == set(want.index)
    assert got.index.is_unique
    for inc, row in got.iterrows():
        w = want.loc[inc]
        assert bool(row.recovered) == bool(w.recovered)
        assert row.elapsed_sec == w.elapsed_sec
        assert (pd.isna(row.reading_ms) and pd.isna(w.reading_ms)) or abs(row.reading_ms - w.reading_ms) < 1e-9


def test_trends_of_a_folder_table_read_in_any_order(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/request_events.parquet")
    early = pa.array(table.column("timestamp").cast(pa.timestamp("us")).to_numpy() < pd.Timestamp("2026-03-06").to_datetime64())
    live = tmp_path / "request_events.parquet"
    live.mkdir()
    out, ck = fresh_dir(spark, "trends-out"), fresh_dir(spark, "trends-ck")
    # the newer half arrives first; the restarted query reads only the older one
    for name, half in (("part-1.parquet", pc.invert(early)), ("part-2.parquet", early)):
        pq.write_table(table.filter(half), live / name)
        st.start_trends(read_stream(spark, str(tmp_path), "request_events"), out, ck, available_now=True).awaitTermination()
    got = _rows(st.read_trends(spark, out).toPandas())
    assert got and got == _rows(streams.stream_trends(spark, sf001).toPandas())
    assert sum(r[2] for r in got) == table.num_rows


def test_verdicts_come_once_and_late_deploys_get_theirs(spark):
    # Made-up deploys and events: /a recovers, /b stays slow, /c is deployed first but reported last.
    t = datetime(2026, 3, 9, 10)
    live = fresh_dir(spark, "verify-live")
    out = fresh_dir(spark, "verify-out")

    def arrive(number, deploys, events, heartbeat):
        deploys = [(i, e, at, True, 100.0) for i, e, at in deploys]
        events = [(at, e, "GET", 200, ms, 1, 1.0, "u", "s", 1.0, "c", None) for e, at, ms in events]
        spark.createDataFrame(deploys, TABLES["fix_deploys"]).write.parquet(f"{live}/fix_deploys.parquet-{number}")
        spark.createDataFrame(events, REQUEST_EVENTS).write.parquet(f"{live}/request_events.parquet-{number}")
        spark.createDataFrame([(heartbeat,)], HEARTBEAT_SCHEMA).write.mode("append").parquet(f"{live}/clock")
        inputs = verification_input(
            read_stream(spark, live, "fix_deploys"), read_stream(spark, live, "request_events"),
            spark.readStream.schema(HEARTBEAT_SCHEMA).parquet(f"{live}/clock"))
        start_verify(inputs, out, f"{out}/checkpoint", available_now=True).awaitTermination()
        return sorted((r.incident_id, r.endpoint, r.recovered, r.elapsed_sec) for r in read_verdicts(spark, out).collect())

    second = timedelta(seconds=1)
    slow_then_fast = [("/a", t + 5 * second, 900.0), ("/a", t + 130 * second, 10.0)]
    first = arrive(0, [("a", "/a", t), ("b", "/b", t), ("a", "/z", t + second)], slow_then_fast, t + 200 * second)
    assert first == []  # no check is past its grace yet
    a = ("a", "/a", True, 130.0)
    assert arrive(1, [("a", "/a", t)], [("/b", t + 9 * second, 500.0)], t + 260 * second) == [a]
    late = arrive(2, [("c", "/c", t - timedelta(hours=3))], [("/c", t - timedelta(hours=3), 20.0)], t + 900 * second)
    assert late == [a, ("b", "/b", False, 300.0), ("c", "/c", True, 10.0)]


def _synthetic_days(spark, root: str) -> datetime:
    # Made-up traffic of one endpoint: a fast week before, then two slow spells, a resolution between them.
    day = datetime(2026, 3, 9)
    start = day + timedelta(hours=10)

    def event(at, ms, endpoint="/x", status=200):
        return (at, endpoint, "GET", status, ms, 2, 1.0, "u", "s", 1.0, "c1", None)

    old = [event(start - timedelta(days=7, seconds=-30 * i), 10.0) for i in range(100)]
    new = [event(start + timedelta(seconds=7), 900.0, "/y", 500)]
    for i in range(0, 3600, 5):
        minute = i // 60
        new.append(event(start + timedelta(seconds=i), 100.0 if 20 <= minute < 25 or 45 <= minute < 50 else 10.0))
    half = [e for e in new if e[0] < start + timedelta(minutes=22)]
    for name, rows in (("1", [e for e in new if e not in half]), ("2", half), ("3", old)):
        spark.createDataFrame(rows, REQUEST_EVENTS).coalesce(1).write.parquet(f"{root}/parts/{name}")
    spark.createDataFrame([e for e in new + old], REQUEST_EVENTS).write.parquet(f"{root}/request_events.parquet")
    inc = [("i1", "/x", start + timedelta(minutes=21), start + timedelta(minutes=40), None, None, None, None, None,
            None, None, True)]
    spark.createDataFrame(inc, INCIDENT_LOG).write.parquet(f"{root}/incident_log.parquet")
    return day


def test_stream_detect_equals_backtest_in_any_order(spark):
    root = fresh_dir(spark, "detect-days")
    day = _synthetic_days(spark, root)
    as_of = day - timedelta(minutes=30)
    want = sorted((r.affected_endpoint, r.detected_at) for r in jobs.learned_baseline_backtest(spark, root, day).collect())
    got = sorted((r.affected_endpoint, r.detected_at) for r in streams.stream_detect(spark, root, as_of=as_of).collect())
    assert len(want) == 2
    assert got == want
    # the same events, the newest first, each part read by a restarted query
    baselines = jobs.refresh_baselines(spark, root, as_of)
    incidents = read_table(spark, root, "incident_log")
    for part in "123":
        shutil.copytree(f"{root}/parts/{part}", f"{root}/live/request_events.parquet-{part}")
        sd.start_detect(
            read_stream(spark, f"{root}/live", "request_events"), incidents, f"{root}/out", f"{root}/ck", baselines, True
        ).awaitTermination()
    assert sorted((r.endpoint, r.fired_at) for r in sd.read_firings(spark, f"{root}/out").collect()) == want


def test_ingest_stream_quarantines_rejects(spark, sf001):
    from latencylens.streaming import ingest as si

    root = fresh_dir(spark, "ingest-quarantine")
    queries = si.start_ingest(
        read_stream(spark, sf001, "ingest_payloads"), f"{root}/archive", f"{root}/log", f"{root}/ck", available_now=True
    )
    for q in queries:
        q.awaitTermination()
    validated = validate_payloads(read_table(spark, sf001, "ingest_payloads"))
    rejected = validated.filter("reject_reason IS NOT NULL").count()
    assert si.read_quarantine(spark, f"{root}/log").count() == rejected > 0
    archived = spark.read.parquet(f"{root}/archive")
    assert archived.count() == validated.count() - rejected
    assert archived.filter("error_message IS NULL").count() == 0


def test_parts_hold_every_batch_once_in_few_folders(spark):
    def add_up(rows):
        return rows.groupBy("at").agg(F.sum("n").alias("n"))

    assert all(
        sorted(b for level, k in cover(n) for b in range(k * 10**level, (k + 1) * 10**level)) == list(range(n)) for n in range(1300)
    )
    table = PartTable(fresh_dir(spark, "parts"), "at timestamp, n long", "at", merge=add_up)
    assert table.read(spark).collect() == []
    days = [datetime(2026, 3, 1), datetime(2027, 3, 1)]
    for number in range(12):
        # each batch has one row of one day, the sixth has none
        rows = [] if number == 5 else [(days[number == 11], 1 << number)]
        table.add(spark.createDataFrame(rows, table.schema), number)
        if number == 9:
            table.add(spark.createDataFrame(rows, table.schema), number)  # run again after a failure
    everything = sum(1 << n for n in range(12) if n != 5)
    assert table.read(spark).agg(F.sum("n")).first()[0] == everything
    old = table.read(spark, spans=["2026-03-01"])
    assert old.agg(F.sum("n")).first()[0] == everything - (1 << 11)
    assert len(old.inputFiles()) == 2  # ten merged batches and one more
    assert len(table.read(spark, spans=["2027-03-01"]).inputFiles()) == 1
    assert table.read(spark, spans=["2026-12-24"]).collect() == []


def test_a_late_event_touches_its_own_day_alone(spark):
    # Made-up traffic: /x is slow from just before midnight on; /y is seen on other days too.
    midnight = datetime(2026, 3, 10)
    root, second, day = fresh_dir(spark, "detect-late"), timedelta(seconds=1), timedelta(days=1)
    incidents = spark.createDataFrame([], INCIDENT_LOG)

    def arrive(number, events):
        rows = [(at, e, "GET", 200, ms, 1, 1.0, "u", "s", 1.0, "c", None) for e, at, ms in events]
        spark.createDataFrame(rows, REQUEST_EVENTS).write.parquet(f"{root}/live/request_events.parquet-{number}")
        events = read_stream(spark, f"{root}/live", "request_events")
        sd.start_detect(events, incidents, f"{root}/out", f"{root}/ck", available_now=True).awaitTermination()
        kept = spark.read.parquet(f"{root}/out/readings")
        files = {file for file in kept.inputFiles()}
        return sorted((r.endpoint, r.fired_at) for r in sd.read_firings(spark, f"{root}/out").collect()), files

    fired, _ = arrive(0, [("/x", midnight - 15 * second, 9000.0), ("/y", midnight - 5 * day, 1.0), ("/y", midnight + 3 * day, 1.0)])
    assert fired == [("/x", midnight + 10 * second)]  # the third strike in a row, two of them before midnight
    fired, before = arrive(1, [("/y", midnight + 4 * day, 1.0)])
    assert fired == [("/x", midnight + 10 * second)]
    fired, after = arrive(2, [("/y", midnight - 5 * day + 60 * second, 9000.0)])
    assert fired == [("/x", midnight + 10 * second), ("/y", midnight - 5 * day + 80 * second)]
    days = {file.split("day=")[1][:10] for file in before - after}
    assert days == {"2026-03-05", "2026-03-14"}  # its own day, and the newest one, which is still open

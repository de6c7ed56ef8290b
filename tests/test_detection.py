"""Detection over every tick of a day agrees with a plain per-tick model."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from latencylens.operators import detection as det
from latencylens.plans import jobs

from brute import firings

DAY = datetime(2026, 3, 9, tzinfo=timezone.utc)


def _naive_utc(s: pd.Series) -> pd.Series:
    s = pd.to_datetime(s)
    if s.dt.tz is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def sf_events(spark, dataset):
    ev = pd.read_parquet(f"{dataset}/request_events.parquet")
    ev["timestamp"] = _naive_utc(ev["timestamp"])
    inc = pd.read_parquet(f"{dataset}/incident_log.parquet")
    inc["resolved_at"] = _naive_utc(inc["resolved_at"])
    res = inc[inc["resolved"].fillna(False).astype(bool) & inc["resolved_at"].notna()][["endpoint", "resolved_at"]]
    return ev, res


def test_firings_match_per_tick_model(spark, dataset, sf_events):
    ev, res = sf_events
    first, last = det.day_ticks(DAY)
    lo = first.replace(tzinfo=None) - timedelta(minutes=30)
    ev = ev[(ev["timestamp"] > lo) & (ev["timestamp"] <= last.replace(tzinfo=None))]
    want = firings(ev, res, first.replace(tzinfo=None), last.replace(tzinfo=None))
    got = jobs.detect_regressions(spark, dataset).toPandas()
    got["fired_at"] = _naive_utc(got["fired_at"])
    got_rows = sorted(got[["endpoint", "fired_at", "score", "latency_ms", "query_count"]].itertuples(index=False, name=None))
    want_rows = sorted(want)
    assert [(r[0], r[1]) for r in got_rows] == [(w[0], pd.Timestamp(w[1])) for w in want_rows]
    for g, w in zip(got_rows, want_rows):
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(g[2:], w[2:]))


def test_strike_rule_edge_cases():
    ticks = pd.date_range("2026-03-09 00:00:10", periods=9, freq="10s")

    def frame(scores):
        return pd.DataFrame(
            {"tick": ticks[: len(scores)], "score": scores, "latency_ms": 1.0, "query_count": 1.0}
        )

    fired = det.run_strikes(frame([4, 4, 2, 4, 4, 4, 4, 4, 4]), [])
    assert [f[0] for f in fired] == [ticks[5]]
    gap = pd.DataFrame({"tick": [ticks[0], ticks[1], ticks[3]], "score": [4, 4, 4], "latency_ms": 1.0, "query_count": 1.0})
    assert [f[0] for f in det.run_strikes(gap, [])] == [ticks[3]]
    # a resolution after the firing re-arms ticks strictly after it
    fired = det.run_strikes(frame([4, 4, 4, 4, 4, 4, 4, 4, 4]), [ticks[4]])
    assert [f[0] for f in fired] == [ticks[2], ticks[7]]
    # exactly 3.0 is not anomalous
    assert det.run_strikes(frame([3.0, 3.0, 3.0]), []) == []


def test_regression_records_match_plain_model(spark, dataset, sf_events):
    ev, _ = sf_events
    firings = jobs.detect_regressions(spark, dataset)
    got = jobs.build_regressions(spark, dataset).toPandas()
    got["detected_at"] = _naive_utc(got["detected_at"])
    fired = firings.toPandas()
    fired["fired_at"] = _naive_utc(fired["fired_at"])
    assert len(got) == len(fired)
    by_key = {(r.affected_endpoint, r.detected_at): r for r in got.itertuples(index=False)}
    for f in fired.itertuples(index=False):
        row = by_key[(f.endpoint, f.fired_at)]
        mine = ev[(ev["endpoint"] == f.endpoint) & (ev["timestamp"] <= f.fired_at)]
        win = mine[mine["timestamp"] > f.fired_at - timedelta(minutes=30)]
        firsts = win.groupby("commit_sha")["timestamp"].min().reset_index()
        firsts = firsts.sort_values(["timestamp", "commit_sha"], ascending=False)
        assert row.commit_sha == (firsts.iloc[0]["commit_sha"] if len(firsts) else "unknown")
        slow = mine[(mine["timestamp"] > f.fired_at - timedelta(minutes=5)) & (mine["latency_ms"] > 100.0)]
        users = sorted(slow["user_id"].unique())
        assert row.affected_user_count == len(users)
        assert list(row.affected_user_ids) == users[:50]
        assert row.latency_before_ms == 50.0 and row.query_count_before == 3.0
        assert row.incident_id.startswith("inc-")
    assert got["incident_id"].is_unique


def test_learned_baseline_backtest_matches_model(spark, sf001):
    ev = pd.read_parquet(f"{sf001}/request_events.parquet")
    ev["timestamp"] = _naive_utc(ev["timestamp"])
    inc = pd.read_parquet(f"{sf001}/incident_log.parquet")
    inc["resolved_at"] = _naive_utc(inc["resolved_at"])
    res = inc[inc["resolved"].fillna(False).astype(bool) & inc["resolved_at"].notna()][["endpoint", "resolved_at"]]
    slots = jobs._computed_baselines(spark, sf001, DAY - timedelta(minutes=30)).toPandas()
    table = {
        (r.endpoint, r.hour_of_day, r.day_of_week): (r.avg_latency_ms, r.avg_query_count)
        for r in slots.itertuples(index=False)
    }

    def baseline(endpoint, tick):
        return table.get((endpoint, tick.hour, tick.weekday()), (50.0, 3.0))

    first, last = det.day_ticks(DAY)
    lo = first.replace(tzinfo=None) - timedelta(minutes=30)
    day = ev[(ev["timestamp"] > lo) & (ev["timestamp"] <= last.replace(tzinfo=None))]
    want = sorted((w[0], pd.Timestamp(w[1])) for w in firings(day, res, first.replace(tzinfo=None), last.replace(tzinfo=None), baseline))
    got = jobs.learned_baseline_backtest(spark, sf001).toPandas()
    got["detected_at"] = _naive_utc(got["detected_at"])
    assert sorted(zip(got["affected_endpoint"], got["detected_at"])) == want
    for r in got.itertuples(index=False):
        assert (r.latency_before_ms, r.query_count_before) == baseline(r.affected_endpoint, r.detected_at)

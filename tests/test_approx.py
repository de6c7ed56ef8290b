"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pandas as pd

from latencylens.plans import reports


def _events(path: str) -> pd.DataFrame:
    ev = pd.read_parquet(f"{path}/request_events.parquet")
    ev["timestamp"] = ev["timestamp"].dt.tz_convert("UTC").dt.tz_localize(None)
    return ev


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    ev = _events(sf001)
    ev["hour"] = ev["timestamp"].dt.floor("h")
    got = reports.approx_latency_quantiles(spark, sf001).toPandas()
    got["hour"] = pd.to_datetime(got["hour"])
    groups = {k: sorted(g["latency_ms"]) for k, g in ev.groupby(["endpoint", "hour"])}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = groups[(row.endpoint, row.hour)]
        n = len(values)
        assert row.requests == n
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert v in values[lo - 1 : hi], (row.endpoint, row.hour, q)


def test_distinct_users_within_five_percent(spark, sf001):
    ev = _events(sf001)
    ev["day"] = ev["timestamp"].dt.date
    exact = ev.groupby(["endpoint", "day"])["user_id"].nunique()
    got = reports.approx_distinct_users(spark, sf001).toPandas()
    assert len(got) == len(exact)
    within = 0
    for row in got.itertuples(index=False):
        truth = exact[(row.endpoint, row.day)]
        assert row.users_estimate >= 1
        within += abs(row.users_estimate - truth) <= 0.05 * truth
    assert within >= 0.95 * len(got)

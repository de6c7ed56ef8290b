"""Plain-Python models of the detection rules, written from their definitions.

They loop over every tick and every event, so they are only for small test data.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pandas as pd


def exact_half_up(x: Fraction, digits: int) -> float:
    """A non-negative exact value rounded half up to ``digits`` places."""
    scale = 10**digits
    return float(Fraction(int(x * scale * 2 + 1) // 2, scale))


def readings_at(evs: pd.DataFrame, c: datetime):
    """(latency, queries) of one endpoint's events at tick ``c``, or None."""
    ts = evs["timestamp"]
    w3 = evs[(ts > c - timedelta(minutes=3)) & (ts <= c) & (evs["status_code"] < 500)]
    if w3.empty:
        return None
    lat = w3["latency_ms"].sum() / len(w3)
    if lat == 0:
        return None
    w30 = evs[(ts > c - timedelta(minutes=30)) & (ts <= c)]
    grouped = w30.groupby(w30["timestamp"].dt.floor("min"))["db_query_count"]
    buckets = pd.DataFrame({"s": grouped.sum(), "n": grouped.count()}).sort_index()
    vals = [exact_half_up(Fraction(int(s), int(n)), 1) for s, n in zip(buckets["s"], buckets["n"])][-3:]
    q = sum(vals) / len(vals)
    return lat, q


def firings(
    events: pd.DataFrame, resolutions: pd.DataFrame, first: datetime, last: datetime, baseline=None
) -> list[tuple]:
    """Three-strike firings per endpoint over ticks every 10 s from ``first`` to ``last``.

    ``baseline(endpoint, tick)`` gives (latency, queries); the default is (50, 3).
    """
    out = []
    res_by = defaultdict(list)
    for ep, r in resolutions[["endpoint", "resolved_at"]].itertuples(index=False, name=None):
        res_by[ep].append(r)
    for ep, evs in events.groupby("endpoint"):
        evs = evs.sort_values("timestamp")
        res = sorted(res_by.get(ep, []))
        strikes, muted, rearm = 0, False, None
        stamps = list(evs["timestamp"])
        c = first
        while c <= last:
            i = bisect.bisect_right(stamps, c)
            if i == 0 or stamps[i - 1] <= c - timedelta(minutes=3):
                c += timedelta(seconds=10)
                continue
            r = readings_at(evs, c)
            if r is not None:
                if muted and (rearm is None or c <= rearm):
                    pass
                else:
                    if muted:
                        muted, strikes = False, 0
                    lat, q = r
                    base_lat, base_q = baseline(ep, c) if baseline else (50.0, 3.0)
                    score = max(lat / base_lat if base_lat else 0.0, q / base_q if base_q else 0.0)
                    strikes = strikes + 1 if score > 3.0 else 0
                    if strikes >= 3:
                        out.append((ep, c, score, lat, q))
                        muted = True
                        later = [x for x in res if x > c]
                        rearm = later[0] if later else None
            c += timedelta(seconds=10)
    return out

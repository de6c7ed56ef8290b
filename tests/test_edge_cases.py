"""Boundary cases worked out by hand, on tiny tables each test builds.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from latencylens.operators import baselines as bl
from latencylens.operators import commerce as cm
from latencylens.operators import decisions as dc
from latencylens.operators import detection as det
from latencylens.operators import incidents as ic
from latencylens.operators import metrics as mt
from latencylens.operators import reports as rp
from latencylens.schemas import REQUEST_EVENTS

T = datetime(2026, 3, 9, 14, 0, tzinfo=timezone.utc)


def ev(spark, rows):
    """Events from (seconds before T, endpoint, status, latency, queries, user, commit)."""
    data = [
        (
            (T - timedelta(seconds=s)).replace(tzinfo=None),
            e, "GET", st, float(lat), q, lat / 2.0, u, "s", 100.0, c, None,
        )
        for s, e, st, lat, q, u, c in rows
    ]
    return spark.createDataFrame(data, REQUEST_EVENTS)


def test_recent_latency_excludes_5xx(spark):
    e = ev(spark, [(10, "/a", 200, 10, 1, "u", "c"), (20, "/a", 404, 30, 1, "u", "c"), (30, "/a", 500, 1000, 1, "u", "c"),
                   (10, "/b", 503, 90, 1, "u", "c")])
    got = {r.endpoint: (r.avg_latency_ms, r.ok_requests) for r in mt.recent_latency(e, T).collect()}
    assert got == {"/a": (20.0, 2), "/b": (0.0, 0)}


def test_window_edges(spark):
    e = ev(spark, [(1800, "/old", 200, 1, 1, "u", "c"), (0, "/now", 200, 1, 1, "u", "c")])
    assert [r.endpoint for r in mt.active_endpoints(e, T).collect()] == ["/now"]
    assert mt.retain_recent(e, T).count() == 2
    assert mt.event_count(e, T).first().events == 2


def test_trend_p95_interpolates_and_baseline_p95_ranks(spark):
    # twenty latencies 1..20 inside one minute (13:59) and one hour slot (13h, Monday)
    e = ev(spark, [(i, "/a", 200, i, 1, "u", "c") for i in range(1, 21)])
    assert mt.latency_trend(e, T).first().p95_latency_ms == 19.05
    # thirty more events in the hour before make the endpoint eligible (50 events)
    filler = ev(spark, [(3601 + 60 * i, "/a", 200, 5, 1, "u", "c") for i in range(30)])
    slots = {(r.hour_of_day, r.day_of_week): r for r in bl.seasonal_baseline(e.unionByName(filler), T).collect()}
    assert slots[(13, 0)].p95_latency_ms == 20.0 and slots[(13, 0)].sample_size == 20


def test_slot_needs_five_events(spark):
    e = ev(spark, [(1 + 60 * i, "/a", 200, 10, 1, "u", "c") for i in range(46)])
    e = e.unionByName(ev(spark, [(3600 * 2 + 60 * i, "/a", 200, 10, 1, "u", "c") for i in range(4)]))
    slots = [(r.hour_of_day, r.sample_size) for r in bl.seasonal_baseline(e, T).collect()]
    assert sorted(slots) == [(13, 46)]


def test_cold_start_thresholds(spark):
    e49 = ev(spark, [(60 * i, "/thin", 200, 10, 1, "u", "c") for i in range(49)])
    e50 = ev(spark, [(60 * i, "/fifty", 200, 10, 1, "u", "c") for i in range(50)])
    cold = bl.cold_start_baseline(e49.unionByName(e50), T)
    rows = [(r.endpoint, r.hour_of_day, r.day_of_week, r.avg_latency_ms, r.sample_size) for r in cold.collect()]
    assert rows == [("/thin", 14, 0, 50.0, 0)]


def test_baselines_from_hours_learned_before_equal_those_from_events(spark):
    # 60 events over an hour and a half, all sent twice, some without latency, queries or endpoint, and one from the
    # same hour of the week before, which the history no longer has
    rows = [(90 * i, "/a", 200, i % 7, None if i % 9 == 0 else i, "u", "c") for i in range(60)]
    rows += [(90 * i, None, 200, 5, 1, "u", "c") for i in range(3)] + [(168 * 3600, "/a", 200, 9999, 1, "u", "c")]
    e = ev(spark, rows + rows + [(9999, "/thin", 200, 1, 1, "u", "c")])
    e = e.withColumn("latency_ms", F.when(F.col("latency_ms") != 3, F.col("latency_ms")))
    hours = bl.hour_figures(e)
    found = bl.compute_baselines(e, T).collect()
    assert {r.endpoint for r in found} == {"/a", "/thin", None} and all(r.avg_latency_ms < 100 for r in found)
    # no event is left to learn from, so every figure comes from the hours
    shared = bl.compute_baselines(e.limit(0), T, endpoints=e.select("endpoint").distinct(), hours=hours).collect()
    assert sorted(shared, key=str) == sorted(found, key=str)
    with pytest.raises(ValueError):
        bl.compute_baselines(e, T, hours_back=169, hours=hours)


def test_query_reading_is_mean_of_rounded_bucket_means(spark):
    rows = [(150 + i % 50, "/a", 200, 10, 1, "u", "c") for i in range(100)]
    rows += [(90 + i % 50, "/a", 200, 10, 1, "u", "c") for i in range(100)]
    rows += [(10, "/a", 200, 10, 201, "u", "c")]
    got = mt.recent_query_avg(ev(spark, rows), T).first()
    assert got.buckets_used == 3
    assert abs(got.avg_query_count - (1 + 1 + 201) / 3) < 1e-9


def test_exactly_three_is_not_anomalous(spark):
    e = ev(spark, [(10, "/a", 200, 150, 3, "u", "c")])
    row = det.anomaly_score(e, T).first()
    assert row.score == 3.0 and row.anomalous is False


def test_query_jump_shapes(spark):
    seven_three = [(60 * (10 - i) - 30, "/a", 200, 1, 1 if i < 7 else 201, "u", "c") for i in range(10)]
    got = mt.query_jump(ev(spark, seven_three), T).first()
    assert got.ratio == 201.0 and got.pattern == "n_plus_one"
    two = [(90, "/b", 200, 1, 1, "u", "c"), (30, "/b", 200, 1, 201, "u", "c")]
    assert mt.query_jump(ev(spark, two), T).first().ratio == 1.0
    assert mt.query_jump(ev(spark, [(30, "/c", 200, 1, 1, "u", "c")]), T).count() == 0


def test_suspect_after_rollback_and_other_commit_means(spark):
    rows = [(1500, "/a", 200, 10, 1, "u", "A"), (1000, "/a", 200, 20, 1, "u", "B"), (500, "/a", 200, 30, 1, "u", "A")]
    e = ev(spark, rows)
    assert mt.suspect_commit(e, T).first().commit_sha == "B"
    s = mt.stats_excluding_commit(e, T).first()
    assert s.suspect_commit == "B" and s.avg_latency_ms == 20.0


def test_characterize_single_commit(spark):
    e = ev(spark, [(100, "/a", 200, 300, 4, "u1", "A"), (50, "/a", 200, 50, 4, "u2", "A")])
    inc = spark.createDataFrame([("i", "/a", T.replace(tzinfo=None))], "incident_id string, endpoint string, started_at timestamp")
    row = ic.characterize(inc, e).first()
    assert row.latency_before_ms == 0.0 and row.latency_multiplier == 1.0 and row.query_multiplier == 1.0
    assert row.affected_user_ids == ["u1"]
    assert row.commit_sha == "A"


def test_a_window_is_made_of_few_parts(spark):
    """Thousands of requests reach an incident as the sums of a few minutes and seconds."""
    at = T + timedelta(seconds=30)
    many = [(s, "/a", 200, 10, 1, "u", "A") for s in range(0, 1740, 60) for _ in range(100)]
    edges = [(1770, "/a", 200, 5000, 1, "u", "A"), (1769, "/a", 200, 20, 1, "u", "A"), (-30, "/a", 200, 90, 7, "v", "B"), (-31, "/a", 200, 5000, 1, "w", "B")]
    e = ev(spark, many + edges)
    assert ic._window_parts(e).filter("size = 60").count() == 31
    inc = spark.createDataFrame([("i", "/a", at.replace(tzinfo=None))], "incident_id string, endpoint string, started_at timestamp")
    row = ic.characterize(inc, e).first()
    assert row.commit_sha == "B" and row.latency_before_ms == (2900 * 10 + 20) / 2901
    assert row.latency_after_ms == (300 * 10 + 90) / 301 and row.query_count_after == 1.1
    assert row.affected_user_ids == ["v"]


def test_endpoints_are_slow_in_spells(spark):
    """A 3 min mean above twice the 20 min mean lasts from one request until means change again."""
    fast = [(600 + i, "/a", 200, 10, 1, "u", "A") for i in range(9)]
    e = ev(spark, [*fast, (60, "/a", 200, 1000, 1, "u", "A"), (60, "/b", 500, 1000, 1, "u", "A"), (60, "/c", 200, 7, 1, "u", "A")])
    us = int(T.timestamp()) * 1_000_000
    spells = sorted((r.endpoint, r.start - us, r.end - us) for r in ic.slow_spells(e).collect())
    assert spells == [("/a", -60_000_000, 0), ("/a", 0, 120_000_000)]  # hours are totalled by themselves
    starts = {"before": -61, "first": -60, "last": 119, "after": 120}
    rows = [(k, "/x", (T + timedelta(seconds=s)).replace(tzinfo=None)) for k, s in starts.items()]
    rows.append(("own", "/a", T.replace(tzinfo=None)))
    inc = spark.createDataFrame(rows, "incident_id string, endpoint string, started_at timestamp")
    got = {r.incident_id: r.slowed_endpoints for r in ic.blast_radius(inc, e).collect()}
    assert got == {"before": [], "first": ["/a"], "last": ["/a"], "after": [], "own": []}


def test_recovery_checks(spark):
    deploy = spark.createDataFrame(
        [("i1", "/a", T.replace(tzinfo=None), True, 10.0), ("i2", "/quiet", T.replace(tzinfo=None), True, 10.0)],
        "incident_id string, endpoint string, deployed_at timestamp, succeeded boolean, baseline_latency_ms double",
    )
    e = ev(spark, [(-5, "/a", 200, 13, 1, "u", "c")])
    got = {r.incident_id: r for r in dc.verify_recovery(deploy, e).collect()}
    assert got["i1"].recovered and got["i1"].elapsed_sec == 10.0 and got["i1"].reading_ms == 13.0
    assert not got["i2"].recovered and got["i2"].elapsed_sec == 300.0 and got["i2"].reading_ms is None


def test_canary_limits(spark):
    probes = [("r1", 10.0, 200)] * 19 + [("r1", 10.0, 500)]
    probes += [("r2", 200.0, 200)] * 20
    probes += [("r3", None, None)] * 3
    probes += [("r4", 100.0, 200)] * 20
    df = spark.createDataFrame(probes, "run_id string, latency_ms double, status_code int")
    got = {r.run_id: r.passed for r in dc.canary_check(df).collect()}
    assert got == {"r1": False, "r2": False, "r3": False, "r4": True}


def test_cart_totals_with_orphans(spark):
    sellers = spark.createDataFrame([(1, "s", 0.10)], "id long, name string, tax_rate double")
    products = spark.createDataFrame([(1, "p", 10.0, 1), (2, "q", 5.0, 99)], "id long, name string, price double, seller_id long")
    items = spark.createDataFrame([(1, 7, 1, 2), (2, 7, 2, 1), (3, 7, 404, 1), (4, 8, 404, 1)],
                                  "id long, cart_id long, product_id long, quantity int")
    fast = {r.cart_id: (r.total, r.item_count) for r in cm.cart_totals(items, products, sellers).collect()}
    slow = {r.cart_id: (r.total, r.item_count) for r in cm.cart_totals_default_tax(items, products, sellers).collect()}
    assert fast == {7: (22.0, 1), 8: (0.0, 0)}
    assert slow == {7: (27.4, 2), 8: (0.0, 0)}


def test_resolution_message_format(spark):
    v = spark.createDataFrame(
        [("i", "/a", True, T.replace(tzinfo=None), 125.9, 1.0)],
        "incident_id string, endpoint string, recovered boolean, check_at timestamp, elapsed_sec double, reading_ms double",
    )
    assert "2m 5s" in rp.resolution_alerts(v).first().body


@pytest.mark.parametrize("scores,fire_at", [([4, 4, 2, 4, 4, 4, 4, 4, 4], [5]), ([4, 4, None, 4], [3])])
def test_strikes(scores, fire_at):
    import pandas as pd

    ticks = pd.date_range("2026-03-09 00:00:10", periods=len(scores), freq="10s")
    frame = pd.DataFrame({"tick": ticks, "score": scores, "latency_ms": 1.0, "query_count": 1.0}).dropna()
    fired = det.run_strikes(frame, [])
    assert [f[0] for f in fired] == [ticks[i] for i in fire_at]

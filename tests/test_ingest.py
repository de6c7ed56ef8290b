"""Payload validation against a plain-Python model of the rules, on real and odd payloads."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from latencylens.sources.payloads import ingest_events, validate_payloads

STRINGS = ["endpoint", "method", "user_id", "session_id", "commit_sha"]
INTS = ["status_code", "db_query_count"]
FLOATS = ["latency_ms", "db_query_time_ms", "memory_mb"]


def model(value: str, received_at: datetime):
    """The valid event of one payload as a dict, or None when it is rejected."""
    s = value.strip()
    try:
        obj = json.loads(s)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k in STRINGS:
        if not isinstance(obj.get(k), str):
            return None
        out[k] = obj[k]
    for k in INTS:
        v = obj.get(k)
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            out[k] = v
        elif isinstance(v, float) and v.is_integer():
            out[k] = int(v)
        elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
            out[k] = int(v)
        else:
            return None
    for k in FLOATS:
        v = obj.get(k)
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            out[k] = float(v)
        elif isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            out[k] = float(v)
        else:
            return None
    if "timestamp" not in obj:
        out["timestamp"] = received_at
    else:
        ts = obj["timestamp"]
        if not isinstance(ts, str):
            return None
        try:
            t = datetime.fromisoformat(ts)
        except ValueError:
            return None
        out["timestamp"] = t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)
    err = obj.get("error_message")
    if err is not None and not isinstance(err, str):
        return None
    out["error_message"] = err
    return out


def _utc(ts) -> datetime:
    t = pd.Timestamp(ts)
    return (t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")).to_pydatetime()


def _check(spark, pdf: pd.DataFrame) -> None:
    df = spark.createDataFrame(pdf, "value string, received_at timestamp")
    got = validate_payloads(df).toPandas()
    assert len(got) == len(pdf)
    by_value = {}
    for row in got.itertuples(index=False):
        by_value.setdefault((row.value, _utc(row.received_at)), []).append(row)
    for value, received in pdf[["value", "received_at"]].itertuples(index=False, name=None):
        want = model(value, _utc(received))
        for row in by_value[(value, _utc(received))]:
            if want is None:
                assert row.reject_reason is not None, value
                assert pd.isna(row.endpoint)
                continue
            assert row.reject_reason is None, (value, row.reject_reason)
            for k in STRINGS:
                assert getattr(row, k) == want[k]
            for k in INTS:
                assert int(getattr(row, k)) == want[k]
            for k in FLOATS:
                assert math.isclose(getattr(row, k), want[k], rel_tol=1e-12)
            assert _utc(row.timestamp) == want["timestamp"].replace(microsecond=want["timestamp"].microsecond)
            assert (row.error_message if isinstance(row.error_message, str) else None) == want["error_message"]


def test_validation_matches_model_on_dirty_payloads(spark, data_root):
    pdf = pd.read_parquet(f"{data_root}/sf0.01/ingest_payloads.parquet")
    pdf["received_at"] = pdf["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    _check(spark, pdf)


def test_odd_payload_shapes(spark):
    # Payloads made up for the test: each line exercises one validation rule.
    base = {
        "timestamp": "2026-03-10T10:00:00.123456",
        "endpoint": "/api/x",
        "method": "GET",
        "status_code": 200,
        "latency_ms": 12.5,
        "db_query_count": 3,
        "db_query_time_ms": 1.0,
        "user_id": "u1",
        "session_id": "s1",
        "memory_mb": 100.0,
        "commit_sha": "abc1234",
        "error_message": None,
    }

    def variant(**changes):
        d = dict(base)
        for k, v in changes.items():
            if v is KeyError:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    values = [
        variant(),
        variant(timestamp=KeyError),
        variant(timestamp="2026-03-10T12:00:00+02:00"),
        variant(timestamp=None),
        variant(timestamp="yesterday"),
        variant(status_code="200"),
        variant(status_code=200.0),
        variant(db_query_count=12.5),
        variant(latency_ms="16.82"),
        variant(latency_ms="slow"),
        variant(endpoint=KeyError),
        variant(endpoint=None),
        variant(endpoint=5),
        variant(error_message="boom"),
        variant(error_message=5),
        variant(error_message=KeyError),
        variant(extra={"agent": "probe naïve"}),
        variant(user_id="  Größe  "),
        "   " + variant() + "\n",
        "[" + variant() + "]",
        variant()[:40],
        "<html>502 Bad Gateway</html>",
        "",
        "null",
    ]
    received = datetime(2026, 3, 10, 10, 5, 0)
    pdf = pd.DataFrame({"value": values, "received_at": [received] * len(values)})
    _check(spark, pdf)
    got = validate_payloads(spark.createDataFrame(pdf, "value string, received_at timestamp")).toPandas()
    ok = got["reject_reason"].isna().tolist()
    assert ok == [model(v, received.replace(tzinfo=timezone.utc)) is not None for v in values]
    # missing timestamp means the receive time; an offset converts to UTC
    assert _utc(got.loc[1, "timestamp"]) == received.replace(tzinfo=timezone.utc)
    assert _utc(got.loc[2, "timestamp"]) == datetime(2026, 3, 10, 10, 0, tzinfo=timezone.utc)


def test_ingest_events_keeps_repeats(spark):
    # Made-up payload sent twice.
    v = json.dumps(
        {"endpoint": "/a", "method": "GET", "status_code": 200, "latency_ms": 1, "db_query_count": 1,
         "db_query_time_ms": 0, "user_id": "u", "session_id": "s", "memory_mb": 1, "commit_sha": "c"}
    )
    df = spark.createDataFrame([(v, datetime(2026, 3, 10)), (v, datetime(2026, 3, 10, 0, 1))], "value string, received_at timestamp")
    assert ingest_events(df).count() == 2


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_valid_count_is_stable(spark, data_root, sf):
    from latencylens.sources.tables import read_table

    payloads = read_table(spark, f"{data_root}/{sf}", "ingest_payloads")
    v = validate_payloads(payloads)
    assert v.count() == payloads.count()


def _payload(**fields) -> str:
    # a made-up request event
    event = {k: "x" for k in STRINGS} | {k: 1 for k in INTS + FLOATS} | fields
    return json.dumps(event)


@pytest.mark.parametrize("tail", ['{"x":1}', " junk}", ",1", ",null", ',"a":1}', "]", "],[1", "]}", "}", ',"v":{}'])
def test_text_after_the_object_rejects(spark, tail):
    rows = [(_payload() + tail, datetime(2026, 3, 10))]
    found = validate_payloads(spark.createDataFrame(rows, "value string, received_at timestamp")).first()
    assert found.reject_reason == "not a JSON object"


def test_brackets_in_texts_and_other_spellings_of_keys(spark):
    # made-up payloads: a text may hold brackets, a key counts only as it is spelled
    kept, renamed = _payload(error_message="list[0] }], {"), _payload().replace('"endpoint"', '"Endpoint"')
    rows = [(v, datetime(2026, 3, 10)) for v in (kept, renamed, None, "{}")]
    found = validate_payloads(spark.createDataFrame(rows, "value string, received_at timestamp")).collect()
    assert found[0].error_message == "list[0] }], {"
    missing = "endpoint: missing or null"
    assert [r.reject_reason for r in found] == [None, missing, "not a JSON object", missing]


def test_timestamps_are_iso_8601(spark):
    noon = datetime(2026, 3, 9, 12)
    texts = {
        "2026-03-09T12:00:00": noon,
        "2026-03-09 12:00:00.000": noon,
        "2026-03-09T13:00+01:00": noon,
        "2026-03-09T12:00:00z": noon,
        "20260309T120000Z": noon,
        "20260309T173000,0+0530": noon,
        "2026-03-09": datetime(2026, 3, 9),
        "10:00": None,
        "T10:00:00": None,
        "2026-03-09 12:00:00 Europe/Paris": None,
        "2026": None,
        "2026-13-09T12:00:00": None,
    }
    rows = [(_payload(timestamp=t), datetime(2026, 3, 10)) for t in texts]
    found = validate_payloads(spark.createDataFrame(rows, "value string, received_at timestamp")).select("value", "timestamp")
    assert {json.loads(r.value)["timestamp"]: r.timestamp for r in found.collect()} == texts

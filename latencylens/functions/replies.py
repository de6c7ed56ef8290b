"""Recover and type the JSON objects in stored language-model replies.

Replies are read with Python's own JSON reader, whose dialect the replies were
written for: ``NaN`` and ``Infinity`` are numbers, a repeated key keeps its last
value, and trailing text after a value fails.  Spark's JSON functions differ on all
three, so this per-row step runs as an Arrow-batched ``mapInArrow`` helper; the
grouping, latest-reply selection and joins around it stay in Spark.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_FENCE = re.compile(r"```(?:json)?(.*?)```", re.DOTALL)
_DECODER = json.JSONDecoder()
_INT_TEXT = re.compile(r"^[+-]?[0-9]+$")

HYPOTHESIS_TEXT = ["title", "description"]
HYPOTHESIS_LISTS = ["supporting_signals", "evidence_needed"]
CONFIRM_TEXT = ["confirmed_hypothesis_title", "affected_code_location", "affected_code_snippet"]
CONFIRM_LISTS = ["evidence_chain"]
FIX_TEXT = [
    "fix_summary",
    "original_code",
    "fixed_code",
    "explanation",
    "risk_level",
    "risk_reasoning",
    "rollback_instructions",
    "pr_title",
    "pr_description",
]
FIX_LISTS = ["side_effects", "verification_checklist"]

_STRINGS = ArrayType(StringType())
TYPED_FIELDS: list[tuple[str, object]] = [
    ("position", IntegerType()),
    ("rank", IntegerType()),
    ("title", StringType()),
    ("description", StringType()),
    ("confidence_score", DoubleType()),
    ("supporting_signals", _STRINGS),
    ("evidence_needed", _STRINGS),
    ("similar_past_incident_id", StringType()),
    ("confirmed_hypothesis_title", StringType()),
    ("evidence_chain", _STRINGS),
    ("affected_code_location", StringType()),
    ("affected_code_snippet", StringType()),
    ("fix_summary", StringType()),
    ("original_code", StringType()),
    ("fixed_code", StringType()),
    ("explanation", StringType()),
    ("risk_level", StringType()),
    ("risk_reasoning", StringType()),
    ("side_effects", _STRINGS),
    ("rollback_instructions", StringType()),
    ("verification_checklist", _STRINGS),
    ("pr_title", StringType()),
    ("pr_description", StringType()),
]
TYPED_COLUMNS = [n for n, _ in TYPED_FIELDS]

PARSED_SCHEMA = StructType(
    [
        StructField("incident_id", StringType()),
        StructField("step", StringType()),
        StructField("replied_at", TimestampType()),
        StructField("ok", BooleanType()),
        StructField("method", StringType()),
        StructField("json_text", StringType()),
        StructField("typed_ok", BooleanType()),
    ]
    + [StructField(n, t) for n, t in TYPED_FIELDS]
)


_ARROW_TYPES = {
    "incident_id": pa.string(),
    "step": pa.string(),
    "replied_at": pa.timestamp("us", tz="UTC"),
    "ok": pa.bool_(),
    "method": pa.string(),
    "json_text": pa.string(),
    "typed_ok": pa.bool_(),
    "position": pa.int32(),
    "rank": pa.int32(),
    "confidence_score": pa.float64(),
}
_ARROW_SCHEMA = pa.schema(
    [
        pa.field(
            f.name,
            _ARROW_TYPES.get(f.name, pa.list_(pa.string()) if isinstance(f.dataType, ArrayType) else pa.string()),
        )
        for f in PARSED_SCHEMA.fields
    ]
)


class _Invalid(Exception):
    pass


def _object(candidate: str):
    try:
        value = json.loads(candidate)
    except (ValueError, RecursionError):  # no JSON, or nested too deeply to read
        return None
    return value if isinstance(value, dict) else None


def extract_object(text: str | None) -> tuple[str | None, str | None, dict | None]:
    """``(method, json_text, object)`` of the first candidate that parses as an object.

    Candidates in order: the stripped text; each code fence; the longest prefix
    that parses, starting at the first ``{``.
    """
    if text is None:
        return None, None, None
    s = text.strip(" \t\n\r\f\v")
    obj = _object(s)
    if obj is not None:
        return "whole", s, obj
    for m in _FENCE.finditer(s):
        inner = m.group(1).strip(" \t\n\r\f\v")
        obj = _object(inner)
        if obj is not None:
            return "fence", inner, obj
    start = s.find("{")
    if start >= 0:
        try:
            value, end = _DECODER.raw_decode(s, start)
        except (ValueError, RecursionError):
            value = None
        if isinstance(value, dict):
            return "prefix", s[start:end].strip(" \t\n\r\f\v"), value
    return None, None, None


def _storable(text: str) -> str:
    """``text`` as it is, or with ``?`` for each half of a surrogate pair, which is no character."""
    return text.encode("utf-8", "replace").decode()


def _text(obj: dict, key: str) -> str:
    v = obj.get(key)
    if not isinstance(v, str):
        raise _Invalid(key)
    return _storable(v)


def _texts(obj: dict, key: str) -> list[str]:
    v = obj.get(key)
    if not isinstance(v, list) or not all(isinstance(x, str) for x in v):
        raise _Invalid(key)
    return [_storable(x) for x in v]


def _integer(v) -> int:
    if isinstance(v, bool):
        raise _Invalid("rank")
    if isinstance(v, int):
        out = v
    elif isinstance(v, float) and math.isfinite(v) and v.is_integer():
        out = int(v)
    elif isinstance(v, str) and _INT_TEXT.match(v.strip()):
        out = int(v.strip())
    else:
        raise _Invalid("rank")
    if not -(2**31) <= out < 2**31:
        raise _Invalid("rank")
    return out


def _number(v) -> float:
    if isinstance(v, bool) or v is None:
        raise _Invalid("score")
    if isinstance(v, (int, float)):
        try:
            return float(v)
        except OverflowError:
            raise _Invalid("score") from None
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            raise _Invalid("score") from None
    raise _Invalid("score")


def _hypothesis(h) -> dict:
    if not isinstance(h, dict):
        raise _Invalid("hypothesis")
    row = {"rank": _integer(h.get("rank")), "confidence_score": _number(h.get("confidence_score"))}
    for k in HYPOTHESIS_TEXT:
        row[k] = _text(h, k)
    for k in HYPOTHESIS_LISTS:
        row[k] = _texts(h, k)
    similar = h.get("similar_past_incident_id")
    if similar is not None and not isinstance(similar, str):
        raise _Invalid("similar_past_incident_id")
    row["similar_past_incident_id"] = None if similar is None else _storable(similar)
    return row


def type_reply(step: str, obj: dict) -> list[dict]:
    """Typed rows of one recovered object; raises ``_Invalid`` on a missing or mistyped field."""
    if step == "hypothesize":
        hyps = obj.get("hypotheses")
        if not isinstance(hyps, list):
            raise _Invalid("hypotheses")
        rows = [dict(_hypothesis(h), position=i + 1) for i, h in enumerate(hyps)]
        return rows or [{}]
    if step == "confirm":
        row = {k: _text(obj, k) for k in CONFIRM_TEXT}
        row["confidence_score"] = _number(obj.get("confidence_score"))
        row.update({k: _texts(obj, k) for k in CONFIRM_LISTS})
        return [row]
    if step == "fix":
        row = {k: _text(obj, k) for k in FIX_TEXT}
        row.update({k: _texts(obj, k) for k in FIX_LISTS})
        return [row]
    raise _Invalid("step")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches in and out, so a NaN score stays NaN and a missing one stays null."""
    columns = [f.name for f in PARSED_SCHEMA.fields]
    for batch in batches:
        ids = batch.column("incident_id").to_pylist()
        steps = batch.column("step").to_pylist()
        times = batch.column("replied_at")
        texts = batch.column("text").to_pylist()
        out: dict[str, list] = {c: [] for c in columns}
        take: list[int] = []
        for i, (incident_id, step, text) in enumerate(zip(ids, steps, texts)):
            method, json_text, obj = extract_object(text)
            base = {
                "incident_id": incident_id,
                "step": step,
                "ok": obj is not None,
                "method": method,
                "json_text": json_text,
            }
            rows = None
            if obj is not None:
                try:
                    rows = type_reply(step, obj)
                except _Invalid:
                    rows = None
            typed = [dict(base, typed_ok=False)] if rows is None else [dict(base, typed_ok=True, **r) for r in rows]
            for row in typed:
                take.append(i)
                for c in columns:
                    if c != "replied_at":
                        out[c].append(row.get(c))
        arrays = []
        for f in _ARROW_SCHEMA:
            if f.name == "replied_at":
                arrays.append(times.take(pa.array(take, type=pa.int64())).cast(f.type))
            else:
                arrays.append(pa.array(out[f.name], type=f.type))
        yield pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Every reply with its recovered object and typed fields.

    ``ok``/``method``/``json_text`` describe the recovered object; ``typed_ok`` tells
    whether it typed for its step.  A typed hypothesize reply gives one row per
    hypothesis (``position`` from 1), or one row with null hypothesis fields when
    the list is empty.
    """
    return replies.select("incident_id", "step", "replied_at", "text").mapInArrow(
        _parse_batches, PARSED_SCHEMA
    )

"""Reply recovery, typing and the decisions built on them, on small hand-made replies."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest

from latencylens.functions.replies import extract_object
from latencylens.operators import findings as fd


@pytest.mark.parametrize(
    "text,method,json_text",
    [
        ('{"a": 1}', "whole", '{"a": 1}'),
        ("  \n{\"a\": 1}\t ", "whole", '{"a": 1}'),
        ('Here:\n```json\n{"a": [1,\n```\nthen\n```json\n{"b": 2}\n```', "fence", '{"b": 2}'),
        ('```\n{"c": 3}\n```', "fence", '{"c": 3}'),
        ('{"a":1} tail }', "prefix", '{"a":1}'),
        ('note: {"a": {"b": "}"}} trailing', "prefix", '{"a": {"b": "}"}}'),
        ('{"a": NaN, "a": 2}', "whole", '{"a": NaN, "a": 2}'),
        ('{"a":[1,', None, None),
        ("[1, 2]", None, None),
        ('"text"', None, None),
        ("no json here", None, None),
    ],
)
def test_extract_object_candidates(text, method, json_text):
    m, t, obj = extract_object(text)
    assert m == method
    assert t == json_text
    assert (obj is not None) == (method is not None)


def _hyp(rank=1, **over):
    h = {
        "rank": rank,
        "title": f"t{rank}",
        "description": "d",
        "confidence_score": 0.5,
        "supporting_signals": ["s"],
        "evidence_needed": ["Query count per request"],
    }
    h.update(over)
    return h


CONFIRM = {
    "confirmed_hypothesis_title": "N+1 in checkout",
    "confidence_score": 0.95,
    "evidence_chain": ["a", "b"],
    "affected_code_location": "see app/db.py:83, x.py",
    "affected_code_snippet": "for x in y:",
}
FIX = {
    "fix_summary": "batch the query",
    "original_code": "a",
    "fixed_code": "b",
    "explanation": "c",
    "risk_level": "low",
    "risk_reasoning": "r",
    "side_effects": [],
    "rollback_instructions": "revert",
    "verification_checklist": ["check"],
    "pr_title": "t",
    "pr_description": "d",
}


def _replies(spark, rows):
    # Replies made up for the test.
    return spark.createDataFrame(
        [(i, s, t, datetime(2026, 3, 9, 12, 0, k)) for k, (i, s, t) in enumerate(rows)],
        "incident_id string, step string, text string, replied_at timestamp",
    )


def test_typing_rules(spark):
    rows = [
        ("i1", "hypothesize", json.dumps({"hypotheses": [_hyp(1), _hyp("2"), _hyp(3.0)]})),
        ("i2", "hypothesize", json.dumps({"hypotheses": [_hyp(2.5)]})),
        ("i3", "hypothesize", json.dumps({"hypotheses": []})),
        ("i4", "hypothesize", json.dumps({"hypotheses": [_hyp(True)]})),
        ("i5", "confirm", json.dumps(CONFIRM)),
        ("i6", "confirm", json.dumps({**CONFIRM, "confidence_score": "0.7"})),
        ("i7", "confirm", json.dumps({k: v for k, v in CONFIRM.items() if k != "evidence_chain"})),
        ("i8", "confirm", '{"confirmed_hypothesis_title": "x", "confidence_score": NaN, "evidence_chain": [], '
         '"affected_code_location": "unknown", "affected_code_snippet": ""}'),
        ("i9", "fix", json.dumps({**FIX, "side_effects": [1]})),
        ("i10", "fix", "```json\n" + json.dumps(FIX) + "\n```"),
    ]
    got = {(r.incident_id, r.position): r for r in fd.parse_findings(_replies(spark, rows)).collect()}
    assert [got[("i1", p)].rank for p in (1, 2, 3)] == [1, 2, 3]
    assert got[("i2", None)].ok is False
    assert got[("i3", None)].ok is True and got[("i3", None)].rank is None
    assert got[("i4", None)].ok is False
    assert got[("i5", None)].ok and got[("i5", None)].confidence_score == 0.95
    assert got[("i6", None)].confidence_score == 0.7
    assert got[("i7", None)].ok is False and got[("i7", None)].confirmed_hypothesis_title is None
    assert got[("i8", None)].ok and math.isnan(got[("i8", None)].confidence_score)
    assert got[("i9", None)].ok is False
    assert got[("i10", None)].ok and got[("i10", None)].risk_level == "low"


def test_latest_reply_wins_and_gate(spark):
    rows = [
        ("a", "confirm", json.dumps(CONFIRM)),
        ("a", "fix", json.dumps({**FIX, "risk_level": "Low"})),
        ("a", "fix", json.dumps(FIX)),
        ("b", "confirm", json.dumps({**CONFIRM, "confidence_score": 0.9})),
        ("b", "fix", json.dumps({**FIX, "side_effects": ["cache warms"]})),
        ("c", "confirm", json.dumps({**CONFIRM, "confidence_score": 0.92})),
        ("c", "fix", json.dumps({**FIX, "risk_level": " low"})),
        ("d", "confirm", "not json"),
        ("d", "fix", json.dumps(FIX)),
    ]
    findings = fd.step_findings(_replies(spark, rows))
    gate = {r.incident_id: r for r in fd.deploy_gate(findings).collect()}
    assert set(gate) == {"a", "b", "c"}
    assert gate["a"].auto_deploy and gate["a"].failed == []
    assert gate["b"].failed == ["confidence_high", "no_side_effects"]
    assert gate["c"].failed == ["risk_low"]
    paths = {r.incident_id: r.file_path for r in fd.extract_file_path(findings).collect()}
    assert paths["a"] == "app/db.py:83"


def test_file_path_rule(spark):
    df = spark.createDataFrame(
        [("see app/db.py:83, x.py",), ("unknown",), ("App/Models.PY",), ("a.pyc,b",), (None,)], "loc string"
    )
    out = [r[0] for r in df.select(fd.file_path_of(df["loc"])).collect()]
    assert out == ["app/db.py:83", "app/db.py", "app/db.py", "a.pyc", "app/db.py"]


def test_file_patterns_count_once_and_keep_latest(spark):
    rows = [
        ("i1", "confirm", json.dumps({**CONFIRM, "confirmed_hypothesis_title": "X"})),
        ("i2", "confirm", json.dumps({**CONFIRM, "confirmed_hypothesis_title": "X"})),
        ("i3", "confirm", json.dumps({**CONFIRM, "confirmed_hypothesis_title": "Y"})),
        ("i3", "confirm", json.dumps({**CONFIRM, "confirmed_hypothesis_title": "Y"})),
    ]
    findings = fd.step_findings(_replies(spark, rows))
    pats = fd.file_patterns(fd.file_pattern_observations(findings)).collect()
    assert [(p.file_path, p.incident_count, p.common_root_cause, p.common_fix) for p in pats] == [
        ("app/db.py:83", 3, "Y", None)
    ]


def test_changed_files_and_lookup(spark):
    # A made-up diff touching two files.
    diff = "diff --git a/app/db.py b/app/db.py\n--- a\n+++ b\ndiff --git a/x y.py b/x y.py\n"
    diffs = spark.createDataFrame([("c1", diff), ("c1", diff)], "commit_sha string, diff string")
    files = sorted(r.file_path for r in fd.changed_files(diffs).collect())
    assert files == ["app/db.py", "x y.py"]
    patterns = spark.createDataFrame(
        [("app/db.py", 3, "X", "f", None), ("x y.py", 3, "Y", None, None)],
        "file_path string, incident_count long, common_root_cause string, common_fix string, last_seen timestamp",
    )
    ranked = [(r.file_path, r.rank) for r in fd.file_pattern_lookup(diffs, patterns).orderBy("rank").collect()]
    assert ranked == [("app/db.py", 1), ("x y.py", 2)]


def test_evidence_types(spark):
    df = spark.createDataFrame(
        [(["Check N+1 loop"],), (["missing INDEX", "Memory growth"],), (["nothing"],)], "e array<string>"
    )
    out = [r[0] for r in df.select(fd.evidence_types(df["e"])).collect()]
    assert out == [["query_count_analysis"], ["query_execution", "memory_trend"], []]


def test_no_reply_stops_the_others(spark):
    # made-up replies: nested too deeply, half a surrogate pair, a score beyond any double
    good = {"hypotheses": [_hyp()]}
    texts = {
        "deep": "[" * 200_000 + "]" * 200_000,
        "deeper": '{"a":' * 200_000,
        "half": json.dumps({"hypotheses": [_hyp(title="odd \ud83d")]}),
        "huge": json.dumps({"hypotheses": [_hyp(confidence_score=10**400)]}),
        "good": json.dumps(good),
    }
    rows = [(name, "hypothesize", text, datetime(2026, 3, 9)) for name, text in texts.items()]
    replies = spark.createDataFrame(rows, "incident_id string, step string, text string, replied_at timestamp")
    found = {r.incident_id: r for r in fd.step_findings(replies).collect()}
    assert {name: r.typed_ok for name, r in found.items()} == {"deep": False, "deeper": False, "half": True, "huge": False, "good": True}
    assert found["half"].title == "odd ?" and not found["deep"].ok

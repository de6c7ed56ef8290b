"""Nearest vectors against brute force, and linked tool calls of a made-up chat."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from latencylens.llm.nearest import find_nearest
from latencylens.llm.tool_calls import canonical_json, link_tool_calls


def made_vectors(spark, count=700):
    dice = np.random.default_rng(4)
    data = dice.normal(size=(count, 6)).round(2)
    data[50:250] = data[50]  # many copies
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    odd = [None, [0.0] * 6, [float("nan")] + [1.0] * 5, [float("inf")] * 6, [None] + [1.0] * 5, [1.0, 2.0]]
    rows += [(count + i, v, 0) for i, v in enumerate(odd)]
    return data, spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard int")


def nearest_by_force(data, i, count=10):
    away = np.sqrt(((data - data[i]) ** 2).sum(axis=1))
    order = [j for j in np.lexsort((np.arange(len(data)), away)) if j != i][:count]
    return [(j, away[j]) for j in order]


def test_factor_one_is_exact_search(spark):
    data, vectors = made_vectors(spark)
    found = find_nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 690"), relaxation=1.0, shard_rows=200, query_rows=15)
    rows = {}
    for r in sorted(found.collect()):
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [i for i in range(len(data)) if i % 20 == 0 or i > 690]
    assert rows == {i: nearest_by_force(data, i) for i in queries}


def test_relaxed_search_keeps_most_neighbours(spark):
    data, vectors = made_vectors(spark)
    found = find_nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    true = {(i, j) for i in range(0, len(data), 20) for j, _ in nearest_by_force(data, i)}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)
    assert find_nearest(vectors.limit(0), vectors).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda id, name, arguments: '{"id":%s,"function":{"name":"%s","arguments":"%s"}}' % (id, name, arguments)
    calls = [
        call('"a"', "search", r"{\"q\": \"x\",  \"n\": 1.0}"),
        call('"b"', "search", r"{\"n\":\"many\",\"z\":1}"),
        call('"a"', "gone", "{}"),
        call("null", "search", "[1]"),
    ]
    messages = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "tool", "early", None, "b"),
        (1, 2, "assistant", None, f"[{','.join(calls)}]", None),
        (1, 3, "tool", "first", None, "a"),
        (1, 4, "tool", "second", None, "a"),
        (1, 5, "tool", "whose", None, "lost"),
        (1, 6, "tool", "none", None, None),
        (2, 0, "assistant", "x", "no json", None),
        (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(messages, "conv_id long, turn long, role string, content string, tool_calls string, tool_call_id string")
    schema = '{"type":"object","required":["q"],"properties":{"q":{"type":"string","enum":["x"]},"n":{"type":"integer"}}}'
    tools = spark.createDataFrame([("search", schema), (None, None)], "name string, parameters string")
    rows = link_tool_calls(messages, tools).where("conv_id = 1").orderBy("place").collect()
    assert [(r.turn, r.call_id, r.status, r.problems) for r in rows] == [
        (0, None, "message", []),
        (2, None, "message", []),
        (2, "a", "answered", []),
        (3, "a", "result", []),
        (4, "a", "repeated", []),
        (2, "b", "answered", ["missing q", "type n", "unknown z"]),
        (1, "b", "result", []),
        (2, "a", "repeated", ["unknown tool"]),
        (2, None, "unanswered", ["arguments are no object"]),
        (5, "lost", "orphan", []),
        (6, None, "orphan", []),
    ]
    assert rows[2].json == r'{"arguments":"{\"n\":1,\"q\":\"x\"}","id":"a","name":"search","role":"assistant"}'
    assert link_tool_calls(messages, tools).count() == 13
    assert link_tool_calls(messages.limit(0), tools.limit(0)).count() == 0


def test_very_long_contents_and_arguments_are_kept(spark):
    # a made-up result and made-up arguments, longer than Spark's JSON readers take by default
    long = F.repeat(F.lit("x"), F.lit(20_500_000))
    rows = [(1, 0, "tool", None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, tool_calls string, tool_call_id string")
    tools = spark.createDataFrame([], "name string, parameters string")
    found = link_tool_calls(messages.withColumn("content", long), tools)
    assert found.select("status", F.length("json")).collect() == [("orphan", 20_500_000 + len('{"content":"","role":"tool"}'))]
    arguments = F.concat(F.lit('{"q": "'), long, F.lit('"}'))
    assert spark.range(1).select(F.length(canonical_json(arguments))).first()[0] == 20_500_000 + len('{"q":""}')

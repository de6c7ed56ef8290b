"""Ranked search against scoring every document by itself, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from latencylens.llm import lexical_search
from latencylens.llm.lexical_search import BestDocuments, search_documents

SCHEMA = "doc_id long, text string, item_id string, rank int, score int"
_FOLD = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_FOLD))


def ranked_by_force(texts: list, items: dict, top: int = 10):
    counts = [Counter(terms(t)) for t in texts]
    n_documents, n_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    for item, found in items.items():
        scores = []
        for doc_id, held in enumerate(counts):
            score = 0
            for term in set(found) & held.keys():
                df = sum(term in c for c in counts)
                m = 10 + 90 * held.total() * n_documents // n_terms
                w = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                score += w * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * m))
            scores.append((-score, doc_id))
        yield from ((item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1) if s)


def made_texts(count: int) -> list[str | None]:
    dice = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["The", "ÉTÉ", "été", "x-y", "日本", "7"]
    texts = [" ".join(dice.choices(words, k=dice.choice([1, 3, 30, 200]))) for _ in range(count)]
    return [*texts, *texts[:9], *[texts[0]] * 15, None, "", "...", "w1 " * 5000]


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_scoring_by_force(spark, monkeypatch, small):
    if small:  # many tiles and passes
        for name, value in (("ITEM_TILE", 3), ("DOCUMENT_TILE", 7), ("TERM_TILE", 5)):
            monkeypatch.setattr(lexical_search, name, value)
        monkeypatch.setattr(lexical_search.item_tiles, "__defaults__", (3,))
    texts = made_texts(150)
    items = [(i, texts[7 * i]) for i in range(12)] + [(12, "w1 w1 W2"), (12, "w3"), (12, "w3"), (13, None), (14, "unheard"), (None, "w4 the")]
    merged: dict = {}
    for item, text in items:
        merged.setdefault(item, []).extend(terms(text))
    documents = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = search_documents(documents, benchmark, pass_bytes=200 if small else 1 << 20)
    assert {tuple(r) for r in found.collect()} == set(ranked_by_force(texts, merged))


def test_ties_go_to_the_smaller_id_across_tiles():
    best = BestDocuments(1, 3)
    for ids in ([9, 4, 7, 8], [5, 1], [6, 2, 3]):
        best.add(0, np.full((1, len(ids)), 11), np.array(ids))
    assert best.ids[0].tolist() == [1, 2, 3]


def test_missing_ids_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a")], "doc_id long, text string")
    assert [r.doc_id for r in search_documents(rows, items).orderBy("rank").collect()] == [3, 3, None]
    assert search_documents(rows.limit(0), items).count() == 0
    assert search_documents(rows, items.limit(0)).count() == 0

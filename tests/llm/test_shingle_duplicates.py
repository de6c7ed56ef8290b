"""Grouping by shared word pairs against comparing all pairs, on texts made up for these tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from latencylens.llm import shingle_duplicates
from latencylens.llm.shingle_duplicates import group_similar_documents, shingle_set, signature

_FOLD = {c: c + 32 for c in range(65, 91)}


def pairs_of(text: str | None) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_FOLD))
    return {f"{a} {b}" for a, b in zip(words, words[1:])} or set(words)


def grouped_by_force(texts: list[str | None]) -> list[tuple]:
    sets = [pairs_of(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if group[i] != group[j] and a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def made_texts(seed: int) -> list[str | None]:
    """A few texts with many edited copies each, most of them near the limit, and odd ones."""
    dice = random.Random(seed)
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one", "one two", "two one"]
    for base in range(4):
        words = [f"word{dice.randrange(90)}" for _ in range(70)]
        for _ in range(30):
            copy = list(words)
            for _ in range(dice.randrange(9)):
                copy[dice.randrange(70)] = f"new{dice.randrange(9999)}"
            texts.append(" ".join(copy))
    return [*texts, texts[20], texts[20].upper(), texts[20].replace(" ", "\n\n"), "word " * 3000]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", 5, 6) for i, t in enumerate(texts)], "doc_id long, text string, id string, node int, size int")


@pytest.mark.parametrize("bucket", [1, 50])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(shingle_duplicates.connect_sets, "__defaults__", (80, bucket))
    texts = made_texts(bucket)
    found = group_similar_documents(rows(spark, texts)).collect()
    assert sorted(map(tuple, found)) == grouped_by_force(texts)


def test_signatures_agree_as_often_as_sets_overlap():
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    for both in (500, 1500, 1900):
        a, b = values[:2000], values[2000 - both : 4000 - both]
        share = both / len(np.union1d(a, b))
        assert (signature(a) == signature(b)).mean() == pytest.approx(share, abs=0.1)


def test_sets_do_not_depend_on_how_texts_are_read(monkeypatch):
    text = b" ".join(b"w%d" % (i * i % 97) for i in range(500))
    whole = shingle_set(text)
    monkeypatch.setattr(shingle_duplicates, "word_lists", lambda t: (t.split()[i : i + 7] for i in range(0, 500, 7)))
    assert np.array_equal(shingle_set(text), whole) and len(whole) == len(pairs_of(text.decode()))


def test_missing_ids_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    table = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "alone here"), (7, None), (None, None)], schema)
    found = sorted(map(str, map(tuple, group_similar_documents(table).collect())))
    assert found == sorted(map(str, [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 1, None, True), (7, 0, 7, True), (None, 0, None, True)]))
    assert group_similar_documents(table.limit(0)).count() == 0

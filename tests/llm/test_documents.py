"""Operators on documents against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from latencylens.llm.components import connected_components
from latencylens.llm.decontamination import find_contamination
from latencylens.llm.line_dedup import drop_boilerplate
from latencylens.llm.mixing import mix_sources, source_targets
from latencylens.llm.near_duplicates import close_links, group_near_duplicates

SCHEMA = "doc_id long, text string, source string, id string, window string, fingerprint int"
_FOLD = {c: c + 32 for c in range(65, 91)}


def documents(spark, texts, sources=None):
    """Texts as rows, with extra columns whose names the operators use inside."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", "y", 1) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def made_texts(count: int, seed: int = 3) -> list[str | None]:
    dice = random.Random(seed)
    words = ["alpha", "Béta", "gamma7", "the", "of", "ÉTÉ", "x", "日本"]
    texts: list[str | None] = [" ".join(dice.choices(words, k=dice.choice([1, 2, 5, 40, 90]))) for _ in range(count)]
    return [*texts, None, "", " \t\n", "...", texts[0], texts[0]]


def contamination_by_force(texts, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(_FOLD))
    windows = {}
    for item, text in items:
        found = words(text)
        size = min(13, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(str(item))
    for text in texts:
        found, hit, listed = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if of := windows.get(tuple(found[i : i + size])):
                    hit.update(range(i, i + size))
                    listed |= of
        digest = hashlib.sha256(",".join(sorted(listed)).encode()).hexdigest()
        yield len(found), len(hit), len(listed), digest, 0 < len(found) <= 20 * len(hit)


def test_contamination_equals_brute_force(spark):
    texts = made_texts(60)
    long = [t for t in texts if t and len(t.split()) > 30]
    texts += [long[0].upper() + " tail " + long[1][:90], "word " * 400 + " ".join(long[2].split()[3:17])]
    items = [(1, long[0]), (10, long[2]), (2, " ".join(long[2].split()[:20])), (3, "alpha béta"), (4, None), (5, "")]
    found = find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert rows == dict(enumerate(contamination_by_force(texts, items)))


def test_repeated_rows_are_documents_of_their_own(spark):
    rows = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, None), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert sorted(r.n_hit for r in find_contamination(rows, items).collect()) == [0, 0, 2, 2]


def test_contamination_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {tuple(r)[2:4] for r in find_contamination(documents(spark, ["a b", None]), none).collect()} == {(0, 0)}
    assert find_contamination(documents(spark, ["a"]).limit(0), none).count() == 0


def fingerprint_by_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_FOLD))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_force(marks: dict[int, int], bits: int = 2) -> dict[int, int]:
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if group[b] < group[a] and (marks[a] ^ marks[b]).bit_count() <= bits:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_equal_brute_force(spark):
    texts = made_texts(60)
    texts += [f"{texts[0]} {' '.join(t.split()[:1])}" for t in texts[:20] if t]
    marks = {i: fingerprint_by_force(t) for i, t in enumerate(texts)}
    groups = groups_by_force(marks)
    rows = group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (marks[i], groups[i]) for i in marks}
    assert group_near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_rows_without_an_id_link_near_duplicates(spark):
    base = " ".join(f"word{i}" for i in range(60))
    marks = {t: fingerprint_by_force(t) for t in (f"{base} end{i}" for i in range(150))}
    near = lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2
    first, middle, last = next((a, m, b) for m in marks for a in marks for b in marks if near(a, m) and near(m, b) and not near(a, b))
    rows = spark.createDataFrame([(1, first), (None, middle), (2, last)], "doc_id long, text string")
    assert [r.component_id for r in group_near_duplicates(rows).collect()] == [1, 1, 1]


@pytest.mark.parametrize("bucket", [2, 1000])
def test_links_find_all_groups_with_and_without_midpoints(spark, bucket):
    dice = random.Random(5)
    marks = {}
    for center in (0, 2**63 | 77, 2**40 - 1):
        for _ in range(60):
            center ^= 1 << dice.randrange(64)
            marks.setdefault(center ^ (1 << dice.randrange(64)), len(marks))
    signed = [(n, m - 2**64 if m >= 2**63 else m) for m, n in marks.items()]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(close_links(nodes, bucket=bucket)).collect()}
    expected = groups_by_force({n: m for m, n in marks.items()})
    assert {n: found.get(n, n) for n in expected} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (None, 3), (90, 91)], "u long, v long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    texts = [f"MENU\n{i} own words of page {i}\nonce {i}" for i in range(20)]
    texts += ["one page\nthat was copied many times"] * 12 + [None, "", "MENU"]
    out = {r.doc_id: r for r in drop_boilerplate(documents(spark, texts), max_share=0.4).collect()}
    assert [out[i].text for i in range(20)] == [t.removeprefix("MENU\n") for t in texts[:20]]
    assert [out[i].text for i in range(20, 35)] == [*texts[20:34], ""]
    assert out[34].lines_dropped == 1
    tabs = drop_boilerplate(documents(spark, [f"{'\t' * (i % 3)}MENU\r\npage {i}" for i in range(20)]))
    assert {r.text for r in tabs.collect()} == {f"page {i}" for i in range(20)}
    # the same lines spread over sites with too few pages each are kept
    spread = drop_boilerplate(documents(spark, texts[:20], [str(i // 4) for i in range(20)]))
    assert spread.where("lines_dropped > 0").count() == 0
    assert drop_boilerplate(documents(spark, ["a"]).limit(0)).count() == 0


def test_a_notice_longer_than_the_pages_own_lines_goes(spark):
    notice = "a notice that is longer than any line of the pages it stands on"
    out = drop_boilerplate(documents(spark, [f"MENU\npage {i}\n{notice}" for i in range(20)])).collect()
    assert {r.doc_id: r.text for r in out} == {i: f"page {i}" for i in range(20)}


def targets_by_force(sizes: list[int]) -> list[float]:
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    stopped: set[int] = set()
    while True:
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in stopped)
        rest = sum(w for i, w in enumerate(weights) if i not in stopped)
        out = [2.0 * s if i in stopped else left * weights[i] / rest for i, s in enumerate(sizes)]
        above = {i for i, t in enumerate(out) if t > 2 * sizes[i] + 1e-9}
        if not above:
            return out
        stopped |= above


@pytest.mark.parametrize("seed", range(3))
def test_source_targets_equal_repeated_sharing(spark, seed):
    sizes = [random.Random(seed).choice([0, 10, 50, 900, 4000]) for _ in range(11)]
    names = [*"ABCDEFabcd", None]
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert [found[n] for n in names] == pytest.approx(targets_by_force(sizes))


def test_mix_comes_near_its_targets_and_agrees_on_reruns(spark):
    dice = random.Random(1)
    texts = ["w " * int(dice.paretovariate(1) * 5) for _ in range(900)] + [None, ""]
    docs = documents(spark, texts, [dice.choice("aaabcdé") for _ in texts[:-1]] + [None])
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert set(rows) == set(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_of_documents_without_ids_comes_near_its_target(spark):
    docs = spark.range(12_000).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit("a").alias("source"), F.concat(F.lit("made up "), "id").alias("text")
    )
    copies = {row["copies"]: row["count"] for row in mix_sources(docs).groupBy("copies").count().collect()}
    assert copies.keys() == {1, 2} and abs(copies[2] - 6_000) < 20

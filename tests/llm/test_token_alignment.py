"""Token alignment against whole-text encoding, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from latencylens.llm import token_alignment
from latencylens.llm.token_alignment import Aligner, align_tokens, byte_level_alphabet, list_links, rate_links

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = [
    *("a", "b", " ", "  ", "\n", " \n", "é", "日本", "\x00", "\x1c", "\x85", "'s", "<|endoftext|>", "<s>", "23", "."),
    *("!?", "the", "ing ", "\t", "ﬁ", "é", "​", "😀", "▁", "==========", " of the "),
]


def made_texts(count: int, seed: int = 1) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choices(PARTS, k=dice.randint(1, 30))) for _ in range(count)]


def aligned_by_force(texts):
    """Each text's tokens on both sides and its groups, from encoding it whole."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    for text in texts:
        a, b, groups = [], [], []
        if text:
            a = first.encode(f" {text}", add_special_tokens=False).ids
            b = second.encode(text)
            a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
            b_bytes = [
                bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
                for i in b
            ]
            if b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
                ends = [list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
                i = j = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
                    groups.append((a[i:k], b[j:m]))
                    i, j = k, m
            else:
                a, b = [], []
        yield a, b, groups


def test_alignment_equals_encoding_whole_texts(spark):
    texts = [None, "", " ", "x", "the same", "the same", "Is and retitioning ouen the of", *made_texts(300)]
    found = align_tokens(spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, pair int"), FIRST, SECOND)
    rows = {r.doc_id: r for r in rate_links(found).collect()}
    forced = list(aligned_by_force(texts))
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for _, _, groups in forced]
    holding = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (x, _), n in holding.items():
        most[x] = max(most[x], n)
    assert 0 < sum(not a for a, _, _ in forced) < 150
    for i, (a, b, groups) in enumerate(forced):
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        best = sum(n for (x, y), n in links[i].items() if holding[x, y] == most[x])
        total = sum(n * holding[pair] for pair, n in links[i].items())
        expected = (i, len(a), len(b), len(groups), text, links[i].total(), best, total)
        assert tuple(rows[i]) == expected, texts[i]


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    with open(FIRST, encoding="utf-8") as first, open(SECOND, "rb") as second:
        aligner = Aligner(first.read(), second.read())
    text = " ".join(t for t in made_texts(60, 5) if "▁" not in t)
    whole = aligner.align(text)
    monkeypatch.setattr(token_alignment, "PIECE_CHARS", 11)
    monkeypatch.setattr(token_alignment, "REMEMBERED", 20)
    pieces = aligner.align(text)
    assert whole[:4] == pieces[:4] and whole[0] > 0
    assert np.array_equal(whole[4], pieces[4])


@pytest.mark.parametrize("listed", [0, 5, 1000])
def test_links_of_large_groups_are_counted(monkeypatch, listed):
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", listed)
    a, b, i, j = np.array([1, 2, 2, 3]), np.array([7, 7, 8]), np.array([0, 3, 4]), np.array([0, 2, 3])
    links = Counter()
    for pair, times in list_links(a, b, i, j)[0].tolist():
        links[pair >> 32, pair & 0xFFFFFFFF] += times
    assert links == {(1, 7): 2, (2, 7): 4, (3, 8): 1}


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(align_tokens(none, FIRST, SECOND)).count() == 0

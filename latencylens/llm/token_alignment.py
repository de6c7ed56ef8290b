"""Line up the tokens of two tokenizers by the bytes they stand for.

Both tokenizers cut a text into tokens; where a token of each ends at the same byte, the
text can be cut for both.  The tokens between two such places form a group, and every token
of one side is linked with every token of the other there.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from latencylens.llm.joins import small_side
from latencylens.llm.texts import utf8_values
from latencylens.session import fresh_dir

#: A text is read in pieces of about this many characters.
PIECE_CHARS = 1 << 20
#: Texts whose groups and links are held at once.
TEXTS = 256
#: Words whose groups a worker remembers (twice as many at most), and the longest that it does.
REMEMBERED = 1 << 18
REMEMBERED_CHARS = 40
#: Links of a group that are listed one by one; those of larger groups are counted by id.
LISTED_LINKS = 2_000

#: Before a single space between other characters.  No token of either tokenizer reaches over
#: such a place, so texts can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def shared_cuts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two token sequences can both be cut, given the byte each token ends at.

    Returns how many tokens of either side lie before each cut, from 0 on.
    """
    at_first = dict(zip(first.tolist(), count(1)))
    at_second = dict(zip(second.tolist(), count(1)))
    common = sorted(at_first.keys() & at_second.keys())
    return np.array([0, *map(at_first.get, common)]), np.array([0, *map(at_second.get, common)])


def list_links(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (pair, times) for all links of all groups, and how many each token of ``a`` has.

    Group ``g`` holds the tokens from ``i[g]`` to ``i[g + 1]`` of ``a`` and likewise of ``b``.
    Links of very large groups come last, each pair of ids once, and aren't in the numbers.
    """
    n_a, n_b = np.diff(i), np.diff(j)
    wide = np.flatnonzero(n_a * n_b > LISTED_LINKS)
    n_b[wide] = 0
    each = np.repeat(n_b, n_a)
    ends = np.cumsum(each)
    right = np.arange(ends[-1]) + np.repeat(np.repeat(j[:-1], n_a) - ends + each, each)
    links = [np.column_stack([np.repeat(a, each) << 32 | b[right], np.ones(len(right), dtype=np.int64)])]
    for g in wide:
        x, n = np.unique(a[i[g] : i[g + 1]], return_counts=True)
        y, m = np.unique(b[j[g] : j[g + 1]], return_counts=True)
        links.append(np.column_stack([(x[:, None] << 32 | y).ravel(), (n[:, None] * m).ravel()]))
    return np.concatenate(links), each


def count_links(links: np.ndarray) -> np.ndarray:
    """Rows of (pair, times) with each pair once."""
    pairs, places = np.unique(links[:, 0], return_inverse=True)
    times = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(times, places, links[:, 1])
    return np.column_stack([pairs, times])


#: A text without tokens: its tokens on both sides, its groups, these as text, and its links.
NOTHING = (0, 0, 0, "", np.zeros((0, 2), dtype=np.int64))

#: A word whose bytes one side does not give back.
LOST = ()


class Aligner:
    """Aligns texts under a byte-level BPE tokenizer and a sentence-piece model.

    A linked pair of token ids is one number: the first id times 2 ** 32, plus the second.
    """

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=second)
        alphabet = byte_level_alphabet()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(alphabet.get(c, 0) for c in token)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.sizes = [np.array(list(map(len, side))) for side in (self.first_bytes, self.second_bytes)]
        self.written = [f"{i}{mark}" for i in range(max(map(len, self.sizes))) for mark in ",|;\n"]
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def _write(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, last: np.ndarray) -> str:
        """Groups as text: commas between ids, a bar between sides, semicolons between groups.

        After each token of ``b`` that is ``last`` in its word comes a line end.
        """
        out = np.empty(len(a) + len(b), dtype=np.int64)
        a, b = a * 4, b * 4
        a[i[1:] - 1] += 1
        b[j[1:] - 1] += 2
        b[last] += 1
        out[np.arange(len(a)) + np.repeat(j[:-1], np.diff(i))] = a
        out[np.arange(len(b)) + np.repeat(i[1:], np.diff(j))] = b
        return "".join(map(self.written.__getitem__, out.tolist()))

    def _align_new(self, words: list[str]) -> list[tuple]:
        """Groups as text, links and counts of words that follow a space.

        Several words are encoded as one text, which is faster, and told apart after.  They
        neither start nor end with white space.  ``LOST`` for a word whose bytes either side
        loses.
        """
        text = f" {' '.join(words)}"
        first = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        second = self.second.encode(text[1:], num_threads=1)
        same = [b"".join(map(side.__getitem__, ids)) for side, ids in ((self.first_bytes, first), (self.second_bytes, second))]
        if not same[0] == same[1] == text.encode():
            return [part for word in words for part in self._align_new([word])] if len(words) > 1 else [LOST]
        a, b = np.array(first), np.array(second)
        at = [np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])]
        i, j = shared_cuts(*at)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        ends = [np.searchsorted(side, word_ends) + 1 for side in at]
        groups = self._write(a, b, i, j, ends[1] - 1).split("\n")
        links, each = list_links(a, b, i, j)
        until = np.cumsum(each)[ends[0] - 1] * 16
        until[-1] = len(links) * 16
        links = links.tobytes()
        counts = np.diff([*ends, np.searchsorted(i, ends[0])], prepend=0).T.tobytes()
        return [
            (text, links[start:end], counts[at : at + 24])
            for text, start, end, at in zip(groups, [0, *until.tolist()], until.tolist(), count(0, 24))
        ]

    def _align_words(self, words: list[str]) -> list[tuple]:
        """Align words that follow a space, remembering the short ones."""
        parts = list(map(self.known.get, words))
        missing = {word for word, part in zip(words, parts) if part is None}
        if not missing:
            return parts
        found = {word: self.older[word] for word in missing & self.older.keys()}
        new = missing - found.keys()
        # only the ends of a text can have words with white space around them
        alone = {word for word in new if len(word) > REMEMBERED_CHARS or not word or word[0].isspace() or word[-1].isspace()}
        if short := list(new - alone):
            found |= zip(short, self._align_new(short))
        if len(self.known) >= REMEMBERED:
            self.known, self.older = {}, self.known
        self.known |= found
        found |= {word: self._align_new([word])[0] for word in alone}
        return [found[word] if part is None else part for word, part in zip(words, parts)]

    def align(self, text: str) -> tuple:
        """Align a whole text; nothing if either side does not give its bytes back."""
        groups, links, counts, at = [], [], [], 0
        while at < len(text):
            cut = _CUT.search(text, at + PIECE_CHARS)
            end = cut.start() if cut else len(text)
            parts = self._align_words(_CUT.split(text[at:end]))
            if not all(parts):
                return NOTHING
            groups.append(";".join([part[0] for part in parts]))
            links.append(count_links(np.frombuffer(b"".join([part[1] for part in parts]), dtype=np.int64).reshape(-1, 2)))
            counts.append(np.frombuffer(b"".join([part[2] for part in parts]), dtype=np.int64).reshape(-1, 3).sum(axis=0))
            at = end + 1
        if not groups:
            return NOTHING
        return *sum(counts).tolist(), ";".join(groups), links[0] if len(links) == 1 else count_links(np.concatenate(links))


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    """The aligner of a worker, kept from task to task with the words it knows."""
    return Aligner(first, second)


def _align_rows(aligner: Aligner, rows: pa.RecordBatch) -> pa.RecordBatch:
    found = []
    for text in utf8_values(rows.column(1)):
        try:
            found.append(aligner.align(text.decode()))
        except UnicodeDecodeError:
            found.append(NOTHING)
    *counts, groups, links = zip(*found)
    offsets = np.cumsum([0, *map(len, links)])
    links = np.concatenate(links)
    links = pa.StructArray.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["pair", "times"])
    return pa.RecordBatch.from_arrays(
        [
            rows.column(0),
            *(pa.array(values, pa.int64()) for values in counts),
            pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links),
        ],
        ["id", "n_first", "n_second", "n_groups", "groups", "links"],
    )


def align_tokens(documents: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how the tokens of two tokenizers line up over its whole text.

    ``first`` is the file of a byte-level BPE tokenizer, ``second`` that of a sentence-piece
    model.  A text counts as following a space, which the second adds by itself, and names of
    special tokens inside it are plain text.  Null and empty texts, and those whose tokens do
    not give their bytes back on both sides, have no tokens.

    Returns id, n_first, n_second, n_groups, groups (token ids such as ``5,6|7;8|9,10``) and
    links: each linked pair of token ids once (the first id times 2 ** 32, plus the second),
    with the times it occurs.
    """
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        models = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                yield _align_rows(aligner, batch.slice(at, TEXTS))

    kind = documents.schema[id_col].dataType.simpleString()
    counts = "n_first long, n_second long, n_groups long"
    return (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(scan, f"id {kind}, {counts}, groups string, links array<struct<pair:long,times:long>>")
        .withColumnRenamed("id", id_col)
    )


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate every document's links by how many documents hold the same pair.

    ``aligned`` has a ``links`` column as ``align_tokens`` gives it.  It is written once in the
    shared folder, so that texts are not encoded again.  Its other columns stay, and these come
    instead of ``links``: n_links; n_best, the links whose pair is in as many documents as any
    pair of its first token; count_sum, the number of documents holding the pair, over links.
    """
    spark = aligned.sparkSession
    folder = fresh_dir(spark, "token-links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.pair", "link.times")
    counts = links.groupBy("pair").agg(F.count("*").alias("holding"))
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("holding").alias("most"))
    counts = counts.join(most, first == F.col("first")).select("pair", "holding", (F.col("holding") == F.col("most")).alias("best"))
    rated = (
        links.join(small_side(counts), "pair")
        .groupBy("row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("holding")).alias("count_sum"),
        )
    )
    return rows.drop("links").join(rated, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])

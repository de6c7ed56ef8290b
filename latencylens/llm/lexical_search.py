"""Ranked search of texts by the terms they share with each item, as exact matrix products.

Items are cut into tiles, each with a compact vocabulary: only the terms of its own items.
Documents come in tiles too.  A tile of term weights times a tile of term impacts scores all
its items on all its documents at once.  Weights and impacts are whole numbers, and a wide
vocabulary is cut so that no partial sum reaches 2 ** 53: float64 products are exact, and
partial sums are added as 64-bit integers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from latencylens.llm.texts import PIECE_BYTES, utf8_values

TOP = 10
#: Items, documents and terms of one matrix product.
ITEM_TILE = 128
DOCUMENT_TILE = 512
TERM_TILE = 8192
#: Bytes of item text that one pass over the documents searches for; more take more passes.
PASS_BYTES = 1 << 22
#: No term's impact on a document reaches this.
IMPACT_LIMIT = 1_000_000
#: An item's candidates are ranked in so many shares first, so no task gets all of them.
SHARES = 64
#: Stands for a null id inside a scan: such documents come last among equal scores.
_NO_ID = 2**63 - 1

_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BREAK = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def term_counts(text: bytes) -> Counter[bytes]:
    """How often a text holds each term: runs of digits, letters and non-ASCII characters."""
    text, counts, at = text.lower(), Counter(), 0
    while at < len(text):
        gap = _BREAK.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        counts.update(_TERM.findall(text, at, end))
        at = end
    return counts


class ItemTile(NamedTuple):
    """Some items as a sparse matrix over the terms that they hold."""

    first: int
    count: int
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


def item_tiles(items: list[set[int]], size: int = ITEM_TILE) -> list[ItemTile]:
    """Cut items, given as sets of term numbers, into tiles with compact vocabularies."""
    tiles = []
    for first in range(0, len(items), size):
        part = items[first : first + size]
        held = np.array([t for found in part for t in found], dtype=np.int64)
        terms, columns = np.unique(held, return_inverse=True)
        rows = np.repeat(np.arange(len(part)), [len(found) for found in part])
        tiles.append(ItemTile(first, len(part), terms, rows, columns))
    return tiles


def tile_scores(
    tile: ItemTile, weights: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int, width: int
) -> np.ndarray:
    """Scores of a tile's items (rows) on ``documents`` documents (columns), as integers.

    The documents' impacts are given sparsely by document row and term number.
    """
    local = np.full(len(weights), -1, dtype=np.int64)
    local[tile.terms] = np.arange(len(tile.terms))
    at = local[terms]
    scores = np.zeros((tile.count, documents), dtype=np.int64)
    for left in range(0, len(tile.terms), width):
        right = min(left + width, len(tile.terms))
        weight, impact = np.zeros((tile.count, right - left)), np.zeros((documents, right - left))
        own = (tile.columns >= left) & (tile.columns < right)
        weight[tile.rows[own], tile.columns[own] - left] = weights[tile.terms[tile.columns[own]]]
        own = (at >= left) & (at < right)
        impact[rows[own], at[own] - left] = impacts[own]
        scores += (weight @ impact.T).astype(np.int64)
    return scores


def best_rows(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest positive scores, equal ones by ascending id.

    All that tie with the last place are sorted by id, so no tie is cut at random.
    """
    found = np.flatnonzero(scores > 0)
    if len(found) > top:
        last = np.partition(scores[found], -top)[-top]
        found = found[scores[found] >= last]
    return found[np.lexsort((ids[found], -scores[found]))][:top]


class BestDocuments:
    """The best documents of every item among the tiles seen so far."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.ids = [np.zeros(0, dtype=np.int64)] * items
        self.scores = [np.zeros(0, dtype=np.int64)] * items
        self.floor = np.ones(items, dtype=np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of the items from ``first`` on, one row each."""
        good = scores >= self.floor[first : first + len(scores), None]
        for row in np.flatnonzero(good.any(axis=1)):
            item = first + row
            all_scores = np.concatenate([self.scores[item], scores[row, good[row]]])
            all_ids = np.concatenate([self.ids[item], ids[good[row]]])
            kept = best_rows(all_scores, all_ids, self.top)
            self.scores[item], self.ids[item] = all_scores[kept], all_ids[kept]
            if len(kept) == self.top:
                self.floor[item] = all_scores[kept[-1]]


def _corpus_counts(texts: DataFrame, vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each vocabulary term."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        holding, documents, terms = np.zeros(len(known), dtype=np.int64), 0, 0
        for batch in batches:
            for text in utf8_values(batch.column(0)):
                counts = term_counts(text)
                documents += bool(counts)
                terms += counts.total()
                holding[[known[t] for t in counts.keys() & known.keys()]] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *held], pa.int64()), pa.array([documents, terms, *holding[held]], pa.int64())],
            ["term", "n"],
        )

    found = texts.mapInArrow(scan, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(found["term"].to_pylist(), found["n"].to_pylist()))
    holding = np.array([counts.get(i, 0) for i in range(len(vocabulary.value))], dtype=np.int64)
    return counts.get(-2, 0), counts.get(-1, 0), holding


def _search(documents: DataFrame, items: DataFrame, top: int) -> DataFrame | None:
    """The best documents of each partition for a bounded set of items: item_id, id, score."""
    spark = documents.sparkSession
    held: dict = {}
    for item, text in items.toLocalIterator():
        held.setdefault(item, set()).update(term_counts(bytes(text or b"")))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}
    vocabulary = spark.sparkContext.broadcast(numbers)
    n_documents, n_terms, holding = _corpus_counts(documents.select("text"), vocabulary)
    if not n_terms or not numbers:
        return None
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in holding])
    width = int(min(TERM_TILE, (2**53 - 1) // (IMPACT_LIMIT * max(1, weights.max()))))
    names = pa.array(list(held), to_arrow_type(items.schema["item_id"].dataType))
    query = spark.sparkContext.broadcast((item_tiles([{numbers[t] for t in found} for found in held.values()]), weights, names))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        tiles, weight, name = query.value
        best = BestDocuments(len(name), top)
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), utf8_values(batch.column(1))
            for at in range(0, len(ids), DOCUMENT_TILE):
                own = ids[at : at + DOCUMENT_TILE]
                rows, terms, often, lengths = [], [], [], []
                for row in range(len(own)):
                    counts = term_counts(next(values))
                    shared = counts.keys() & known.keys()
                    rows += [row] * len(shared)
                    terms += [known[t] for t in shared]
                    often += [counts[t] for t in shared]
                    lengths += [10 + 90 * counts.total() * n_documents // n_terms] * len(shared)
                tf = np.array(often, dtype=np.int64)
                impacts = (1_000_000_000 * tf) // (1000 * tf + 8 * np.array(lengths, dtype=np.int64))
                rows, terms = np.array(rows, dtype=np.int64), np.array(terms, dtype=np.int64)
                for tile in tiles:
                    best.add(tile.first, tile_scores(tile, weight, rows, terms, impacts, len(own), width), own)
        places = np.repeat(np.arange(len(name)), [len(s) for s in best.scores])
        yield pa.RecordBatch.from_arrays(
            [name.take(pa.array(places)), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            ["item_id", "id", "score"],
        )

    kind = items.schema["item_id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"item_id {kind}, id long, score long")


def search_documents(
    documents: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text", pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """The ``top`` best documents of every item, by weighted terms that both hold.

    Terms are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.  Rare terms
    weigh more; a term repeated in a short document has more impact than one in a long one.
    Items with equal ids are one item with the terms of all their rows, so repeated rows
    change nothing.  Every document row is ranked, repeated ones too; a null id comes last
    among equal scores.  Null and empty texts hold no term: such documents are never found,
    and such items find nothing.  An empty table on either side gives no rows.

    Returns item_id, rank (from 1), id and score.
    """
    texts = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // pass_bytes + 1
    parts = [_search(texts, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), top) for i in range(passes)]
    parts = [part for part in parts if part is not None]
    if not parts:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col), F.lit(0).cast("long").alias("score")).limit(0)
    order = [F.desc("score"), F.asc("id")]
    share = F.pmod(F.xxhash64("id"), F.lit(SHARES))
    first = F.row_number().over(Window.partitionBy("item_id", share).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    found = reduce(DataFrame.union, parts).withColumn("rank", first).where(F.col("rank") <= top)
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", F.expr(f"nullif(id, {_NO_ID})").alias(id_col), "score")

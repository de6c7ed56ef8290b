"""Find benchmark text inside training documents by winnowing.

Both sides are cut into words.  For every window of consecutive word groups the
smallest group hash is kept as a fingerprint, which guarantees that any shared span of
``WINDOW`` words shares at least one fingerprint.  A document fingerprint that may occur
in the benchmark is extended to the ``WINDOW``-word windows around it, and those join
the benchmark's windows on their words, so a hit is exact.

Only fingerprints that pass a bitmap of fixed size leave the scan of the documents.  The
bitmap holds the benchmark's hashes; a larger benchmark lets more through and makes the
join larger, never wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latencylens.llm.texts import PIECE_BYTES, utf8_values

#: Words of a window; a shorter benchmark text is one window by itself.
WINDOW = 13
#: Words hashed together for a fingerprint; WINDOW - GROUP + 1 groups share one minimum.
GROUP = 7
#: The bitmap has 2 ** BITMAP_BITS bits (8 MB) whatever the benchmark's size.
BITMAP_BITS = 26
#: Windows examined at once.
STEP = 1 << 19

_WORD = np.ones(256, dtype=bool)
_WORD[:0x30] = _WORD[0x3A:0x61] = _WORD[0x7B:0x80] = False
_SYMBOL = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _ODD, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(PIECE_BYTES)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_INVERSES = np.cumprod(
    np.concatenate([np.ones(1, np.uint64), np.full(PIECE_BYTES - 1, _INVERSE)]), dtype=np.uint64
)


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of a lower-cased text.

    A word's hash is a polynomial over its bytes, taken from running sums.  A word that
    crosses a piece border is hashed by its parts, the same way wherever it stands.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    inside = _WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE_BYTES, side="right")))
        s, e = starts[first:last] - at, ends[first:last] - at
        if e[-1] > PIECE_BYTES:  # one word longer than a piece
            h = np.zeros(1, dtype=np.uint64)
            for part in range(at, ends[first], PIECE_BYTES):
                piece = _SYMBOL[data[part : min(part + PIECE_BYTES, ends[first])]]
                h = _mix(h + (piece * _POWERS[: len(piece)]).sum(dtype=np.uint64, keepdims=True))
            hashes[first] = h[0]
        else:
            sums = np.zeros(e[-1] + 1, dtype=np.uint64)
            np.cumsum(_SYMBOL[data[at : at + e[-1]]] * _POWERS[: e[-1]], out=sums[1:])
            hashes[first:last] = _mix((sums[e] - sums[s]) * _INVERSES[s])
        first = last
    return hashes, starts, ends


def _groups(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= _ODD
        out += hashes[k : k + count]
    return _mix(out + np.uint64(size))


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` of every ``size`` consecutive values, by doubling."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = best(values[: len(values) - step], values[step:])
        span += step
    return values


def fingerprints(groups: np.ndarray) -> np.ndarray:
    """True where a group hash is the smallest of some window of groups."""
    span = WINDOW - GROUP + 1
    if len(groups) < span:
        return np.zeros(len(groups), dtype=bool)
    least = _sliding(np.minimum, groups, span)
    edge = np.zeros(span - 1, dtype=np.uint64)
    return groups == _sliding(np.maximum, np.concatenate([edge, least, edge]), span)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - BITMAP_BITS)


def _may_occur(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _bits(hashes)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def candidate_windows(
    hashes: np.ndarray, bitmap: np.ndarray, short: list[int]
) -> list[tuple[int, int]]:
    """(first word, words) of each window that may occur in the benchmark.

    Full windows are found through their fingerprints.  Benchmark texts of fewer words
    (``short`` lists their lengths) are below the guarantee and are looked up everywhere.
    """
    found = []
    for at in range(0, len(hashes), STEP):
        part = hashes[at : at + STEP + WINDOW - 1]
        groups = _groups(part, GROUP)
        kept = np.flatnonzero(fingerprints(groups))
        kept = kept[_may_occur(bitmap, groups[kept])]
        if len(kept):
            around = np.unique(kept[:, None] - np.arange(WINDOW - GROUP + 1))
            around = around[(around >= 0) & (around <= len(part) - WINDOW) & (around < STEP)]
            around = around[_may_occur(bitmap, _groups(part, WINDOW)[around])]
            found += [(at + int(i), WINDOW) for i in around]
        for size in short:
            hits = np.flatnonzero(_may_occur(bitmap, _groups(part, size)[:STEP]))
            found += [(at + int(i), size) for i in hits]
    return found


def _benchmark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each benchmark text, with its words and the hashes it is found by."""
    for batch in batches:
        items, sizes, windows, marks = [], [], [], []
        for item, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
            text = text.lower()
            hashes, starts, ends = words_of(text)
            size = min(WINDOW, len(hashes))
            if not size:
                continue
            groups = _groups(hashes, GROUP)
            whole = _groups(hashes, size)
            words = [text[s:e] for s, e in zip(starts, ends)]
            for i, h in enumerate(whole):
                inner = groups[i : i + WINDOW - GROUP + 1] if size == WINDOW else groups[:0]
                items.append(item)
                sizes.append(size)
                windows.append(b" ".join(words[i : i + size]).decode())
                marks.append([int(_bits(x)) for x in ([inner.min(), h] if len(inner) else [h])])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(items, batch.schema.field(0).type),
                pa.array(sizes, pa.int32()),
                pa.array(windows, pa.string()),
                pa.array(marks, pa.list_(pa.int64())),
            ],
            ["item_id", "size", "window", "marks"],
        )


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The benchmark's hashes as a bitmap: its size is fixed, whatever the benchmark's."""
    mark = F.explode("marks").alias("mark")
    cells = (
        windows.select(mark)
        .groupBy(F.shiftright("mark", 3).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(mark & 7 as int))")).alias("bits"))
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), dtype=np.uint8)
    table = cells.toArrow()
    bitmap[table["cell"].to_numpy()] = table["bits"].to_numpy()
    return bitmap


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted (first, after) spans."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["after"] - F.greatest(seen["until"], span["first"]))
        return F.struct(
            F.greatest(seen["until"], span["after"]).alias("until"), (seen["n"] + new).alias("n")
        )

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items hit.

    Words are runs of digits, letters a-z (upper case folded) and non-ASCII characters.  A
    document is ``contaminated`` when hits make up at least a twentieth of its words.
    Null and empty texts have no words; repeated rows are documents of their own.
    Benchmark rows with a null text or no word are never found; an item with a null id
    counts as a hit but is not listed.  An empty benchmark leaves every document clean.

    Returns id, n_words, n_hit, n_items, items_sha256 (of the item ids in string order,
    joined by commas) and contaminated.
    """
    spark = documents.sparkSession
    windows = benchmark.select("item_id", "text").mapInArrow(
        _benchmark_rows,
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, size int, window string, marks array<long>",
    )
    short = [r[0] for r in windows.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    bitmap = spark.sparkContext.broadcast(_bitmap(windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits = [], []
            for text in utf8_values(batch.column(2)):
                text = text.lower()
                hashes, starts, ends = words_of(text)
                counts.append(len(hashes))
                hits.append(
                    [
                        {
                            "first": i,
                            "after": i + n,
                            "window": b" ".join(
                                text[s:e] for s, e in zip(starts[i : i + n], ends[i : i + n])
                            ).decode(),
                        }
                        for i, n in candidate_windows(hashes, bitmap.value, short)
                    ]
                )
            span = pa.struct([("first", pa.int32()), ("after", pa.int32()), ("window", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(span))],
                ["id", "row", "n_words", "hits"],
            )

    id_type = documents.schema[id_col].dataType.simpleString()
    scanned = documents.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text")
    ).mapInArrow(
        scan,
        f"id {id_type}, row long, n_words long, hits array<struct<first:int,after:int,window:string>>",
    )
    # a document without hits gets a key of its own, so that such rows spread evenly
    spans = scanned.select("id", "row", "n_words", F.explode_outer("hits").alias("hit")).select(
        "id",
        "row",
        "n_words",
        "hit.first",
        "hit.after",
        F.coalesce("hit.window", F.concat_ws(" ", F.lit(""), "id", "row")).alias("window"),
    )
    items = windows.groupBy("window").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    found = spans.join(items, "window", "left")
    hit = F.when(F.col("items").isNotNull(), F.struct("first", "after"))
    listed = F.array_sort(F.array_distinct(F.flatten(F.col("items"))))
    n_hit = _covered(F.array_sort("spans"))
    return (
        found.groupBy("id", "row", "n_words")
        .agg(F.collect_set(hit).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            F.col("id").alias(id_col),
            "n_words",
            n_hit.alias("n_hit"),
            F.size(listed).cast("long").alias("n_items"),
            F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )

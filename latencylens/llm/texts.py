"""Whole texts inside Arrow batches: read as bytes, walked in pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A text is handled in pieces of about this many bytes, so a very long one needs no
#: more memory than a short one.
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def utf8_values(column: pa.Array) -> Iterator[bytes]:
    """The values of a string column as UTF-8; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_lists(text: bytes, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text (runs without ASCII white space), in lists of bounded size."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + piece)
        end = gap.start() if gap else len(text)
        if words := text[at:end].split():
            yield words
        at = end


def gram_profile(text: bytes, fold: np.ndarray, size: int) -> np.ndarray:
    """Hashed counts of a text's three-byte grams, as a unit vector of ``size`` values.

    ``fold`` maps each byte to the symbol it counts as.  The text counts as standing
    between two spaces.  Square roots damp frequent grams.  An empty text gives zeros.
    ``size`` is a power of two.
    """
    counts = np.zeros(size, dtype=np.int64)
    if not text:
        return counts.astype(np.float32)
    data = np.frombuffer(b" %b " % text, dtype=np.uint8)
    for at in range(0, len(data) - 2, PIECE_BYTES):
        s = fold[data[at : at + PIECE_BYTES + 2]].astype(np.uint32)
        mixed = s[:-2] * np.uint32(0x9E3779B1) + s[1:-1] * np.uint32(0x85EBCA6B)
        mixed ^= s[2:] * np.uint32(0xC2B2AE35)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        counts += np.bincount(mixed >> np.uint32(33 - size.bit_length()), minlength=size)
    roots = np.sqrt(counts, dtype=np.float64).astype(np.float32)
    return roots / np.linalg.norm(roots)


def sample_features(
    texts: DataFrame, label: str, features: Callable[[pa.Array], np.ndarray]
) -> tuple[list, np.ndarray]:
    """Labels and feature rows of (``label``, text), brought to the driver.

    Texts are read whole inside the tasks; a row comes back as a few thousand numbers, so
    the caller bounds the memory by bounding the rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float32).tobytes() for row in features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], [label, "features"])

    kind = texts.schema[label].dataType.simpleString()
    table = texts.select(label, "text").mapInArrow(scan, f"{label} {kind}, features binary").toArrow()
    rows = [np.frombuffer(row, dtype=np.float32) for row in table["features"].to_pylist()]
    return table[label].to_pylist(), np.stack(rows) if rows else np.zeros((0, 1), dtype=np.float32)


def share_of_rows(share: Column | float, *key: Column) -> Column:
    """True for about ``share`` of the rows, always the same ones, chosen by a hash of ``key``.

    Rows with an equal key are chosen together, so it holds the text where ids may be missing.
    """
    return F.pmod(F.xxhash64(*key), F.lit(1 << 20)) < F.lit(float(1 << 20)) * share


def held_out(key: Column) -> Column:
    """True for the quarter of the rows that models are judged on and never learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))

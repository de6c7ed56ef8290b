"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from latencylens.llm.components import connected_components
from latencylens.llm.texts import utf8_values, word_lists
from latencylens.session import settle

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints are split into so many blocks; close pairs agree on all but ``max_bits``.
BLOCKS = 5
#: Members of one block value that are compared pair by pair; larger ones are linked
#: through midpoints, which needs no pairs.
BUCKET = 50
_SEED = 42
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are runs without white space, A-Z lower-cased.  A text of fewer words than a
    shingle is hashed whole; one without words has fingerprint 0.
    """
    votes, total, carry = np.zeros(2048, dtype=np.int64), 0, []
    for words in word_lists(text.lower()):
        words = carry + words
        carry = words[-(shingle - 1) :] if shingle > 1 else []
        if len(words) >= shingle:
            joined = b" ".join(words)
            ends = list(accumulate(map(len, words), lambda end, size: end + size + 1))
            starts = [0, *(end + 1 for end in ends)]
            hashed = [xxh64_digest(joined[s:e], _SEED) for s, e in zip(starts, ends[shingle - 1 :])]
            data = np.frombuffer(b"".join(hashed), dtype=np.uint8).reshape(-1, 8)
            votes += np.bincount((data + _COLUMN).ravel(), minlength=2048)
            total += len(hashed)
    if not total:
        return int.from_bytes(xxh64_digest(b" ".join(carry), _SEED)) if carry else 0
    ones = votes.reshape(8, 256) @ _BITS > total / 2
    return int.from_bytes(np.packbits(ones[:, ::-1]).tobytes())


_COLUMN = np.arange(0, 2048, 256)


def fingerprint(documents: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fingerprint) of every row; the unsigned value is kept in a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t, shingle) for t in utf8_values(batch.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {kind}, fingerprint long"
    )


def close_links(marks: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, bucket: int = BUCKET) -> DataFrame:
    """Edges (u, v) that connect all fingerprints at most ``max_bits`` apart.

    ``marks`` holds (node, fingerprint), each fingerprint once.  Of ``blocks`` blocks, two
    close fingerprints agree on ``blocks - max_bits`` at least, so every choice of that many
    is a key to join on; joined pairs are kept if their distance holds.

    A key that many fingerprints share would give pairs by the square.  There, two
    fingerprints at most ``max_bits`` (even) apart have a midpoint within half of it of
    both, and all that share a midpoint are close to each other: each is linked to the
    smallest node at each of its midpoints.  That finds the same components.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    bounds = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    keys = [signed(sum(choice)) for choice in combinations(masks, blocks - max_bits)]
    keyed = marks.select(
        "node",
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(k)).alias("value")) for i, k in enumerate(keys)])).alias("key"),
    ).select("node", "fingerprint", "key.block", "key.value")
    shared = keyed.groupBy("block", "value").agg(F.count("*").alias("members")).where("members > 1")
    shared = settle(keyed.join(shared, ["block", "value"]))

    few = shared.where(F.col("members") <= bucket)
    other = few.select("block", "value", F.col("node").alias("v"), F.col("fingerprint").alias("other"))
    pairs = (
        few.join(other, ["block", "value"])
        .where(F.col("v") < F.col("node"))
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
        .select(F.col("node").alias("u"), "v")
    )

    flips = [signed(sum(1 << b for b in bits)) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    many = shared.where(F.col("members") > bucket).select("node", "fingerprint").distinct()
    middles = many.select("node", F.explode(F.transform(F.lit(flips), lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("middle"))
    least = middles.groupBy("middle").agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1")
    stars = middles.join(least, "middle").where(F.col("v") < F.col("node")).select(F.col("node").alias("u"), "v")
    return pairs.union(stars).distinct()


def group_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: its fingerprint and the smallest id of its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and groups
    are everything reachable over links.  Null, empty and blank texts have fingerprint 0
    and are linked like any other.  A row with a null id gets its group's smallest id; it
    never names a group, unless all ids of the group are null.  An empty table gives none.

    Returns id, fingerprint (16 hexadecimal digits) and component_id.
    """
    marked = settle(fingerprint(documents, id_col, text_col, shingle))
    nodes = settle(marked.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("least")))
    groups = connected_components(close_links(nodes.select("node", F.col("node").alias("fingerprint")), max_bits))
    nodes = settle(nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(names, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return marked.join(nodes, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )

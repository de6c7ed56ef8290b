"""Near-duplicate documents by their shared word pairs: circulant MinHash, then exact checks.

A document is the set of its word pairs.  Two permutations give a signature: the first deals
the pairs over positions, the second, shifted circularly by one more place for each
coordinate, numbers the positions; a coordinate is the smallest number found.  Coordinates
are banded, documents that share a band are compared on their full sets, and groups are all
that can be reached over links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from latencylens.llm.components import connected_components
from latencylens.llm.joins import small_side
from latencylens.llm.texts import utf8_values, word_lists
from latencylens.session import fresh_dir, settle

#: Share of all word pairs of two documents that both must hold, in percent.
PERCENT = 80
#: A linked pair of documents shares none of the bands in 7 cases of a million at most.
BANDS, ROWS = 30, 5
#: Members of a band value that are compared pair by pair; larger ones go by their rare pairs.
BUCKET = 50
#: Positions whose coordinates are taken at once.
BLOCK = 512

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word pairs, or of its only word.

    Words are runs without white space, A-Z lower-cased.
    """
    found, last = [], np.zeros(0, dtype=np.uint64)
    for words in word_lists(text.lower()):
        hashes = np.concatenate([last, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))])
        pairs = hashes[:-1] * _ODD + hashes[1:]
        pairs ^= pairs >> np.uint64(32)
        found.append(np.unique(pairs * _ODD))
        last = hashes[-1:]
    if len(found) == 1:
        return found[0] if len(found[0]) else last
    return np.unique(np.concatenate(found)) if found else last


def _permute(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set.

    The first permutation's part is played by the set's hashes, cut to 32-bit positions.
    """
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(places), BLOCK):
        np.minimum(least, _permute(places[at : at + BLOCK] + _SHIFTS).min(axis=1), out=least)
    return least


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One number per band of a set's signature, different ones for equal values of two bands."""
    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
    mixed = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        mixed = (mixed + column) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _mark(documents: DataFrame) -> DataFrame:
    """(id, text_hash, n_shingles, high, low, bands): ``high`` and ``low`` name the set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in utf8_values(batch.column(2)):
                found = shingle_set(text)
                sizes.append(len(found))
                names.append(np.frombuffer(xxh3_128_digest(found.tobytes()), dtype=np.int64))
                bands.append(_bands(found) if len(found) else None)
            high, low = np.array(names, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(high), pa.array(low), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "text_hash", "n_shingles", "high", "low", "bands"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        scan, f"id {kind}, text_hash long, n_shingles long, high long, low long, bands array<long>"
    )


def _sets(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) for nodes (node, text_hash), read again from one text of each.

    Written once in the shared folder: several checks read it.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text).tobytes() for text in utf8_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    texts = documents.select(F.xxhash64("text").alias("text_hash"), "text").join(small_side(nodes), "text_hash")
    folder = fresh_dir(documents.sparkSession, "shingle-sets")
    texts.groupBy("node").agg(F.any_value("text").alias("text")).mapInArrow(scan, "node long, shingles binary").write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (u, v) whose full sets share at least ``percent`` of all that they hold."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    other = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    return pairs.join(one, "u").join(other, "v").select("u", "v", "a", "b").mapInArrow(scan, "u long, v long")


def _rare_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (u, v) among ``members`` (node, size, component) of different components.

    Of two similar sets, each lacks only a few of the other's word pairs, so the first few of
    either, rarest first, have one in common.  Many documents that are alike but not enough
    differ in their rarest pairs and give no candidates.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), dtype=np.int64) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    listed = sets.join(members, "node").select("node", "shingles").mapInArrow(scan, "node long, shingles array<long>")
    each = listed.select("node", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often"))
    rare = each.join(often, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("rare"))
    few = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    first = F.posexplode(F.slice("rare", F.lit(1), few.cast("int"))).alias("place", "r")
    looked = rare.join(members, "node").select("node", "size", "component", first)
    looked = looked.select("node", "size", "component", "place", F.col("r.shingle").alias("shingle"), F.lit(False).alias("done"))
    return _across(looked, "shingle", percent)


def _across(members: DataFrame, key: str, percent: int) -> DataFrame:
    """Pairs (u, v) with the same key, of different components and similar size.

    One of the two is always outside the key's largest component, so that only those are
    joined with all.  Members have a ``place``, where the key stands in their sorted sets: what
    is left of either set from there on must be enough to be similar.  Pairs whose members are
    both ``done`` are left out.
    """
    counts = members.groupBy(key, "component").agg(F.count("*").alias("n"))
    main = counts.groupBy(key).agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    open_ = members.join(main.where("parts > 1"), key)
    columns = ("node", "size", "component", "place", "done")
    one = open_.where("component != main").select(key, *(F.col(c).alias(f"{c}_u") for c in columns))
    other = open_.select(key, *(F.col(c).alias(f"{c}_v") for c in columns))
    both = (F.col("size_u") + F.col("size_v")) * percent
    enough = [(100 + percent) * (F.col(f"size_{side}") - F.col(f"place_{side}")) >= both for side in "uv"]
    pairs = one.join(other, key).where("component_u != component_v and not (done_u and done_v)")
    return pairs.where(enough[0] & enough[1]).select(F.greatest("node_u", "node_v").alias("u"), F.least("node_u", "node_v").alias("v")).distinct()


def connect_sets(nodes: DataFrame, sets: DataFrame, percent: int = PERCENT, bucket: int = BUCKET) -> DataFrame:
    """The (node, component) of all nodes that are linked with another by confirmed links.

    ``nodes`` holds (node, size, band, members), a row for each band value that several nodes
    share, and how many do.  First every node is compared only with one node of each band
    value, the one that shares most bands with others: edited copies are closer to it than to
    each other, so it joins them without writing out their pairs.  What remains are nodes that
    share a band value but are not connected yet; those are all compared, in small groups
    pair by pair, in larger ones by their rarest word pairs.
    """
    ranked = nodes.withColumn("central", F.sum("members").over(Window.partitionBy("node")))
    hubs = ranked.groupBy("band").agg(F.max_by(F.struct("node", "size"), F.struct("central", "node")).alias("hub"))
    near = nodes.join(hubs, "band").select(F.col("node").alias("u"), "size", F.col("hub.node").alias("v"), F.col("hub.size").alias("n"))
    near = near.where((F.col("u") != F.col("v")) & (100 * F.least("size", "n") >= percent * F.greatest("size", "n")))
    groups = small_side(connected_components(confirm(near.select("u", "v").distinct(), sets, percent)))

    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = named.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_ = settle(named.join(spread.select("band"), "band").withColumn("place", F.lit(0)))
    many = small_side(open_.where(F.col("members") > bucket).select("node", "size", "component").distinct())
    few = open_.where(F.col("members") <= bucket).join(many.select("node", F.lit(True).alias("done")), "node", "left")
    pairs = _across(few.fillna(False, ["done"]), "band", percent)
    if not many.isEmpty():
        pairs = pairs.union(_rare_pairs(many, sets, percent)).distinct()
    known = open_.select("node", "component").distinct()
    links = confirm(pairs, sets, percent).join(known.toDF("u", "a"), "u").join(known.toDF("v", "b"), "v")
    joined = small_side(connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("least"))
    alone = joined.select("component").join(groups.select("component").distinct(), "component", "left_anti")
    members = groups.union(alone.select(F.col("component").alias("node"), "component"))
    return members.join(joined, "component", "left").select("node", F.coalesce("least", "component").alias("component"))


def group_similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: its number of distinct word pairs and the smallest id of its group.

    Documents are linked if they share at least ``percent`` of all word pairs that either has.
    A text of one word has that word as its only pair.  Null, empty and blank texts have none
    and are linked with nothing.  Rows with equal pairs are compared once, so copies cost
    nothing.  A row with a null id gets its group's smallest id and is kept only if the group
    has no id at all.  An empty table gives none.

    Returns id, n_shingles, component_id and kept, which is true where both ids are equal.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = settle(_mark(texts))
    named = marked.where("n_shingles > 0").groupBy("high", "low")
    least = [F.min("id").alias("least"), F.min("text_hash").alias("text_hash"), F.min("n_shingles").alias("size"), F.min("bands").alias("bands")]
    nodes = settle(named.agg(*least).withColumn("node", F.monotonically_increasing_id()))
    banded = nodes.select("node", "size", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    banded = settle(banded.join(shared, "band"))
    sets = _sets(texts, banded.select("node").distinct().join(nodes, "node").select("node", "text_hash"))

    groups = nodes.join(connect_sets(banded, sets, percent), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = small_side(groups.join(names, "component").select("high", "low", "component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        marked.join(groups, ["high", "low"], "left")
        .select("id", "n_shingles", component.alias("component_id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )

"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
#: Vectors of one tree, and queries that search a tree together.
SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
LEAF_ROWS = 128
#: Bounds are stretched by this factor before a branch is skipped; 1 is exact search.
RELAXATION = 1.25


@dataclass
class Node:
    """A vantage point with the vectors nearer to it and those farther, or a leaf.

    Each side has the smallest and largest distance of its vectors to the point.
    """

    rows: np.ndarray | None = None
    point: int = 0
    sides: tuple[tuple[float, float, Node], ...] = ()


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision; equal vectors give equal values."""
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def build_tree(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Node:
    """A tree over ``vectors[rows]``; halves are cut by rank, so equal vectors cannot unbalance it."""
    if len(rows) <= leaf_rows:
        return Node(rows=rows)
    point = int(rows[len(rows) // 2])
    away = distances(vectors[rows], vectors[point])
    order = np.argsort(away, kind="stable")
    half = len(rows) // 2
    sides = [
        (float(away[part[0]]), float(away[part[-1]]), build_tree(vectors, rows[part], leaf_rows))
        for part in (order[:half], order[half:])
    ]
    return Node(point=point, sides=tuple(sides))


def search_tree(
    root: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: object, count: int, relaxation: float
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, distances) of the ``count`` nearest vectors, except those with the id ``own``.

    A branch is skipped if the triangle inequality puts all of it farther than the worst
    neighbour so far, after its lower bound is multiplied by ``relaxation``.
    """
    best, near = ids[:0], np.zeros(0)
    stack = [(0.0, root)]
    while stack:
        bound, node = stack.pop()
        if len(near) == count and bound * relaxation > near[-1] * (1 + 1e-12):
            continue
        if node.rows is not None:
            rows = node.rows[ids[node.rows] != own]
            away = distances(vectors[rows], query)
            if len(near) == count:
                close = away <= near[-1]
                rows, away = rows[close], away[close]
            if len(rows):
                best, near = np.concatenate([best, ids[rows]]), np.concatenate([near, away])
                order = np.lexsort((best, near))[:count]
                best, near = best[order], near[order]
            continue
        away = float(distances(vectors[node.point : node.point + 1], query)[0])
        bounds = [(max(bound, low - away, away - high), side) for low, high, side in node.sides]
        stack += sorted(bounds, key=lambda x: -x[0])  # the nearer side is searched first
    return best, near


def _usable(vector: Column) -> Column:
    """Every component is a finite number and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = NEIGHBOURS,
    relaxation: float = RELAXATION,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each row of ``queries``.

    Vectors are spread over shards by a hash of their id, and every block of queries
    searches every shard; the best of all shards are merged.  Neither side is gathered in
    one task, and copies of a vector spread like all others.

    A query's own id is no neighbour of it.  Null, zero and non-finite vectors take no part,
    and only vectors of one length are compared.  Equal distances go by the smaller id.  A
    query with fewer candidates gets them all; without any, or on empty tables, it has no
    row.  Repeated candidate rows are listed each; a repeated query row counts once.

    Returns query_id, rank (from 1), the neighbour's id, and score (Euclidean distance).
    """
    kind = vectors.schema[id_col].dataType.simpleString()

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        rows = rows.select(F.col(id_col).alias("id"), vector.alias("vector"))
        return rows.where(_usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("size", F.size("vector"))

    base, asked = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))

    def spread(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        part = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return rows.select("size", part.alias(own), every.alias(other), "id", "vector").groupBy("size", "shard", "block")

    def search(near: pa.Table, far: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if near.num_rows and far.num_rows:
            ids, data = _matrix(far)
            tree = build_tree(data, np.arange(len(ids)))
            for own, query in dict(zip(*_matrix(near))).items():
                best, away = search_tree(tree, data, ids, query, own, count, relaxation)
                found["query_id"] += [own] * len(best)
                found["id"] += best.tolist()
                found["score"] += away.tolist()
        id_type = far.schema.field("id").type
        return pa.table({k: pa.array(v, pa.float64() if k == "score" else id_type) for k, v in found.items()})

    found = (
        spread(asked, "block", blocks, "shard", shards)
        .cogroup(spread(base, "shard", shards, "block", blocks))
        .applyInArrow(search, f"query_id {kind}, id {kind}, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, in the order of the ids so that trees do not depend on the shuffle."""
    ids = table["id"].to_numpy()
    data = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], data.reshape(len(ids), -1)[order]

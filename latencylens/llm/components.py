"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latencylens.llm.joins import fit_tasks, may_broadcast
from latencylens.session import settle


def _stars(links: DataFrame, size: int) -> DataFrame:
    """Each node with its neighbours ``v`` and the smallest node around it, ``least``.

    The minimum is a partial aggregate joined back, so a node with very many neighbours
    is never gathered in one task.
    """
    least = fit_tasks(links.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), size)
    return links.join(may_broadcast(least, size), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach, for the undirected ``edges`` (u, v).

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest node around it, then its smaller ones.  The number of rounds grows with
    the logarithm of the longest chain.  Returns (node, component) for every node that has
    an edge to another; loops and edges with a null end are ignored.
    """
    links = settle(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    size = 2 * links.count()
    links = fit_tasks(links, size)
    state = None
    while True:
        both = links.union(links.select("v", "u")).toDF("u", "v")
        large = _stars(both, size).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
        stars = _stars(fit_tasks(large.distinct(), size), size)
        small = (
            stars.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(stars.select("u", "least"))
            .where(F.col("u") != F.col("v"))
            .distinct()
        )
        links = settle(fit_tasks(small, size))
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            break
        state = seen
    member = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return member.union(links.select("v", "v").distinct())

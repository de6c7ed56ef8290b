"""Allow or block web addresses: by rules, and elsewhere by the links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latencylens.llm.joins import fit_tasks, may_broadcast
from latencylens.session import settle

#: (verdict, host and start of the path).
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Share of a host's rank that it passes on over links.
DAMPING = 0.85
#: Ranks are final when none grows by more than this share of itself between two writes.
TOLERANCE = 1e-4
#: Rounds after which the ranks are written and the plan starts anew.
SETTLE_ROUNDS = 4
#: A host is blocked if distrust is more than this share of its trust and distrust.
MAX_DISTRUST = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    rule = verdict = None
    for decision, text in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    return (F.lit(None).cast("string"), F.lit(None).cast("string")) if rule is None else (rule, verdict)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(from_url, to_url) for every link of a page that names a host."""
    links = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), 1)).alias("to_url")
    full = F.when(F.col("to_url").startswith("//"), F.concat(F.lit("http:"), "to_url")).otherwise(F.col("to_url"))
    return pages.select(F.col(url_col).alias("from_url"), links).select("from_url", full.alias("to_url"))


def spread_ranks(seeds: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of both kinds of seeds, (kind, host, rank).

    ``seeds`` has (kind, host, seed), summing to 1 per kind, and ``edges`` has (kind, host,
    next, share), where a host's shares sum to 1.  Rank that reaches a host without links
    ends there.

    Ranks only grow, and a host that is reached for the first time grows by all it has, so
    the rounds go on until every host within reach of a seed has its rank.
    """
    start = settle(seeds.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("rank")))
    edges = settle(edges)
    size = edges.count() + start.count()
    start, edges = fit_tasks(start, size), fit_tasks(edges, size)
    last, growth = start, 1.0
    while growth > tolerance:
        ranks = last
        for _ in range(SETTLE_ROUNDS):
            moved = edges.join(may_broadcast(ranks, size), ["kind", "host"]).select(
                "kind", F.col("next").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank")
            )
            ranks = fit_tasks(moved.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), size)
        before = last.select("kind", "host", F.col("rank").alias("before"))
        ranks = settle(ranks.join(may_broadcast(before, size), ["kind", "host"], "left"))
        growth = ranks.agg(F.max(F.when(F.col("rank") > 0, 1 - F.coalesce("before", F.lit(0.0)) / F.col("rank")))).first()[0] or 0.0
        last = ranks.drop("before")
    return last


def judge_urls(
    pages: DataFrame,
    links: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: tuple[tuple[str, str], ...] = RULES,
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Allow or block every page, one row per row of ``pages``.

    The longest fitting rule decides.  Other pages are judged by their host: trust starts at
    hosts with allowed pages and follows links (``links`` holds from_url and to_url),
    distrust starts at hosts with blocked pages and follows links backwards, to those that
    link there.  A host is blocked if its distrust outweighs its trust; one that neither
    reaches is allowed.  Links within a host and to or from no host do not count.

    A null address, and one without ``://``, has an empty host and path.  Repeated rows are
    judged alike; without links only a host's own pages speak for or against it.

    Returns id, host, path, rule and verdict.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    named = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = named.select("id", "host", "path", rule.alias("rule"), verdict.alias("by_rule"))

    decided = judged.where("by_rule is not null and host != ''").groupBy(F.col("by_rule").alias("kind"), "host")
    decided = settle(decided.agg(F.count("*").alias("pages")))
    totals = decided.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = decided.join(totals, "kind").select("kind", "host", (F.col("pages") / F.col("total")).alias("seed"))

    pairs = links.select(url_host(F.col("from_url")).alias("a"), url_host(F.col("to_url")).alias("b"))
    pairs = pairs.where("a != b and a != '' and b != ''").groupBy("a", "b").agg(F.count("*").alias("n"))
    ways = F.inline(
        F.array(
            F.struct(F.lit("allow").alias("kind"), F.col("a").alias("host"), F.col("b").alias("next")),
            F.struct(F.lit("block").alias("kind"), F.col("b").alias("host"), F.col("a").alias("next")),
        )
    )
    ways = settle(pairs.select("n", ways))
    out = ways.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    edges = ways.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("all")).alias("share"))

    ranks = spread_ranks(seeds, edges).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("allow", "block")]
    )
    blocked = ranks.select("host", (F.col("block") > max_distrust * (F.col("allow") + F.col("block"))).alias("distrusted"))
    by_host = F.when(F.col("distrusted"), "block").otherwise("allow")
    return judged.join(blocked, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict")
    )

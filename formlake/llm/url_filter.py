"""URL filtering by rules, and by trust that spreads over the link graph."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.sources.staging import stage

#: Rules as (domain and path, verdict).
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Share of a host's score that it passes on, and the total change that ends the walk.
DAMPING, TOLERANCE = 0.7, 1e-3
#: A host is blocked when its distrust reaches this and exceeds its trust.
BLOCK_AT = 0.05
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """Struct ``(size, rule, verdict)`` of the longest fitting rule, or NULL. A
    rule fits its domain and all subdomains where the path starts with its own."""
    fits = []
    for rule, verdict in rules:
        domain, slash, rest = rule.partition("/")
        own = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(own & path.startswith(slash + rest),
                           F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``src, dst, n`` (links in all pages).
    Relative links stay on their host and say nothing about others."""
    links = F.filter(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), F.lit(1)), lambda x: x.rlike("(?i)^(https?:)?//"))
    found = pages.select(url_host(F.col(url_col)).alias("src"), F.explode(links).alias("link"))
    dst = url_host(F.regexp_replace("link", "^//", "http://"))
    return found.select("src", dst.alias("dst")).where("src != '' AND dst != '' AND src != dst") \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of ``trust`` along links and of ``distrust``
    against them, in one walk: ``host, trust, distrust``.

    A blocked host deals its distrust out among all that link to it, so each of
    many gets little. ``distrust`` is therefore at least the share of a host's
    own links that lead to blocked hosts, damped by each step, which doesn't
    depend on how many others link there.

    ``seeds`` has ``host, trust, distrust`` from 0 to 1. Trust flows from a
    host to those it links to; distrust flows back to hosts that link to a
    blocked one. The walk ends when all that a step adds, over all hosts
    together, is at most ``tolerance``: small additions to many hosts can meet
    again in one. The number of steps grows with the logarithm of the number of
    hosts, as every step shrinks what can be added by ``damping``.
    """
    arcs = links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "n") \
        .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "n"))
    total = arcs.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    arcs = stage(arcs.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("part")), "arcs")
    arcs = arcs.unionByName(arcs.where("kind = 'trust'").select(F.lit("company").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "part"))
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust", F.lit("company"), "distrust")).alias("kind", "score")) \
        .where("score > 0").select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    start = stage(start, "host-seeds")
    scores, change = start, 1.0
    # What a step adds is all that is new: it is what the last addition passes on.
    added = start
    while change > tolerance:
        added = stage(added.join(arcs, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
                      .agg((F.sum(F.col("score") * F.col("part")) * damping).alias("score")), "host-scores")
        change = added.agg(F.sum("score")).first()[0] or 0.0
        scores = stage(scores.unionByName(added).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
    return scores.groupBy("host").agg(*(
        F.coalesce(F.max(F.when(F.col("kind").isin(kinds), F.col("score"))), F.lit(0.0)).alias(kinds[0])
        for kinds in (["trust"], ["distrust", "company"])))


def filter_urls(pages: DataFrame, rules: tuple = RULES, block_at: float = BLOCK_AT,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Judge every page's URL: by the longest rule that fits, else by its host.

    Hosts start with the share of their pages that rules allow (trust) or block
    (distrust), which then spreads over the links. A page without a rule is
    blocked where its host's distrust is at least ``block_at`` and greater than
    its trust. Pages are counted per host before any shuffle, and only ids and
    URL parts are joined with the scores.

    One row per input row: ``page_id, host, path, rule, verdict, trust,
    distrust``. A NULL URL or one without ``://`` has an empty host and path,
    no rule, and is allowed.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = stage(pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
                   .withColumn("found", match_rule(F.col("host"), F.col("path"), rules)), "urls")
    share = {k: F.avg((F.coalesce(F.col("found.verdict"), F.lit("")) == v).cast("double")).alias(k)
             for k, v in (("trust", "allow"), ("distrust", "block"))}
    seeds = judged.where("host != ''").groupBy("host").agg(*share.values())
    scores = spread(host_links(pages, url_col, html_col), seeds)
    rows = judged.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") >= block_at) & (F.col("distrust") > F.col("trust"))
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")

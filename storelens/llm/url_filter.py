"""URL rules, and verdicts for the hosts that no rule covers from the links between hosts.

Trust flows from trusted hosts along their links; distrust flows from blocked hosts back to whoever
links to them, in proportion to the share of a host's links that lead there. Both are personalised
PageRank, worked out over host edges in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import free_name
from storelens.session import checkpoint_root

DAMPING = 0.85
MAX_STEPS = 30
TOLERANCE = 1e-4
#: A host is blocked if distrust is at least this, and more than its trust. Of a host that links to nothing
#: but seeds, distrust is 0.13 or more, so about two fifths of a host's links must lead to seeds.
MIN_DISTRUST = 0.05
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Block or allow a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _covers(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Struct (name, verdict) of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r.name))
    fits = [F.when(_covers(r, host, path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
            for r in longest_first]
    return F.coalesce(*fits)


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, links): how often the pages of one host link to another."""
    target = F.explode(F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_LINK), 1))
    links = pages.select(host_of(F.col(url)).alias("source"), target.alias("target")).withColumn("target", F.lower("target"))
    return links.where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def shares(links: DataFrame) -> DataFrame:
    """(source, target, share): the share of all links of the source that lead to the target."""
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    return links.join(out, "source").select("source", "target", (F.col("links") / F.col("all")).alias("share"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, score): personalised PageRank along (source, target, share) from the hosts in ``seeds``.

    Every seed starts with 1. Stops when no score moves by more than TOLERANCE, or after MAX_STEPS.
    """
    checkpoint_root(edges.sparkSession)
    start = seeds.select("host", F.lit(1 - DAMPING).alias("score")).checkpoint()
    score = seeds.select("host", F.lit(1.0).alias("score"))
    for _ in range(MAX_STEPS if not edges.isEmpty() else 0):
        flow = edges.join(score, edges["source"] == score["host"]).select(
            F.col("target").alias("host"), (DAMPING * F.col("share") * F.col("score")).alias("score"))
        new = start.union(flow).groupBy("host").agg(F.sum("score").alias("score")).checkpoint()
        change = new.withColumnRenamed("score", "new").join(score, "host", "full").agg(
            F.max(F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("score", F.lit(0.0))))).first()[0]
        score = new
        if (change or 0) <= TOLERANCE:
            break
    return score


def judge(pages: DataFrame, url: str = "url", html: str = "html", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (name, or null) and ``verdict`` (``allow`` or ``block``) to every page.

    The longest fitting rule decides. Where none fits, the host is blocked if more distrust than trust
    reaches it. Blocked seeds are the hosts that a rule blocks as a whole, trusted seeds the other hosts
    that a rule allows in part. URLs without a host are allowed. Columns with these names are replaced.
    """
    host, path = F.col("host"), F.col("path")
    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = judged.withColumn("rule", matching_rule(host, path, rules))
    edges = host_links(pages, url, html)
    ends = edges.select(F.explode(F.array("source", "target")).alias("host"))
    hosts = judged.select("host").where("host != ''").union(ends).distinct()
    whole = matching_rule(host, F.lit("/"), rules)["verdict"]
    allowed = [_covers(r._replace(path=""), host, path) for r in rules if r.verdict == "allow"]
    hosts = hosts.withColumns({"path": F.lit(""), "whole": F.coalesce(whole, F.lit(""))})
    blocked = hosts.where("whole = 'block'")
    trusted = hosts.where("whole != 'block'").where(F.array_contains(F.array(F.lit(False), *allowed), True))
    checkpoint_root(pages.sparkSession)
    forth = shares(edges).checkpoint()
    back = forth.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    trust = spread(forth, trusted).withColumnRenamed("score", "_trust")
    distrust = spread(back, blocked).withColumnRenamed("score", "_distrust")
    bad = distrust.join(trust, "host", "left").where(
        (F.col("_distrust") >= MIN_DISTRUST) & (F.col("_distrust") > F.coalesce("_trust", F.lit(0.0))))
    found = free_name(judged, "host_verdict")
    judged = judged.join(bad.select("host", F.lit("block").alias(found)), "host", "left")
    verdict = F.coalesce(F.col("rule.verdict"), F.col(found), F.lit("allow"))
    return judged.withColumns({"verdict": verdict, "rule": F.col("rule.name")}).drop(found)

"""Allowing and blocking pages by URL rules and by what their hosts link to.

Rules decide where they fit.  For other pages trust spreads along links from the hosts
that rules allow, and distrust spreads against the links from the hosts that rules block:
whoever links to a bad host is suspect.  Both are personalised PageRank over the links
between hosts.  A host that gathers more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.storage import stored

DAMPING = 0.85
#: Ranks are settled when a round changes them by less than this in sum.
TOLERANCE = 1e-6
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ANCHOR = r"(?i)<a\s[^>]*"
_LINK = r"""(?i)\bhref\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """Fits pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _first_fit(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, value(rule)).otherwise(out)
    return out


def host_ranks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` of every host that either reaches.

    ``links`` has ``(source, target, n)`` per pair of hosts, ``seeds`` the columns
    ``(host, kind)`` with kind ``trust`` or ``distrust``.  Each kind starts with one unit
    spread evenly over its seeds and moves on until ranks are settled and no more hosts
    are reached.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "n").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "n")
    )
    totals = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    edges = stored(both.join(totals, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("total")).alias("share")), "host_links")
    sizes = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("size"))
    start = stored(seeds.join(F.broadcast(sizes), "kind").select("kind", "host", (1 / F.col("size")).alias("rank")), "host_ranks")
    ranks = start
    moving = not edges.isEmpty()
    while moving:
        moved = edges.join(ranks, ["kind", "host"]).select("kind", F.col("next").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        back = start.select("kind", "host", ((1 - DAMPING) * F.col("rank")).alias("rank"))
        now = moved.unionAll(back).withColumn("before", F.lit(0.0)).unionAll(ranks.select("kind", "host", F.lit(0.0), F.col("rank")))
        now = stored(now.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), "host_ranks")
        change, reached = now.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.count_if((F.col("before") == 0) & (F.col("rank") > 0))).first()
        moving = (change or 0) >= TOLERANCE or reached > 0
        ranks = now.drop("before")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` per row of ``pages``.

    The longest rule that fits decides, and ``rule`` names it.  Otherwise the page's host
    is blocked if distrust outweighs trust by the links of all pages, and allowed if not,
    as are hosts that no link ties to a rule.  Relative links stay on their host and don't
    count.  Meant for up to a few hundred rules.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    judged = parsed.select(
        "id",
        "host",
        "path",
        _first_fit(rules, F.col("host"), F.col("path"), lambda r: r.host + r.path).alias("rule"),
        _first_fit(rules, F.col("host"), F.col("path"), lambda r: r.verdict).alias("ruled"),
    )
    # A host is a seed if rules give all its pages one verdict; rules for some of its paths don't judge it.
    hosts = judged.where("host != ''").groupBy("host").agg(
        F.min("ruled").alias("low"), F.max("ruled").alias("high"), F.count("ruled").alias("ruled"), F.count(F.lit(1)).alias("all")
    )
    seeds = hosts.where("low = high and ruled = all").select("host", F.when(F.col("low") == "allow", "trust").otherwise("distrust").alias("kind"))
    targets = F.transform(F.regexp_extract_all("html", F.lit(_ANCHOR), F.lit(0)), lambda a: F.regexp_extract(a, _LINK, 1))
    links = parsed.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.select("source", F.translate("target", _UPPER, _LOWER).alias("target")).where("source != target and source != '' and target != ''")
    ranks = host_ranks(links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")), seeds)
    suspects = stored(ranks.where("distrust > trust").select(F.col("host").alias("suspect")), "suspect_hosts")
    method = F.when(F.col("suspect").isNotNull(), "block").otherwise("allow")
    return judged.join(suspects, F.col("host") == F.col("suspect"), "left").select(
        "id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict")
    )

"""Allowing and blocking web pages by rules and by their hosts' neighbourhood.

Rules decide the pages they fit.  Every other page follows its host, which is
ranked in the graph of links between hosts: trust flows from hosts with allowed
pages along their links, distrust flows from hosts with blocked pages back to
those that link to them.  Both are personalised PageRanks.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored
from roadwatch.sources.tables import read_table

DAMPING = 0.85
ITERATIONS_PER_WRITE = 4
# Ranks are final once all hosts' ranks together change by less than this between two writes; each kind sums to one.
TOLERANCE = 1e-9
# A host is blocked where its distrust exceeds this multiple of its trust.
MAX_DISTRUST = 1.0
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: F.Column) -> F.Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: F.Column) -> F.Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: tuple[Rule, ...]) -> F.Column:
    """The longest rule for ``host`` and ``path`` as a struct (rule, verdict); null if none fits."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path))
        choice = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their number: source, target, links.  Every host links to itself at least once."""
    found = (pages.select("host", F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))).alias("link")))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    links = found.select(F.col("host").alias("source"),
                         F.when(absolute.contains("://"), url_host(absolute)).otherwise(F.col("host")).alias("target"))
    own = pages.select(F.col("host").alias("source"), F.col("host").alias("target")).distinct()
    return links.unionAll(own).groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def host_ranks(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host: host, trust, distrust.

    ``pages`` has host and verdict, null where no rule decides.  Each kind of
    rank sums to one over all hosts, or is zero without a seed.
    """
    allowed, blocked = (F.count(F.when(F.col("verdict") == v, 1)) for v in ("allow", "block"))
    counts = pages.groupBy("host").agg(allowed.alias("allowed"), blocked.alias("blocked"))
    hosts = (counts.join(links.select(F.col("target").alias("host")).distinct(), "host", "full").na.fill(0))
    totals = hosts.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
    seeds = stored(hosts.crossJoin(F.broadcast(totals))  # one row
                   .select("host", (F.col("allowed") / F.greatest("all_allowed", F.lit(1))).alias("trust_seed"),
                           (F.col("blocked") / F.greatest("all_blocked", F.lit(1))).alias("distrust_seed")), "host-seeds")
    given = F.col("links") / F.sum("links").over(Window.partitionBy("source"))
    received = F.col("links") / F.sum("links").over(Window.partitionBy("target"))
    flows = stored(links.select("source", "target", given.alias("given"), received.alias("received"))
                   .select(F.explode(F.array(
                       F.struct(F.col("source").alias("host"), F.col("target").alias("to"), F.col("given").alias("trust_share"), F.lit(0.0).alias("distrust_share")),
                       F.struct(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("trust_share"), F.col("received").alias("distrust_share")))).alias("f"))
                   .select("f.*").groupBy("host", "to").agg(F.sum("trust_share").alias("trust_share"), F.sum("distrust_share").alias("distrust_share")), "host-flows")
    ranks = seeds.select("host", F.col("trust_seed").alias("trust"), F.col("distrust_seed").alias("distrust"))
    while True:
        before = ranks.toDF("host", "old_trust", "old_distrust")
        for _ in range(ITERATIONS_PER_WRITE):
            moved = (ranks.join(flows, "host").groupBy(F.col("to").alias("host"))
                     .agg(F.sum(F.col("trust") * F.col("trust_share")).alias("trust"), F.sum(F.col("distrust") * F.col("distrust_share")).alias("distrust")))
            ranks = (seeds.join(moved, "host", "left")
                     .select("host", *((F.lit(1 - DAMPING) * F.col(f"{kind}_seed") + F.lit(DAMPING) * F.coalesce(kind, F.lit(0.0))).alias(kind)
                                       for kind in ("trust", "distrust"))))
        ranks = stored(ranks, "host-ranks")
        change = ranks.join(before, "host").agg(F.sum(F.abs(F.col("trust") - F.col("old_trust")) + F.abs(F.col("distrust") - F.col("old_distrust")))).first()[0]
        if change is None or change < TOLERANCE:
            return ranks


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block).

    Of the rules that fit a page the longest decides.  Without one, a page is
    blocked if its host is more distrusted than trusted.  Null urls and urls
    without ``://`` have an empty host, which is a host like any other; null
    html has no links; repeated rows are judged and counted each.
    """
    placed = (pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("fit", fitting_rule(rules)))
    judged = placed.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict"))
    blocked_hosts = (host_ranks(judged, stored(host_links(placed), "host-links"))
                     .select("host", (F.col("distrust") > MAX_DISTRUST * F.col("trust")).alias("distrusted")))
    return (judged.join(blocked_hosts, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("distrusted"), "block").otherwise("allow")).alias("verdict")))


def judge_stored_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all stored web pages."""
    return judge_pages(read_table(spark, tables_dir, "pages"))

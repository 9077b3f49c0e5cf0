"""Judge pages by URL rules, and hosts that no rule names by whom they link to and who links to them.

Trust starts at hosts whose pages rules allow and follows links (personalised PageRank); distrust starts
at hosts that rules block and follows links backwards, to those who link there. Ranks live in tables of
hosts and host edges, so no task needs the graph. Everything runs on built-in SQL functions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path

#: Share of a host's rank that moves on along its links.
DAMPING = 0.85
#: Ranks are settled when none moves by more than this; a host needs more distrust than it to be blocked.
TOLERANCE = 1e-4
MOST_STEPS = 50


@dataclass(frozen=True)
class Rule:
    """Block or allow the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("net", "/", False), Rule("example.net", "/en/", True), Rule("example.com", "/de/", False), Rule("org", "/fr/", True))


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``ruling`` (allow, block or null).

    The host follows the first ``://``; the path ends before ``?`` or ``#``. A URL that is null or has no
    ``://`` has an empty host and path.
    """
    part = lambda k: F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    pages = pages.withColumn("host", _lower(part(1))).withColumn("path", part(2))
    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    pick = lambda value: F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))
    return pages.withColumn("rule", pick(str)).withColumn("ruling", pick(lambda r: "allow" if r.allow else "block"))


def host_edges(pages: DataFrame) -> DataFrame:
    """How many pages of host ``source`` link to another host ``target``, as ``pages``. Needs ``host`` and ``html``."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    return (pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.transform(links, _lower))).alias("target"))
            .where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").alias("pages")))


def propagate(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank: ``host``, ``rank``, for the seeds and all they reach.

    ``seeds`` has ``host``; each starts with rank 1 and keeps 1 - ``DAMPING`` of it. A host passes the
    rest on in proportion to ``pages`` of its edges (``source``, ``target``). What has no edge to follow ends there.
    """
    spark = seeds.sparkSession
    total = edges.groupBy("source").agg(F.sum("pages").alias("total"))
    shares = write_table(edges.join(total, "source").select("source", "target", (F.col("pages") / F.col("total")).alias("share")),
                         fresh_dir(spark, "link-shares"))
    start = write_table(seeds.select("host", F.lit(1 - DAMPING).alias("rank")), fresh_dir(spark, "ranks"))
    ranks = start
    if shares.isEmpty():
        return ranks
    for _ in range(MOST_STEPS):
        moved = ranks.join(shares, ranks.host == shares.source).select(F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        both = start.union(moved).select("host", "rank", F.lit(0.0).alias("before")).union(ranks.select("host", F.lit(0.0), "rank"))
        now = write_table(both.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), fresh_dir(spark, "ranks"))
        ranks = now.select("host", "rank")
        if now.agg(F.max(F.abs(F.col("rank") - F.col("before")))).first()[0] <= TOLERANCE:
            break
    return ranks


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule``, ``verdict``, and its host's ``trust`` and ``distrust``.

    ``pages`` has ``url`` and ``html``; columns with the names above are replaced, others stay. The verdict
    is that of the longest rule that fits. Without one, a page is blocked if its host's distrust exceeds its
    trust and ``TOLERANCE``. Distrust starts at hosts most of whose pages rules block, trust at hosts where
    rules allow pages and block none. Repeated pages count each time. Null html has no links.
    """
    pages = pages.drop("host", "path", "rule", "ruling", "verdict", "trust", "distrust")
    ruled = apply_rules(pages, rules)
    hosts = ruled.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("ruling") == "block").alias("blocked"), F.count_if(F.col("ruling") == "allow").alias("allowed"))
    edges = write_table(host_edges(ruled), fresh_dir(pages.sparkSession, "host-edges"))
    backwards = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "pages")
    trust = propagate(hosts.where("allowed > 0 and blocked = 0"), edges)
    distrust = propagate(hosts.where("2 * blocked > n"), backwards)
    ranks = trust.select("host", F.col("rank").alias("trust"), F.lit(0.0).alias("distrust")).union(distrust.select("host", F.lit(0.0), "rank"))
    ranks = ranks.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    judged = ruled.join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
    suspect = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > TOLERANCE)
    return judged.withColumn("verdict", F.coalesce("ruling", F.when(suspect, "block").otherwise("allow"))).drop("ruling")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages URL rules and their hosts' links let through."""
    pages = judge_pages(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html"))
    return pages.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")

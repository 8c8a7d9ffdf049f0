"""Allow or block web pages by rules, and by their host's links where no rule fits.

Trust spreads along links from hosts whose pages the rules allow, and distrust
against them, towards hosts that link to blocked ones: a personalised PageRank
each.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonflow.session import cut_lineage

#: Verdict, host and path of each rule.
Rules = tuple[tuple[str, str, str], ...]
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule that fits, as a struct of ``size``, ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(
            ((host == of) | host.endswith("." + of)) & path.startswith(start),
            F.struct(F.lit(len(of + start)).alias("size"), F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, of, start in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def host_links(pages: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``share``: the part of host ``a``'s links to other hosts that lead to ``b``.

    ``pages`` has ``host`` and ``html``.
    """
    targets = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))))
    links = pages.select(F.col("host").alias("a"), targets.alias("b")).withColumn("b", lower_ascii(F.col("b")))
    links = links.where("a != b and a != ''")
    links = links.groupBy("a", "b").agg(F.count("*").alias("n"))
    out = links.groupBy(F.col("a").alias("of")).agg(F.sum("n").alias("total"))
    return links.join(out, F.col("a") == F.col("of")).select("a", "b", (F.col("n") / F.col("total")).alias("share"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, rounds: int = 50) -> DataFrame:
    """Personalised PageRank of several ``kind``s at once: ``kind``, ``host`` and ``score``.

    ``seeds`` has the same columns; ``links`` has ``kind``, ``a``, ``b`` and
    ``share``.  Stops when no kind's scores move by more than ``tolerance`` in
    all, or after ``rounds``.
    """
    start = seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    scores = cut_lineage(start.withColumn("before", F.lit(0.0)), "hosts")
    for _ in range(rounds):
        moved = scores.groupBy("kind").agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved")).agg(F.max("moved")).first()[0]
        if moved is None or moved <= tolerance:
            break
        flow = scores.join(links.withColumnRenamed("a", "host"), ["kind", "host"])
        flow = flow.select("kind", F.col("b").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"), F.lit(0.0).alias("before"))
        old = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        new = flow.unionByName(start.withColumn("before", F.lit(0.0))).unionByName(old)
        scores = cut_lineage(new.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "hosts")
    return scores.drop("before")


def judge_pages(pages: DataFrame, rules: Rules, ratio: float = 2.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict``, ``trust`` and ``distrust``.

    A rule fits its host and all subdomains if the path starts with the
    rule's; the longest rule wins.  Other pages are blocked if their host's
    distrust exceeds ``ratio`` times its trust, else allowed.  Seeds are the
    hosts with allowed or blocked pages, by the share of such pages among
    their own.  A null url, or one without ``://``, has no host and is
    allowed.  Repeated rows are judged one by one; other columns are ignored.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    placed = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = placed.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0")
    links = cut_lineage(host_links(placed), "hosts")
    both = links.select(F.lit("trust").alias("kind"), "a", "b", "share").unionByName(_reversed(links))
    scores = propagate(seeds, both)
    value = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    scores = scores.groupBy("host").agg(value("trust"), value("distrust"))
    judged = placed.drop("html").join(scores, "host", "left")
    by_links = F.when(F.col("distrust") > F.col("trust") * ratio, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def _reversed(links: DataFrame) -> DataFrame:
    """Links from each host to those that link to it, with equal shares."""
    linking = links.groupBy(F.col("b").alias("of")).agg((1 / F.count("*")).alias("part"))
    back = links.join(linking, F.col("b") == F.col("of"))
    return back.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), F.col("part").alias("share"))

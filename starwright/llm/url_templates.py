"""URL filtering by listed rules and by a tree of path templates, in built-in functions only.

Rules decide the URLs that they fit, and those URLs are the labels of the rest. For each host, paths
become templates: numbers and segments that vary too much are wildcards. The templates form a tree
whose nodes count the URLs below them; only labelled URLs count for their shares. Branches that are statistically like their siblings are
judged together with them, and a branch is rejected when its share of blocked URLs, smoothed, is high.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment is a wildcard where its parent has more than this many different ones and it is rare among them.
LITERAL_CHILDREN = 20
LITERAL_SHARE = 0.05
#: A node's share is smoothed by so many URLs, half of them blocked.
PRIOR_URLS = 2.0
#: Branches within so many standard errors of their parent's share are alike.
ALIKE_ERRORS = 2.0
REJECTED_SHARE = 0.9


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both are empty for a null URL and one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``domain/path``) that fits the host or a parent domain and starts the path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        own = (host == domain) | host.endswith(f".{domain}")
        fits = F.when(own & path.startswith(f"/{start}"), F.lit(rule)).otherwise(fits)
    return fits


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_share`` for each row of ``pages``.

    ``rules`` maps rules to ``allow`` or ``block``. ``blocked_share`` is that of the URL's branch, where
    it was rejected. Rows that repeat a URL or have no id are judged alike; a URL without host and path
    belongs to a host of its own, the empty one.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = reduce(lambda seen, rule: seen | (F.col("rule") == rule), (r for r, v in rules.items() if v == "block"), F.lit(False))
    urls = urls.withColumn("label", F.when(F.col("rule").isNotNull(), blocked.cast("double")))
    shape = F.regexp_replace(F.regexp_replace("path", r"[0-9]+", "#"), r"(?:\.\w{1,5})?/*$", "")
    urls = urls.withColumn("shape", shape)
    rejected = rejected_shapes(urls)
    left = urls.join(rejected, ["host", "shape"], "left")
    by_rule = F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow")
    verdict = F.coalesce(by_rule, F.when(F.col("blocked_share").isNotNull(), "block"), F.lit("allow"))
    return left.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_share")


def rejected_shapes(urls: DataFrame) -> DataFrame:
    """``host``, ``shape``, ``blocked_share`` of the shapes whose branch of the host's tree is rejected.

    Each different URL counts once. A page above several branches is only as surely blocked as they are:
    there, a branch without any labelled URL counts as blocked by half.
    """
    totals = (F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    shapes = urls.select("host", "shape", "path", "label").distinct().groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count("label").alias("labelled"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")
    )
    templates = with_templates(shapes)
    parts = F.split("template", "/")
    upward = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nodes = templates.select("host", F.explode(upward).alias("node"), "labelled", "blocked").groupBy("host", "node").agg(*totals)
    nodes = nodes.withColumn("parent", F.regexp_replace("node", r"/[^/]*$", ""))
    known = F.avg(F.when(F.col("labelled") > 0, 1.0).otherwise(0.5)).alias("known")
    branches = nodes.where(F.col("node") != F.col("parent")).groupBy("host", F.col("parent").alias("node")).agg(known)
    parents = nodes.select("host", F.col("node").alias("parent"), F.col("labelled").alias("all_labelled"), F.col("blocked").alias("all_blocked"))
    nodes = nodes.join(parents, ["host", "parent"]).join(branches, ["host", "node"], "left")
    share, all_share = F.try_divide(F.col("blocked"), F.col("labelled")), F.try_divide(F.col("all_blocked"), F.col("all_labelled"))
    alike = F.abs(share - all_share) <= ALIKE_ERRORS * F.sqrt(F.try_divide(all_share * (1 - all_share), F.col("labelled")))

    def smoothed(blocked: str, labelled: str) -> Column:
        return (F.col(blocked) + PRIOR_URLS / 2) / (F.col(labelled) + PRIOR_URLS)

    purity = F.when(alike, smoothed("all_blocked", "all_labelled")).otherwise(smoothed("blocked", "labelled"))
    judged = nodes.select("host", F.col("node").alias("template"), F.least(purity, "known").alias("blocked_share"))
    return templates.join(judged.where(F.col("blocked_share") >= REJECTED_SHARE), ["host", "template"]).select("host", "shape", "blocked_share")


def with_templates(shapes: DataFrame) -> DataFrame:
    """Add ``template``: the shape with segments that vary under their parent as wildcards."""
    parts = F.split("shape", "/")
    segments = shapes.select("host", "shape", "urls", F.posexplode(parts).alias("at", "segment")).withColumn(
        "parent", F.array_join(F.slice(F.split("shape", "/"), F.lit(1), F.col("at")), "/")
    )
    children = segments.groupBy("host", "parent", "at", "segment").agg(F.sum("urls").alias("urls"))
    varied = children.groupBy("host", "parent", "at").agg(F.count("*").alias("children"), F.sum("urls").alias("all_urls")).where(F.col("children") > LITERAL_CHILDREN)
    wild = children.join(varied, ["host", "parent", "at"]).where(F.col("urls") < LITERAL_SHARE * F.col("all_urls"))
    named = segments.join(wild.select("host", "parent", "at", "segment", F.lit("*").alias("wildcard")), ["host", "parent", "at", "segment"], "left")
    ordered = F.sort_array(F.collect_list(F.struct("at", F.coalesce("wildcard", "segment").alias("name"))))
    templates = named.groupBy("host", "shape").agg(F.array_join(F.transform(ordered, lambda part: part["name"]), "/").alias("template"))
    return shapes.join(templates, ["host", "shape"])

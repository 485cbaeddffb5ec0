"""Verdicts on page addresses from host rules, carried over to aliases.

A rule names a host and the beginning of a path; it holds for the host and its
subdomains, and the longest fitting rule decides.  Pages that no rule fits take
the verdict of the pages that they lead to or from: redirects and canonical
links are edges of a graph, and every connected component shares its verdict.
Within a component an explicit allow comes before a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.llm.components import components
from recsmith.llm.tables import saved

#: Query parameters that do not change a page.
TRACKING = r"(?i)(?:^|&)(?:utm_[a-z_]+|gclid|dclid|fbclid|msclkid|yclid|mc_cid|mc_eid)=[^&]*"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What aliases of an address have in common when they are written in
    different ways: host, path without a last slash, and query without the
    parameters that only track visitors.  Empty without a host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "^&+", "")
    whole = F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host_of(url) != "", whole).otherwise("")


def judged_by_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (id, host, path) with the longest fitting rule and its verdict,
    null where none fits.  ``rules`` has host, path and verdict.

    Every page meets only the rules of its own host and domains."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = pages.select("id", "path", F.explode(domains).alias("rule_host"))
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict"))
    fits = asked.join(known, "rule_host").where(F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    # of equally long rules an allow wins, then the first by name
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict"))
    decided = fits.groupBy("id").agg(best.alias("best")).select("id", "best.rule", "best.verdict")
    return pages.join(decided, "id", "left")


def _beside(path: Column, target: Column) -> Column:
    """A relative target's path and query, from the folder of a page's path."""
    own = F.regexp_extract(target, r"^[^?#]*", 0)
    steps = F.split(F.concat(F.regexp_replace(F.when(path == "", "/").otherwise(path), r"[^/]*$", ""), own), "/")
    up = lambda at: F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(1)))
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda at, s: F.when(s == "..", up(at)).when(s == ".", at).otherwise(F.concat(at, F.array(s))))
    return F.concat(F.array_join(walked, "/"), F.regexp_replace(target, r"^[^?#]*", ""))


def links_of(pages: DataFrame) -> DataFrame:
    """Edges (a, b) from ``pages`` (url, html) to the addresses that they redirect
    to or call canonical, with the host and path of b; relative targets start
    from the page's folder, or from the page if they are only a query.  Pages without an address
    have none."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), 1)
    tag = pages.where("html is not null").select("url", F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    redirect = F.when(F.col("tag").rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    found = tag.select("url", F.coalesce(canonical, redirect).alias("target")).where("target <> ''").where(address(F.col("url")) != "")
    found = found.withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&")))
    whole = F.when(F.col("target").contains("://"), F.col("target")).when(F.startswith("target", F.lit("//")), F.concat(F.lit("http:"), "target"))
    whole = whole.when(F.startswith("target", F.lit("?")), F.concat(F.lit("http://"), host_of(F.col("url")), path_of(F.col("url")), "target"))
    target = F.coalesce(whole, F.concat(F.lit("http://"), host_of(F.col("url")), F.when(F.startswith("target", F.lit("/")), F.col("target")).otherwise(_beside(path_of(F.col("url")), F.col("target")))))
    return found.select(address(F.col("url")).alias("a"), address(target).alias("b"), host_of(target).alias("host"), path_of(target).alias("path")).where("b <> ''")


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id,
    url, html).  Without a rule and without judged aliases a page is allowed.

    Pages with the same address are aliases too.  A null url has neither host
    nor aliases.  Rows that repeat an id are judged each by its own url."""
    rows = pages.select("page_id", F.col("url"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    rows = saved(rows.drop("url").withColumn("id", F.monotonically_increasing_id()), "pages")
    judged = judged_by_rules(rows, rules)
    links = saved(links_of(pages), "aliases")
    group = components(links.select("a", "b")).select(F.col("node").alias("address"), F.col("component"))
    placed = saved(judged.join(group, "address", "left").withColumn("component", F.coalesce("component", "address")), "judged")
    # rules also hold for targets that are not among the pages
    targets = links.select(F.col("b").alias("address"), "host", "path").distinct().withColumn("id", F.monotonically_increasing_id())
    targets = judged_by_rules(saved(targets, "targets"), rules).join(group, "address", "left").withColumn("component", F.coalesce("component", "address"))
    fitting = placed.select("address", "component", "verdict").unionByName(targets.select("address", "component", "verdict"))
    known = fitting.where("verdict is not null and address <> ''").groupBy("component").agg(F.min("verdict").alias("carried"))  # allow < block
    verdict = F.coalesce("verdict", "carried", F.lit("allow"))
    return placed.join(known, "component", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))

"""Judging page addresses by rules on hosts and paths.

A rule names a host, which stands for its subdomains too, and the start of a path.  Each address is
expanded into the rules that could fit it: every domain that its host ends with and every start of its path,
each as long as some rule's.  These expressions meet the rules on a short hash; the full digest then confirms, and the
longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host (A-Z as a-z) and path of an address; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    after = r"(?s)^.*?://([^/?#]*)"
    host = F.translate(F.regexp_extract(url, after, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, after + r"([^?#]*)", 2)


def digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression.cast("binary"), 256))


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(row, host, path, rule, verdict)`` for each row of ``pages (url, ...)``, whose columns ``row`` holds.

    ``rules (host, path, verdict)``: a rule fits its host and all subdomains where the page's path starts
    with the rule's.  Of the fitting rules the one with the longest text (host and path) wins; between equal
    texts, ``block``.  ``rule`` is that text, null if none fits; then the verdict is ``otherwise``, as it is
    for addresses without a host.  Each distinct host and path is judged once, so repeated addresses cost
    nothing more.  No pages give no rows; no rules leave every page to ``otherwise``.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    rules = rules.groupBy(F.lower("host").alias("host"), "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict")
    rules = rules.withColumn("digest", digest(F.concat_ws("\n", F.substring("rule", F.lit(1), F.col("host_length")), F.expr("substring(rule, host_length + 1)")))).withColumn("short", F.substring("digest", 1, 4))
    lengths = rules.agg(F.collect_set("host_length").alias("host_lengths"), F.collect_set("path_length").alias("lengths"))  # one row; lengths are few

    size = F.length("host")
    domains = F.filter("host_lengths", lambda n: (n == size) | (n < size) & (F.substring("host", size - n, F.lit(1)) == "."))
    suffixes = F.transform(domains, lambda n: F.substring("host", size - n + 1, n))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    places = pages.where("host <> ''").select("host", "path").distinct().join(F.broadcast(lengths))
    expressions = places.select("host", "path", F.explode(suffixes).alias("suffix"), starts.alias("starts")).select("host", "path", "suffix", F.explode("starts").alias("start"))
    expressions = expressions.select("host", "path", digest(F.concat_ws("\n", "suffix", "start")).alias("full"))
    met = expressions.withColumn("short", F.substring("full", 1, 4)).join(rules, "short").where("full = digest")
    best = met.groupBy(F.col("host").alias("h"), F.col("path").alias("p")).agg(F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best"))
    found = pages.join(best, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left")
    return found.select("row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))

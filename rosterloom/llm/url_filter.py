"""Judge URLs by host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a digest that the join compares first.
PREFIX_BYTES = 4


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", *, url_col: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of these names.

    ``rules`` holds ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The longest rule wins;
    of equally long ones that of the longer host, then ``block`` before ``allow``.
    Where none fits, ``rule`` is null and the verdict is ``default``; so it is for a
    null URL or one without ``://``, whose host and path are empty.

    Each distinct host and path is expanded into its host suffixes combined
    with the path prefixes that are as long as some rule's path. The expressions
    meet the rules on short digest prefixes, then by full digest.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
                         F.sha2(F.concat_ws(" ", "host", "path"), 256).alias("rule_digest"))
    lengths = sorted(r[0] for r in rules.select(F.length("rule") - F.col("host_length")).distinct().collect())
    parts = F.split("host", r"\.")
    suffixes = F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")))
    prefixes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda n: F.sha2(F.concat_ws(" ", h, F.substring(F.col("path"), F.lit(1), n)), 256))))

    # The page's own columns travel in a struct, so that none can clash with those made here.
    located = pages.select(F.struct("*").alias("page"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    short = 2 * PREFIX_BYTES
    best = located.select("host", "path").distinct().select("host", "path", F.explode(expressions).alias("digest")) \
        .withColumn("short", F.substring("digest", 1, short)) \
        .join(rules.withColumn("short", F.substring("rule_digest", 1, short)), "short").where("digest = rule_digest") \
        .groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("best"))
    return located.join(best, ["host", "path"], "left").select(
        *(F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")), "host", "path",
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

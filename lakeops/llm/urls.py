"""Allow and block rules for URLs, matched as host-suffix and folder-prefix expressions.

``https://a.b.net/en/x`` falls under the expressions ``a.b.net``, ``b.net`` and ``net``,
each followed by ``/``, ``/en/`` or ``/en/x``.  Expressions and rules meet in an equi-join
on the first 32 bits of their SHA-256; the whole digest then confirms a match.  So the
work per URL does not depend on the number of rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host with any port, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _digests(df: DataFrame, expression: Column) -> DataFrame:
    found = df.withColumn("digest", F.sha2(expression, 256))
    return found.withColumn("short", F.substring("digest", 1, 8))


def _expressions(max_labels: int, max_folders: int) -> tuple[Column, Column]:
    """Host suffixes and path prefixes of at most the depth that some rule has."""
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
                        lambda k: F.array_join(F.slice(labels, -k, k), "."))
    depth = F.least(F.size(folders) - 1, F.lit(max_folders))
    prefixes = F.when(depth > 0, F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
                                             lambda k: F.concat(F.array_join(F.slice(folders, 1, k), "/"), F.lit("/"))))
    return hosts, F.array_union(F.coalesce(prefixes, F.array().cast("array<string>")), F.array("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains.  A path ending in ``/`` fits everything below it, any other path only
    itself.  The longest fitting rule wins; of equally long ones the longer host, then
    ``block``.  Without a fitting rule the verdict is ``default``.  A NULL URL or one
    without ``://`` has an empty host and path and fits no rule.  Columns of ``pages``
    named like a new one are replaced.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("said"))
    deepest = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    hosts, prefixes = _expressions(max(deepest[0] or 1, 1), max(deepest[1] or 1, 1))
    url = F.col(f"`{url_col}`")
    places = pages.select(host_of(url).alias("host"), path_of(url).alias("path")).filter("host <> '' AND path <> ''").distinct()
    asked = _digests(places.select("host", "path", F.explode(hosts).alias("suffix"), prefixes.alias("prefixes"))
                           .select("host", "path", "suffix", F.explode("prefixes").alias("prefix")),
                     F.concat("suffix", "prefix"))
    listed = _digests(rules, F.concat("rule_host", "rule_path"))
    rank = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
                    (F.col("said") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"),
                    F.col("said").alias("verdict"))
    best = (asked.join(listed.withColumnRenamed("digest", "rule_digest"), "short").filter("digest = rule_digest")
                 .groupBy(F.col("host").alias("at_host"), F.col("path").alias("at_path")).agg(F.max(rank).alias("best")))
    new = ["host", "path", "rule", "verdict"]
    old = [c for c in pages.columns if c.lower() not in new]
    placed = pages.select(F.struct(*[F.col(f"`{c}`") for c in old]).alias("old"), host_of(url).alias("host"), path_of(url).alias("path"))
    return placed.join(best, (F.col("host") == F.col("at_host")) & (F.col("path") == F.col("at_path")), "left").select(
        *[F.col("old").getField(c).alias(c) for c in old], "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

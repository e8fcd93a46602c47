"""Allow and block rules for URLs, matched by hashed host and path expressions.

Every URL is expanded into the host suffixes and path prefixes that rules could name, as many as the
rules have different lengths. An expression meets a rule in an equality join on a short prefix of their
digests; the full digests then confirm the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.joins import sized_broadcast

PREFIX_DIGITS = 8
RULE_SCHEMA = "host string, path string, action string"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _expressions(lengths: DataFrame) -> Column:
    """The host and path expressions of a row that a rule of these lengths could equal."""
    shapes = lengths.collect()  # one row per different shape of a rule, not per rule
    labels = F.size(F.split("host", r"\."))
    candidates = [
        F.when((labels >= r.labels) & (F.length("path") >= r.path_length),
               F.struct(F.substring_index("host", ".", -r.labels).alias("host"),
                        F.substring("path", 1, r.path_length).alias("path")))
        for r in shapes]
    return F.array_compact(F.array(*candidates)) if candidates else None


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (url).

    ``rules`` are (host, path, action). A rule fits its host and all its subdomains where the URL's path
    starts with the rule's path. The longest rule wins, ``block`` before other actions among equal
    rules. Where no rule fits, rule is null and the verdict is ``default``. Null URLs and URLs without
    ``://`` have an empty host and path. Other columns stay; those of the four names are replaced. Equal
    URLs are judged once, however many rows have them.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rules = rules.where("host <> ''").select("host", F.coalesce("path", F.lit("")).alias("path"), "action").distinct()
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length")).distinct()
    expressions = _expressions(shapes)
    if expressions is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    named = rules.select(
        F.concat("host", "path").alias("rule"), "action", _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(F.length(F.concat("host", "path")), F.length("host"), (F.col("action") == "block")).alias("rank"))
    named = sized_broadcast(named.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)), rules.count())
    places = pages.select("host", "path").distinct()
    matches = places.select("host", "path", F.explode(expressions).alias("e")).select(
        "host", "path", _digest(F.col("e.host"), F.col("e.path")).alias("digest")).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(named, "prefix").where("digest = rule_digest")
    best = matches.groupBy("host", "path").agg(F.max_by(F.struct("rule", "action"), "rank").alias("best"))
    return pages.join(best, ["host", "path"], "left").withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce("best.action", F.lit(default))}).drop("best")

"""Allow and block rules for URLs, looked up by hashes of host and path expressions.

A URL is expanded into the expressions a rule could be filed under: each
suffix of its host with each leading directory of its path.  Expressions meet
the rules in an equi-join on the first digits of their SHA-256 digests; full
digests and the rest of the rule's path then confirm a match, and the longest
rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _directory(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict on every page by its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``, with hosts in lower case.
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's; the longest one decides, and ``otherwise`` where none fits.
    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row for
    each input row.  Each distinct URL is looked up once.
    """
    rules = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict", F.concat("host", "path").alias("rule")
    ).withColumn("digest", F.sha2(F.concat("rule_host", _directory(F.col("rule_path"))), 256))
    # Longer expressions than these can't match a rule.
    labels, depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url").where("url is not null").distinct().select("url", host.alias("host"), path.alias("path"))
    suffixes = F.array(*[F.substring_index("host", ".", -n) for n in range(1, (labels or 1) + 1)])
    prefixes = F.array(*[F.concat(F.substring_index("path", "/", n), F.lit("/")) for n in range(1, (depth or 1) + 1)])
    prefixes = F.array_append(F.filter(prefixes, lambda p: F.startswith("path", p)), F.lit(""))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    digests = urls.select("url", "path", F.explode(F.array_distinct(expressions)).alias("expression")).select(
        "url", "path", F.sha2("expression", 256).alias("url_digest")
    )
    short = F.left("url_digest", F.lit(SHORT_DIGITS)) == F.left("digest", F.lit(SHORT_DIGITS))
    found = digests.join(rules, short).where((F.col("url_digest") == F.col("digest")) & F.startswith("path", "rule_path"))
    longest = found.groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    best = longest.select("url", "best.rule", "best.verdict")
    return (
        pages.select("page_id", "url", host.alias("host"), path.alias("path"))
        .join(best, "url", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
    )

"""Allow and block rules for URLs, found through an index on each rule's rarest token.

A rule such as ``example.org/en/1`` fits a host, all its subdomains, and every path that
starts with the rule's path.  Of a rule's literal tokens (host labels and whole path
segments) the one that fewest URLs hold is its index entry.  A URL fetches the rules
filed under its own tokens, and only those run their regular expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments that a slash ends, each marked with its part.

    The last, possibly cut segment of a rule's path is no token, because a longer one may
    start with it.  The empty token stands in every list, for rules that have no other.
    """
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h"), x))
    pieces = F.split(path, "/")
    segments = F.transform(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda x: F.concat(F.lit("p"), x))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.filter(F.concat(labels, segments), lambda x: F.length(x) > 1)))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """page_id, host, path, the longest fitting rule (or null) and its verdict for every page.

    ``rules`` holds (verdict, rule) pairs; of equally long rules the first in text order
    wins, and of equal rules the blocking one.  Pages that no rule fits get ``otherwise``.
    A null or odd URL has an empty host and path.  Repeated rows are kept, other columns are
    not read, and an empty table or rule list is fine.
    """
    spark = pages.sparkSession
    host, path = _host_and_path(F.col("url"))
    located = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    places = located.select("host", "path").distinct()

    listed = (spark.createDataFrame([tuple(r) for r in rules], "verdict string, rule string").distinct()
              .withColumn("rule_host", F.regexp_extract("rule", r"^[^/]*", 0))
              .withColumn("rule_path", F.regexp_extract("rule", r"^[^/]*(.*)$", 1))
              .withColumn("pattern", F.concat(
                  F.when(F.col("rule_host") == "", "^[^/]*").otherwise(F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "rule_host", F.lit(r"\E"))),
                  F.lit(r"\Q"), "rule_path", F.lit(r"\E"))))
    held = listed.withColumn("token", F.explode(_tokens(F.col("rule_host"), F.col("rule_path"))))
    offered = places.select("host", "path", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
    counts = offered.join(held.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    index = (held.join(counts, "token", "left").groupBy("verdict", "rule", "pattern")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), F.col("token"))).alias("rarest"))
             .select("verdict", "rule", "pattern", F.col("rarest.token").alias("token")))

    best = (offered.join(index, "token").filter(F.expr("rlike(concat(host, path), pattern)"))
            .groupBy("host", "path")
            .agg(F.min(F.struct((-F.length("rule")).alias("n"), F.col("rule"), (F.col("verdict") != BLOCK).alias("allow"),
                                F.col("verdict"))).alias("best")))
    return (located.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))

"""Allow and block rules for web addresses, matched as equi-joins on short digests.

Every address expands into its host suffixes times those path prefixes whose length some rule
has.  Expressions meet rules on the first four bytes of their digest, the full digest confirms,
and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path without query and fragment; empty if there is no ://."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """(rule, verdict, host, prefix, digest) of rules written as host and path in one string."""
    given = spark.createDataFrame(list(rules), "verdict string, rule string")
    host = F.substring_index("rule", "/", 1)
    return given.select("rule", "verdict", host.alias("host"),
                        F.substr("rule", F.length(host) + 1).alias("prefix"), _digest(host, F.substr("rule", F.length(host) + 1)))


def _digest(host: Column, prefix: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), prefix).cast("binary"), 256).alias("digest")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`pages` (with `url`) and host, path, rule, verdict.

    A rule fits its host and all subdomains if the path starts with the rule's.  The longest one
    wins; of equally long ones, the one for the longer host, then "block".  Addresses without a
    rule, without a host or null get `default`.  Every input row gives one row.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    row = pages.select(F.struct(*names).alias("_page"), host.alias("_host"), path.alias("_path"),
                       F.monotonically_increasing_id().alias("_row"))
    lengths = [r[0] for r in rules.select(F.length("prefix")).distinct().collect()]
    labels = F.split("_host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("_path"))
    expressions = (row.withColumn("_suffix", F.explode_outer(F.when(F.col("_host") != "", suffixes)))
                   .withColumn("_length", F.explode_outer(fitting))
                   .withColumn("_digest", _digest(F.col("_suffix"), F.substr("_path", F.lit(1), F.col("_length")))))
    short = rules.select(F.substring("digest", 1, 8).alias("_short"), F.col("digest").alias("_full"), F.struct(
        F.length("rule").alias("size"), F.length("host").alias("host"), "verdict", "rule").alias("_rule"))
    met = expressions.join(short, (F.substring("_digest", 1, 8) == F.col("_short")) & (F.col("_digest") == F.col("_full")), "left")
    best = met.groupBy("_row").agg(F.first("_page").alias("_page"), F.first("_host").alias("host"),
                                   F.first("_path").alias("path"), F.max("_rule").alias("_rule"))
    return best.select("_page.*", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address, judged by the standing rules."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")

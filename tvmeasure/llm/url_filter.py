"""Allow or block URLs using host and path rules, joined on short hash prefixes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import text_or_empty
from tvmeasure.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PREFIX_BYTES = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _url_digest(host: Column, path: Column) -> Column:
    # A URL's host cannot contain "?", so distinct (host, path) pairs give distinct hash inputs.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _digest_prefix(digest: str) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, _PREFIX_BYTES)), 16, 10).cast("long")


def _count_labels(host: Column | str) -> Column:
    return F.size(F.split(host, r"\."))


def _validate_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule must allow or block, not "), verdict)
    )
    return rules.filter(verdict.isNotNull() & (F.col("host") != "")).select(
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        _lowercase_host(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )


def _build_lookup_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each URL's (host suffix, path prefix) pairs that have the same shape as a rule.

    A shape is a host label count and a path length. Even large rule sets have few distinct shapes,
    and using them keeps a very long URL from expanding into more lookup keys than a short one.
    """
    shape = F.struct(
        _count_labels("host").alias("labels"), F.length("path").alias("length")
    )
    shapes = rules.agg(F.collect_set(shape)).scalar()
    host, path = F.col("url.host"), F.col("url.path")
    suffix = F.array_join(
        F.slice(F.split(host, r"\."), -F.col("labels"), F.col("labels")), "."
    )
    return (
        urls.select("url", shapes.alias("shapes"))
        .select("url", F.inline("shapes"))
        .filter(
            (F.col("labels") <= _count_labels(host))
            & (F.col("length") <= F.length(path))
        )
        .select(
            "url", _url_digest(suffix, F.left(path, F.col("length"))).alias("digest")
        )
        .withColumn("prefix", _digest_prefix("digest"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each row's ``page_id``, URL ``host`` and ``path``, applied ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and can be any size. A rule matches its
    host and subdomains if its path is a prefix of the URL's path. The longest matching rule takes
    precedence, with ties broken by the longer host and then block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``. The host is everything between ``://`` and the
    path, with A-Z lowercased.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Rows with
    null or duplicate ids are classified normally. Rules without a host or verdict are ignored, and
    a null rule path matches every path. Other columns are ignored, and empty input returns no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    rules = _validate_rules(rules)
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.length("host"),
        F.col("verdict") == BLOCK,
        rule.alias("rule"),
        "verdict",
    )
    hashed_rules = rules.select(
        _url_digest(F.col("host"), F.col("path")).alias("rule_digest"),
        precedence.alias("precedence"),
    ).withColumn("prefix", _digest_prefix("rule_digest"))

    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    # Include the id in the join key to avoid skew when one URL is on, say, a third of all rows.
    url_key = F.struct(
        "page_id", _lowercase_host(host).alias("host"), path.alias("path")
    )
    urls = pages.select(url_key.alias("url"))
    best_matches = (
        lookup_join(_build_lookup_digests(urls, rules), hashed_rules, "prefix")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("url")
        .agg(F.max("precedence").alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return urls.join(best_matches, "url", "left").select("url.*", "best.rule", verdict)

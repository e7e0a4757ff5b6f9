"""Test URL classification against a brute-force reference that evaluates every rule."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.support import (
    collect_row_counts,
    uses_python_execution,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tvmeasure.llm import queries, url_filter
from tvmeasure.llm.url_filter import classify_urls, create_rule_table

RULES = [
    *queries.URL_RULES,
    ("block", "ads.example.net", ""),
    ("allow", "example.net", "/abc"),
    ("allow", "example.com", "/tie"),
    ("block", "example.com", "/tie"),
    ("block", "example.com", "/tie"),
    ("block", "é.example", "/\U0001f600"),
]

URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://ORG/",
    "https://WWW.Example.ORG/en/1",
    "https://example.org/en/19?x=/es/#y",
    "https://example.org/EN/1",
    "https://example.org?/es/",
    "https://notexample.org/es/",
    "https://example.org:8080/es/",
    "https://example.com/go?to=http://example.org/es/",
    "https://ads.example.net/abc",
    "https://example.com/tie\nbreak",
    "https://É.example/\U0001f600",
    "https://é.example/\U0001f600x",
    f"https://{'a.' * 5000}example.com/de/{'x' * 100_000}",
]


def reference_url_decision(url: str | None, rules) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def create_pages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "page_id long, url string", rows))


def assert_edge_cases_match_reference(spark):
    rows = [*enumerate(URLS), (None, URLS[6]), (6, URLS[7]), *[(6, URLS[6])] * 30]
    result_df = classify_urls(
        create_pages_df(spark, rows), create_rule_table(spark, RULES)
    )
    assert collect_row_counts(result_df) == Counter(
        (page_id, *reference_url_decision(url, RULES)) for page_id, url in rows
    )


def test_sample_pages_match_reference(spark, small):
    rows = read_sample_rows(small, "pages", "page_id", "url")
    result_df = queries.url_verdicts(spark, small)
    assert collect_row_counts(result_df) == Counter(
        (i, *reference_url_decision(url, queries.URL_RULES)) for i, url in rows
    )
    assert not uses_python_execution(result_df)


def test_edge_cases_with_salted_joins(spark, no_broadcasts):
    assert_edge_cases_match_reference(spark)


def test_full_digests_resolve_hash_prefix_collisions(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_PREFIX_BYTES", 1)
    assert_edge_cases_match_reference(spark)


def test_rule_validation_and_default_verdict(spark):
    rules_df = create_rule_table(
        spark, [("allow", "A.example", None), (None, "b", "/"), ("allow", None, "")]
    )
    pages_df = create_pages_df(spark, [(1, "x://a.example"), (2, "x://b/"), (3, None)])
    actual = collect_row_counts(
        classify_urls(pages_df, rules_df, default="block"), "page_id", "verdict"
    )
    assert actual == Counter([(1, "allow"), (2, "block"), (3, "block")])
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(pages_df, create_rule_table(spark, [("deny", "b", "/")]))


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), create_rule_table(spark, RULES)
        ).collect()
        == []
    )
    unmatched_df = classify_urls(
        create_pages_df(spark, [(1, "x://a/b")]), create_rule_table(spark, [])
    )
    assert unmatched_df.collect() == [(1, "a", "/b", None, "allow")]

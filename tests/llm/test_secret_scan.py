"""Test the indexed secret scan against a brute-force regex scan. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    prose,
    uses_python_execution,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tvmeasure.llm import queries
from tvmeasure.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tvmeasure.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    candidates,
    build_trigram_query,
)

# Dummy values; none is a real credential.
HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "X" * 16
TEXTS_WITH_SECRETS = [
    f'\U0001f600é Token = "{HEX_SECRET}" and {AWS_ACCESS_KEY}, not {AWS_ACCESS_KEY[:-1]} or {HEX_SECRET[:23]}',
    "PASSWD:abcdef api_key='short' ApiKey\" : 'a/b+c=d'",
    "token=token =abcdefgh",
    "to\u212aen=abcdefgh \u017fecret=abcdefgh",
    "ΑΣ İ secret=abcdefgh",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9} ghp_{'x' * 36} xoxb-{'0' * 12} AIza{'x' * 35}",
    f"sk_live_{'x' * 20} Authorization: Bearer made-up-value ftp://user:made-up@example.org/",
    " ".join(f"é {n} secret={HEX_SECRET}" for n in range(3000)),
]

ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *TEXTS_WITH_SECRETS, prose(1, 30_000) + AWS_ACCESS_KEY]
    ),
    *[(100 + pad, "." * pad + AWS_ACCESS_KEY) for pad in range(120, 132)],
    (None, AWS_ACCESS_KEY),
    (7, TEXTS_WITH_SECRETS[1]),
    (7, "clean"),
]


def plain_spans(text: str | None, rules=DEFAULT_RULES, whole=()) -> tuple:
    matches = sorted(
        (
            match.start(0 if rule in whole else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in matches)


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_sample_corpus_matches_reference(spark, small):
    def format_spans(spans: tuple) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = Counter()
    for doc_id, text in read_sample_rows(small, "documents", "doc_id", "text"):
        base_spans = plain_spans(text, BASE_RULES, whole=BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected[
            doc_id, *counts, digest, format_spans(plain_spans(text, whole=BASE_RULES))
        ] += 1
    result_df = queries.secret_spans(spark, small)
    assert collect_row_counts(result_df) == expected
    assert not uses_python_execution(result_df)


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark, tmp_path):
    # Dummy values; none is a real credential.
    cases = [
        ("password=abcdef", (1, 0, 0), "assign:0:15"),
        ("password=abcde Secret: abcdef", (1, 0, 0), "assign:15:29"),
        (f'\U0001f600 token = "{HEX_SECRET}"', (1, 0, 1), "assign:2:43,hex:11:43"),
        (
            f"{HEX_SECRET[:23]}api_key={AWS_ACCESS_KEY}",
            (1, 1, 1),
            "hex:0:24,assign:23:51,access:31:51",
        ),
        (None, (0, 0, 0), ""),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_row_counts(queries.secret_spans(spark, str(tmp_path))) == Counter(
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    )


def test_edge_cases_match_reference_and_cover_all_rules(spark, no_broadcasts):
    actual = collect_row_counts(
        find_secrets(with_conflicting_columns(create_documents_df(spark, ROWS)))
    )
    assert actual == Counter((doc_id, plain_spans(text)) for doc_id, text in ROWS)
    assert {span.kind for _, spans in actual for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_stored_index_supports_new_rules_and_prunes_candidates(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, "my PIN-1234"), (2, "pin- alone"), (3, "1234"), (4, "in- pin")]
    )
    build_index(docs_df, segment_docs=2).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("pin", r"(?i)pin-(\d+)", group=1)
    assert candidates(index_df, {"pin": build_trigram_query(rule.pattern)}).count() == 3
    matches_df = find_secrets(docs_df, [rule], index_df).filter("size(spans) > 0")
    assert matches_df.collect() == [(1, [("pin", 7, 11)])]


@pytest.mark.parametrize(
    "pattern", [r"[0-9a-f]{24,}", "ab|cde", "(abc)?d", r"\p{L}abc", "[a[b]]cd"]
)
def test_patterns_without_known_required_trigrams_use_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z]+").trigrams() == {"aki", "kia"}
    assert not matches_query("abc de", build_trigram_query("abc.*(def|ghi)"))
    assert matches_query("ghi abc", build_trigram_query("abc.*(def|ghi)"))


PATTERNS = st.recursive(
    st.sampled_from(["abc", "Bd", "c", "[ab]", "[^a]", ".", r"\d"]),
    lambda children: st.builds("{}{}".format, children, children)
    | st.builds("({}|{})".format, children, children)
    | st.builds(
        "({}){}".format,
        children,
        st.sampled_from(["?", "*", "+", "{2}", "{2,5}", "{4}"]),
    ),
    max_leaves=8,
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    pattern = data.draw(PATTERNS)
    matching_text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet="abcdB01 ")
    )
    assert matches_query(matching_text, build_trigram_query(pattern))


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, f"\U0001f600 token={HEX_SECRET}.x é\n{AWS_ACCESS_KEY}", 0),
        (2, None, 7),
        (None, "clean", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, n_chars long", rows)
    )
    redacted_df = redact_secrets(docs_df)
    expected_text = "\U0001f600 token=[REDACTED] é\n[REDACTED]"
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_row_counts(redacted_df, "doc_id", "text", "n_chars") == Counter(
        [(1, expected_text, 31), *rows[1:]]
    )


def test_redaction_removes_exactly_the_secret_spans(spark):
    def strip_secrets(text: str) -> str:
        secret_positions = {
            pos for _, start, end in plain_spans(text) for pos in range(start, end)
        }
        return "".join(
            character
            for pos, character in enumerate(text)
            if pos not in secret_positions
        )

    redacted_texts = [
        row.text or ""
        for row in redact_secrets(create_documents_df(spark, ROWS)).collect()
    ]
    assert not any(map(plain_spans, redacted_texts))
    stripped_texts = [text.replace("[REDACTED]", "") for text in redacted_texts]
    assert sorted(stripped_texts) == sorted(
        strip_secrets(text or "") for _, text in ROWS
    )


def test_empty_table(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []

"""Credential detection and redaction using regular expressions and a trigram index prefilter."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm import trigram_index
from tvmeasure.llm.corpus import text_or_empty, with_key
from tvmeasure.llm.expressions import let, merge_spans, prefix_sums
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

_SEGMENT_CHARS = 256
_EMPTY_SPANS = (
    "CAST(array() AS array<struct<start: int, rank: int, end: int, kind: string>>)"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. The secret is capture group ``group``, which must
    end where the match ends. Secrets shorter than ``min_length`` are dropped after matching. A span
    covers only the secret unless ``whole_match`` is set, which includes any matched prefix, such as
    the key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Generic patterns: assignments to sensitive key names, access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published key and token formats, plus credentials in authorization headers and URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("code_host_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[\w-]{35}"),
    SecretRule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "authorization",
        r"(?i)authorization: *(?:basic|bearer) +([\w.~+/=-]{8,})",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@\[]+)(?=@)", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _find_rule_spans(rule: SecretRule, rank: int, text: Column) -> Column:
    """Find a rule's spans in a text, deriving offsets from cumulative match and gap lengths."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), group)

    def build_span(span_text: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(span_text)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    def locate_secrets(secrets: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(secrets))
        matches = extract_group(0) if rule.group else secrets
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches if rule.whole_match else secrets,
            prefix_sums(offset_deltas),
            build_span,
        )
        valid_spans = F.filter(
            spans, lambda _, i: F.length(F.get(secrets, i)) >= rule.min_length
        )
        return F.when(F.size(secrets) > 0, valid_spans).otherwise(F.expr(_EMPTY_SPANS))

    return let(extract_group(rule.group), locate_secrets)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct along with its secret ``spans``."""
    queries = {
        rule.kind: trigram_index.build_trigram_query(rule.pattern) for rule in rules
    }
    if len(queries) < len(rules):
        raise ValueError("every rule needs a kind of its own")
    queries = {kind: query for kind, query in queries.items() if query.trigrams()}
    keyed_docs = with_key(docs, trigram_index.posting_id())
    if queries:
        index = trigram_index.build_index(docs) if index is None else index
        candidates = trigram_index.candidates(index, queries).withColumnRenamed(
            "posting", "key"
        )
        keyed_docs = lookup_join(keyed_docs, stage(candidates), "key", how="left")

    span_arrays = [F.expr(_EMPTY_SPANS)]
    for rank, rule in enumerate(rules):
        spans = _find_rule_spans(rule, rank, text_or_empty("row.text"))
        if rule.kind in queries:
            spans = F.when(F.array_contains("names", rule.kind), spans).otherwise(
                F.expr(_EMPTY_SPANS)
            )
        span_arrays.append(spans)
    sorted_spans = F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return keyed_docs.select("row", sorted_spans.alias("spans"))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start`` and ``end``).

    Offsets are zero-based, measured in code points and end-exclusive. Spans are sorted by start,
    then by rule order; spans from different rules may overlap. Each rule runs only on its
    candidates from the trigram index, or on all documents if its pattern has no required trigram.
    ``index`` may be a precomputed :func:`trigram_index.build_index` result covering ``docs``.

    Null and empty texts have no spans. Rows with null or duplicate ids are scanned normally.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    scanned = _scan_documents(docs, rules, index)
    return scanned.select(F.col("row.doc_id").cast("long").alias("doc_id"), "spans")


def _redact_spans(text: Column, spans: Column, mask: str) -> Column:
    # substring scans from the start of its input, so pass it only the segments covering the range.
    def extract_range(segments: Column, start: Column, end: Column) -> Column:
        first, last = (
            F.floor(offset / _SEGMENT_CHARS).cast("int") for offset in (start, end)
        )
        segment_text = F.array_join(F.slice(segments, first + 1, last - first + 1), "")
        return F.substring(segment_text, start % _SEGMENT_CHARS + 1, end - start)

    def extract_unredacted_parts(segments: Column, merged_spans: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), merged_spans["end"])
        ends = F.concat(merged_spans["start"], F.array(F.length(text)))
        return F.zip_with(
            starts, ends, lambda start, end: extract_range(segments, start, end)
        )

    text_segments = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_SEGMENT_CHARS}}}"), 0)
    parts = let(
        text_segments,
        lambda segments: let(
            merge_spans(spans), partial(extract_unredacted_parts, segments)
        ),
    )
    return F.array_join(parts, mask)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all documents with each secret, or run of overlapping secrets, replaced by ``mask``.

    The ``n_chars`` column is updated if present. Rows without secrets, including those with null
    text, are unchanged.
    """
    scanned = _scan_documents(docs, rules, index)
    has_secrets = F.size("spans") > 0
    redacted = F.when(
        has_secrets, _redact_spans(F.col("row.text"), F.col("spans"), mask)
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        scanned.withColumn("redacted", redacted)
        .select(row.alias("row"))
        .select("row.*")
    )

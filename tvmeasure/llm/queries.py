"""Queries that run each operator on a directory of corpus tables and return auditable results.

Texts, spans and token ids are summarised as counts and hashes; the operators return them in full.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.llm.archive_reader import locate_records, read_records, resolve_revisits
from tvmeasure.llm.archive_writer import write_archives
from tvmeasure.llm.corpus import read_table
from tvmeasure.llm.decontamination import find_contamination
from tvmeasure.llm.line_quality import fit_line_quality, score_quality
from tvmeasure.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from tvmeasure.llm.quality_rules import evaluate_quality
from tvmeasure.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tvmeasure.llm.simhash import find_near_duplicate_groups
from tvmeasure.llm.substring_dedup import remove_repeated_passages
from tvmeasure.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tvmeasure.sources.scratch import new_staging_path

# Crawl policy as (verdict, host, path) tuples.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    scores = score_quality(docs, fit_line_quality(docs, labels.filter(~is_held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the 1024-token sequences and the CRC-32 of its token ids."""
    chunks = tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids"))
    return assign_chunks_to_sequences(chunks.drop("ids"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into as few sequences as possible."""
    return packing_layout(read_table(spark, corpus_dir, "documents"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``; pages that match no rule are allowed."""
    return classify_urls(
        read_table(spark, corpus_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words removed from each document by passage deduplication, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, corpus_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, along with its text statistics."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, corpus_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Archive all pages to the shared staging directory, then read back each record's metadata."""
    archives = write_archives(
        read_table(spark, corpus_dir, "pages"), new_staging_path(spark)
    )
    records = resolve_revisits(
        read_records(locate_records(archives)).drop("http_head", "payload")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the item ids."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a hash of the base rule matches.

    Base rule spans cover the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, corpus_dir, "documents"), rules).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )

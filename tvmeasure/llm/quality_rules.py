"""Document quality filtering with two base rules and outlier detection per language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.llm.corpus import row_key, text_or_empty, exclude_by_key
from tvmeasure.llm.expressions import let, positions, total
from tvmeasure.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NON_PROSE_CHAR = r"[^\p{Ll}\p{Lo}\p{M}\s]"
_REPEAT_WINDOW = 8
_DIVERSITY_WINDOW = 50

# Feature expressions mapped to their minimum standard deviations. The transforms make the
# distributions roughly symmetric, and no feature grows with text length.
_FEATURE_FLOORS = {
    "pow(n_words, -0.25D)": 0.08,
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.04,
    "n_marked / word_chars": 0.12,
    "sqrt(n_dup_lines / (n_lines + 4))": 0.16,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "n_varied / n_words": 0.07,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of its words are in repeated n-grams. It is an outlier if its distance
    from its cohort is in the top ``outlier_share`` expected for normally distributed features.
    Each cohort is fitted on its most concentrated ``support`` fraction and requires ``min_cohort``
    documents. In both cases, documents with identical statistics count once.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    outlier_share: float = 1e-4
    support: float = 0.75
    min_cohort: int = 30


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""
    starts = positions(F.size(words) - (_REPEAT_WINDOW - 1))

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW))
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, index: Column) -> Column:
            return F.least(
                F.get(sorted_starts, index + 1) - start, F.lit(_REPEAT_WINDOW)
            )

        return total(F.transform(sorted_starts, count_non_overlapping_words))

    # Fast path: most texts have no duplicate n-gram hashes, so their n-grams need no sorting.
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, _REPEAT_WINDOW))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(starts)
    duplicate_starts = let(
        F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
    )
    return F.when(all_distinct, 0).otherwise(let(duplicate_starts, count_covered_words))


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and their total length in code points
    - ``n_symbols``: occurrences of ``# * $ % & | < >``
    - ``n_marked``: uppercase letters, digits, punctuation and symbols
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by repeated 8-grams, including the first occurrence
    - ``n_varied``: distinct words per 50-word chunk, summed over all chunks
    """

    def build_counts(words: Column, lines: Column) -> Column:
        def count_distinct_words(start: Column) -> Column:
            return F.size(F.array_distinct(F.slice(words, start, _DIVERSITY_WINDOW)))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_marked": F.regexp_count(text, F.lit(_NON_PROSE_CHAR)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_varied": total(
                F.transform(
                    positions(F.size(words), _DIVERSITY_WINDOW), count_distinct_words
                )
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        words,
        lambda words_col: let(
            lines, lambda lines_col: build_counts(words_col, lines_col)
        ),
    )


def _cohort_key(*columns: str) -> Column:
    return F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))


def _fit_cohort_estimates(valid_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit each cohort on the first pool that is large enough: cohort, language, then corpus.

    Points are deduplicated before fitting, because duplicates of one text could exceed the
    trimmed fraction and bias the estimate.
    """
    levels = ["cohort", "language", F.lit("corpus")]
    pools = F.posexplode(F.array(*levels)).alias("level", "pool")
    points = stage(
        valid_docs.select(pools, "point").groupBy("level", "pool", "point").count()
    )
    # The corpus-level pool has no fallback, so duplicates count towards its size.
    pool_size = F.sum(
        F.when(F.col("level") == len(levels) - 1, F.col("count")).otherwise(1)
    )
    eligible_pools = (
        points.groupBy("pool")
        .agg(pool_size.alias("size"))
        .filter(F.col("size") >= rules.min_cohort)
    )
    candidate_pools = (
        valid_docs.select("cohort", "language").distinct().select("cohort", pools)
    )
    most_specific_pool = F.min_by("pool", "level").alias("pool")
    cohort_pools = stage(
        lookup_join(candidate_pools, eligible_pools, "pool")
        .groupBy("cohort")
        .agg(most_specific_pool)
    )
    training_points = lookup_join(
        points, cohort_pools.select("pool").distinct(), "pool"
    )
    training_points = stage(
        training_points.select(F.col("pool").alias("cohort"), "point")
    )
    estimates = fit_mcd(
        training_points, list(_FEATURE_FLOORS.values()), rules.support, min_rows=1
    )
    estimates = stage(
        estimates.select(F.col("cohort").alias("pool"), "centre", "precision")
    )
    return lookup_join(cohort_pools, estimates, "pool").drop("pool")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    doc_stats = docs.select(
        row_key("lang", "source"),
        _cohort_key("lang", "source").alias("cohort"),
        _cohort_key("lang").alias("language"),
        compute_text_statistics(text_or_empty()).alias("counts"),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    features = (
        stage(doc_stats.select("key", "cohort", "language", "counts.*"))
        .withColumn("base_failed", (n_words < max(rules.min_words, 1)) | is_repetitive)
        .withColumn(
            "point",
            F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURE_FLOORS))),
        )
    )
    valid_docs = stage(
        features.filter(~F.col("base_failed")).select("cohort", "language", "point")
    )
    max_distance = (
        chi_square_quantile(1 - rules.outlier_share, len(_FEATURE_FLOORS)) ** 0.5
    )
    is_outlier = F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return (
        lookup_join(
            features,
            stage(_fit_cohort_estimates(valid_docs, rules)),
            "cohort",
            how="left",
        )
        .withColumn("distance", F.sqrt(squared_distance(len(_FEATURE_FLOORS))))
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .drop("cohort", "language", "point", "centre", "precision")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row against the quality rules.

    Returns ``doc_id``, the :func:`compute_text_statistics` counts, ``base_failed``, ``distance``
    and ``kept``.

    Documents that pass the base rules are grouped into cohorts by ``lang`` and ``source``, with
    null treated as a regular value. ``distance`` is the Mahalanobis distance from the cohort's
    minimum covariance determinant estimate. A cohort with too few distinct documents falls back
    to its language, then to the whole corpus. ``distance`` is null for all rows if fewer than
    ``min_cohort`` pass in total, in which case only the base rules apply.

    Null and blank texts have zero counts and fail. Duplicate rows count once in an estimate and
    get the same result. A corpus of identical documents has no outliers. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules).select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, unchanged."""
    return exclude_by_key(
        docs,
        _apply_quality_rules(docs, rules).filter(~F.col("kept")),
        row_key("lang", "source"),
    )

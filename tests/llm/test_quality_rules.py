"""Test text metrics against a Python reference and the MCD fit against known distributions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df
from tvmeasure.llm import queries
from tvmeasure.llm.quality_rules import drop_low_quality, evaluate_quality
from tvmeasure.llm.robust_covariance import chi_square_cdf, chi_square_quantile, fit_mcd

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
COHORT_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_mcd(points: np.ndarray, subset: np.ndarray) -> np.ndarray:
    """Estimate the MCD covariance using concentration steps with an exact sort of distances."""
    for _ in range(100):
        centred = points - subset.mean(axis=0)
        distances = (centred @ np.linalg.inv(np.cov(subset.T)) * centred).sum(axis=1)
        subset = points[np.argsort(distances)[: len(points) * 3 // 4]]
    return np.cov(subset.T) * 0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5)


def test_sample_corpus_keeps_clean_and_rejects_low_quality_documents(spark, small):
    rows = queries.quality_verdicts(spark, small).collect()
    texts = dict(read_sample_rows(small, "documents", "doc_id", "text"))
    assert sorted(row[:7] for row in rows) == [
        (i, *reference_counts(texts[i])) for i in sorted(texts)
    ]
    labels = dict(read_sample_rows(small, "labels", "doc_id", "quality"))
    clean_kept = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if labels.get(row.doc_id) == 0]
    assert np.mean(clean_kept) > 0.99 and np.mean(low_quality_kept) < 0.05


def test_edge_cases_in_corpus_too_small_for_mcd_fit(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n \nx\n \nx \nx\r\nx",
        "a " * 9,
        f"{ngram} {prose(1, 37)} {ngram}",
        f"{ngram} i {prose(1, 42)} {ngram} i",
        f"{prose(2, 30_000)} <&> {prose(2, 100)}",
    ]
    rows = [*enumerate(texts), (None, prose(3, 20)), (3, "one"), (3, prose(3, 19))]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [
        (i, *reference_counts(text), not reference_counts(text)[-1], None)
        for i, text in rows
    ]
    assert collect_row_counts(
        verdicts_df, *BASE_COLUMNS, "base_failed", "kept", "distance"
    ) == Counter(expected)


def test_outliers_are_detected_per_cohort(spark):
    def make_pipe_delimited_text(seed: int) -> str:
        return prose(seed, 90).replace(" ", " | ")

    rows = [(i, prose(i, 60 + i), "en", "web") for i in range(200)]
    rows += [(200 + i, make_pipe_delimited_text(i), "en", None) for i in range(40)]
    rows += [(300 + i, prose(1, 50), None, None) for i in range(40)]
    rows += [
        (400, prose(400, 80), "en", "rare"),
        (401, prose(401, 30_000), "en", "web"),
    ]
    outliers = [
        (200, make_pipe_delimited_text(0), "en", "web"),
        (500, prose(5, 90), "en", None),
    ]
    outliers += [(None, make_pipe_delimited_text(1), "en", "rare")]
    schema = "doc_id long, text string, lang string, source string"
    docs_df = with_conflicting_columns(create_df(spark, schema, rows + outliers))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == Counter(rows)


@pytest.mark.parametrize(
    ("n_clean", "n_junk", "n_copies"), [(200, 20, 110), (22, 0, 11)]
)
def test_rejects_low_quality_duplicates_making_up_a_third_of_rows(
    spark, n_clean, n_junk, n_copies
):
    # Synthetic low-quality text: prose with pipe-delimited words.
    low_quality = [prose(seed, 90).replace(" ", " | ") for seed in range(n_junk + 1)]
    texts = [
        *(prose(i, 60 + i) for i in range(n_clean)),
        *low_quality[1:],
        *[low_quality[0]] * n_copies,
    ]
    rows = [(i, text, "en", "web") for i, text in enumerate(texts)]
    verdicts_df = evaluate_quality(create_df(spark, COHORT_DOCS_SCHEMA, rows))
    assert collect_row_counts(verdicts_df, "doc_id", "base_failed", "kept") == Counter(
        (i, False, i < n_clean) for i in range(len(texts))
    )


def test_keeps_all_rows_when_documents_are_identical(spark):
    rows = [(i, prose(1, 50), "en", "web") for i in range(40)]
    verdicts_df = evaluate_quality(create_df(spark, COHORT_DOCS_SCHEMA, rows))
    assert collect_row_counts(verdicts_df, "kept", "distance") == {(True, 0.0): 40}


def test_rare_languages_fall_back_to_global_fit(spark):
    clean = [(i, prose(i, 60 + i), "en", "web") for i in range(60)]
    clean += [
        (100 + i, prose(100 + i, 80), lang, "web")
        for i, lang in enumerate(["de", None])
    ]
    # Synthetic low-quality text: prose with pipe-delimited words.
    pipe_delimited = prose(0, 90).replace(" ", " | ")
    low_quality = [
        (200 + i, pipe_delimited, lang, "web")
        for i, lang in enumerate(["de", None, *["fr"] * 35])
    ]
    verdicts = evaluate_quality(
        create_df(spark, COHORT_DOCS_SCHEMA, clean + low_quality)
    ).collect()
    assert sorted(row.doc_id for row in verdicts if row.kept) == [
        row[0] for row in clean
    ]
    assert sum(row.distance is not None for row in verdicts) == len(clean + low_quality)


def test_mcd_fit_is_robust_to_20_percent_clustered_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[4.0, 1.5, 0.0], [1.5, 1.0, 0.2], [0.0, 0.2, 2.0]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    cohorts = {
        "clean": inliers,
        "mixed": np.vstack([inliers, rng.normal([9, -6, 3], 0.5, (1000, 3))]),
    }
    rows = [
        (name, point.tolist()) for name, points in cohorts.items() for point in points
    ]
    points_df = create_df(
        spark, "cohort string, point array<double>", [*rows, ("few", [0.0] * 3)]
    )
    fits = {row.cohort: row for row in fit_mcd(points_df, [1e-3] * 3).collect()}
    assert set(fits) == set(cohorts)
    for name, sample in cohorts.items():
        estimate = np.linalg.inv(np.reshape(fits[name].precision, (3, 3)))
        assert fits[name].centre == pytest.approx([1, 2, 3], abs=0.15)
        assert estimate == pytest.approx(reference_mcd(sample, inliers), abs=0.3)
        assert fits[name].log_det == pytest.approx(np.linalg.slogdet(estimate)[1])
    with pytest.warns(UserWarning, match="still shrinking"):
        fit_mcd(points_df, [1e-3] * 3, max_steps=1)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.0128, abs=1e-4)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []

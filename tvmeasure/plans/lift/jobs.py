"""Jobs that measure conversion lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tvmeasure.models import control_weights
from tvmeasure.operators import lift
from tvmeasure.operators.deals import DealBook
from tvmeasure.plans.lift import client_report
from tvmeasure.scope import DEFAULT_SCOPE, Scope
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables
from tvmeasure.sources.webhook import Webhook


def _build_lift_study(
    spark: SparkSession, source: Source, scope: Scope
) -> lift.LiftStudy:
    return lift.LiftStudy(DealBook(Tables.open(spark, source), scope))


def lift_counts(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each deal's universe, converters, impressions, reach and exposed converters.

    Impressions and conversions are limited to the deal's universe. A converter counts as
    exposed whether it saw the ad before or after using the app.
    """
    return _build_lift_study(spark, source, scope).counts()


def lift_report(
    spark: SparkSession,
    source: Source | DataFrame,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Report each deal's reach, frequency, exposed and unexposed conversion rates and lift.

    Instead of the feeds, ``source`` may be a DataFrame with the five counts of
    :func:`lift_counts` precomputed, for example by an external platform. Writes ``lift_report``.
    """
    counts = (
        source
        if isinstance(source, DataFrame)
        else lift_counts(spark, source, scope=scope)
    )
    return Output(spark, output).publish(
        "lift_report", lift.compute_lift_metrics(counts)
    )


def lift_significance(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute a 95% confidence interval for each deal's lift and test whether it differs from zero.

    No multiple-comparison correction is applied across deals.
    """
    return lift.compute_lift_significance(lift_counts(spark, source, scope=scope))


def lift_breakdown(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute lift per campaign, flight and creative against TVs with no exposure to the deal."""
    return lift.compute_lift_by_placement(DealBook(Tables.open(spark, source), scope))


def lift_by_frequency(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each deal's lift by exposure frequency."""
    return lift.compute_lift_by_frequency(_build_lift_study(spark, source, scope))


def lift_by_app(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure each deal's lift on every app, to reveal halo effects and gains for competitors."""
    return lift.compute_lift_by_app(_build_lift_study(spark, source, scope))


def conversion_timing(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count each deal's exposed converters that used the app only before their first exposure.

    The lift report includes them, although the ad cannot have caused their conversion. For TVs
    that converted only afterwards, this reports the mean time from first exposure to first use.
    """
    return lift.compute_conversion_timing(_build_lift_study(spark, source, scope))


def lift_pre_post(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Adjust lift for baseline usage by comparing both groups before and during the window."""
    return lift.compute_pre_post_lift(_build_lift_study(spark, source, scope))


def lift_matched_control(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure lift against a control group of unexposed TVs matched on prior app usage."""
    return lift.compute_matched_control_lift(_build_lift_study(spark, source, scope))


def propensity_weighted_lift(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Correct each deal's lift for targeting bias by propensity-weighting the unexposed TVs."""
    return control_weights.compute_propensity_weighted_rates(
        _build_lift_study(spark, source, scope)
    )


def control_raking_weights(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Weight each deal's unexposed TVs to match the exposed group on model year and screen size."""
    return control_weights.compute_raking_weights(
        _build_lift_study(spark, source, scope)
    )


def deal_report_run(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    webhook: Webhook | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the client report end to end and return a per-deal summary of its output tables.

    Inputs are validated before anything is written, and each stage is logged. A failure is
    stored as an alert, posted to ``webhook`` if one is given, and re-raised. Retrying with the
    same ``scope`` and ``output`` skips completed stages.
    """
    return client_report.run(
        Tables.open(spark, source), scope, Output(spark, output), webhook
    )

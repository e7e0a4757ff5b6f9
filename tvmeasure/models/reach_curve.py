"""Forecast a campaign's final reach from the first half of its impressions.

Reach roughly follows a power law in impressions. By the Good-Turing estimate, the probability
that the next impression reaches a new viewer is the share of impressions served to viewers seen
exactly once. The exponent is therefore the share of reached viewers with a frequency of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.operators.feeds import get_impression_rows
from tvmeasure.operators.reach import CAMPAIGN_VIEWER_KEY, filter_identified_impressions
from tvmeasure.operators.skew import HotKeys
from tvmeasure.operators.timeline import RunningAggregator, transform_timelines, total
from tvmeasure.sources.scratch import stage


def _curve_point(name: str) -> list[Column]:
    frequency = F.col(name)
    return [
        F.sum(frequency).alias(f"{name}_impressions"),
        F.count_if(frequency > 0).alias(f"{name}_reach"),
        F.count_if(frequency == 1).alias(f"{name}_seen_once"),
    ]


def _build_reach_curves(served: DataFrame, running: RunningAggregator) -> DataFrame:
    """Compute each campaign's reach curve at 25%, 50% and 100% of its impressions."""
    window_cols = (["campaign_id"], ["event_ts", "event_id"])
    one = F.lit(1)
    ranked = running(served.distinct(), *window_cols, before=total(one))
    before, after = F.col("before"), F.col("after")
    return (
        running(ranked, *window_cols, backwards=True, after=total(one))
        .groupBy(*CAMPAIGN_VIEWER_KEY)
        .agg(
            F.count_if(3 * before <= after).alias("early"),
            F.count_if(before <= after).alias("known"),
            F.count("*").alias("actual"),
        )
        .groupBy("campaign_id")
        .agg(*_curve_point("early"), *_curve_point("known"), *_curve_point("actual"))
    )


def _log_growth(start: str, end: str) -> Column:
    """Return the log growth in reach that the power law predicts between two curve points."""
    exponent = F.col(f"{start}_seen_once") / F.col(f"{start}_reach")
    return exponent * F.log(F.col(f"{end}_impressions") / F.col(f"{start}_impressions"))


def forecast_reach(delivery: DataFrame) -> DataFrame:
    """Return each campaign's reach at half and full delivery, and its forecast final reach.

    A single correction factor, shared by all campaigns, is calibrated by forecasting reach at
    50% of delivery from the first 25%.
    """
    served = filter_identified_impressions(get_impression_rows(delivery)).select(
        "event_id", "event_ts", *CAMPAIGN_VIEWER_KEY
    )
    curves = stage(
        transform_timelines(
            served, HotKeys.find(delivery, "campaign_id"), _build_reach_curves
        )
    )
    weight = F.sqrt("early_reach")
    observed = F.sum(weight * F.log(F.col("known_reach") / F.col("early_reach")))
    predicted = F.sum(weight * _log_growth("early", "known"))
    correction = curves.agg(
        F.coalesce(F.try_divide(observed, predicted), F.lit(1.0))
    ).scalar()

    known_reach = F.col("known_reach")
    max_reach = known_reach + F.col("actual_impressions") - F.col("known_impressions")
    forecast = F.least(
        known_reach * F.exp(correction * _log_growth("known", "actual")), max_reach
    )
    return curves.select(
        "campaign_id",
        F.col("actual_impressions").alias("impressions"),
        "known_reach",
        "actual_reach",
        forecast.alias("forecast_reach"),
    )

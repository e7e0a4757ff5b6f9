"""Score audience IDs and sellers for invalid traffic (ads no household could have watched).

There are no labels, so each ID is scored on four separate signals, each between 0 and 1:

- ``volume``: far more impressions than a typical ID receives;
- ``burst``: more impressions in one hour than fit in an hour of television;
- ``round_the_clock``: impressions spread evenly over the day, with no daily viewing pattern;
- ``no_activity``: impressions on days when the TV reported no other activity.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import sum_where
from tvmeasure.functions.times import to_utc_date
from tvmeasure.operators.feeds import deduplicate_impressions, union_all
from tvmeasure.operators.identity import get_device_links
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.tables import Tables

# Weight of each signal at its maximum. Extreme volume or a burst alone is enough to flag an ID.
# The other two are not, because shift workers and TVs that never report also trigger them.
SIGNAL_WEIGHTS = {
    "volume": 0.7,
    "burst": 0.8,
    "round_the_clock": 0.45,
    "no_activity": 0.45,
}
FLAG_THRESHOLD = 0.5

_MEASURES = (*SIGNAL_WEIGHTS, "score", "flagged_share")

# Each signal ramps linearly from 0 at the first threshold to 1 at the second.
_VOLUME_DEVIATION_THRESHOLDS = (2.0, 5.0)
_HOURLY_IMPRESSION_THRESHOLDS = (30, 90)
_DAILY_RHYTHM_THRESHOLDS = (0.2, 0.05)
_INACTIVE_SHARE_THRESHOLDS = (0.6, 1.0)

# Shares are noisy in small samples. At this impression count they get half weight.
_HALF_CONFIDENCE = 25


def _linear_ramp(value: Column, thresholds: tuple[float, float]) -> Column:
    start, end = thresholds
    return F.least(F.greatest((value - start) / (end - start), F.lit(0.0)), F.lit(1.0))


def _get_active_days(tables: Tables) -> DataFrame:
    """Return the dates on which each ID's TV reported activity, by event time or load time."""
    timestamp_cols = {
        "hardware_event": "event_ts",
        "app_open": "event_ts",
        "app_session": "start_ts",
    }
    device_days = union_all(
        tables[feed].select(
            "device_key",
            F.explode(F.array(to_utc_date(ts_col), to_utc_date("partition_ts"))).alias(
                "day"
            ),
        )
        for feed, ts_col in timestamp_cols.items()
    )
    audience_days = device_days.distinct().join(
        get_device_links(tables["identity_map"]), "device_key"
    )
    return audience_days.select(
        "audience_id", "day", F.lit(True).alias("active")
    ).distinct()


def _compute_id_signals(hourly_counts: DataFrame, tables: Tables) -> DataFrame:
    angle = F.col("hour") * (2 * math.pi / 24)
    impressions = F.col("impressions")
    # Mean resultant length of the hour of day: 1 for a single hour, 0 for a uniform distribution.
    resultant_length = F.hypot(
        F.sum(impressions * F.cos(angle)), F.sum(impressions * F.sin(angle))
    ) / F.sum(impressions)
    id_stats = stage(
        hourly_counts.groupBy("audience_id", "day", "hour")
        .agg(F.sum(impressions).alias("impressions"))
        .join(_get_active_days(tables), ["audience_id", "day"], "left")
        .groupBy("audience_id")
        .agg(
            F.sum(impressions).alias("impressions"),
            F.max(impressions).alias("busiest_hour"),
            resultant_length.alias("rhythm"),
            (sum_where(F.isnull("active"), "impressions") / F.sum(impressions)).alias(
                "silent_share"
            ),
        )
    )
    log_mean, log_stddev = id_stats.agg(
        F.avg(F.log(impressions)), F.stddev_pop(F.log(impressions))
    ).first()
    z_score = (F.log(impressions) - (log_mean or 0.0)) / (log_stddev or 1.0)
    confidence = impressions / (impressions + _HALF_CONFIDENCE)
    valid_prob = reduce(
        mul, (1 - weight * F.col(signal) for signal, weight in SIGNAL_WEIGHTS.items())
    )
    return id_stats.select(
        "audience_id",
        "impressions",
        _linear_ramp(z_score, _VOLUME_DEVIATION_THRESHOLDS).alias("volume"),
        _linear_ramp(F.col("busiest_hour"), _HOURLY_IMPRESSION_THRESHOLDS).alias(
            "burst"
        ),
        (confidence * _linear_ramp(F.col("rhythm"), _DAILY_RHYTHM_THRESHOLDS)).alias(
            "round_the_clock"
        ),
        (
            confidence * _linear_ramp(F.col("silent_share"), _INACTIVE_SHARE_THRESHOLDS)
        ).alias("no_activity"),
    ).withColumn("score", 1 - valid_prob)


def _compute_seller_scores(hourly_counts: DataFrame, id_scores: DataFrame) -> DataFrame:
    impressions = F.col("impressions")
    identified = sum_where(F.isnotnull("audience_id"), "impressions")

    def weighted_mean(name: str) -> Column:
        return F.try_divide(F.sum(impressions * F.col(name)), identified)

    return (
        hourly_counts.filter(F.isnotnull("seller_id"))
        .groupBy("audience_id", "seller_id")
        .agg(F.sum(impressions).alias("impressions"))
        .join(id_scores.select("audience_id", *_MEASURES), "audience_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum(impressions).alias("impressions"),
            identified.alias("identified"),
            *[weighted_mean(name).alias(name) for name in _MEASURES],
        )
    )


def compute_traffic_scores(tables: Tables) -> DataFrame:
    """Return the signals, ``score`` and ``flagged`` status of every ID and seller with impressions.

    A seller's signals and score are those of its viewers, averaged over its ``identified``
    impressions. ``flagged_share`` is the fraction of those impressions served to flagged IDs.
    A low score is therefore weak evidence for a seller with few identified viewers, and a seller
    with none has null ``score`` and ``flagged`` values.
    """
    time_cols = (to_utc_date("event_ts").alias("day"), F.hour("event_ts").alias("hour"))
    hourly_counts = stage(
        deduplicate_impressions(
            tables["ad_delivery"], "audience_id", "seller_id", *time_cols
        )
        .groupBy("audience_id", "seller_id", "day", "hour")
        .agg(F.count("*").alias("impressions"))
    )
    is_flagged = F.col("score") >= FLAG_THRESHOLD
    id_scores = _compute_id_signals(
        hourly_counts.filter(F.isnotnull("audience_id")), tables
    ).withColumns(
        {"identified": F.col("impressions"), "flagged_share": is_flagged.cast("double")}
    )
    subjects = union_all(
        scores.select(
            F.lit(kind).alias("subject_kind"),
            F.col(f"{kind}_id").alias("subject_id"),
            "impressions",
            "identified",
            *_MEASURES,
        )
        for kind, scores in (
            ("audience", id_scores),
            ("seller", _compute_seller_scores(hourly_counts, id_scores)),
        )
    )
    return subjects.withColumn("flagged", is_flagged)

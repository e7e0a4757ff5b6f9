"""Forecast hourly active TVs from the daily and weekly seasonality of recent weeks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.functions.times import (
    HOUR,
    timestamp_lit,
    time_bucket,
    time_bucket_start,
)

_DAY, _WEEK = 24, 168
HISTORY_WEEKS = 6

# Weight of each week relative to the next, so that the forecast tracks changes in level.
WEEKLY_DECAY = 0.8

# At this TV count, the forecast gives equal weight to the hour-of-week mean and the less noisy
# hour-of-day mean.
SHRINKAGE_TVS = 10.0


def forecast_supply(
    launches: DataFrame, as_of: datetime, horizon_hours: int = 2 * _WEEK
) -> DataFrame:
    """Return actual, seasonal naive and forecast active TVs per country and hour from ``as_of``."""
    first_hour = time_bucket(timestamp_lit(as_of), HOUR)
    hour = F.col("hour")
    events = launches.dropna(subset=["device_key", "event_ts"]).select(
        F.col("partition_country").alias("country"),
        (time_bucket("event_ts", HOUR) - first_hour).alias("hour"),
        "device_key",
        F.when(
            F.col("partition_ts") < timestamp_lit(as_of), F.col("partition_ts")
        ).alias("known_at"),
    )
    active_counts = (
        events.filter(hour.between(-HISTORY_WEEKS * _WEEK, horizon_hours - 1))
        .groupBy("country", "hour", "device_key")
        .agg(F.min("known_at").alias("known_at"))
        .groupBy("country", "hour")
        .agg(F.count("*").alias("actual_tvs"), F.count("known_at").alias("known_tvs"))
    )
    # Zero-fill hours without launches, except those before a country's feed started.
    history_start = F.least(
        time_bucket(F.min("known_at"), HOUR) - first_hour, F.lit(-_WEEK)
    )
    hour_range = F.sequence(
        F.greatest(history_start, F.lit(-HISTORY_WEEKS * _WEEK)),
        F.lit(horizon_hours - 1),
    )
    hourly_series = (
        events.filter(F.isnotnull("known_at"))
        .groupBy("country")
        .agg(F.explode(hour_range).alias("hour"))
        .join(active_counts, ["country", "hour"], "left")
        .fillna(0, ["actual_tvs", "known_tvs"])
        .repartition("country")
    )

    hour_of_week_window, hour_of_day_window = (
        Window.partitionBy("country", F.pmod(hour, period)) for period in (_WEEK, _DAY)
    )
    weight = F.when(hour < 0, F.pow(WEEKLY_DECAY, F.floor((-1 - hour) / _WEEK)))
    hour_of_week_mean, pooled_mean = (
        F.sum(weight * F.col("known_tvs")).over(window) / F.sum(weight).over(window)
        for window in (hour_of_week_window, hour_of_day_window)
    )
    last_week_tvs = F.max(F.when(hour.between(-_WEEK, -1), F.col("known_tvs"))).over(
        hour_of_week_window
    )
    return (
        hourly_series.withColumn("naive_tvs", last_week_tvs)
        .withColumn(
            "forecast_tvs",
            pooled_mean
            + (hour_of_week_mean - pooled_mean)
            * pooled_mean
            / (pooled_mean + SHRINKAGE_TVS),
        )
        .filter(hour >= 0)
        .withColumn("hour_start", time_bucket_start(first_hour + hour, HOUR))
        .select("country", "hour_start", "actual_tvs", "naive_tvs", "forecast_tvs")
    )

"""Scan, clean and monitor the four event feeds."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import first_ad_id, is_impression, viewer_audience_id
from tvmeasure.functions.times import DAY, to_utc_date, is_in_period
from tvmeasure.scope import Period

BASELINE_DAYS = 7
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5

# An event counts as very late when its load time lags its event time by more than this.
MAX_LATENESS = 2 * DAY

# A landed feed has one partition per country code, one for other values and one for quarantine.
_COUNTRY_CODE = "[A-Z]{2}"
UNKNOWN_COUNTRY, ALL_COUNTRIES = "unknown", "all"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def filter_by_load_period(
    feed: DataFrame, period: Period, country: str | None = None
) -> DataFrame:
    """Filter a feed by load period and optional country, pruning partitions of landed feeds."""
    if country is not None:
        country_column = (
            "device_country"
            if "device_country" in feed.columns
            else "partition_country"
        )
        feed = feed.filter(F.col(country_column) == country)
        if "load_country" in feed.columns:
            partition = (
                country if re.fullmatch(_COUNTRY_CODE, country) else UNKNOWN_COUNTRY
            )
            feed = feed.filter(F.col("load_country").isin(partition, ALL_COUNTRIES))
    if "load_date" in feed.columns:
        if period.start is not None:
            feed = feed.filter(F.col("load_date") >= period.start.date())
        if period.end is not None:
            feed = feed.filter(F.col("load_date") <= period.end.date())
    return feed.filter(is_in_period("partition_ts", period))


def exceeds_max_lateness() -> Column:
    """Return whether a row was loaded more than :data:`MAX_LATENESS` after its event time."""
    return F.col("partition_ts") - MAX_LATENESS > F.col("event_ts")


def get_impression_rows(delivery: DataFrame) -> DataFrame:
    """Return impression rows, including duplicates, with ``audience_id`` and ``ad_id`` added."""
    id_columns = {"audience_id": viewer_audience_id(), "ad_id": first_ad_id()}
    return delivery.filter(is_impression()).withColumns(id_columns)


def deduplicate_impressions(delivery: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``event_id`` and ``columns`` from :func:`get_impression_rows`, one row per event.

    Rows with the same event id are duplicates, so only the requested columns are shuffled.
    """
    return get_impression_rows(delivery).select("event_id", *columns).distinct()


def landing_partition_columns(feed_name: str) -> dict[str, Column]:
    """Return the ``load_date`` and ``load_country`` partition expressions for a feed."""
    country = F.col(
        "device_country" if feed_name == "ad_delivery" else "partition_country"
    )
    is_valid_code = country.rlike(rf"\A{_COUNTRY_CODE}\z")
    return {
        "load_date": to_utc_date("partition_ts"),
        # Spark must infer this as non-nullable, or it re-sorts already sorted rows on write.
        "load_country": F.coalesce(
            F.when(is_valid_code, country), F.lit(UNKNOWN_COUNTRY)
        ),
    }


def rejection_reason(feed_name: str) -> Column:
    """Return the rejection reason for a row of the given feed, or null if the row is valid."""
    required = {
        "ad_delivery": ("event_kind", "campaign_id"),
        "app_session": ("device_key", "start_ts", "end_ts"),
    }.get(feed_name, ("device_key",))
    reasons = [F.when(F.isnull(column), f"missing_{column}") for column in required]
    if feed_name == "app_session":
        reasons.append(F.when(F.col("end_ts") < F.col("start_ts"), "ends_before_start"))
    return F.coalesce(*reasons)


def _compute_daily_volume(feed_name: str, feed: DataFrame) -> DataFrame:
    event_time = F.col("end_ts" if feed_name == "app_session" else "event_ts")
    return (
        feed.groupBy(to_utc_date("partition_ts").alias("loaded_on"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.count_if(F.col("partition_ts") - DAY > event_time).alias("late_rows"),
        )
        .withColumn("feed", F.lit(feed_name))
    )


def check_load_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each feed's row count per calendar day with the median of the preceding week."""
    next_load = F.lead("loaded_on").over(
        Window.partitionBy("feed").orderBy("loaded_on")
    )
    has_load = F.col("load_date") == F.col("loaded_on")
    daily_counts = (
        union_all(_compute_daily_volume(name, feed) for name, feed in feeds.items())
        .withColumn("quiet_until", F.coalesce(F.date_sub(next_load, 1), "loaded_on"))
        .withColumn("load_date", F.explode(F.sequence("loaded_on", "quiet_until")))
        .select(
            "feed",
            "load_date",
            *[
                F.when(has_load, F.col(n)).otherwise(0).alias(n)
                for n in ("feed_rows", "late_rows")
            ],
        )
    )
    baseline_window = (
        Window.partitionBy("feed").orderBy("load_date").rowsBetween(-BASELINE_DAYS, -1)
    )
    volumes = F.sort_array(F.collect_list("feed_rows").over(baseline_window))
    median = F.when(
        F.size(volumes) == BASELINE_DAYS, F.get(volumes, BASELINE_DAYS // 2)
    )
    row_count = F.col("feed_rows")
    baseline = F.col("baseline")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count < LOW_VOLUME_RATIO * baseline, "low")
        .when(row_count > HIGH_VOLUME_RATIO * baseline, "high")
        .otherwise("ok")
    )
    return daily_counts.withColumn("baseline", median).withColumn("status", status)

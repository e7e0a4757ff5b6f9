"""Audit ad delivery against flight schedules and restate totals for late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import sum_where
from tvmeasure.functions.times import to_utc_date
from tvmeasure.operators.deals import select_ad_objects
from tvmeasure.operators.feeds import deduplicate_impressions
from tvmeasure.operators.skew import HotKeys, skew_join


def audit_flights(delivery: DataFrame, ad_object: DataFrame) -> DataFrame:
    """Return each flight's status and its out-of-schedule and wrong-campaign impression counts."""
    flights = select_ad_objects(ad_object, "flight", "campaign_id").withColumnRenamed(
        "campaign_id", "scheduled_campaign"
    )
    flight_events = delivery.filter(F.isnotnull("flight_id"))
    impressions = deduplicate_impressions(
        flight_events, "flight_id", "campaign_id", "event_ts"
    )
    conditions = {
        "impressions": F.lit(True),
        "before_start": F.col("event_ts") < F.col("flight_start"),
        "after_end": F.col("event_ts") > F.col("flight_end"),
        "wrong_campaign": F.col("campaign_id") != F.col("scheduled_campaign"),
    }
    flight_counts = (
        skew_join(
            impressions, flights, HotKeys.find(flight_events, "flight_id"), "left"
        )
        .groupBy("flight_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    status = (
        F.when(F.isnull("known"), "unknown")
        .when(F.isnull("impressions"), "idle")
        .otherwise("delivered")
    )
    return (
        flight_counts.join(
            flights.select("flight_id", F.lit(True).alias("known")), "flight_id", "full"
        )
        .select("flight_id", status.alias("status"), *conditions)
        .fillna(0, list(conditions))
    )


def count_daily_loads(delivery: DataFrame) -> DataFrame:
    """Count the impressions ``loaded`` per campaign, event date and load date."""
    dates = (
        to_utc_date("event_ts").alias("event_date"),
        to_utc_date("partition_ts").alias("load_date"),
    )
    return (
        deduplicate_impressions(delivery, "campaign_id", *dates)
        .groupBy("campaign_id", "event_date", "load_date")
        .agg(F.count("*").alias("loaded"))
    )


def restate_daily_totals(
    loads: DataFrame, published: DataFrame | None = None
) -> DataFrame:
    """Merge :func:`count_daily_loads` output into the ``published`` daily campaign totals.

    Each row stores its counts per load date in the ``loads`` column. Reprocessing a load date
    replaces its earlier, possibly partial, count (keeping the larger) instead of adding to it.
    """
    if published is not None:
        loads = (
            loads.unionByName(
                published.select("campaign_id", "event_date", F.inline("loads"))
            )
            .groupBy("campaign_id", "event_date", "load_date")
            .agg(F.max("loaded").alias("loaded"))
        )
    is_late = F.col("load_date") > F.col("event_date")
    return loads.groupBy("campaign_id", "event_date").agg(
        sum_where(~is_late, "loaded").alias("first_reported"),
        sum_where(is_late, "loaded").alias("late_impressions"),
        F.sum("loaded").alias("impressions"),
        F.count_if(is_late).alias("restatements"),
        F.max("load_date").alias("last_load_date"),
        F.collect_list(F.struct("load_date", "loaded")).alias("loads"),
    )

"""Universe composition and trends over time.

Window functions here operate on one row per day or week, so partition size is bounded by the
date range rather than by the number of events per TV.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.functions.measures import sum_where
from tvmeasure.functions.times import to_utc_date, timestamp_lit, week_of
from tvmeasure.operators.universe import SOURCES, resolve_country_sightings

MEMBERSHIPS = ("both", "legacy_only", "current_only")


def compute_source_overlap(signal_rows: DataFrame, identity: DataFrame) -> DataFrame:
    """Count ids by country and source combination, with their share of the country total."""
    source_flags = {f"in_{source}": F.col("source") == source for source in SOURCES}
    country_total = F.sum("audience").over(Window.partitionBy("country"))
    return (
        resolve_country_sightings(signal_rows, identity, source=F.col("source"))
        .groupBy("country", "audience_id")
        .agg(*[F.bool_or(flag).alias(name) for name, flag in source_flags.items()])
        .groupBy("country", *source_flags)
        .agg(F.count("*").alias("audience"))
        .withColumn("share", F.col("audience") / country_total)
    )


def compute_rolling_universe_size(
    signal_rows: DataFrame, identity: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact rolling distinct id counts by country and date for each of ``window_days``.

    Each sighting counts its id until the window expires or the id is seen again. A cumulative
    sum of these entry and exit deltas avoids a distinct count per date.
    """
    next_seen = F.lead("seen_date").over(
        Window.partitionBy("country", "audience_id").orderBy("seen_date")
    )
    interval_counts = (
        resolve_country_sightings(
            signal_rows, identity, seen_date=to_utc_date("partition_ts")
        )
        .select("country", "audience_id", "seen_date")
        .distinct()
        .withColumn("next_seen", next_seen)
        .groupBy("country", "seen_date", "next_seen")
        .count()
    )

    def build_delta(days: int, date: Column, sign: int) -> Column:
        delta = (sign * F.col("count")).alias("ids")
        return F.struct(F.lit(days).alias("span"), date.alias("seen_date"), delta)

    entries = [build_delta(n, F.col("seen_date"), 1) for n in window_days]
    exits = [
        build_delta(n, F.least("next_seen", F.date_add("seen_date", n)), -1)
        for n in window_days
    ]
    cumulative_window = Window.partitionBy("country").orderBy("seen_date")
    return (
        interval_counts.select("country", F.inline(F.array(*entries, *exits)))
        .groupBy("country", "seen_date")
        .agg(
            F.bool_or(F.col("ids") > 0).alias("has_sighting"),
            *[
                F.sum(sum_where(F.col("span") == n, "ids"))
                .over(cumulative_window)
                .alias(f"audience_{n}d")
                for n in window_days
            ],
        )
        .filter("has_sighting")
        .drop("has_sighting")
    )


def compute_weekly_churn(signal_rows: DataFrame, identity: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned ids by country and week."""
    previous_week = F.date_sub("week_start", 7)
    audience_window = Window.partitionBy("country", "audience_id").orderBy("week_start")
    weekly_counts = (
        resolve_country_sightings(
            signal_rows, identity, week_start=week_of("partition_ts")
        )
        .select("country", "audience_id", "week_start")
        .distinct()
        .withColumn("last_active", F.lag("week_start").over(audience_window))
        .groupBy("country", "week_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("last_active")).alias("new_ids"),
            F.count_if(F.col("last_active") == previous_week).alias("retained"),
            F.count_if(F.col("last_active") < previous_week).alias("returned"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("week_start")
    is_consecutive = F.lag("week_start").over(country_window) == previous_week
    previous_active = F.when(
        is_consecutive, F.lag("active").over(country_window)
    ).otherwise(0)
    return weekly_counts.withColumn("lost", previous_active - F.col("retained"))


def compute_lookback_curve(
    last_seen: DataFrame, converters: DataFrame, start: datetime
) -> DataFrame:
    """Compute universe size and conversion rate for each lookback length (days) that adds ids."""
    days_before_start = F.datediff(F.lit(start.date()), to_utc_date("last_seen"))
    lookback_days = F.when(
        F.col("last_seen") < timestamp_lit(start), days_before_start
    ).alias("lookback_days")
    # An unpartitioned window is safe with one row per lookback day. Null (no lookback) sorts first.
    cumulative_window = Window.orderBy("lookback_days")
    return (
        last_seen.filter(F.isnotnull("audience_id"))
        .join(converters.withColumn("converted", F.lit(True)), "audience_id", "left")
        .groupBy(lookback_days)
        .agg(
            F.count("*").alias("added"), F.count("converted").alias("added_converters")
        )
        .withColumn("universe", F.sum("added").over(cumulative_window))
        .withColumn("converters", F.sum("added_converters").over(cumulative_window))
        .withColumn("conversion_rate", F.col("converters") / F.col("universe"))
    )


def compare_rule_memberships(
    legacy_universe: DataFrame,
    last_seen: DataFrame,
    start_times: Mapping[str, datetime],
) -> DataFrame:
    """Classify each id as in the legacy universe, the current one or both, per qualifier.

    ``last_seen`` holds each id's last-seen time under the current rule.
    """
    in_legacy = F.isnotnull("in_legacy")

    def classify_membership(qualifier: str, start: datetime) -> Column:
        in_current = F.col("last_seen") >= timestamp_lit(start)
        membership = (
            F.when(in_legacy & in_current, "both")
            .when(in_legacy, "legacy_only")
            .when(in_current, "current_only")
        )
        return F.struct(
            F.lit(qualifier).alias("qualifier"), membership.alias("membership")
        )

    return (
        legacy_universe.withColumn("in_legacy", F.lit(True))
        .join(last_seen, "audience_id", "full")
        .select(
            "audience_id",
            F.inline(
                F.array(*[classify_membership(*item) for item in start_times.items()])
            ),
        )
        .dropna()
    )


def compute_membership_totals(
    memberships: DataFrame, converters: DataFrame, qualifiers: Sequence[str]
) -> DataFrame:
    """Count ids and converters by qualifier and membership, including empty combinations."""

    def build_totals(qualifier: str, membership: str) -> Column:
        in_group = (F.col("qualifier") == qualifier) & (
            F.col("membership") == membership
        )
        return F.struct(
            F.lit(qualifier).alias("qualifier"),
            F.lit(membership).alias("membership"),
            F.count_if(in_group).alias("audience"),
            F.count_if(in_group & F.col("converted")).alias("converters"),
        )

    totals = [
        build_totals(qualifier, membership)
        for qualifier in qualifiers
        for membership in MEMBERSHIPS
    ]
    return (
        memberships.join(
            converters.withColumn("converted", F.lit(True)), "audience_id", "left"
        )
        .agg(F.array(*totals).alias("lines"))
        .select(F.inline("lines"))
    )

"""App usage metrics: watch time, peak concurrency, retention and audience overlap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    to_utc_date,
    elapsed_units,
    time_bucket,
)
from tvmeasure.operators.overlap import count_shared_members
from tvmeasure.operators.sessions import get_product_genres, with_products
from tvmeasure.operators.skew import HotKeys, skew_join
from tvmeasure.operators.timeline import (
    RunningAggregator,
    transform_timelines,
    max_aggregate,
    total,
)
from tvmeasure.sources.scratch import stage

# Longer sessions indicate that the TV never reported the session end.
MAX_SESSION_DURATION = DAY


def rank_products_by_genre(
    sessions: DataFrame, universe: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate product usage for ids in the universe and rank by minutes within each genre."""
    universe = stage(universe)
    rank_window = Window.partitionBy("genre").orderBy(F.desc("total_minutes"))
    return (
        sessions.groupBy("product_name", "audience_id")
        .agg(F.count("*").alias("sessions"), F.sum("session_minutes").alias("minutes"))
        .join(universe, "audience_id", "left_semi")
        .groupBy("product_name")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("app_users"),
            F.sum("minutes").alias("total_minutes"),
        )
        .join(get_product_genres(catalog), "product_name")
        .select("product_name", "genre", "sessions", "app_users", "total_minutes")
        .withColumn("minutes_per_user", F.col("total_minutes") / F.col("app_users"))
        .withColumn(
            "universe_share", F.col("app_users") / universe.agg(F.count("*")).scalar()
        )
        .withColumn("genre_rank", F.rank().over(rank_window))
    )


def _split_sessions_by_day(sessions: DataFrame, *keys: str) -> DataFrame:
    """Split valid sessions at midnight, returning ``keys``, ``day``, ``begins`` and ``ends``."""
    start = F.col("start_ts")
    end = F.col("end_ts")
    day_start = F.col("day").cast("timestamp_ntz")
    return (
        sessions.filter(
            F.isnotnull("device_key")
            & (end > start)
            & (end <= start + MAX_SESSION_DURATION)
        )
        .withColumn(
            "day",
            F.explode(F.sequence(to_utc_date(start), to_utc_date(end - MICROSECOND))),
        )
        .select(
            *keys,
            "day",
            F.greatest(start, day_start).alias("begins"),
            F.least(end, day_start + DAY).alias("ends"),
        )
    )


def _trim_overlaps(pieces: DataFrame, running: RunningAggregator) -> DataFrame:
    """Trim each interval's overlap with earlier ones and flag intervals that follow a gap."""
    keys = [name for name in pieces.columns if name not in ("begins", "ends")]
    longest_intervals = pieces.groupBy(*keys, "begins").agg(F.max("ends").alias("ends"))
    covered_until = F.col("covered_until")
    return (
        running(
            longest_intervals,
            keys,
            ["begins"],
            covered_until=max_aggregate(F.col("ends")),
        )
        .withColumn(
            "after_gap", covered_until.isNull() | (F.col("begins") > covered_until)
        )
        .withColumn("begins", F.greatest("begins", covered_until))
        .filter(F.col("begins") < F.col("ends"))
    )


def _compute_daily_watch_time(
    pieces: DataFrame, running: RunningAggregator
) -> DataFrame:
    watched_seconds = F.sum(elapsed_units("begins", "ends", MICROSECOND)) / (
        SECOND // MICROSECOND
    )
    return (
        _trim_overlaps(pieces, running)
        .groupBy("device_key", F.col("day").alias("watch_date"))
        .agg(
            watched_seconds.alias("watched_seconds"),
            F.count_if("after_gap").alias("stretches"),
        )
    )


def compute_watch_time(sessions: DataFrame) -> DataFrame:
    """Compute non-overlapping watch time and count contiguous intervals per device and date."""
    intervals = _split_sessions_by_day(sessions, "device_key")
    return transform_timelines(
        intervals, HotKeys.find(sessions, "device_key"), _compute_daily_watch_time
    )


def _compute_daily_peaks(edges: DataFrame, running: RunningAggregator) -> DataFrame:
    partition_keys = ["product_name", "day"]
    deltas = edges.groupBy(*partition_keys, "at").agg(F.sum("change").alias("change"))
    active_devices = F.col("before") + F.col("change")
    peak = F.min(F.struct(-active_devices, "at", active_devices.alias("devices")))
    return (
        running(deltas, partition_keys, ["at"], before=total(F.col("change")))
        .groupBy("product_name", F.col("day").alias("use_date"))
        .agg(peak["devices"].alias("peak_devices"), peak["at"].alias("peak_at"))
    )


def compute_peak_concurrency(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the peak concurrent device count per product and date, and when it first occurred."""
    intervals = _split_sessions_by_day(
        with_products(sessions, catalog), "product_name", "device_key"
    )
    disjoint_intervals = transform_timelines(
        intervals, HotKeys.find(sessions, "device_key"), _trim_overlaps
    )
    boundaries = F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")),
    )
    boundary_events = disjoint_intervals.select(
        "product_name", "day", F.inline(boundaries)
    )
    return transform_timelines(
        boundary_events,
        HotKeys.find(intervals, "product_name", "day"),
        _compute_daily_peaks,
    )


def compute_retention_cohorts(active_weeks: DataFrame) -> DataFrame:
    """Compute weekly retention per product, with cohorts defined by week of first use.

    ``active_weeks`` holds distinct (``product_name``, ``audience_id``, ``use_week``) rows.
    """
    first_week = F.min("use_week").over(
        Window.partitionBy("product_name", "audience_id")
    )
    weeks_later = (F.datediff("use_week", "cohort_week") / 7).cast("int")
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("product_name", "cohort_week")
    )
    return (
        active_weeks.withColumn("cohort_week", first_week)
        .groupBy("product_name", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "product_name", "cohort_week", "weeks_later", "cohort_size", "active_users"
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def compute_audience_affinity(users: DataFrame) -> DataFrame:
    """Compute the ratio of observed to expected shared users for overlapping product pairs.

    The expected overlap assumes independence. ``users`` holds the distinct ``product_name`` and
    ``audience_id`` pairs.
    """
    users = stage(users)
    user_counts = users.groupBy("product_name").count()
    total_users = users.agg(F.count_distinct("audience_id")).scalar()
    expected_overlap = F.col("users_a").cast("double") * F.col("users_b") / total_users
    return (
        count_shared_members(users, "product_name", "audience_id")
        .toDF("product_a", "product_b", "shared_users")
        .join(user_counts.toDF("product_a", "users_a"), "product_a")
        .join(user_counts.toDF("product_b", "users_b"), "product_b")
        .select("product_a", "product_b", "users_a", "users_b", "shared_users")
        .withColumn("affinity", F.col("shared_users") / expected_overlap)
    )


def compute_launch_conversion(
    launches: DataFrame,
    sessions: DataFrame,
    tv_lookup: DataFrame,
    max_delay: timedelta = timedelta(seconds=120),
) -> DataFrame:
    """Count each app's launches followed by a session on the same TV within ``max_delay``.

    Timestamps are grouped into buckets of width ``max_delay``. A launch converts if the last
    session start in its bucket is at or after the launch, or the first in the next bucket is
    within ``max_delay``. Each launch thus joins to at most one aggregated row, regardless of the
    number of sessions.
    """
    tv_lookup = stage(tv_lookup)

    def bucket_tv_events(feed: DataFrame, timestamp_col: str) -> DataFrame:
        events = feed.select(
            "device_key", "app_id", F.col(timestamp_col).alias("at")
        ).dropna()
        tv_events = skew_join(events, tv_lookup, HotKeys.find(feed, "device_key"))
        return tv_events.select(
            "tv_id", "app_id", "at", time_bucket("at", max_delay).alias("slot")
        )

    join_keys = ["tv_id", "app_id", "slot"]
    event_ts = F.col("at")
    in_bucket = F.col("slots_back") == 0
    session_starts = (
        bucket_tv_events(sessions, "start_ts")
        .withColumn("slots_back", F.explode(F.lit([0, 1])))
        .withColumn("slot", F.col("slot") - F.col("slots_back"))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(in_bucket, event_ts)).alias("last_here"),
            F.min(F.when(~in_bucket, event_ts)).alias("first_next"),
        )
    )
    is_converted = (F.col("last_here") >= event_ts) | (
        F.col("first_next") <= event_ts + max_delay
    )
    return (
        bucket_tv_events(launches, "event_ts")
        .distinct()
        .join(session_starts, join_keys, "left")
        .groupBy("app_id")
        .agg(F.count("*").alias("launches"), F.count_if(is_converted).alias("followed"))
        .withColumn("follow_rate", F.col("followed") / F.col("launches"))
    )

"""Build TV audience segments and holdout groups for targeting."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import hash_to_unit_interval, sum_where
from tvmeasure.functions.times import is_in_period
from tvmeasure.scope import Period
from tvmeasure.sources.scratch import stage

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def assign_lifecycle_segments(
    sessions: DataFrame, universe: DataFrame, window: Period
) -> DataFrame:
    """Classify each product's users in the universe as ``new``, ``returning`` or ``lapsed``."""
    in_window = is_in_period("partition_ts", window)
    segment = (
        F.when(F.bool_and(in_window), "new")
        .when(F.bool_or(in_window), "returning")
        .otherwise("lapsed")
    )
    return (
        sessions.groupBy("product_name", "audience_id")
        .agg(segment.alias("segment"), F.max("use_time").alias("last_use"))
        .join(universe, "audience_id")
        .select("product_name", "audience_id", "segment", "last_use")
    )


def assign_arms(universe: DataFrame, share: float, salt: str) -> DataFrame:
    """Assign each id to the ``holdout`` arm with probability ``share``, otherwise to ``target``."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1: {share}")
    is_holdout = hash_to_unit_interval(F.col("audience_id"), salt) < share
    return universe.withColumn("arm", F.when(is_holdout, "holdout").otherwise("target"))


def compute_holdout_leakage(impressions: DataFrame, arms: DataFrame) -> DataFrame:
    """Compute total and holdout impressions and reach per campaign, for ids assigned to an arm."""
    is_holdout = F.col("arm") == "holdout"
    return (
        impressions.groupBy("campaign_id", "audience_id")
        .count()
        .join(arms, "audience_id")
        .groupBy("campaign_id")
        .agg(
            F.sum("count").alias("impressions"),
            F.count("*").alias("reach"),
            sum_where(is_holdout, "count").alias("holdout_impressions"),
            F.count_if(is_holdout).alias("holdout_reach"),
        )
        .withColumn("holdout_share", F.col("holdout_reach") / F.col("reach"))
    )


def take_top_fraction(
    df: DataFrame, fraction: Fraction, *sort_columns: Column
) -> DataFrame:
    """Return exactly the top ``fraction`` of rows under a total ordering, rounding the count up.

    A fraction of a large audience is still large, and ``limit`` or a global rank would move it
    through a single task. Instead, the sorted rows stay range-partitioned, and the cutoff
    position is computed from the partition sizes.
    """
    ranked = stage(
        df.orderBy(*sort_columns).withColumn(
            "_position", F.monotonically_increasing_id()
        )
    )
    partition_sizes = sorted(
        ranked.groupBy(F.shiftright("_position", _POSITION_BITS)).count().collect()
    )
    target_count = math.ceil(fraction * sum(size for _, size in partition_sizes))
    cutoff = 0
    for (partition, size), running_count in zip(
        partition_sizes, accumulate(size for _, size in partition_sizes)
    ):
        if running_count >= target_count:
            cutoff = (
                (partition << _POSITION_BITS) + size - (running_count - target_count)
            )
            break
    return ranked.filter(F.col("_position") < cutoff).drop("_position")

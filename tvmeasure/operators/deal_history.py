"""Track the validity period of each deal version (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import unpack_struct, nulls_last_key
from tvmeasure.operators.deals import DEAL_VALUE_COLUMNS, parse_deal_number
from tvmeasure.operators.skew import HotKeys
from tvmeasure.operators.timeline import (
    RunningAggregator,
    transform_timelines,
    max_aggregate,
    min_aggregate,
)
from tvmeasure.sources.storage import KeyedTable

VERSION_KEY = ("deal_id", "valid_from")


def rejection_reason() -> Column:
    """Return the reason an opportunity row is rejected from the history, or null if it is valid."""
    malformed = F.when(parse_deal_number().isNull(), "malformed_deal_ref")
    return malformed.when(F.isnull("modified_at"), "missing_modified_at")


def _with_validity_periods(
    versions: DataFrame, running: RunningAggregator
) -> DataFrame:
    """Deduplicate versions by deal and timestamp, and add ``opens_period`` and ``valid_to``."""
    deduplicated = versions.groupBy(*VERSION_KEY).agg(
        F.max(nulls_last_key(*DEAL_VALUE_COLUMNS)).alias("content")
    )
    window_keys = (["deal_id"], ["valid_from"])
    flagged_versions = (
        running(
            deduplicated,
            *window_keys,
            previous=max_aggregate(F.struct("valid_from", "content")),
        )
        .withColumn(
            "opens_period", ~F.col("previous.content").eqNullSafe(F.col("content"))
        )
        .drop("previous")
    )
    next_period_start = min_aggregate(
        F.when(F.col("opens_period"), F.col("valid_from"))
    )
    return running(
        flagged_versions, *window_keys, backwards=True, valid_to=next_period_start
    ).select(
        *VERSION_KEY,
        "valid_to",
        "opens_period",
        *unpack_struct("content", *DEAL_VALUE_COLUMNS),
    )


def find_unmerged_versions(opportunity: DataFrame, history: KeyedTable) -> DataFrame:
    """Return valid rows whose version key is new or whose values sort after the stored ones."""
    content = nulls_last_key(*DEAL_VALUE_COLUMNS)
    stored = history.read().select(*VERSION_KEY, content.alias("stored"))
    return (
        opportunity.filter(rejection_reason().isNull())
        .distinct()
        .withColumns(
            {"deal_id": parse_deal_number(), "valid_from": F.col("modified_at")}
        )
        .join(stored, list(VERSION_KEY), "left")
        .filter(F.isnull("stored") | (content > F.col("stored")))
        .select(*opportunity.columns)
    )


def merge_versions(history: KeyedTable, opportunity: DataFrame) -> None:
    """Upsert a batch of possibly late opportunity rows and recompute the affected deals' periods.

    Unchanged versions are retained, because an earlier version that arrives late can turn them
    into the start of a new period.
    """
    versions = opportunity.filter(rejection_reason().isNull()).select(
        parse_deal_number().alias("deal_id"),
        F.col("modified_at").alias("valid_from"),
        *DEAL_VALUE_COLUMNS,
    )
    if history.exists():
        stored = history.read(matching=versions.select("deal_id").distinct())
        versions = versions.unionByName(stored.select(*versions.columns))
    history.upsert(
        transform_timelines(
            versions, HotKeys.find(versions, "deal_id"), _with_validity_periods
        )
    )


def get_validity_periods(history: KeyedTable) -> DataFrame:
    """Return the stored validity periods, which are contiguous and non-overlapping per deal."""
    periods = history.read().filter("opens_period")
    is_current = F.isnull("valid_to").alias("is_current")
    return periods.select(*VERSION_KEY, "valid_to", is_current, *DEAL_VALUE_COLUMNS)

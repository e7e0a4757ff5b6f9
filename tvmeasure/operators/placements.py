"""Validate and merge uploaded placement mappings, and reconcile them with ad delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import unpack_struct
from tvmeasure.functions.times import week_of
from tvmeasure.operators.deals import PLACEMENT_IDS
from tvmeasure.operators.feeds import deduplicate_impressions
from tvmeasure.operators.reach import compute_impressions_and_reach
from tvmeasure.operators.skew import HotKeys, skew_join
from tvmeasure.sources.placement_files import FAULTS, LINE_KEY, is_record
from tvmeasure.sources.schemas import PLACEMENT_FIELDS

MAPPING_KEY = ("deal_id", *PLACEMENT_IDS)
_DETAIL_COLUMNS = tuple(name for name in PLACEMENT_FIELDS if name not in MAPPING_KEY)


def get_bad_records(records: DataFrame) -> DataFrame:
    """Return the file, line number, text and fault of each invalid parsed record."""
    return records.filter(F.isnotnull("fault")).select(*LINE_KEY, "line_text", "fault")


def validate_uploads(uploads: DataFrame, bad_records: DataFrame) -> DataFrame:
    """Return each file's record count, :func:`get_bad_records` counts by fault, and status."""
    fault_counts = bad_records.groupBy("upload_id").agg(
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
        F.min("line_no").alias("first_bad_line"),
    )
    return (
        uploads.groupBy("upload_id")
        .agg(F.count_if(is_record()).alias("records"))
        .join(fault_counts, "upload_id", "left")
        .fillna(0, list(FAULTS))
        .withColumn("accepted", F.isnull("first_bad_line"))
    )


def mapping_rejection_reason() -> Column:
    """Return the reason a parsed record is rejected from the mapping table, or null if valid."""
    return F.coalesce(
        "fault", *[F.when(F.isnull(name), "missing_id") for name in MAPPING_KEY]
    )


def get_latest_mapping(records: DataFrame) -> DataFrame:
    """Return the latest valid record per deal, campaign, flight and creative."""
    upload_times = {
        "first_uploaded_at": F.col("uploaded_at"),
        "last_uploaded_at": F.col("uploaded_at"),
    }
    return combine_mappings(
        records.filter(mapping_rejection_reason().isNull()).withColumns(upload_times)
    )


def combine_mappings(mappings: DataFrame) -> DataFrame:
    """Merge :func:`get_latest_mapping` batches. The merge is idempotent and order-independent."""
    return (
        mappings.groupBy(*MAPPING_KEY)
        .agg(
            F.max(F.struct("last_uploaded_at", *LINE_KEY, *_DETAIL_COLUMNS)).alias(
                "latest"
            ),
            F.min("first_uploaded_at").alias("first_uploaded_at"),
        )
        .select(
            "*",
            *unpack_struct("latest", *_DETAIL_COLUMNS, *LINE_KEY, "last_uploaded_at"),
        )
        .select(*PLACEMENT_FIELDS, *LINE_KEY, "first_uploaded_at", "last_uploaded_at")
    )


def reconcile(mapping: DataFrame, placements: DataFrame) -> DataFrame:
    """Classify each mapping key as mapped only, delivered only or both."""
    delivered = (
        placements.select(*MAPPING_KEY)
        .dropna()
        .distinct()
        .withColumn("ran", F.lit(True))
    )
    status = (
        F.when(F.isnull("ran"), "mapped_only")
        .when(F.isnull("upload_id"), "delivered_only")
        .otherwise("both")
    )
    joined = mapping.join(delivered, list(MAPPING_KEY), "full")
    return joined.select(*MAPPING_KEY, status.alias("status"), "line_item_name")


def compute_weekly_line_item_delivery(
    mapping: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Compute weekly impressions and reach per deal and line item, within the mapped date range."""
    impressions = deduplicate_impressions(
        delivery, *PLACEMENT_IDS, "audience_id", "event_ts"
    )
    ts = F.col("event_ts")
    matched = (
        skew_join(impressions, mapping, HotKeys.find(delivery, *PLACEMENT_IDS))
        .filter(
            ts.between(F.coalesce("campaign_start", ts), F.coalesce("campaign_end", ts))
        )
        .withColumn("week_start", week_of(ts))
    )
    return compute_impressions_and_reach(
        matched, "deal_id", "line_item_name", "week_start"
    )

"""Reporting jobs for sold deals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.operators import deal_history, deal_reports, deals
from tvmeasure.operators.deals import DealBook
from tvmeasure.scope import AS_OF, DEFAULT_SCOPE, Scope
from tvmeasure.sources.batches import iter_pending_batches
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables

HISTORY_CUTOFFS = (datetime(2023, 12, 1),)


def resolve_deals(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Parse deal numbers and keep the latest version of each deal.

    Rows without a deal number are written to ``malformed_deals``; with ``strict`` they also
    raise ``ValueError``.
    """
    opportunity = Tables.open(spark, source)["opportunity"]
    malformed = Output(spark, output).publish(
        "malformed_deals", deals.malformed_deals(opportunity)
    )
    if strict and (malformed_row := malformed.first()):
        raise ValueError(f"malformed deal_ref: {malformed_row.deal_ref!r}")
    return deals.get_latest_deals(opportunity, scope.deals)


def deal_orders(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each deal's original sales order version (used by reports) and its latest version."""
    tables = Tables.open(spark, source)
    latest_deals = deals.get_latest_deals(tables["opportunity"], scope.deals)
    return deals.get_order_versions(latest_deals, tables["sales_order"])


def deal_campaigns(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List the campaigns and line items booked under each deal's order, with prices and dates."""
    tables = Tables.open(spark, source)
    latest_deals = deals.get_latest_deals(tables["opportunity"], scope.deals)
    booked_campaigns = deals.get_booked_campaigns(
        latest_deals, tables["campaign_attr"], tables["ad_object"]
    )
    return booked_campaigns.drop("own_order")


def deal_campaign_ids(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Map each deal to the campaigns that count toward its delivery."""
    tables = Tables.open(spark, source)
    return deals.get_eligible_campaigns(
        deals.get_latest_deals(tables["opportunity"], scope.deals), tables
    )


def deal_flights(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List the flights scheduled under each deal's campaigns, including undelivered flights."""
    return DealBook(Tables.open(spark, source), scope).flights()


def lookback_qualifier(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Determine from the sellers that served each deal whether to extend its universe lookback.

    Dropped events count as served here, and a seller must match a listed one exactly.
    """
    return DealBook(Tables.open(spark, source), scope).qualifiers()


def delivered_placements(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List the campaign, flight and creative combinations delivered during each deal."""
    return DealBook(Tables.open(spark, source), scope).placements().drop("own_order")


def delivered_creatives(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List the creatives delivered during each deal, with their names."""
    return DealBook(Tables.open(spark, source), scope).creatives()


def campaign_metadata(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Build metadata for each sold deal: order, campaigns, rates, flights and delivered creatives.

    Each campaign appears with every flight and creative of its deal. Writes the result to
    ``campaign_metadata`` and rows without a deal number to ``malformed_deals``.
    """
    tables = Tables.open(spark, source)
    out = Output(spark, output)
    out.table("malformed_deals").write(deals.malformed_deals(tables["opportunity"]))
    return out.publish(
        "campaign_metadata", deal_reports.build_order_metadata(DealBook(tables, scope))
    )


def campaign_metadata_delivered(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build metadata for delivered campaign, flight and creative combinations only."""
    return deal_reports.build_delivered_metadata(
        DealBook(Tables.open(spark, source), scope)
    )


def deal_link_audit(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Identify the first broken link for each deal missing from the metadata report."""
    return deal_reports.audit_deal_links(DealBook(Tables.open(spark, source), scope))


def deal_spend(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute spend at booked rates and cost per TV reached for each deal's campaigns.

    Spend is exact for CPM and flat rates and is not computed for other rate types.
    """
    return deal_reports.compute_spend(DealBook(Tables.open(spark, source), scope))


def deal_pacing(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compare each line item's delivery to date with its goal and elapsed share of its schedule.

    A ``pace`` of 1 is on track. Counts impressions from any country on the scheduled dates.
    """
    return deal_reports.compute_pacing(
        DealBook(Tables.open(spark, source), scope), as_of
    )


def deal_history_merge(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Sequence[datetime] = HISTORY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Maintain a history of each deal's order link and name so past reports can be reproduced.

    Versions are merged into ``deal_history`` in batches by ``modified_at``. To handle
    late-arriving data, later runs merge all versions missing from the history, regardless of age.
    Rows without a deal number or timestamp are written to ``deal_history_quarantine``.
    """
    opportunity = Tables.open(spark, source)["opportunity"]
    out = Output(spark, output)
    validation_results = opportunity.withColumn(
        "reason", deal_history.rejection_reason()
    )
    out.table("deal_history_quarantine").write(
        validation_results.filter(F.isnotnull("reason"))
    )
    history = out.keyed_table("deal_history", deal_history.VERSION_KEY)
    if history.exists():
        opportunity = stage(deal_history.find_unmerged_versions(opportunity, history))
    for batch in iter_pending_batches({"opportunity": opportunity}, {}, cuts):
        deal_history.merge_versions(history, batch.rows["opportunity"])
    return deal_history.get_validity_periods(history)

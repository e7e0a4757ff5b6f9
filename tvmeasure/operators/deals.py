"""Resolve sold deals to their orders, campaigns, flights and creatives."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import is_served
from tvmeasure.functions.measures import unpack_struct, nulls_last_key
from tvmeasure.functions.times import timestamp_lit
from tvmeasure.operators.feeds import filter_by_load_period
from tvmeasure.operators.skew import HotKeys, fits_broadcast, lookup_join, skew_join
from tvmeasure.scope import Period, Scope
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.tables import Tables

# Prefix that the sales system adds to deal numbers.
DEAL_PREFIX = "VAO-"

DEAL_VALUE_COLUMNS = ("crm_campaign_id", "sales_order_id", "sales_order_name")
ORDER_VALUE_COLUMNS = (
    "sales_order_name",
    "order_start_date",
    "order_end_date",
    "time_zone",
)
PLACEMENT_IDS = ("campaign_id", "flight_id", "creative_id")

# Maximum number of campaign ids pushed down to the feed scan; above this, only the joins filter.
_MAX_SCAN_FILTER = 2000


def parse_deal_number() -> Column:
    """Parse the deal number from ``deal_ref``, returning null if it is malformed."""
    digits = F.trim(F.replace("deal_ref", F.lit(DEAL_PREFIX), F.lit("")))
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def malformed_deals(opportunity: DataFrame) -> DataFrame:
    """Return the opportunity rows whose ``deal_ref`` has no valid deal number."""
    return opportunity.filter(parse_deal_number().isNull())


def get_latest_deals(
    opportunity: DataFrame, deal_ids: tuple[int, ...] | None = None
) -> DataFrame:
    """Return the latest version of each deal, optionally filtered to ``deal_ids``.

    A version with a null ``modified_at`` is treated as the latest.
    """
    deal_filter = (
        F.isnotnull("deal_id")
        if deal_ids is None
        else F.col("deal_id").isin(list(deal_ids))
    )
    return (
        opportunity.withColumn("deal_id", parse_deal_number())
        .filter(deal_filter)
        .groupBy("deal_id")
        .agg(F.max(nulls_last_key("modified_at", *DEAL_VALUE_COLUMNS)).alias("newest"))
        .select("deal_id", *unpack_struct("newest", *DEAL_VALUE_COLUMNS))
    )


def get_order_versions(deals: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Return the ``earliest`` (used by reports) and ``latest`` versions of each deal's order."""
    sort_key = nulls_last_key("modified_at", *ORDER_VALUE_COLUMNS)
    orders = sales_order.groupBy("sales_order_id").agg(
        F.min(sort_key).alias("earliest"), F.max(sort_key).alias("latest")
    )
    return (
        deals.select("deal_id", "sales_order_id")
        .join(orders, "sales_order_id")
        .unpivot(
            ["deal_id", "sales_order_id"], ["earliest", "latest"], "version", "chosen"
        )
        .select(
            "deal_id",
            "version",
            "sales_order_id",
            *unpack_struct("chosen", *ORDER_VALUE_COLUMNS),
        )
    )


def select_ad_objects(
    ad_object: DataFrame, kind: str, *extra_columns: str
) -> DataFrame:
    """Select ad objects of one kind as ``<kind>_id``, ``_name``, ``_start`` and ``_end``."""
    suffixes = {
        "object_id": "id",
        "object_name": "name",
        "start_ts": "start",
        "end_ts": "end",
    }
    return ad_object.filter(F.col("object_kind") == kind).select(
        *[
            F.col(column).alias(f"{kind}_{suffix}")
            for column, suffix in suffixes.items()
        ],
        *extra_columns,
    )


def get_booked_campaigns(
    deals: DataFrame, campaign_attr: DataFrame, ad_object: DataFrame
) -> DataFrame:
    """Return the line items and campaigns booked under each deal's order.

    Bookings are joined on ``external_id`` but also carry their own ``sales_order_id``.
    ``own_order`` flags whether the two keys match; only then does the campaign count for the deal.
    """
    bookings = campaign_attr.select(
        "external_id",
        "sales_order_id",
        "line_item_id",
        "campaign_id",
        "rate_type",
        "net_unit_cost",
    )
    return (
        bookings.distinct()
        .join(select_ad_objects(ad_object, "campaign"), "campaign_id")
        .join(
            deals.select("deal_id", F.col("sales_order_id").alias("external_id")),
            "external_id",
        )
        .select(
            "deal_id",
            "sales_order_id",
            "line_item_id",
            "campaign_id",
            "campaign_name",
            "rate_type",
            "net_unit_cost",
            "campaign_start",
            "campaign_end",
            F.col("sales_order_id").eqNullSafe(F.col("external_id")).alias("own_order"),
        )
    )


def get_eligible_campaigns(deals: DataFrame, tables: Tables) -> DataFrame:
    """Return distinct ``deal_id`` and ``campaign_id`` pairs whose delivery counts for the deal."""
    bookings = (
        tables["campaign_attr"]
        .filter(F.col("external_id") == F.col("sales_order_id"))
        .select("sales_order_id", "campaign_id")
        .distinct()
        .join(
            select_ad_objects(tables["ad_object"], "campaign"),
            "campaign_id",
            "left_semi",
        )
        .join(
            tables["sales_order"].select("sales_order_id").distinct(), "sales_order_id"
        )
    )
    return deals.join(bookings, "sales_order_id").select("deal_id", "campaign_id")


def join_on_campaign(
    df: DataFrame, lookup: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Join rows derived from ``delivery`` to a lookup table on ``campaign_id``.

    ``delivery`` is scanned for hot keys only if the lookup is too large to broadcast.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), "campaign_id")
    return skew_join(df, lookup, HotKeys.find(delivery, "campaign_id"))


def _join_placements_in_deal_period(
    events: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Join campaigns to their placements with an event between ``deal_start`` and ``deal_end``.

    The first and last load times are nearly always enough to decide this, which reduces the feed
    to one row per placement. Only placements that span an entire deal need a second feed scan.
    """
    start = F.col("deal_start")
    end = F.col("deal_end")
    first_load = F.col("first_load")
    last_load = F.col("last_load")
    candidates = stage(
        events.groupBy(*PLACEMENT_IDS)
        .agg(
            F.min("partition_ts").alias("first_load"),
            F.max("partition_ts").alias("last_load"),
        )
        .join(campaigns, "campaign_id")
        .filter((first_load <= end) & (last_load >= start))
    )
    is_resolved = first_load.between(start, end) | last_load.between(start, end)
    if candidates.filter(~is_resolved).isEmpty():
        return candidates

    # Wrap the flight and creative ids in a struct to make the join null-safe.
    placement_key = F.struct("flight_id", "creative_id").alias("placement")
    unresolved = stage(candidates.filter(~is_resolved)).select("*", placement_key)
    loads = events.select("campaign_id", placement_key, "partition_ts")
    confirmed = (
        lookup_join(loads, unresolved, "campaign_id", "placement")
        .filter(F.col("partition_ts").between(start, end))
        .select(*candidates.columns)
        .distinct()
    )
    return candidates.filter(is_resolved).unionByName(confirmed)


class DealBook:
    """Provides a scope's deals and their orders, campaigns, flights, creatives and delivery."""

    def __init__(self, tables: Tables, scope: Scope) -> None:
        self.tables = tables
        self.scope = scope

    @cached_property
    def deals(self) -> DataFrame:
        """See :func:`get_latest_deals`."""
        return get_latest_deals(self.tables["opportunity"], self.scope.deals)

    @cached_property
    def bookings(self) -> DataFrame:
        """See :func:`get_booked_campaigns`. Staged because reports read the result repeatedly."""
        tables = self.tables
        return stage(
            get_booked_campaigns(
                self.deals, tables["campaign_attr"], tables["ad_object"]
            )
        )

    @cached_property
    def campaigns(self) -> DataFrame:
        """See :func:`get_eligible_campaigns`. Staged because joins check its size first."""
        return stage(get_eligible_campaigns(self.deals, self.tables))

    @cached_property
    def delivery(self) -> DataFrame:
        """The delivery feed, with a campaign filter pushed down if only a few deals are selected."""
        delivery = self.tables["ad_delivery"]
        if self.scope.deals is None:
            return delivery
        campaign_rows = (
            self.bookings.select("campaign_id").distinct().take(_MAX_SCAN_FILTER + 1)
        )
        if len(campaign_rows) > _MAX_SCAN_FILTER:
            return delivery
        return delivery.filter(
            F.col("campaign_id").isin([row.campaign_id for row in campaign_rows])
        )

    def per_deal(self, df: DataFrame) -> DataFrame:
        """Fan out rows derived from delivery to each ``deal_id`` that their campaign counts for."""
        return join_on_campaign(df, self.campaigns, self.delivery)

    def orders(self) -> DataFrame:
        """Return each deal's order dates and time zone, using the scope's ``order_version``."""
        return (
            get_order_versions(self.deals, self.tables["sales_order"])
            .filter(F.col("version") == self.scope.order_version)
            .select("deal_id", "order_start_date", "order_end_date", "time_zone")
        )

    def flights(self) -> DataFrame:
        """Return the flights of each deal's campaigns, including those with no delivery."""
        flights = select_ad_objects(self.tables["ad_object"], "flight", "campaign_id")
        return self.campaigns.join(flights, "campaign_id").select(
            "deal_id",
            "campaign_id",
            "flight_id",
            "flight_name",
            "flight_start",
            "flight_end",
        )

    def served_in_window(self) -> DataFrame:
        """Return ads served in the scope's window and country, including dropped and duplicate ads."""
        return filter_by_load_period(
            self.delivery, self.scope.window, self.scope.country
        ).filter(is_served())

    def qualifiers(self, campaign_sellers: DataFrame | None = None) -> DataFrame:
        """Return each deal's sellers and the resulting universe qualifier and start time.

        Deals with no listed seller in the window, or no delivery at all, use the lookback start.
        ``campaign_sellers`` can supply the precomputed distinct campaign and seller pairs from
        :meth:`served_in_window`.
        """
        scope = self.scope
        if campaign_sellers is None:
            campaign_sellers = (
                self.served_in_window().select("campaign_id", "seller_id").distinct()
            )
        sellers = (
            campaign_sellers.join(self.campaigns, "campaign_id")
            .groupBy("deal_id")
            .agg(
                F.sort_array(F.collect_set("seller_id")).alias("sellers"),
                F.bool_or(F.col("seller_id").isin(list(scope.listed_sellers))).alias(
                    "listed"
                ),
            )
        )
        quoted_sellers = F.transform(
            "sellers", lambda seller: F.concat(F.lit('"'), seller, F.lit('"'))
        )
        has_listed_seller = F.col("listed")
        qualifier = F.when(has_listed_seller, scope.window_qualifier).otherwise(
            scope.lookback_qualifier
        )
        start = F.when(has_listed_seller, timestamp_lit(scope.start)).otherwise(
            timestamp_lit(scope.lookback_start)
        )
        return self.deals.join(sellers, "deal_id", "left").select(
            "deal_id",
            F.concat_ws(",", quoted_sellers).alias("seller_list"),
            qualifier.alias("qualifier"),
            start.alias("effective_start"),
        )

    def placements(self) -> DataFrame:
        """Return the campaign, flight and creative combinations with any event during each deal.

        A deal's period runs from the earliest start to the latest end of all its bookings,
        including those that reference a different order.
        """
        deal_periods = self.bookings.groupBy("deal_id").agg(
            F.min("campaign_start").alias("deal_start"),
            F.max("campaign_end").alias("deal_end"),
        )
        booking_columns = ("deal_id", "sales_order_id", "own_order")
        lookup = (
            self.bookings.select(*booking_columns, "campaign_id")
            .distinct()
            .join(deal_periods, "deal_id")
        )
        events = filter_by_load_period(self.delivery, self._overall_span())
        return _join_placements_in_deal_period(events, lookup).select(
            *booking_columns, *PLACEMENT_IDS
        )

    def creatives(self) -> DataFrame:
        """Return the known creatives delivered under each deal's own order."""
        delivered = (
            self.placements()
            .filter("own_order")
            .select("deal_id", "creative_id")
            .distinct()
        )
        creatives = delivered.join(
            select_ad_objects(self.tables["ad_object"], "creative"), "creative_id"
        )
        return creatives.select("deal_id", "creative_id", "creative_name")

    def _overall_span(self) -> Period:
        """Return the period covering all deals as literals, so the feed scan can skip files."""
        return Period(
            *self.bookings.agg(F.min("campaign_start"), F.max("campaign_end")).first()
        )

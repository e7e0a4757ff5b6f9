"""Deal reports: metadata, referential integrity, spend, pacing and acquisition costs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import unpack_struct, nulls_last_key, sum_where
from tvmeasure.functions.times import to_utc_date, timestamp_lit
from tvmeasure.operators.deals import (
    DEAL_VALUE_COLUMNS,
    PLACEMENT_IDS,
    DealBook,
    select_ad_objects,
)
from tvmeasure.operators.feeds import (
    deduplicate_impressions,
    filter_by_load_period,
    union_all,
)
from tvmeasure.operators.reach import compute_impressions_and_reach
from tvmeasure.operators.skew import fan_out_join
from tvmeasure.scope import Period

_PRICED_CAMPAIGN_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "rate_type",
    "net_unit_cost",
    "campaign_start",
    "campaign_end",
)
METADATA_COLUMNS = (
    "deal_id",
    *DEAL_VALUE_COLUMNS,
    "order_start_date",
    "order_end_date",
    *_PRICED_CAMPAIGN_COLUMNS,
    "flight_id",
    "flight_name",
    "flight_start",
    "flight_end",
    "creative_id",
    "creative_name",
)


def _get_priced_campaigns(book: DealBook) -> DataFrame:
    """Return one row per deal, campaign and distinct rate, with deal and order details."""
    rates = (
        book.bookings.filter("own_order")
        .select("deal_id", *_PRICED_CAMPAIGN_COLUMNS)
        .distinct()
    )
    return rates.join(book.deals.join(book.orders(), "deal_id"), "deal_id")


def build_order_metadata(book: DealBook) -> DataFrame:
    """Cross join each deal's campaigns and rates with its flights and delivered creatives.

    The join fans out by design, so never use the result to count delivery. See
    :func:`build_delivered_metadata` for the combinations that actually ran.
    """
    join_inputs = [
        _get_priced_campaigns(book),
        book.flights().drop("campaign_id"),
        book.creatives(),
    ]
    return fan_out_join(join_inputs, ["deal_id"]).select(*METADATA_COLUMNS)


def build_delivered_metadata(book: DealBook) -> DataFrame:
    """Return :func:`build_order_metadata` rows whose campaign, flight and creative ran together."""
    return (
        book.placements()
        .filter("own_order")
        .select("deal_id", *PLACEMENT_IDS)
        .join(
            select_ad_objects(book.tables["ad_object"], "flight", "campaign_id"),
            ["campaign_id", "flight_id"],
        )
        .join(select_ad_objects(book.tables["ad_object"], "creative"), "creative_id")
        .join(_get_priced_campaigns(book), ["deal_id", "campaign_id"])
        .select(*METADATA_COLUMNS)
    )


def audit_deal_links(book: DealBook) -> DataFrame:
    """Report each deal's first missing link in the join path from order to delivered creative."""
    creatives = select_ad_objects(book.tables["ad_object"], "creative").select(
        "creative_id", F.lit(True).alias("creatives")
    )
    delivered = (
        book.placements().filter("own_order").join(creatives, "creative_id", "left")
    )
    records_by_link = {
        "orders": book.orders().select("deal_id"),
        "booked": book.bookings.select("deal_id", "campaign_id")
        .distinct()
        .select("deal_id"),
        "counted": book.campaigns.select("deal_id"),
        "flights": book.flights().select("deal_id"),
        "placements": delivered.select("deal_id", "creatives"),
    }
    findings = {
        "orders": "no_order",
        "booked": "no_campaign",
        "counted": "order_keys_differ",
        "flights": "no_flight",
        "placements": "no_delivery",
        "creatives": "no_creative",
    }
    link_counts = (
        union_all(
            df.withColumn(link, F.lit(True)) for link, df in records_by_link.items()
        )
        .groupBy("deal_id")
        .agg(*[F.count(link).alias(link) for link in findings])
    )
    missing_links = [
        F.when(F.col(link) == 0, finding) for link, finding in findings.items()
    ]
    return (
        book.deals.join(link_counts, "deal_id", "left")
        .fillna(0, list(findings))
        .select(
            "deal_id",
            "sales_order_id",
            F.coalesce(*missing_links, F.lit("ok")).alias("finding"),
            (F.col("booked") - F.col("counted")).alias("lost_campaigns"),
        )
    )


def compute_spend(
    book: DealBook, billable_delivery: DataFrame | None = None
) -> DataFrame:
    """Compute spend per deal and campaign, using the rate of the campaign's first line item.

    ``billable_delivery`` is the subset of the delivery feed to price and defaults to the full feed.
    """
    first_line_item = F.min(
        nulls_last_key("line_item_id", "net_unit_cost", "rate_type")
    )
    rates = (
        book.bookings.filter("own_order")
        .join(book.orders(), "deal_id", "left_semi")
        .groupBy("deal_id", "campaign_id")
        .agg(first_line_item.alias("line"))
    )
    impressions = deduplicate_impressions(
        book.delivery if billable_delivery is None else billable_delivery,
        "campaign_id",
        "audience_id",
    )
    rate_type = F.lower("rate_type")
    unit_cost = F.col("net_unit_cost")
    # This operand order and precision keep the product within decimal(38,7), avoiding rounding.
    cpm_spend = (
        unit_cost * F.lit(Decimal("0.001")) * F.col("impressions").cast("decimal(15,0)")
    )
    spend = F.when(rate_type == "cpm", cpm_spend).when(rate_type == "flat", unit_cost)
    return (
        rates.join(
            compute_impressions_and_reach(impressions, "campaign_id"),
            "campaign_id",
            "left",
        )
        .select(
            "deal_id",
            "campaign_id",
            *unpack_struct("line", "rate_type", "net_unit_cost"),
            "impressions",
            "reach",
        )
        .fillna(0, ["impressions", "reach"])
        .withColumn("spend", spend.cast("decimal(38,7)"))
        .withColumn(
            "cost_per_viewer", F.try_divide(F.col("spend").cast("double"), "reach")
        )
    )


def compute_pacing(book: DealBook, as_of: datetime) -> DataFrame:
    """Compare delivery before ``as_of`` with the goal and schedule for each deal and line item."""
    goal_columns = ("booked_impressions", "start_date", "end_date")
    goals = (
        book.tables["line_item_goal"]
        .groupBy("line_item_id")
        .agg(F.max(F.struct("revision", *goal_columns)).alias("goal"))
        .select("line_item_id", *unpack_struct("goal", *goal_columns))
    )
    line_items = (
        book.bookings.filter(F.col("own_order") & F.isnotnull("line_item_id"))
        .join(book.campaigns, ["deal_id", "campaign_id"], "left_semi")
        .select("deal_id", "line_item_id", "campaign_id")
        .distinct()
    )
    delivery_to_date = filter_by_load_period(book.delivery, Period.before(as_of))
    impressions = deduplicate_impressions(
        delivery_to_date, "campaign_id", to_utc_date("event_ts").alias("day")
    )
    start = F.col("start_date")
    end = F.col("end_date")
    delivered = F.col("delivered")
    in_schedule = F.coalesce(F.col("day").between(start, end), F.lit(True))
    goal = F.col("booked_impressions")
    scheduled_days = F.datediff(end, start) + 1
    elapsed_days = F.least(
        F.greatest(F.datediff(to_utc_date(timestamp_lit(as_of)), start), F.lit(0)),
        scheduled_days,
    )
    return (
        line_items.join(goals, "line_item_id", "left")
        .join(impressions.groupBy("campaign_id", "day").count(), "campaign_id", "left")
        .groupBy("deal_id", "line_item_id", *goal_columns)
        .agg(sum_where(in_schedule, "count").alias("delivered"))
        .withColumn("delivered_share", F.when(goal > 0, delivered / goal))
        .withColumn(
            "elapsed_share", F.when(scheduled_days > 0, elapsed_days / scheduled_days)
        )
        .withColumn("pace", F.try_divide("delivered_share", "elapsed_share"))
        .withColumn("projected_impressions", F.try_divide(delivered, "elapsed_share"))
    )


def compute_acquisition_costs(
    book: DealBook, conversions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute new users and cost per acquisition in the window for each deal and campaign.

    ``sessions`` holds the new users' sessions, and ``conversions`` their conversions with the
    last-touch ``campaign_id``. Each user is attributed to the campaign of their first conversion.
    """
    user_activity = sessions.groupBy("audience_id").agg(
        F.min("use_time").alias("use_time"),
        (to_utc_date(F.max("use_time")) > to_utc_date(F.min("use_time"))).alias(
            "came_back"
        ),
        F.sum("session_minutes").alias("minutes"),
    )
    measures = {
        "new_users": F.count("*"),
        "repeat_users": F.count_if("came_back"),
        "total_minutes": F.sum("minutes"),
    }
    acquisitions = (
        user_activity.join(conversions, ["audience_id", "use_time"])
        .groupBy("campaign_id")
        .agg(*[value.alias(name) for name, value in measures.items()])
    )
    cost = F.col("spend").cast("double")
    return (
        compute_spend(book, book.served_in_window())
        .join(acquisitions, "campaign_id", "left")
        .select("deal_id", "campaign_id", *measures, "spend")
        .fillna(0, list(measures))
        .withColumn("cost_per_new_user", F.try_divide(cost, "new_users"))
        .withColumn("cost_per_repeat_user", F.try_divide(cost, "repeat_users"))
    )

"""Reach and frequency: how many TVs saw the ads, and how often.

Distinct viewers are counted with a two-stage aggregation, first per viewer and then per report
row, so even the largest campaign is distributed across all tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import is_owned
from tvmeasure.functions.measures import sum_where
from tvmeasure.functions.times import DAY, to_utc_date, zone_or_utc
from tvmeasure.operators.deals import PLACEMENT_IDS, DealBook, join_on_campaign
from tvmeasure.operators.feeds import get_impression_rows, deduplicate_impressions
from tvmeasure.operators.overlap import count_shared_members
from tvmeasure.operators.skew import HotKeys, fan_out_join, lookup_join
from tvmeasure.operators.timeline import RunningAggregator, transform_timelines, total
from tvmeasure.sources.scratch import stage

REPORT_LEVELS = ("deal", "campaign", "flight", "creative")
CAMPAIGN_VIEWER_KEY = ("campaign_id", "audience_id")


def compute_impressions_and_reach(
    impressions: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``impressions`` and ``reach`` (distinct non-null audience ids) per group."""
    return impressions.groupBy(*group_cols).agg(
        F.count("*").alias("impressions"),
        F.count_distinct("audience_id").alias("reach"),
    )


def filter_identified_impressions(impressions: DataFrame) -> DataFrame:
    """Keep rows where both ``campaign_id`` and ``audience_id`` are non-null."""
    return impressions.filter(F.isnotnull("campaign_id") & F.isnotnull("audience_id"))


def compute_reach_rollup(book: DealBook) -> DataFrame:
    """Roll up impressions, reach and frequency by deal, campaign, flight and creative."""
    columns = (*PLACEMENT_IDS, "audience_id")
    viewer_counts = (
        deduplicate_impressions(book.delivery, *columns).groupBy(*columns).count()
    )
    id_cols = ["deal_id", *PLACEMENT_IDS]
    num_rolled_up_cols = F.bit_count(F.grouping_id())
    return (
        book.per_deal(viewer_counts)
        .groupingSets([id_cols[: depth + 1] for depth in range(len(id_cols))], *id_cols)
        .agg(
            F.get(F.lit(list(reversed(REPORT_LEVELS))), num_rolled_up_cols).alias(
                "report_level"
            ),
            F.sum("count").alias("impressions"),
            sum_where(F.isnotnull("audience_id"), "count").alias("identified"),
            F.count_distinct("audience_id").alias("reach"),
        )
        .select("report_level", *id_cols, "impressions", "identified", "reach")
        .withColumn("frequency", F.try_divide("identified", "reach"))
    )


def compute_frequency_distribution(delivery: DataFrame) -> DataFrame:
    """Count each campaign's viewers with exactly N and at least N impressions."""
    campaign_window = Window.partitionBy("campaign_id")
    frequency_desc_window = campaign_window.orderBy(F.desc("frequency"))
    return (
        filter_identified_impressions(
            deduplicate_impressions(delivery, *CAMPAIGN_VIEWER_KEY)
        )
        .groupBy(*CAMPAIGN_VIEWER_KEY)
        .agg(F.count("*").alias("frequency"))
        .groupBy("campaign_id", "frequency")
        .agg(F.count("*").alias("viewers"))
        .withColumn("viewers_at_least", F.sum("viewers").over(frequency_desc_window))
        .withColumn(
            "reach_share",
            F.col("viewers_at_least") / F.sum("viewers").over(campaign_window),
        )
    )


def compute_cumulative_reach(delivery: DataFrame) -> DataFrame:
    """Compute daily and cumulative impressions and reach per campaign."""
    first_exposure_date = F.min("event_date").over(
        Window.partitionBy(*CAMPAIGN_VIEWER_KEY)
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("event_date")
    return (
        deduplicate_impressions(
            delivery, *CAMPAIGN_VIEWER_KEY, to_utc_date("event_ts").alias("event_date")
        )
        .filter(F.isnotnull("campaign_id"))
        .groupBy(*CAMPAIGN_VIEWER_KEY, "event_date")
        .count()
        .withColumn(
            "is_new",
            F.isnotnull("audience_id") & (F.col("event_date") == first_exposure_date),
        )
        .groupBy("campaign_id", "event_date")
        .agg(
            F.sum("count").alias("impressions"),
            F.count("audience_id").alias("daily_reach"),
            F.count_if("is_new").alias("new_reach"),
        )
        .withColumn(
            "cumulative_impressions", F.sum("impressions").over(cumulative_window)
        )
        .withColumn("cumulative_reach", F.sum("new_reach").over(cumulative_window))
    )


def count_frequency_cap_breaches(
    delivery: DataFrame, cap: int = 3, period: timedelta = DAY
) -> DataFrame:
    """Count each campaign's impressions exceeding ``cap`` per viewer in a rolling ``period``."""
    # Each impression emits +1 at its timestamp and -1 one period later. On ties, -1 sorts first.
    deltas = F.array(
        F.struct(F.col("event_ts").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("event_ts") + period).alias("at"), F.lit(-1).alias("change")),
    )

    def count_viewer_breaches(
        impressions: DataFrame, add_running: RunningAggregator
    ) -> DataFrame:
        delta_events = impressions.distinct().select(
            *CAMPAIGN_VIEWER_KEY, "event_id", F.inline(deltas)
        )
        rolling_count = F.col("earlier") + 1
        return (
            add_running(
                delta_events,
                CAMPAIGN_VIEWER_KEY,
                ["at", "change", "event_id"],
                earlier=total(F.col("change")),
            )
            .filter(F.col("change") == 1)
            .groupBy(*CAMPAIGN_VIEWER_KEY)
            .agg(
                F.count("*").alias("impressions"),
                F.count_if(rolling_count > cap).alias("over_cap"),
                F.max(rolling_count).alias("peak"),
            )
        )

    identified = filter_identified_impressions(get_impression_rows(delivery)).select(
        "event_id", "event_ts", *CAMPAIGN_VIEWER_KEY
    )
    return (
        transform_timelines(
            identified,
            HotKeys.find(identified, *CAMPAIGN_VIEWER_KEY),
            count_viewer_breaches,
        )
        .groupBy("campaign_id")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("over_cap").alias("over_cap"),
            F.count_if(F.col("peak") > cap).alias("viewers_over_cap"),
            F.max("peak").alias("peak_frequency"),
        )
    )


def compute_campaign_overlap(book: DealBook) -> DataFrame:
    """Compute reach, shared reach and Jaccard similarity for each campaign pair in a deal."""
    audiences = stage(
        filter_identified_impressions(get_impression_rows(book.delivery))
        .select(*CAMPAIGN_VIEWER_KEY)
        .distinct()
    )
    campaign_reach = audiences.groupBy("campaign_id").agg(F.count("*").alias("reach"))
    campaigns = book.campaigns.join(campaign_reach, "campaign_id", "left").select(
        "deal_id", "campaign_id", F.coalesce("reach", F.lit(0))
    )
    pair_keys = ["deal_id", "campaign_a", "campaign_b"]
    sides = [
        campaigns.toDF("deal_id", f"campaign_{side}", f"reach_{side}") for side in "ab"
    ]
    campaign_pairs = fan_out_join(sides, ["deal_id"]).filter(
        F.col("campaign_a") < F.col("campaign_b")
    )
    shared_reach = count_shared_members(
        book.per_deal(audiences), *CAMPAIGN_VIEWER_KEY, within="deal_id"
    )
    union_reach = F.col("reach_a") + F.col("reach_b") - F.col("shared_reach")
    return (
        campaign_pairs.join(
            shared_reach.toDF(*pair_keys, "shared_reach"), pair_keys, "left"
        )
        .fillna(0, "shared_reach")
        .withColumn("jaccard", F.try_divide("shared_reach", union_reach))
    )


def compute_incremental_reach(book: DealBook) -> DataFrame:
    """Count each deal's viewers reached on owned inventory only, outside it only, and on both."""
    owned_flag = F.coalesce(is_owned(book.scope), F.lit(False)).alias("owned")
    exposures = (
        filter_identified_impressions(get_impression_rows(book.delivery))
        .select(*CAMPAIGN_VIEWER_KEY, owned_flag)
        .distinct()
    )
    counts = (
        book.per_deal(exposures)
        .groupBy("deal_id", "audience_id")
        .agg(F.bool_or("owned").alias("ever"), F.bool_and("owned").alias("always"))
        .groupBy("deal_id")
        .agg(
            F.count_if("always").alias("owned_only"),
            F.count_if(~F.col("ever")).alias("outside_only"),
            F.count_if(F.col("ever") & ~F.col("always")).alias("both_kinds"),
        )
    )
    total_reach = F.col("owned_only") + F.col("outside_only") + F.col("both_kinds")
    return (
        book.campaigns.select("deal_id")
        .distinct()
        .join(counts, "deal_id", "left")
        .fillna(0)
        .withColumn("incremental_share", F.try_divide("outside_only", total_reach))
    )


def compute_reach_by_daypart(book: DealBook) -> DataFrame:
    """Compute each deal's impressions and reach by weekday and hour in its order's time zone."""
    time_zones = book.orders().select(
        "deal_id", zone_or_utc("time_zone").alias("time_zone")
    )
    impressions = deduplicate_impressions(
        book.delivery, *CAMPAIGN_VIEWER_KEY, "event_ts"
    )
    local_ts = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), "event_ts")
    dayparts = {
        "local_weekday": F.weekday(local_ts) + 1,
        "local_hour": F.hour(local_ts),
    }
    impressions_with_tz = join_on_campaign(
        impressions, book.campaigns.join(time_zones, "deal_id"), book.delivery
    )
    return compute_impressions_and_reach(
        impressions_with_tz.withColumns(dayparts), "deal_id", "time_zone", *dayparts
    )


def build_greedy_seller_plan(delivery: DataFrame, max_sellers: int = 10) -> DataFrame:
    """Greedily select up to ``max_sellers`` sellers, maximizing incremental reach at each step.

    Viewer counts are pre-aggregated by distinct seller set, and each set's size is bounded by the
    number of sellers. Each iteration then scans this aggregate and collects a single row.
    """
    seller_sets = stage(
        get_impression_rows(delivery)
        .filter(F.isnotnull("audience_id") & F.isnotnull("seller_id"))
        .groupBy("audience_id")
        .agg(F.sort_array(F.collect_set("seller_id")).alias("sellers"))
        .groupBy("sellers")
        .count()
    )
    plan, selected_sellers, total_reach = [], [], 0
    for pick_no in range(1, max_sellers + 1):
        is_unreached = ~F.arrays_overlap(
            "sellers", F.lit(selected_sellers).cast("array<string>")
        )
        best_seller = (
            seller_sets.select("*", is_unreached.alias("unreached"))
            .select(F.explode("sellers").alias("seller_id"), "count", "unreached")
            .groupBy("seller_id")
            .agg(
                F.sum("count").alias("own"),
                sum_where(F.col("unreached"), "count").alias("added"),
            )
            .orderBy(F.desc("added"), "seller_id")
            .first()
        )
        if best_seller is None or best_seller.added == 0:
            break
        selected_sellers.append(best_seller.seller_id)
        total_reach += best_seller.added
        plan.append(
            (
                pick_no,
                best_seller.seller_id,
                best_seller.own,
                best_seller.added,
                total_reach,
            )
        )
    return delivery.sparkSession.createDataFrame(
        plan,
        "pick_no int, seller_id string, own_reach bigint, added_reach bigint, total_reach bigint",
    )


def compute_household_reach(book: DealBook, households: DataFrame) -> DataFrame:
    """Compute each deal's impressions and reach at the audience id and ``household`` levels."""
    viewer_counts = stage(
        deduplicate_impressions(book.delivery, *CAMPAIGN_VIEWER_KEY)
        .groupBy(*CAMPAIGN_VIEWER_KEY)
        .count()
    )
    with_households = lookup_join(viewer_counts, households, "audience_id", how="left")
    has_household = F.isnotnull("household")
    all_rows = F.lit(True)
    measures = {
        "impressions": sum_where(all_rows, "impressions"),
        "id_reach": sum_where(all_rows, "ids"),
        "matched_impressions": sum_where(has_household, "impressions"),
        "matched_ids": sum_where(has_household, "ids"),
        "household_reach": F.count("household"),
    }
    return (
        book.per_deal(with_households)
        .groupBy("deal_id", "household")
        .agg(
            F.sum("count").alias("impressions"),
            F.count_distinct("audience_id").alias("ids"),
        )
        .unionByName(book.campaigns.select("deal_id"), allowMissingColumns=True)
        .groupBy("deal_id")
        .agg(*[expr.alias(name) for name, expr in measures.items()])
        .withColumn(
            "household_frequency",
            F.try_divide("matched_impressions", "household_reach"),
        )
    )

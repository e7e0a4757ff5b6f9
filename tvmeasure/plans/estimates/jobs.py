"""Jobs that compute approximate metrics with bounded error from compact sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.functions.times import to_utc_date
from tvmeasure.operators import sketches, universe
from tvmeasure.operators.deals import DealBook
from tvmeasure.operators.feeds import get_impression_rows
from tvmeasure.operators.reach import filter_identified_impressions
from tvmeasure.operators.sessions import AppUsage
from tvmeasure.scope import DEFAULT_SCOPE, Scope
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables


def approx_reach_summaries(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Estimate each deal's weekly and lifetime reach from daily HLL sketches per campaign.

    The lifetime row has a null week. The sketches are written to ``daily_reach_summaries``.
    """
    deal_book = DealBook(Tables.open(spark, source), scope)
    impressions = filter_identified_impressions(get_impression_rows(deal_book.delivery))
    event_date = to_utc_date("event_ts").alias("event_date")
    daily_sketches = sketches.build_hll_sketches(impressions, "campaign_id", event_date)
    stored_sketches = Output(spark, output).publish(
        "daily_reach_summaries", daily_sketches
    )
    return sketches.estimate_deal_reach(stored_sketches, deal_book.campaigns)


def approx_rolling_universe(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Estimate the trailing 30-day universe size for every day, per country and worldwide.

    Worldwide rows have a null country. The sketches are written to ``daily_universe_summaries``.
    """
    tables = Tables.open(spark, source)
    sightings = universe.resolve_country_sightings(
        universe.get_signals(tables, scope),
        tables["identity_map"],
        seen_date=to_utc_date("partition_ts"),
    )
    daily_sketches = sketches.build_hll_sketches(sightings, "country", "seen_date")
    stored_sketches = Output(spark, output).publish(
        "daily_universe_summaries", daily_sketches
    )
    return sketches.estimate_trailing_audience(stored_sketches)


def approx_seller_app_overlap(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Estimate the audience overlap of each seller and app without joining on ids.

    The estimates use only the theta sketches in ``seller_summaries`` and ``product_summaries``.
    """
    tables = Tables.open(spark, source)
    out = Output(spark, output)
    impressions = get_impression_rows(tables["ad_delivery"])
    app_users = AppUsage(tables).in_scope(scope, "product_name", "audience_id")
    return sketches.estimate_overlap_matrix(
        out.publish(
            "seller_summaries", sketches.build_theta_sketches(impressions, "seller_id")
        ),
        out.publish(
            "product_summaries",
            sketches.build_theta_sketches(app_users, "product_name"),
        ),
    )


def approx_session_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail percentiles of session duration per app and country."""
    tables = Tables.open(spark, source)
    return sketches.estimate_session_percentiles(
        tables["app_session"], tables["app_catalog"]
    )


def approx_heavy_viewers(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find the ids with over ``share`` of all impressions, such as placeholders and test devices.

    This monitors raw traffic, so rows are not deduplicated.
    """
    impressions = get_impression_rows(Tables.open(spark, source)["ad_delivery"])
    return sketches.find_heavy_hitters(
        impressions.filter(F.isnotnull("audience_id")), "audience_id", share
    )


def universe_membership_filter(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Publish a Bloom filter of the universe and probe it with every known id.

    ``universe_filter`` contains no ids and takes a little over two bytes per member.
    """
    tables = Tables.open(spark, source)
    members = stage(universe.get_window_universe(tables, scope))
    bloom_filter = sketches.build_bloom_filter(members, members.count())
    delivery_ids = tables["ad_delivery"].select(
        F.explode("audience_ids").alias("audience_id")
    )
    known_ids = (
        delivery_ids.union(tables["identity_map"].select("audience_id"))
        .dropna()
        .distinct()
    )
    return sketches.probe_bloom_filter(
        known_ids, Output(spark, output).publish("universe_filter", bloom_filter)
    )

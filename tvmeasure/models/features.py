"""Point-in-time model features for each TV."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.times import is_in_period
from tvmeasure.operators.deals import DealBook
from tvmeasure.operators.feeds import (
    deduplicate_impressions,
    filter_by_load_period,
    union_all,
)
from tvmeasure.operators.sessions import SESSION_COLUMNS, AppUsage, get_product_genres
from tvmeasure.operators.skew import lookup_join
from tvmeasure.operators.universe import get_signals, resolve_sightings
from tvmeasure.scope import Period, Scope
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.tables import Tables

# Fixed-length lookback windows keep activity counts comparable across as-of times.
LOOKBACK_WINDOWS = {"week": timedelta(days=7), "season": timedelta(days=35)}

# Sessions are classified as the advertised app, another app in its genre, or any other app.
APP = "app"
PEER_APP = "peer_app"
OTHER_APP = "other_app"
IMPRESSION = "ad"
SIGHTING = "sighting"
COUNTED_KINDS = (APP, PEER_APP, OTHER_APP, IMPRESSION)


def _get_ad_impressions(tables: Tables, scope: Scope, period: Period) -> DataFrame:
    delivery = filter_by_load_period(tables["ad_delivery"], period)
    if scope.deals is None:
        delivery = delivery.withColumn("for_deal", F.lit(True))
    else:
        deal_campaigns = DealBook(tables, scope).campaigns.selectExpr(
            "campaign_id", "true AS for_deal"
        )
        delivery = lookup_join(
            delivery, deal_campaigns.distinct(), "campaign_id", how="left"
        )
    return deduplicate_impressions(delivery, "audience_id", "partition_ts", "for_deal")


def get_activity_events(tables: Tables, scope: Scope, ads_since: datetime) -> DataFrame:
    """Return TV events (``audience_id``, ``kind``, ``partition_ts``) up to the window's end.

    Only a TV's first and last sightings are guaranteed to be included. These are enough to
    determine whether it was known at a given time and whether it is in the window's universe.
    Impressions start at ``ads_since``, and ``for_deal`` flags those from the scope's deals.
    """
    history = Period(end=scope.end)
    genres = get_product_genres(tables["app_catalog"])
    app_genre = (
        genres.filter(F.col("product_name") == scope.app).agg(F.min("genre")).scalar()
    )
    kind = (
        F.when(F.col("product_name") == scope.app, APP)
        .when(F.col("genre") == app_genre, PEER_APP)
        .otherwise(OTHER_APP)
    )
    sessions = AppUsage(tables).in_scope(
        scope, *SESSION_COLUMNS, "partition_ts", period=history
    )
    country_signals = get_signals(tables, scope, history, scope.country)
    sightings = resolve_sightings(country_signals, tables["identity_map"]).withColumn(
        "partition_ts", F.explode(F.array("first_seen", "last_seen"))
    )
    event_dfs = [
        lookup_join(
            sessions, genres.select("product_name", kind.alias("kind")), "product_name"
        ),
        _get_ad_impressions(tables, scope, Period(ads_since, scope.end)).withColumn(
            "kind", F.lit(IMPRESSION)
        ),
        sightings.withColumn("kind", F.lit(SIGHTING)),
    ]
    events = union_all(event_dfs).select(
        "audience_id", "kind", "partition_ts", "for_deal"
    )
    return events.filter(F.isnotnull("audience_id"))


def count_activity(kind: str, period: Period) -> Column:
    """Return an aggregate counting :func:`get_activity_events` rows of one kind in a period."""
    return F.count_if((F.col("kind") == kind) & is_in_period("partition_ts", period))


def features_at(as_of: datetime, kinds: tuple[str, ...] = COUNTED_KINDS) -> Column:
    """Return an aggregate of log1p event counts per kind and lookback window before ``as_of``."""
    periods = [
        Period.before(as_of, as_of - lookback) for lookback in LOOKBACK_WINDOWS.values()
    ]
    return F.array(
        *[F.log1p(count_activity(kind, period)) for kind in kinds for period in periods]
    )


def aggregate_activity_per_id(
    tables: Tables, scope: Scope, earliest_as_of: datetime, **aggregates: Column
) -> DataFrame:
    """Compute the given activity aggregates and an ``in_universe`` flag for each audience ID.

    ``earliest_as_of`` is the earliest time that any aggregate passes to :func:`features_at`.
    """
    aggregates["in_universe"] = count_activity(SIGHTING, scope.window) > 0
    columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    events = get_activity_events(
        tables, scope, ads_since=earliest_as_of - max(LOOKBACK_WINDOWS.values())
    )
    return stage(events.groupBy("audience_id").agg(*columns))

"""Jobs that attribute conversions on measurable TVs to ad impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.models.markov import compute_removal_effects
from tvmeasure.operators import attribution
from tvmeasure.operators.deal_reports import compute_acquisition_costs
from tvmeasure.operators.deals import DealBook
from tvmeasure.operators.feeds import get_impression_rows
from tvmeasure.operators.identity import get_canonical_links
from tvmeasure.operators.sessions import AppUsage
from tvmeasure.operators.skew import lookup_join
from tvmeasure.operators.universe import get_window_universe
from tvmeasure.scope import DEFAULT_SCOPE, Period, Scope
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.tables import Source, Tables


def _get_measurable_links(tables: Tables, scope: Scope) -> DataFrame:
    links = get_canonical_links(tables["identity_map"])
    return links.join(get_window_universe(tables, scope), "audience_id")


def _get_conversions(tables: Tables, scope: Scope) -> DataFrame:
    return stage(
        AppUsage(tables, _get_measurable_links(tables, scope)).conversions(
            scope, "use_time"
        )
    )


def _get_touchpoints(
    tables: Tables, attribution_col: str, *extra_cols: str
) -> DataFrame:
    impressions = get_impression_rows(tables["ad_delivery"])
    attributable = impressions.filter(
        F.isnotnull("audience_id") & F.isnotnull(attribution_col)
    )
    return attributable.select(
        "audience_id", "event_ts", "event_id", attribution_col, *extra_cols
    )


def last_touch_attribution(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Attribute each conversion to the TV's last impression in the preceding seven days.

    Conversions with no matching impression are retained.
    """
    tables = Tables.open(spark, source)
    touchpoints = _get_touchpoints(tables, "campaign_id", "creative_id")
    return attribution.last_touch(touchpoints, _get_conversions(tables, scope))


def multi_touch_attribution(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Attribute conversions to campaigns using first-touch, linear and time-decay models.

    The attribution window is seven days, and the time-decay half-life is 48 hours.
    """
    tables = Tables.open(spark, source)
    return attribution.compute_multi_touch_credit(
        _get_touchpoints(tables, "campaign_id"), _get_conversions(tables, scope)
    )


def markov_attribution(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each seller's removal effect: the share of conversions lost without it.

    A TV's journey is the sequence of sellers of its impressions up to its first conversion.
    """
    tables = Tables.open(spark, source)
    first_conversions = (
        AppUsage(tables)
        .conversions(scope, "use_time")
        .groupBy("audience_id")
        .agg(F.min("use_time").alias("converted_at"))
    )
    outcomes = stage(
        get_window_universe(tables, scope).join(
            first_conversions, "audience_id", "left"
        )
    )
    return compute_removal_effects(
        attribution.count_journey_transitions(
            _get_touchpoints(tables, "seller_id"), outcomes
        )
    )


def campaign_acquisition_cost(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each campaign's cost per new app user and the retention of those users.

    A new user is a measurable TV that first used the app in the window. It is attributed to the
    campaign of the last impression before that first use.
    """
    tables = Tables.open(spark, source)
    app_usage = AppUsage(tables, stage(_get_measurable_links(tables, scope)))
    prior_period = Period.before(scope.start)
    prior_users = app_usage.sessions(
        "audience_id", period=prior_period, country=scope.country, app=scope.app
    )
    sessions = app_usage.conversions(scope, "use_time", "session_minutes")
    sessions = stage(
        lookup_join(sessions, stage(prior_users), "audience_id", how="left_anti")
    )
    first_uses = sessions.groupBy("audience_id").agg(
        F.min("use_time").alias("use_time")
    )
    attributed_users = attribution.last_touch(
        _get_touchpoints(tables, "campaign_id"), first_uses
    )
    return compute_acquisition_costs(
        DealBook(tables, scope), attributed_users, sessions
    )

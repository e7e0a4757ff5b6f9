"""App usage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tvmeasure.operators import usage
from tvmeasure.operators.identity import get_canonical_links, map_device_keys_to_tvs
from tvmeasure.operators.sessions import MIN_SESSION_SECONDS, AppUsage
from tvmeasure.operators.universe import get_legacy_universe, get_window_universe
from tvmeasure.scope import DEFAULT_SCOPE, Scope
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables


def app_usage_report(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_seconds: int = MIN_SESSION_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """List one app's sessions longer than a minute for TVs in the legacy universe.

    Sessions are neither aggregated nor clipped to the window. Writes ``app_usage``.
    """
    tables = Tables.open(spark, source)
    canonical_links = stage(get_canonical_links(tables["identity_map"]))
    # Filter the links to the universe to avoid a second join on the much larger sessions table.
    universe_links = canonical_links.join(
        get_legacy_universe(tables, scope, canonical_links), "audience_id"
    )
    app_usage = AppUsage(tables, universe_links, min_seconds)
    sessions = app_usage.conversions(scope, "use_time", "session_minutes")
    return Output(spark, output).publish("app_usage", sessions)


def qualified_sessions(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_seconds: int = MIN_SESSION_SECONDS,
) -> DataFrame:
    """List every product's sessions longer than a minute, with a null id for unmapped devices.

    Durations count the clock boundaries that a session crosses, not elapsed time.
    """
    app_usage = AppUsage(Tables.open(spark, source), min_seconds=min_seconds)
    return app_usage.sessions(
        period=scope.window, country=scope.country, unmatched=True
    )


def app_usage_ranking(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank apps within their genre by time spent on measurable TVs."""
    tables = Tables.open(spark, source)
    sessions = AppUsage(tables).in_scope(scope)
    return usage.rank_products_by_genre(
        sessions, get_window_universe(tables, scope), tables["app_catalog"]
    )


def app_watch_time(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each TV's daily watch time without double counting overlapping or duplicate sessions."""
    return usage.compute_watch_time(Tables.open(spark, source)["app_session"])


def app_peak_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the peak number of concurrent TVs per app and day."""
    tables = Tables.open(spark, source)
    return usage.compute_peak_concurrency(tables["app_session"], tables["app_catalog"])


def app_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention for each app's weekly cohorts of first-time users."""
    app_usage = AppUsage(Tables.open(spark, source))
    return usage.compute_retention_cohorts(
        app_usage.sessions("product_name", "audience_id", "use_week")
    )


def app_audience_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Find apps whose audiences overlap more than expected by chance, for audience planning."""
    app_usage = AppUsage(Tables.open(spark, source))
    return usage.compute_audience_affinity(
        app_usage.sessions("product_name", "audience_id")
    )


def app_launch_follow_through(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often an app launch leads to a session on the same TV within two minutes."""
    tables = Tables.open(spark, source)
    device_key_to_tv = map_device_keys_to_tvs(tables["identity_map"])
    return usage.compute_launch_conversion(
        tables["app_open"], tables["app_session"], device_key_to_tv
    )

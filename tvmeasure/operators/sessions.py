"""Qualified app sessions: longer than a minute and matched to a product and an audience id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.times import MINUTE, SECOND, count_boundaries_crossed, week_of
from tvmeasure.operators.feeds import filter_by_load_period
from tvmeasure.operators.identity import get_canonical_links
from tvmeasure.operators.skew import HotKeys, lookup_join, skew_join
from tvmeasure.scope import ALL_TIME, Period, Scope
from tvmeasure.sources.tables import Tables

MIN_SESSION_SECONDS = 60

SESSION_COLUMNS = ("product_name", "audience_id", "use_time", "session_minutes")


def with_products(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join sessions to the app catalog, giving one row per session and ``product_name``."""
    app_products = catalog.filter(F.isnotnull("product_name")).select(
        "app_id", "product_name"
    )
    return lookup_join(sessions, app_products.distinct(), "app_id")


def get_product_genres(catalog: DataFrame) -> DataFrame:
    """Return the lexicographically first ``genre`` per product, or null if it has none."""
    return catalog.groupBy("product_name").agg(F.min("genre").alias("genre"))


def filter_qualified_sessions(
    sessions: DataFrame, min_seconds: int = MIN_SESSION_SECONDS
) -> DataFrame:
    """Keep sessions longer than ``min_seconds``.

    Adds the ``use_time``, ``use_week`` and ``session_minutes`` columns.
    """
    return (
        sessions.filter(
            count_boundaries_crossed("start_ts", "end_ts", SECOND) > min_seconds
        )
        .withColumn("use_time", F.col("start_ts"))
        .withColumn("use_week", week_of("start_ts"))
        .withColumn(
            "session_minutes", count_boundaries_crossed("start_ts", "end_ts", MINUTE)
        )
    )


class AppUsage:
    """Queries qualified sessions from the given tables for a report's period and columns.

    ``canonical_links`` overrides the canonical identity map, for example with a subset restricted
    to a universe. Queries that specify no columns return :data:`SESSION_COLUMNS`.
    """

    def __init__(
        self,
        tables: Tables,
        canonical_links: DataFrame | None = None,
        min_seconds: int = MIN_SESSION_SECONDS,
    ) -> None:
        links = (
            get_canonical_links(tables["identity_map"])
            if canonical_links is None
            else canonical_links
        )
        self._links = links.select("device_key", "audience_id")
        self._tables = tables
        self._min_seconds = min_seconds

    def sessions(
        self,
        *columns: str,
        period: Period = ALL_TIME,
        country: str | None = None,
        app: str | None = None,
        unmatched: bool = False,
    ) -> DataFrame:
        """Select distinct session ``columns``, optionally filtered by period, country and app.

        The country filter matches either the TV's reported country or the partition country.
        Sessions without an audience id are dropped unless ``unmatched`` is set.
        """
        columns = columns or SESSION_COLUMNS
        feed = filter_by_load_period(self._tables["app_session"], period)
        catalog = self._tables["app_catalog"]
        if country is not None:
            matches_reported = F.col("country") == country
            matches_partition = F.col("partition_country") == country
            feed = feed.filter(matches_reported | matches_partition)
        if app is not None:
            catalog = catalog.filter(F.col("product_name") == app)
        detail_cols = [
            name for name in columns if name not in ("audience_id", "product_name")
        ]
        qualified = filter_qualified_sessions(feed, self._min_seconds).select(
            "device_key", "app_id", *detail_cols
        )
        product_sessions = with_products(qualified, catalog).drop("app_id")

        links, how = (
            (self._links, "left") if unmatched else (self._links.dropna(), "inner")
        )
        if set(detail_cols) <= {"use_week"}:
            # No salting needed: even a hot device key has few distinct rows for these columns.
            joined = product_sessions.distinct().join(links, "device_key", how)
        else:
            joined = skew_join(
                product_sessions, links, HotKeys.find(feed, "device_key"), how
            )
        return joined.select(*columns).distinct()

    def in_scope(
        self, scope: Scope, *columns: str, period: Period | None = None
    ) -> DataFrame:
        """Return :meth:`sessions` for the scope's country in ``period`` (default: its window)."""
        return self.sessions(
            *columns, period=period or scope.window, country=scope.country
        )

    def conversions(self, scope: Scope, *columns: str) -> DataFrame:
        """Select distinct ``audience_id`` and ``columns`` from the scope's sessions of its app."""
        return self.sessions(
            "audience_id",
            *columns,
            period=scope.window,
            country=scope.country,
            app=scope.app,
        )

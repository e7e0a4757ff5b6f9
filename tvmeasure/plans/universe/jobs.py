"""Jobs that build and track the universe of measurable TVs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.operators import universe, universe_trends
from tvmeasure.operators.deals import DealBook
from tvmeasure.operators.feeds import union_all
from tvmeasure.operators.identity import get_canonical_links
from tvmeasure.operators.sessions import AppUsage
from tvmeasure.scope import DEFAULT_SCOPE, Scope
from tvmeasure.sources.batches import iter_pending_batches
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables

REFRESH_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 1, 17))


def universe_current(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    drop_null: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build each deal's measurable audience, adding the lookback where its sellers require it.

    Deals share one of two universes, so ids are stored once per qualifier in ``universe`` and
    each deal's qualifier in ``deal_qualifiers``. A null id, which represents unidentified TVs,
    appears once per qualifier unless ``drop_null`` is set.
    """
    tables = Tables.open(spark, source)
    out = Output(spark, output)
    qualifiers = out.publish("deal_qualifiers", DealBook(tables, scope).qualifiers())
    audience_ids = universe.get_deal_universes(tables, scope, qualifiers)
    return out.publish("universe", audience_ids.dropna() if drop_null else audience_ids)


def universe_legacy(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    drop_null: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build the measurable audience using the legacy rule, which the app usage report depends on.

    Hardware events are resolved through the canonical map, and impressions without a viewer fall
    back to their advertising id. Writes ``canonical_identity`` and ``legacy_universe``.
    """
    tables = Tables.open(spark, source)
    out = Output(spark, output)
    canonical_links = out.publish(
        "canonical_identity", get_canonical_links(tables["identity_map"])
    )
    audience_ids = universe.get_legacy_universe(tables, scope, canonical_links)
    return out.publish(
        "legacy_universe", audience_ids.dropna() if drop_null else audience_ids
    )


def source_audiences(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List the distinct ids from each of the three sources under the legacy and current rules."""
    tables = Tables.open(spark, source)
    signals = universe.get_scoped_signals(tables, scope)
    identity_map = tables["identity_map"]
    sightings_by_rule = {
        "legacy": universe.resolve_legacy_sightings(
            signals, identity_map, get_canonical_links(identity_map)
        ),
        "current": universe.resolve_sightings(signals, identity_map, "source"),
    }
    return union_all(
        sightings.select(F.lit(rule).alias("rule"), "source", "audience_id")
        for rule, sightings in sightings_by_rule.items()
    ).distinct()


def universe_source_overlap(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Break down each country's universe in the report window by combination of sources."""
    tables = Tables.open(spark, source)
    signals = universe.get_signals(tables, scope, scope.window)
    return universe_trends.compute_source_overlap(signals, tables["identity_map"])


def universe_version_diff(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Count the TVs and converters gained and lost in moving from the legacy to the current rule.

    Ids included by only one rule are written to ``universe_differences``.
    """
    tables = Tables.open(spark, source)
    canonical_links = get_canonical_links(tables["identity_map"])
    memberships = stage(
        universe_trends.compare_rule_memberships(
            universe.get_legacy_universe(tables, scope, canonical_links),
            universe.get_last_seen(tables, scope, scope.lookback_start),
            scope.universe_starts,
        )
    )
    differences = memberships.filter(F.col("membership") != "both")
    Output(spark, output).table("universe_differences").write(differences)
    converters = AppUsage(tables, canonical_links).conversions(scope)
    return universe_trends.compute_membership_totals(
        memberships, converters, list(scope.universe_starts)
    )


def universe_lookback_curve(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure how each extra lookback day grows the universe and dilutes its conversion rate.

    This quantifies how much long-inactive TVs inflate the unexposed group, and therefore lift.
    The row with null ``lookback_days`` covers the report window only.
    """
    tables = Tables.open(spark, source)
    last_seen = universe.get_last_seen(tables, scope, scope.lookback_start)
    return universe_trends.compute_lookback_curve(
        last_seen, AppUsage(tables).conversions(scope), scope.start
    )


def universe_rolling_size(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Track the exact daily, 7-day and 30-day size of each country's universe over all history."""
    tables = Tables.open(spark, source)
    return universe_trends.compute_rolling_universe_size(
        universe.get_signals(tables, scope), tables["identity_map"]
    )


def universe_weekly_churn(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count new, retained, returning and churned TVs in each country's universe by week."""
    tables = Tables.open(spark, source)
    return universe_trends.compute_weekly_churn(
        universe.get_signals(tables, scope), tables["identity_map"]
    )


def universe_incremental_refresh(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    cuts: Sequence[datetime] = REFRESH_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Upsert when each TV was first and last seen, so universes need no full history scan.

    The feeds are merged in batches by ``partition_ts``. A later run with the same ``output``
    reads each feed incrementally from the last merged load.
    """
    tables = Tables.open(spark, source)
    feeds = {name: tables[name] for name in universe.SOURCE_FEEDS}
    table = Output(spark, output).merged_table(
        "universe_sightings", universe.combine_seen_spans
    )
    for batch in iter_pending_batches(feeds, table.notes(), cuts):
        signals = universe.get_signals(tables.using(**batch.rows), scope)
        table.upsert(
            universe.compute_seen_ranges(signals, tables["identity_map"]), batch.notes
        )
    return (
        table.read()
        .withColumn("days_seen", F.size("dates").cast("bigint"))
        .drop("dates")
    )

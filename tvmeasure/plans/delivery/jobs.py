"""Ad delivery, reach and frequency jobs, covering all dates and countries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from tvmeasure.functions.times import is_in_dates
from tvmeasure.models.invalid_traffic import compute_traffic_scores
from tvmeasure.models.reach_curve import forecast_reach
from tvmeasure.operators import delivery_audit, identity, reach
from tvmeasure.operators.deals import DealBook
from tvmeasure.scope import DEFAULT_SCOPE, Scope
from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources.batches import iter_pending_batches
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables

RESTATEMENT_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 1, 17))


def reach_frequency_rollup(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report impressions, distinct reach and frequency by deal, campaign, flight and creative."""
    return reach.compute_reach_rollup(DealBook(Tables.open(spark, source), scope))


def household_reach(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each deal's reach and frequency per identity cluster instead of per audience id.

    This deduplicates TVs whose advertising id was reset and TVs that share an advertising id.
    """
    tables = Tables.open(spark, source)
    households = stage(identity.assign_households(tables["identity_map"]))
    return reach.compute_household_reach(DealBook(tables, scope), households)


def frequency_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count TVs by impression frequency for each campaign."""
    return reach.compute_frequency_distribution(
        Tables.open(spark, source)["ad_delivery"]
    )


def cumulative_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each campaign's cumulative deduplicated reach by day."""
    return reach.compute_cumulative_reach(Tables.open(spark, source)["ad_delivery"])


def frequency_cap_breaches(
    spark: SparkSession, source: Source, *, cap: int = 3
) -> DataFrame:
    """Count each campaign's impressions exceeding ``cap`` per TV in a rolling 24-hour window."""
    return reach.count_frequency_cap_breaches(
        Tables.open(spark, source)["ad_delivery"], cap
    )


def campaign_overlap(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure audience overlap between campaigns in the same deal."""
    return reach.compute_campaign_overlap(DealBook(Tables.open(spark, source), scope))


def inventory_incremental_reach(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the TVs that each deal reached only through external inventory."""
    return reach.compute_incremental_reach(DealBook(Tables.open(spark, source), scope))


def local_daypart_delivery(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each deal's impressions and reach by weekday and hour in its order's time zone."""
    return reach.compute_reach_by_daypart(DealBook(Tables.open(spark, source), scope))


def flight_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find flights that never delivered, are unknown, or ran outside their dates or campaign."""
    tables = Tables.open(spark, source)
    return delivery_audit.audit_flights(tables["ad_delivery"], tables["ad_object"])


def delivery_late_restatement(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Sequence[datetime] = RESTATEMENT_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Restate daily campaign impressions for late-arriving events and report each total's change.

    ``daily_delivery`` is partitioned by event date. Each batch covers whole load dates and
    overwrites only the affected partitions. A later run with the same ``output`` resumes from the
    last merged load date without double counting.
    """
    if any(cutoff.time() != time.min for cutoff in cuts):
        raise ValueError(
            "batches hold whole load dates, so every cut must be at midnight"
        )
    feeds = {"ad_delivery": Tables.open(spark, source)["ad_delivery"]}
    table = Output(spark, output).table("daily_delivery")
    for batch in iter_pending_batches(feeds, table.notes(), cuts, whole_dates=True):
        load_counts, published = (
            delivery_audit.count_daily_loads(batch.rows["ad_delivery"]),
            None,
        )
        if table.exists():
            load_counts = stage(load_counts)
            affected_dates = [
                row.event_date
                for row in load_counts.select("event_date").distinct().collect()
            ]
            published = table.read().filter(is_in_dates("event_date", affected_dates))
        restated = delivery_audit.restate_daily_totals(load_counts, published)
        rebalanced = restated.hint(
            "rebalance", get_shuffle_partitions(spark), "event_date"
        )
        table.replace_partitions(
            rebalanced, ["event_date"], by="event_date", notes=batch.notes
        )
    return table.read().drop("loads")


def greedy_reach_plan(
    spark: SparkSession, source: Source, *, picks: int = 10
) -> DataFrame:
    """Greedily select the sellers with the highest incremental reach."""
    return reach.build_greedy_seller_plan(
        Tables.open(spark, source)["ad_delivery"], picks
    )


def reach_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each campaign's final reach from its first half and compare with actual reach."""
    return forecast_reach(Tables.open(spark, source)["ad_delivery"])


def invalid_traffic_scores(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Score ids and sellers for non-human ad traffic so that reports can exclude them.

    Writes ``traffic_scores``; each row includes the signals that contribute to its score.
    """
    scores = compute_traffic_scores(Tables.open(spark, source))
    return Output(spark, output).publish("traffic_scores", scores)

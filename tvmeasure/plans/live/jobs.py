"""Streaming jobs, each run here by replaying the stored feeds in batches split at ``cuts``.

The stream is stopped and restarted from its checkpoint for every batch. It writes its tables to
its own directory under ``output``, where a later run adds newly arrived rows. To process files
continuously as they arrive, call ``start`` on the streaming table instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tvmeasure.scope import DEFAULT_SCOPE, Scope
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables
from tvmeasure.streaming.alerts import FailureAlerts
from tvmeasure.streaming.delivery import (
    CampaignHourly,
    DeliveryIngest,
    FrequencySuppression,
)
from tvmeasure.streaming.viewing import (
    ExposedConversions,
    SlidingAppUsage,
    TvVisits,
    UniverseGrowth,
)

Cutoffs = Sequence[datetime]

REPLAY_CUTOFFS = (datetime(2024, 1, 1),)


def stream_delivery_ingest(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate ad events, storing those over 48 hours late separately."""
    return DeliveryIngest(Tables.open(spark, source), Output(spark, output)).replay(
        cuts
    )


def stream_campaign_hourly(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Aggregate hourly impressions, drops and reach per campaign, allowing 48 hours of lateness."""
    return CampaignHourly(Tables.open(spark, source), Output(spark, output)).replay(
        cuts
    )


def stream_frequency_suppression(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Maintain a suppression list of TVs that have reached a campaign's frequency cap of five."""
    return FrequencySuppression(
        Tables.open(spark, source), Output(spark, output)
    ).replay(cuts)


def stream_universe_growth(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Update each country's universe from three streaming feeds and count new TVs per day."""
    return UniverseGrowth(
        Tables.open(spark, source), Output(spark, output), scope
    ).replay(cuts)


def stream_app_usage_sliding(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Aggregate usage per app over 24-hour windows that slide every six hours."""
    return SlidingAppUsage(Tables.open(spark, source), Output(spark, output)).replay(
        cuts
    )


def stream_tv_visits(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Sessionize app launches into visits per TV, using a 30-minute inactivity gap."""
    return TvVisits(Tables.open(spark, source), Output(spark, output)).replay(cuts)


def stream_exposed_conversions(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Join the session and delivery streams to report conversions within an hour of exposure."""
    return ExposedConversions(
        Tables.open(spark, source), Output(spark, output), scope
    ).replay(cuts)


def stream_failure_alerts(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Cutoffs = REPLAY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Monitor the job log and maintain one alert per failed run, updated as late steps arrive."""
    return FailureAlerts(Tables.open(spark, source), Output(spark, output)).replay(cuts)

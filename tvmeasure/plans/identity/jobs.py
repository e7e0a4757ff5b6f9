"""Identity resolution jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.operators import identity
from tvmeasure.sources.batches import iter_pending_batches
from tvmeasure.sources.storage import Output
from tvmeasure.sources.tables import Source, Tables

LINK_CUTOFFS = (datetime(2023, 12, 1), datetime(2024, 1, 1))


def canonical_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Select one canonical device for each advertising id.

    The maximum device id is selected, with null ranked highest, so a lowercase id takes
    precedence over its uppercase variant. Ids are not trimmed or case-folded.
    """
    return identity.get_canonical_links(Tables.open(spark, source)["identity_map"])


def identity_map_upsert(
    spark: SparkSession,
    source: Source,
    *,
    cuts: Sequence[datetime] = LINK_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Upsert links into the canonical identity table, batched by ``linked_at``.

    Each advertising id records the batch that inserted it and the last batch that updated it.
    A later run with the same ``output`` resumes from the last merged link.
    """
    inputs = {"identity_map": Tables.open(spark, source)["identity_map"]}
    table = Output(spark, output).merged_table("identity_links", identity.combine_links)
    for batch in iter_pending_batches(inputs, table.notes(), cuts):
        table.upsert(
            identity.get_batch_links(batch.rows["identity_map"], batch.number),
            batch.notes,
        )
    updated_batch = F.when(
        F.col("set_batch") > F.col("inserted_batch"), F.col("set_batch")
    )
    return table.read().withColumn("updated_batch", updated_batch).drop("set_batch")


def identity_match_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute device match rates against the raw and canonical maps per feed, country and day."""
    tables = Tables.open(spark, source)
    feeds = {
        name: tables[name] for name in ("hardware_event", "app_open", "app_session")
    }
    return identity.compute_match_rates(feeds, tables["identity_map"])


def identity_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List links that distort audience counts: shared ids, multiple ids, missing case variants."""
    return identity.find_identity_conflicts(Tables.open(spark, source)["identity_map"])


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group TVs into connected components linked by shared advertising ids."""
    return identity.build_identity_clusters(Tables.open(spark, source)["identity_map"])


def delivery_id_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Report per seller how many impressions identify a TV and whether their two id lists agree."""
    tables = Tables.open(spark, source)
    canonical_links = identity.get_canonical_links(tables["identity_map"])
    return identity.compute_id_agreement(tables["ad_delivery"], canonical_links)


def tv_profile_snapshot(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the current hardware profile of each TV, for audience breakdowns and matching."""
    profiles = identity.build_tv_profiles(Tables.open(spark, source)["hardware_event"])
    return Output(spark, output).publish("tv_profiles", profiles)


def session_identity_at_time(spark: SparkSession, source: Source) -> DataFrame:
    """Join each app session to its TV's single audience id as of the session start.

    This avoids double counting after an advertising id reset. Unmatched sessions are retained.
    """
    tables = Tables.open(spark, source)
    return identity.join_sessions_to_links(
        tables["app_session"], tables["identity_map"]
    )

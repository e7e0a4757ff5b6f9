"""The measurement universe: the measurable TVs to which every attribution report is restricted.

A TV is in the universe if it sends a hardware report, opens an app, or is served an ad on owned
inventory. Feeds are aggregated to one row per device before joining the identity map, so a
device key shared by many TVs does not skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import is_owned
from tvmeasure.functions.times import to_utc_date, timestamp_lit
from tvmeasure.operators.feeds import (
    get_impression_rows,
    filter_by_load_period,
    union_all,
)
from tvmeasure.operators.identity import get_device_links
from tvmeasure.scope import ALL_TIME, Period, Scope
from tvmeasure.sources.tables import Tables

SOURCES = ("hardware", "delivery", "app_open")
SOURCE_FEEDS = ("hardware_event", "ad_delivery", "app_open")


def get_signals(
    tables: Tables, scope: Scope, period: Period = ALL_TIME, country: str | None = None
) -> DataFrame:
    """Union the feed rows that show a TV is measurable, optionally filtered by period and country.

    Rows have ``source``, ``country`` and ``partition_ts``. Delivery identifies the TV by
    ``audience_id`` and ``ad_id``, and the other two sources by ``device_key``. Supports streaming
    DataFrames.
    """
    device_cols = (
        F.col("partition_country").alias("country"),
        "partition_ts",
        "device_key",
    )
    viewer_cols = (
        F.col("device_country").alias("country"),
        "partition_ts",
        "audience_id",
        "ad_id",
    )
    hardware, delivery, app_opens = (
        filter_by_load_period(tables[n], period, country) for n in SOURCE_FEEDS
    )
    source_dfs = (
        hardware.select(*device_cols),
        get_impression_rows(delivery).filter(is_owned(scope)).select(*viewer_cols),
        app_opens.select(*device_cols),
    )
    return union_all(
        df.withColumn("source", F.lit(name)) for name, df in zip(SOURCES, source_dfs)
    )


def get_scoped_signals(
    tables: Tables, scope: Scope, start: datetime | None = None
) -> DataFrame:
    """Return :func:`get_signals` for the scope's country, from ``start`` to its window's end."""
    return get_signals(
        tables, scope, Period(start or scope.start, scope.end), scope.country
    )


def resolve_sightings(
    signals: DataFrame, identity_map: DataFrame, *group_cols: str
) -> DataFrame:
    """Resolve signals to ``audience_id``, ``group_cols``, ``first_seen`` and ``last_seen``.

    The result is only partially aggregated, so callers must aggregate it again. Unmapped devices
    are dropped, but null ids that come from the feed or the identity map are kept.
    """
    is_delivery = F.col("source") == "delivery"
    # Group by a superset of the join key so Spark can still split keys that are skewed in the
    # identity map.
    device_group_cols = dict.fromkeys(["device_key", "source", *group_cols])
    devices = (
        signals.filter(~is_delivery)
        .groupBy(*device_group_cols)
        .agg(
            F.min("partition_ts").alias("first_seen"),
            F.max("partition_ts").alias("last_seen"),
        )
        .join(get_device_links(identity_map), "device_key")
        .select("audience_id", *group_cols, "first_seen", "last_seen")
    )
    load_ts = F.col("partition_ts")
    viewers = signals.filter(is_delivery).select(
        "audience_id",
        *group_cols,
        load_ts.alias("first_seen"),
        load_ts.alias("last_seen"),
    )
    return devices.unionByName(viewers)


def resolve_country_sightings(
    signals: DataFrame, identity_map: DataFrame, **group_cols: Column
) -> DataFrame:
    """Run :func:`resolve_sightings` by country and ``group_cols``; drop null countries and ids."""
    sightings = resolve_sightings(
        signals.withColumns(group_cols), identity_map, "country", *group_cols
    )
    return sightings.filter(F.isnotnull("country") & F.isnotnull("audience_id"))


def get_last_seen(
    tables: Tables, scope: Scope, start: datetime | None = None
) -> DataFrame:
    """Return the ``last_seen`` timestamp for each audience id.

    This lets a single scan serve every universe that begins at or after ``start``.
    """
    sightings = resolve_sightings(
        get_scoped_signals(tables, scope, start), tables["identity_map"]
    )
    return sightings.groupBy("audience_id").agg(F.max("last_seen").alias("last_seen"))


def get_window_universe(tables: Tables, scope: Scope) -> DataFrame:
    """Return the non-null ``audience_id`` values that are measurable in the report window."""
    return (
        get_last_seen(tables, scope)
        .select("audience_id")
        .filter(F.isnotnull("audience_id"))
    )


def expand_by_qualifier(
    last_seen: DataFrame, starts: Mapping[str, datetime]
) -> DataFrame:
    """Explode each :func:`get_last_seen` row into one per ``qualifier`` universe containing it."""
    entries = F.array(
        *[
            F.struct(F.lit(label), timestamp_lit(start))
            for label, start in starts.items()
        ]
    )
    typed_entries = entries.cast(
        "array<struct<qualifier: string, effective_start: timestamp_ntz>>"
    )
    return last_seen.select("*", F.inline(typed_entries)).filter(
        F.col("last_seen") >= F.col("effective_start")
    )


def get_universe_starts(qualifiers: DataFrame, scope: Scope) -> dict[str, datetime]:
    """Map each of the two qualifiers to its universe start time, omitting any no deal uses."""
    used_qualifiers = {
        row.qualifier for row in qualifiers.select("qualifier").distinct().collect()
    }
    return {
        label: start
        for label, start in scope.universe_starts.items()
        if label in used_qualifiers
    }


def get_deal_universes(
    tables: Tables, scope: Scope, qualifiers: DataFrame
) -> DataFrame:
    """Return the audience ids, including null, for each ``qualifier`` used by any deal."""
    starts = get_universe_starts(qualifiers, scope)
    last_seen = get_last_seen(tables, scope, min(starts.values(), default=None))
    return expand_by_qualifier(last_seen, starts).select(
        "qualifier", "effective_start", "audience_id"
    )


def resolve_legacy_sightings(
    signals: DataFrame, identity_map: DataFrame, canonical_links: DataFrame
) -> DataFrame:
    """Resolve signals to ``source`` and ``audience_id`` using the legacy rule.

    Hardware events are resolved through the canonical map, impressions without an audience id
    fall back to a lookup by advertising id, and unmatched rows get a null id. The result is only
    partially deduplicated.
    """

    def resolve_devices(source: str, links: DataFrame) -> DataFrame:
        device_keys = signals.filter(F.col("source") == source).select(
            "source", "device_key"
        )
        return (
            device_keys.distinct()
            .join(links, "device_key", "left")
            .select("source", "audience_id")
        )

    # To avoid skew on a null join key, known viewers join on their own id and ignore the match.
    viewers = (
        signals.filter(F.col("source") == "delivery")
        .select(
            "source", "audience_id", F.coalesce("audience_id", "ad_id").alias("ad_id")
        )
        .distinct()
        .join(
            canonical_links.select("ad_id", F.col("audience_id").alias("fallback")),
            "ad_id",
            "left",
        )
        .select("source", F.coalesce("audience_id", "fallback").alias("audience_id"))
    )
    app_opens = resolve_devices("app_open", get_device_links(identity_map))
    return union_all([resolve_devices("hardware", canonical_links), viewers, app_opens])


def get_legacy_universe(
    tables: Tables, scope: Scope, canonical_links: DataFrame
) -> DataFrame:
    """Return distinct ``audience_id`` values under the legacy rule, possibly including null."""
    sightings = resolve_legacy_sightings(
        get_scoped_signals(tables, scope), tables["identity_map"], canonical_links
    )
    return sightings.select("audience_id").distinct()


def compute_seen_ranges(signals: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Compute ``first_seen``, ``last_seen`` and distinct active ``dates`` per country and id."""
    sightings = resolve_country_sightings(
        signals, identity_map, seen_date=to_utc_date("partition_ts")
    )
    return _aggregate_seen_ranges(sightings, F.collect_set("seen_date"))


def combine_seen_spans(spans: DataFrame) -> DataFrame:
    """Merge batches of :func:`compute_seen_ranges` output. Idempotent for duplicate batches."""
    return _aggregate_seen_ranges(
        spans, F.array_distinct(F.flatten(F.collect_list("dates")))
    )


def _aggregate_seen_ranges(df: DataFrame, dates_agg: Column) -> DataFrame:
    return df.groupBy("country", "audience_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        dates_agg.alias("dates"),
    )

"""Identity resolution between device ids and advertising ids.

A TV reports a lower-case device id in most feeds and an upper-case one in app launches. The two
case variants have different device keys but share an advertising id. The canonical map keeps
only the lower-case variant, so app launches must always be resolved through the raw map.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import OPTED_OUT_AD_ID
from tvmeasure.functions.measures import unpack_struct, nulls_last_key, sum_where
from tvmeasure.functions.times import to_utc_date
from tvmeasure.operators.feeds import (
    get_impression_rows,
    deduplicate_impressions,
    union_all,
)
from tvmeasure.operators.graph import connected_components
from tvmeasure.operators.skew import HotKeys, skew_join
from tvmeasure.operators.timeline import (
    RunningAggregator,
    transform_timelines,
    max_aggregate,
)

# An advertising id's canonical link is its maximum link when ordered by these columns.
_LINK_COLUMNS = ("device_id", "device_key", "audience_id")


def get_canonical_links(identity: DataFrame) -> DataFrame:
    """Return one link per advertising id, treating null as a single id."""
    return (
        identity.groupBy("ad_id")
        .agg(F.max(nulls_last_key(*_LINK_COLUMNS)).alias("link"))
        .select("link.device_id", "link.device_key", "ad_id", "link.audience_id")
    )


def get_device_links(identity: DataFrame) -> DataFrame:
    """Return the distinct ``device_key`` and ``audience_id`` pairs in the raw map."""
    return identity.select("device_key", "audience_id").distinct()


def get_batch_links(identity: DataFrame, batch_no: int) -> DataFrame:
    """Return a batch's canonical links in the schema expected by :func:`combine_links`."""
    batch = F.lit(batch_no)
    links = get_canonical_links(identity.dropna(subset="ad_id"))
    return links.select(
        "ad_id", *_LINK_COLUMNS, batch.alias("inserted_batch"), batch.alias("set_batch")
    )


def combine_links(links: DataFrame) -> DataFrame:
    """Merge :func:`get_batch_links` rows into each id's canonical link and its earliest batch."""
    candidate = F.struct(
        nulls_last_key(*_LINK_COLUMNS).alias("link"), -F.col("set_batch"), "set_batch"
    )
    return (
        links.groupBy("ad_id")
        .agg(
            F.max(candidate).alias("best"),
            F.min("inserted_batch").alias("inserted_batch"),
        )
        .select(
            "ad_id",
            *unpack_struct("best.link", *_LINK_COLUMNS),
            "inserted_batch",
            "best.set_batch",
        )
    )


def map_device_keys_to_tvs(identity: DataFrame) -> DataFrame:
    """Map each ``device_key`` to a ``tv_id`` shared by both case variants of its device id."""
    valid_links = identity.dropna(subset=["device_key", "device_id"])
    return valid_links.groupBy("device_key").agg(
        F.min(F.lower("device_id")).alias("tv_id")
    )


def compute_match_rates(
    feeds: Mapping[str, DataFrame], identity: DataFrame
) -> DataFrame:
    """Compute device match rates for the raw and canonical maps per feed, country and load date."""
    both_maps = union_all(
        links.select(
            "device_key", "audience_id", F.lit(is_canonical).alias("canonical")
        )
        for links, is_canonical in (
            (identity, False),
            (get_canonical_links(identity), True),
        )
    )
    resolved = (
        both_maps.dropna()
        .groupBy("device_key")
        .agg(F.max("canonical").alias("canonical"))
    )
    feed_rows = union_all(
        feed.select(
            F.lit(name).alias("feed"),
            F.col("partition_country").alias("country"),
            to_utc_date("partition_ts").alias("load_date"),
            "device_key",
        )
        for name, feed in feeds.items()
    )
    return (
        feed_rows.groupBy(*feed_rows.columns)
        .count()
        .join(resolved, "device_key", "left")
        .groupBy("feed", "country", "load_date")
        .agg(
            F.sum("count").alias("feed_rows"),
            sum_where(F.isnull("device_key"), "count").alias("null_key_rows"),
            F.count("device_key").alias("devices"),
            F.count("canonical").alias("raw_matched"),
            F.count_if("canonical").alias("canonical_matched"),
        )
        .withColumn("raw_rate", F.try_divide("raw_matched", "devices"))
        .withColumn("canonical_rate", F.try_divide("canonical_matched", "devices"))
    )


def find_identity_conflicts(identity: DataFrame) -> DataFrame:
    """Find shared advertising ids, TVs with multiple ids, and TVs with only one case variant."""
    tv_id = F.lower("device_id")
    ad_id = F.col("ad_id")
    device_id = F.col("device_id")
    relations = [
        F.struct(
            F.lit(name).alias("conflict"),
            subject.alias("subject_id"),
            other.alias("other"),
        )
        for name, subject, other in (
            ("shared_ad_id", ad_id, tv_id),
            ("several_ad_ids", tv_id, ad_id),
            ("single_spelling", tv_id, device_id),
        )
    ]
    expects_multiple = F.col("conflict") == "single_spelling"
    return (
        identity.dropna(subset=["device_id", "ad_id"])
        .select(F.inline(F.array(*relations)))
        .groupBy("conflict", "subject_id")
        .agg(F.count_distinct("other").alias("links"))
        .filter(
            F.when(expects_multiple, F.col("links") == 1).otherwise(F.col("links") > 1)
        )
    )


def compute_id_agreement(delivery: DataFrame, canonical: DataFrame) -> DataFrame:
    """Count each seller's impressions by how their audience id compares with the canonical map."""
    columns = ("seller_id", "audience_id", "ad_id")
    impression_counts = (
        deduplicate_impressions(delivery, *columns).groupBy(*columns).count()
    )
    lookup = canonical.select("ad_id", F.col("audience_id").alias("fallback_id"))
    hot_keys = HotKeys.find(get_impression_rows(delivery), "ad_id")
    direct = F.col("audience_id")
    fallback = F.col("fallback_id")
    outcomes = {
        "agreeing": direct == fallback,
        "conflicting": direct != fallback,
        "direct_only": direct.isNotNull() & fallback.isNull(),
        "fallback_only": direct.isNull() & fallback.isNotNull(),
        "unidentified": direct.isNull() & fallback.isNull(),
    }
    return (
        skew_join(impression_counts, lookup, hot_keys, "left")
        .groupBy("seller_id")
        .agg(
            F.sum("count").alias("impressions"),
            *[
                sum_where(condition, "count").alias(name)
                for name, condition in outcomes.items()
            ],
        )
    )


def build_identity_clusters(identity: DataFrame) -> DataFrame:
    """Cluster TVs by shared ad ids, returning each TV's cluster id (minimum ``tv_id``) and size."""
    links = identity.dropna(subset="device_id").select(
        F.lower("device_id").alias("tv_id"), "ad_id"
    )
    valid_links = links.filter(~F.col("ad_id").isin("", OPTED_OUT_AD_ID)).distinct()
    # Link all TVs that share an id to one hub TV to avoid generating every pairwise edge.
    hubs = (
        valid_links.groupBy("ad_id")
        .agg(F.min("tv_id").alias("hub"), F.max("tv_id").alias("last_tv"))
        .filter(F.col("hub") != F.col("last_tv"))
    )
    edges = skew_join(valid_links, hubs, HotKeys.find(valid_links, "ad_id"))
    members = connected_components(edges, "tv_id", "hub").toDF("tv_id", "cluster_id")

    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    members_with_size = skew_join(members, sizes, HotKeys.find(members, "cluster_id"))
    clustered = members_with_size.unionByName(
        sizes.withColumn("tv_id", F.col("cluster_id"))
    )
    return (
        links.select("tv_id")
        .distinct()
        .join(clustered, "tv_id", "left")
        .select(
            "tv_id",
            F.coalesce("cluster_id", "tv_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def assign_households(identity: DataFrame) -> DataFrame:
    """Assign each ``audience_id`` its TVs' minimum cluster id as household, excluding opt-outs."""
    valid_links = identity.filter(~F.col("ad_id").isin("", OPTED_OUT_AD_ID))
    tvs = (
        valid_links.select("audience_id", F.lower("device_id").alias("tv_id"))
        .dropna()
        .distinct()
    )
    clustered = tvs.join(build_identity_clusters(identity), "tv_id")
    return clustered.groupBy("audience_id").agg(F.min("cluster_id").alias("household"))


def join_sessions_to_links(sessions: DataFrame, identity: DataFrame) -> DataFrame:
    """Join deduplicated sessions to the device's link as of session start and its latest link."""
    session_key = ["device_key", "app_id", "start_ts"]
    link = F.struct("linked_at", "audience_id")
    session_events = sessions.dropna(subset=["device_key", "start_ts"]).select(
        *session_key, "end_ts"
    )
    link_events = identity.dropna(subset=["device_key", "audience_id"]).select(
        "device_key", F.col("linked_at").alias("start_ts"), link.alias("link")
    )
    events = union_all([session_events, link_events]).withColumn(
        "is_session", F.isnull("link")
    )
    window_keys = (["device_key"], ["start_ts", "is_session"])
    latest_link = max_aggregate(F.col("link"))

    def resolve_links(df: DataFrame, running_agg: RunningAggregator) -> DataFrame:
        aggs = [F.max(name).alias(name) for name in ("end_ts", "link")]
        df = running_agg(
            df.groupBy(*session_key, "is_session").agg(*aggs),
            *window_keys,
            held=latest_link,
        )
        return running_agg(df, *window_keys, backwards=True, later=latest_link).filter(
            "is_session"
        )

    current_id = F.coalesce("later", "held")["audience_id"].alias("current_audience_id")
    resolved = transform_timelines(
        events, HotKeys.find(events, "device_key"), resolve_links
    )
    return resolved.select(
        *session_key, "end_ts", "held.audience_id", "held.linked_at", current_id
    )


def build_tv_profiles(hardware: DataFrame) -> DataFrame:
    """Return the latest non-null value of each hardware attribute per device key."""
    attributes = ("country", "model_year", "screen_inches", "firmware")

    def latest_non_null(name: str) -> Column:
        report = F.struct("partition_ts", "event_ts", name)
        return F.max(F.when(F.isnotnull(name), report))[name].alias(name)

    return (
        hardware.dropna(subset="device_key")
        .withColumnRenamed("partition_country", "country")
        .select("device_key", "partition_ts", "event_ts", *attributes)
        .distinct()
        .groupBy("device_key")
        .agg(
            *map(latest_non_null, attributes),
            F.min("partition_ts").alias("first_seen"),
            F.max("partition_ts").alias("last_seen"),
            F.count("*").alias("reports"),
        )
    )


def get_audience_hardware(hardware: DataFrame, identity: DataFrame) -> DataFrame:
    """Return the maximum model year and screen size across each audience id's devices."""
    attributes = ("model_year", "screen_inches")
    return (
        hardware.select("device_key", *attributes)
        .distinct()
        .join(get_device_links(identity), "device_key")
        .groupBy("audience_id")
        .agg(*[F.max(name).alias(name) for name in attributes])
    )

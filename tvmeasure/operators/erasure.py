"""Erase TVs that opted out of tracking from the feeds and the identity map."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import OPTED_OUT_AD_ID, viewer_audience_id
from tvmeasure.functions.times import to_utc_date
from tvmeasure.operators.feeds import union_all
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

_ID_KINDS = ("device_key", "ad_id", "audience_id")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


class OptOutIds:
    """All ids linked to a TV that has ever sent the opt-out id, even if other TVs share them."""

    def __init__(self, identity: DataFrame) -> None:
        links = identity.withColumn("tv_id", F.lower("device_id"))
        opted_out = (
            links.filter(F.col("ad_id") == OPTED_OUT_AD_ID).select("tv_id").distinct()
        )
        ids = lookup_join(links, opted_out, "tv_id").unpivot(
            [], list(_ID_KINDS), "kind", "id"
        )
        self._ids = stage(ids.filter(F.col("id") != "").distinct())

    def erase(self, df: DataFrame) -> DataFrame:
        """Drop rows with opted-out ids. Ad events are ``masked`` instead, nulling both id lists."""
        if "audience_ids" not in df.columns:
            for kind in _ID_KINDS:
                if kind in df.columns:
                    df = lookup_join(df, self._of(kind), kind, how="left_anti")[
                        df.columns
                    ]
            return df.withColumn("masked", F.lit(False))
        events_to_mask = stage(
            self._events_naming(df).withColumn("masked", F.lit(True))
        )
        flagged = lookup_join(df, events_to_mask, "event_id", how="left").fillna(
            False, "masked"
        )
        id_columns = ("ad_ids_csv", "audience_ids")
        return flagged.withColumns(
            {name: F.when(~F.col("masked"), F.col(name)) for name in id_columns}
        )

    def occur_in(self, df: DataFrame) -> bool:
        """Return whether ``df`` contains any opted-out id."""
        if "audience_ids" in df.columns:
            return not self._events_naming(df).isEmpty()
        present_ids = df.unpivot(
            [], [kind for kind in _ID_KINDS if kind in df.columns], "kind", "id"
        )
        return not lookup_join(present_ids, self._ids, "kind", "id").isEmpty()

    def _of(self, kind: str) -> DataFrame:
        return self._ids.filter(F.col("kind") == kind).select(F.col("id").alias(kind))

    def _events_naming(self, delivery: DataFrame) -> DataFrame:
        viewers = delivery.select(
            "event_id", F.explode("audience_ids").alias("audience_id")
        )
        exploded = delivery.withColumn(
            "item", F.explode(F.split(_ascii_lower("ad_ids_csv"), ","))
        )
        ad_ids = exploded.select("event_id", F.trim("item").alias("ad_id"))
        opted_out_ad_ids = self._of("ad_id").select(
            F.trim(_ascii_lower("ad_id")).alias("ad_id")
        )
        matches = [
            lookup_join(
                viewers, self._of("audience_id"), "audience_id", how="left_semi"
            ),
            lookup_join(ad_ids, opted_out_ad_ids, "ad_id", how="left_semi"),
        ]
        return union_all(matches).select("event_id").distinct()


def audit_erasure(
    original: DataFrame, erased: DataFrame, output: DataFrame
) -> DataFrame:
    """Count rows read, removed, masked and written, and the remaining ids, per load date."""
    ts_column = "linked_at" if "linked_at" in output.columns else "partition_ts"
    load_date = to_utc_date(ts_column).alias("load_date")
    id_column = (
        viewer_audience_id()
        if "audience_ids" in output.columns
        else F.col("device_key")
    )
    counts = [
        original.groupBy(load_date).agg(F.count("*").alias("rows_read")),
        erased.filter("masked").groupBy(load_date).agg(F.count("*").alias("masked")),
        output.groupBy(load_date).agg(
            F.count("*").alias("written"), F.count_distinct(id_column).alias("ids_left")
        ),
    ]
    read, masked, written, ids_left = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_read", "masked", "written", "ids_left")
    )
    removed = (read - written).alias("removed")
    return (
        union_all(counts)
        .groupBy("load_date")
        .agg(read, removed, masked, written, ids_left)
    )

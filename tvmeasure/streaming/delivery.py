"""Streaming tables for ad delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.functions.delivery import is_retained, is_served, viewer_audience_id
from tvmeasure.functions.times import HOUR, to_utc_date, time_bucket, time_bucket_start
from tvmeasure.operators.feeds import (
    get_impression_rows,
    exceeds_max_lateness,
    union_all,
)
from tvmeasure.operators.reach import CAMPAIGN_VIEWER_KEY, filter_identified_impressions
from tvmeasure.sources.storage import MergedTable
from tvmeasure.sources.tables import Tables
from tvmeasure.streaming.ledger import DeduplicatedTable
from tvmeasure.streaming.live_table import StreamingTable


class DeliveryIngest(StreamingTable):
    """Deduplicated ad events, partitioned by route (``main`` or ``late``) and then load date."""

    name = "live_delivery_ingest"
    feeds = ("ad_delivery",)

    def _events(self) -> DeduplicatedTable:
        return DeduplicatedTable(
            self.tables.spark,
            self.output.path("events"),
            "event_id bigint, event_ts timestamp_ntz, event_kind int, campaign_id bigint, "
            "audience_id string, partition_ts timestamp_ntz, route string, load_date date",
            keys=["event_id"],
            clock="partition_ts",
            folders=["route", "load_date"],
        )

    def changes(self, inputs: Tables) -> DataFrame:
        return inputs["ad_delivery"].select(
            "event_id",
            "event_ts",
            "partition_ts",
            to_utc_date("partition_ts").alias("load_date"),
            "event_kind",
            "campaign_id",
            viewer_audience_id().alias("audience_id"),
            F.when(exceeds_max_lateness(), "late").otherwise("main").alias("route"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events().add(batch_df, batch_id)

    def read(self) -> DataFrame:
        events_df = self._events().read()
        return events_df.select(
            "event_id",
            "event_ts",
            "load_date",
            "event_kind",
            "campaign_id",
            "audience_id",
            "route",
        )


class CampaignHourly(StreamingTable):
    """Hourly impressions, drops and reach per campaign, excluding events over the lateness limit."""

    name = "live_campaign_hourly"
    feeds = ("ad_delivery",)
    _HOUR = ("campaign_id", "hour_start")

    def _hours(self) -> MergedTable:
        return self.output.merged_table("campaign_hourly", self._add_up)

    def changes(self, inputs: Tables) -> DataFrame:
        is_eligible = is_served() & F.isnotnull("campaign_id") & ~exceeds_max_lateness()
        served_df = inputs["ad_delivery"].filter(is_eligible)
        return served_df.select(
            "event_id",
            "partition_ts",
            "campaign_id",
            time_bucket_start(time_bucket("event_ts", HOUR), HOUR).alias("hour_start"),
            is_retained().alias("kept"),
            F.when(is_retained(), viewer_audience_id()).alias("audience_id"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._hours().notes().get("batch_id") == batch_id:
            return
        events_df = self._first_arrivals(
            "events", batch_df, batch_id, ["event_id"], "partition_ts"
        )
        viewers_df = events_df.select(*self._HOUR, "audience_id").dropna()
        viewers_df = self._first_arrivals(
            "viewers", viewers_df, batch_id, viewers_df.columns, "hour_start"
        )
        retained_flag = F.col("kept").cast("int")
        increment_dfs = [
            events_df.withColumns(
                {"impressions": retained_flag, "dropped_events": 1 - retained_flag}
            ),
            viewers_df.withColumn("reach", F.lit(1)),
        ]
        self._hours().upsert(
            self._add_up(union_all(increment_dfs)), {"batch_id": batch_id}
        )

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        measures = ("impressions", "dropped_events", "reach")
        sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
        return counts_df.groupBy(*self._HOUR).agg(*sums)

    def read(self) -> DataFrame:
        return self._hours().read()


class FrequencySuppression(StreamingTable):
    """Viewers who have reached the frequency ``cap`` for a campaign, and when they reached it."""

    name = "live_frequency_suppression"
    feeds = ("ad_delivery",)
    cap = 5

    def _tallies(self) -> MergedTable:
        return self.output.merged_table("viewer_tallies", self._combine)

    def changes(self, inputs: Tables) -> DataFrame:
        impressions_df = filter_identified_impressions(
            get_impression_rows(inputs["ad_delivery"])
        )
        return impressions_df.select(
            "event_id", *CAMPAIGN_VIEWER_KEY, "event_ts", "partition_ts"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._tallies().notes().get("batch_id") == batch_id:
            return
        new_impressions_df = self._first_arrivals(
            "impressions", batch_df, batch_id, ["event_id"], "partition_ts"
        )
        # Pre-aggregate per input partition to limit skew: no task gets more rows for a hot viewer
        # key than one scan task reads. Partial aggregates are merged on read, as batches are.
        salted_df = new_impressions_df.select(
            *CAMPAIGN_VIEWER_KEY, "event_ts", F.spark_partition_id().alias("part")
        )
        ordered_window = Window.partitionBy(*CAMPAIGN_VIEWER_KEY, "part").orderBy(
            "event_ts"
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        next_timestamps = [
            F.lead("event_ts", offset).over(ordered_window)
            for offset in range(1, self.cap)
        ]
        capped_count = F.least("impressions", F.lit(self.cap)).cast("int")
        partial_counts_df = (
            salted_df.select(
                *CAMPAIGN_VIEWER_KEY,
                F.row_number().over(ordered_window).alias("rank"),
                F.count("*").over(unbounded_window).alias("impressions"),
                F.array("event_ts", *next_timestamps).alias("times"),
            )
            .filter(F.col("rank") == 1)
            .select(
                *CAMPAIGN_VIEWER_KEY,
                "impressions",
                F.slice("times", 1, capped_count).alias("earliest"),
            )
        )
        self._tallies().upsert(partial_counts_df, {"batch_id": batch_id})

    def _combine(self, partial_counts_df: DataFrame) -> DataFrame:
        timestamps = F.sort_array(F.flatten(F.collect_list("earliest")))
        return partial_counts_df.groupBy(*CAMPAIGN_VIEWER_KEY).agg(
            F.sum("impressions").alias("impressions"),
            F.slice(timestamps, 1, self.cap).alias("earliest"),
        )

    def read(self) -> DataFrame:
        capped_df = self._tallies().read().filter(F.col("impressions") >= self.cap)
        return capped_df.select(
            *CAMPAIGN_VIEWER_KEY,
            "impressions",
            F.get("earliest", 0).alias("first_exposure"),
            F.get("earliest", self.cap - 1).alias("capped_at"),
        )

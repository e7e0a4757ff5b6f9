"""Streaming tables for TV activity: universe growth, app usage and post-exposure conversions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_utc_date,
    is_in_dates,
    time_bucket,
)
from tvmeasure.operators.attribution import last_touch
from tvmeasure.operators.feeds import (
    get_impression_rows,
    exceeds_max_lateness,
    union_all,
)
from tvmeasure.operators.sessions import (
    AppUsage,
    filter_qualified_sessions,
    with_products,
)
from tvmeasure.operators.skew import lookup_join
from tvmeasure.operators.universe import (
    SOURCE_FEEDS,
    SOURCES,
    resolve_country_sightings,
    get_signals,
)
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import KeyedTable, MergedTable
from tvmeasure.sources.tables import Tables
from tvmeasure.streaming.ledger import DeduplicatedTable
from tvmeasure.streaming.live_table import StreamingTable


class UniverseGrowth(StreamingTable):
    """Daily counts of new audience IDs in each country's universe, by first-seen source."""

    name = "live_universe_growth"
    feeds = SOURCE_FEEDS

    def members(self) -> MergedTable:
        """Return the table of audience IDs per country, with ``entry_time`` and source index."""
        return self.output.merged_table("members", self._earliest)

    def changes(self, stream_tables: Tables) -> DataFrame:
        return get_signals(stream_tables, self.scope).drop("ad_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        source_no = F.array_position(F.lit(list(SOURCES)), F.col("source"))
        sightings = resolve_country_sightings(
            batch_df, self.tables["identity_map"], source_no=source_no
        )
        entries = self._earliest(
            sightings.withColumnRenamed("first_seen", "entry_time")
        )
        self.members().upsert(entries)

    @staticmethod
    def _earliest(entries: DataFrame) -> DataFrame:
        first_entry = F.min(F.struct("entry_time", "source_no")).alias("first")
        members = entries.groupBy("country", "audience_id").agg(first_entry)
        return members.select("country", "audience_id", "first.*")

    def read(self) -> DataFrame:
        source_counts = [
            F.count_if(F.col("source_no") == source_no).alias(f"by_{source}")
            for source_no, source in enumerate(SOURCES, start=1)
        ]
        daily_groups = (
            self.members()
            .read()
            .groupBy("country", to_utc_date("entry_time").alias("entry_date"))
        )
        return daily_groups.agg(F.count("*").alias("new_ids"), *source_counts)


class SlidingAppUsage(StreamingTable):
    """Session counts and minutes per product over 24-hour windows that slide every six hours."""

    name = "live_sliding_app_usage"
    feeds = ("app_session",)
    _SESSION = ("device_key", "app_id", "start_ts", "end_ts")

    def _totals(self) -> MergedTable:
        return self.output.merged_table("usage_totals", self._add_up)

    def changes(self, stream_tables: Tables) -> DataFrame:
        sessions = filter_qualified_sessions(
            stream_tables["app_session"].dropna(subset=self._SESSION)
        )
        return sessions.select(*self._SESSION, "session_minutes")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals().notes().get("batch_id") == batch_id:
            return
        new_sessions = self._first_arrivals(
            "sessions", batch_df, batch_id, self._SESSION, "end_ts"
        )
        batch_totals = (
            with_products(new_sessions, self.tables["app_catalog"])
            .withColumn("period", F.window("end_ts", "24 hours", "6 hours"))
            .groupBy("product_name", F.col("period.start").alias("period_start"))
            .agg(
                F.count("*").alias("sessions"),
                F.sum("session_minutes").alias("total_minutes"),
            )
        )
        self._totals().upsert(batch_totals, {"batch_id": batch_id})

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("sessions", "total_minutes")]
        return totals.groupBy("product_name", "period_start").agg(*sums)

    def read(self) -> DataFrame:
        return self._totals().read()


class TvVisits(StreamingTable):
    """App launches sessionized into visits per device, excluding those past the maximum lateness.

    A batch rewrites only the visits within the session gap of each device's new launch range. When
    a late launch moves a visit's start earlier, the old row remains as a zero-launch tombstone.
    """

    name = "live_tv_visits"
    feeds = ("app_open",)
    gap = timedelta(minutes=30)

    def _visits(self) -> KeyedTable:
        return self.output.keyed_table("visits", ["device_key", "visit_start"])

    def changes(self, stream_tables: Tables) -> DataFrame:
        launches = stream_tables["app_open"].filter(
            F.isnotnull("device_key") & ~exceeds_max_lateness()
        )
        return launches.select("device_key", "app_id", "event_ts")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_table = self._visits()
        if visits_table.notes().get("batch_id") == batch_id:
            return
        # A gap-sized time slot never spans two visits, so pre-aggregate to reduce rows per device.
        slots = (
            self._first_arrivals(
                "launches", batch_df, batch_id, batch_df.columns, "event_ts"
            )
            .groupBy("device_key", time_bucket("event_ts", self.gap).alias("slot"))
            .agg(
                F.min("event_ts").alias("visit_start"),
                F.max("event_ts").alias("last_launch"),
                F.count("*").alias("launches"),
                F.collect_set("app_id").alias("app_ids"),
            )
            .drop("slot")
        )
        if visits_table.exists():
            slots = stage(slots)
            existing = self._near(slots)
            merged = stage(self._joined(slots.unionByName(existing)))
            superseded = existing.join(
                merged, ["device_key", "visit_start"], "left_anti"
            )
            updates = merged.unionByName(superseded.withColumn("launches", F.lit(0)))
        else:
            updates = self._joined(slots)
        updates = updates.withColumn("last_minute", time_bucket("last_launch", MINUTE))
        visits_table.upsert(
            updates.sortWithinPartitions("last_minute"), {"batch_id": batch_id}
        )

    def _near(self, slots: DataFrame) -> DataFrame:
        """Return stored visits that ``slots`` may extend. A visit's end time never decreases."""
        device_bounds = slots.groupBy("device_key").agg(
            (F.min("visit_start") - self.gap).alias("earliest"),
            (F.max("last_launch") + self.gap).alias("latest"),
        )
        (first_minute,) = slots.agg(
            time_bucket(F.min("visit_start") - self.gap, MINUTE)
        ).first()
        recent_visits = self._visits().read(
            where=F.col("last_minute") >= F.lit(first_minute)
        )
        candidates = recent_visits.join(device_bounds, "device_key")
        return candidates.filter(
            "last_launch >= earliest AND visit_start <= latest"
        ).select(slots.columns)

    def _joined(self, parts: DataFrame) -> DataFrame:
        device_window = Window.partitionBy("device_key").orderBy("visit_start")
        preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
        is_same_visit = (
            F.col("visit_start")
            <= F.max("last_launch").over(preceding_window) + self.gap
        )
        return (
            parts.withColumn(
                "opening", F.when(is_same_visit, None).otherwise(F.col("visit_start"))
            )
            .withColumn("visit_start", F.max("opening").over(device_window))
            .groupBy("device_key", "visit_start")
            .agg(
                F.max("last_launch").alias("last_launch"),
                F.sum("launches").alias("launches"),
                F.array_distinct(F.flatten(F.collect_list("app_ids"))).alias("app_ids"),
            )
        )

    def read(self) -> DataFrame:
        visits = self._visits().read().filter(F.col("launches") > 0)
        app_count = F.size("app_ids").cast("bigint").alias("apps")
        return visits.select(
            "device_key", "visit_start", "last_launch", "launches", app_count
        )


class ExposedConversions(StreamingTable):
    """Conversions within an hour after an impression, regardless of arrival order."""

    name = "live_exposed_conversions"
    feeds = ("ad_delivery", "app_session")

    def _matches(self) -> KeyedTable:
        return self.output.keyed_table(
            "exposed_conversions", ["audience_id", "use_time"]
        )

    def changes(self, stream_tables: Tables) -> DataFrame:
        impressions = get_impression_rows(stream_tables["ad_delivery"]).filter(
            F.isnotnull("audience_id")
        )
        return union_all(
            [
                impressions.select(
                    "audience_id", "event_ts", "event_id", "campaign_id"
                ),
                stream_tables["app_session"].select(
                    "device_key", "app_id", "start_ts", "end_ts"
                ),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that each use does not rescan all new files from both feeds.
        batch_df = stage(batch_df)
        is_impression = F.isnotnull("event_id")
        event_cols = ("audience_id", "event_ts", "event_id", "campaign_id")
        app_usage = AppUsage(
            self.tables.using(app_session=batch_df.filter(~is_impression))
        )
        usage_events = app_usage.sessions("audience_id", "use_time", app=self.scope.app)
        conversions = stage(usage_events.withColumnRenamed("use_time", "event_ts"))
        null_ad_cols = dict.fromkeys(
            ("event_id", "campaign_id"), F.lit(None).cast("bigint")
        )
        impressions, conversions = (
            df.select(*event_cols, to_utc_date("event_ts").alias("event_date"))
            for df in (
                batch_df.filter(is_impression),
                conversions.withColumns(null_ad_cols),
            )
        )
        timeline = DeduplicatedTable(
            self.tables.spark,
            self.output.path("timeline"),
            impressions.schema.toDDL(),
            keys=["audience_id", "event_ts", "event_id"],
            clock="event_ts",
            folders=["event_date"],
        )
        # Write each event type to separate files so that a scan for one can skip the other's files.
        batch_dates = timeline.add(impressions, batch_id) | timeline.add(
            conversions, batch_id
        )

        # The attribution window can cross midnight, so a conversion may need both days' impressions.
        affected_dates = batch_dates | {
            day + DAY for day in batch_dates if day < date.max
        }
        scan_dates = affected_dates | {
            day - DAY for day in affected_dates if day > date.min
        }
        event_ts = F.col("event_ts")
        earliest = F.col("earliest")
        latest = F.col("latest")
        bounds_aggs = (
            F.min(event_ts).alias("earliest"),
            (F.max(event_ts) + HOUR).alias("latest"),
        )
        batch_bounds = stage(
            impressions.union(conversions).groupBy("audience_id").agg(*bounds_aggs)
        )
        scan_bounds = batch_bounds.agg(
            time_bucket(F.min(earliest) - HOUR, MINUTE),
            time_bucket(F.max(latest), MINUTE),
        )
        recent_events = timeline.read(scan_dates).filter(
            F.col("clock_minute").between(*scan_bounds.first())
        )

        # Find the conversions this batch may affect, then only impressions in their lookback range.
        candidates = recent_events.filter(
            ~is_impression & is_in_dates("event_date", affected_dates)
        )
        candidates = candidates.join(batch_bounds, "audience_id").filter(
            event_ts.between(earliest, latest)
        )
        usage_events = stage(
            candidates.select("audience_id", event_ts.alias("use_time"))
        )
        lookback_aggs = (
            (F.min("use_time") - HOUR).alias("earliest"),
            F.max("use_time").alias("latest"),
        )
        lookback_bounds = usage_events.groupBy("audience_id").agg(*lookback_aggs)
        touchpoints = lookup_join(
            recent_events.filter(is_impression), lookback_bounds, "audience_id"
        )
        touchpoints = stage(
            touchpoints.filter(event_ts.between(earliest, latest)).select(*event_cols)
        )
        attribution = last_touch(touchpoints, usage_events, HOUR)
        exposed = attribution.filter(F.col("touches") > 0).withColumnRenamed(
            "touches", "impressions"
        )
        self._matches().upsert(exposed.drop("lag_seconds"))

    def read(self) -> DataFrame:
        return self._matches().read()

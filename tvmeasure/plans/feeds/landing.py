"""Landing tables for the feeds, partitioned by load date and country."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.operators.feeds import (
    ALL_COUNTRIES,
    landing_partition_columns,
    rejection_reason,
)
from tvmeasure.operators.skew import HotKeys, rows_per_task
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import Output

_PARTITION_COLUMNS = ("state", "load_date", "load_country")


class LandedFeed:
    """A deduplicated feed with valid and quarantined rows in separate partitions.

    A load atomically overwrites the dates it contains and leaves other dates unchanged.
    """

    def __init__(self, output: Output, name: str) -> None:
        self._name = name
        self._table = output.table(name)

    def load(self, feed: DataFrame) -> DataFrame:
        """Ingest raw rows and return row counts by outcome for each date and country."""
        partition_exprs = landing_partition_columns(self._name)
        is_valid = F.isnull("reason")
        partition_sizes = stage(
            self._filed(feed)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(F.count("*").alias("rows_read"))
        )
        # The write needs each task's rows sorted by partition, so deduplication shares that sort.
        sort_columns = ("partition_ts", *feed.drop("partition_ts").columns)
        dedup_window = Window.partitionBy(
            *_PARTITION_COLUMNS, *sort_columns, "task"
        ).orderBy("task")
        deduplicated_df = (
            self._filed(self._dealt(feed, partition_sizes))
            # Quarantined rows are rare, so splitting them by country would create small files.
            .withColumn(
                "load_country",
                F.coalesce(F.when(~is_valid, ALL_COUNTRIES), "load_country"),
            )
            .withColumn("copy", F.row_number().over(dedup_window))
            .filter(F.col("copy") == 1)
            .drop("copy", "task")
        )
        landed_df = self._table.replace_partitions(
            deduplicated_df, _PARTITION_COLUMNS, by="load_date"
        )

        group_keys = [column.alias(name) for name, column in partition_exprs.items()]
        in_usable_state = F.col("state") == "usable"
        landed_counts = landed_df.groupBy(*group_keys).agg(
            F.count_if(~in_usable_state).alias("quarantined"),
            F.count_if(in_usable_state).alias("written"),
        )
        duplicate_count = F.col("rows_read") - F.col("quarantined") - F.col("written")
        return (
            partition_sizes.groupBy(*partition_exprs)
            .agg(F.sum("rows_read").alias("rows_read"))
            .join(landed_counts, list(partition_exprs))
            .select(
                F.lit(self._name).alias("feed"),
                "load_date",
                F.col("load_country").alias("country"),
                "rows_read",
                duplicate_count.alias("repeats"),
                "quarantined",
                "written",
            )
        )

    def rows(self) -> DataFrame:
        """Return the valid rows for all dates. Reports prune partitions on ``load_date``."""
        return self._in_state("usable").drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows for all dates, each with its rejection ``reason``."""
        return self._in_state("quarantined").drop("load_country")

    def _in_state(self, state: str) -> DataFrame:
        return self._table.read().filter(F.col("state") == state).drop("state")

    def _filed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("reason", rejection_reason(self._name))
            .withColumn(
                "state", F.when(F.isnull("reason"), "usable").otherwise("quarantined")
            )
            .withColumns(landing_partition_columns(self._name))
        )

    def _dealt(self, feed: DataFrame, partition_sizes: DataFrame) -> DataFrame:
        """Repartition rows by the ``task`` that will deduplicate and write them.

        Output partitions get consecutive offset ranges, which are split into equal-sized tasks,
        so a small partition gets one or two files and a large one many. A row's hash determines
        its offset within its partition, which sends all its duplicates to the same task.
        """
        total_rows, max_partition_size = partition_sizes.agg(
            F.sum("rows_read"), F.max("rows_read")
        ).first()
        if not total_rows:
            return feed.withColumn("task", F.lit(0))
        task_size = rows_per_task(feed, total_rows)
        key_columns = ["event_id"] if "event_id" in feed.columns else feed.columns
        if max_partition_size > task_size and (
            hot_keys := HotKeys.find(feed, *key_columns)
        ):
            # Deduplicate hot keys first, since one heavily duplicated row could skew its task.
            feed = feed.filter(~hot_keys.matches()).unionByName(
                feed.filter(hot_keys.matches()).distinct()
            )

        # partition_sizes has one row per state, date and country, regardless of the feed's size.
        size = F.col("rows_read")
        offsets = partition_sizes.withColumn(
            "start", F.sum(size).over(Window.orderBy(*_PARTITION_COLUMNS)) - size
        )
        keyed_df = self._filed(feed)
        join_condition = [
            keyed_df[name].eqNullSafe(offsets[name]) for name in _PARTITION_COLUMNS
        ]
        row_offset = F.coalesce(
            F.col("start") + F.pmod(F.xxhash64(*feed.columns), size), F.lit(0)
        )
        return (
            keyed_df.join(F.broadcast(offsets), join_condition, "left")
            .select(*feed.columns, (row_offset / task_size).cast("int").alias("task"))
            .repartitionById(math.ceil(total_rows / task_size), "task")
        )

"""Deduplicate streams whose rows can arrive arbitrarily late.

A watermark would evict old keys, and without one the state would grow unbounded. Instead, rows
are stored in a table partitioned by a date that all duplicates of a row share, so each batch is
compared only with the partitions it touches rather than the full history.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvmeasure.functions.times import MINUTE, time_bucket
from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources import files


@dataclass(frozen=True)
class DeduplicatedTable:
    """An append-only table deduplicated on ``keys``.

    ``clock`` names a timestamp column whose value is the same for all duplicates of a row.
    ``folders`` lists the partition columns, the last of which is a date derived from ``clock``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    clock: str
    folders: Sequence[str]

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those for ``dates``, with the ``batch_id`` that inserted each."""
        *parent_columns, date_column = self.folders
        date_glob = "*" if dates is None else "{" + ",".join(map(str, dates)) + "}"
        pattern = "/".join(
            [
                self.path,
                *(f"{name}=*" for name in parent_columns),
                f"{date_column}={date_glob}",
            ]
        )
        schema = f"{self.schema}, clock_minute bigint, batch_id bigint"
        return files.read_partitions(
            self.spark, self.path, files.glob(self.spark, pattern), schema
        )

    def add(self, df: DataFrame, batch_id: int) -> set[date]:
        """Append rows whose keys are not stored yet and return all partition dates in ``df``.

        This is idempotent: retrying a batch, even after a partial write, adds only missing rows.
        """
        # A numeric timestamp lets Parquet skip files from other batches in the same date partition.
        minute = F.col("clock_minute")
        df = df.withColumn("clock_minute", time_bucket(self.clock, MINUTE))
        bounds_df = df.agg(
            F.collect_set(self.folders[-1]), F.min(minute), F.max(minute)
        )
        dates, min_minute, max_minute = bounds_df.first()
        existing_df = self.read(dates).filter(minute.between(min_minute, max_minute))
        (
            df.distinct()
            .join(
                existing_df,
                [df[key].eqNullSafe(existing_df[key]) for key in self.keys],
                "left_anti",
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .hint("rebalance", get_shuffle_partitions(self.spark), *self.folders)
            .sortWithinPartitions(*self.folders, "clock_minute")
            .write.mode("append")
            .partitionBy(*self.folders)
            .parquet(self.path)
        )
        return set(dates)

    def first_arrivals(self, df: DataFrame, batch_id: int) -> DataFrame:
        """:meth:`add` the rows and return those not seen in any earlier batch."""
        return self.read(self.add(df, batch_id)).filter(F.col("batch_id") == batch_id)

"""Shared logic for streaming tables: file ingestion, checkpoint recovery and historical replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tvmeasure.functions.times import week_of
from tvmeasure.scope import DEFAULT_SCOPE, Scope
from tvmeasure.sources.batches import Batch, iter_pending_batches
from tvmeasure.sources.schemas import SCHEMAS
from tvmeasure.sources.scratch import temporary_stages
from tvmeasure.sources.storage import CommitMetadata, Output
from tvmeasure.sources.tables import Tables
from tvmeasure.streaming.ledger import DeduplicatedTable


def read_feed_stream(
    spark: SparkSession, input_dir: str, feed: str, batch_bytes: int | None
) -> DataFrame:
    """Read the Parquet files under ``<input_dir>/<feed>`` recursively as a stream."""
    reader = spark.readStream.schema(SCHEMAS[feed]).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{input_dir}/{feed}")


class StreamingTable(ABC):
    """A table updated incrementally from streaming ``feeds``, with static inputs from ``tables``.

    Data and checkpoints are stored in ``<output>/<name>``, so a new instance resumes where the
    previous one stopped. Each micro-batch writes only the rows that it inserts or updates.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]

    def __init__(
        self, tables: Tables, output: Output, scope: Scope = DEFAULT_SCOPE
    ) -> None:
        self.tables = tables
        self.output = Output(output.spark, output.path(self.name))
        self.scope = scope

    @abstractmethod
    def changes(self, stream_tables: Tables) -> DataFrame:
        """Build the streaming input for :meth:`store` from tables whose feeds are streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as a restart may redeliver the same batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest micro-batch."""

    def start(
        self, input_dir: str, batch_bytes: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Stream from ``input_dir``; without a ``trigger``, process the available files and stop.

        ``batch_bytes`` splits a backlog into micro-batches of roughly that many bytes per feed.
        """
        spark = self.tables.spark
        streams = {
            feed: read_feed_stream(spark, input_dir, feed, batch_bytes)
            for feed in self.feeds
        }
        return (
            self.changes(self.tables.using(**streams))
            .writeStream.foreachBatch(self._store_and_tidy)
            .option("checkpointLocation", self.output.path("checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def replay(self, cutoffs: Sequence[datetime]) -> DataFrame:
        """Stream the unprocessed rows of the stored feeds, in batches split at ``cutoffs``."""
        inbox_tables = {feed: self.output.table(f"inbox/{feed}") for feed in self.feeds}
        for batch in self._unreplayed(inbox_tables[self.feeds[-1]].notes(), cutoffs):
            for feed, inbox_table in inbox_tables.items():
                inbox_table.write(batch.rows[feed], notes=batch.notes)
            self.start(self.output.path("inbox")).awaitTermination()
        return self.read()

    def _unreplayed(
        self, metadata: CommitMetadata, cutoffs: Sequence[datetime]
    ) -> Iterator[Batch]:
        return iter_pending_batches(
            {feed: self.tables[feed] for feed in self.feeds}, metadata, cutoffs
        )

    def _first_arrivals(
        self,
        name: str,
        df: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        time_col: str,
    ) -> DataFrame:
        """Drop rows seen in earlier batches, using the named :class:`DeduplicatedTable`."""
        df = df.withColumn("week", week_of(time_col))
        path = self.output.path(name)
        schema = df.schema.toDDL()
        dedup_table = DeduplicatedTable(
            self.tables.spark, path, schema, keys, time_col, folders=["week"]
        )
        return dedup_table.first_arrivals(df, batch_id)

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(self.tables.spark):
            self.store(batch_df, batch_id)

"""A streaming table of alerts for failed runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.times import week_of
from tvmeasure.operators.alerts import alert_message, get_run_outcomes
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.batches import Batch, iter_pending_batches
from tvmeasure.sources.scratch import stage
from tvmeasure.sources.storage import KeyedTable, CommitMetadata
from tvmeasure.sources.tables import Tables
from tvmeasure.streaming.ledger import DeduplicatedTable
from tvmeasure.streaming.live_table import StreamingTable


class FailureAlerts(StreamingTable):
    """One alert per failed run, upserted whenever another of its steps arrives."""

    name = "live_failure_alerts"
    feeds = ("run_event",)

    def _alerts(self) -> KeyedTable:
        return self.output.keyed_table("alerts", ["run_id"])

    def _steps(self) -> DeduplicatedTable:
        return DeduplicatedTable(
            self.tables.spark,
            self.output.path("steps"),
            self.changes(self.tables).schema.toDDL(),
            keys=["run_id", "step"],
            clock="logged_at",
            folders=["week"],
        )

    def _unreplayed(
        self, metadata: CommitMetadata, cutoffs: Sequence[datetime]
    ) -> Iterator[Batch]:
        # Steps arrive out of timestamp order, so detect new ones by key instead of by watermark.
        events_df = self.tables["run_event"]
        steps_table = self._steps()
        new_steps_df = (
            events_df.distinct().join(
                steps_table.read(), list(steps_table.keys), "left_anti"
            )
            if metadata
            else events_df
        )
        return iter_pending_batches({"run_event": new_steps_df}, {}, cutoffs)

    def changes(self, inputs: Tables) -> DataFrame:
        steps_df = inputs.declared("run_event").drop("alert_headers", "alert_body")
        return steps_df.withColumn("week", week_of("logged_at"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        steps_table = self._steps()
        steps_table.add(batch_df, batch_id)
        # Run IDs mostly increase over time, so a range filter lets the scan skip older files.
        min_run_id, max_run_id = batch_df.agg(F.min("run_id"), F.max("run_id")).first()
        in_range_df = steps_table.read().filter(
            F.col("run_id").between(min_run_id, max_run_id)
        )
        steps_df = stage(
            lookup_join(in_range_df, batch_df.select("run_id").distinct(), "run_id")
        )
        failed_runs_df = get_run_outcomes(steps_df).filter(F.isnotnull("error_code"))
        message = alert_message().alias("message")
        alerts_df = failed_runs_df.select(
            "run_id", "task_name", "failed_step", "error_code", message
        )
        self._alerts().upsert(alerts_df)

    def read(self) -> DataFrame:
        return self._alerts().read()

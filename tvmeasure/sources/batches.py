"""Split incremental tables into batches and track each table's high watermark."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.times import timestamp_lit, is_in_period
from tvmeasure.operators.feeds import filter_by_load_period, union_all
from tvmeasure.scope import Period
from tvmeasure.sources.schemas import FEEDS
from tvmeasure.sources.storage import CommitMetadata

# The timestamp column used to split each table into batches.
_ARRIVAL_TIME_COLUMNS = {
    **dict.fromkeys(FEEDS, "partition_ts"),
    "identity_map": "linked_at",
    "opportunity": "modified_at",
    "placement_upload": "uploaded_at",
    "run_event": "logged_at",
}


class Batch(NamedTuple):
    """Each table's ``rows`` between two cutoffs. Commit ``notes`` atomically with the output."""

    number: int
    rows: Mapping[str, DataFrame]
    notes: CommitMetadata


def _filter_by_arrival_time(name: str, df: DataFrame, period: Period) -> DataFrame:
    return (
        filter_by_load_period(df, period)
        if name in FEEDS
        else df.filter(is_in_period(_ARRIVAL_TIME_COLUMNS[name], period))
    )


def _get_batch_watermarks(
    tables: Mapping[str, DataFrame], cutoffs: Sequence[datetime]
) -> dict[int, dict[str, datetime]]:
    """Return the latest arrival time per batch and table, omitting those with no rows."""
    arrival_times_df = union_all(
        df.select(
            F.lit(name).alias("table"), F.col(_ARRIVAL_TIME_COLUMNS[name]).alias("at")
        ).dropna()
        for name, df in tables.items()
    )
    batch_number = sum(
        ((F.col("at") >= timestamp_lit(cutoff)).cast("int") for cutoff in cutoffs),
        F.lit(1),
    )
    watermarks: dict[int, dict[str, datetime]] = {}
    for row in (
        arrival_times_df.groupBy(batch_number.alias("batch"), "table")
        .agg(F.max("at").alias("at"))
        .collect()
    ):
        watermarks.setdefault(row.batch, {})[row.table] = row.at
    return watermarks


def iter_pending_batches(
    tables: Mapping[str, DataFrame],
    metadata: CommitMetadata,
    cutoffs: Sequence[datetime],
    whole_dates: bool = False,
) -> Iterator[Batch]:
    """Yield the rows pending since the last commit, split into batches at ``cutoffs``.

    ``metadata`` holds each table's high watermark: the latest timestamp actually merged, so a
    cutoff ahead of a table's data never causes rows to be skipped. More rows with that same
    timestamp may have arrived since, so each table resumes at its watermark inclusively, or at
    the start of that date if ``whole_dates`` is set. Merges must therefore be idempotent. Rows
    must be appended to each table in timestamp order.

    If ``metadata`` is empty, at least one batch is yielded, even if it has no rows.
    """
    cutoffs = sorted(cutoffs)
    watermarks = dict(metadata.get("merged_up_to", {}))
    pending_dfs = dict(tables)
    for name, watermark in watermarks.items():
        start = datetime.fromisoformat(watermark)
        start = datetime.combine(start, time.min) if whole_dates else start
        pending_dfs[name] = _filter_by_arrival_time(name, tables[name], Period(start))
    batch_watermarks = _get_batch_watermarks(pending_dfs, cutoffs) or (
        {} if metadata else {1: {}}
    )
    for batch_number, end_times in sorted(batch_watermarks.items()):
        start = cutoffs[batch_number - 2] if batch_number > 1 else None
        batch_dfs = {name: df.limit(0) for name, df in pending_dfs.items()}
        for name, end in end_times.items():
            batch_dfs[name] = _filter_by_arrival_time(
                name, pending_dfs[name], Period(start, end)
            )
            watermarks[name] = end.isoformat()
        yield Batch(
            batch_number,
            batch_dfs,
            {"last_batch": batch_number, "merged_up_to": dict(watermarks)},
        )

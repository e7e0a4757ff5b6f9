"""Running aggregates over per-key timelines that avoid sorting a hot key in a single task.

Frequency caps, attribution windows, overlapping sessions and version histories all depend on
preceding rows. Running aggregates need only one sort, whereas a self-join to preceding rows
would be quadratic in the number of rows per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tvmeasure.functions.times import HOUR, time_bucket
from tvmeasure.operators.skew import HotKeys
from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources.scratch import stage

ColumnNames = Sequence[str]
RunningAggregator = Callable[..., DataFrame]

# Slices are hash partitioned, which only balances load when there are several per task.
_RANGES_PER_TASK = 4


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate over ``window``."""
        return self.aggregate(self.value).over(window)


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum that is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum that ignores nulls and is null for empty input."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum that ignores nulls and is null for empty input."""
    return MergeableAggregate(value, F.min, F.least)


def _preceding_rows_window(
    keys: ColumnNames, order: ColumnNames, backwards: bool
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_running_unsliced(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    backwards: bool = False,
    **folds: MergeableAggregate,
) -> DataFrame:
    preceding_rows = _preceding_rows_window(keys, order, backwards)
    return rows.withColumns(
        {
            name: agg.combine(agg.over(preceding_rows), F.lit(None))
            for name, agg in folds.items()
        }
    )


def _assign_slices(rows: DataFrame, keys: ColumnNames, order: ColumnNames) -> DataFrame:
    """Add an ordered ``_slice`` id: the hour bucket, or a range partition id if any hour is hot."""
    hourly_slices = stage(rows.withColumn("_slice", time_bucket(order[0], HOUR)))
    if not HotKeys.find(hourly_slices, *keys, "_slice"):
        return hourly_slices
    num_partitions = _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    range_partitioned = hourly_slices.repartitionByRange(num_partitions, *keys, *order)
    return stage(range_partitioned.withColumn("_slice", F.spark_partition_id()))


def _compute_running_sliced(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    backwards: bool = False,
    **folds: MergeableAggregate,
) -> DataFrame:
    """Compute running aggregates within each slice, then merge in those of preceding slices."""
    slice_keys = [*keys, "_slice"]
    sliced = _assign_slices(rows, keys, order)
    preceding_slices = _preceding_rows_window(keys, ["_slice"], backwards)
    prefix_aggs = sliced.groupBy(*slice_keys).agg(
        *[
            agg.aggregate(agg.aggregate(agg.value))
            .over(preceding_slices)
            .alias(f"_{name}")
            for name, agg in folds.items()
        ]
    )
    preceding_rows = _preceding_rows_window(slice_keys, order, backwards)
    running_cols = {
        name: agg.combine(agg.over(preceding_rows), F.col(f"_{name}"))
        for name, agg in folds.items()
    }
    return (
        sliced.join(prefix_aggs, slice_keys)
        .withColumns(running_cols)
        .select(*rows.columns, *folds)
    )


def transform_timelines(
    rows: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, RunningAggregator], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to non-hot and hot keys, and union the results.

    ``transform(rows, add_running)`` must process each value of ``hot_keys.keys`` independently.
    Within it, ``add_running(rows, keys, order, backwards=False, **folds)`` adds one column per
    aggregate in ``folds``, computed over the preceding rows (following rows if ``backwards``)
    with the same ``keys``. ``keys`` must include ``hot_keys.keys``, ``order`` must start with a
    timestamp, and neither that timestamp nor the keys may be null.

    Non-hot keys are shuffled once for the whole transform. Only hot keys incur slicing overhead.
    """
    if not hot_keys:
        return transform(rows.repartition(*hot_keys.keys), _compute_running_unsliced)
    non_hot_result = transform(
        rows.filter(~hot_keys.matches()).repartition(*hot_keys.keys),
        _compute_running_unsliced,
    )
    return non_hot_result.unionByName(
        transform(rows.filter(hot_keys.matches()), _compute_running_sliced)
    )

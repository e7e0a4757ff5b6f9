"""Aggregate and ratio expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*col_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last.

    Use ``max`` or ``min`` on the key to select one whole row per group. Unlike a ranking window,
    this is partially aggregated before the shuffle, so a hot key does not overload a single task.
    """
    fields = []
    for name in col_names:
        fields += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)


def unpack_struct(struct_col: str, *field_names: str) -> list[Column]:
    """Return the given fields of a struct column as top-level columns."""
    return [F.col(f"{struct_col}.{name}") for name in field_names]


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))


def relative_lift(rate: Column | str, control_rate: Column | str) -> Column:
    """Return the lift over the control rate as a fraction; null if the control is zero or null."""
    return F.try_divide(rate, control_rate) - 1


def hash_to_unit_interval(id_col: Column, salt: str) -> Column:
    """Hash an id and salt to a deterministic pseudorandom number in [0, 1)."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), id_col), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint") / float(16**12)

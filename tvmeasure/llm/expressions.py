"""Array expressions that stay fast on very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that is simply used inside a lambda is computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions(last: Column, step: int = 1) -> Column:
    """The numbers from 1 to ``last``; none if ``last`` is below 1."""
    none = F.array().cast("array<int>")
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(none)


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda so_far, number: so_far + number
    )


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array of integers, by doubling the stride."""

    def add_earlier(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level - 1).cast("int")
        return F.transform(
            sums, lambda own, i: own + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            positions(F.length(F.bin(F.size(values)))), values, add_earlier
        )

    return let(numbers, scan)


def merge_spans(spans: Column) -> Column:
    """The union of an array of ``start`` and ``end`` structs, as disjoint ones in order."""

    def merge(starts: Column, ends: Column) -> Column:
        # With both sorted separately, a gap lies wherever a start comes after the previous end.
        opening = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        closing = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            opening, closing, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
        )

    def sorted_edges(of: Column) -> Column:
        return F.array(F.sort_array(of["start"]), F.sort_array(of["end"]))

    return let(let(spans, sorted_edges), lambda edges: merge(edges[0], edges[1]))

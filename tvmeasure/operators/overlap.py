"""Compute exact pairwise audience overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of cells per matrix in a task, unless a single row already exceeds it.
_MAX_CELLS = 1 << 22

_BATCH_ROWS = 100_000


def _count_cooccurrences(
    baskets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield partial co-occurrence counts as (smaller item, larger item, count) arrays."""
    codes, items = pd.factorize(np.concatenate(baskets), sort=True)
    # Fewer baskets contain fewer items, so splitting also avoids densifying a large sparse matrix.
    if len(baskets) > 1 and len(items) * max(len(baskets), len(items)) > _MAX_CELLS:
        for half in np.array_split(baskets, 2):
            yield from _count_cooccurrences(half)
        return
    incidence = np.zeros((len(items), len(baskets)), dtype=np.float32)
    incidence[codes, np.repeat(np.arange(len(baskets)), [len(b) for b in baskets])] = 1
    block_size = max(_MAX_CELLS // len(items), 1)
    for start in range(0, len(items), block_size):
        counts = np.triu(
            incidence[start : start + block_size] @ incidence[start:].T, k=1
        )
        a, b = np.nonzero(counts)
        yield items[start + a], items[start + b], counts[a, b].astype(np.int64)


def _to_pandas(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(
        dict(zip(("group", "a", "b", "shared"), map(np.concatenate, zip(*parts))))
    )


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts, buffered_rows = [], 0
    for batch in batches:
        baskets = batch["basket"].to_numpy()
        for group, indices in batch.groupby("group").indices.items():
            for a, b, counts in _count_cooccurrences(baskets[indices]):
                parts.append((np.full(len(counts), group), a, b, counts))
                buffered_rows += len(counts)
                if buffered_rows >= _BATCH_ROWS:
                    yield _to_pandas(parts)
                    parts, buffered_rows = [], 0
    if parts:
        yield _to_pandas(parts)


def count_shared_members(
    df: DataFrame, item: str, member: str, within: str | None = None
) -> DataFrame:
    """Count ``shared`` members for each item pair ``a`` < ``b``, omitting pairs with no overlap.

    ``within`` is an optional grouping column; pairs are counted separately in each group. Item
    pairs are never materialized per member: each task multiplies the incidence matrix of a batch
    of members by its transpose and emits only the partial sums.
    """
    baskets = (
        df.groupBy((F.col(within) if within else F.lit(True)).alias("group"), member)
        .agg(F.collect_set(item).alias("basket"))
        .where(F.size("basket") > 1)
        .select("group", "basket")
        .sortWithinPartitions("group")
    )
    group_type = dict(baskets.dtypes)["group"]
    item_type = dict(df.dtypes)[item]
    schema = f"group {group_type}, a {item_type}, b {item_type}, shared bigint"
    totals = (
        baskets.mapInPandas(_count_batches, schema)
        .groupBy("group", "a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.withColumnRenamed("group", within) if within else totals.drop("group")

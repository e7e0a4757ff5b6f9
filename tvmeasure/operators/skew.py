"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.session import get_shuffle_partitions
from tvmeasure.sources.scratch import stage

# Session config for the hot key threshold: keys at or below this row count aren't worth splitting.
HOT_KEY_ROWS_CONF = "spark.tvmeasure.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Keys are counted in this many hash buckets to bound the data shuffled and collected.
_NUM_BUCKETS = 1 << 16

# A hot bucket must also exceed this fraction of the rows (four times a uniform share).
_HOT_SHARE = 4 / _NUM_BUCKETS

# Maximum rows per hot key split, as a multiple of the threshold, regardless of table size.
_SPLIT_LIMIT = 20

# Maximum size of a broadcast lookup table, measured with its rows serialized as JSON.
MAX_BROADCAST_BYTES = 32 << 20


def _get_hot_key_threshold(df: DataFrame) -> int:
    return max(
        int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))), 1
    )


def rows_per_task(df: DataFrame, row_count: int) -> int:
    """Return half the average rows per shuffle partition, clamped to the hot key split size range.

    The upper bound makes the task count scale with ``row_count``, regardless of session config.
    """
    threshold = _get_hot_key_threshold(df)
    target_rows = row_count // (2 * get_shuffle_partitions(df.sparkSession))
    return min(max(target_rows, threshold), _SPLIT_LIMIT * threshold)


def key_bucket(*keys: Column | str) -> Column:
    """Return the hash bucket index for the given key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that must be split across several tasks. Falsy if there are none.

    Hot keys only affect partitioning, never results, so they can be detected on any cheap proxy
    for the data, typically the key columns of the raw feed.
    """

    keys: Sequence[str]
    key_types: Sequence[str]
    pieces_by_bucket: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Detect hot keys in a single pass that shuffles only bucket counts."""
        threshold = _get_hot_key_threshold(df)
        bucket_counts = (
            df.groupBy(key_bucket(*keys))
            .count()
            .filter(F.col("count") > threshold)
            .collect()
        )
        hot_cutoff = max(
            threshold, _HOT_SHARE * sum(count for _, count in bucket_counts)
        )
        split_size = min(hot_cutoff, _SPLIT_LIMIT * threshold)
        splits = {
            bucket: math.ceil(count / split_size)
            for bucket, count in bucket_counts
            if count > hot_cutoff
        }
        return cls(keys, [dtype for _, dtype in df.select(*keys).dtypes], splits)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_bucket)

    def matches(self) -> Column:
        """Return whether a row's key is hot or shares a hash bucket with a hot key."""
        return self._bucket().isin(list(self.pieces_by_bucket))

    def pieces(self) -> Column:
        """Return the number of splits for a row's key."""
        if not self:
            return F.lit(1)
        splits = F.create_map(
            *[F.lit(n) for entry in self.pieces_by_bucket.items() for n in entry]
        )
        return F.when(self.matches(), splits[self._bucket()]).otherwise(1)

    def _bucket(self) -> Column:
        # Equal values of different types hash differently, so cast to make both join sides agree.
        typed_keys = (
            F.col(key).try_cast(dtype) for key, dtype in zip(self.keys, self.key_types)
        )
        return key_bucket(*typed_keys)


def _assign_salt(df: DataFrame, num_salts: Column) -> Column:
    # Hashing the partition id spreads exact duplicates across salts. Unlike a random number or a
    # row position, it is deterministic across task retries.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts).cast(
        "int"
    )


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def skew_join(
    df: DataFrame, lookup: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``hot_keys.keys``, salting hot keys in ``df``.

    Only lookup rows for hot keys are replicated. Spark still chooses between a broadcast and a
    shuffle join based on the size of the lookup.
    """
    if not hot_keys:
        return df.join(lookup, list(hot_keys.keys), how)
    df = df.withColumn("_salt", _assign_salt(df, hot_keys.pieces()))
    replicated_lookup = lookup.withColumn("_salt", _explode_salts(hot_keys.pieces()))
    return df.join(replicated_lookup, [*hot_keys.keys, "_salt"], how).drop("_salt")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan ``lookup`` to check whether it is small enough to broadcast."""
    (size_bytes,) = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, lookup: DataFrame, *on: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that is expected to be small, checking its size first.

    A small lookup is broadcast to avoid shuffling ``df``. Larger ones use :func:`skew_join`.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return skew_join(df, lookup, HotKeys.find(df, *on), how)


def _find_large_key_buckets(
    sides: Sequence[DataFrame], keys: Sequence[str], cell_rows: int
) -> dict[int, list]:
    """Find hash buckets containing a key whose join output exceeds ``cell_rows``.

    Each bucket maps to the per-side row counts of its key with the largest output.
    """
    tagged = (
        side.select(*keys, F.lit(n).alias("_side")) for n, side in enumerate(sides)
    )
    side_counts = F.array(*[F.count_if(F.col("_side") == n) for n in range(len(sides))])
    large_buckets = (
        reduce(DataFrame.union, tagged)
        .dropna()
        .groupBy(*keys)
        .agg(side_counts.alias("_sizes"))
        .withColumn(
            "_rows", F.aggregate("_sizes", F.lit(1.0), lambda acc, count: acc * count)
        )
        .filter(F.col("_rows") > cell_rows)
        .groupBy(
            key_bucket(
                *[F.col(key).cast(sides[0].schema[key].dataType) for key in keys]
            )
        )
        .agg(F.max(F.struct("_rows", "_sizes"))["_sizes"])
    )
    return dict(large_buckets.collect())


def _compute_grid_shape(side_counts: Sequence[int], cell_rows: int) -> list[int]:
    """Compute the number of splits per join side, balancing split sizes to minimize replication."""
    splits = [1] * len(side_counts)
    while math.prod(side_counts) > cell_rows * math.prod(splits):
        side_to_split = max(
            range(len(side_counts)), key=lambda side: side_counts[side] / splits[side]
        )
        splits[side_to_split] = math.ceil(1.25 * splits[side_to_split])
    return splits


def fan_out_join(
    sides: Sequence[DataFrame], on: Sequence[str], cell_rows: int | None = None
) -> DataFrame:
    """Run an inner join whose output is inherently much larger than any input.

    Spark sizes tasks by input, so a high fan-out key would run in a single task. To avoid this,
    output rows are counted per key first. Keys exceeding ``cell_rows`` (default: the hot key
    threshold) are salted on every side into a grid of cells of about that size. Other keys are
    not replicated. Only the inputs are staged and shuffled, never intermediate join results.
    """
    cell_rows = cell_rows or _get_hot_key_threshold(sides[0])
    sides = [stage(side.withColumn("_all", F.lit(0))) for side in sides]
    join_keys = [*on, "_all"]
    large_buckets = _find_large_key_buckets(sides, join_keys, cell_rows)
    grids = {
        bucket: _compute_grid_shape(counts, cell_rows)
        for bucket, counts in large_buckets.items()
    }
    num_partitions = get_shuffle_partitions(sides[0].sparkSession) + sum(
        map(math.prod, grids.values())
    )
    key_types = [dtype for _, dtype in sides[0].select(*join_keys).dtypes]
    salt_counts = {
        f"_piece{n}": HotKeys(
            join_keys, key_types, {bucket: grid[n] for bucket, grid in grids.items()}
        ).pieces()
        for n in range(len(sides))
    }

    def salt_and_repartition(side: DataFrame, side_salt_col: str) -> DataFrame:
        side = side.withColumn(
            side_salt_col, _assign_salt(side, salt_counts[side_salt_col])
        )
        for salt_col in salt_counts:
            if salt_col != side_salt_col:
                side = side.withColumn(salt_col, _explode_salts(salt_counts[salt_col]))
        return side.repartition(num_partitions, *join_keys, *salt_counts)

    joined = reduce(
        lambda a, b: a.join(b, [*join_keys, *salt_counts]),
        map(salt_and_repartition, sides, salt_counts),
    )
    return joined.drop("_all", *salt_counts)

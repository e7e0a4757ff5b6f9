"""Probabilistic sketches that compactly approximate sets of ids.

Ids are hashed before insertion because the sketches ignore empty strings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.times import SECOND, count_boundaries_crossed, week_of
from tvmeasure.operators.sessions import with_products
from tvmeasure.operators.skew import fan_out_join, key_bucket

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# 2^15 retained hashes: at most 256 KB per sketch, and exact below that many ids.
THETA_PRECISION = 15

# Split-block Bloom filter: each id sets two bits in every word of one block. At 16 members per
# 256-bit block, it uses two bytes per member with a false positive rate of about 0.13%.
_FILTER_WORDS = ("word_0", "word_1", "word_2", "word_3")
_MEMBERS_PER_BLOCK = 16


def build_hll_sketches(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Build a mergeable HyperLogLog sketch (``summary``) of each group's audience ids."""
    sketch = F.hll_sketch_agg(F.xxhash64("audience_id"), HLL_PRECISION)
    return df.groupBy(*group_cols).agg(sketch.alias("summary"))


def _distinct_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("summary"))


def estimate_deal_reach(sketches: DataFrame, deal_campaigns: DataFrame) -> DataFrame:
    """Estimate each deal's weekly and overall reach from daily campaign sketches.

    The overall row has a null ``week_start``.
    """
    return (
        sketches.join(deal_campaigns, "campaign_id")
        .withColumn(
            "week_start", F.explode(F.array(week_of("event_date"), F.lit(None)))
        )
        .groupBy("deal_id", "week_start")
        .agg(_distinct_estimate().alias("approx_reach"))
    )


def estimate_trailing_audience(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct ids over the trailing ``days`` days for each country and date.

    Worldwide totals have a null ``country``.
    """
    return (
        sketches.withColumn("country", F.explode(F.array("country", F.lit(None))))
        .groupBy("country", "seen_date")
        .agg(F.hll_union_agg("summary").alias("summary"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("country", F.date_add("seen_date", "age").alias("seen_date"))
        .agg(_distinct_estimate().alias("approx_audience"), F.min("age").alias("age"))
        .filter(F.col("age") == 0)
        .drop("age")
    )


def build_theta_sketches(df: DataFrame, group_col: str) -> DataFrame:
    """Build a theta sketch (``summary``) of each group's audience ids for set intersections."""
    non_null = df.filter(F.isnotnull(group_col) & F.isnotnull("audience_id"))
    sketch = F.theta_sketch_agg(F.xxhash64("audience_id"), THETA_PRECISION)
    return non_null.groupBy(group_col).agg(sketch.alias("summary"))


def estimate_overlap_matrix(
    seller_sketches: DataFrame, product_sketches: DataFrame
) -> DataFrame:
    """Estimate shared ids for each seller-product pair from :func:`build_theta_sketches` output."""
    overlap = F.theta_sketch_estimate(
        F.theta_intersection("summary", "product_summary")
    )
    product_sketches = product_sketches.withColumnRenamed("summary", "product_summary")
    # Each intersection takes about a millisecond, so use far fewer rows per task than other joins.
    pairs = fan_out_join([seller_sketches, product_sketches], on=[], cell_rows=1024)
    return pairs.select("seller_id", "product_name", overlap.alias("approx_shared"))


def estimate_session_percentiles(
    sessions: DataFrame, catalog: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles per product and country, within 0.1% rank error."""
    duration_seconds = count_boundaries_crossed("start_ts", "end_ts", SECOND)
    quantiles = F.percentile_approx(
        duration_seconds, [pct / 100 for pct in percentiles], accuracy=1000
    )
    return (
        with_products(sessions.filter(F.col("end_ts") > F.col("start_ts")), catalog)
        .groupBy("product_name", F.col("partition_country").alias("country"))
        .agg(
            F.count("*").alias("sessions"),
            *[
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find keys with more than ``min_share`` of all rows, without shuffling a count for every key.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter must fall in one
    of at most ``1 / min_share`` heavy buckets, so the second pass counts only the keys in those.
    """
    bucket_counts = df.groupBy(key_bucket(key)).count().collect()
    total_rows = sum(count for _, count in bucket_counts)
    return (
        df.filter(
            key_bucket(key).isin(
                [
                    bucket
                    for bucket, count in bucket_counts
                    if count > min_share * total_rows
                ]
            )
        )
        .groupBy(key)
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") > min_share * total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def _filter_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("audience_id"), F.lit(num_blocks)).alias("block")


def _filter_bits(word: str) -> Column:
    hashes = [F.xxhash64("audience_id", F.lit(f"{word}:{seed}")) for seed in range(2)]
    one = F.lit(1).cast("bigint")
    first_mask, second_mask = (
        F.call_function("shiftleft", one, F.pmod(h, 64).cast("int")) for h in hashes
    )
    return first_mask.bitwiseOR(second_mask)


def build_bloom_filter(members: DataFrame, member_count: int) -> DataFrame:
    """Build a Bloom filter of audience ids as a DataFrame with one row per block.

    The filter is built with an aggregation and probed with a join, so it has no size limit.
    """
    num_blocks = max(1, math.ceil(member_count / _MEMBERS_PER_BLOCK))
    return (
        members.groupBy(_filter_block(num_blocks))
        .agg(*[F.bit_or(_filter_bits(word)).alias(word) for word in _FILTER_WORDS])
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_member`` flag with no false negatives and a low false positive rate."""
    first_row = bloom_filter.select("blocks").first()
    all_bits_set = reduce(
        and_,
        (
            F.col(w).bitwiseAND(_filter_bits(w)) == _filter_bits(w)
            for w in _FILTER_WORDS
        ),
    )
    return (
        ids.select("*", _filter_block(first_row.blocks if first_row else 1))
        .join(bloom_filter, "block", "left")
        .select(
            *ids.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_member")
        )
    )

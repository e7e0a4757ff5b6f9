"""Recommend apps for each TV using item-based collaborative filtering.

A candidate product's score is its overall popularity plus, for each product the TV already uses,
the share of that product's users who also use the candidate, discounted for chance co-occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.operators.feeds import union_all
from tvmeasure.operators.overlap import count_shared_members
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

# Pseudocount added to each product's user count to shrink weights from products with few users.
SHRINKAGE_USERS = 10

# Fraction of a candidate's overall popularity that is discounted from its item-to-item weights.
POPULARITY_DISCOUNT = 0.5

# Target number of (ID, product) scores that each task aggregates and sorts.
_SCORES_PER_TASK = 250_000


def _compute_item_weights(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the ``weight`` from each ``used`` product to each candidate ``product_name``."""
    directed_pairs = F.array(
        F.struct(F.col("a").alias("used"), F.col("b").alias("product_name")),
        F.struct(F.col("b").alias("used"), F.col("a").alias("product_name")),
    )
    expected_overlap = F.col("popularity") * F.col("its_users")
    excess_overlap = F.greatest(
        F.col("shared") - POPULARITY_DISCOUNT * expected_overlap, F.lit(0.0)
    )
    return (
        count_shared_members(interactions, "product_name", "audience_id")
        .select(F.inline(directed_pairs), "shared")
        .join(
            products.select("product_name", "users").toDF("used", "its_users"), "used"
        )
        .join(products, "product_name")
        .withColumn("weight", excess_overlap / (F.col("its_users") + SHRINKAGE_USERS))
        .filter(F.col("weight") > 0)
        .select("used", "its_users", "product_name", "popularity", "weight")
    )


def _candidate_key(used: Column, rank: Column) -> Column:
    """Build the candidate join key from a ``used`` product or a popularity ``rank``."""
    return F.struct(used.alias("used"), rank.alias("rank"))


def _build_candidate_keys(interactions: DataFrame, picks: int) -> DataFrame:
    """Return join keys (``cue``) for each ID's products and enough ranks to fill ``picks``."""
    baskets = interactions.groupBy("audience_id").agg(
        F.collect_list("product_name").alias("basket")
    )
    ranks = F.sequence(F.lit(1), F.size("basket") + picks)
    candidate_keys = F.concat(
        F.transform("basket", lambda used: _candidate_key(used, F.lit(None))),
        F.transform(ranks, lambda rank: _candidate_key(F.lit(None), rank)),
    )
    return baskets.select("audience_id", F.explode(candidate_keys).alias("cue"))


def recommend(interactions: DataFrame, picks: int = 5) -> DataFrame:
    """Return the top ``picks`` products for each ID, excluding those it already uses.

    ``interactions`` holds distinct ``product_name`` and ``audience_id`` pairs. Candidates are
    limited to products associated with those the ID uses, plus enough of the most popular to fill
    ``picks``. No other product could score higher. The task count scales with the number of IDs,
    so task size stays bounded.
    """
    interactions = stage(interactions)
    total_users = interactions.agg(F.count_distinct("audience_id")).scalar()
    products = stage(
        interactions.groupBy("product_name")
        .agg(F.count("*").alias("users"))
        .withColumn("popularity", F.col("users") / total_users)
    )
    rank_limits = interactions.groupBy("audience_id").agg(
        (F.count("*") + picks).cast("int").alias("depth")
    )
    num_ids, max_rank, total_ranks = rank_limits.agg(
        F.count("*"), F.max("depth"), F.sum("depth")
    ).first()
    popularity_order = (F.desc("users"), F.asc("product_name"))
    top_products = (
        products.orderBy(*popularity_order)
        .limit(max_rank or 0)
        .withColumn("rank", F.row_number().over(Window.orderBy(*popularity_order)))
    )
    candidate_sources = [
        _compute_item_weights(interactions, products),
        top_products.select(
            "rank", "product_name", "popularity", F.lit(0.0).alias("weight")
        ),
        products.select("product_name").withColumns(
            {"used": F.col("product_name"), "own": F.lit(True)}
        ),
    ]
    candidates = stage(
        union_all(candidate_sources).withColumn(
            "cue", _candidate_key(F.col("used"), F.col("rank"))
        )
    )

    # Spark sizes tasks by input and ignores join fan-out, so estimate the score count first. An ID
    # has at most one score per weight, rank and used product, capped at the catalog size.
    num_weight_matches, num_products = candidates.agg(
        F.sum("its_users"), F.count("own")
    ).first()
    max_scores = min(
        (num_weight_matches or 0) + 2 * (total_ranks or 0), num_ids * num_products
    )
    parallelism = interactions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(max_scores / _SCORES_PER_TASK), parallelism)
    candidate_keys = _build_candidate_keys(
        interactions.repartition(num_partitions, "audience_id"), picks
    )
    rank_window = Window.partitionBy("audience_id").orderBy(
        F.desc("score"), "product_name"
    )
    return (
        lookup_join(candidate_keys, candidates.drop("used", "rank", "its_users"), "cue")
        # This only shuffles if the candidates table was too large to broadcast.
        .repartition(num_partitions, "audience_id")
        .groupBy("audience_id", "product_name")
        .agg(
            (F.max("popularity") + F.sum("weight")).alias("score"),
            F.count("own").alias("own"),
        )
        .filter(F.col("own") == 0)
        .withColumn("pick_no", F.row_number().over(rank_window))
        .filter(F.col("pick_no") <= picks)
        .select("audience_id", "pick_no", "product_name", "score")
    )

"""Removal effects in a first-order Markov chain of ad journeys.

Given the fundamental matrix N of expected visits, a journey reaches seller s with probability
N[start, s] / N[s, s]. The conversions lost by removing s equal the journeys that reach it times
the conversion probability from s, so computing N once gives every seller's removal effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import sum_where
from tvmeasure.models.block_inverse import compute_expected_visits
from tvmeasure.sources.scratch import stage


def compute_removal_effects(journeys: DataFrame) -> DataFrame:
    """Return each seller's ``paths`` count and the share of conversions lost by removing it.

    ``journeys`` is the output of ``count_journey_transitions``.
    """
    journeys = stage(journeys)
    converted = F.col("converted")
    steps = F.col("steps")
    # The number of converting journeys that end at a seller is their inflow minus their outflow.
    flows = F.array(
        F.struct(F.col("seller_id").alias("seller"), steps.alias("flow")),
        F.struct(F.col("origin").alias("seller"), (-steps).alias("flow")),
    )
    is_inflow = F.col("flow") > 0
    sellers = stage(
        journeys.select("audience_id", "converted", F.inline(flows))
        .filter(F.isnotnull("seller"))
        .groupBy("seller")
        .agg(
            F.count_distinct(F.when(is_inflow, F.col("audience_id"))).alias("paths"),
            sum_where(is_inflow, "flow").alias("visits"),
            sum_where(converted, "flow").alias("conversions"),
        )
    )
    transitions = (
        journeys.groupBy("origin", F.col("seller_id").alias("target"))
        .agg(F.sum("steps").alias("steps"))
        .join(sellers, F.col("origin") == F.col("seller"))
        .select("origin", "target", (steps / F.col("visits")).alias("value"))
    )
    (total_conversions,) = sellers.agg(F.sum("conversions")).first()

    direct_conversion_prob = F.col("conversions") / F.col("visits")
    downstream_stats = (
        compute_expected_visits(transitions, sellers.select("seller"))
        .join(sellers, F.col("target") == F.col("seller"))
        .groupBy(F.col("origin").alias("seller"))
        .agg(
            F.sum(F.col("value") * direct_conversion_prob).alias("converts_later"),
            sum_where(F.col("origin") == F.col("target"), "value").alias("returns"),
        )
    )
    first_visits = F.col("visits") / (1 + F.col("returns"))
    lost_conversions = first_visits * (direct_conversion_prob + F.col("converts_later"))
    return (
        sellers.join(downstream_stats, "seller", "left")
        .fillna(0.0, ["converts_later", "returns"])
        .select(
            F.col("seller").alias("seller_id"),
            "paths",
            F.try_divide(lost_conversions, F.lit(total_conversions or 0)).alias(
                "removal_effect"
            ),
        )
    )

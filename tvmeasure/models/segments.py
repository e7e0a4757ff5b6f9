"""Cluster TVs into audience segments by their share of time spent in each app genre."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvmeasure.operators.sessions import get_product_genres
from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

_MAX_STEPS = 300


def build_genre_profiles(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each ID's ``top_genre``, ``total_minutes`` and map of time ``shares`` by genre."""
    total_minutes = F.sum("minutes")
    minutes_by_genre = F.map_from_entries(F.collect_list(F.struct("genre", "minutes")))
    genres = get_product_genres(catalog).filter(F.isnotnull("genre"))
    return (
        lookup_join(sessions, genres, "product_name")
        .groupBy("audience_id", "genre")
        .agg(F.sum("session_minutes").alias("minutes"))
        .groupBy("audience_id")
        .agg(
            F.min(F.struct(-F.col("minutes"), "genre"))["genre"].alias("top_genre"),
            total_minutes.alias("total_minutes"),
            F.transform_values(
                minutes_by_genre, lambda _, minutes: minutes / total_minutes
            ).alias("shares"),
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Add the k-means cluster ID as ``segment`` to the output of :func:`build_genre_profiles`."""
    profiles = stage(profiles)
    genres = profiles.select(F.explode(F.map_keys("shares")).alias("genre")).distinct()
    # One dimension per genre. Safe to collect: the size depends on the catalog, not the TV count.
    genre_names = sorted(row.genre for row in genres.collect())
    if not genre_names:
        return profiles.withColumn("segment", F.lit(0))
    shares = [F.coalesce(F.col("shares")[name], F.lit(0.0)) for name in genre_names]
    features_df = profiles.withColumn("features", array_to_vector(F.array(*shares)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_STEPS, tol=1e-3, predictionCol="segment"
    )
    model = k_means.fit(features_df)
    if model.summary.numIter >= _MAX_STEPS:
        warnings.warn(
            f"the segments had not converged after {_MAX_STEPS} steps", stacklevel=2
        )
    return model.transform(features_df).drop("features")


def describe_segments(members: DataFrame) -> DataFrame:
    """Return each segment's size and its mean share of every genre used by any of its members."""
    sizes = members.groupBy("segment").agg(F.count("*").alias("members"))
    return (
        members.select("segment", F.explode("shares").alias("genre", "share"))
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("share"))
        .join(sizes, "segment")
        .withColumn("mean_share", F.col("share") / F.col("members"))
        .select("segment", "members", "genre", "mean_share")
    )

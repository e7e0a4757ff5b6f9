"""Propensity, lookalike and uplift models for targeting TVs with an app's ads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvmeasure.functions.measures import hash_to_unit_interval
from tvmeasure.functions.times import is_in_period
from tvmeasure.models.features import (
    APP,
    IMPRESSION,
    OTHER_APP,
    PEER_APP,
    SIGHTING,
    count_activity,
    features_at,
    aggregate_activity_per_id,
)
from tvmeasure.models.logistic import LogisticModel
from tvmeasure.scope import Period, Scope
from tvmeasure.sources.tables import Tables

# Fraction of TVs held out from training to evaluate the uplift model.
UPLIFT_TEST_SHARE = 0.25
UPLIFT_BAND_WIDTH = 0.02


def build_propensity_examples(
    tables: Tables, scope: Scope, as_of: datetime
) -> DataFrame:
    """Return each id's ``features`` at ``as_of`` and whether it ``converted`` by the window's end.

    ``training_features`` and ``training_label`` use the same prediction horizon, shifted back so
    that the label is observable by ``as_of``. ``known`` flags the ids seen before ``as_of``.
    """
    training_cutoff = as_of - (scope.end - as_of)
    return aggregate_activity_per_id(
        tables,
        scope,
        min(training_cutoff, as_of),
        known=count_activity(SIGHTING, Period.before(as_of)) > 0,
        training_features=features_at(training_cutoff),
        training_label=count_activity(APP, Period.before(as_of, training_cutoff)) > 0,
        features=features_at(as_of),
        converted=count_activity(APP, Period(as_of, scope.end)) > 0,
    )


def fit_propensity(examples: DataFrame) -> LogisticModel:
    """Fit a conversion propensity model on the output of :func:`build_propensity_examples`."""
    return LogisticModel.fit(
        examples.filter("known"), "training_features", "training_label"
    )


def compute_lookalike_scores(
    tables: Tables, scope: Scope, as_of: datetime
) -> DataFrame:
    """Compute a lookalike ``score`` for universe ids that had not used the app by ``as_of``.

    The score is the predicted probability that a TV is an app user, given its other activity.
    The result is empty if the app has no seed users.
    """
    examples = aggregate_activity_per_id(
        tables,
        scope,
        as_of,
        features=features_at(as_of, (PEER_APP, OTHER_APP, IMPRESSION)),
        is_seed=count_activity(APP, Period.before(as_of)) > 0,
    ).filter("in_universe")
    model = LogisticModel.fit(examples, "features", "is_seed")
    has_seeds = not examples.filter("is_seed").isEmpty()
    candidates = examples.filter(~F.col("is_seed") & F.lit(has_seeds))
    return candidates.select(
        "audience_id", model.probability(F.col("features")).alias("score")
    )


def estimate_uplift(tables: Tables, scope: Scope) -> DataFrame:
    """Estimate each universe id's conversion probability with and without ads, and the uplift.

    The window is split in half. The treatment is first-half exposure to ads from the scope's deals
    (or any ads if it specifies none), and the outcome is app use in the second half. Features come
    from activity before the window. Separate models are fitted to exposed and unexposed TVs.
    Exposure was not randomised, so the uplift is causal only if the features capture confounders.
    """
    midpoint = scope.start + (scope.end - scope.start) / 2
    in_first_half = is_in_period("partition_ts", Period.before(midpoint, scope.start))
    examples = (
        aggregate_activity_per_id(
            tables,
            scope,
            scope.start,
            features=features_at(scope.start),
            exposed=F.count_if(F.col("for_deal") & in_first_half) > 0,
            converted=count_activity(APP, Period(midpoint, scope.end)) > 0,
        )
        .filter("in_universe")
        .withColumn(
            "held_out",
            hash_to_unit_interval(F.col("audience_id"), "uplift") < UPLIFT_TEST_SHARE,
        )
    )

    def fit_and_predict(exposed: bool) -> Column:
        training = examples.filter(~F.col("held_out") & (F.col("exposed") == exposed))
        return LogisticModel.fit(training, "features", "converted").probability(
            F.col("features")
        )

    return examples.select(
        "audience_id",
        "exposed",
        "converted",
        "held_out",
        fit_and_predict(exposed=True).alias("chance_with_ads"),
        fit_and_predict(exposed=False).alias("chance_without_ads"),
    ).withColumn("uplift", F.col("chance_with_ads") - F.col("chance_without_ads"))


def uplift_check(scores: DataFrame) -> DataFrame:
    """Compare :func:`estimate_uplift` scores with observed uplift on held-out ids, by score band."""
    converted = F.col("converted").cast("int")
    exposed_rate, unexposed_rate = (
        F.avg(F.when(F.col("exposed") == e, converted)) for e in (True, False)
    )
    band = F.floor(F.col("uplift") / UPLIFT_BAND_WIDTH) * UPLIFT_BAND_WIDTH
    return (
        scores.filter("held_out")
        .groupBy(band.alias("band_from"))
        .agg(
            F.count("*").alias("ids"),
            F.count_if("exposed").alias("exposed_ids"),
            F.avg("uplift").alias("predicted_uplift"),
            (exposed_rate - unexposed_rate).alias("observed_uplift"),
        )
    )

"""Logistic regression models, fitted with Spark ML and applied as native column expressions."""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.sources.storage import Table

# Number of score bins, which bounds the rows sorted to compute ROC AUC.
_SCORE_STEPS = 100_000

_MAX_STEPS = 200


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model defined by its intercept and coefficients."""

    intercept: float
    coefficients: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, features: Column | str, label: Column | str
    ) -> LogisticModel:
        """Fit a model that predicts a boolean ``label`` from an array of ``features``.

        If either class is missing, return an intercept-only model of the smoothed positive rate.
        """
        examples = df.select(features, label).toDF("features", "label")
        num_examples, num_positives = examples.agg(
            F.count("*"), F.count_if("label")
        ).first()
        if num_positives in (0, num_examples):
            return cls(
                math.log((num_positives + 1) / (num_examples - num_positives + 1))
            )
        train_df = examples.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
        model = LogisticRegression(
            regParam=1 / num_examples, maxIter=_MAX_STEPS, tol=1e-5
        ).fit(train_df)
        if model.summary.totalIterations >= _MAX_STEPS:
            warnings.warn(
                f"the model had not converged after {_MAX_STEPS} steps", stacklevel=2
            )
        return cls(float(model.intercept), tuple(map(float, model.coefficients)))

    @classmethod
    def load(cls, table: Table) -> LogisticModel:
        """Load the most recently saved model from a table."""
        row = table.read().first()
        return cls(row.intercept, tuple(row.coefficients))

    def save(self, table: Table) -> None:
        """Store the model as the table's only row."""
        coefficients = (
            F.lit(list(self.coefficients)).cast("array<double>").alias("coefficients")
        )
        single_row_df = table.spark.range(0, 1, numPartitions=1)
        table.write(
            single_row_df.select(F.lit(self.intercept).alias("intercept"), coefficients)
        )

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for an array of features."""
        terms = (weight * features[i] for i, weight in enumerate(self.coefficients))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def quality(predictions: DataFrame, score: str, label: str) -> DataFrame:
    """Return one row with ROC AUC and the mean squared errors of the model and a constant baseline.

    The AUC is approximate: scores that agree to five decimal places are treated as ties.
    """
    label_int = F.col(label).cast("int")
    score_bins = predictions.groupBy(
        F.floor(F.col(score) * _SCORE_STEPS).alias("step")
    ).agg(
        F.sum(label_int).alias("positives"),
        F.sum(1 - label_int).alias("negatives"),
        F.sum((F.col(score) - label_int) ** 2).alias("squared_error"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    positives = F.sum("positives").cast("double")
    negatives = F.sum("negatives").cast("double")
    num_ids = positives + negatives
    return score_bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.coalesce(num_ids.cast("bigint"), F.lit(0)).alias("ids"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
        F.try_divide(F.sum("squared_error"), num_ids).alias("mean_squared_error"),
        F.try_divide(positives * negatives, num_ids * num_ids).alias(
            "constant_squared_error"
        ),
    )

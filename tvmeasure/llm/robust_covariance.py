"""Per-cohort minimum covariance determinant (MCD) estimation using DataFrame operations.

The fit runs the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) from two fixed
initial estimates: select the fraction of a cohort closest to its estimate, then refit on it.
As in the regularised MCD of Boudt et al. (2020), a floor is added to every variance, because a
feature that is zero for most documents would otherwise make the covariance singular.

Each step is one aggregation over all points. It sums their moments in narrow distance bins, giving
the nearest bins full weight and the boundary bin partial weight, so a cohort's points are never
sorted or collected.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvmeasure.operators.skew import lookup_join
from tvmeasure.sources.scratch import stage

# Bin width is about 3% of the squared distance. Larger distances are clamped to the last bin.
_BINS_PER_LOG_UNIT = 32
_MAX_BIN = 255

# The interquartile range of a standard normal variable.
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile, a squared distance cutoff for normally distributed data."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def squared_distance(n_features: int) -> Column:
    """Compute the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_features + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in _upper_triangle_indices(n_features)
    )
    return F.expr(f"greatest({' + '.join(terms)}, 0 * centre[0])")


def _moment_expressions(n_features: int) -> dict[str, str]:
    """Return the SQL expression to sum for each moment, keyed by output column name."""
    first_moments = {f"sum_{i}": f"point[{i}]" for i in range(n_features)}
    second_moments = {
        f"sum_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(n_features)
    }
    return {"weight": "1D", **first_moments, **second_moments}


def _build_vector(size: int, element_sql: Callable[[int], str]) -> Column:
    return F.expr(f"array({', '.join(map(element_sql, range(size)))})")


def _build_regularized_matrix(
    std_floors: Sequence[float], element_sql: Callable[[int, int], str]
) -> Column:
    """Build a symmetric matrix in row-major order, adding the squared floors to its diagonal."""

    def build_element_sql(flat_index: int) -> str:
        i, j = sorted(divmod(flat_index, len(std_floors)))
        return f"{element_sql(i, j)} + {std_floors[i] ** 2 * (i == j)}D"

    return _build_vector(len(std_floors) ** 2, build_element_sql)


def _mean_and_covariance(std_floors: Sequence[float], scale: float) -> list[Column]:
    def build_covariance_sql(i: int, j: int) -> str:
        return f"{scale}D * (sum_{i}_{j} - sum_{i} * sum_{j} / weight) / weight"

    centre = _build_vector(len(std_floors), lambda i: f"sum_{i} / weight")
    return [
        centre.alias("centre"),
        _build_regularized_matrix(std_floors, build_covariance_sql).alias("covariance"),
    ]


def _invert_covariance(estimates: DataFrame, n_features: int) -> DataFrame:
    """Replace ``covariance`` with ``precision`` and ``log_det`` using the sweep operator."""

    def sweep_pivot(state: Column, k: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[k * (n_features + 1)]

        def update_element(value: Column, flat_index: Column) -> Column:
            i = (flat_index / n_features).cast("int")
            j = flat_index % n_features
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(
                    value
                    - matrix[i * n_features + k] * matrix[k * n_features + j] / pivot
                )
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(matrix, update_element).alias("matrix"),
            log_det.alias("log_det"),
        )

    initial_state = F.struct(
        F.col("covariance").alias("matrix"), F.lit(0.0).alias("log_det")
    )
    swept = F.aggregate(
        F.sequence(F.lit(0), F.lit(n_features - 1)), initial_state, sweep_pivot
    )
    precision = F.transform("swept.matrix", lambda value: -value).alias("precision")
    inverted = estimates.withColumn("swept", swept).select(
        "*", precision, "swept.log_det"
    )
    return inverted.drop("covariance", "swept")


def _compute_initial_estimates(
    points: DataFrame, std_floors: Sequence[float], min_rows: int
) -> DataFrame:
    """Compute a classical (mean, covariance) and a robust (median, IQR) estimate per cohort."""
    n_features = len(std_floors)
    moment_sums = [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(n_features).items()
    ]
    quartiles = [
        F.expr(f"percentile_approx(point[{i}], array(0.25, 0.5, 0.75), 200) AS q{i}")
        for i in range(n_features)
    ]

    def build_iqr_covariance_sql(i: int, j: int) -> str:
        return f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}D, 2)" if i == j else "0D"

    classical = F.struct(*_mean_and_covariance(std_floors, 1.0))
    medians = _build_vector(n_features, lambda i: f"q{i}[1]").alias("centre")
    robust = F.struct(
        medians,
        _build_regularized_matrix(std_floors, build_iqr_covariance_sql).alias(
            "covariance"
        ),
    )
    estimates = (
        points.groupBy("cohort")
        .agg(F.count("*").alias("rows"), *moment_sums, *quartiles)
        .filter(F.col("rows") >= min_rows)
        .select(
            "cohort",
            "rows",
            F.posexplode(F.array(classical, robust)).alias("start", "first"),
        )
    )
    return _invert_covariance(
        estimates.select("cohort", "rows", "start", "first.*"), n_features
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each cohort on its closest ``support`` fraction; ``previous`` is the old log_det."""
    n_features = len(std_floors)
    moments = _moment_expressions(n_features)
    group_keys = ["cohort", "rows", "start", "previous"]
    distance_bin = F.least(
        F.floor(_BINS_PER_LOG_UNIT * F.log1p(squared_distance(n_features))),
        F.lit(_MAX_BIN),
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*group_keys).orderBy("shell")
    ) - F.col("weight")
    bin_fraction = F.least(
        (F.ceil(support * F.col("rows")) - preceding_weight) / F.col("weight"),
        F.lit(1.0),
    )
    # Trimming a normal sample shrinks its covariance by the inverse of this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )
    trimmed_moments = (
        lookup_join(
            points, estimates.withColumnRenamed("log_det", "previous"), "cohort"
        )
        .groupBy(*group_keys, distance_bin.alias("shell"))
        .agg(*[F.expr(f"sum({term}) AS {name}") for name, term in moments.items()])
        .withColumn("taken", bin_fraction)
        .filter(F.col("taken") > 0)
        .groupBy(*group_keys)
        .agg(*[F.expr(f"sum(taken * {name}) AS {name}") for name in moments])
    )
    return _invert_covariance(
        trimmed_moments.select(
            *group_keys, *_mean_and_covariance(std_floors, consistency_factor)
        ),
        n_features,
    )


def fit_mcd(
    points: DataFrame,
    std_floors: Sequence[float],
    support: float = 0.75,
    min_rows: int = 30,
    tolerance: float = 0.02,
    max_steps: int = 30,
) -> DataFrame:
    """Fit an MCD estimate for each ``cohort`` with at least ``min_rows`` points.

    Returns ``log_det``, ``rows``, ``centre`` and ``precision`` per cohort.

    ``points`` must have a non-null ``cohort`` and a ``point`` array with one value per feature, and
    is scanned once per step. ``std_floors`` holds each feature's minimum standard deviation. A fit
    converges when a step reduces its ``log_det`` by less than ``tolerance``. A warning is issued if
    any fit has not converged after ``max_steps``.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least a half and below 1")
    unconverged = stage(
        _compute_initial_estimates(points, std_floors, min_rows).withColumn(
            "log_det", F.lit(math.inf)
        )
    )
    step_results = []
    for _ in range(max_steps):
        step_results.append(
            stage(_run_concentration_step(points, unconverged, std_floors, support))
        )
        unconverged = (
            step_results[-1]
            .filter(F.col("log_det") < F.col("previous") - tolerance)
            .drop("previous")
        )
        if unconverged.isEmpty():
            break
    else:
        warnings.warn(
            f"a covariance was still shrinking after {max_steps} steps", stacklevel=2
        )
    best_estimate = F.min(F.struct("log_det", "rows", "centre", "precision")).alias(
        "best"
    )
    return (
        reduce(DataFrame.union, step_results)
        .groupBy("cohort")
        .agg(best_estimate)
        .select("cohort", "best.*")
    )

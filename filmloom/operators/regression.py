"""Grouped regression: fitting many small models in one aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_ridge_per_key(
    df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    target: Column,
    reg_param: float,
) -> DataFrame:
    """Fit a ridge regression for each key; the result has one coefficient column per feature.

    The normal equations are plain sums that are partially aggregated before the shuffle, so a key
    may have any number of rows. Intended for a few features and a positive L2 penalty `reg_param`.
    """
    n_features = len(features)
    terms = [*features.values(), target]
    observations_df = df.select(
        *keys, *(term.alias(f"x{i}") for i, term in enumerate(terms))
    )
    # The upper triangle of the symmetric system, with the right-hand side in column `n_features`.
    matrix = {
        (i, j): f"m{i}_{j}" for i in range(n_features) for j in range(i, n_features + 1)
    }
    sum_exprs = (
        f"sum(x{i} * x{j}) + {reg_param * (i == j)}D AS {matrix[i, j]}"
        for i, j in matrix
    )
    equations_df = observations_df.groupBy(*keys).agg(*map(expr, sum_exprs))

    # Gaussian elimination, with each step a lateral column alias that later steps reference.
    # Regularization makes the system positive definite, so no pivot is zero.
    steps = []
    for p in range(n_features):
        for i, j in matrix:
            if i > p:
                reduced = (
                    f"{matrix[i, j]} - {matrix[p, i]} * {matrix[p, j]} / {matrix[p, p]}"
                )
                matrix[i, j] += f"_{p}"
                steps.append(f"{reduced} AS {matrix[i, j]}")
    for i in reversed(range(n_features)):
        solved_terms = "".join(
            f" - {matrix[i, j]} * w{j}" for j in range(i + 1, n_features)
        )
        steps.append(
            f"({matrix[i, n_features]}{solved_terms}) / {matrix[i, i]} AS w{i}"
        )
    coefficients = (f"w{i} AS `{name}`" for i, name in enumerate(features))
    return equations_df.selectExpr(*keys, *steps).selectExpr(*keys, *coefficients)

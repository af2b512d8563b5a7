"""Fit linear models with MLlib and return their predictions as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal L2 regularization to keep the solution unique when features are collinear.
_REG_PARAM = 1e-5


def fit_linear_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Return the least-squares prediction of ``label``, or ``fallback`` if ``train_df`` is empty."""
    estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
    return (
        fallback
        if train_df.isEmpty()
        else _fit_linear_predictor(estimator, train_df, feature_cols, label)
    )


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Return the predicted probability that ``label`` is true, or ``fallback`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return fallback
    return 1 / (
        1
        + F.exp(
            -_fit_linear_predictor(
                LogisticRegression(regParam=_REG_PARAM), train_df, feature_cols, label
            )
        )
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
) -> Column:
    feature_vector = array_to_vector(F.array(*feature_cols))
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"), label.cast("double").alias("label")
        )
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))

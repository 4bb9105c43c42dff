"""Additive models with one learned effect per factor, fitted with MLlib on weighted cells.

Trips with the same factor levels are aggregated into one cell, so the training set size is bounded
by factor cardinality rather than trip count. A fitted model is returned as a plain column
expression: scoring needs no feature vectors, Python UDFs or joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    when,
)

from faremill.functions.numbers import doubles
from faremill.sources.scratch import materialize_with_metric

# Ridge penalty, measured in trips: effects of levels with fewer trips than this shrink toward 0.
PRIOR_TRIPS = 5.0


@dataclass(frozen=True)
class Factor:
    """A categorical feature. ``level`` ranges from 0 to ``size - 1`` and is never null."""

    level: Column
    size: int


def indexed(value: Column, size: int) -> Factor:
    """Build a factor from a small integer, clipped to ``size`` levels, plus one level for null."""
    clipped = least(greatest(value, lit(0)), lit(size - 1))
    return Factor(when(value.isNull(), size).otherwise(clipped).cast("int"), size + 1)


def log_binned_factor(column: str, low: float, high: float, ratio: float) -> Factor:
    """Bin a positive column on a log scale with base ``ratio``. The outer bins are open-ended."""
    num_bins = math.ceil(math.log(high / low, ratio))
    return indexed(log(col(column) / low) / math.log(ratio), num_bins)


def hashed_factor(columns: Sequence[str], size: int) -> Factor:
    """Hash the columns into ``size`` buckets, so unseen and null values need no dictionary."""
    hash_inputs = [part for name in columns for part in (col(name), isnull(name))]
    return Factor(pmod(F.hash(*hash_inputs), lit(size)), size)


def fit_ridge(df: DataFrame, factors: Sequence[Factor], label: Column) -> Column:
    """Fit a ridge regression and return its prediction expression (null if ``df`` is empty)."""
    cells = df.groupBy(_level_columns(factors)).agg(
        count("*").alias("weight"), avg(label).alias("label")
    )
    return _fit(cells, factors, LinearRegression(solver="normal"))


def fit_logistic(df: DataFrame, factors: Sequence[Factor], label: Column) -> Column:
    """Fit a logistic regression and return its probability expression (null if ``df`` is empty)."""
    grouped = df.groupBy(*_level_columns(factors), label.cast("double").alias("label"))
    cells = grouped.agg(count("*").alias("weight"))
    log_odds = _fit(cells, factors, LogisticRegression(family="binomial", tol=1e-5))
    return 1 / (1 + exp(-log_odds))


def _level_columns(factors: Sequence[Factor]) -> list[Column]:
    # Putting the cardinality in the metadata saves the encoder a pass over the data.
    return [
        factor.level.alias(
            f"level_{index}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": factor.size}},
        )
        for index, factor in enumerate(factors)
    ]


def _fit(cells: DataFrame, factors: Sequence[Factor], estimator: Estimator) -> Column:
    cells, trip_count = materialize_with_metric(cells, F.sum("weight"))
    if not trip_count:
        return lit(None).cast("double")
    level_cols = cells.columns[: len(factors)]
    vector_cols = [f"{name}_vector" for name in level_cols]
    estimator.setParams(
        weightCol="weight", regParam=PRIOR_TRIPS / trip_count, standardization=False
    )
    stages = [
        OneHotEncoder(inputCols=level_cols, outputCols=vector_cols, dropLast=False),
        VectorAssembler(inputCols=vector_cols, outputCol="features"),
        estimator,
    ]
    model = Pipeline(stages=stages).fit(cells).stages[-1]

    coefficients = model.coefficients.toArray()
    linear_predictor = lit(model.intercept)
    for factor in factors:
        effects = coefficients[: factor.size]
        coefficients = coefficients[factor.size :]
        linear_predictor += expr(doubles(effects))[factor.level]
    return linear_predictor

"""Clustering, classification and regression models used to measure sensitivity to noise."""

import warnings
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import finite
from tablegap.plans.staging import row_count, collect_scalar, stage

_RESTARTS = 8
_MISSING_SENTINEL = 1e300


def features(expressions: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(f"cast(array({', '.join(expressions)}) AS array<double>)")
    ).alias("features")


def cluster(
    df: DataFrame, columns: Sequence[str], k: int, unexplained: float
) -> DataFrame:
    """Add `cluster_label` by running k-means on the standardised `columns`, imputing missing values with 0.

    Restarts with a new seed until the fraction of unexplained variance is at most `unexplained`.
    If no restart meets that threshold, warns and uses the lowest-cost model.
    """
    moments = df.selectExpr(
        *[f"array(avg({finite(c)}), stddev_pop({finite(c)}))" for c in columns]
    ).first()
    scaled_exprs = [
        f"coalesce(({finite(name)} - {mean!r}D) / {stddev!r}D, 0)" if stddev else "0"
        for name, (mean, stddev) in zip(columns, moments)
    ]
    total_sum_squares = collect_scalar(
        df, f"sum({' + '.join(f'pow({expr}, 2)' for expr in scaled_exprs)})"
    )
    if not total_sum_squares:
        return df.withColumn("cluster_label", F.lit(0))
    features_df = stage(df.select("*", features(scaled_exprs)))
    models = []
    for seed in range(_RESTARTS):
        models.append(
            KMeans(k=k, seed=seed, tol=0.02, predictionCol="cluster_label").fit(
                features_df
            )
        )
        if models[-1].summary.trainingCost <= unexplained * total_sum_squares:
            break
    else:
        warnings.warn(
            f"No start of k-means explained {1 - unexplained:.0%} of the variance.",
            stacklevel=2,
        )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def fit_classifier(
    df: DataFrame, inputs: Sequence[str], target: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Fit a decision tree on numeric SQL `inputs` and return a function that adds a named prediction column.

    Each input is included twice, with missing values replaced by a very low and a very high sentinel,
    so that a split can route them to either branch.
    """
    feature_vector = features(
        [
            f"coalesce({finite(expr)}, {sentinel!r}D)"
            for expr in inputs
            for sentinel in (-_MISSING_SENTINEL, _MISSING_SENTINEL)
        ]
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.col(target).cast("double").alias("label", metadata=label_metadata)
    train_df = stage(df.filter(F.isnotnull(target)).select(feature_vector, label))
    if not row_count(train_df):
        return lambda input_df, output_col: input_df.withColumn(
            output_col, F.lit(False)
        )
    model = DecisionTreeClassifier(maxDepth=6, maxBins=256, seed=0).fit(train_df)

    def predict(input_df: DataFrame, output_col: str) -> DataFrame:
        predictions = model.transform(input_df.select("*", feature_vector))
        return predictions.select(
            *input_df.columns, F.col("prediction").cast("boolean").alias(output_col)
        )

    return predict


class LinearFit(NamedTuple):
    rows_used: int
    intercept: float
    slopes: list[float]
    predictions: DataFrame


def fit_linear(df: DataFrame, inputs: Sequence[str], target: str) -> LinearFit:
    """Fit ordinary least squares on the rows with no missing values and add a `prediction` to them.

    Covariances are computed in a single pass. Unlike an iterative solver, this is exact for collinear inputs.
    """
    columns = [*inputs, target]
    valid_df = df.filter(
        " AND ".join(f"{finite(name)} IS NOT NULL" for name in columns)
    )
    count, means, covariances = valid_df.selectExpr(
        "count(1)",
        f"array({', '.join(f'coalesce(avg({name}), 0)' for name in columns)})",
        f"array({', '.join(f'coalesce(covar_pop({x}, {y}), 0)' for x in inputs for y in columns)})",
    ).first()
    cov_matrix = np.reshape(covariances, (len(inputs), len(columns)))
    stddevs = np.sqrt(np.where(cov_matrix.diagonal() > 0, cov_matrix.diagonal(), 1))
    correlations = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.lstsq(correlations, cov_matrix[:, -1] / stddevs, rcond=1e-12)[0]
        / stddevs
    ).tolist()
    intercept = float(means[-1] - np.dot(slopes, means[:-1]))
    prediction = sum(
        (F.col(name) * slope for name, slope in zip(inputs, slopes)), F.lit(intercept)
    )
    return LinearFit(
        count, intercept, slopes, valid_df.withColumn("prediction", prediction)
    )

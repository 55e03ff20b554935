"""A row distance learned from manually labelled pairs."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from tablegap.functions.distances import finite
from tablegap.models.analyses import features
from tablegap.operators.row_pairs import SUFFIXES, value_distance
from tablegap.plans.staging import collect_scalar, stage


def _build_comparison_features(column: str, data_type: DataType) -> list[str]:
    """Build SQL features comparing a pair on `column`: a mismatch flag, a null flag and a type-specific distance."""
    left, right = (column + suffix for suffix in SUFFIXES)
    feature_exprs = [
        f"int(NOT ({left} <=> {right}))",
        f"int({left} IS NULL OR {right} IS NULL)",
    ]
    if isinstance(data_type, StringType):
        left, right = (f"lower(trim({name}))" for name in (left, right))
        feature_exprs.append(
            f"try_divide(levenshtein({left}, {right}), greatest(length({left}), length({right})))"
        )
    elif isinstance(data_type, DateType):
        feature_exprs.append(f"log1p(abs(datediff({left}, {right})))")
    elif isinstance(data_type, NumericType):
        left, right = finite(left), finite(right)
        feature_exprs.append(
            f"try_divide(abs({left} / 2 - {right} / 2), greatest(abs({left}), abs({right})))"
        )
    return [f"coalesce({expr}, 0)" for expr in feature_exprs]


def fit_pair_distance(
    pairs: DataFrame, columns: Sequence[str], label_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on `pairs` (see `attach_rows`) to predict the match flag `label_col`.

    Returns a function that adds `distance`, the probability of a non-match, to any such pairs.
    Unlabelled pairs are skipped in training. If either class has no examples, falls back to the
    fraction of columns that differ.
    """
    feature_exprs = [
        expr
        for name in columns
        for expr in _build_comparison_features(
            name, pairs.schema[name + SUFFIXES[0]].dataType
        )
    ]
    labelled = pairs.filter(F.isnotnull(label_col)).select(
        features(feature_exprs), F.col(label_col).cast("double").alias("label")
    )
    train_df = stage(labelled)
    if not collect_scalar(train_df, "min(label) < max(label)"):
        return lambda df: value_distance(df, *columns)
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
    weighted_terms = (
        F.expr(expr) * weight
        for expr, weight in zip(feature_exprs, model.coefficients.toArray().tolist())
    )
    log_odds = sum(weighted_terms, F.lit(model.intercept))
    return lambda df: df.withColumn("distance", 1 / (1 + F.exp(log_odds)))

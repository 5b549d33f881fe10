"""Linear and logistic models, fitted by MLlib and applied as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of centred features. Null features are imputed with their training mean."""

    label_mean: float
    intercept: float
    means: dict[str, float]
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the predicted value, or the log-odds for a logistic model."""
        terms = (
            _centre_feature(name, self.means[name]) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class for a logistic model."""
        return 1 / (1 + F.exp(-self.score()))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a ridge regression with a small penalty. Predicts the label mean if no feature is usable, or 0 if empty."""
    _, label_mean, feature_means = _summarize(
        train_df, feature_cols, label_col, default_mean=0.0
    )
    if not feature_means:
        return LinearModel(label_mean, label_mean, {}, {})
    return _fit(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        train_df,
        label_col,
        label_mean,
        feature_means,
    )


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression on a boolean label. With no training data, the model predicts a probability of 0.5."""
    count, positive_rate, feature_means = _summarize(
        train_df, feature_cols, label_col, default_mean=0.5
    )
    if not feature_means:
        return LinearModel(
            positive_rate,
            math.log((positive_rate * count + 1) / ((1 - positive_rate) * count + 1)),
            {},
            {},
        )
    return _fit(
        LogisticRegression(regParam=RIDGE_PENALTY),
        train_df,
        label_col,
        positive_rate,
        feature_means,
    )


def _settled(value: float) -> float:
    """Round to six significant digits so that floating-point noise from task order does not change the model."""
    return float(f"{value:.6g}")


def _centre_feature(name: str, mean: float) -> Column:
    return F.expr(f"coalesce(double(`{name}`) - double('{mean!r}'), 0)")


def _summarize(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    default_mean: float,
) -> tuple[int, float, dict[str, float]]:
    """Return the row count, the label mean and the means of non-constant features (none if the label is constant)."""
    mean_exprs = (
        f"IF(min(`{name}`) < max(`{name}`) AND min(`{label_col}`) < max(`{label_col}`), avg(double(`{name}`)), NULL)"
        for name in feature_cols
    )
    count, label_mean, *means = train_df.selectExpr(
        "count(*)", f"avg(double(`{label_col}`))", *mean_exprs
    ).first()
    feature_means = {
        name: _settled(mean)
        for name, mean in zip(feature_cols, means)
        if mean is not None
    }
    return count, _settled(label_mean) if count else default_mean, feature_means


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    label_col: str,
    label_mean: float,
    feature_means: dict[str, float],
) -> LinearModel:
    feature_vector = array_to_vector(
        F.array(*(_centre_feature(name, mean) for name, mean in feature_means.items()))
    )
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"), F.expr(f"double(`{label_col}`) AS label")
        )
    )
    weights = dict(zip(feature_means, map(_settled, model.coefficients)))
    return LinearModel(label_mean, _settled(model.intercept), feature_means, weights)

"""Small linear models over named feature columns."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, lit

# Just enough regularisation to give a solution when features are constant or the classes are separable.
_REG_PARAM = 1e-3


def _fit(estimator: Estimator, examples: DataFrame, features: Sequence[str]) -> Column:
    """Fit the estimator and return its linear predictor as a column expression, so scoring needs no vectors."""
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            examples
        )
    )
    weighted_features = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, features, strict=True)
    )
    return sum(weighted_features, lit(model.intercept))


def _prepare_labelled_examples(
    examples: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, Row]:
    """Return the examples with a non-null label, cast to double, and the label's minimum and maximum."""
    labelled = examples.filter(isnotnull(label)).select(
        *features, col(label).cast("double").alias("label")
    )
    return labelled, labelled.agg(F.min("label"), F.max("label")).first()


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a linear regression in one pass and return the predicted ``label``, or 0 if there are no examples."""
    labelled, (min_label, max_label) = _prepare_labelled_examples(
        examples, features, label
    )
    if min_label == max_label:
        return lit(min_label or 0.0)
    return _fit(
        LinearRegression(solver="normal", regParam=_REG_PARAM), labelled, features
    )


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true, or 0.5 if there are no examples."""
    labelled, (min_label, max_label) = _prepare_labelled_examples(
        examples, features, label
    )
    if min_label == max_label:
        return lit(0.5 if min_label is None else min_label)
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, maxIter=8, tol=1e-2
    )
    return 1 / (1 + exp(-_fit(estimator, labelled, features)))

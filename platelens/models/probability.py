"""A calibrated binary classifier that handles small training sets."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platelens.plans.staging import materialize


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    The solver uses iteratively reweighted least squares (IRLS), which needs only a few passes. The
    L2 penalty has the weight of one example, so it stabilizes small datasets and barely affects
    large ones. If either class is missing, return the Laplace-smoothed positive rate.
    """
    values = [feature.cast("double") for feature in features]
    vectors = array_to_vector(F.array(*values)).alias("features")
    training = materialize(
        examples.select(vectors, label.cast("double").alias("label"))
    )
    num_rows, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1 / num_rows, tol=1e-2
    )
    model = estimator.fit(training)
    terms = (
        value * weight for value, weight in zip(values, model.coefficients.tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

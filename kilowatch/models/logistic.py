"""Logistic regression from named feature columns to a probability column."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.workspace import materialize

_DECIMALS = 6


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as an expression over the features.

    If either class is missing from the training data, return the Laplace-smoothed base rate instead.
    """
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in feature_cols])
    )
    training = materialize(
        examples.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    total, positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(training)
    terms = [
        F.col(name).cast("double") * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    # Round for reproducibility: the last digits depend on task completion order.
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), _DECIMALS)

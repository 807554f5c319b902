"""Linear models, fitted with Spark ML and returned as column expressions so that scoring is plain arithmetic.

Features are column expressions, evaluated against both the training rows and the rows to score.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.columns import sum_or_zero
from ranktide.plans.scratch import MaterializedTable, keep, scratch_scope

# Fitting raises an error if it has not converged after this many iterations.
MAX_ITERATIONS = 1000


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of vertices held out for model evaluation."""
    return F.col("id") % 5 == 0


def _weighted_examples(
    rows: DataFrame, features: Sequence[Column], label: Column
) -> MaterializedTable:
    """Materialize the distinct ``(features, label)`` rows, with their occurrence count as ``weight``."""
    feature_names = [f"feature_{i}" for i in range(len(features))]
    examples = rows.select(
        *(column.cast("double") for column in (*features, label))
    ).toDF(*feature_names, "label")
    example_counts = examples.groupBy(*feature_names, "label").agg(
        F.count("*").alias("weight")
    )
    return keep(
        example_counts.select(
            array_to_vector(F.array(*feature_names)).alias("features"),
            "label",
            "weight",
        ),
        examples=sum_or_zero("weight"),
        label_sum=sum_or_zero(F.col("weight") * F.col("label")),
    )


def _weighted_sum(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        F.lit(model.intercept),
    )


def fit_logistic_regression(
    rows: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the fitted probability that ``label`` is true, or a constant if either class has no examples."""
    with scratch_scope(rows.sparkSession):
        examples = _weighted_examples(rows, features, label)
        positive_count = examples.totals["label_sum"]
        total_count = examples.totals["examples"]
        if positive_count in (0, total_count):
            return F.lit((positive_count + 1) / (total_count + 2))
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.002, maxIter=MAX_ITERATIONS, tol=1e-4
        )
        model = estimator.fit(examples.frame)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The logistic regression has not converged after {MAX_ITERATIONS} iterations"
        )
    return 1 / (1 + F.exp(-_weighted_sum(model, features)))


def fit_linear_regression(
    rows: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the least-squares prediction of ``label``. Requires at least one row."""
    with scratch_scope(rows.sparkSession):
        examples = _weighted_examples(rows, features, label)
        model = LinearRegression(
            weightCol="weight", regParam=1e-4, solver="normal"
        ).fit(examples.frame)
    return _weighted_sum(model, features)

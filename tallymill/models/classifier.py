"""A calibrated binary classifier and its evaluation metrics."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.measures import ratio
from tallymill.runtime.scratch import materialize

# Feature hashing keeps the model size fixed for any number of reps or industries, and handles nulls and unseen values.
_HASHED_FEATURES = 2**14
# The prior on the weights has a standard deviation of 1 / sqrt(4), so a rep with three deals stays near the average.
_PRIOR_PRECISION = 4.0
_SCORE_DIGITS = 4


def fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression on the boolean ``label`` of ``train_df`` and add a ``score`` to ``scoring_df``.

    String and boolean features are treated as categorical; numeric features should be scaled to a magnitude near 1.
    Unless the training data contains both classes, no model is fitted and every row gets the smoothed base rate.

    Duplicate examples are aggregated into one weighted row. This yields the same model, and with discretized numeric
    features the cost per iteration stops growing with the data.
    """
    n_examples, n_positives = train_df.selectExpr("count(*)", "count_if(label)").first()
    if n_positives in (0, n_examples):
        return scoring_df.withColumn(
            "score", F.lit((n_positives + 1) / (n_examples + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / n_examples,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    weighted_df = materialize(
        train_df.groupBy(
            *features, F.col("label").cast("double").alias("label")
        ).count()
    )
    model = estimator.fit(hasher.transform(weighted_df))
    return hasher.transform(scoring_df).select(
        *scoring_df.columns, _probability_expr(model).alias("score")
    )


def _probability_expr(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a column expression over the sparse vector ``features``.

    ``model.transform`` would serialize the training summary, including its session, to every task. That fails
    in any session that has used an ``Observation``.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt("features")
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda index, value: weights[index] * value
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(
                terms, F.lit(model.intercept), lambda margin, term: margin + term
            )
        )
    )


def quality(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row of metrics comparing ``score`` with ``label`` on the test set, plus the training base rate.

    ROC AUC is computed from a histogram of scores, whose size is bounded regardless of the row count.
    """
    histogram = test_df.groupBy(F.round("score", _SCORE_DIGITS).alias("bin")).agg(
        *alias_columns(
            positives="count_if(label)",
            negatives="count_if(NOT label)",
            expected="sum(score)",
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    test_metrics = histogram.withColumn("beaten", negatives_below).agg(
        *alias_columns(
            test_rows="nvl(sum(positives + negatives), 0)",
            test_rate=ratio("sum(positives)", "sum(positives + negatives)"),
            test_mean_probability=ratio("sum(expected)", "sum(positives + negatives)"),
            test_auc=ratio(
                "sum(positives * beaten)", "double(sum(positives)) * sum(negatives)"
            ),
        )
    )
    return test_metrics.select(
        train_df.selectExpr("count(*)").scalar().alias("training_rows"),
        train_df.selectExpr("avg(int(label))").scalar().alias("training_rate"),
        "*",
    )

"""Train models on historical data, evaluate them on an out-of-time test set, and score current records."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models import classifier, features
from tallymill.periods import first_day, shift_month
from tallymill.plans.books import Books
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.settings import AS_OF, CLOSE_MONTH
from tallymill.sinks.outputs import OutputFolder

log = logging.getLogger(__name__)

START_OF_YEAR = date(AS_OF.year, 1, 1)


def _publish_scores(
    snapshot_store: OutputFolder,
    train_df: DataFrame,
    scored_df: DataFrame,
    label: str,
    score: str,
) -> DataFrame:
    """Publish the scores under the given column names, along with evaluation metrics for the labeled rows."""
    with snapshot_store.publish() as snapshot:
        snapshot.write(
            scores=scored_df.withColumnsRenamed({"label": label, "score": score})
        )
        test_df = (
            snapshot.read("scores")
            .selectExpr(f"{label} AS label", f"{score} AS score")
            .filter("label IS NOT NULL")
        )
        snapshot.write(quality=classifier.quality(train_df, test_df))
    log.info("quality of %s: %s", score, snapshot.read("quality").first().asDict())
    return snapshot.read("scores")


@scratch_scope()
def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    test_from: date = START_OF_YEAR,
) -> DataFrame:
    """Predict each deal's win probability, as a check on the probabilities that reps enter manually.

    Trains on deals closed before ``test_from``. Scores the deals closed since then (the test set) and all
    open deals.
    """
    examples = materialize(
        features.build_deal_examples(Books(spark, data_dir).deals(), test_from)
    )
    train_df = examples.filter("split = 'train'")
    scored_df = classifier.fit_and_score(
        train_df, examples.filter("split <> 'train'"), features.DEAL_FEATURES
    )
    scores = scored_df.select("deal_id", "split", "label", "score")
    return _publish_scores(
        OutputFolder(spark, output),
        train_df,
        scores,
        label="label",
        score="win_probability",
    )


@scratch_scope()
def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    horizon: int = 3,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Predict which paying customers will have churned ``horizon`` months later, to show the ARR at risk.

    Scores the customers in ``month`` and, as a test set, those in the latest month whose labels are known by then.
    To prevent leakage, neither training features nor training labels use data from after that test month.
    """
    books = Books(spark, data_dir, policy)
    scoring_month = first_day(month)
    test_month = shift_month(scoring_month, -horizon)
    history = features.build_churn_examples(
        books.recurring_arr(),
        books.table("erp_transactions"),
        books.segments(),
        horizon,
    )
    examples = materialize(history)
    month_col = F.col("month")
    train_df = examples.filter(month_col <= shift_month(test_month, -horizon))
    scored_df = classifier.fit_and_score(
        train_df,
        examples.filter(month_col.isin(test_month, scoring_month)),
        features.CHURN_FEATURES,
    )
    test_label = F.when(month_col == test_month, F.col("label")).alias("label")
    scores = scored_df.select("customer_id", "month", "arr", test_label, "score")
    return _publish_scores(
        OutputFolder(spark, output),
        train_df,
        scores,
        label="churned",
        score="churn_probability",
    )

"""Model that predicts the probability of a payment being declined.

The model is a logistic regression on the payment's category and per-currency amount bucket.
Status and message are never used as features. Null and unseen values contribute nothing beyond the
base rate, so every payment gets a score.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.folders import Folder
from swipelake.functions.payments import (
    APPROVED,
    DECLINED,
    has_positive_amount,
    is_declined,
)
from swipelake.operators.messages import parse_valid_payments
from swipelake.operators.versions import get_current_payments
from swipelake.schemas import POSITION_COLUMNS
from swipelake.sinks.numbered import VERSION, NumberedFolders
from swipelake.sinks.tables import save_table
from swipelake.sources.tables import read_table, stream_table
from swipelake.streaming.queries import run_into_layer
from swipelake.workspace import job_folder, materialize

log = logging.getLogger(__name__)

INPUT_COLUMNS = ("category", "currency", "amount")

_FEATURES = ["category", "amount_band"]
_HASH_BUCKETS = 1 << 14

# Precision of the Gaussian prior (L2 penalty) on each weight. It regularizes rare values and weakens as data grows.
_PRIOR_PRECISION = 4.0


def _with_amount_band(payments: DataFrame) -> DataFrame:
    """Add `amount_band`, bucketing on a natural log scale because both tiny and huge amounts are suspicious."""
    band = F.when(
        has_positive_amount(),
        F.concat_ws(" ", F.upper("currency"), F.floor(F.log("amount"))),
    )
    return payments.withColumn("amount_band", band)


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
    ).transform(df)


def train(
    payments: DataFrame, tolerance: float = 1e-5, max_iterations: int = 500
) -> LogisticRegressionModel:
    """Train the model on approved and declined payments.

    Payments with identical features and label are aggregated into one weighted example, so the history
    is scanned once and the training set barely grows with it. Training stops when the loss changes by
    less than `tolerance`. A warning is logged if it does not converge within `max_iterations`.
    """
    labeled = _with_amount_band(
        payments.filter(F.col("status").isin(APPROVED, DECLINED))
    )
    examples = labeled.groupBy(
        *_FEATURES, is_declined().cast("bigint").alias("label")
    ).count()
    # Add-one smoothing: add one example per label so the fit is defined even if a label never occurs.
    smoothing = (
        payments.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("count", F.lit(1))
    )
    examples = materialize(examples.unionByName(smoothing, allowMissingColumns=True))
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / examples.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=max_iterations,
        tol=tolerance,
    )
    model = estimator.fit(_hash_features(examples))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "the decline model has not converged after %d passes", max_iterations
        )
    return model


def with_score(payments: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `score`, the predicted decline probability, to a batch or streaming DataFrame."""
    scored = model.transform(_hash_features(_with_amount_band(payments)))
    return scored.select(
        *payments.columns, vector_to_array("probability")[1].alias("score")
    )


def save_model(model: LogisticRegressionModel, folder: Folder) -> None:
    """Save the model as a new version in `folder`."""
    NumberedFolders(folder, VERSION).write_next(model.save)


def load_model(folder: Folder) -> LogisticRegressionModel | None:
    """Load the latest model version from `folder`, or return None if there is none."""
    versions = NumberedFolders(folder, VERSION)
    version_numbers = versions.numbers()
    return (
        LogisticRegressionModel.load(versions[version_numbers[-1]].path)
        if version_numbers
        else None
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Evaluate `score` against `declined` and return one row of metrics, including ROC AUC and Brier score."""
    declines = F.col("declines")
    approvals = F.col("approvals")
    score = F.col("score")
    bins = scored.groupBy(F.round(score, 5).alias("score")).agg(
        F.count_if("declined").alias("declines"),
        F.count_if(~F.col("declined")).alias("approvals"),
    )
    # Rounding limits the unpartitioned window to 100,001 rows. Tied decline/approval pairs count as half.
    bins = bins.withColumn(
        "outranked", F.sum(approvals).over(Window.orderBy(score)) - approvals / 2
    )
    payment_count = F.sum(declines + approvals)
    outranked_per_decline = F.try_divide(
        F.sum(declines * F.col("outranked")), F.sum(declines)
    )
    return bins.agg(
        payment_count.alias("payments"),
        (F.sum(declines) / payment_count).alias("decline_rate"),
        F.try_divide(outranked_per_decline, F.sum(approvals)).alias("auc"),
        (
            F.sum(declines * (1 - score) ** 2 + approvals * score**2) / payment_count
        ).alias("brier_score"),
    )


def decline_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the first 75% of the history's time range and score the payments in the remaining 25%.

    Saves the model, the scores and the metrics from `evaluate_predictions`.
    """
    root = job_folder(spark, output)
    silver = read_table(spark, data_dir, "silver_history")
    arrival_us = F.unix_micros("kafka_ts")
    is_training = (
        4 * arrival_us < silver.agg(F.min(arrival_us) + 3 * F.max(arrival_us)).scalar()
    )
    labeled = get_current_payments(silver, *INPUT_COLUMNS, "status", "kafka_ts").filter(
        F.col("status").isin(APPROVED, DECLINED)
    )
    payments = materialize(labeled.withColumn("earlier", is_training).drop("kafka_ts"))

    model = train(payments.filter("earlier"))
    save_model(model, root / "model")
    holdout = with_score(payments.filter(~F.col("earlier")), model)
    scores = save_table(
        holdout.select("txn_id", is_declined().alias("declined"), "score"),
        root / "scores",
    )
    log.info(
        "decline model on later payments: %s",
        save_table(evaluate_predictions(scores), root / "quality").first().asDict(),
    )
    return scores


def stream_decline_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score streaming payments with the saved decline model, training one first if none exists."""
    root = job_folder(spark, output)
    model = load_model(root / "model")
    if model is None:
        save_model(train(read_table(spark, data_dir, "silver_history")), root / "model")
        model = load_model(root / "model")
    payments = parse_valid_payments(
        stream_table(spark, data_dir, "topic_records"), *INPUT_COLUMNS, "status"
    )
    return run_into_layer(
        with_score(payments, model).select(
            *POSITION_COLUMNS, "txn_id", "status", "score"
        ),
        root,
        "scores",
    )

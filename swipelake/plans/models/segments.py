"""Cluster cards into segments by usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null, decline_rate
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize


def card_usage(silver: DataFrame) -> DataFrame:
    """Return the transaction count, distinct merchant and country counts, and decline rate per card."""
    by_card = silver.filter(all_not_null("card_id")).groupBy("card_id")
    return by_card.agg(
        F.count("*").alias("txn_count"),
        F.count_distinct("merchant").alias("merchants"),
        F.count_distinct("country").alias("countries"),
        decline_rate().alias("decline_rate"),
    )


def segment_cards(silver: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return `card_usage` with each card's k-means cluster as `segment`.

    Counts are log-transformed so that a single corporate card doesn't dominate the scale, and all features
    are standardized. Cards with identical features are aggregated into one weighted point for fitting.
    """
    cards = materialize(card_usage(silver))
    features = [
        F.log("txn_count"),
        F.log1p("merchants"),
        F.log1p("countries"),
        F.col("decline_rate"),
    ]
    feature_stats = cards.agg(
        *(F.struct(F.avg(feature), _stddev_or_null(feature)) for feature in features)
    ).first()
    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev
    ]
    if not standardized:
        return cards.withColumn("segment", F.lit(0))

    points = cards.withColumn("features", array_to_vector(F.array(*standardized)))
    estimator = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        weightCol="count",
        predictionCol="segment",
    )
    return (
        estimator.fit(points.groupBy("features").count())
        .transform(points)
        .drop("features")
    )


def _stddev_or_null(feature: Column) -> Column:
    """Return the standard deviation aggregate, or null for a constant column, where it is only rounding error."""
    return F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by volume, distinct merchants and countries, and decline rate."""
    return segment_cards(read_table(spark, data_dir, "silver_history"))

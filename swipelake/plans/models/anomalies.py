"""Unsupervised anomaly scoring of gold windows against per-card baselines.

A card's baseline is the mean and variance of two measures over its active minutes: log payment count
and log total amount. Baselines with little history are shrunk toward the global baseline, and cards
with no history fall back to the global baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null, is_finite
from swipelake.operators.windows import (
    CARD_MINUTE_WINDOWS,
    amount_measures,
    aggregate_by_window,
    to_gold,
)
from swipelake.sinks.tables import save_table
from swipelake.sources.tables import read_table, stream_table
from swipelake.streaming.queries import run_into_layer
from swipelake.workspace import job_folder, materialize_for_joins

UNUSUAL_SCORE = 4.0

# Weight of the global prior, expressed in minutes of a card's own history.
_PRIOR_MINUTES = 5

# Standard deviation floor in log space: even a card with zero variance is allowed to vary by about 25%.
_MIN_SPREAD = 0.25


def _measure_columns() -> dict[str, Column]:
    return {
        "count": F.log("txn_count"),
        "amount": F.when(is_finite("sum_amount"), F.log1p(F.abs("sum_amount"))),
    }


def compute_baselines(silver: DataFrame) -> DataFrame:
    """Compute a struct of `minutes` (non-null count), `mean` and `variance` for each card and measure."""
    card_minutes = aggregate_by_window(
        silver.filter(all_not_null("card_id")), CARD_MINUTE_WINDOWS, amount_measures()
    )
    return card_minutes.groupBy("card_id").agg(
        *(
            F.struct(
                F.count(value).alias("minutes"),
                F.avg(value).alias("mean"),
                F.var_pop(value).alias("variance"),
            ).alias(f"usual_{name}")
            for name, value in _measure_columns().items()
        )
    )


def score_windows(
    gold: DataFrame, baselines: DataFrame, threshold: float = UNUSUAL_SCORE
) -> DataFrame:
    """Score each window of a batch or streaming gold DataFrame against its card's baseline.

    `count_deviation` and `amount_deviation` are z-scores, and `anomaly_score` is their Euclidean norm. Negative
    count deviations are clipped to zero, but unusually low amounts still contribute, as they can signal card testing.
    """
    z_scores = {
        f"{name}_deviation": _z_score(value, f"usual_{name}", baselines)
        for name, value in _measure_columns().items()
    }
    score = F.hypot(
        F.greatest("count_deviation", F.lit(0.0)),
        F.coalesce("amount_deviation", F.lit(0.0)),
    )
    # Gold has one row per card and minute, so high-volume cards don't skew this join.
    return (
        gold.join(baselines, "card_id", "left")
        .withColumns(
            {"history_minutes": F.coalesce("usual_count.minutes", F.lit(0)), **z_scores}
        )
        .select(
            *gold.columns, "history_minutes", *z_scores, score.alias("anomaly_score")
        )
        .withColumn("unusual", F.col("anomaly_score") >= threshold)
    )


def _z_score(value: Column, baseline: str, baselines: DataFrame) -> Column:
    minutes, mean, variance = (
        F.coalesce(f"{baseline}.{name}", F.lit(0))
        for name in ("minutes", "mean", "variance")
    )
    pooled_moments = (
        F.try_divide(F.sum(minutes * moment), F.sum(minutes))
        for moment in (mean, variance + mean**2)
    )
    global_mean, global_mean_sq = (
        moment or 0.0 for moment in baselines.agg(*pooled_moments).first()
    )

    def shrink_to_prior(card_stat: Column, prior: float) -> Column:
        return (minutes * card_stat + _PRIOR_MINUTES * prior) / (
            minutes + _PRIOR_MINUTES
        )

    stddev = F.sqrt(
        F.greatest(
            shrink_to_prior(variance, global_mean_sq - global_mean**2),
            F.lit(_MIN_SPREAD**2),
        )
    )
    return (value - shrink_to_prior(mean, global_mean)) / stddev


def gold_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-card baselines from the history and score streaming gold windows as they close."""
    root = job_folder(spark, output)
    baselines = save_table(
        compute_baselines(read_table(spark, data_dir, "silver_history")),
        root / "baselines",
    )
    gold = to_gold(stream_table(spark, data_dir, "topic_records"))
    scores = score_windows(gold, materialize_for_joins(baselines, "card_id"))
    return run_into_layer(scores, root, "scores")

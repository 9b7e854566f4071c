"""Connected components and risk propagation on the card-user graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null, outcome_counts
from swipelake.operators.graph import with_component_totals
from swipelake.operators.joins import HotKeys, lookup_join
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize, materialize_if_large, self_cleaning

# Iterations in one query plan reuse the edge shuffles, but a longer plan is slower to optimize and to recover.
_STEPS_PER_PLAN = 5


def group_cards(silver: DataFrame) -> DataFrame:
    """Link cards by shared users and label each with its connected component's minimum ID, card count and user count."""
    pairs = materialize(
        silver.filter(all_not_null("card_id")).select("card_id", "user_id").distinct()
    )
    card_users = pairs.filter(all_not_null("user_id"))
    # Linking a user's cards to one anchor card gives the same components as linking every pair.
    anchors = materialize_if_large(
        card_users.groupBy("user_id").agg(F.min("card_id").alias("anchor"))
    )
    edges = lookup_join(card_users, anchors, ["user_id"]).select(
        F.col("card_id").alias("a"), F.col("anchor").alias("b")
    )
    # Attribute each user to their anchor card so they are counted exactly once in their component.
    cards = (
        pairs.select("card_id", F.lit(0).alias("users"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy("card_id")
        .agg(F.sum("users").alias("users"))
    )
    measures = (
        F.min("card_id").alias("group_id"),
        F.count("*").alias("group_cards"),
        F.sum("users").alias("group_users"),
    )
    return with_component_totals(cards, "card_id", edges, *measures).drop("users")


@self_cleaning
def spread_risk(
    silver: DataFrame, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Return each card's decline rate (`own_rate`) and its `risk_score` after propagation through shared users.

    Each iteration scores a user as the mean of their cards' scores, then scores a card as a weighted
    average of its own rate and its users' mean score. A card without users keeps its own rate.
    """
    pairs = materialize(
        silver.filter(all_not_null("card_id"))
        .groupBy("card_id", "user_id")
        .agg(*outcome_counts())
    )
    own_rate = (F.sum("declined_count") / F.sum("txn_count")).alias("own_rate")
    cards = materialize_if_large(pairs.groupBy("card_id").agg(own_rate))
    edges = pairs.filter(all_not_null("user_id")).select("card_id", "user_id")
    # Salt the edges of hot cards and users once, and reuse them for the joins in every iteration.
    hot_cards = HotKeys(edges, ["card_id"])
    hot_users = HotKeys(edges, ["user_id"])
    edges = lookup_join(edges, cards, ["card_id"])
    edges = materialize(
        hot_users.salted(hot_cards.salted(edges, "card_id_salt"), "user_id_salt")
    )

    def join_to_edges(scores: DataFrame, key: str) -> DataFrame:
        """Join card or user scores to their edges, replicating each score for every salt up to its key's maximum."""
        salt_column = f"{key}_salt"
        return edges.join(
            scores.withColumn(
                salt_column, F.explode(F.sequence(F.lit(0), salt_column))
            ),
            [key, salt_column],
        )

    def aggregate_scores(scored_edges: DataFrame, key: str, score: Column) -> DataFrame:
        return scored_edges.groupBy(key).agg(
            score.alias("score"), F.max(f"{key}_salt").alias(f"{key}_salt")
        )

    weighted_score = own_weight * F.max("own_rate") + (1 - own_weight) * F.avg("score")
    card_scores = aggregate_scores(edges, "card_id", F.max("own_rate"))
    for step in range(1, steps + 1):
        user_scores = aggregate_scores(
            join_to_edges(card_scores, "card_id"), "user_id", F.avg("score")
        )
        card_scores = aggregate_scores(
            join_to_edges(user_scores, "user_id"), "card_id", weighted_score
        )
        if step % _STEPS_PER_PLAN == 0:
            card_scores = materialize(card_scores)
    scored_cards = cards.join(card_scores, "card_id", "left")
    return scored_cards.select(
        "card_id", "own_rate", F.coalesce("score", "own_rate").alias("risk_score")
    )


def card_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards that are linked through shared users, to find households and fraud rings."""
    return group_cards(read_table(spark, data_dir, "silver_history"))


def decline_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card by its own decline rate and the rates of cards linked through shared users."""
    return spread_risk(read_table(spark, data_dir, "silver_history"))

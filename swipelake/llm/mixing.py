"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated up to the maximum number of epochs. A document's virtual
finish time is its queue's cumulative word count, including the document itself, divided by the source's target.
Queues are merged by finish time and truncated at the budget, so the source proportions hold in every
contiguous range of the mix, not just overall.

Only keys and sizes are sorted. Range partitioning handles skew by spreading a large source across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.llm.common.rows import fetch_rows, row_key, with_offsets
from swipelake.llm.common.tasks import repartition_if_small
from swipelake.operators.joins import null_safe_join, lookup_join
from swipelake.workspace import materialize, self_cleaning


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    Attributes:
        weights: DataFrame of `source` and `weight`. Null is a valid source, and weights of duplicate sources are
            summed. Sources without a positive weight are excluded.
        budget: word count of the mix, as a multiple of the corpus word count.
        max_epochs: maximum times a document can be sampled. Any resulting shortfall goes to other sources by weight.
        seed: random seed for shuffling the documents within each source.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of at least 0 and at least one epoch"
            )


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources, sorted by code point with null last."""
    sources = materialize(documents.select("source").distinct())
    ranked = with_offsets(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


@self_cleaning
def schedule(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute how many times each document appears in the mix, and at which positions.

    Returns one row per input row: `row_key`, `doc_id`, `source`, `size` in words, the source's `source_size`
    and `target`, and `positions`, the word offset of each copy in the mix.
    Each source falls short of its target by less than one document. Documents with no words are never sampled,
    duplicate rows are treated as separate documents, and null ids are allowed. Ties in finish time are broken by
    source, so the result is deterministic. Other columns are ignored, and empty input yields an empty schedule.
    """
    doc_sizes = materialize(
        repartition_if_small(documents).select(
            row_key(), "doc_id", "source", word_count().alias("size")
        )
    )
    source_stats = materialize(_compute_source_stats(doc_sizes, recipe.weights))
    budget, words_per_weight = _compute_budget_and_level(source_stats, recipe)
    target = F.least(
        words_per_weight * F.col("weight"), recipe.max_epochs * F.col("source_size")
    )

    # Concatenate the queues so that a single range-partitioned sort covers every source.
    queued = with_offsets(
        doc_sizes.withColumn("draw", F.xxhash64(F.lit(recipe.seed), "doc_id")),
        ["source", "draw", "row_key"],
        queued_before="size",
        row=F.lit(1),
    )
    queued = lookup_join(
        materialize(queued), source_stats.withColumn("target", target), ["source"]
    )

    cumulative_words = (
        F.col("epoch") * F.col("source_size")
        + F.col("queued_before")
        - F.col("source_start")
        + F.col("size")
    )
    group_cols = ["row", "row_key", "doc_id", "source", "size", "source_size", "target"]
    copies = queued.withColumn(
        "epoch", F.explode(F.lit(list(range(recipe.max_epochs))))
    )
    copies = copies.select(
        *group_cols, F.try_divide(cumulative_words, "target").alias("finish")
    )
    merged = with_offsets(copies, [F.asc_nulls_last("finish"), "row"], position="size")

    is_sampled = (
        F.col("finish").isNotNull()
        & (F.col("size") > 0)
        & (F.col("position") + F.col("size") <= budget)
    )
    positions = F.sort_array(F.collect_list(F.when(is_sampled, F.col("position"))))
    return merged.groupBy(*group_cols).agg(positions.alias("positions")).drop("row")


def mix_documents(
    documents: DataFrame, recipe: MixConfig, position: str | None = None
) -> DataFrame:
    """Return the documents sampled by `schedule`, unchanged, with one row per copy.

    If `position` is given, a column with that name is added. Sorting by it interleaves the sources evenly.
    """
    copies = schedule(documents, recipe).select(
        "row_key", F.explode("positions").alias("position")
    )
    sampled = fetch_rows(documents, copies)
    if position:
        sampled = sampled.withColumn(
            "row", F.col("row").withField(position, F.col("position"))
        )
    return sampled.select("row.*")


def _compute_source_stats(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each source's `weight`, `source_size` and `source_start` (total words in the preceding sources)."""
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_stats = materialize(
        null_safe_join(source_sizes, weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    return with_offsets(source_stats, ["source"], source_start="source_size")


def _compute_budget_and_level(
    source_stats: DataFrame, recipe: MixConfig
) -> tuple[float, float]:
    """Compute the word budget and the water-filling level: words per unit of weight for non-exhausted sources.

    Sources are exhausted in order of size / weight. Assuming that any prefix of them is exhausted gives a lower
    bound on the level, which is exact for the correct prefix. The level is therefore the maximum over all prefixes.
    """
    total_words, total_weight = (
        total or 0
        for total in source_stats.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    budget = recipe.budget * total_words
    prefix_sums = with_offsets(
        source_stats.filter(F.col("weight") > 0),
        [F.try_divide("source_size", "weight"), "source"],
        spent=recipe.max_epochs * F.col("source_size"),
        spent_weight="weight",
    )
    words_per_weight = F.try_divide(
        budget - F.col("spent"), total_weight - F.col("spent_weight")
    )
    return budget, prefix_sums.agg(F.max(words_per_weight)).first()[0] or 0.0

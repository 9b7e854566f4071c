"""Train a word-level masked language model on a full corpus and use it to score documents.

A document's pseudo-log-likelihood is the sum of each word's log-probability given its left and right context
(Salazar et al., "Masked language model scoring", ACL 2020). Words are split on ASCII whitespace and A-Z are
lowercased, so stray symbols lower a text's likelihood.

Training runs in stages using federated averaging (McMahan et al., AISTATS 2017). In each stage, every task trains
on its partition from the same starting weights, and the results are averaged, weighted by word count. Tasks output
only model weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.llm.common.arrays import lengths_to_offsets
from swipelake.llm.common.learning import Adam
from swipelake.llm.common.rows import assign_fold
from swipelake.llm.common.tasks import (
    Batches,
    annotate,
    sum_partition_arrays,
    sanitized_text,
)
from swipelake.llm.common.words import WHITESPACE_TABLE, Words, iter_chunks
from swipelake.llm.likelihood.network import NetworkShape, WindowNetwork
from swipelake.llm.likelihood.vocabulary import (
    BOUNDARY_SYMBOL,
    NUM_SUFFIX_BUCKETS,
    OOV_WORDS_TYPE,
    Vocabulary,
)
from swipelake.workspace import materialize

SMALL_NETWORK = NetworkShape(split=NUM_SUFFIX_BUCKETS, variants=32)

_BATCH_WORDS = 4096

_SCORES_SCHEMA = "n_tokens long, pseudo_log_likelihood double"


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model's vocabulary and network. Only the vocabulary tail, kept in Spark, grows with the corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and pseudo-log-likelihood of each text. Requires a vocabulary with no tail."""
        if self.vocabulary.tail is not None:
            raise ValueError(
                "some of this model's word counts are in a Spark table: use score_likelihood"
            )
        return self._score(Words(texts, WHITESPACE_TABLE))

    def score_by_head(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Like `score`, but score words outside the vocabulary head by their spelling and also return those words."""
        words = Words(texts, WHITESPACE_TABLE)
        return *self._score(words), self.vocabulary.unlisted(words)

    def _score(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        symbols, log_probabilities = self.vocabulary.look_up(words)
        for batch_slice, windows in self._batches(words, symbols):
            log_probabilities[batch_slice] += self.network.log_probabilities(
                windows, symbols[batch_slice]
            )
        return words.counts, np.bincount(
            words.owners(), log_probabilities, len(words.counts)
        )

    def learn(self, batches: Batches, rate: float) -> np.ndarray:
        """Train a copy of the network on one partition. Return its weights times the word count, followed by that count."""
        network = replace(self.network, weights=self.network.weights.copy())
        optimizer = Adam(network.weights, rate)
        num_words = 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words = Words(batch["text"][chunk], WHITESPACE_TABLE)
                symbols, _ = self.vocabulary.look_up(words)
                for batch_slice, windows in self._batches(words, symbols):
                    optimizer.step(network.gradient(windows, symbols[batch_slice]))
                num_words += len(symbols)
        return np.append(network.weights, 1.0) * num_words

    def _batches(
        self, words: Words, symbols: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Assign words to mini-batches round-robin, yielding each batch's word slice and context windows."""
        radius = self.network.shape.radius
        positions = np.arange(len(symbols)) + radius * (words.owners() + 1)
        padded = np.full(
            len(symbols) + radius * (len(words.counts) + 1), BOUNDARY_SYMBOL
        )
        padded[positions] = symbols
        context_offsets = np.r_[-radius:0, 1 : radius + 1]
        num_batches = -(-len(symbols) // _BATCH_WORDS)
        for batch_index in range(num_batches):
            batch_slice = slice(batch_index, None, num_batches)
            yield batch_slice, padded[
                context_offsets[:, None] + positions[batch_slice]
            ].T


def train_masked_model(
    documents: DataFrame,
    shape: NetworkShape = SMALL_NETWORK,
    max_words: int = 1 << 18,
    stages: Sequence[int] = (1, 3, 12),
    epochs: int = 1,
    rate: float = 0.02,
) -> MaskedModel:
    """Train on every word of every text. Rows are not deduplicated, and empty input returns an untrained model.

    Args:
        max_words: the maximum number of word counts to broadcast. The rest are joined, so scores are unaffected.
        stages: the relative share of documents in each weight-averaging round. Short stages come first, when
            weights still tend to diverge across tasks. The learning `rate` decays after each stage.
    """
    if shape.symbols <= BOUNDARY_SYMBOL:
        raise ValueError(f"the network needs more than {BOUNDARY_SYMBOL} symbols")
    if shape.variants > 1 and shape.split != NUM_SUFFIX_BUCKETS:
        raise ValueError(
            f"the symbols with variants must be the {NUM_SUFFIX_BUCKETS} endings"
        )
    vocabulary = Vocabulary.counted_over(
        documents, shape.symbols, max_words, shape.variants
    )
    model = MaskedModel(
        vocabulary.head(), WindowNetwork.untrained(shape, vocabulary.symbol_counts)
    )
    for stage_index, (start_fold, end_fold) in enumerate(
        list(pairwise(lengths_to_offsets(stages).tolist())) * epochs
    ):
        stage_df = documents.filter(
            assign_fold(sum(stages)).between(start_fold, end_fold - 1)
        ).select(sanitized_text())
        totals = sum_partition_arrays(
            stage_df,
            partial(model.learn, rate=rate / (1 + stage_index)),
            len(model.network.weights) + 1,
            np.float64,
        )
        if totals[-1]:
            model = replace(
                model,
                network=WindowNetwork(
                    shape, (totals[:-1] / totals[-1]).astype(np.float32)
                ),
            )
    return replace(model, vocabulary=vocabulary)


def score_likelihood(
    documents: DataFrame, model: MaskedModel, keep_text: bool = True
) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` (higher for less likely texts).

    Texts are never truncated. Texts that are null or have no words get 0, 0 and null. Every row is scored,
    including duplicates, and existing columns with the same names are replaced. If the vocabulary has a tail,
    the rows are materialized and shuffled once, which is much cheaper with `keep_text=False`.
    """
    drop_cols = [] if keep_text else ["text"]
    if model.vocabulary.tail is None:
        scored_df = annotate(documents, model.score, _SCORES_SCHEMA).drop(*drop_cols)
    else:
        scored_df = _score_with_tail(documents, model, drop_cols)
    return scored_df.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def _score_with_tail(
    documents: DataFrame, model: MaskedModel, drop_cols: Sequence[str]
) -> DataFrame:
    head_model = replace(model, vocabulary=model.vocabulary.head())
    # Temporarily alias input columns by position to avoid name collisions with internal columns.
    original_names = documents.drop(
        *drop_cols, "n_tokens", "pseudo_log_likelihood"
    ).columns
    aliases = [f"column_{i}" for i in range(len(original_names))]
    passthrough_cols = (
        F.col(f"`{name.replace('`', '``')}`").alias(alias)
        for name, alias in zip(original_names, aliases)
    )
    head_scores_df = annotate(
        documents.select("text", *passthrough_cols),
        head_model.score_by_head,
        f"{_SCORES_SCHEMA}, unlisted {OOV_WORDS_TYPE}",
    )
    # Materialize so both sides of the join see the same IDs and inference runs only once.
    indexed_df = materialize(
        head_scores_df.drop("text").withColumn("id", F.monotonically_increasing_id())
    )
    total_score = F.col("pseudo_log_likelihood") + F.coalesce("gain", F.lit(0.0))
    scored_df = indexed_df.join(
        model.vocabulary.tail_gains(indexed_df), "id", "left"
    ).select(*aliases, "n_tokens", total_score)
    return scored_df.toDF(*original_names, "n_tokens", "pseudo_log_likelihood")

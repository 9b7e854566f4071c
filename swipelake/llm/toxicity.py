"""Toxicity scoring with a positive-unlabelled (PU) classifier.

Moderation confirms toxic documents, but seldom non-toxic ones. Unlabelled data contains both classes, so its
negative-class loss is corrected for the toxic fraction, given by the class prior. The true risk cannot be
negative, so a negative estimate indicates overfitting and triggers a gradient ascent step instead. See
Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017.

The classifier is linear in the counts of terms that are significantly overrepresented in the confirmed documents.
Terms include words and their stems, so the model generalizes to unseen word forms. A text's score is the maximum
over its passages of any length, so surrounding non-toxic text cannot dilute an abusive passage.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.llm.common.arrays import lengths_to_offsets
from swipelake.llm.common.learning import Adam, sigmoid
from swipelake.llm.common.tasks import annotate, sanitized_text
from swipelake.llm.common.terms import STEM_LENGTHS, Terms
from swipelake.llm.common.words import hash_windows
from swipelake.workspace import materialize, working_tables

DEFAULT_THRESHOLD = 0.5

# For texts longer than this, term counts are divided by sqrt(word count / reference word count).
_REFERENCE_WORD_COUNT = 200

# A negative bias makes texts non-toxic by default.
_INITIAL_BIAS = -3.0

# Critical value of the log-likelihood ratio at p = 0.01.
_SIGNIFICANCE_THRESHOLD = 3.3

_MINHASH_SHINGLE_SIZE = 5

# Fixed-point scale. Integer prefix sums keep a text's score independent of the preceding texts in the batch.
_UNITS_PER_WEIGHT = 1 << 24


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training.

    Attributes:
        max_confirmed, max_unlabelled: maximum number of training documents of each kind. Larger inputs are
            sampled by a hash of the document id.
        max_terms: maximum number of significant terms to use as features, or None to use all of them.
        sparsity: L1 regularization strength, divided by the number of confirmed documents. It keeps words that
            merely co-occur with insults at weight 0, and favours a single stem over its many forms.
        steps, rate: number of gradient descent steps and the learning rate.
    """

    max_confirmed: int = 4_000
    max_unlabelled: int = 16_000
    max_terms: int | None = None
    sparsity: float = 0.05
    steps: int = 300
    rate: float = 0.2


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A linear text classifier.

    Attributes:
        terms: the vocabulary of words and stems, in the format used by `Terms`.
        weights: one non-negative weight per term, followed by the bias.
        drift: the average weight allowed per word of non-toxic text. It is subtracted for each word beyond the
            reference length, so that length alone cannot make a text toxic.
    """

    terms: pa.Array
    weights: np.ndarray
    drift: float = 0.0

    def margins(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        counts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each text's log-odds, given a sparse term count matrix and the text lengths in words."""
        weight_sums = np.bincount(rows, counts * self.weights[columns], len(lengths))
        return self._strength(weight_sums, lengths) + self.weights[-1]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        text_terms = Terms(texts)
        word_weights = text_terms.weigh(self.terms, self.weights[:-1])
        return [
            sigmoid(
                self._strongest_passages(word_weights, text_terms.words.offsets)
                + self.weights[-1]
            )
        ]

    def _strength(self, weight_sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            weight_sums - self.drift * np.maximum(lengths - _REFERENCE_WORD_COUNT, 0)
        ) / _length_norm(lengths)

    def _strongest_passages(
        self, word_weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the exact maximum of `_strength` over all word spans in each text, using branch and bound.

        The best span starts and ends at a hit (a word with non-zero weight). Each candidate represents the span
        from its `first` to its `last` hit, plus all subspans with fewer than `step` hits trimmed from either end.
        The longest span's weight sum and the shortest span's length give an upper bound for the candidate.
        """
        hits = np.flatnonzero(word_weights)
        prefix_sums = lengths_to_offsets(
            np.rint(word_weights[hits] * _UNITS_PER_WEIGHT).astype(np.int64)
        )
        hit_offsets = np.searchsorted(hits, offsets)
        text_indices = np.flatnonzero(np.diff(hit_offsets))
        first = hit_offsets[text_indices]
        last = hit_offsets[text_indices + 1] - 1
        best = np.zeros(len(offsets) - 1)
        step = 1 << int((last - first).max(initial=0)).bit_length()
        while len(text_indices):
            weight_sums = (
                prefix_sums[last + 1] - prefix_sums[first]
            ) / _UNITS_PER_WEIGHT
            np.maximum.at(
                best,
                text_indices,
                self._strength(weight_sums, hits[last] - hits[first] + 1),
            )
            min_lengths = (
                hits[np.maximum(last - step + 1, first)]
                - hits[np.minimum(first + step - 1, last)]
                + 1
            )
            can_improve = self._strength(weight_sums, min_lengths) > best[text_indices]
            step //= 2
            first = (first[can_improve, None] + [0, 0, step, step]).ravel()
            last = (last[can_improve, None] - [0, step, 0, step]).ravel()
            is_valid = first <= last
            text_indices = text_indices[can_improve].repeat(4)[is_valid]
            first = first[is_valid]
            last = last[is_valid]
        return best


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Train a model using documents whose `doc_id` is in `confirmed` as positives, and all documents as unlabelled.

    `prior` is the toxic fraction of `documents`. Rows with a null id are ignored. If there are no confirmed
    documents, every text scores close to 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    with working_tables():
        examples = materialize(_sample_examples(documents, confirmed, training))
        terms = pa.array(
            _select_significant_terms(examples, training.max_terms), pa.large_string()
        )
        model = ToxicityModel(terms, np.append(np.zeros(len(terms)), _INITIAL_BIAS))

        def extract_features(texts: pa.Array) -> list:
            text_terms = Terms(texts)
            rows, *columns_and_counts = text_terms.count(terms)
            return [
                text_terms.words.counts,
                *(_group_by_text(texts, rows, values) for values in columns_and_counts),
            ]

        features = annotate(
            examples,
            extract_features,
            "length long, columns array<long>, counts array<long>",
        )
        return _fit_model(
            model, features.drop("text").toArrow().sort_by("digest"), prior, training
        )


def train_on_labels(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> ToxicityModel:
    """Train a model from binary `toxic` labels on a random sample of the documents.

    Documents labelled 1 are the positives. Labels of 0 are used only to estimate the prior, and nulls are ignored.
    """
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("double"))).first()[0] or 0.0
    return train_toxicity_model(documents, labels.filter(is_toxic), prior, training)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column from 0 to 1: the maximum score of any passage, based only on the text.

    Texts are never truncated. Null and empty texts score the same as texts with no vocabulary terms. Every
    row is scored, including duplicates, and an existing `score` column is replaced.
    """
    return annotate(documents, model.score, "score double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` that score below `threshold`, unchanged."""
    scored = score_toxicity(documents.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _length_norm(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(lengths / _REFERENCE_WORD_COUNT, 1))


def _sample_examples(
    documents: DataFrame, confirmed: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return each distinct sampled `text` with its counts in the `confirmed` and `unlabelled` samples."""

    def sample_ids(df: DataFrame, max_ids: int, flag_column: str) -> DataFrame:
        ids = (
            df.select("doc_id")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64(F.lit(flag_column), "doc_id"))
            .limit(max_ids)
        )
        return F.broadcast(ids.withColumn(flag_column, F.lit(True)))

    sampled = (
        documents.select("doc_id", "text")
        .join(
            sample_ids(confirmed, training.max_confirmed, "confirmed"), "doc_id", "left"
        )
        .join(
            sample_ids(documents, training.max_unlabelled, "unlabelled"),
            "doc_id",
            "left",
        )
        .filter(F.col("confirmed") | F.col("unlabelled"))
        .select("confirmed", "unlabelled", sanitized_text())
    )
    sample_counts = (F.count(name).alias(name) for name in ("confirmed", "unlabelled"))
    return sampled.groupBy(F.xxhash64("text").alias("digest"), "text").agg(
        *sample_counts
    )


def _group_by_text(
    texts: pa.Array, rows: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """Group sparse matrix entries into one list per text."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32),
        values,
    )


def _extract_minhash_and_terms(texts: pa.Array) -> tuple[list[int], pa.Array]:
    """Return each text's MinHash, which most of its near-duplicates share, and its distinct terms."""
    terms = Terms(texts)
    word_hashes = np.split(terms.words.hashes(), terms.words.offsets[1:-1])
    shingle_hashes = (
        hash_windows(hashes, min(len(hashes), _MINHASH_SHINGLE_SIZE) or 1)
        for hashes in word_hashes
    )
    minhashes = [
        hashes.view(np.int64).min(initial=np.iinfo(np.int64).max)
        for hashes in shingle_hashes
    ]
    vocabulary = terms.distinct()
    rows, columns, _ = terms.count(vocabulary)
    return minhashes, _group_by_text(
        texts, rows, vocabulary.cast(pa.string()).take(columns)
    )


def _select_significant_terms(examples: DataFrame, max_terms: int | None) -> list[str]:
    """Select the terms most significantly overrepresented in the confirmed examples, using a G-test.

    Each near-duplicate cluster counts as one example; otherwise every word of a heavily duplicated text would look
    significant. A stem is dropped as redundant if a more specific term occurs in exactly the same examples.
    """
    annotated = materialize(
        annotate(
            examples, _extract_minhash_and_terms, "family long, terms array<string>"
        ).drop("text")
    )
    # At most one row per example, so it is safe to broadcast. Decimal weights make the sums order-independent.
    weights = annotated.groupBy("family").agg(
        (1 / F.count("*")).cast("decimal(8, 7)").alias("weight")
    )
    positive_weight = F.when(F.col("confirmed") > 0, F.col("weight"))
    weighted = annotated.join(F.broadcast(weights), "family").withColumn(
        "hit", positive_weight
    )
    positive_rate = weighted.agg(
        (F.sum("hit") / F.sum("weight")).cast("double")
    ).first()[0]
    if not positive_rate or positive_rate == 1:
        return []
    by_term = weighted.withColumn("term", F.explode("terms")).groupBy("term")
    counts = by_term.agg(
        F.sum("hit").alias("hits"),
        F.sum("weight").alias("texts"),
        F.bit_xor("digest").alias("where"),
    )
    positives, total = F.col("hits"), F.col("texts")
    class_counts = (positives, total * positive_rate), (
        total - positives,
        total * (1 - positive_rate),
    )
    llr = sum(
        F.coalesce(observed * F.log(observed / expected), F.lit(0))
        for observed, expected in class_counts
    )
    significant = counts.filter(
        (positives > total * positive_rate) & (llr > _SIGNIFICANCE_THRESHOLD)
    )
    equivalent_terms = significant.groupBy(
        F.left("term", F.lit(STEM_LENGTHS[0])), "where"
    )
    most_specific = equivalent_terms.agg(
        F.max("term").alias("term"), F.max(llr).alias("surprise")
    )
    # Safe to collect: the number of terms is bounded by the sample.
    ranked = sorted(
        most_specific.select("term", "surprise").collect(),
        key=lambda row: (-row.surprise, row.term),
    )
    return [row.term for row in ranked[:max_terms]]


def _fit_model(
    model: ToxicityModel, sample: pa.Table, prior: float, training: TrainingConfig
) -> ToxicityModel:
    """Minimize the non-negative PU risk estimate, then prune terms with zero weight.

    The positive class uses logistic loss, whose gradient does not vanish on misclassified examples. The negative
    class uses sigmoid loss, which is bounded, so toxic texts in the unlabelled sample cannot distort the fit.
    """
    rows = pc.list_parent_indices(sample["columns"].combine_chunks()).to_numpy()
    columns, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "counts")
    )
    confirmed, unlabelled, lengths = (
        sample[name].to_numpy() for name in ("confirmed", "unlabelled", "length")
    )
    normalized_counts = counts / _length_norm(lengths)[rows]
    l1_penalty = training.sparsity / max(confirmed.sum(), 1)
    # Per-example weights for the positive (toxic) risk and the corrected negative (non-toxic) risk.
    positive_weights = prior * confirmed / max(confirmed.sum(), 1)
    negative_weights = unlabelled / max(unlabelled.sum(), 1) - positive_weights

    model = replace(model, weights=model.weights.copy())
    optimizer = Adam(model.weights, training.rate)
    for step in range(training.steps):
        scores = sigmoid(model.margins(rows, columns, counts, lengths))
        negative_risk_grad = negative_weights * scores * (1 - scores)
        is_overfitting = (negative_weights * scores).sum() < 0
        margin_grad = (
            -negative_risk_grad
            if is_overfitting
            else negative_risk_grad - positive_weights * (1 - scores)
        )
        term_grad = (
            np.bincount(
                columns, margin_grad[rows] * normalized_counts, len(model.terms)
            )
            + l1_penalty
        )
        optimizer.step(
            np.append(term_grad, margin_grad.sum()), scale=1 - step / training.steps
        )
        np.maximum(model.weights[:-1], 0, out=model.weights[:-1])

    is_non_toxic = model.margins(rows, columns, counts, lengths) < 0
    non_toxic_weight_sum = (counts * model.weights[columns])[is_non_toxic[rows]].sum()
    # Doubled to offset selection bias: the terms were selected for being rare in these same texts.
    drift = 2 * non_toxic_weight_sum / max(lengths[is_non_toxic].sum(), 1)
    nonzero_indices = np.flatnonzero(model.weights[:-1])
    return ToxicityModel(
        model.terms.take(nonzero_indices),
        model.weights[np.append(nonzero_indices, -1)],
        drift,
    )

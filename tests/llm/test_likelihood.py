import math
import random
from dataclasses import replace
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from swipelake.llm.common.models import load_model, save_model
from swipelake.llm.common.words import WHITESPACE_TABLE, Words
from swipelake.llm.likelihood.network import NetworkShape, WindowNetwork
from swipelake.llm.likelihood.scoring import score_likelihood, train_masked_model
from swipelake.llm.likelihood.vocabulary import BOUNDARY_SYMBOL, Vocabulary
from swipelake.llm.queries import pseudo_likelihood
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_conflicting_columns,
)

TINY_SHAPE = NetworkShape(radius=2, dimensions=3, hidden=5, groups=4)


def random_network() -> WindowNetwork:
    num_weights = len(WindowNetwork.untrained(TINY_SHAPE, np.ones(16)).weights)
    return WindowNetwork(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.5, num_weights).astype(np.float32),
    )


def generate_paired_words(seed: int, num_pairs: int) -> str:
    """Generate text in which each opening word is followed by its matching closing word."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(12), k=num_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, [generate_paired_words(seed, 600) for seed in range(300)]),
        stages=(1, 1),
        rate=0.05,
    )


def test_probabilities_sum_to_one():
    windows = np.tile([3, 1, 4, 15], (16, 1))
    assert np.exp(
        random_network().log_probabilities(windows, np.arange(16))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 16, (20, 4))
    targets = rng.integers(0, 16, 20)

    def loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(TINY_SHAPE, network.weights + delta)
            .log_probabilities(windows, targets)
            .mean(dtype=float)
        )

    steps = 1e-3 * np.eye(len(network.weights), dtype=np.float32)
    expected = [(loss(step) - loss(-step)) / 2e-3 for step in steps]
    assert network.gradient(windows, targets) == pytest.approx(expected, abs=2e-3)


def test_predicts_held_out_words_from_bidirectional_context(spark, model):
    ordered_text = generate_paired_words(1000, 200)
    shuffled_text = " ".join(random.Random(0).sample(ordered_text.split(), 400))
    scored = collect_sorted_rows(
        score_likelihood(documents(spark, [ordered_text, shuffled_text]), model)
    )
    # With unidirectional context, every other word would have 12 equally likely candidates.
    assert (
        scored[0]["pseudo_perplexity"] < 0.5 * math.sqrt(12)
        and scored[1]["pseudo_perplexity"] > 24
    )


def test_context_distinguishes_rare_words_with_same_suffix(spark):
    def generate_pairs(seed: int, num_pairs: int, shift: int = 0) -> str:
        pair_ids = random.Random(seed).choices(range(12), k=num_pairs)
        return " ".join(f"{n}opening {(n + shift) % 12}closing" for n in pair_ids)

    # These words are more frequent than the pairs, so they use up all dedicated vocabulary symbols.
    frequent_text = " ".join(f"word{n}" for n in range(800))
    corpus_df = documents(
        spark,
        [
            text
            for seed in range(1000)
            for text in (frequent_text, generate_pairs(seed, 9))
        ],
    )
    trained_model = train_masked_model(corpus_df, stages=(1, 1))
    token_counts, (matched_score, mismatched_score) = trained_model.score(
        pa.array([generate_pairs(5000, 200), generate_pairs(5000, 200, shift=1)])
    )
    assert (matched_score - mismatched_score) / token_counts[0] > 1


def test_network_with_variants_is_normalized_and_has_correct_gradient():
    shape = replace(TINY_SHAPE, split=3, variants=4)
    rng = np.random.default_rng(2)
    weights = rng.normal(
        0, 0.5, len(WindowNetwork.untrained(shape, np.ones(25)).weights)
    ).astype(np.float32)
    network = WindowNetwork(shape, weights)
    windows = rng.integers(0, 25, (25, 4))
    targets = np.arange(25)
    assert np.exp(
        network.log_probabilities(windows[[0] * 25], targets)
    ).sum() == pytest.approx(1, abs=1e-5)

    def loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(shape, weights + delta)
            .log_probabilities(windows, targets)
            .mean(dtype=float)
        )

    # A step may cross a ReLU's non-differentiable point, so use the closer one-sided finite difference.
    steps = 1e-3 * np.eye(len(weights), dtype=np.float32)
    slopes = np.array(
        [
            [sign * (loss(sign * step) - loss(0 * step)) / 1e-3 for step in steps]
            for sign in (-1, 1)
        ]
    )
    assert np.abs(slopes - network.gradient(windows, targets)).min(axis=0).max() < 2e-3


def test_score_sums_word_log_probabilities_independently_of_batch(model):
    texts = ["open1 close1 unheard OPEN2", "", "close3", generate_paired_words(5, 9)]
    for text, score in zip(texts, model.score(pa.array(texts))[1]):
        symbols, log_shares = model.vocabulary.look_up(
            Words(pa.array([text]), WHITESPACE_TABLE)
        )
        padded = np.r_[
            BOUNDARY_SYMBOL, BOUNDARY_SYMBOL, symbols, BOUNDARY_SYMBOL, BOUNDARY_SYMBOL
        ]
        windows = (padded[[i, i + 1, i + 3, i + 4]] for i in range(len(symbols)))
        log_probs = [
            model.network.log_probabilities(window[None], symbols[[i]])[0]
            for i, window in enumerate(windows)
        ]
        assert score == pytest.approx(sum(log_probs) + log_shares.sum(), abs=1e-3)


def test_vocabulary_is_bounded_and_counts_all_words(spark):
    text = generate_text(0, 20_000) + " common" * 500
    vocabulary = Vocabulary.counted_over(
        documents(spark, [text]), symbols=289, max_words=300
    )
    assert 0 < len(vocabulary.keys) <= 300
    assert (
        vocabulary.symbol_counts.sum() == 20_500 + BOUNDARY_SYMBOL
        and vocabulary.symbol_counts[BOUNDARY_SYMBOL + 1] == 500
    )
    symbols, log_shares = vocabulary.look_up(
        Words(pa.array(list(set(text.split()))), WHITESPACE_TABLE)
    )
    assert np.bincount(symbols, np.exp(log_shares)).max() <= 1 + 1e-5


@pytest.mark.parametrize("max_words", [0, 1000])
def test_scores_are_independent_of_broadcast_vocabulary_size(spark, max_words):
    corpus_df = documents(spark, [generate_text(seed, 2000) for seed in range(10)])
    texts = [
        {"text": generate_text(0, 300)},
        {"text": generate_text(0, 300)},
        *EDGE_CASE_TEXTS,
        generate_text(99, 5000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_tokens", "id", "gain", "unlisted"
    )
    broadcast_model, join_model = (
        train_masked_model(corpus_df, max_words=limit, stages=[1])
        for limit in (20_000, max_words)
    )
    expected, scored = (
        collect_sorted_rows(score_likelihood(docs_df, trained_model))
        for trained_model in (broadcast_model, join_model)
    )
    # Network rounding depends on a word's batch position. The join must not add to the gap between duplicate rows.
    score_diffs = [
        rows[0]["pseudo_log_likelihood"] - rows[1]["pseudo_log_likelihood"]
        for rows in (expected, scored)
    ]
    assert score_diffs[0] == pytest.approx(score_diffs[1], abs=1e-10)
    for row, expected_row in zip(scored, expected, strict=True):
        if expected_row["n_tokens"]:
            for name in ("pseudo_log_likelihood", "pseudo_perplexity"):
                assert row.pop(name) == pytest.approx(expected_row.pop(name), rel=1e-5)
        assert row == expected_row


def test_saved_model_preserves_non_broadcast_counts(spark, folder):
    corpus_df = documents(spark, [generate_text(seed, 2000) for seed in range(10)])
    trained_model = train_masked_model(corpus_df, max_words=1000, stages=[1])
    save_model(trained_model, folder / "model")
    loaded_model = load_model(folder / "model")
    assert not set(loaded_model.vocabulary.tail.inputFiles()) & set(
        trained_model.vocabulary.tail.inputFiles()
    )
    assert collect_sorted_rows(
        score_likelihood(corpus_df, loaded_model)
    ) == collect_sorted_rows(score_likelihood(corpus_df, trained_model))
    with pytest.raises(ValueError, match="score_likelihood"):
        loaded_model.score(pa.array(["any words"]))


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark, [{"text": "open1"}, {"text": "open1"}, *EDGE_CASE_TEXTS, LONG_TEXT]
    )
    scored = collect_sorted_rows(
        score_likelihood(
            with_conflicting_columns(docs_df, "n_tokens", "pseudo_perplexity"), model
        )
    )
    assert len(scored) == len(EDGE_CASE_TEXTS) + 3 and scored[0] == scored[1]
    for row in scored:
        assert row["n_tokens"] == len((row["text"] or "").encode().split())
        if row["n_tokens"]:
            assert -math.inf < row["pseudo_log_likelihood"] < 0
        else:
            assert (row["pseudo_log_likelihood"], row["pseudo_perplexity"]) == (0, None)


def test_handles_empty_table(spark):
    untrained_model = train_masked_model(documents(spark, []), stages=[1])
    assert score_likelihood(documents(spark, []), untrained_model).isEmpty()
    assert math.isfinite(untrained_model.score(pa.array(["any words"]))[1][0])


def test_junk_has_higher_perplexity_than_prose_on_sample_tables(spark, sample_dir):
    junk_perplexities, prose_perplexities = [], []
    for row, document in zip(
        collect_sorted_rows(pseudo_likelihood(spark, sample_dir)),
        read_sample_table(sample_dir, "documents"),
    ):
        (junk_perplexities if "###" in document["text"] else prose_perplexities).append(
            row["pseudo_perplexity"]
        )
    assert median(junk_perplexities) > 2 * median(prose_perplexities)

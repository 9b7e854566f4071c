import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from swipelake.llm.common.learning import sigmoid
from swipelake.llm.queries import toxicity_scores
from swipelake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_on_labels,
    train_toxicity_model,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_conflicting_columns,
)

# Synthetic placeholders for real insults.
INSULTS = ["grobnik", "snarfle", "blörg", "zibbit"]


def text(seed: int, toxic: bool) -> str:
    return " ".join(
        [generate_text(seed, 60), *random.Random(seed).choices(INSULTS, k=3 * toxic)]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus that is 20% toxic, with only a third of the toxic documents labelled."""
    corpus_df = documents(
        spark,
        [*(text(n, toxic=n % 5 == 0) for n in range(600)), None, {"text": "no id"}],
    )
    positives_df = spark.range(0, 600, 15).toDF("doc_id")
    return train_toxicity_model(
        corpus_df, positives_df, prior=0.2, training=TrainingConfig(max_unlabelled=500)
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    texts = [text(1000 + n, toxic=n % 2 == 1).upper() for n in range(200)]
    scored_rows = collect_sorted_rows(score_toxicity(documents(spark, texts), model))
    assert (
        sum((row["score"] >= 0.5) == (row["doc_id"] % 2 == 1) for row in scored_rows)
        >= 196
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    texts = [LONG_TEXT, LONG_TEXT + " grobnik, zibbit!" * 200]
    assert [
        row["score"] >= 0.5
        for row in collect_sorted_rows(score_toxicity(documents(spark, texts), model))
    ] == [False, True]


def test_detects_short_toxic_passage_anywhere_in_long_text(spark, model):
    words = LONG_TEXT.split()
    passage = text(7, toxic=True)
    injected_texts = (
        " ".join([*words[:pos], passage, *words[pos:]])
        for pos in (0, 139, 45_000, len(words))
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_rows(
            drop_toxic(documents(spark, [LONG_TEXT, passage, *injected_texts]), model)
        )
    ] == [0]


def test_score_is_maximum_over_passages_of_any_length():
    fixed_model = ToxicityModel(
        pa.array(["a ", "b "], pa.large_string()),
        np.array([0.1, 0.03, -3.0]),
        drift=0.001,
    )
    rng = np.random.default_rng(0)
    texts, expected = [], []
    for length in rng.integers(1, 300, 40):
        rates = rng.uniform(0, 0.6, 5).repeat(length) ** 2
        term_ids = rng.integers(1, 3, len(rates)) * (rng.random(len(rates)) < rates)
        prefix_sums = np.append(0, np.array([0, 0.1, 0.03])[term_ids].cumsum())
        start, end = np.triu_indices(len(prefix_sums))
        n_words = np.maximum(end - start, 200)
        texts.append(" ".join("cab"[term_id] for term_id in term_ids))
        expected.append(
            (
                (prefix_sums[end] - prefix_sums[start] - 0.001 * (n_words - 200))
                / np.sqrt(n_words / 200)
            ).max()
            - 3
        )
    assert fixed_model.score(pa.array(texts))[0] == pytest.approx(
        sigmoid(np.array(expected)), abs=1e-5
    )


def test_toxic_near_duplicates_do_not_displace_insults_from_vocabulary(spark):
    near_duplicates = [
        f"{generate_text(5000, 300)} {INSULTS[0]} edit{n}" for n in range(600)
    ]
    corpus_df = documents(
        spark, [*(text(n, toxic=n % 5 == 0) for n in range(1200)), *near_duplicates]
    )
    positives_df = (
        spark.range(0, 1200, 15).union(spark.range(1200, 1800, 3)).toDF("doc_id")
    )
    model = train_toxicity_model(
        corpus_df, positives_df, prior=840 / 1800, training=TrainingConfig(max_terms=16)
    )
    (scores,) = model.score(
        pa.array([*(3 * f"{insult} " for insult in INSULTS), text(6000, toxic=False)])
    )
    assert list(scores >= 0.5) == [True] * len(INSULTS) + [False]


def test_learns_every_insult_in_large_vocabulary(spark):
    # 300 synthetic insults with no shared stem.
    insults = [f"z{n:03}" for n in range(300)]
    toxic = [
        f"{insult} {generate_text(n, 3)} {insult} {generate_text(-n, 3)} {insult}"
        for n, insult in enumerate(insults * 5)
    ]
    corpus_df = documents(
        spark, [*toxic, *(generate_text(n, 9) for n in range(2000, 8000))]
    )
    model = train_toxicity_model(
        corpus_df, spark.range(len(toxic)).toDF("doc_id"), prior=0.2
    )
    (scores,) = model.score(
        pa.array([*(3 * f"{insult} " for insult in insults), generate_text(9000, 9)])
    )
    assert list(scores >= 0.5) == [True] * len(insults) + [False]


def test_detects_unseen_inflections_of_insult(spark):
    def generate_inflections(seed: int) -> str:
        return " ".join(f"гробник{suffix}" for suffix in generate_text(seed, 3).split())

    corpus_df = documents(
        spark,
        [
            f"{generate_text(n, 60)} {generate_inflections(-n) * (n % 5 == 0)}"
            for n in range(600)
        ],
    )
    model = train_toxicity_model(
        corpus_df, spark.range(0, 600, 15).toDF("doc_id"), prior=0.2
    )
    (scores,) = model.score(
        pa.array(["Гробниками, гробнику, гробников!", "гробница гробницы гробнице"])
    )
    assert list(scores >= 0.5) == [True, False]


def test_uninflected_insult_does_not_match_as_prefix(model):
    (scores,) = model.score(pa.array(["grobnikal snarfles zibbitry " * 5]))
    assert scores[0] < 0.5 and "grobnik " in model.terms.to_pylist()


def test_drop_toxic_preserves_non_toxic_edge_case_rows(spark, model):
    df = with_conflicting_columns(
        documents(spark, [{}, {}, *EDGE_CASE_TEXTS, text(7, toxic=True)]), "score"
    )
    assert collect_sorted_rows(drop_toxic(df, model)) == collect_sorted_rows(df)[:-1]


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a b", "c d"], [(0, 0), (1, None), (9, 1)])]
)
def test_drops_nothing_without_positive_examples(spark, texts, labels):
    model = train_on_labels(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(documents(spark, texts), model).count() == len(texts)


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(sample_dir, "labels")
    }
    scored_rows = collect_sorted_rows(toxicity_scores(spark, sample_dir))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    outcomes = [
        (row["predicted"], labels_by_id.get(row["doc_id"]))
        for row in scored_rows
        if row["held_out"]
    ]
    assert (
        outcomes.count((1, 1)) > outcomes.count((0, 1)) and outcomes.count((1, 0)) <= 1
    )

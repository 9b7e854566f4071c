import zlib
from collections import Counter

import pyarrow as pa
import pytest

from swipelake.llm.common.models import load_model, save_model
from swipelake.llm.language import (
    CharNgramHasher,
    identify_languages,
    train_language_model,
)
from swipelake.llm.queries import language_id
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_conflicting_columns,
)

SYLLABLES = {
    "xx": "ba de fi go hu ka le mi no pu ra se ti vo",
    "yy": "sch ung keit ä de ra ti",
    "zz": "жу ка ло ми",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": generate_text(seed, 40, syllables), "lang": lang}
        for lang, syllables in SYLLABLES.items()
        for seed in range(9)
    ]
    invalid_rows = [
        {"text": None, "lang": "xx"},
        {"text": generate_text(0, 9000, SYLLABLES["yy"]), "lang": None},
    ]
    return train_language_model(documents(spark, rows + invalid_rows))


def test_hashed_counts_match_exact_ngram_counts():
    padded = "   ab ab  é   "
    ngram_counts = Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    row_indices, _, counts = CharNgramHasher(longest=3, bits=20).count(
        pa.array(["", "Ab ab, É", "zz"])
    )
    assert sorted(counts[(row_indices == 1) & (counts > 0)]) == sorted(
        count for ngram, count in ngram_counts.items() if ngram.strip()
    )


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(100 + i, 3, SYLLABLES[lang]).upper()
        for i, lang in enumerate(labels)
    ]
    assert [
        row["lang_pred"]
        for row in collect_sorted_rows(
            identify_languages(documents(spark, texts), model)
        )
    ] == labels


def test_prediction_uses_full_text(spark, model):
    (row,) = collect_sorted_rows(
        identify_languages(
            documents(
                spark, [generate_text(1, 3000, SYLLABLES["zz"]) + " " + LONG_TEXT]
            ),
            model,
        )
    )
    assert (row["lang_pred"], row["score"]) == ("xx", 1)


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [{}, {}, *EDGE_CASE_TEXTS]), "score"
    )
    predictions = collect_sorted_rows(identify_languages(docs_df, model))
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1)
            if has_letter
            else row["lang_pred"] == "und"
        )
        assert row["row"] == [("kept", 1)]


def test_breaks_language_ties_alphabetically(spark):
    tied_df = documents(
        spark, [{"text": "same", "lang": "b"}, {"text": "same", "lang": "a"}]
    )
    predictions = collect_sorted_rows(
        identify_languages(tied_df, train_language_model(tied_df))
    )
    assert {(row["lang_pred"], row["score"]) for row in predictions} == {("a", 0.5)}


def test_latest_saved_model_loads_and_predicts_correctly(folder, model):
    with pytest.raises(FileNotFoundError):
        load_model(folder)
    for version in ("an older model", model):
        save_model(version, folder)
    texts = pa.array(
        [generate_text(0, 5, syllables) for syllables in SYLLABLES.values()]
    )
    assert list(load_model(folder).predict(texts)[0]) == list(SYLLABLES)


def test_handles_empty_tables(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert (
        collect_sorted_rows(
            identify_languages(documents(spark, ["word"]), untrained_model)
        )[0]["lang_pred"]
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    pairs = list(
        zip(
            collect_sorted_rows(language_id(spark, sample_dir)),
            read_sample_table(sample_dir, "documents"),
            strict=True,
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row, _ in pairs
    )
    is_correct = [
        row["lang_pred"] == document["lang"]
        for row, document in pairs
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

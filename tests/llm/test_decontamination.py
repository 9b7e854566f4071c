import re

import pytest

from swipelake.llm import decontamination
from swipelake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_passages,
)
from swipelake.llm.queries import benchmark_overlap
from swipelake.plans.statements import sql_for
from tests.compare import assert_same_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    generate_text,
    collect_sorted_rows,
    run_reference_sql,
    with_conflicting_columns,
)

PASSAGE = generate_text(1, 30).split()
ITEMS = [
    (9, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[5:17])),
    (10, " ".join(PASSAGE[5:17])),
    (11, "Short, ITEM é"),
    (None, "nameless"),
    (12, None),
    (13, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "🙂 é " + ",\n".join(PASSAGE[3:20]).upper() + " tail",
    " ".join(PASSAGE[:9]),
    " ".join(PASSAGE[9:18]),
    "short-item é, then nameless short item é; short item É",
    " ".join([*PASSAGE[:10], "gap", *PASSAGE[20:]]),
    f"{LONG_TEXT} {' '.join(PASSAGE[:10])}",
]


def make_benchmark(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(text: str | None) -> tuple[set[int], list[str]]:
    """Return the positions of words covered by benchmark n-grams and the IDs of the matching items."""
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ITEMS:
        item = split_words(item)
        ngram_size = min(len(item), 10) or 1
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions |= set(range(i, i + ngram_size))
                item_ids.add(item_id)
    return hit_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 1500], ids=["one pass", "several passes"]
)
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    contamination_df = find_contamination(
        documents(spark, TEXTS), make_benchmark(spark), broadcast_bytes=broadcast_bytes
    )
    for row, text in zip(collect_sorted_rows(contamination_df), TEXTS, strict=True):
        words, (hit_positions, item_ids) = split_words(text), brute_force_matches(text)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [
            position
            for span in row["spans"]
            for position in range(span["first"], span["last"] + 1)
        ] == sorted(hit_positions)
        for span in row["spans"]:
            assert (
                split_words(text[span["start"] : span["end"]])
                == words[span["first"] : span["last"] + 1]
            )


def test_hash_collision_is_not_a_match(spark):
    windows_df = decontamination._windows(
        make_benchmark(spark, [(1, "real words")]), 10
    )
    colliding_df = windows_df.selectExpr(
        "hash", "width", "binary('other words') AS words", "array(item_id) AS item_ids"
    )
    texts = document_table(["real words"])["text"].combine_chunks()
    assert decontamination._WindowIndex(colliding_df.toArrow()).scan(texts)[1:] == (
        [[]],
        [[]],
    )


def test_remove_passages_preserves_unmatched_text(spark):
    cleaned_texts = [
        row["text"]
        for row in collect_sorted_rows(
            remove_passages(documents(spark, TEXTS), make_benchmark(spark))
        )
    ]
    assert cleaned_texts[: len(EDGE_CASE_TEXTS) + 1] == [
        *EDGE_CASE_TEXTS,
        "🙂 é [removed] tail",
    ]
    assert not any(brute_force_matches(text)[0] for text in cleaned_texts)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(
        spark, [{"text": "clean"}, {"text": "clean"}, None, "a nameless one"]
    )
    docs_df = with_conflicting_columns(docs_df, "n_hit", "spans")
    assert (
        collect_sorted_rows(drop_contaminated(docs_df, make_benchmark(spark)))
        == collect_sorted_rows(docs_df)[:3]
    )


def test_handles_empty_tables(spark):
    (row,) = collect_sorted_rows(
        find_contamination(documents(spark, ["two words"]), make_benchmark(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (2, 0, [])
    assert find_contamination(documents(spark, []), make_benchmark(spark)).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        benchmark_overlap(spark, sample_dir),
        run_reference_sql(sql_for(benchmark_overlap), sample_dir),
    )

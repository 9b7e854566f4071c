import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swipelake.llm.common.rows import with_offsets
from swipelake.llm.common.tasks import annotate, sum_partition_arrays
from swipelake.llm.common.terms import STEM_LENGTHS, Terms
from swipelake.llm.common.words import WHITESPACE_TABLE, Words, iter_chunks
from tests.llm.corpora import documents


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB\0é \n", max_size=60), min_size=1, max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall("[^ \n]+", text.lower()) for text in texts]
    words = Words(pa.array(texts), WHITESPACE_TABLE)
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaabBé日 ,", max_size=60), min_size=1, max_size=8))
def test_term_counts_match_brute_force(texts):
    expected = Counter(
        (row, term)
        for row, text in enumerate(texts)
        for word in re.findall("[^ ,]+", text.lower())
        for term in (
            f"{word} ",
            *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
        )
    )
    terms = Terms(pa.array(texts))
    vocabulary = terms.distinct()
    assert {
        (row, vocabulary[column].as_py()): count
        for row, column, count in zip(*terms.count(vocabulary))
    } == expected


def test_long_word_hashes_depend_on_all_bytes_and_block_order():
    words = [
        "a" * 999 + "b",
        "a" * 1000,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(Words(pa.array(words), WHITESPACE_TABLE).hashes())) == 4


def test_chunks_contain_each_text_once_without_splitting():
    texts = pa.array(["", "a" * 25, "b", "", "c" * 9, "d"])
    chunks = [texts[chunk].to_pylist() for chunk in iter_chunks(texts, 10)]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()


def test_annotation_udf_is_evaluated_once_when_filtered(spark):
    lengths_df = annotate(
        documents(spark, ["a", None]),
        lambda texts: [list(map(len, texts.to_pylist()))],
        "n long",
    )
    plan = lengths_df.filter("n > 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sums_arrays_across_partitions(spark):
    def compute_histogram(batches):
        return np.bincount(
            np.concatenate([batch["id"] for batch in batches]) % 9001, minlength=20_000
        )

    expected = np.bincount(np.arange(30_000) % 9001, minlength=20_000)
    assert (
        sum_partition_arrays(
            spark.range(30_000, numPartitions=3), compute_histogram, 20_000
        )
        == expected
    ).all()


def test_offsets_accumulate_across_range_partitions(spark):
    rows = with_offsets(
        spark.range(500), [F.desc("id")], before="id", rank=F.lit(1)
    ).collect()
    assert sorted(rows) == [(n, sum(range(n + 1, 500)), 499 - n) for n in range(500)]

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipelake.llm.common.arrays import lengths_to_offsets
from swipelake.llm.queries import default_tokenizer_path, token_files
from swipelake.llm.tokens import encoding, pfor
from swipelake.llm.tokens.encoding import TextEncoder
from swipelake.llm.tokens.files import read_token_files, write_token_files
from swipelake.llm.tokens.shards import ShardReader, ShardWriter
from swipelake.workspace import materialize
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tests.samples import configured

FRAGMENTS = [
    *"aZé×ß日🙂1.,'|<\0 \t\r\n\x1c\x85\xa0\u2003",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer_path()))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(default_tokenizer_path())


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_texts(encoder: TextEncoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("percentile", [1, 90, 100])
def test_pfor_round_trips_all_bit_widths(percentile):
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.integers(0, 1 << bits, 300) for bits in range(33)])
    values[rng.integers(0, len(values), 40)] = 2**32 - 1
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, lengths_to_offsets(sizes)[:-1])[: len(values)] == values
    ).all()


def test_outliers_do_not_increase_block_bit_width():
    values = 50_000 + np.arange(128) % 8
    values[[5, 99]] = 4_000_000
    data, _ = pfor.encode(values)
    assert data[:7].tobytes() == (50_000).to_bytes(4, "little") + bytes([3, 2, 19])
    assert len(data) == 7 + 128 * 3 // 8 + 2 * (1 + 3)


def test_shard_reader_reads_any_range_and_rejects_truncated_shard():
    ids = np.random.default_rng(1).integers(0, 50_000, 1024).astype(np.uint32)
    file = pa.BufferOutputStream()
    writer = ShardWriter(file)
    writer.add(pa.array([None, 4]), ids[:300], np.array([1, 299]))
    writer.add(pa.array([7]), ids[300:], np.array([724]))
    assert writer.finish() == (3, 1024)
    content = file.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [None, 4, 7]
    for start, stop in [
        (0, 0),
        (0, 1024),
        (127, 129),
        (128, 256),
        (500, 500),
        (1023, 1024),
        (1024, 1024),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(content[:-5]))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == reference_token_ids(tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 50)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encode_texts(encoder, [text]) == reference_token_ids(tokenizer, [text])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = default_tokenizer_path().with_name("word_bpe_49k.json")
    assert encode_texts(TextEncoder(path), EDGE_CASE_TEXTS[1:]) == reference_token_ids(
        Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS[1:]
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder, tmp_path, tokenizer):
    duplicate = {"doc_id": 2**62, "text": "twice"}
    rows = [
        {"text": "no id"},
        {"doc_id": -5, "text": LONG_TEXT},
        *EDGE_CASE_TEXTS,
        duplicate,
        duplicate,
    ]
    reordered_df = documents(spark, rows).orderBy("text")
    write_token_files(
        with_conflicting_columns(reordered_df, "start", "ids"),
        folder,
        default_tokenizer_path(),
        end_id=50_256,
    )
    # Simulate a partial shard left behind by a failed task.
    (tmp_path / "shards" / "00000-lost.pfor").write_bytes(b"torn")

    actual = sorted(
        collect_sorted_rows(read_token_files(folder)), key=lambda row: row["start"]
    )
    texts = [row["text"] if isinstance(row, dict) else row for row in rows]
    assert [row["ids"] for row in actual] == [
        [*ids, 50_256] for ids in reference_token_ids(tokenizer, texts)
    ]
    assert [row["doc_id"] for row in actual] == [
        None,
        -5,
        *range(2, 2 + len(EDGE_CASE_TEXTS)),
        2**62,
        2**62,
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )


def test_writes_token_files_in_custom_sort_order(spark, folder):
    mixed_df = documents(spark, ["a", "b", "c"]).selectExpr("*", "-doc_id AS position")
    write_token_files(mixed_df, folder, default_tokenizer_path(), order="position")
    assert [row["start"] for row in collect_sorted_rows(read_token_files(folder))] == [
        4,
        2,
        0,
    ]


def test_heavily_duplicated_row_is_spread_across_shards(spark, folder):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(materialize(duplicates_df), folder, default_tokenizer_path())
    shards = spark.read.parquet((folder / "manifest").path).collect()
    assert max(shard.n_documents for shard in shards) <= 2000
    assert sorted(
        row["start"] for row in collect_sorted_rows(read_token_files(folder))
    ) == list(range(0, 8000, 2))


def test_empty_input_writes_empty_output_and_rejects_overwrite(spark, folder):
    write_token_files(documents(spark, []), folder, default_tokenizer_path())
    assert read_token_files(folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["more"]), folder, default_tokenizer_path())


def test_token_files_match_reference_tokenizer_on_sample_tables(
    spark, sample_dir, tokenizer
):
    corpus = read_sample_table(sample_dir, "documents")
    start = 0
    expected = []
    for document, ids in zip(
        corpus,
        reference_token_ids(tokenizer, [document["text"] for document in corpus]),
    ):
        checksum = zlib.crc32(np.array([*ids, 0], "<u4"))
        expected.append(
            {
                "doc_id": document["doc_id"],
                "start": start,
                "n_tokens": len(ids) + 1,
                "ids_crc32": checksum,
            }
        )
        start += len(ids) + 1
    assert collect_sorted_rows(token_files(spark, sample_dir)) == expected

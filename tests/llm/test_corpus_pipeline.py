from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from swipelake.workspace import materialize
from tests.llm.corpora import (
    LONG_TEXT,
    document_table,
    id_counts,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

PASSAGE = generate_text(999, 25)


def write_corpus(data_dir, rows: list[dict], toxicity_labels: dict[int, int]) -> str:
    tables = {
        "documents": document_table(rows),
        "labels": pa.table(
            {
                "doc_id": pa.array(toxicity_labels, pa.int64()),
                "toxic": pa.array(toxicity_labels.values(), pa.int32()),
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [PASSAGE]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # Synthetic words stand in for toxic language.
    toxic = {
        n: generate_text(n, 80) + " grobnik snarfle grobnik" for n in range(200, 240)
    }
    clean = {n: generate_text(n, 80) for n in range(160)} | {
        160: LONG_TEXT,
        161: None,
        162: "",
        None: "a text without an id",
    }
    duplicates = {300: clean[5], 301: clean[6].upper() + " more"}
    contaminated = {400: f"{generate_text(400, 50)} {PASSAGE} {generate_text(401, 50)}"}
    texts = clean | toxic | duplicates | contaminated
    rows = [
        {"doc_id": n, "text": text, "source": ("a", "b", None)[(n or 0) % 3]}
        for n, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, [*rows, rows[0]], {n: int(n in toxic) for n in texts if n and n % 2}
    )

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "score",
        "size",
        "n_hit",
        "start",
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    input_dtypes, stage_id_counts = docs_df.dtypes, []
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        stage_id_counts.append(id_counts(docs_df))
    assert stage_id_counts[0] == dict.fromkeys(clean | duplicates | contaminated, 1) | {
        0: 2
    }
    assert stage_id_counts[1] == dict.fromkeys(clean | contaminated, 1)
    assert stage_id_counts[2] == dict.fromkeys(clean, 1)
    assert set(stage_id_counts[3]) <= set(clean) - {161, 162} and set(
        stage_id_counts[3].values()
    ) == {1, 2}

    packed = sorted(
        collect_sorted_rows(pack_stage(spark, docs_df, data_dir)),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in packed] == list(stage_id_counts[3].elements())
    assert [row["start"] for row in packed] == list(
        accumulate((row["n_tokens"] for row in packed[:-1]), initial=0)
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).isEmpty()

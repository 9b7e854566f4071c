"""Small synthetic text corpora for tests."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "12345 !?",
    "nul\0byte nul\0byte\0 no\u00a0break\u2003wide",
    "ÉCOLE école İstanbul ſ K 日本語のテキスト 🙂🙂 e\u0301",
    "it's  we'll\n\n  <|endoftext|> a'b 1,5×2 ",
    "x" * 20_000,
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> str:
    """Generate text of random words with two to four syllables each."""
    rng = random.Random(seed)
    syllable_choices = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_choices, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(10**7, 90_000)


def document_table(rows) -> pa.Table:
    """Build a documents table from row dicts or plain texts, which use their zero-based index as doc_id."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": doc_id, "text": row}
        for doc_id, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)


def documents(spark, rows) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map columns whose names collide with columns used by an operator."""
    return df.selectExpr(
        "*",
        *(f"map('kept', 1) AS `{name}`" for name in (*names, "row", "row_key", "a.b")),
    )


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by doc_id, nulls first."""
    return df.toArrow().sort_by("doc_id", null_placement="at_start").to_pylist()


def id_counts(df: DataFrame) -> Counter:
    return Counter(row["doc_id"] for row in collect_sorted_rows(df))


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the corpus tables in DuckDB."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))

"""Convert raw documents to packed token IDs in five sequential stages.

Each stage takes a session, the previous stage's output, and the data directory with the tables listed in
`swipelake.llm.queries`. All but the last return unmodified input rows with the same schema, and return an empty
DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from swipelake.llm.decontamination import drop_contaminated
from swipelake.llm.mixing import mix_documents
from swipelake.llm.queries import (
    read_corpus_table,
    default_mix_config,
    default_tokenizer_path,
)
from swipelake.llm.similarity.join import drop_near_duplicates
from swipelake.llm.tokens.files import checksum_token_files, write_token_files
from swipelake.llm.toxicity import drop_toxic, train_on_labels
from swipelake.session import build_session
from swipelake.workspace import job_folder, materialize, working_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`. Keep null and empty texts."""
    model = train_on_labels(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID per cluster.

    Exact duplicate rows are reduced to one. A text with no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times using the default mix config. Exclude texts with no words."""
    return mix_documents(docs, default_mix_config(docs))


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and read back each row's position and checksum. Null text is treated as empty."""
    folder = job_folder(spark, output)
    write_token_files(docs, folder, default_tokenizer_path())
    return checksum_token_files(folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Prepare the documents in `sf_dir` for training and write token files to `output` or the shared workspace.

    Intermediate results are materialized as Parquet in the shared workspace, so losing an executor
    recomputes at most one stage.
    """
    *filter_stages, (_, pack_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with working_tables():
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return pack_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    with build_session() as spark:
        run(spark, arguments.data, arguments.output).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS ids"
        ).show()


if __name__ == "__main__":
    main()

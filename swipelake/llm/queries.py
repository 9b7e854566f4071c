"""Reports that run each corpus operator on a full table in a data directory, with one row per document or hit.

    documents     doc_id, text, lang, source, n_chars
    labels        doc_id, toxic
    benchmark     item_id, text
    embeddings    vec_id, embedding

Where a result can be specified exactly, the `.sql` file of the same name has the DuckDB reference query.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.llm.common.rows import assign_fold
from swipelake.llm.decontamination import find_contamination
from swipelake.llm.language import identify_languages, train_language_model
from swipelake.llm.likelihood.scoring import score_likelihood, train_masked_model
from swipelake.llm.mixing import MixConfig, assign_round_robin_weights, schedule
from swipelake.llm.search.top_k import build_index, quantize, top_k
from swipelake.llm.sensitive.personal import train_personal_data_scanner
from swipelake.llm.sensitive.scanning import Scanner, find_spans
from swipelake.llm.sensitive.secrets import train_secret_scanner
from swipelake.llm.sensitive.starter import (
    generate_personal_data_examples,
    generate_secret_examples,
)
from swipelake.llm.similarity.join import similarity_groups
from swipelake.llm.similarity.prefixes import SimilarityConfig
from swipelake.llm.tokens.files import checksum_token_files, write_token_files
from swipelake.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity, train_on_labels
from swipelake.workspace import job_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_mix_config(documents: DataFrame) -> MixConfig:
    """Return the default mix: 1.5x the corpus word count, at most two epochs, and round-robin weights of 5, 2, 1."""
    return MixConfig(
        assign_round_robin_weights(documents, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE vocabulary under TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal data (PII) in each document."""
    scanner = train_personal_data_scanner(generate_personal_data_examples(spark))
    return build_findings_report(
        read_corpus_table(spark, data_dir, "documents"), scanner
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, keys and tokens in each document."""
    scanner = train_secret_scanner(generate_secret_examples(spark))
    return build_findings_report(
        read_corpus_table(spark, data_dir, "documents"), scanner
    )


def build_findings_report(documents: DataFrame, scanner: Scanner) -> DataFrame:
    """Report each document's finding count per strict rule, a hash of those findings, and all findings as text."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_spans(documents, scanner).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in scanner.search.strict),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold(3) == 1
    model = train_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model trained on the same corpus."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_likelihood(documents, train_masked_model(documents), keep_text=False)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids, then read them back to report each one's location and checksum."""
    output_dir = job_folder(spark, output)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file or default_tokenizer_path(),
    )
    return checksum_token_files(output_dir)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th vector id, excluding self-matches."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and report which items it overlaps."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 90% on three-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return similarity_groups(documents, SimilarityConfig(words=3, percent=90)).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with the default config, and report each document's sampled word count and source."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    scheduled = schedule(documents, default_mix_config(documents))
    return scheduled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = assign_fold(5) == 0
    model = train_on_labels(documents.filter(~is_held_out), labels.filter(~is_held_out))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


REPORTS = (
    personal_data,
    leaked_secrets,
    language_id,
    pseudo_likelihood,
    toxicity_scores,
    jaccard_groups,
    benchmark_overlap,
    source_mix,
    token_files,
    nearest_vectors,
)

"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams in every labelled text. Prediction is a single pass using a broadcast
log-probability matrix. Neither shuffles any text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.llm.common.arrays import count_unique_values
from swipelake.llm.common.tasks import (
    Batches,
    annotate,
    sum_partition_arrays,
    sanitized_text,
)
from swipelake.llm.common.words import CHUNK_BYTES, iter_chunks

UNDETERMINED = "und"

# Maximum number of float32 elements in the matrix. With many languages, each gets fewer hash buckets.
_MAX_CELLS = 1 << 24

_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of 1 to `longest` characters into 2 ** `bits` buckets.

    Letters are lowercased. All other characters, and the padding around each text, map to the same blank symbol.
    """

    longest: int
    bits: int

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-bucket count matrix in COO format: (rows, columns, counts)."""
        padding = " " * self.longest
        padded = [f"{padding}{text}{padding}" for text in texts.to_pylist()]
        symbols = _build_letter_table()[
            np.frombuffer("".join([*padded, padding]).encode("utf-32-le"), np.uint32)
        ]
        num_positions = len(symbols) - len(padding)

        index_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << self.bits)
        )
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=index_dtype) << self.bits,
            [len(text) for text in padded],
        )
        flat_indices = np.empty((self.longest, num_positions), index_dtype)
        hashes = np.zeros(num_positions, np.uint32)
        for offset in range(self.longest):
            hashes += symbols[offset : offset + num_positions]
            hashes *= _HASH_MULTIPLIER
            # Use a different odd multiplier per n-gram length; otherwise leading blanks would not affect the hash.
            flat_indices[offset] = row_offsets | (
                (hashes * (2 * offset + 1)) >> (32 - self.bits)
            )

        flat_indices, counts = count_unique_values(flat_indices.ravel())
        rows = (flat_indices >> self.bits).astype(np.intp)
        buckets = (flat_indices & ((1 << self.bits) - 1)).astype(np.intp)
        # Ignore bucket 0: it holds the all-blank n-grams, which carry no information about the language.
        return rows, buckets, np.where(buckets == 0, 0, counts)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier with a log-prior and n-gram bucket log-probabilities for each language."""

    languages: list[str]
    grams: CharNgramHasher
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        rows, buckets, counts = self.grams.count(texts)
        log_likelihoods = [
            np.bincount(rows, counts * log_probs[buckets], len(texts))
            for log_probs in self.log_probabilities
        ]
        log_joint = np.array(log_likelihoods) + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train_language_model(
    labelled_df: DataFrame,
    max_ngram_length: int = 4,
    hash_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the `text` of all rows with a non-null `lang`. Rows are not deduplicated.

    Args:
        max_ngram_length, hash_bits: see `longest` and `bits` in `CharNgramHasher`.
        smoothing: the pseudocount added to every bucket (additive smoothing).
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", sanitized_text()
    )
    languages = sorted(
        row.lang for row in labelled_df.select("lang").distinct().collect()
    )
    hasher = CharNgramHasher(
        max_ngram_length,
        min(hash_bits, (_MAX_CELLS // max(len(languages), 1)).bit_length() - 1),
    )
    shape = (len(languages), 1 << hasher.bits)

    def count_ngrams(batches: Batches) -> np.ndarray:
        """Count n-grams by language and bucket. The otherwise unused bucket 0 stores each language's text count."""
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            language_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            totals[:, 0] += np.bincount(language_indices, minlength=len(languages))
            for chunk in iter_chunks(batch["text"], CHUNK_BYTES // max_ngram_length):
                rows, buckets, counts = hasher.count(batch["text"][chunk])
                np.add.at(
                    totals.ravel(),
                    language_indices[chunk][rows] * shape[1] + buckets,
                    counts,
                )
        return totals

    totals = sum_partition_arrays(
        labelled_df, count_ngrams, shape[0] * shape[1]
    ).reshape(shape)
    text_counts = totals[:, 0]
    smoothed_counts = totals + smoothing
    log_probabilities = np.log(
        smoothed_counts / smoothed_counts[:, 1:].sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        languages, hasher, np.log(text_counts / text_counts.sum()), log_probabilities
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its posterior probability `score`, using only the text.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model was trained on no
    labelled rows. Ties go to the first language in code point order. Texts are never truncated. Every row is
    annotated, including duplicates, and existing columns with the same names are replaced.
    """
    return annotate(documents, model.predict, "lang_pred string, score double")


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase code point, or to 0 for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[[ord(letter) for letter in letters]] = [
        ord(letter.lower()[0]) for letter in letters
    ]
    return table

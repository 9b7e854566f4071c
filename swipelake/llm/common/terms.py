"""Word and stem features that generalize across inflected forms."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipelake.llm.common.arrays import count_unique_values
from swipelake.llm.common.words import ALPHANUMERIC_TABLE, Words

STEM_LENGTHS = range(4, 10)


class Terms:
    """Lowercase terms extracted from a batch of texts.

    Each word yields its stems (prefixes of four to nine characters) and the full word with a trailing space.
    This is language-agnostic, and each term sorts after the more general terms that are its prefixes.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)
        encoded_words = self.words.spellings().dictionary_encode()
        unique_words = encoded_words.dictionary
        self._word_numbers = encoded_words.indices.to_numpy()
        lengths = pc.utf8_length(unique_words)
        stems = (
            pc.if_else(
                pc.greater(lengths, n),
                pc.utf8_slice_codeunits(unique_words, 0, n),
                None,
            )
            for n in STEM_LENGTHS
        )
        # Flattened matrix with a row per term length and a column per distinct word, null where the word is too short.
        self._table = pa.concat_arrays([*stems, unique_words])

    def distinct(self) -> pa.Array:
        """Return the distinct terms in the batch."""
        return self._table.drop_null().unique()

    def count(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse document-term matrix for `vocabulary` in COO format: (rows, columns, counts)."""
        term_indices = self._places_in(vocabulary)
        matched_words = np.flatnonzero(
            (term_indices >= 0).any(axis=0)[self._word_numbers]
        )
        columns = term_indices[:, self._word_numbers[matched_words]]
        flat_indices, counts = count_unique_values(
            (self.words.owners()[matched_words] * len(vocabulary) + columns)[
                columns >= 0
            ]
        )
        return *np.divmod(flat_indices, len(vocabulary)), counts

    def weigh(self, vocabulary: pa.Array, weights: np.ndarray) -> np.ndarray:
        """For each word in the batch, sum the `weights` of its terms that are in `vocabulary`."""
        return np.append(weights, 0)[self._places_in(vocabulary)].sum(axis=0)[
            self._word_numbers
        ]

    def _places_in(self, vocabulary: pa.Array) -> np.ndarray:
        return (
            pc.index_in(self._table, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS) + 1, -1)
        )

"""Random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005), pooled into document features.

Each word has a sparse random index vector, and its word vector is the sum of the index vectors of its
context words across the corpus. Words are hashed into a fixed number of slots, so the embedding table has
the same size for any corpus and is safe to collect and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract_all, transform

from creditloom.functions.draws import SEED
from creditloom.llm.frames import text_or_empty

# Punctuation sequences count as tokens and case is preserved, because both are strong signals of text quality.
WORD_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
WORDS_PER_STEP = 1 << 15
POOLED_LAGS = (1, 2)
SAME_DIRECTION_THRESHOLD = 0.9999


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Embedding table shape, number of signed entries per index vector, and context window size on each side."""

    slots: int = 1 << 15
    dimensions: int = 64
    entries: int = 4
    window: int = 2
    seed: int = SEED

    def words(self, text_column: str) -> Column:
        """Tokenise the text and hash each token to its slot, preserving order."""
        tokens = regexp_extract_all(text_or_empty(text_column), lit(WORD_PATTERN), 0)
        return transform(tokens, lambda token: pmod(F.hash(token), lit(self.slots)))

    def index_vectors(self) -> list[tuple[np.ndarray, int]]:
        """Return the sparse index vectors as one (dimension index per slot, sign) pair for each entry."""
        indices = np.random.default_rng(self.seed).integers(
            self.dimensions, size=(self.entries, self.slots)
        )
        return [
            (dim_indices, (-1) ** entry) for entry, dim_indices in enumerate(indices)
        ]


def learn_word_vectors(
    documents: DataFrame, text_column: str, indexing: RandomIndexingConfig
) -> np.ndarray:
    """Learn one unit vector per slot from the full corpus. Slots with no context words get a zero vector.

    Vectors are mean-centred to remove the common component contributed by the most frequent context words.
    """
    vectors = _normalise_rows(
        sum_context_vectors(documents, text_column, indexing).astype(np.float64)
    )
    has_context = vectors.any(axis=1)
    if has_context.sum() > 1:
        vectors[has_context] -= vectors[has_context].mean(axis=0)
    return _normalise_rows(vectors).astype(np.float32)


def sum_context_vectors(
    documents: DataFrame, text_column: str, indexing: RandomIndexingConfig
) -> np.ndarray:
    """Sum the context words' index vectors per slot. Integer sums make the result independent of partitioning."""
    dim_columns = [f"d{dimension}" for dimension in range(indexing.dimensions)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((indexing.slots, indexing.dimensions), np.int64)
        index_vectors = indexing.index_vectors()
        for batch in batches:
            for words, context_words in _iter_context_pairs(
                batch["words"], indexing.window
            ):
                row_offsets = words.astype(np.int64) * indexing.dimensions
                for dim_indices, sign in index_vectors:
                    np.add.at(
                        sums.ravel(), row_offsets + dim_indices[context_words], sign
                    )
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T], ["slot", *dim_columns]
        )

    schema = ", ".join(f"{name} long" for name in ["slot", *dim_columns])
    partial_sums = documents.select(
        indexing.words(text_column).alias("words")
    ).mapInArrow(sum_partition, schema)
    totals = (
        partial_sums.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in dim_columns))
        .toArrow()
    )
    context_vectors = np.zeros((indexing.slots, indexing.dimensions), np.int64)
    context_vectors[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_columns]
    )
    return context_vectors


def pool_documents(documents: pa.ListArray, vectors: np.ndarray) -> np.ndarray:
    """Pool each document's list of word slots into one feature row. Empty documents get zeros.

    The features are the mean word vector, its norm and, for each lag, the mean cosine similarity of word pairs at
    that lag and the fraction of pairs with the same direction. Mean pooling alone cannot detect repetition.
    """
    dimensions = vectors.shape[1]
    features = np.zeros((len(documents), dimensions + 1 + 2 * len(POOLED_LAGS)))
    slots = documents.values.to_numpy()
    offsets = documents.offsets.to_numpy()
    for row, doc_start, doc_end in zip(features, offsets, offsets[1:]):
        similarity_stats = row[dimensions + 1 :].reshape(-1, 2)
        for start in range(doc_start, doc_end, WORDS_PER_STEP):
            chunk = vectors.take(
                slots[start : min(start + WORDS_PER_STEP + max(POOLED_LAGS), doc_end)],
                axis=0,
            )
            row[:dimensions] += chunk[:WORDS_PER_STEP].sum(axis=0)
            for sums, lag in zip(similarity_stats, POOLED_LAGS):
                cosines = np.einsum("ij,ij->i", chunk[:-lag], chunk[lag:])[
                    :WORDS_PER_STEP
                ]
                sums += cosines.sum(), np.count_nonzero(
                    cosines > SAME_DIRECTION_THRESHOLD
                )
    features /= np.maximum(np.diff(offsets), 1)[:, None]
    features[:, dimensions] = np.linalg.norm(features[:, :dimensions], axis=1)
    return features


def _iter_context_pairs(
    documents: pa.ListArray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (word, context word) pairs within each document, in chunks of bounded size."""
    slots = documents.values.to_numpy()
    offsets = documents.offsets.to_numpy()
    for start in range(offsets[0], offsets[-1], WORDS_PER_STEP):
        chunk = slots[start : min(start + WORDS_PER_STEP + window, offsets[-1])]
        doc_ids = np.repeat(
            np.arange(len(documents)),
            np.diff(np.clip(offsets, start, start + len(chunk))),
        )
        for lag in range(1, window + 1):
            left_idx = np.flatnonzero(
                (doc_ids[:-lag] == doc_ids[lag:])[:WORDS_PER_STEP]
            )
            words = chunk[left_idx]
            context_words = chunk[left_idx + lag]
            yield words, context_words
            yield context_words, words


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

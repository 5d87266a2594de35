"""Document quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from creditloom.functions.sql import named_columns
from creditloom.llm.frames import (
    select_with_passthrough,
    column,
    restore,
    text_or_empty,
)
from creditloom.llm.network import Network, fit_calibrated_network
from creditloom.llm.word_vectors import (
    POOLED_LAGS,
    RandomIndexingConfig,
    learn_word_vectors,
    pool_documents,
)
from creditloom.operators.arrow_tasks import matrix_to_list_array


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is determined by ``indexing``: 8 MB with the default settings."""

    indexing: RandomIndexingConfig
    vectors: np.ndarray
    network: Network

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the document is high quality, based only on its full text.

        Null, empty and blank texts score 0. Identical texts get identical scores. No shuffle is required.
        """
        broadcast_vectors = documents.sparkSession.sparkContext.broadcast(self.vectors)
        network = self.network

        @arrow_udf("double")
        def predict_probability(words: pa.Array) -> pa.Array:
            has_words = words.value_lengths().to_numpy() > 0
            return pa.array(
                network.probabilities(pool_documents(words, broadcast_vectors.value))
                * has_words
            )

        return restore(
            select_with_passthrough(
                documents, score=predict_probability(self.indexing.words(text_column))
            ),
            documents,
            "score",
        )


def fit_quality_model(
    documents: DataFrame,
    labels_df: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = 20_000,
    indexing: RandomIndexingConfig = RandomIndexingConfig(),
) -> QualityModel:
    """Learn word vectors from all documents and train the network on those labelled 0 or 1 in ``labels_df``.

    Training uses at most ``max_training_rows`` labelled documents, sampled by id hash; only their pooled
    features are collected to the driver. Null ids, other label values and ids with conflicting labels are
    dropped. Documents that share an id are deduplicated, keeping the text that sorts first. If either class is
    missing, every text with words scores the smoothed positive rate, which is 0.5 when there are no labels.
    """
    vectors = learn_word_vectors(documents, text_column, indexing)
    broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

    @arrow_udf("array<double>")
    def extract_features(words: pa.Array) -> pa.Array:
        return matrix_to_list_array(pool_documents(words, broadcast_vectors.value))

    texts_df = documents.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    numeric_labels_df = labels_df.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    sample_df = _sample_training_rows(
        texts_df, numeric_labels_df, max_training_rows, indexing.seed
    )
    training_table = (
        sample_df.select(
            "draw", "label", extract_features(indexing.words("text")).alias("features")
        )
        .toArrow()
        .sort_by("draw")
    )
    broadcast_vectors.unpersist()

    n_features = indexing.dimensions + 1 + 2 * len(POOLED_LAGS)
    features = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    scale = _feature_scale(features, indexing.dimensions)
    network = fit_calibrated_network(
        features, training_table["label"].to_numpy(), scale, indexing.seed
    )
    return QualityModel(indexing, vectors, network)


def _sample_training_rows(
    texts_df: DataFrame, labels_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled texts. Sampling uses ids only, so unsampled texts are never shuffled."""
    label_range_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(*named_columns(label="min(label)", highest="max(label)"))
    )
    valid_labels_df = label_range_df.filter("label = highest").join(
        texts_df.select("id"), "id", "left_semi"
    )
    sampled_df = (
        valid_labels_df.withColumn("draw", xxhash64(lit(seed), "id"))
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    return (
        texts_df.join(broadcast(sampled_df), "id")
        .groupBy("id", "draw", "label")
        .agg(*named_columns(text="min(text)"))
    )


def _feature_scale(features: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each feature's standard deviation, scaling the mean vector as one block so it does not dominate."""
    std = features.std(axis=0) if len(features) else np.ones(features.shape[1])
    std[:dimensions] = np.linalg.norm(std[:dimensions]) / 2
    return np.where(std > 1e-9, std, 1)

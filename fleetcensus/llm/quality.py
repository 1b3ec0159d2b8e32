"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
In each epoch, every task trains on its partition of the examples and the resulting optimiser states
are averaged. Only these fixed-size states are collected to the driver.

Each word has two representations: its spelling and its shape (the character classes of its first
and last character, and whether it repeats the previous word). Shape n-grams generalise to unseen
vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from fleetcensus.llm.arrays import enumerate_runs, mix64
from fleetcensus.llm.rows import bounded_sample, deduplicate_by_key, texts_by_id
from fleetcensus.llm.words import Words, text_chunks
from fleetcensus.workspace import checkpoint

EXAMPLES_PER_TASK = 4000

# Map letters and digits to their character class. Non-ASCII bytes count as lower-case letters.
_BYTE_CLASS = np.arange(256)
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")


@dataclass(frozen=True)
class TrainingConfig:
    """Feature and optimiser hyperparameters. At most ``max_examples`` labelled rows are used."""

    max_examples: int = 24_000
    max_ngram: int = 2
    hash_bits: int = 18
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.1
    seed: int = 0

    @property
    def dimension(self) -> int:
        """The number of weights. The last one is the intercept."""
        return (1 << self.hash_bits) + 1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights and the training configuration that defines their features."""

    weights: np.ndarray
    training: TrainingConfig

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        weights, training = self.weights, self.training

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for chunk in text_chunks([pa.record_batch({"text": texts})]):
                row_idx, features, values = _extract_features(chunk["text"], training)
                margins.append(
                    np.bincount(row_idx, weights[features] * values, chunk.num_rows)
                )
            return pa.array(
                0.5 + 0.5 * np.tanh((np.concatenate(margins) + weights[-1]) / 2)
            )

        return probability(text)


def fit(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the ``text`` of documents that have a ``quality`` of 0 or 1 in ``labels``.

    The tables are joined on ``doc_id``. Rows with a null id or a null or invalid label are ignored,
    and duplicate ids resolve to the maximum text and label. Null texts are treated as empty and
    long texts are not truncated. With no training examples, every text scores 0.5. The result is
    independent of row order and partitioning. Extra columns are ignored regardless of their names.
    """
    texts = texts_by_id(documents)
    clean_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    )
    clean_labels = deduplicate_by_key(
        clean_labels.filter("quality IN (0, 1)"), "doc_id", "quality"
    )
    matched_labels = clean_labels.join(texts, "doc_id", "semi")
    sampled_labels = checkpoint(
        bounded_sample(matched_labels, "doc_id", training.max_examples, training.seed)
    )

    state = np.zeros((2, training.dimension))
    if num_tasks := math.ceil(sampled_labels.count() / EXAMPLES_PER_TASK):
        shuffle_key = xxhash64("doc_id", lit(training.seed))
        examples = checkpoint(
            texts.join(broadcast(sampled_labels), "doc_id")
            .repartitionById(num_tasks, pmod(shuffle_key, lit(num_tasks)).cast("int"))
            .sortWithinPartitions(shuffle_key)
        )
        for _ in range(training.epochs):
            results = examples.mapInArrow(
                partial(_train_epoch, state, training), "state binary"
            )
            states = [np.frombuffer(row.state, np.float32) for row in results.collect()]
            state = np.mean(states, axis=0, dtype=float).reshape(2, -1)
    return QualityModel(training.weights(*state), training)


def _extract_features(
    texts: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix of the square roots of n-gram frequencies, sorted by row."""
    words = Words.of(texts)
    row_idx, position = enumerate_runs(words.counts)
    word_hashes = words.hashes()
    is_repeat = (word_hashes == np.roll(word_hashes, 1)) & (position > 0)
    first_class = _BYTE_CLASS[words.data[words.starts]]
    last_class = _BYTE_CLASS[words.data[words.ends - 1]]
    shape_hashes = mix64(first_class << 9 | last_class << 1 | is_repeat)

    bits, key_arrays = training.hash_bits, []
    for unigrams in (word_hashes, shape_hashes):
        ngrams = unigrams
        for lag in range(training.max_ngram):
            if lag:
                ngrams = mix64(np.roll(ngrams, 1), lag) ^ unigrams
            keys = row_idx << bits | (ngrams >> np.uint64(64 - bits)).view(np.int64)
            key_arrays.append(keys[position >= lag])
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    return (
        keys >> bits,
        keys & ((1 << bits) - 1),
        np.sqrt(counts / words.counts[keys >> bits]),
    )


def _train_epoch(
    start: np.ndarray, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    z, n = state = start.copy()
    for chunk in text_chunks(batches):
        row_idx, features, values = _extract_features(chunk["text"], training)
        bounds = np.searchsorted(row_idx, np.arange(chunk.num_rows + 1))
        for label, (row_start, row_end) in zip(
            chunk["quality"].to_pylist(), pairwise(bounds)
        ):
            row_features = np.append(
                features[row_start:row_end], training.dimension - 1
            )
            row_values = np.append(values[row_start:row_end], 1.0)
            old_z, old_n = z[row_features], n[row_features]
            weights = training.weights(old_z, old_n)
            gradient = (
                0.5 + 0.5 * math.tanh(weights @ row_values / 2) - label
            ) * row_values
            n[row_features] = new_n = old_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha
            z[row_features] = old_z + gradient - sigma * weights
    yield pa.record_batch({"state": [state.astype(np.float32).tobytes()]})

"""Validate embeddings for comparison and convert them to NumPy matrices."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size, struct

from fleetcensus.llm.rows import deduplicate_by_key


class Vectors(NamedTuple):
    """A DataFrame of ``vec_id`` and ``embedding``, with its row count and embedding dimension."""

    rows: DataFrame
    count: int
    dimension: int


def filter_valid_vectors(df: DataFrame, dimension: int | None = None) -> Vectors:
    """Keep the embeddings that are finite, non-zero and of length ``dimension``.

    ``dimension`` defaults to the most common length, with ties going to the larger one. Rows with
    a null ``vec_id`` are dropped, and the rest are deduplicated by ``vec_id``, keeping the maximum
    embedding.
    """
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors = df.select(col("vec_id").cast("long"), embedding)
    # Spark orders NaN above infinity, so this predicate rejects NaN, infinity and null.
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding").filter(
        is_finite & exists("embedding", lambda x: x != 0)
    )
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    if dimension is not None:
        length_counts = length_counts.filter(col("length") == dimension)
    most_common = length_counts.agg(F.max(struct("count", "length"))).first()[0]
    count, dimension = most_common or (0, dimension or 1)
    return Vectors(vectors.filter(size("embedding") == dimension), count, dimension)


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow column of embeddings to a float64 matrix with one row per embedding."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit L2 norm, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

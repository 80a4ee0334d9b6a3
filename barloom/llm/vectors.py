"""Validate embedding vectors and convert them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark orders NaN above infinity, so one comparison rules out both.
_VALID_VECTOR_CONDITION = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one (vec_id, embedding) row per id, dropping null ids and null, zero or non-finite vectors.

    Duplicate ids are resolved by keeping the greatest vector in sort order.
    """
    return (
        vectors.filter(_VALID_VECTOR_CONDITION)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count the vectors of each dimension, in ascending order of dimension."""
    return dict(sorted(vectors.groupBy(F.size("embedding")).count().collect()))


def to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )

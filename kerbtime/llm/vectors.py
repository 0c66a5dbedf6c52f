"""Embeddings as columns and as matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """False for a vector that is null, empty or zero, or has a null or non-finite component."""
    finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        finite & exists(vector, lambda component: component != 0), lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more usable vectors of equal length, as rows of doubles."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """The rows at length one, however large or small their components; zero rows stay zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).clip(tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)

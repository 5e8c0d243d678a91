"""Shared embedding utilities: vector validation and Arrow list / NumPy matrix conversion."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelworks.llm.texts import to_list_array


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite components."""
    # Sorting puts null first and NaN last.
    sorted_values = F.sort_array(vector)
    return (F.get(sorted_values, 0) > -math.inf) & (F.array_max(vector) < math.inf)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View one or more equal-length Arrow lists as the rows of a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

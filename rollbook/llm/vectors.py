"""Helpers for integer vectors, as DataFrame columns and as NumPy matrices within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, transform, when

# Sentinel lower than any inner product that :func:`choose_exact_dtype` allows.
NO_SCORE = -(2**62)


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, quantise_component)


def select_valid_vectors(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``extra_cols``, dropping rows with a null value or component."""
    typed = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>"), *extra_cols
    )
    return typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))


def to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the longest vector)."""
    vectors = vectors.combine_chunks()
    if width is not None:
        vectors = pc.list_slice(vectors, 0, width)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def choose_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial inner product exactly."""
    upper_bound = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    for dtype, bits in ((np.float32, 23), (np.float64, 52), (np.int64, 61)):
        if upper_bound < 2**bits:
            return dtype
    raise OverflowError("inner products of these vectors may not fit in 64 bits")

"""Embeddings as vectors of whole numbers, whose inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole numbers beyond this size are refused, so that inner products of thousands of dimensions fit a long.
LARGEST = 2**26


def is_sound(vector: Column) -> Column:
    """True for vectors whose components are all there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; one beyond ``LARGEST`` stops the job."""
    too_large = F.raise_error(F.lit(f"a vector component times {scale} is beyond {LARGEST}"))

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) > LARGEST, too_large).otherwise(F.floor(scaled)).cast("int")

    return F.transform(vector, whole)


def integer_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id, x`` and the columns named in ``others``, one row for each ``vec_id``.

    ``x`` holds the whole numbers of ``embedding``.  Rows with a null in one of
    these columns, or with a null or non-finite component, are left out.  Of
    several rows with one ``vec_id`` the least counts.
    """
    rows = vectors.where(is_sound(F.col("embedding"))).dropna(subset=["vec_id", *others])
    numbers = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(whole_numbers(F.col("embedding"), scale).alias("x"), *others).alias("row"))
    return numbers.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(lists: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """A line for each list of numbers, filled up with zeros to the longest list or to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths, values = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(lists), max(width, lengths.max(initial=0))), values.dtype)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = values
    return filled


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, best first; of equal ones the earlier place comes first."""
    places = np.arange(len(scores))
    if count < len(scores):
        edge = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > edge)
        places = np.concatenate([above, np.flatnonzero(scores == edge)[: count - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


def dealt(rows: DataFrame, groups: int, name: str) -> DataFrame:
    """``rows`` with the number of the group, of even size, that each falls into by its ``vec_id``."""
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(max(groups, 1))).cast("int"))


def repeated_for(rows: DataFrame, groups: int, name: str) -> DataFrame:
    """``rows`` once for each of the ``groups`` of another table that they are to meet."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))))

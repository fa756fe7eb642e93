"""Whole-number vectors and their exact products, shared by the searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * component) of every component, worked out as a double."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("long"))


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, x`` with floor(scale * component) of every usable vector.

    A null id or vector and null or non-finite components make a row unusable.
    Rows of one id count once, with the smallest of their vectors.
    """
    rows = rows.where(F.col("vec_id").isNotNull()).where(usable(F.col("embedding")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole(F.col("embedding"), scale)).alias("x"))


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of a column of lists, one after another."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def matrix(table: pa.Table, column: str = "x") -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return flat(table, column).reshape(table.num_rows, -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; through floating point where that is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_copies(x: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest ids of each distinct row; more of them can't be among the best ``k``."""
    by_id = np.argsort(ids, kind="stable")
    _, group = np.unique(x[by_id], axis=0, return_inverse=True)
    return by_id[best_of_each(group.ravel(), np.zeros(len(ids)), np.arange(len(ids)), k)]


def best_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties to the smaller id; sorted by group, then rank."""
    order = np.lexsort((ids, -score, group))
    grouped = group[order]
    return order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < k]

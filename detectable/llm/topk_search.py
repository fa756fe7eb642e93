"""Exact nearest vectors by integer inner product, with a uniform threshold.

The components of all vectors are cut into slices, so a score is the sum of a few
partial scores, and each slice of each block of rows has its own list of these.
Three phases find the best ``k`` sums:

1. every list gives its ``k`` highest entries; the sums of these rows, gathered
   over all blocks, give each query a safe cutoff: its k-th best score so far;
2. the cutoff goes to every block. A row whose entries all lie below an equal
   share of the cutoff can't reach it, so only rows with a sufficient entry stay;
3. their scores are worked out exactly, and each block gives its best ``k``.

Blocks have a bounded size, and no list leaves its block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from detectable.llm.storage import stored
from detectable.llm.vectors import best_of_each, first_copies, integer_vectors, matrix, products

SLICES = 4
#: Vectors in a block, of queries and of candidates.
QUERY_BLOCK = 1024
ROW_BLOCK = 4096

SCORES = "query_id long, vec_id long, score long"


def _slices(width: int) -> list[slice]:
    cuts = np.linspace(0, width, min(SLICES, max(1, width)) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _best_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's best of the rows that the lists point to.

    Without a cutoff these are the ``k`` highest entries of each list, and with
    one all rows that have a sufficient entry.
    """
    found = [np.empty(0, np.int64)] * 3
    if queries.num_rows and rows.num_rows:
        own, ids, q, x = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), matrix(queries), matrix(rows)
        keep = first_copies(x, ids, k + 1)  # one more, as a query may find itself
        ids, x = ids[keep], x[keep]
        lists = [products(q[:, cut], x[:, cut]) for cut in _slices(x.shape[1])]
        score, listed = sum(lists), np.zeros((len(own), len(ids)), bool)
        if "cutoff" in queries.column_names:
            # Below any score if the query has fewer than k candidates.
            cutoff = queries["cutoff"].fill_null(-(1 << 62)).to_numpy()[:, None]
            share = -(-cutoff // len(lists))
            for entries in lists:
                listed |= entries >= share
            listed &= score >= cutoff
        else:
            most = min(k + 1, len(ids))
            for entries in lists:
                np.put_along_axis(listed, np.argpartition(entries, len(ids) - most, axis=1)[:, len(ids) - most :], True, 1)
        at, col = np.nonzero(listed & (own[:, None] != ids))
        best = best_of_each(at, score[at, col], ids[col], k)
        at, col = at[best], col[best]
        found = [own[at], ids[col], score[at, col]]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))


def _best_of_blocks(queries: DataFrame, rows: DataFrame, n_queries: int, n_rows: int, k: int) -> DataFrame:
    """The best ``k`` rows of each query among what the blocks give, with their ``rank``."""
    across, down = -(-n_queries // QUERY_BLOCK), -(-n_rows // ROW_BLOCK)
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ("width", "across", "down")
    q = queries.withColumn("across", place(across)).withColumn("down", every(down)).withColumn("width", F.size("x"))
    r = rows.withColumn("down", place(down)).withColumn("across", every(across)).withColumn("width", F.size("x"))
    given = q.groupBy(*keys).cogroup(r.groupBy(*keys)).applyInArrow(lambda a, b: _best_in_block(a, b, k), SCORES)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return given.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, never the query itself.

    Both tables hold ``vec_id, x`` as :func:`integer_vectors` gives them. Returns
    ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``; fewer rows
    where fewer exist. Only vectors of equal length are compared. Empty tables
    give an empty result.
    """
    queries, rows = stored(queries.select("vec_id", "x"), "queries"), stored(rows.select("vec_id", "x"), "rows")
    sizes = max(1, queries.count()), max(1, rows.count())
    cutoffs = _best_of_blocks(queries, rows, *sizes, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    told = queries.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "x", "cutoff")
    return _best_of_blocks(told, rows, *sizes, k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all."""
    rows = stored(integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "vectors")
    return nearest(rows.where("vec_id % 100 = 0"), rows)

"""Replication of units over iterations, and their bucket and arm.

Each input row is copied once per iteration with ``explode(sequence(1, K))``
(for many iterations after one exchange of the uncopied rows) and tagged with its bucket. Call this on a rollup,
not on raw facts: hashing costs one MD5 per row and iteration, so hashing
U rolled-up units instead of N raw rows saves (N - U) * K digests.

``n_buckets`` and ``n_iter`` may be Python ints or Columns, so one plan can
serve rows with different settings (a bucket-count sweep, a batch of
requests).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectable.functions.hashing import bucket_hash, bucket_of, iterations, variant_of


# From so many copies of a row on, the rows are spread first.
MANY_ITERATIONS = 100


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over at least the shuffle partitions and the cluster's cores.

    Copying rows K times makes a small input (per-user sums, a month's
    rollup) K times larger after the exchange that produced it; adaptive
    execution may have coalesced that input into one partition, which would
    leave all K-fold work to one task. An explicit partition count is kept
    as it is.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(parts)


def with_iterations(df: DataFrame, n_iter, iteration: str = "iteration") -> DataFrame:
    """Copy each row once per iteration 1..K (``n_iter`` an int or a Column of the rows)."""
    many = not isinstance(n_iter, int) or n_iter >= MANY_ITERATIONS
    return (_spread(df) if many else df).withColumn(iteration, F.explode(iterations(n_iter)))


def assign_buckets(
    df: DataFrame,
    unit: str = "user_id",
    n_buckets=50,
    n_iter=10,
    iteration: str = "iteration",
    bucket: str = "bucket",
) -> DataFrame:
    """Copy each row for iterations 1..K and add its bucket in ``[0, n_buckets)``."""
    out = with_iterations(df, n_iter, iteration)
    return out.withColumn(bucket, bucket_of(F.col(unit), F.col(iteration), _col(n_buckets)))


def assign_variants(
    df: DataFrame, unit: str = "user_id", iteration: str = "iteration", variant: str = "variant"
) -> DataFrame:
    """Add the A/A arm (0 or 1) of each unit in each iteration."""
    return df.withColumn(variant, variant_of(F.col(unit), F.col(iteration)))


def with_bucket_hash(df: DataFrame, unit: str = "user_id", iteration: str = "iteration") -> DataFrame:
    """Add the raw 60-bit bucket hash, to take ``pmod`` by several bucket counts."""
    return df.withColumn("bucket_hash", bucket_hash(F.col(unit), F.col(iteration)))


def unit_assignment(df: DataFrame, unit: str = "user_id", n_buckets=50, n_iter=10) -> DataFrame:
    """One row per distinct non-NULL unit and iteration, with its bucket."""
    units = df.select(F.col(unit).alias(unit)).where(F.col(unit).isNotNull()).distinct()
    return assign_buckets(units, unit, n_buckets, n_iter).select(unit, "iteration", "bucket")

"""Revenue-weighted conversion rate (wCR), evaluated whole inside each bucket.

Inside one bucket a stratum is a ``(vertical, segment_rank)`` value with

    rev_s = sum of rollup revenue     cr_s = sum of conversions / rollup rows
    wcr   = sum_s rev_s * cr_s / sum_s rev_s      (strata with non-NULL rev_s)

The weights are recomputed inside every bucket and span all strata of the
bucket ("full bucketing"), so the bucket-to-bucket spread captures every
covariance of the composite metric. The wCR is NULL, never an error, when
the revenue total is 0 or no stratum has revenue.

The per-bucket value is computed with one aggregate over the cells
(``sum(rev * cr) / sum(rev)``), not a window followed by a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRATA = ["vertical", "segment_rank"]


def _unique(names):
    seen = []
    for name in names:
        if name not in seen:
            seen.append(name)
    return seen


def segment_cells(bucketed: DataFrame, keys: list[str], strata: list[str] | None = None) -> DataFrame:
    """Revenue, conversions and users per ``keys`` and stratum.

    revenue = sum of non-NULL rollup revenue (NULL if none); tickets_cnt =
    sum of non-NULL conversions (0 if none); users = number of rollup rows.
    """
    group = _unique([*keys, *(strata or STRATA)])
    return bucketed.groupBy(*group).agg(
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("tickets_cnt"), F.lit(0)).alias("tickets_cnt"),
        F.count(F.lit(1)).alias("users"),
    )


def segment_weights(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Each stratum's share of its bucket's revenue, and its conversions per user."""
    total = F.sum("revenue").over(Window.partitionBy(*keys))
    return cells.withColumn("share", F.try_divide(F.col("revenue"), total)).withColumn(
        "cr", F.try_divide(F.col("tickets_cnt").cast("double"), F.col("users").cast("double"))
    )


def weighted_conversion(cells: DataFrame, keys: list[str]) -> DataFrame:
    """wCR per ``keys`` from segment cells; NULL when revenue sums to 0."""
    cr = F.try_divide(F.col("tickets_cnt").cast("double"), F.col("users").cast("double"))
    return cells.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col("revenue") * cr), F.sum("revenue")).alias("wcr")
    )

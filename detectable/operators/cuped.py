"""CUPED on bucket metrics: regress the analysis-period value on a pre-period value.

Users are hashed into 2B buckets. Over the buckets of one iteration where
both the pre value x and the current value y exist:

    theta        = cov(x, y) / var(x)          (0 when undefined or < 2 pairs)
    theta_offset = theta * mean(x)
    adjusted     = y - theta * x + theta_offset

Only complete pairs enter theta, its variance and its mean (``regr_slope``,
``regr_avgx`` and ``regr_count`` skip incomplete pairs together), so a
bucket whose users all churned cannot distort the slope. Buckets ``< B``
are kept as one arm; the others only help estimate theta.

The coefficient is a window aggregate over the few hundred bucket rows of
an iteration, so no separate coefficient table is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def with_theta(xy: DataFrame, keys: list[str], x: str = "x", y: str = "y", iteration: str = "iteration") -> DataFrame:
    """Add pairs, theta and theta_offset of each ``keys`` and iteration."""
    w = Window.partitionBy(*keys, iteration)
    pairs = F.regr_count(F.col(y), F.col(x)).over(w)
    slope = F.regr_slope(F.col(y), F.col(x)).over(w)
    avgx = F.regr_avgx(F.col(y), F.col(x)).over(w)
    defined = (pairs >= 2) & slope.isNotNull()
    return (
        xy.withColumn("pairs", pairs)
        .withColumn("theta", F.when(defined, slope).otherwise(F.lit(0.0)))
        .withColumn("theta_offset", F.when(defined, slope * avgx).otherwise(F.lit(0.0)))
    )


def cuped_adjust(xy: DataFrame, keys: list[str], n_buckets, x: str = "x", y: str = "y") -> DataFrame:
    """Adjusted value of each kept bucket (``bucket < n_buckets``) with both x and y.

    ``n_buckets`` (B, the buckets of one arm) is a number or a column name.
    """
    nb = F.col(n_buckets) if isinstance(n_buckets, str) else _col(n_buckets)
    withcoef = with_theta(xy, keys, x, y)
    adjusted = F.col(y) - F.col("theta") * F.col(x) + F.col("theta_offset")
    return (
        withcoef.where((F.col("bucket") < nb) & F.col(x).isNotNull() & F.col(y).isNotNull())
        .withColumn("adjusted", adjusted)
    )

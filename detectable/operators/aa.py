"""A/A statistics: the standardised difference between two untreated arms.

Per iteration, with arm means m_a, sample variances v_a and bucket counts n_a:

    diff = m_0 - m_1      diff_var = v_0 / n_0 + v_1 / n_1
    statistic = diff / sqrt(diff_var)

NULL when an arm has fewer than 2 bucket values or diff_var is 0. Under a
correct bucketing the statistic is close to standard normal, which is what
the normality and calibration reports check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectable.functions.critical import SUPPORTED_ALPHAS, t_critical


def arm_moments(values: DataFrame, keys: list[str], value: str, iteration: str = "iteration", variant: str = "variant") -> DataFrame:
    """One row per ``keys`` and iteration with mean, variance and count of both arms: m0, v0, n0, m1, v1, n1."""
    arms = values.groupBy(*keys, iteration, variant).agg(
        F.avg(value).alias("m"), F.var_samp(value).alias("v"), F.count(value).alias("n")
    )

    def arm(col: str, a: int):
        return F.max(F.when(F.col(variant) == a, F.col(col)))

    return arms.groupBy(*keys, iteration).agg(
        arm("m", 0).alias("m0"), arm("m", 1).alias("m1"),
        arm("v", 0).alias("v0"), arm("v", 1).alias("v1"),
        F.coalesce(arm("n", 0), F.lit(0)).alias("n0"), F.coalesce(arm("n", 1), F.lit(0)).alias("n1"),
    )


def standardised(moments: DataFrame, keys: list[str], iteration: str = "iteration") -> DataFrame:
    """diff, diff_var and statistic of each row of :func:`arm_moments`."""
    diff = F.col("m0") - F.col("m1")
    diff_var = F.col("v0") / F.col("n0") + F.col("v1") / F.col("n1")
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2)
    return moments.select(
        *keys,
        F.col(iteration).cast("int").alias(iteration),
        F.when(ok, diff).alias("diff"),
        F.when(ok, diff_var).alias("diff_var"),
        F.when(ok & (diff_var != 0), diff / F.sqrt(diff_var)).alias("statistic"),
    )


def aa_statistics(values: DataFrame, keys: list[str], value: str, iteration: str = "iteration", variant: str = "variant") -> DataFrame:
    """One row per ``keys`` and iteration with diff, diff_var and statistic."""
    return standardised(arm_moments(values, keys, value, iteration, variant), keys, iteration)


def normality(stats: DataFrame, keys: list[str], value: str = "statistic", threshold=None) -> DataFrame:
    """n, mean, sample stddev, skewness, excess kurtosis and the Jarque-Bera test.

    Skewness ``m3 / m2^1.5`` and kurtosis ``m4 / m2^2 - 3`` use central
    moments dividing by n (Spark's ``skewness`` and ``kurtosis``);
    ``jb = n / 6 * (skewness^2 + kurtosis^2 / 4)`` and, with two degrees of
    freedom, ``p_value = exp(-jb / 2)``. With a ``threshold`` column,
    ``share_outside`` is the share of values whose magnitude exceeds it.
    """
    x = F.col(value)
    aggs = [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
    ]
    if threshold is not None:
        outside = F.count(F.when(F.abs(x) > threshold, 1)).cast("double")
        aggs.append(F.try_divide(outside, F.count(x).cast("double")).alias("share_outside"))
    agg = stats.groupBy(*keys).agg(*aggs)
    jb = F.col("n") / 6.0 * (F.col("skewness") * F.col("skewness") + F.col("kurtosis") * F.col("kurtosis") / 4.0)
    return agg.withColumn("jb", jb).withColumn("p_value", F.exp(-F.col("jb") / 2.0))


def rejection_rates(stats: DataFrame, n_buckets, alphas=SUPPORTED_ALPHAS, value: str = "statistic") -> DataFrame:
    """Per alpha: non-NULL statistics, those beyond the two-sided t value at B buckets, and their share.

    The alphas are exploded onto the statistics, so every level is one
    grouping key of the same aggregate.
    """
    levels = stats.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    t_value = t_critical(F.col("alpha"), F.lit(n_buckets))
    return levels.groupBy("alpha").agg(
        F.count(value).alias("iterations"),
        F.count(F.when(F.abs(F.col(value)) > t_value, 1)).alias("rejections"),
    ).withColumn("rate", F.try_divide(F.col("rejections").cast("double"), F.col("iterations").cast("double")))

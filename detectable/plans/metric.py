"""MDE of the caller's own metric on any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.functions.critical import check_alpha, check_buckets
from detectable.operators.assignment import assign_buckets
from detectable.operators.metrics import ratio_summary, total_summary
from detectable.operators.moments import fill_empty_buckets
from detectable.plans.common import ALPHA, N_BUCKETS, N_ITER


def _bucket_sums(df: DataFrame, unit: str, num: Column, den: Column, by: list[str], n_buckets: int, n_iter: int) -> DataFrame:
    """Sums of ``num`` and ``den`` per group, iteration and bucket; a heavy unit is summed before it is copied."""
    rows = df.select(*by, F.col(unit).alias("_unit"), num.cast("double").alias("num"), den.cast("double").alias("den"))
    rows = rows.where("_unit is not null and num is not null and den is not null")
    units = rows.groupBy(*by, "_unit").agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
    sums = assign_buckets(units, "_unit", n_buckets, n_iter).groupBy(*by, "iteration", "bucket")
    return fill_empty_buckets(sums.agg(F.sum("num").alias("num"), F.sum("den").alias("den")), by, n_buckets, ["num", "den"])


def _column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value if isinstance(value, Column) else F.lit(value)


def mde_additive(
    df: DataFrame, unit: str, num: str | Column, by=(), alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Smallest detectable relative change of a total, such as revenue, when ``unit`` is randomised.

    Rows without a unit or value are left out; there is one result for each
    group of ``by`` that has other rows.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    sums = _bucket_sums(df, unit, _column(num), F.lit(1), list(by), n_buckets, n_iter)
    return total_summary(sums, list(by), n_buckets, alpha, "num")


def mde_ratio(
    df: DataFrame, unit: str, num: str | Column, den: str | Column | int = 1, by=(),
    alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER,
) -> DataFrame:
    """Smallest detectable relative change of sum(num) / sum(den) by the delta method; with ``den=1``, of a mean per row."""
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    sums = _bucket_sums(df, unit, _column(num), _column(den), list(by), n_buckets, n_iter)
    return ratio_summary(sums, list(by), n_buckets, alpha, "num", "den")


def mde_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What change of the average order value could be detected when customers are randomised."""
    return mde_ratio(spark.read.parquet(f"{data_dir}/orders.parquet"), "o_custkey", "o_totalprice")

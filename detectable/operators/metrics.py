"""Bucket metrics and their MDE summaries, as DataFrame-to-DataFrame compositions.

Two families:

* **Totals and ratios of purchases.** Purchases are de-duplicated by
  ``purchase_id``, summed per user (partial aggregation keeps a heavy buyer
  to one row per map task), hashed to buckets, summed per bucket and
  zero-filled so that every iteration has exactly B bucket values.
* **Weighted conversion of the user rollup.** The rollup is hashed to
  buckets and reduced to segment cells, and each non-empty bucket's wCR is
  evaluated whole; empty buckets are skipped and ``min_buckets`` reports
  the fewest values any iteration had.

Every function takes ``keys``: extra grouping columns carried to the result
(a vertical, a month, a request id, a candidate bucket count), so a grid of
analyses is one plan, not a Python loop of jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectable.functions.dates import per_day
from detectable.operators.assignment import MANY_ITERATIONS, assign_buckets, assign_variants
from detectable.operators.conversion import STRATA, segment_cells, weighted_conversion
from detectable.operators.moments import delta_ratio, fill_empty_buckets, iteration_moments, pair_moments, summarize
from detectable.operators.resplits import resplit_sums

PURCHASE_VALUES = ["amount", "purchases", "items"]


def _param(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def _iterations(value):
    """A fixed iteration count stays an int, so copying knows how many copies it makes."""
    return value if isinstance(value, int) else _param(value)


# ---------------------------------------------------------------- purchases


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id (repeated deliveries are identical copies)."""
    return purchases.dropDuplicates(["purchase_id"])


def user_purchase_sums(purchases: DataFrame, keys: list[str] | None = None, keep_groups: bool = False) -> DataFrame:
    """Per ``keys`` and user: amount (sum of non-NULL), purchases (rows), items (sum of non-NULL).

    With ``keep_groups`` purchases without a user make a row too. It falls into
    no bucket, but a group that has nothing else still gets a result.
    """
    keys = keys or []
    return (
        purchases.where(F.lit(keep_groups) | F.col("user_id").isNotNull())
        .groupBy(*keys, "user_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("items_cnt").alias("items"),
        )
    )


def bucket_purchase_totals(user_sums: DataFrame, keys: list[str], n_buckets, n_iter, fill: bool = True) -> DataFrame:
    """amount, purchases and items per ``keys``, iteration and bucket; empty buckets 0."""
    bucketed = assign_buckets(user_sums, "user_id", _param(n_buckets), _iterations(n_iter))
    totals = bucketed.groupBy(*keys, "iteration", "bucket").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
    )
    if not fill:
        return totals
    return fill_empty_buckets(totals, keys, n_buckets, PURCHASE_VALUES)


def total_summary(totals: DataFrame, keys: list[str], n_buckets, alpha, value: str = "amount") -> DataFrame:
    """MDE of a bucket total (every iteration has B values)."""
    return summarize(iteration_moments(totals, keys, value), keys, n_buckets, alpha)


def ratio_moments(totals: DataFrame, keys: list[str], num: str, den: str) -> DataFrame:
    """Per iteration: moments of the two bucket sums and the delta-method ratio variance."""
    return delta_ratio(pair_moments(totals, keys, num, den))


def ratio_summary(totals: DataFrame, keys: list[str], n_buckets, alpha, num: str, den: str) -> DataFrame:
    """Delta-method MDE of sum(num) / sum(den) over buckets."""
    per_it = ratio_moments(totals, keys, num, den).select(
        *keys, "iteration", F.col("ratio").alias("m"), F.col("ratio_var").alias("v"), F.col("n")
    )
    return summarize(per_it, keys, n_buckets, alpha)


def bucket_value_summary(values: DataFrame, keys: list[str], value: str, n_buckets, alpha) -> DataFrame:
    """MDE of a metric evaluated whole per bucket; NULL bucket values are skipped."""
    return summarize(iteration_moments(values, keys, value), keys, n_buckets, alpha)


def full_bucketing_values(
    units: DataFrame, keys: list[str], metric, n_buckets, n_iter, unit: str = "user_id"
) -> DataFrame:
    """Bucket ``units`` K times and evaluate ``metric`` whole inside each non-empty bucket.

    ``metric`` is an aggregate Column (such as ``sum(a) / sum(b)``), or a
    function ``(bucketed, group_columns) -> DataFrame`` returning one
    ``value`` per group for composites that need more than one aggregation
    step (as wCR does). Output: ``keys``, iteration, bucket, value.
    """
    bucketed = assign_buckets(units, unit, _param(n_buckets), _iterations(n_iter))
    group = [*keys, "iteration", "bucket"]
    if isinstance(metric, Column):
        return bucketed.groupBy(*group).agg(metric.alias("value"))
    return metric(bucketed, group).select(*group, "value")


def full_bucketing_summary(
    units: DataFrame, keys: list[str], metric, n_buckets, n_iter, alpha, unit: str = "user_id"
) -> DataFrame:
    """MDE of a composite metric by full bucketing: the metric of each bucket is one value."""
    values = full_bucketing_values(units, keys, metric, n_buckets, n_iter, unit)
    return bucket_value_summary(values, keys, "value", n_buckets, alpha)


# ------------------------------------------------------------ weighted conversion


def bucket_wcr(
    rollup: DataFrame,
    keys: list[str],
    n_buckets,
    n_iter,
    period=None,
    arms: bool = False,
) -> DataFrame:
    """wCR (and daily wCR) of each ``keys``, iteration[, variant] and non-empty bucket.

    ``period`` (a date, or a column name such as ``event_month``) fixes the
    number of days for ``daily_wcr``; without it only ``wcr`` is returned.
    """
    group = [*keys, "iteration", *(["variant"] if arms else []), "bucket"]
    whole_numbers = isinstance(rollup.schema["user_id"].dataType, T.IntegralType)
    if isinstance(n_buckets, int) and isinstance(n_iter, int) and n_iter >= MANY_ITERATIONS and whole_numbers:
        strata = [*keys, *[s for s in STRATA if s not in keys]]
        cells = resplit_sums(rollup, strata, ["revenue", "tickets_cnt"], n_buckets, n_iter, arms=arms).fillna(0.0, "tickets_cnt")
    else:
        bucketed = assign_buckets(rollup, "user_id", _param(n_buckets), _iterations(n_iter))
        cells = segment_cells(assign_variants(bucketed) if arms else bucketed, group)
    values = weighted_conversion(cells, group)
    if period is None:
        return values
    if isinstance(period, (dt.date, dt.datetime)):
        period_col = F.lit(period if not isinstance(period, dt.datetime) else period.date())
    else:
        period_col = _param(period)
    return values.withColumn("daily_wcr", per_day(F.col("wcr"), period_col))


def wcr_summary(rollup: DataFrame, keys: list[str], n_buckets, n_iter, alpha, period) -> DataFrame:
    """MDE of daily wCR for each ``keys`` group."""
    values = bucket_wcr(rollup, keys, n_buckets, n_iter, period)
    return bucket_value_summary(values, keys, "daily_wcr", n_buckets, alpha)

"""Preparation of the user mart: exact de-duplication and the user rollup.

The mart may hold any number of rows per user, month and stratum, and some
rows are delivered twice. The rollup keeps one row per
``(event_month, user_id, vertical, segment_rank)`` with the **maximum**
revenue and the **sum** of conversions over distinct source rows.

Plan shape: de-duplication groups by every column (an exchange hashed on the
whole row, so one heavy account spreads over all partitions), then the
rollup groups by user and stratum with map-side partial aggregation, so a
heavy account reaches the second exchange as at most one row per map task.
No step partitions raw rows by user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLUP_KEYS = ["event_month", "user_id", "vertical", "segment_rank"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) are kept once."""
    return df.dropDuplicates()


def with_nobody(rows: DataFrame) -> DataFrame:
    """``rows`` and one more that has no user and nothing else.

    It falls into no bucket and adds nothing, but where there are no other rows
    an estimate is then NULL instead of missing.
    """
    nobody = rows.sparkSession.range(1).select(F.lit(None).cast(rows.schema["user_id"].dataType).alias("user_id"))
    return rows.unionByName(nobody, allowMissingColumns=True)


def usable_activity(activity: DataFrame, months=None, where: Column | None = None, groups=None) -> DataFrame:
    """Distinct activity rows with a user, optionally restricted to some months.

    With ``groups`` (column names, besides the month) rows without a user stay
    too, with nothing but their group: it has a result even if all of its rows
    lack a user.

    The month filter compares the bare column with literals, so it reaches the
    Parquet scan as a pushed filter (and prunes partitions of a table
    partitioned by month).
    """
    known = F.col("user_id").isNotNull()
    if groups is None:
        rows = activity.where(known)
    else:
        kept = ["event_month", *groups]
        rows = activity.select(*[c if c in kept else F.when(known, F.col(c)).alias(c) for c in activity.columns])
    if months is not None:
        months = list(months) if isinstance(months, (list, tuple, set)) else [months]
        rows = rows.where(F.col("event_month").isin(*months))
    if where is not None:
        rows = rows.where(where)
    return distinct_rows(rows)


def rollup_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Roll distinct activity rows up to one row per user and stratum (and ``keys``).

    revenue is the maximum non-NULL revenue, tickets_cnt the sum of non-NULL
    conversions (NULL when all are NULL), row_count the number of rows.
    """
    group = [*(keys or []), *[k for k in ROLLUP_KEYS if k not in (keys or [])]]
    return rows.groupBy(*group).agg(
        F.max("revenue").alias("revenue"),
        F.sum("tickets_cnt").alias("tickets_cnt"),
        F.count(F.lit(1)).alias("row_count"),
    )


def monthly_rollup(activity: DataFrame, months=None, where: Column | None = None) -> DataFrame:
    """The monthly user rollup of every (or the given) month."""
    return rollup_rows(usable_activity(activity, months, where))


def unit_rollup(activity: DataFrame, period, where: Column | None = None) -> DataFrame:
    """One month of the rollup: one row per user, vertical and segment rank."""
    return monthly_rollup(activity, [period], where).select(
        "user_id", "event_month", "vertical", "segment_rank", "revenue", "tickets_cnt"
    )

"""Which earlier behaviour explains most of what users spend next, used as CUPED covariates of the total amount.

A covariate of a bucket is a sum over its users, so every user carries all
covariates in one row and is hashed once per iteration; the covariates become
rows only in the bucket table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.functions.critical import check_alpha, check_buckets
from detectable.functions.dates import as_utc_instant, month_of, next_month_of, previous_month, utc_month
from detectable.operators.assignment import assign_buckets
from detectable.operators.cuped import cuped_adjust
from detectable.operators.moments import fill_empty_buckets, iteration_moments, summarize
from detectable.operators.rollup import rollup_rows, usable_activity, with_nobody
from detectable.plans.amount import clean_purchases
from detectable.plans.common import ALPHA, N_BUCKETS, N_ITER, PERIOD
from detectable.sources.tables import read_user_activity

# In the order in which they are used together.
COVARIATES = ("amount", "purchases", "items", "revenue", "tickets", "active_users")
MAX_MONTHS_BACK = 3


def _months_before(period, n: int) -> list:
    months = [month_of(period)]
    for _ in range(n):
        months.append(previous_month(months[-1]))
    return months[1:]


def covariate_buckets(spark: SparkSession, data_dir: str, period, months_back: int, n_buckets: int, n_iter: int) -> DataFrame:
    """Per iteration and bucket: y, the amount of the period, and ``<covariate>_<k>`` over the k months before it.

    An empty bucket has 0 everywhere; users without earlier activity stay in y.
    """
    period, before = month_of(period), _months_before(period, months_back)
    window = (F.col("purchased_at") >= F.lit(as_utc_instant(before[-1]))) & (F.col("purchased_at") < F.lit(as_utc_instant(next_month_of(period))))
    purchases = clean_purchases(spark, data_dir, window & F.col("user_id").isNotNull()).withColumn("month", utc_month(F.col("purchased_at")))
    rollup = rollup_rows(usable_activity(read_user_activity(spark, data_dir), before)).withColumnRenamed("event_month", "month")

    def since(k: int, value: Column) -> Column:
        return F.when((F.col("month") >= F.lit(before[k - 1])) & (F.col("month") < F.lit(period)), value).cast("double")

    backs = range(1, months_back + 1)
    bought = {"amount": F.col("amount"), "purchases": F.lit(1), "items": F.col("items_cnt")}
    done = {"revenue": F.col("revenue"), "tickets": F.col("tickets_cnt")}
    sums = lambda values: [F.sum(since(k, v)).alias(f"{name}_{k}") for name, v in values.items() for k in backs]
    buyers = purchases.groupBy("user_id").agg(F.sum(F.when(F.col("month") == F.lit(period), F.col("amount"))).alias("y"), *sums(bought))
    active = rollup.groupBy("user_id").agg(*sums(done), *[F.max(since(k, F.lit(1))).alias(f"active_users_{k}") for k in backs])
    columns = ["y", *[f"{name}_{k}" for name in COVARIATES for k in backs]]
    users = buyers.unionByName(active, allowMissingColumns=True).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in columns])
    bucketed = assign_buckets(with_nobody(users), "user_id", n_buckets, n_iter)
    totals = bucketed.groupBy("iteration", "bucket").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns])
    return fill_empty_buckets(totals, [], n_buckets, columns)


def cuped_covariate_search(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of the total amount after CUPED, for each covariate over the last 1, 2 or 3 months."""
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    buckets = covariate_buckets(spark, data_dir, period, MAX_MONTHS_BACK, 2 * n_buckets, n_iter)
    each = [
        F.struct(F.lit(name).alias("covariate"), F.lit(k).alias("months_back"), F.col(f"{name}_{k}").alias("x"))
        for name in COVARIATES for k in range(1, MAX_MONTHS_BACK + 1)
    ]
    keys = ["covariate", "months_back"]
    adjusted = cuped_adjust(buckets.select("iteration", "bucket", "y", F.inline(F.array(*each))), keys, n_buckets)
    found = summarize(iteration_moments(adjusted, keys, "adjusted"), keys, n_buckets, alpha)
    raw = iteration_moments(adjusted, keys, "y").groupBy(*keys).agg(F.avg("v").alias("raw"))
    return found.join(raw, keys).select(*keys, "mean", "variance", "mde", F.try_divide("variance", "raw").alias("variance_ratio"))


# A covariate of which the earlier ones leave no more than this share of its variance adds nothing.
COLLINEAR = 1e-9


def _joint_fits(buckets: pd.DataFrame, n_kept: int) -> pd.DataFrame:
    """One iteration's adjusted mean and variance with the first 0, 1, ... covariates together.

    Each covariate is freed of the earlier ones first, so its own part of y is a
    single projection.
    """
    y = buckets["y"].to_numpy()
    rest, total = y - y.mean(), ((y - y.mean()) ** 2).sum()
    kept, basis, rows = buckets["bucket"].to_numpy() < n_kept, [], []
    for c in range(len(COVARIATES) + 1):
        if c:
            x = buckets[f"{COVARIATES[c - 1]}_1"].to_numpy()
            own = x - x.mean()
            variance = (own**2).sum()
            for _ in range(2):  # the second pass removes what rounding left
                for b in basis:
                    own = own - (own @ b) * b
            left = (own**2).sum()
            if variance > 0 and left > COLLINEAR * variance:
                basis.append(own / np.sqrt(left))
                rest = rest - (rest @ basis[-1]) * basis[-1]
        adjusted = (rest + y.mean())[kept]
        # Without variance of y there is nothing to explain.
        explained = None if total == 0 else 1 - (rest**2).sum() / total if basis else 0.0
        rows.append((c, int(buckets["iteration"].iloc[0]), adjusted.mean(), adjusted.var(ddof=1), len(adjusted), explained))
    return pd.DataFrame(rows, columns=["covariates", "iteration", "m", "v", "n", "explained"])


def mde_cuped_joint_covariates(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of the total amount after CUPED with the first 0 to 6 covariates of the last month at once.

    An iteration's regression has one row per bucket, 2B in all.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    buckets = covariate_buckets(spark, data_dir, period, 1, 2 * n_buckets, n_iter)
    fits = buckets.groupBy("iteration").applyInPandas(
        lambda rows: _joint_fits(rows, n_buckets), "covariates int, iteration int, m double, v double, n int, explained double"
    )
    found = summarize(fits, ["covariates"], n_buckets, alpha)
    explained = fits.groupBy("covariates").agg(F.avg("explained").alias("explained"))
    return found.join(explained, "covariates").select("covariates", "mean", "variance", "mde", "explained")

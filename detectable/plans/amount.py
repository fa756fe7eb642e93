"""Jobs on purchase amounts: totals, ratios, CUPED and A/A checks of amounts.

Plan shape shared by every job: one scan of ``purchases`` with pushed
filters, de-duplication by ``purchase_id`` (an exchange keyed by the unique
id, immune to a heavy buyer), a per-user sum (map-side partial aggregation
keeps a heavy buyer to one row per task), one MD5 per user and iteration,
bucket sums reduced map-side to at most K * B rows per task, and
statistics over those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.functions.critical import SUPPORTED_ALPHAS, check_alpha, check_buckets
from detectable.functions.dates import as_utc_instant, month_of, next_month_of, utc_month
from detectable.functions.hashing import digest60
from detectable.operators.aa import aa_statistics, rejection_rates
from detectable.operators.assignment import assign_buckets, with_bucket_hash, with_iterations
from detectable.operators.cuped import cuped_adjust
from detectable.operators.metrics import (
    bucket_purchase_totals,
    bucket_value_summary,
    distinct_purchases,
    full_bucketing_values,
    ratio_moments,
    ratio_summary,
    total_summary,
    user_purchase_sums,
)
from detectable.operators.moments import fill_empty_buckets, iteration_moments, summarize
from detectable.operators.resplits import resplit_sums
from detectable.operators.rollup import with_nobody
from detectable.plans.common import (
    ALPHA,
    BUCKET_OF_SQL,
    BUCKET_SQL,
    DOF_SQL,
    ITERATIONS_SQL,
    VARIANT_SQL,
    N_BUCKETS,
    N_ITER,
    PERIOD,
    PRE_PERIOD,
    T_VALUES_SQL,
)
from detectable.sources.storage import write_result
from detectable.sources.tables import read_purchases

SUMMARY = ["n_buckets", "min_buckets", "mean", "variance", "t_value", "mde"]
# Bucket counts compared by the bucket-count study of totals.
AMOUNT_BUCKET_CANDIDATES = (10, 20, 30, 50, 100, 200)


def clean_purchases(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Purchases read with the declared schema, one row per purchase_id.

    ``where`` is applied before de-duplication (copies are identical, so the
    result is the same) so that it reaches the Parquet scan as a pushed filter.
    """
    purchases = read_purchases(spark, data_dir)
    if where is not None:
        purchases = purchases.where(where)
    return distinct_purchases(purchases)


def bucket_totals(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """amount, purchases and items per iteration and bucket; all K * B rows, empty ones 0."""
    users = with_nobody(user_purchase_sums(clean_purchases(spark, data_dir)))
    return bucket_purchase_totals(users, [], n_buckets, n_iter).select("iteration", "bucket", "amount", "purchases", "items")


def bucket_moments(spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER) -> DataFrame:
    """Per iteration: means, variances and covariance of bucket amount and purchase count,
    with the delta-method variance of their ratio."""
    totals = bucket_totals(spark, data_dir, n_buckets, n_iter)
    return ratio_moments(totals, [], "amount", "purchases").select(
        F.col("iteration").cast("int"), "n", "mean_num", "mean_den", "var_num", "var_den", "covar", "ratio", "ratio_var"
    )


def _total_mde(purchases: DataFrame, keys, alpha, n_buckets, n_iter) -> DataFrame:
    sums = user_purchase_sums(purchases, keys, keep_groups=bool(keys))
    totals = bucket_purchase_totals(sums if keys else with_nobody(sums), keys, n_buckets, n_iter)
    return total_summary(totals, keys, n_buckets, alpha)


def _aov_mde(purchases: DataFrame, keys, alpha, n_buckets, n_iter, den: str = "purchases") -> DataFrame:
    complete = F.col("amount").isNotNull()
    if den == "items":
        complete &= F.col("items_cnt").isNotNull()
    # An incomplete purchase counts for nobody, but its group stays.
    kept = purchases.withColumn("user_id", F.when(complete, F.col("user_id"))) if keys else purchases.where(complete)
    sums = user_purchase_sums(kept, keys, keep_groups=bool(keys))
    totals = bucket_purchase_totals(sums if keys else with_nobody(sums), keys, n_buckets, n_iter)
    return ratio_summary(totals, keys, n_buckets, alpha, "amount", den)


def mde_total_amount(
    spark: SparkSession,
    data_dir: str,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
    root: str | None = None,
) -> DataFrame:
    """MDE of the total purchase amount per bucket; written to the results table."""
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    result = _total_mde(clean_purchases(spark, data_dir), [], alpha, n_buckets, n_iter)
    return write_result(result.select(*SUMMARY), "mde_total_amount", root)


def mde_average_order_value(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Delta-method MDE of the average purchase amount (sum of amounts / purchases)."""
    check_alpha(alpha)
    return _aov_mde(clean_purchases(spark, data_dir), [], alpha, n_buckets, n_iter).select(*SUMMARY)


def mde_price_per_item(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Delta-method MDE of amount per item (sum of amounts / sum of items)."""
    check_alpha(alpha)
    return _aov_mde(clean_purchases(spark, data_dir), [], alpha, n_buckets, n_iter, den="items").select(*SUMMARY)


def mde_amount_by_channel(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of total amount for each channel value as stored (NULL channel left out)."""
    check_alpha(alpha)
    purchases = clean_purchases(spark, data_dir, F.col("channel").isNotNull())
    return _total_mde(purchases, ["channel"], alpha, n_buckets, n_iter).select("channel", *SUMMARY)


def mde_purchases_by_vertical(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Delta-method MDE of the average purchase amount for each vertical."""
    check_alpha(alpha)
    return _aov_mde(clean_purchases(spark, data_dir), ["vertical"], alpha, n_buckets, n_iter).select("vertical", *SUMMARY)


def mde_total_amount_by_month(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of total amount for each UTC calendar month of purchase."""
    check_alpha(alpha)
    purchases = clean_purchases(spark, data_dir).withColumn("purchase_month", utc_month(F.col("purchased_at")))
    return _total_mde(purchases, ["purchase_month"], alpha, n_buckets, n_iter).select("purchase_month", *SUMMARY)


def mde_by_duration(
    spark: SparkSession,
    data_dir: str,
    start=dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc),
    durations=(7, 14, 21, 28),
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
) -> DataFrame:
    """MDE of total amount after an experiment has run 7, 14, 21 and 28 days.

    Each purchase is tagged with every duration whose window contains it, so
    all durations come from one scan and one set of per-user sums.
    """
    check_alpha(alpha)
    start = as_utc_instant(start)
    longest = start + dt.timedelta(days=max(durations))
    purchases = clean_purchases(
        spark, data_dir, (F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(longest))
    )
    offset = F.unix_micros(F.col("purchased_at")) - F.unix_micros(F.lit(start))
    tagged = purchases.withColumn(
        "days",
        F.explode(F.filter(F.array(*[F.lit(int(d)) for d in durations]), lambda d: d.cast("bigint") * 86_400_000_000 > offset)),
    )
    # A row of no user for each duration, so that one without purchases has a result too.
    every = spark.range(1).select(F.explode(F.array(*[F.lit(int(d)) for d in durations])).alias("days"))
    tagged = tagged.unionByName(every, allowMissingColumns=True)
    return _total_mde(tagged, ["days"], alpha, n_buckets, n_iter).select(F.col("days").cast("int"), *SUMMARY)


def bucket_count_study_amount(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_iter: int = N_ITER, candidates=AMOUNT_BUCKET_CANDIDATES
) -> DataFrame:
    """MDE of total amount for each candidate bucket count (hash once, ``pmod`` by each)."""
    check_alpha(alpha)
    users = with_nobody(user_purchase_sums(clean_purchases(spark, data_dir)))
    hashed = with_bucket_hash(with_iterations(users, n_iter))
    swept = hashed.withColumn("n_buckets", F.explode(F.array(*[F.lit(int(b)) for b in candidates]))).withColumn(
        "bucket", F.pmod(F.col("bucket_hash"), F.col("n_buckets").cast("bigint")).cast("int")
    )
    totals = swept.groupBy("n_buckets", "iteration", "bucket").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    filled = fill_empty_buckets(totals, ["n_buckets"], "n_buckets", ["amount"])
    return summarize(iteration_moments(filled, ["n_buckets"], "amount"), ["n_buckets"], "n_buckets", alpha).select(*SUMMARY)


def _cuped_amount_pairs(spark: SparkSession, data_dir: str, keys: list[str], pre_period, period, n_buckets: int, n_iter: int) -> DataFrame:
    """Amount of the pre month (x) and the period (y) in each of the 2B buckets; empty ones 0.

    Each group of ``keys`` has its buckets, also one whose purchases all lack a user.
    """
    pre, cur = month_of(pre_period), month_of(period)
    first = as_utc_instant(pre)
    last = as_utc_instant(next_month_of(cur))
    window = (F.col("purchased_at") >= F.lit(first)) & (F.col("purchased_at") < F.lit(last))
    purchases = clean_purchases(spark, data_dir, window).withColumn("month", utc_month(F.col("purchased_at")))
    purchases = purchases.where(F.col("month").isin(pre, cur))
    users = purchases.where(F.lit(bool(keys)) | F.col("user_id").isNotNull()).groupBy(*keys, "user_id").agg(
        F.sum(F.when(F.col("month") == F.lit(pre), F.col("amount"))).alias("x"),
        F.sum(F.when(F.col("month") == F.lit(cur), F.col("amount"))).alias("y"),
    )
    bucketed = assign_buckets(users if keys else with_nobody(users), "user_id", 2 * n_buckets, n_iter)
    totals = bucketed.groupBy(*keys, "iteration", "bucket").agg(
        F.coalesce(F.sum("x"), F.lit(0.0)).alias("x"), F.coalesce(F.sum("y"), F.lit(0.0)).alias("y")
    )
    return fill_empty_buckets(totals, keys, 2 * n_buckets, ["x", "y"])


def mde_cuped_total_amount(
    spark: SparkSession,
    data_dir: str,
    pre_period=PRE_PERIOD,
    period=PERIOD,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
) -> DataFrame:
    """MDE of total amount after CUPED with each bucket's pre-month amount as covariate.

    Users go to 2B buckets; x and y are the bucket sums of the two months
    (empty 0); theta comes from all 2B buckets and buckets ``< B`` are kept.
    """
    check_alpha(alpha)
    adjusted = cuped_adjust(_cuped_amount_pairs(spark, data_dir, [], pre_period, period, n_buckets, n_iter), [], n_buckets)
    return summarize(iteration_moments(adjusted, [], "adjusted"), [], n_buckets, alpha).select(*SUMMARY)


def mde_cuped_total_amount_by_vertical(
    spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """``mde_cuped_total_amount`` of each vertical, with the share of variance that the month before explains."""
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    keys = ["vertical"]
    xy = _cuped_amount_pairs(spark, data_dir, keys, pre_period, period, n_buckets, n_iter)
    summary = summarize(iteration_moments(cuped_adjust(xy, keys, n_buckets), keys, "adjusted"), keys, n_buckets, alpha)
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    shares = xy.groupBy(*keys, "iteration").agg(F.when(varies, F.regr_r2("y", "x")).alias("r2"))
    explained = shares.groupBy(*keys).agg(F.avg("r2").alias("explained"))
    return summary.join(explained, "vertical").select("vertical", *SUMMARY, "explained")


def _per_bucket_mean(spark: SparkSession, data_dir: str, n_buckets: int, n_iter: int, per: str) -> DataFrame:
    """Amount per buyer (``per='buyers'``) or per purchase of each non-empty bucket."""
    purchases = clean_purchases(spark, data_dir, F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    users = purchases.groupBy("user_id").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("purchases"))
    count = F.count(F.lit(1)) if per == "buyers" else F.sum("purchases")
    metric = F.try_divide(F.sum("amount"), count.cast("double"))
    return full_bucketing_values(users, [], metric, n_buckets, n_iter)


def mde_amount_per_buyer_full_bucketed(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of amount per buyer evaluated whole in each non-empty bucket (full bucketing)."""
    check_alpha(alpha)
    values = _per_bucket_mean(spark, data_dir, n_buckets, n_iter, "buyers")
    return bucket_value_summary(values, [], "value", n_buckets, alpha).select(*SUMMARY)


def mde_method_comparison_aov(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Average purchase amount MDE by the delta method and by full bucketing, side by side."""
    check_alpha(alpha)
    delta = mde_average_order_value(spark, data_dir, alpha, n_buckets, n_iter).withColumn("method", F.lit("delta"))
    values = _per_bucket_mean(spark, data_dir, n_buckets, n_iter, "purchases")
    full = bucket_value_summary(values, [], "value", n_buckets, alpha).withColumn("method", F.lit("full"))
    return delta.select("method", *SUMMARY).unionByName(full.select("method", *SUMMARY))


def arm_bucket_sums(bucketed: DataFrame, keys: list[str], n_buckets: int) -> DataFrame:
    """Amount of each arm in every bucket of every iteration; an arm or bucket without users has 0."""
    arms = ["arm_0", "arm_1"]
    sums = [F.coalesce(F.sum(F.when(F.col("variant") == a, F.col("amount"))), F.lit(0.0)).alias(name) for a, name in enumerate(arms)]
    filled = fill_empty_buckets(bucketed.groupBy(*keys, "iteration", "bucket").agg(*sums), keys, n_buckets, arms)
    return filled.select(*keys, "iteration", "bucket", F.posexplode(F.array(*arms)).alias("variant", "amount"))


def aa_false_positive_rate_amount(
    spark: SparkSession,
    data_dir: str,
    n_buckets: int = N_BUCKETS,
    n_iter: int = 1000,
    alphas=SUPPORTED_ALPHAS,
) -> DataFrame:
    """Share of A/A splits of total amount that look significant at each supported alpha."""
    users = with_nobody(user_purchase_sums(clean_purchases(spark, data_dir)))
    values = arm_bucket_sums(resplit_sums(users, [], ["amount"], n_buckets, n_iter), [], n_buckets)
    return rejection_rates(aa_statistics(values, [], "amount"), n_buckets, alphas)


def approx_mde_sampled_users(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
) -> DataFrame:
    """Total-amount MDE estimated from a hash sample of whole users.

    A user is kept when a hash with its own salt falls below ``fraction``, so
    the sample is repeatable and keeps all of a kept user's purchases. Bucket
    totals of the sample shrink by ``fraction`` and their relative spread
    grows by ``1 / sqrt(fraction)``; the full-table estimate is therefore
    ``mde_sample * sqrt(fraction)``. Both are returned, with the sampled
    mean and variance rescaled to the whole table.
    """
    check_alpha(alpha)
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    scale = 1 << 60
    key = F.concat(F.col("user_id").cast("string"), F.lit(":s"))
    purchases = clean_purchases(spark, data_dir, digest60(key) < F.lit(int(fraction * scale)))
    sample = _total_mde(purchases, [], alpha, n_buckets, n_iter)
    return sample.select(
        F.lit(float(fraction)).alias("fraction"),
        "n_buckets",
        "min_buckets",
        (F.col("mean") / fraction).alias("mean"),
        (F.col("variance") / fraction).alias("variance"),
        "t_value",
        F.col("mde").alias("mde_sample"),
        (F.col("mde") * (fraction ** 0.5)).alias("mde"),
    )


# ------------------------------------------------------------- reference SQL

# Amount, purchases and items per iteration and bucket (50 x 10, empty buckets 0), one row per purchase.
BUCKET_TOTALS_SQL = f"""
WITH users AS (
    SELECT user_id, sum(amount) AS amount, count(*) AS purchases, sum(items_cnt) AS items
    FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL GROUP BY user_id
), cells AS (
    SELECT iteration, {BUCKET_SQL} AS bucket, sum(amount) AS amount, sum(purchases) AS purchases, sum(items) AS items
    FROM users, {ITERATIONS_SQL} AS i GROUP BY ALL
), grid AS (
    SELECT iteration, CAST(range AS INTEGER) AS bucket FROM {ITERATIONS_SQL} AS i, range(0, 50)
)
SELECT grid.iteration, grid.bucket, coalesce(cells.amount, 0.0) AS amount,
       CAST(coalesce(cells.purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(cells.items, 0) AS BIGINT) AS items
FROM grid LEFT JOIN cells USING (iteration, bucket)
"""

# MDE of total amount per bucket: alpha 0.05, 50 buckets, 10 iterations.
MDE_TOTAL_AMOUNT_SQL = f"""
WITH per_iteration AS (
    SELECT iteration, avg(amount) AS m, var_samp(amount) AS v FROM ({BUCKET_TOTALS_SQL}) GROUP BY iteration
), summary AS (SELECT avg(m) AS mean, avg(v) AS variance FROM per_iteration)
SELECT 50 AS n_buckets, 50 AS min_buckets, mean, variance, t.t_value,
       CASE WHEN mean <> 0 THEN t.t_value * sqrt(2 * variance / 50) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = 40
"""


# Moments of the bucket totals per iteration, with the delta-method variance of amount / purchases.
BUCKET_MOMENTS_SQL = f"""
WITH m AS (
    SELECT iteration, CAST(count(*) AS INTEGER) AS n, avg(amount) AS mean_num, avg(purchases) AS mean_den,
           var_samp(amount) AS var_num, var_samp(purchases) AS var_den, covar_samp(amount, purchases) AS covar
    FROM ({BUCKET_TOTALS_SQL}) GROUP BY iteration
)
SELECT iteration, n, mean_num, mean_den, var_num, var_den, covar,
       CASE WHEN mean_den <> 0 THEN mean_num / mean_den END AS ratio,
       CASE WHEN mean_den <> 0 THEN var_num / (mean_den * mean_den)
            - 2 * mean_num * covar / (mean_den * mean_den * mean_den)
            + mean_num * mean_num * var_den / (mean_den * mean_den * mean_den * mean_den) END AS ratio_var
FROM m
"""


def _delta_ratio_mde_sql(den: str, where: str, key: str = "0") -> str:
    """Delta-method MDE of sum(amount) / sum(den) per value of ``key`` (50 buckets, 10 iterations, alpha 0.05)."""
    return f"""
WITH p AS (SELECT DISTINCT * FROM purchases WHERE {where}),
cells AS (
    SELECT {key} AS k, iteration, {BUCKET_SQL} AS bucket, sum(amount) AS x, sum({den}) AS y
    FROM p, {ITERATIONS_SQL} AS i GROUP BY ALL
), grid AS (
    SELECT k, iteration, CAST(range AS INTEGER) AS bucket
    FROM (SELECT DISTINCT {key} AS k FROM p) AS keys, {ITERATIONS_SQL} AS i, range(0, 50)
), filled AS (
    SELECT grid.k, grid.iteration, coalesce(cells.x, 0.0) AS x, CAST(coalesce(cells.y, 0) AS DOUBLE) AS y
    FROM grid LEFT JOIN cells USING (k, iteration, bucket)
), m AS (
    SELECT k, iteration, avg(x) AS mx, avg(y) AS my, var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS c
    FROM filled GROUP BY k, iteration
), per_iteration AS (
    SELECT k, CASE WHEN my <> 0 THEN mx / my END AS r,
           CASE WHEN my <> 0 THEN vx / (my * my) - 2 * mx * c / (my * my * my) + mx * mx * vy / (my * my * my * my) END AS v
    FROM m
), summary AS (SELECT k, avg(r) AS mean, avg(v) AS variance FROM per_iteration GROUP BY k)
SELECT k, 50 AS n_buckets, 50 AS min_buckets, mean, variance, t.t_value,
       CASE WHEN mean <> 0 THEN t.t_value * sqrt(2 * variance / 50) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="50")}
"""


def _total_mde_sql(source: str, key: str) -> str:
    """MDE of total amount per value of ``key`` over distinct purchases ``source`` (50 buckets, 10 iterations)."""
    return f"""
WITH p AS ({source}),
cells AS (
    SELECT {key} AS k, iteration, {BUCKET_SQL} AS bucket, sum(amount) AS amount
    FROM p, {ITERATIONS_SQL} AS i WHERE user_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT k, iteration, CAST(range AS INTEGER) AS bucket
    FROM (SELECT DISTINCT {key} AS k FROM p WHERE user_id IS NOT NULL) AS keys, {ITERATIONS_SQL} AS i, range(0, 50)
), filled AS (
    SELECT grid.k, grid.iteration, coalesce(cells.amount, 0.0) AS amount
    FROM grid LEFT JOIN cells USING (k, iteration, bucket)
), per_iteration AS (
    SELECT k, iteration, avg(amount) AS m, var_samp(amount) AS v FROM filled GROUP BY k, iteration
), summary AS (SELECT k, avg(m) AS mean, avg(v) AS variance FROM per_iteration GROUP BY k)
SELECT k, 50 AS n_buckets, 50 AS min_buckets, mean, variance, t.t_value,
       CASE WHEN mean <> 0 THEN t.t_value * sqrt(2 * variance / 50) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = 40
"""


_ROW_SUMMARY = "n_buckets, min_buckets, mean, variance, t_value, mde"

# Delta-method MDE of the average purchase amount (one unit per purchase).
MDE_AVERAGE_ORDER_VALUE_SQL = (
    f"SELECT {_ROW_SUMMARY} FROM ({_delta_ratio_mde_sql('1', 'user_id IS NOT NULL AND amount IS NOT NULL')})"
)

# Delta-method MDE of amount per item.
MDE_PRICE_PER_ITEM_SQL = (
    f"SELECT {_ROW_SUMMARY} FROM ("
    f"{_delta_ratio_mde_sql('items_cnt', 'user_id IS NOT NULL AND amount IS NOT NULL AND items_cnt IS NOT NULL')})"
)

# Delta-method MDE of the average purchase amount for each vertical on its own purchases.
MDE_PURCHASES_BY_VERTICAL_SQL = (
    f"SELECT k AS vertical, {_ROW_SUMMARY} FROM ("
    f"{_delta_ratio_mde_sql('1', 'user_id IS NOT NULL AND amount IS NOT NULL', 'vertical')})"
)

# MDE of total amount for each UTC calendar month of purchase.
MDE_TOTAL_AMOUNT_BY_MONTH_SQL = (
    f"SELECT k AS purchase_month, {_ROW_SUMMARY} FROM ("
    f"{_total_mde_sql('SELECT DISTINCT * FROM purchases', 'CAST(date_trunc(\'month\', purchased_at) AS DATE)')})"
)

# MDE of total amount for each non-NULL channel value as stored.
MDE_AMOUNT_BY_CHANNEL_SQL = (
    f"SELECT k AS channel, {_ROW_SUMMARY} FROM ("
    f"{_total_mde_sql('SELECT DISTINCT * FROM purchases WHERE channel IS NOT NULL', 'channel')})"
)

# MDE of total amount after 7, 14, 21 and 28 days from 2024-09-01 00:00 UTC.
MDE_BY_DURATION_SQL = (
    f"SELECT CAST(k AS INTEGER) AS days, {_ROW_SUMMARY} FROM ("
    + _total_mde_sql(
        "SELECT p.*, d.days FROM (SELECT DISTINCT * FROM purchases) AS p JOIN (VALUES (7), (14), (21), (28)) AS d(days)"
        " ON p.purchased_at >= TIMESTAMPTZ '2024-09-01 00:00:00+00'"
        " AND p.purchased_at < TIMESTAMPTZ '2024-09-01 00:00:00+00' + d.days * INTERVAL 1 DAY",
        "days",
    )
    + ")"
)

# Full-bucketing MDE of amount per buyer: each non-empty bucket's amount over its distinct buyers.
MDE_AMOUNT_PER_BUYER_FULL_BUCKETED_SQL = f"""
WITH users AS (
    SELECT user_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND amount IS NOT NULL) GROUP BY user_id
), buckets AS (
    SELECT iteration, {BUCKET_SQL} AS bucket, sum(amount) / count(*) AS value
    FROM users, {ITERATIONS_SQL} AS i GROUP BY ALL
), per_iteration AS (
    SELECT iteration, avg(value) AS m, var_samp(value) AS v, count(value) AS n FROM buckets GROUP BY iteration
), summary AS (
    SELECT avg(m) AS mean, avg(v) AS variance, CAST(min(n) AS INTEGER) AS min_buckets, avg(v / n) AS se2
    FROM per_iteration
)
SELECT 50 AS n_buckets, min_buckets, mean, variance, t.t_value,
       CASE WHEN min_buckets >= 2 AND mean <> 0 THEN t.t_value * sqrt(2 * se2) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="summary.min_buckets")}
"""

# MDE of total amount for bucket counts 10, 20, 30, 50, 100 and 200 (alpha 0.05, 10 iterations).
BUCKET_COUNT_STUDY_AMOUNT_SQL = f"""
WITH candidates AS (SELECT * FROM (VALUES (10), (20), (30), (50), (100), (200)) AS c(nb)),
users AS (
    SELECT user_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL GROUP BY user_id
), cells AS (
    SELECT nb, iteration, {BUCKET_OF_SQL.format(b="nb")} AS bucket, sum(amount) AS amount
    FROM users, candidates, {ITERATIONS_SQL} AS i GROUP BY ALL
), grid AS (
    SELECT nb, iteration, CAST(b.range AS INTEGER) AS bucket
    FROM candidates, {ITERATIONS_SQL} AS i, LATERAL (SELECT range FROM range(0, nb)) AS b
), per_iteration AS (
    SELECT grid.nb, grid.iteration, avg(coalesce(cells.amount, 0.0)) AS m, var_samp(coalesce(cells.amount, 0.0)) AS v
    FROM grid LEFT JOIN cells USING (nb, iteration, bucket) GROUP BY grid.nb, grid.iteration
), summary AS (SELECT nb, avg(m) AS mean, avg(v) AS variance FROM per_iteration GROUP BY nb)
SELECT CAST(nb AS INTEGER) AS n_buckets, CAST(nb AS INTEGER) AS min_buckets, mean, variance, t.t_value,
       CASE WHEN mean <> 0 THEN t.t_value * sqrt(2 * variance / nb) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="summary.nb")}
"""

# Share of 1000 A/A splits of total amount beyond the t value, at alpha 0.05, 0.1 and 0.2 (50 buckets per arm).
AA_FALSE_POSITIVE_RATE_AMOUNT_SQL = f"""
WITH its AS (SELECT CAST(range AS INTEGER) AS iteration FROM range(1, 1001)),
users AS (
    SELECT user_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL GROUP BY user_id
), cells AS (
    SELECT iteration, {VARIANT_SQL} AS variant, {BUCKET_SQL} AS bucket, coalesce(sum(amount), 0.0) AS amount
    FROM users, its GROUP BY ALL
), grid AS (
    SELECT iteration, variant, CAST(range AS INTEGER) AS bucket
    FROM (SELECT DISTINCT iteration, variant FROM cells), range(0, 50)
), arms AS (
    SELECT grid.iteration, grid.variant, avg(coalesce(cells.amount, 0.0)) AS m, var_samp(coalesce(cells.amount, 0.0)) AS v
    FROM grid LEFT JOIN cells USING (iteration, variant, bucket) GROUP BY grid.iteration, grid.variant
), stats AS (
    SELECT a0.iteration,
           CASE WHEN a0.v / 50 + a1.v / 50 <> 0 THEN (a0.m - a1.m) / sqrt(a0.v / 50 + a1.v / 50) END AS statistic
    FROM arms AS a0 JOIN arms AS a1 ON a0.iteration = a1.iteration AND a0.variant = 0 AND a1.variant = 1
)
SELECT t.alpha, count(statistic) AS iterations, count(*) FILTER (WHERE abs(statistic) > t.t_value) AS rejections,
       CAST(count(*) FILTER (WHERE abs(statistic) > t.t_value) AS DOUBLE) / count(statistic) AS rate
FROM stats, {T_VALUES_SQL} AS t WHERE t.dof = 40 GROUP BY t.alpha
"""

# CUPED MDE of total amount in 2024-09 with each bucket's 2024-08 amount as covariate (2B = 100 buckets).
MDE_CUPED_TOTAL_AMOUNT_SQL = f"""
WITH p AS (
    SELECT user_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month, amount
    FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL
), users AS (
    SELECT user_id, sum(amount) FILTER (WHERE month = DATE '2024-08-01') AS x,
           sum(amount) FILTER (WHERE month = DATE '2024-09-01') AS y
    FROM p WHERE month IN (DATE '2024-08-01', DATE '2024-09-01') GROUP BY user_id
), cells AS (
    SELECT iteration, {BUCKET_OF_SQL.format(b=100)} AS bucket, sum(x) AS x, sum(y) AS y
    FROM users, {ITERATIONS_SQL} AS i GROUP BY ALL
), filled AS (
    SELECT i.iteration, CAST(b.range AS INTEGER) AS bucket, coalesce(cells.x, 0.0) AS x, coalesce(cells.y, 0.0) AS y
    FROM {ITERATIONS_SQL} AS i CROSS JOIN range(0, 100) AS b
    LEFT JOIN cells ON cells.iteration = i.iteration AND cells.bucket = b.range
), theta AS (
    SELECT iteration, CASE WHEN var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) ELSE 0.0 END AS th, avg(x) AS mx
    FROM filled GROUP BY iteration
), adjusted AS (
    SELECT iteration, y - th * (x - mx) AS a FROM filled JOIN theta USING (iteration) WHERE bucket < 50
), per_iteration AS (SELECT iteration, avg(a) AS m, var_samp(a) AS v FROM adjusted GROUP BY iteration),
summary AS (SELECT avg(m) AS mean, avg(v) AS variance FROM per_iteration)
SELECT 50 AS n_buckets, 50 AS min_buckets, mean, variance, t.t_value,
       CASE WHEN mean <> 0 THEN t.t_value * sqrt(2 * variance / 50) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = 40
"""

# Average purchase amount MDE by the delta method and by full bucketing (non-empty buckets' own ratio).
MDE_METHOD_COMPARISON_AOV_SQL = f"""
WITH users AS (
    SELECT user_id, sum(amount) AS amount, count(*) AS purchases
    FROM (SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND amount IS NOT NULL) GROUP BY user_id
), buckets AS (
    SELECT iteration, {BUCKET_SQL} AS bucket, sum(amount) / sum(purchases) AS value
    FROM users, {ITERATIONS_SQL} AS i GROUP BY ALL
), per_iteration AS (
    SELECT iteration, avg(value) AS m, var_samp(value) AS v, count(value) AS n FROM buckets GROUP BY iteration
), summary AS (
    SELECT avg(m) AS mean, avg(v) AS variance, CAST(min(n) AS INTEGER) AS min_buckets, avg(v / n) AS se2
    FROM per_iteration
)
SELECT 'delta' AS method, * FROM ({MDE_AVERAGE_ORDER_VALUE_SQL})
UNION ALL
SELECT 'full' AS method, 50 AS n_buckets, min_buckets, mean, variance, t.t_value,
       CASE WHEN min_buckets >= 2 AND mean <> 0 THEN t.t_value * sqrt(2 * se2) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="summary.min_buckets")}
"""

# Month-to-date MDE of total amount for every UTC purchase day (50 buckets, 10 iterations, alpha 0.05).
CUMULATIVE_MDE_SQL = f"""
WITH p AS (
    SELECT *, CAST(purchased_at AS DATE) AS day FROM (SELECT DISTINCT * FROM purchases)
), days AS (SELECT DISTINCT day FROM p),
daily AS (
    SELECT day, iteration, {BUCKET_SQL} AS bucket, sum(amount) AS amount
    FROM p, {ITERATIONS_SQL} AS i WHERE user_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT days.day, i.iteration, CAST(b.range AS INTEGER) AS bucket FROM days, {ITERATIONS_SQL} AS i, range(0, 50) AS b
), running AS (
    SELECT grid.day, grid.iteration, grid.bucket,
           sum(coalesce(daily.amount, 0.0)) OVER (
               PARTITION BY date_trunc('month', grid.day), grid.iteration, grid.bucket ORDER BY grid.day
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amount
    FROM grid LEFT JOIN daily USING (day, iteration, bucket)
), per_iteration AS (
    SELECT day, iteration, avg(amount) AS m, var_samp(amount) AS v FROM running GROUP BY day, iteration
), summary AS (SELECT day, avg(m) AS mean, avg(v) AS variance FROM per_iteration GROUP BY day)
SELECT day AS as_of_day, 50 AS n_buckets, 50 AS min_buckets, mean, variance, t.t_value,
       CASE WHEN mean <> 0 THEN t.t_value * sqrt(2 * variance / 50) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = 40
"""

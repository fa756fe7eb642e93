"""A/A validation of the wCR bucketing: untreated arms, statistics, normality.

Users are split into two arms per iteration by a hash with its own salt and
bucketed by the usual bucket hash; wCR is evaluated whole inside each arm's
bucket (revenue shares are computed within the arm). The standardised
difference between arms should look standard normal when the bucketing is
sound. Many iterations (hundreds) are one plan: iterations are exploded
rows, not a loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.functions.critical import t_critical
from detectable.functions.dates import as_date
from detectable.functions.critical import SUPPORTED_ALPHAS
from detectable.operators.aa import aa_statistics, normality, rejection_rates
from detectable.operators.metrics import bucket_wcr
from detectable.operators.rollup import with_nobody
from detectable.plans.common import BUCKET_SQL, ITERATIONS_SQL, N_BUCKETS, N_ITER, PERIOD, T_VALUES_SQL, VARIANT_SQL
from detectable.plans.wcr import period_rollup

# Significance used to count false alarms in the normality and calibration reports.
REPORT_ALPHA = 0.05


def aa_wcr_statistics(rollup: DataFrame, keys: list[str], n_buckets, n_iter, period) -> DataFrame:
    """Per ``keys`` and iteration: diff, diff_var and statistic of daily wCR between arms."""
    values = bucket_wcr(rollup, keys, n_buckets, n_iter, period, arms=True)
    return aa_statistics(values, keys, "daily_wcr")


def aa_check_wcr(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """A/A statistic of daily wCR for each of K re-splits of one month."""
    period = as_date(period)
    stats = aa_wcr_statistics(with_nobody(period_rollup(spark, data_dir, period)), [], n_buckets, n_iter, period)
    return stats.select("iteration", "diff", "diff_var", "statistic")


def aa_normality_report(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = 1000
) -> DataFrame:
    """Distribution of many A/A statistics and its Jarque-Bera normality test."""
    period = as_date(period)
    stats = aa_wcr_statistics(with_nobody(period_rollup(spark, data_dir, period)), [], n_buckets, n_iter, period)
    t_value = t_critical(F.lit(REPORT_ALPHA), F.lit(n_buckets))
    return normality(stats, [], threshold=t_value).select(
        "n", "mean", "stddev", "skewness", "kurtosis", "jb", "p_value", "share_outside"
    )


def aa_calibration_by_vertical(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = 200
) -> DataFrame:
    """Per vertical: mean, spread and false-alarm share of the daily wCR A/A statistic."""
    period = as_date(period)
    rollup = period_rollup(spark, data_dir, period, groups=["vertical"]).where(F.col("vertical").isNotNull())
    stats = aa_wcr_statistics(rollup, ["vertical"], n_buckets, n_iter, period)
    t_value = t_critical(F.lit(REPORT_ALPHA), F.lit(n_buckets))
    x = F.col("statistic")
    return stats.groupBy("vertical").agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.try_divide(F.count(F.when(F.abs(x) > t_value, 1)).cast("double"), F.count(x).cast("double")).alias("share_outside"),
    )


def aa_false_positive_rate_wcr(
    spark: SparkSession,
    data_dir: str,
    period=PERIOD,
    n_buckets: int = N_BUCKETS,
    n_iter: int = 1000,
    alphas=SUPPORTED_ALPHAS,
) -> DataFrame:
    """Share of A/A splits of one month's daily wCR that look significant at each supported alpha.

    The wCR twin of the amount check: under a sound bucketing the rate at
    level alpha should be close to alpha. Statistics as ``aa_check_wcr``.
    """
    period = as_date(period)
    stats = aa_wcr_statistics(with_nobody(period_rollup(spark, data_dir, period)), [], n_buckets, n_iter, period)
    return rejection_rates(stats, n_buckets, alphas)


# ------------------------------------------------------------- reference SQL

# A/A statistic of daily wCR per iteration for September 2024 (50 buckets, 10 iterations),
# with revenue shares computed inside each arm's bucket.
AA_CHECK_WCR_SQL = f"""
WITH rollup AS (
    SELECT user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL)
    GROUP BY user_id, vertical, segment_rank
), cells AS (
    SELECT iteration, {VARIANT_SQL} AS variant, {BUCKET_SQL} AS bucket, vertical, segment_rank,
           sum(revenue) AS revenue, coalesce(sum(tickets_cnt), 0) AS conv, count(*) AS users
    FROM rollup, {ITERATIONS_SQL} AS i GROUP BY ALL
), buckets AS (
    SELECT iteration, variant, bucket, sum(revenue * conv / users) / nullif(sum(revenue), 0) / 30 AS daily_wcr
    FROM cells GROUP BY iteration, variant, bucket
), arms AS (
    SELECT iteration, variant, avg(daily_wcr) AS m, var_samp(daily_wcr) AS v, count(daily_wcr) AS n
    FROM buckets GROUP BY iteration, variant
), paired AS (
    SELECT a0.iteration, a0.m - a1.m AS diff, a0.v / a0.n + a1.v / a1.n AS diff_var, a0.n AS n0, a1.n AS n1
    FROM arms AS a0 JOIN arms AS a1 ON a0.iteration = a1.iteration AND a0.variant = 0 AND a1.variant = 1
)
SELECT iteration,
       CASE WHEN n0 >= 2 AND n1 >= 2 THEN diff END AS diff,
       CASE WHEN n0 >= 2 AND n1 >= 2 THEN diff_var END AS diff_var,
       CASE WHEN n0 >= 2 AND n1 >= 2 AND diff_var <> 0 THEN diff / sqrt(diff_var) END AS statistic
FROM paired
"""


def _aa_statistics_sql(extra_where: str, key: str, iterations: int) -> str:
    """A/A daily wCR statistic per ``key`` value and iteration 1..``iterations`` for September 2024."""
    its = f"(SELECT CAST(range AS INTEGER) AS iteration FROM range(1, {iterations + 1}))"
    return f"""
WITH rollup AS (
    SELECT {key} AS k, user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity
          WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL AND {extra_where})
    GROUP BY k, user_id, vertical, segment_rank
), cells AS (
    SELECT k, iteration, {VARIANT_SQL} AS variant, {BUCKET_SQL} AS bucket, vertical, segment_rank,
           sum(revenue) AS revenue, coalesce(sum(tickets_cnt), 0) AS conv, count(*) AS users
    FROM rollup, {its} AS i GROUP BY ALL
), buckets AS (
    SELECT k, iteration, variant, bucket, sum(revenue * conv / users) / nullif(sum(revenue), 0) / 30 AS daily_wcr
    FROM cells GROUP BY k, iteration, variant, bucket
), arms AS (
    SELECT k, iteration, variant, avg(daily_wcr) AS m, var_samp(daily_wcr) AS v, count(daily_wcr) AS n
    FROM buckets GROUP BY k, iteration, variant
), paired AS (
    SELECT k, iteration, max(CASE WHEN variant = 0 THEN m END) - max(CASE WHEN variant = 1 THEN m END) AS diff,
           max(CASE WHEN variant = 0 THEN v / n END) + max(CASE WHEN variant = 1 THEN v / n END) AS diff_var,
           coalesce(max(CASE WHEN variant = 0 THEN n END), 0) AS n0, coalesce(max(CASE WHEN variant = 1 THEN n END), 0) AS n1
    FROM arms GROUP BY k, iteration
)
SELECT k, iteration,
       CASE WHEN n0 >= 2 AND n1 >= 2 AND diff_var <> 0 THEN diff / sqrt(diff_var) END AS statistic
FROM paired
"""


# Normality of 1000 A/A statistics of daily wCR for September 2024 (Jarque-Bera), with the share beyond t(0.05, 50).
AA_NORMALITY_REPORT_SQL = f"""
WITH s AS (SELECT statistic AS x FROM ({_aa_statistics_sql("TRUE", "0", 1000)}) WHERE statistic IS NOT NULL),
c AS (SELECT count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev FROM s),
m AS (
    SELECT avg(power(x - c.mean, 2)) AS m2, avg(power(x - c.mean, 3)) AS m3, avg(power(x - c.mean, 4)) AS m4,
           avg(CASE WHEN abs(x) > 2.0210753903062737 THEN 1.0 ELSE 0.0 END) AS share_outside
    FROM s, c
), shape AS (
    SELECT c.n, c.mean, c.stddev, m.m3 / power(m.m2, 1.5) AS skewness, m.m4 / (m.m2 * m.m2) - 3 AS kurtosis,
           m.share_outside
    FROM c, m
)
SELECT n, mean, stddev, skewness, kurtosis, n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4) AS jb,
       exp(-(n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4)) / 2) AS p_value, share_outside
FROM shape
"""

# Per non-NULL vertical: count, mean, sample spread and share beyond 2.021075 of 200 A/A statistics.
AA_CALIBRATION_BY_VERTICAL_SQL = f"""
SELECT k AS vertical, count(statistic) AS n, avg(statistic) AS mean, stddev_samp(statistic) AS stddev,
       CAST(count(*) FILTER (WHERE abs(statistic) > 2.0210753903062737) AS DOUBLE) / nullif(count(statistic), 0)
           AS share_outside
FROM ({_aa_statistics_sql("vertical IS NOT NULL", "vertical", 200)}) GROUP BY k
"""

# Share of 1000 A/A statistics of September 2024 daily wCR beyond the t value at each supported alpha.
AA_FALSE_POSITIVE_RATE_WCR_SQL = f"""
SELECT t.alpha, count(s.statistic) AS iterations,
       count(*) FILTER (WHERE abs(s.statistic) > t.t_value) AS rejections,
       CAST(count(*) FILTER (WHERE abs(s.statistic) > t.t_value) AS DOUBLE) / nullif(count(s.statistic), 0) AS rate
FROM ({_aa_statistics_sql("TRUE", "0", 1000)}) AS s, {T_VALUES_SQL} AS t
WHERE t.dof = 40 GROUP BY t.alpha
"""

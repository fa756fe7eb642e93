"""Descriptive jobs on the user mart: assignments, panels, sizes and arrival lag.

These answer the questions asked before an estimate is trusted: are buckets
large and balanced, how heavy are the largest accounts, how many users stay
between months, and how late does a month's data keep arriving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectable.functions.dates import as_date, month_of, utc_midnight
from detectable.operators.assignment import assign_buckets, assign_variants, unit_assignment
from detectable.operators.moments import fill_empty_buckets
from detectable.operators.rollup import distinct_rows, rollup_rows, unit_rollup, usable_activity, with_nobody
from detectable.plans.common import (
    BUCKET_SQL,
    ITERATIONS_SQL,
    N_BUCKETS,
    N_ITER,
    PERIOD,
    PRE_PERIOD,
    VARIANT_SQL,
)
from detectable.sources.storage import write_result
from detectable.sources.tables import read_user_activity

# Binary logarithm of the hashes that a distinct-count sketch keeps.
SKETCH_BITS = 15


def unit_rollup_month(spark: SparkSession, data_dir: str, period=PERIOD) -> DataFrame:
    """One month rolled up to one row per user, vertical and segment rank."""
    return unit_rollup(read_user_activity(spark, data_dir), as_date(period))


def assign_buckets_table(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER, root: str | None = None
) -> DataFrame:
    """Bucket of every user of the mart in each iteration, written as the assignment table."""
    users = read_user_activity(spark, data_dir).select("user_id")
    assignment = unit_assignment(users, "user_id", n_buckets, n_iter)
    return write_result(assignment.select("user_id", F.col("iteration").cast("int"), "bucket"), "bucket_assignment", root)


def assign_variants_table(spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER) -> DataFrame:
    """Bucket and A/A arm of every user of the mart in each iteration."""
    users = read_user_activity(spark, data_dir).select("user_id")
    assignment = assign_variants(unit_assignment(users, "user_id", n_buckets, n_iter))
    return assignment.select("user_id", F.col("iteration").cast("int"), "bucket", "variant")


def pre_post_panel(spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD) -> DataFrame:
    """Each pre-month rollup row with the same user and vertical's current-month rows."""
    pre, cur = month_of(pre_period), month_of(period)
    rollup = rollup_rows(usable_activity(read_user_activity(spark, data_dir), [pre, cur]))
    before = rollup.where((F.col("event_month") == F.lit(pre)) & F.col("vertical").isNotNull()).select(
        "user_id",
        "vertical",
        F.col("segment_rank").alias("segment_rank_pre"),
        F.col("revenue").alias("revenue_pre"),
        F.col("tickets_cnt").alias("tickets_cnt_pre"),
    )
    after = rollup.where((F.col("event_month") == F.lit(cur)) & F.col("vertical").isNotNull()).select(
        "user_id",
        "vertical",
        F.col("segment_rank").alias("segment_rank_post"),
        F.col("revenue").alias("revenue_post"),
        F.col("tickets_cnt").alias("tickets_cnt_post"),
    )
    return before.join(after, ["user_id", "vertical"], "left")


def panel_retention_summary(spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD) -> DataFrame:
    """Per vertical: (user, vertical) pairs of the pre month that stay or churn, and new pairs."""
    pre, cur = month_of(pre_period), month_of(period)
    rows = read_user_activity(spark, data_dir).where(
        F.col("event_month").isin(pre, cur) & F.col("user_id").isNotNull() & F.col("vertical").isNotNull()
    )
    pairs = rows.groupBy("vertical", "user_id").agg(
        F.max(F.col("event_month") == F.lit(pre)).alias("in_pre"),
        F.max(F.col("event_month") == F.lit(cur)).alias("in_post"),
    )
    return pairs.groupBy("vertical").agg(
        F.count(F.when(F.col("in_pre"), 1)).alias("pre_pairs"),
        F.count(F.when(F.col("in_pre") & F.col("in_post"), 1)).alias("retained"),
        F.count(F.when(F.col("in_pre") & ~F.col("in_post"), 1)).alias("churned"),
        F.count(F.when(~F.col("in_pre") & F.col("in_post"), 1)).alias("new_pairs"),
    )


def segment_migration_matrix(spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD) -> DataFrame:
    """Distinct users per (vertical, pre rank, post rank) of the panel; churn shows as NULL post rank."""
    panel = pre_post_panel(spark, data_dir, pre_period, period)
    return panel.groupBy("vertical", "segment_rank_pre", "segment_rank_post").agg(
        F.count_distinct("user_id").alias("users")
    )


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows, rows loaded 7 and 30 days after the month closed, last load time."""
    rows = read_user_activity(spark, data_dir).select("event_month", "loaded_at")
    closed = F.add_months(F.trunc(F.col("event_month"), "month"), 1)
    after7 = F.col("loaded_at") >= utc_midnight(F.date_add(closed, 7))
    after30 = F.col("loaded_at") >= utc_midnight(F.date_add(closed, 30))
    return rows.groupBy("event_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(after7, 1)).alias("after_7_days"),
        F.count(F.when(after30, 1)).alias("after_30_days"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).withColumn("late_share", F.col("after_7_days") / F.col("row_count"))


def top_accounts_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most distinct rows in each month, with their share of the month.

    The ranking filter becomes a per-partition top-k before the exchange, so
    each map task sends at most k rows per month.
    """
    rows = distinct_rows(read_user_activity(spark, data_dir).where(F.col("user_id").isNotNull()))
    per_user = rows.groupBy("event_month", "user_id").agg(F.count(F.lit(1)).alias("row_count"))
    month_rows = per_user.groupBy("event_month").agg(F.sum("row_count").alias("_month_rows"))
    ranked = per_user.withColumn(
        "top_rank",
        F.row_number().over(Window.partitionBy("event_month").orderBy(F.col("row_count").desc(), F.col("user_id").asc())),
    ).where(F.col("top_rank") <= k)
    return ranked.join(month_rows, "event_month").select(
        "event_month",
        F.col("top_rank").cast("int"),
        "user_id",
        "row_count",
        (F.col("row_count") / F.col("_month_rows")).alias("share"),
    )


def bucket_size_profile(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Users, rows, revenue and the largest user's share of rows per bucket for one month."""
    rows = usable_activity(read_user_activity(spark, data_dir), [as_date(period)])
    users = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    bucketed = assign_buckets(with_nobody(users), "user_id", n_buckets, n_iter)
    totals = bucketed.groupBy("iteration", "bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("rows").alias("row_count"),
        F.sum("revenue").alias("revenue"),
        F.max("rows").alias("top_rows"),
    )
    filled = fill_empty_buckets(totals, [], n_buckets, ["users", "row_count", "revenue", "top_rows"])
    return filled.select(
        F.col("iteration").cast("int"),
        "bucket",
        "users",
        "row_count",
        "revenue",
        F.try_divide(F.col("top_rows").cast("double"), F.col("row_count").cast("double")).alias("top_user_share"),
    )


def approx_active_users_by_month(spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Distinct active users per month and vertical, in one pass that shuffles sketches instead of users.

    A theta sketch keeps the lowest hashes of a group's users. It is exact while
    all fit, and off by about 0.6% (one standard deviation) in larger groups.
    """
    rows = read_user_activity(spark, data_dir).where(F.col("user_id").isNotNull())
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", SKETCH_BITS))
    return rows.groupBy("event_month", "vertical").agg(users.alias("users")).select(
        "event_month", "vertical", "users", (F.col("users") / F.lit(float(n_buckets))).alias("users_per_bucket")
    )


def revenue_quantiles_by_vertical(spark: SparkSession, data_dir: str, period=PERIOD, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-user monthly revenue by vertical, exact count and max."""
    rollup = unit_rollup(read_user_activity(spark, data_dir), as_date(period)).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return rollup.groupBy("vertical").agg(
        F.count(F.lit(1)).alias("value_count"), q.alias("_q"), F.max("revenue").alias("max_revenue")
    ).select(
        "vertical",
        "value_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_revenue",
    )


# Standard normal 0.95 quantile, for the Wilson-Hilferty chi-square critical value.
Z_95 = 1.6448536269514722


def bucket_balance_check(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Sample-ratio check of the bucket hash: do one month's users spread evenly over the buckets?

    Per iteration: the month's distinct users, Pearson's chi-square of users
    per bucket against an even split (``sum(c^2) * B / n - n``), its B - 1
    degrees of freedom, the 0.95 critical value by the Wilson-Hilferty
    approximation, and whether it is exceeded. Roughly one iteration in
    twenty should exceed it by chance; many more point at a biased hash.
    """
    users = usable_activity(read_user_activity(spark, data_dir), [as_date(period)]).select("user_id")
    counts = unit_assignment(users, "user_id", n_buckets, n_iter).groupBy("iteration", "bucket").agg(
        F.count(F.lit(1)).alias("users")
    )
    filled = fill_empty_buckets(counts, [], n_buckets, ["users"])
    per_iteration = filled.groupBy("iteration").agg(
        F.sum("users").alias("users"), F.sum(F.col("users").cast("double") * F.col("users")).alias("_squares")
    )
    k = float(n_buckets - 1)
    critical = k * (1 - 2 / (9 * k) + Z_95 * (2 / (9 * k)) ** 0.5) ** 3
    chi_square = F.try_divide(F.col("_squares") * F.lit(float(n_buckets)), F.col("users").cast("double")) - F.col("users")
    return per_iteration.select(
        F.col("iteration").cast("int"),
        "users",
        chi_square.alias("chi_square"),
        F.lit(n_buckets - 1).alias("dof"),
        F.lit(critical).alias("critical_95"),
        (chi_square > F.lit(critical)).alias("imbalanced"),
    )


# ------------------------------------------------------------- reference SQL

# One month (2024-09) of distinct activity rows with a user, rolled up per user and stratum.
UNIT_ROLLUP_SQL = """
SELECT user_id, event_month, vertical, segment_rank,
       max(revenue) AS revenue, CAST(sum(tickets_cnt) AS BIGINT) AS tickets_cnt
FROM (SELECT DISTINCT * FROM user_activity WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL)
GROUP BY user_id, event_month, vertical, segment_rank
"""

# Bucket of every distinct user in iterations 1..10 (50 buckets).
ASSIGN_BUCKETS_SQL = f"""
SELECT user_id, iteration, {BUCKET_SQL} AS bucket
FROM (SELECT DISTINCT user_id FROM user_activity WHERE user_id IS NOT NULL) AS u, {ITERATIONS_SQL} AS i
"""

# Bucket and A/A arm of every distinct user in iterations 1..10.
ASSIGN_VARIANTS_SQL = f"""
SELECT user_id, iteration, {BUCKET_SQL} AS bucket, {VARIANT_SQL} AS variant
FROM (SELECT DISTINCT user_id FROM user_activity WHERE user_id IS NOT NULL) AS u, {ITERATIONS_SQL} AS i
"""


# Rows per month, rows loaded 7 and 30 days after the month closed, and the last load.
LATE_ROWS_BY_MONTH_SQL = """
SELECT event_month, count(*) AS row_count,
       count(*) FILTER (WHERE loaded_at >= CAST(event_month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)) AS after_7_days,
       count(*) FILTER (WHERE loaded_at >= CAST(event_month + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP)) AS after_30_days,
       max(loaded_at) AS last_loaded_at,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(event_month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)) AS DOUBLE)
           / count(*) AS late_share
FROM user_activity GROUP BY event_month
"""

# The 10 users with the most distinct rows in each month, and their share of the month.
TOP_ACCOUNTS_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_activity WHERE user_id IS NOT NULL),
per_user AS (SELECT event_month, user_id, count(*) AS row_count FROM d GROUP BY event_month, user_id),
months AS (SELECT event_month, count(*) AS n FROM d GROUP BY event_month),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_month ORDER BY row_count DESC, user_id) AS top_rank FROM per_user
)
SELECT r.event_month, CAST(r.top_rank AS INTEGER) AS top_rank, r.user_id, r.row_count,
       CAST(r.row_count AS DOUBLE) / m.n AS share
FROM ranked AS r JOIN months AS m USING (event_month) WHERE r.top_rank <= 10
"""

# Pre-month (2024-08) rollup rows with a vertical, each joined to the post-month (2024-09) rows of its pair.
PRE_POST_PANEL_SQL = """
WITH rollup AS (
    SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue,
           CAST(sum(tickets_cnt) AS BIGINT) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity
          WHERE event_month IN (DATE '2024-08-01', DATE '2024-09-01') AND user_id IS NOT NULL)
    GROUP BY event_month, user_id, vertical, segment_rank
), pre AS (SELECT * FROM rollup WHERE event_month = DATE '2024-08-01' AND vertical IS NOT NULL),
post AS (SELECT * FROM rollup WHERE event_month = DATE '2024-09-01')
SELECT pre.user_id, pre.vertical, pre.segment_rank AS segment_rank_pre, pre.revenue AS revenue_pre,
       pre.tickets_cnt AS tickets_cnt_pre, post.segment_rank AS segment_rank_post, post.revenue AS revenue_post,
       post.tickets_cnt AS tickets_cnt_post
FROM pre LEFT JOIN post ON pre.user_id = post.user_id AND pre.vertical = post.vertical
"""

# Distinct users per vertical and pair of pre and post ranks of the panel.
SEGMENT_MIGRATION_MATRIX_SQL = f"""
SELECT vertical, segment_rank_pre, segment_rank_post, count(DISTINCT user_id) AS users
FROM ({PRE_POST_PANEL_SQL}) GROUP BY vertical, segment_rank_pre, segment_rank_post
"""

# Pre-month (user, vertical) pairs that stay, churn, or are new in the analysis month, per vertical.
PANEL_RETENTION_SUMMARY_SQL = """
WITH pairs AS (
    SELECT DISTINCT event_month, user_id, vertical FROM user_activity
    WHERE user_id IS NOT NULL AND vertical IS NOT NULL AND event_month IN (DATE '2024-08-01', DATE '2024-09-01')
), pre AS (SELECT user_id, vertical FROM pairs WHERE event_month = DATE '2024-08-01'),
post AS (SELECT user_id, vertical FROM pairs WHERE event_month = DATE '2024-09-01'),
flags AS (
    SELECT coalesce(pre.vertical, post.vertical) AS vertical, pre.user_id IS NOT NULL AS has_pre,
           post.user_id IS NOT NULL AS has_post
    FROM pre FULL OUTER JOIN post ON pre.user_id = post.user_id AND pre.vertical = post.vertical
)
SELECT vertical, count(*) FILTER (WHERE has_pre) AS pre_pairs,
       count(*) FILTER (WHERE has_pre AND has_post) AS retained,
       count(*) FILTER (WHERE has_pre AND NOT has_post) AS churned,
       count(*) FILTER (WHERE has_post AND NOT has_pre) AS new_pairs
FROM flags GROUP BY vertical
"""

# Users, distinct rows, revenue and the largest user's share of rows per bucket of September 2024.
BUCKET_SIZE_PROFILE_SQL = f"""
WITH users AS (
    SELECT user_id, count(*) AS row_count, coalesce(sum(revenue), 0.0) AS revenue
    FROM (SELECT DISTINCT * FROM user_activity WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL)
    GROUP BY user_id
), cells AS (
    SELECT iteration, {BUCKET_SQL} AS bucket, count(*) AS users, sum(row_count) AS row_count,
           sum(revenue) AS revenue, max(row_count) AS top_rows
    FROM users, {ITERATIONS_SQL} AS i GROUP BY ALL
), grid AS (
    SELECT iteration, CAST(range AS INTEGER) AS bucket FROM {ITERATIONS_SQL} AS i, range(0, 50)
)
SELECT grid.iteration, grid.bucket, coalesce(cells.users, 0) AS users,
       CAST(coalesce(cells.row_count, 0) AS BIGINT) AS row_count, coalesce(cells.revenue, 0.0) AS revenue,
       CAST(cells.top_rows AS DOUBLE) / nullif(cells.row_count, 0) AS top_user_share
FROM grid LEFT JOIN cells USING (iteration, bucket)
"""

# Chi-square of September 2024 users per bucket against an even split, per iteration (49 degrees of freedom).
BUCKET_BALANCE_CHECK_SQL = f"""
WITH users AS (
    SELECT DISTINCT user_id FROM user_activity WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL
), counts AS (
    SELECT iteration, {BUCKET_SQL} AS bucket, count(*) AS c FROM users, {ITERATIONS_SQL} AS i GROUP BY ALL
), per_iteration AS (
    SELECT iteration, sum(c) AS n, sum(CAST(c AS DOUBLE) * c) AS squares FROM counts GROUP BY iteration
), critical AS (SELECT 49 * power(1 - 2 / (9 * 49.0) + {Z_95} * sqrt(2 / (9 * 49.0)), 3) AS crit)
SELECT iteration, CAST(n AS BIGINT) AS users, squares * 50 / n - n AS chi_square, 49 AS dof, crit AS critical_95,
       squares * 50 / n - n > crit AS imbalanced
FROM per_iteration, critical
"""

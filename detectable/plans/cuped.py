"""CUPED jobs on wCR: the pre month's bucket wCR as covariate of the current one.

Both months are read in one scan (``event_month IN (pre, period)``) and
rolled up together. The population is the pre month's ``(user, vertical)``
pairs: post-month rollup rows count only when their pair has pre-month
rows, each once; newcomers are dropped and churned users simply have no post
rows. Membership is flagged with a window over ``(pair, user, vertical)``
on the rolled-up rows (no raw rows are shuffled by user). Users go to 2B
buckets; x is a bucket's pre wCR, y its post wCR, each stratified by its
own month's segment.

A grid of month pairs tags each rollup row twice (as the post month of
its own pair and the pre month of the next), so every pair of a year is
one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectable.functions.critical import check_alpha, check_buckets
from detectable.functions.dates import as_date, month_of, previous_month
from detectable.operators.assignment import assign_buckets
from detectable.operators.conversion import segment_cells, weighted_conversion
from detectable.operators.cuped import cuped_adjust, with_theta
from detectable.operators.moments import iteration_moments, summarize
from detectable.operators.rollup import rollup_rows, usable_activity, with_nobody
from detectable.plans.common import (
    ALPHA,
    BUCKET_OF_SQL,
    DOF_SQL,
    FIRST_PERIOD,
    ITERATIONS_SQL,
    LAST_PERIOD,
    N_BUCKETS,
    N_ITER,
    PERIOD,
    PRE_PERIOD,
    T_VALUES_SQL,
)
from detectable.sources.storage import write_result
from detectable.sources.tables import read_user_activity

SUMMARY = ["n_buckets", "min_buckets", "mean", "variance", "t_value", "mde"]


def panel_rollup(rollup: DataFrame, keys: list[str]) -> DataFrame:
    """Rollup rows with ``role`` in ('pre', 'post') of ``keys`` (which hold ``period``),
    keeping post rows only for pairs present in the pre month."""
    pair = Window.partitionBy(*keys, "user_id", "vertical")
    has_pre = F.max(F.when(F.col("role") == "pre", 1).otherwise(0)).over(pair)
    flagged = rollup.withColumn("_has_pre", has_pre)
    keep = (F.col("role") == "pre") | (F.col("vertical").isNotNull() & (F.col("_has_pre") == 1))
    return flagged.where(keep).drop("_has_pre")


def bucket_pairs(panel: DataFrame, keys: list[str], n_buckets, n_iter) -> DataFrame:
    """x (pre wCR) and y (post wCR) of each ``keys``, iteration and bucket of 2B.

    ``n_buckets`` and ``n_iter`` are numbers or names of key columns.
    """
    both_arms = F.col(n_buckets) * 2 if isinstance(n_buckets, str) else 2 * n_buckets
    iters = F.col(n_iter) if isinstance(n_iter, str) else n_iter
    bucketed = assign_buckets(panel, "user_id", both_arms, iters)
    group = [*keys, "iteration", "bucket", "role"]
    return pairs_of_roles(weighted_conversion(segment_cells(bucketed, group), group), keys)


def pairs_of_roles(wcr: DataFrame, keys: list[str]) -> DataFrame:
    """x and y of each ``keys``, iteration and bucket from the wCR of its 'pre' and 'post' ``role``."""
    return wcr.groupBy(*keys, "iteration", "bucket").agg(
        F.max(F.when(F.col("role") == "pre", F.col("wcr"))).alias("x"),
        F.max(F.when(F.col("role") == "post", F.col("wcr"))).alias("y"),
    )


def _pair_rollup(spark: SparkSession, data_dir: str, pre, period, groups=None) -> DataFrame:
    return pair_rollup(read_user_activity(spark, data_dir), pre, period, groups)


def pair_rollup(activity: DataFrame, pre, period, groups=None) -> DataFrame:
    """Rollup of two months, with ``role`` 'pre' or 'post'."""
    rollup = rollup_rows(usable_activity(activity, [pre, period], groups=groups))
    return rollup.withColumn("role", F.when(F.col("event_month") == F.lit(pre), "pre").otherwise("post"))


def _grid_rollup(spark: SparkSession, data_dir: str, groups=()) -> DataFrame:
    """Every month's rollup as post of its own pair and pre of the next month's pair."""
    rollup = rollup_rows(usable_activity(read_user_activity(spark, data_dir), groups=groups))
    tagged = rollup.withColumn(
        "_tag",
        F.explode(
            F.array(
                F.struct(F.col("event_month").alias("period"), F.lit("post").alias("role")),
                F.struct(F.add_months(F.col("event_month"), 1).alias("period"), F.lit("pre").alias("role")),
            )
        ),
    )
    return tagged.select("*", "_tag.period", "_tag.role").drop("_tag")


def cuped_xy(
    spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER, by=()
) -> DataFrame:
    """Bucket pre and post wCR for one pair of months (optionally per ``by`` keys)."""
    pre, cur = month_of(pre_period), month_of(period)
    rollup = _pair_rollup(spark, data_dir, pre, cur)
    keys = list(by)
    panel = panel_rollup(rollup, keys)
    return bucket_pairs(panel if keys else with_nobody(panel), keys, n_buckets, n_iter)


def cuped_theta(
    spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """CUPED coefficient of each iteration: pairs, theta and theta_offset."""
    xy = cuped_xy(spark, data_dir, pre_period, period, n_buckets, n_iter)
    coef = with_theta(xy, [])
    return coef.groupBy(F.col("iteration").cast("int").alias("iteration")).agg(
        F.first("pairs").alias("pairs"), F.first("theta").alias("theta"), F.first("theta_offset").alias("theta_offset")
    )


def _nearly_equal(lowest, highest):
    """Whether all values of a group are equal but for rounding."""
    return highest - lowest <= 1e-9 * F.greatest(F.abs(lowest), F.abs(highest))


def cuped_theta_by_vertical(
    spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """CUPED coefficient of each vertical and iteration, and the share of variance that the pre month explains.

    Every vertical of the pre month has its rows, also one whose rows all lack
    a user. Bucket values that differ by rounding alone give no slope.
    """
    check_buckets(n_buckets, n_iter)
    rollup = _pair_rollup(spark, data_dir, month_of(pre_period), month_of(period), ["vertical"]).where(F.col("vertical").isNotNull())
    xy = bucket_pairs(panel_rollup(rollup, ["vertical"]), ["vertical"], n_buckets, n_iter)
    x, y = F.when(F.col("y").isNotNull(), F.col("x")), F.when(F.col("x").isNotNull(), F.col("y"))
    coef = xy.groupBy("vertical", F.col("iteration").cast("int").alias("iteration")).agg(
        F.count(x).alias("pairs"), F.regr_slope("y", "x").alias("slope"), F.avg(x).alias("mean_x"), F.regr_r2("y", "x").alias("r2"),
        _nearly_equal(F.min(x), F.max(x)).alias("flat_x"), _nearly_equal(F.min(y), F.max(y)).alias("flat_y"),
    )
    sloped = (F.col("pairs") >= 2) & ~F.col("flat_x")
    return coef.select(
        "vertical", "iteration", "pairs",
        F.when(sloped, F.col("slope")).otherwise(0.0).alias("theta"),
        F.when(sloped, F.col("slope") * F.col("mean_x")).otherwise(0.0).alias("theta_offset"),
        F.when(sloped & ~F.col("flat_y"), F.col("r2")).alias("explained"),
    )


def cuped_adjusted_buckets(
    spark: SparkSession, data_dir: str, pre_period=PRE_PERIOD, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Adjusted wCR of each kept bucket (``< B``) with both months' values."""
    xy = cuped_xy(spark, data_dir, pre_period, period, n_buckets, n_iter)
    adjusted = cuped_adjust(xy, [], n_buckets)
    return adjusted.select(
        F.col("iteration").cast("int"), "bucket", F.col("x").alias("pre_wcr"), F.col("y").alias("post_wcr"), "adjusted"
    )


def kept_values(xy: DataFrame, keys: list[str], n_buckets) -> DataFrame:
    """``xy`` with ``adjusted`` and ``raw``, the value after and before CUPED; NULL unless the bucket is kept and complete.

    No row is left out: every iteration of a group stays, and one without any
    such bucket counts as n = 0 in the summary.
    """
    kept = (F.col("bucket") < (F.col(n_buckets) if isinstance(n_buckets, str) else n_buckets)) & F.col("x").isNotNull()
    adjusted = F.col("y") - F.col("theta") * F.col("x") + F.col("theta_offset")
    return with_theta(xy, keys).withColumns({"adjusted": F.when(kept, adjusted), "raw": F.when(kept, F.col("y"))})


def cuped_summary(xy: DataFrame, keys: list[str], n_buckets, alpha) -> DataFrame:
    """MDE of the adjusted bucket values of each ``keys`` group.

    A group with an iteration without kept values has a min_buckets of 0 and a
    NULL MDE, instead of one computed from the other iterations alone.
    """
    return summarize(iteration_moments(kept_values(xy, keys, n_buckets), keys, "adjusted"), keys, n_buckets, alpha)


def mde_cuped_wcr(
    spark: SparkSession,
    data_dir: str,
    pre_period=PRE_PERIOD,
    period=PERIOD,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
    root: str | None = None,
) -> DataFrame:
    """MDE of monthly wCR after CUPED; the result row is written to the results table."""
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    xy = cuped_xy(spark, data_dir, pre_period, period, n_buckets, n_iter)
    return write_result(cuped_summary(xy, [], n_buckets, alpha).select(*SUMMARY), "mde_cuped_wcr", root)


def mde_cuped_wcr_by_vertical(
    spark: SparkSession,
    data_dir: str,
    pre_period=PRE_PERIOD,
    period=PERIOD,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
) -> DataFrame:
    """CUPED MDE of wCR for each vertical with pre-month rows (exact text, NULL left out)."""
    check_alpha(alpha)
    pre, cur = month_of(pre_period), month_of(period)
    rollup = _pair_rollup(spark, data_dir, pre, cur, ["vertical"]).where(F.col("vertical").isNotNull())
    xy = bucket_pairs(panel_rollup(rollup, ["vertical"]), ["vertical"], n_buckets, n_iter)
    return cuped_summary(xy, ["vertical"], n_buckets, alpha).select("vertical", *SUMMARY)


def mde_cuped_grid_vertical_month(
    spark: SparkSession,
    data_dir: str,
    first=FIRST_PERIOD,
    last=LAST_PERIOD,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
) -> DataFrame:
    """CUPED MDE of wCR for every vertical and every month from ``first`` to ``last``, one plan.

    A vertical has a row for each month whose previous month has rows of it,
    with a NULL MDE where the month itself has none.
    """
    check_alpha(alpha)
    keys = ["period", "vertical"]
    in_range = F.col("period").between(F.lit(month_of(first)), F.lit(month_of(last)))
    rollup = _grid_rollup(spark, data_dir, ["vertical"]).where(F.col("vertical").isNotNull() & in_range)
    xy = bucket_pairs(panel_rollup(rollup, keys), keys, n_buckets, n_iter)
    return cuped_summary(xy, keys, n_buckets, alpha).select(*keys, *SUMMARY)


def _consecutive_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with rows whose previous month has rows too (a dozen rows, from one column of the table)."""
    months = read_user_activity(spark, data_dir).select("event_month").distinct()
    pairs = months.select(F.explode(F.array("event_month", F.add_months("event_month", 1))).alias("period"))
    return pairs.groupBy("period").count().where("count = 2").select("period")


def cuped_gain_report(
    spark: SparkSession,
    data_dir: str,
    first=FIRST_PERIOD,
    last=LAST_PERIOD,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
) -> DataFrame:
    """CUPED against unadjusted wCR on the same buckets, for every month from ``first`` to ``last`` that follows one with rows."""
    check_alpha(alpha)
    periods = _consecutive_periods(spark, data_dir).where(F.col("period").between(F.lit(month_of(first)), F.lit(month_of(last))))
    rollup = _grid_rollup(spark, data_dir).join(periods, "period", "left_semi")
    values = kept_values(bucket_pairs(panel_rollup(rollup, ["period"]), ["period"], n_buckets, n_iter), ["period"], n_buckets)
    # Both values of a bucket become rows, so that one summary serves both.
    both = F.explode(F.create_map(F.lit("cuped"), "adjusted", F.lit("raw"), "raw")).alias("method", "value")
    keys = ["period", "method"]
    summary = summarize(iteration_moments(values.select("period", "iteration", both), keys, "value"), keys, n_buckets, alpha)
    of = lambda method, value: F.max(F.when(F.col("method") == method, F.col(value)))
    return summary.groupBy("period").agg(
        of("cuped", "mde").alias("mde_cuped"),
        of("raw", "mde").alias("mde_raw"),
        F.try_divide(of("cuped", "variance"), of("raw", "variance")).alias("variance_ratio"),
    ).select(F.add_months("period", -1).alias("pre_period"), "period", "mde_cuped", "mde_raw", "variance_ratio")


# ------------------------------------------------------------- reference SQL

# Pre (2024-08) and post (2024-09) wCR of each iteration and bucket of 2B = 100, over the
# population of pre-month (user, vertical) pairs.
CUPED_XY_SQL = f"""
WITH rollup AS (
    SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity
          WHERE event_month IN (DATE '2024-08-01', DATE '2024-09-01') AND user_id IS NOT NULL)
    GROUP BY event_month, user_id, vertical, segment_rank
), pre AS (SELECT * FROM rollup WHERE event_month = DATE '2024-08-01'),
pairs AS (SELECT DISTINCT user_id, vertical FROM pre WHERE vertical IS NOT NULL),
post AS (
    SELECT r.* FROM rollup AS r JOIN pairs AS p ON r.user_id = p.user_id AND r.vertical = p.vertical
    WHERE r.event_month = DATE '2024-09-01'
), panel AS (
    SELECT 'pre' AS role, * FROM pre UNION ALL SELECT 'post' AS role, * FROM post
), cells AS (
    SELECT iteration, {BUCKET_OF_SQL.format(b=100)} AS bucket, role, vertical, segment_rank,
           sum(revenue) AS revenue, coalesce(sum(tickets_cnt), 0) AS conv, count(*) AS users
    FROM panel, {ITERATIONS_SQL} AS i GROUP BY ALL
), wcr AS (
    SELECT iteration, bucket, role, sum(revenue * conv / users) / nullif(sum(revenue), 0) AS wcr
    FROM cells GROUP BY iteration, bucket, role
)
SELECT iteration, bucket,
       max(CASE WHEN role = 'pre' THEN wcr END) AS x, max(CASE WHEN role = 'post' THEN wcr END) AS y
FROM wcr GROUP BY iteration, bucket
"""

# CUPED coefficient per iteration over buckets with both x and y.
CUPED_THETA_SQL = f"""
WITH stats AS (
    SELECT iteration, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
           covar_samp(y, x) AS c,
           var_samp(CASE WHEN y IS NOT NULL THEN x END) AS vx,
           avg(CASE WHEN y IS NOT NULL THEN x END) AS mx
    FROM ({CUPED_XY_SQL}) GROUP BY iteration
)
SELECT iteration, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 THEN c / vx ELSE 0.0 END AS theta,
       CASE WHEN pairs >= 2 AND vx > 0 THEN c / vx * mx ELSE 0.0 END AS theta_offset
FROM stats
"""

# CUPED-adjusted monthly wCR MDE: alpha 0.05, 50 buckets, 10 iterations.
MDE_CUPED_WCR_SQL = f"""
WITH adjusted AS (
    SELECT xy.iteration, xy.y - t.theta * xy.x + t.theta_offset AS adjusted
    FROM ({CUPED_XY_SQL}) AS xy JOIN ({CUPED_THETA_SQL}) AS t USING (iteration)
    WHERE xy.bucket < 50
), per_iteration AS (
    SELECT iteration, avg(adjusted) AS m, var_samp(adjusted) AS v, count(adjusted) AS n
    FROM adjusted GROUP BY iteration
), summary AS (
    SELECT avg(m) AS mean, avg(v) AS variance, CAST(min(n) AS INTEGER) AS min_buckets, avg(v / n) AS se2
    FROM per_iteration
)
SELECT 50 AS n_buckets, min_buckets, mean, variance, t.t_value,
       CASE WHEN min_buckets >= 2 AND mean <> 0 THEN t.t_value * sqrt(2 * se2) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="summary.min_buckets")}
"""

# CUPED-adjusted wCR of each complete bucket below 50, per iteration.
CUPED_ADJUST_SQL = f"""
SELECT xy.iteration, xy.bucket, xy.x AS pre_wcr, xy.y AS post_wcr, xy.y - t.theta * xy.x + t.theta_offset AS adjusted
FROM ({CUPED_XY_SQL}) AS xy JOIN ({CUPED_THETA_SQL}) AS t USING (iteration)
WHERE xy.bucket < 50 AND xy.x IS NOT NULL AND xy.y IS NOT NULL
"""


def _cuped_by_sql(panel: str, keys: list[str], raw: bool = False) -> str:
    """CUPED wCR MDE per ``keys`` group (50 buckets, 10 iterations, alpha 0.05) over ``panel``:
    rows with the key columns, role ('pre' or 'post'), user_id, vertical, segment_rank, revenue
    and tickets_cnt. One row per group with pre rows; iterations without kept values count as n = 0.
    With ``raw`` theta is 0: the same kept buckets, unadjusted."""
    theta = "0.0" if raw else "CASE WHEN t.pairs >= 2 AND t.vx > 0 THEN t.c / t.vx ELSE 0.0 END"
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    return f"""
WITH panel AS ({panel}),
pairs AS (SELECT DISTINCT {k}, user_id, vertical FROM panel WHERE role = 'pre' AND vertical IS NOT NULL),
population AS (
    SELECT * FROM panel WHERE role = 'pre'
    UNION ALL
    SELECT a.* FROM panel AS a JOIN pairs AS b ON {on} AND a.user_id = b.user_id AND a.vertical = b.vertical
    WHERE a.role = 'post'
), cells AS (
    SELECT {k}, iteration, {BUCKET_OF_SQL.format(b=100)} AS bucket, role, vertical, segment_rank,
           sum(revenue) AS revenue, coalesce(sum(tickets_cnt), 0) AS conv, count(*) AS users
    FROM population, {ITERATIONS_SQL} AS i GROUP BY ALL
), wcr AS (
    SELECT {k}, iteration, bucket, role, sum(revenue * conv / users) / nullif(sum(revenue), 0) AS wcr
    FROM cells GROUP BY {k}, iteration, bucket, role
), xy AS (
    SELECT {k}, iteration, bucket, max(CASE WHEN role = 'pre' THEN wcr END) AS x,
           max(CASE WHEN role = 'post' THEN wcr END) AS y
    FROM wcr GROUP BY {k}, iteration, bucket
), theta AS (
    SELECT {k}, iteration, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
           covar_samp(y, x) AS c, var_samp(CASE WHEN y IS NOT NULL THEN x END) AS vx,
           avg(CASE WHEN y IS NOT NULL THEN x END) AS mx
    FROM xy GROUP BY {k}, iteration
), adjusted AS (
    SELECT xy.{k.replace(", ", ", xy.")}, xy.iteration,
           xy.y - {theta} * (xy.x - t.mx) AS adjusted
    FROM xy JOIN theta AS t USING ({k}, iteration)
    WHERE xy.bucket < 50 AND xy.x IS NOT NULL AND xy.y IS NOT NULL
), groups AS (SELECT DISTINCT {k} FROM panel WHERE role = 'pre'),
every AS (SELECT groups.*, i.iteration FROM groups, {ITERATIONS_SQL} AS i),
per_iteration AS (
    SELECT every.{k.replace(", ", ", every.")}, every.iteration, avg(adjusted) AS m, var_samp(adjusted) AS v,
           count(adjusted) AS n
    FROM every LEFT JOIN adjusted USING ({k}, iteration)
    GROUP BY every.{k.replace(", ", ", every.")}, every.iteration
), summary AS (
    SELECT {k}, avg(m) AS mean, avg(v) AS variance, CAST(min(n) AS INTEGER) AS min_buckets,
           avg(CASE WHEN n > 0 THEN v / n END) AS se2
    FROM per_iteration GROUP BY {k}
)
SELECT {k}, 50 AS n_buckets, min_buckets, mean, variance, t.t_value,
       CASE WHEN min_buckets >= 2 AND mean <> 0 THEN t.t_value * sqrt(2 * se2) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="summary.min_buckets")}
"""


# Rollup of distinct activity rows with a user and a vertical, every month.
_VERTICAL_ROLLUP_SQL = """
SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
FROM (SELECT DISTINCT * FROM user_activity WHERE user_id IS NOT NULL AND vertical IS NOT NULL)
GROUP BY event_month, user_id, vertical, segment_rank
"""

# CUPED wCR MDE of 2024-09 against 2024-08 for each non-NULL vertical with pre-month rows.
MDE_CUPED_WCR_BY_VERTICAL_SQL = "SELECT vkey AS vertical, n_buckets, min_buckets, mean, variance, t_value, mde FROM (" + _cuped_by_sql(
    f"""
    SELECT vertical AS vkey, CASE WHEN event_month = DATE '2024-08-01' THEN 'pre' ELSE 'post' END AS role, *
    FROM ({_VERTICAL_ROLLUP_SQL}) WHERE event_month IN (DATE '2024-08-01', DATE '2024-09-01')
    """,
    ["vkey"],
) + ")"

# CUPED wCR MDE of every vertical and every period 2024-02..2024-12 against the month before.
MDE_CUPED_GRID_VERTICAL_MONTH_SQL = (
    "SELECT period, vertical, 50 AS n_buckets, coalesce(min_buckets, 0) AS min_buckets, mean, variance, t_value, mde"
    " FROM (SELECT DISTINCT CAST(event_month + INTERVAL 1 MONTH AS DATE) AS period, vertical FROM user_activity"
    " WHERE vertical IS NOT NULL AND event_month BETWEEN DATE '2024-01-01' AND DATE '2024-11-01') LEFT JOIN ("
    "SELECT period, vkey AS vertical, n_buckets, min_buckets, mean, variance, t_value, mde FROM ("
    + _cuped_by_sql(
        f"""
    SELECT * FROM (
        SELECT event_month AS period, vertical AS vkey, 'post' AS role, * FROM ({_VERTICAL_ROLLUP_SQL})
        UNION ALL
        SELECT CAST(event_month + INTERVAL 1 MONTH AS DATE) AS period, vertical AS vkey, 'pre' AS role, *
        FROM ({_VERTICAL_ROLLUP_SQL})
    ) WHERE period BETWEEN DATE '2024-02-01' AND DATE '2024-12-01'
    """,
        ["period", "vkey"],
    )
    + ")) USING (period, vertical)"
)

# Rollup of distinct activity rows with a user, every month, as post of its own month and pre of the next.
_PAIRED_MONTHS_SQL = """
WITH r AS (
    SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity WHERE user_id IS NOT NULL)
    GROUP BY event_month, user_id, vertical, segment_rank
), tagged AS (
    SELECT event_month AS period, 'post' AS role, * FROM r
    UNION ALL
    SELECT CAST(event_month + INTERVAL 1 MONTH AS DATE) AS period, 'pre' AS role, * FROM r
)
SELECT * FROM tagged
WHERE period IN (SELECT event_month FROM r) AND CAST(period - INTERVAL 1 MONTH AS DATE) IN (SELECT event_month FROM r)
"""

# CUPED against unadjusted wCR MDE on the same buckets for every pair of consecutive months.
CUPED_GAIN_REPORT_SQL = f"""
WITH c AS ({_cuped_by_sql(_PAIRED_MONTHS_SQL, ["period"])}),
r AS ({_cuped_by_sql(_PAIRED_MONTHS_SQL, ["period"], raw=True)})
SELECT CAST(c.period - INTERVAL 1 MONTH AS DATE) AS pre_period, c.period, c.mde AS mde_cuped, r.mde AS mde_raw,
       c.variance / nullif(r.variance, 0) AS variance_ratio
FROM c JOIN r USING (period)
"""

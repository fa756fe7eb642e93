"""Jobs on the daily revenue-weighted conversion rate (wCR) of the user mart.

Every job reads ``user_activity`` with its declared schema, keeps the months
it needs with a filter that reaches the Parquet scan, rolls the rows up to
users and evaluates wCR whole inside each bucket. Grids (per vertical, per
month, per bucket count, per alpha) are extra grouping keys of one plan, so
the table is scanned once per job whatever the size of the grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectable.functions.critical import SUPPORTED_ALPHAS, check_alpha, check_buckets
from detectable.functions.dates import as_date, as_utc_instant, per_day
from detectable.operators.assignment import assign_buckets, with_bucket_hash, with_iterations
from detectable.operators.corrections import corrected_rollup, winning_corrections
from detectable.operators.conversion import segment_cells, segment_weights, weighted_conversion
from detectable.operators.metrics import bucket_value_summary, bucket_wcr, ratio_summary, wcr_summary
from detectable.operators.moments import fill_empty_buckets, iteration_moments, summarize
from detectable.operators.rollup import rollup_rows, usable_activity, with_nobody
from detectable.plans.common import (
    ALPHA,
    BUCKET_CANDIDATES,
    BUCKET_OF_SQL,
    BUCKET_SQL,
    DOF_SQL,
    ITERATIONS_SQL,
    N_BUCKETS,
    N_ITER,
    PERIOD,
    T_VALUES_SQL,
)
from detectable.plans.maintenance import APPLY_SEGMENT_CHANGES_SQL
from detectable.sources.storage import write_result
from detectable.sources.tables import read_segment_changes, read_user_activity

SUMMARY = ["n_buckets", "min_buckets", "mean", "variance", "t_value", "mde"]


def period_rollup(spark: SparkSession, data_dir: str, period=PERIOD, loaded_before=None, groups=None) -> DataFrame:
    """Rollup of one month; optionally only rows loaded before an instant.

    ``groups`` as for :func:`usable_activity`. Pass the result through
    ``with_nobody`` where a month without users shall have an estimate too.
    """
    activity = read_user_activity(spark, data_dir)
    where = None
    if loaded_before is not None:
        where = F.col("loaded_at") < F.lit(as_utc_instant(loaded_before))
    return rollup_rows(usable_activity(activity, [as_date(period)], where, groups))


def all_months_rollup(spark: SparkSession, data_dir: str, groups=()) -> DataFrame:
    """Rollup of every month; a month, or a group in it, without users keeps one row without a user."""
    return rollup_rows(usable_activity(read_user_activity(spark, data_dir), groups=groups))


def weighted_conversion_by_bucket(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """wCR and daily wCR of every non-empty bucket of every iteration for one month."""
    period = as_date(period)
    values = bucket_wcr(period_rollup(spark, data_dir, period), [], n_buckets, n_iter, period)
    return values.select("iteration", "bucket", "wcr", "daily_wcr")


def segment_cells_by_bucket(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Revenue, conversions and users per iteration, bucket and stratum for one month."""
    bucketed = assign_buckets(period_rollup(spark, data_dir, period), "user_id", n_buckets, n_iter)
    cells = segment_cells(bucketed, ["iteration", "bucket"])
    return cells.select("iteration", "bucket", "vertical", "segment_rank", "revenue", "tickets_cnt", "users")


def segment_weights_by_bucket(
    spark: SparkSession, data_dir: str, period=PERIOD, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Segment cells with each stratum's revenue share and conversions per user."""
    cells = segment_cells_by_bucket(spark, data_dir, period, n_buckets, n_iter)
    return segment_weights(cells, ["iteration", "bucket"])


def mde_wcr_month(
    spark: SparkSession,
    data_dir: str,
    period=PERIOD,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
    root: str | None = None,
) -> DataFrame:
    """MDE of daily wCR for one month; the result row is written to the results table."""
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    period = as_date(period)
    result = wcr_summary(with_nobody(period_rollup(spark, data_dir, period)), [], n_buckets, n_iter, alpha, period)
    return write_result(result.select(*SUMMARY), "mde_wcr_month", root)


def mde_wcr_by_vertical(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of daily wCR for each vertical value alone (exact text; NULL left out)."""
    check_alpha(alpha)
    period = as_date(period)
    rollup = period_rollup(spark, data_dir, period, groups=["vertical"]).where(F.col("vertical").isNotNull())
    return wcr_summary(rollup, ["vertical"], n_buckets, n_iter, alpha, period).select("vertical", *SUMMARY)


def mde_wcr_grid_vertical_month(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of daily wCR for every month and vertical, in one plan."""
    check_alpha(alpha)
    rollup = all_months_rollup(spark, data_dir, ["vertical"]).where(F.col("vertical").isNotNull())
    keys = ["event_month", "vertical"]
    return wcr_summary(rollup, keys, n_buckets, n_iter, alpha, "event_month").select(*keys, *SUMMARY)


def mde_wcr_monthly_trend(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of daily wCR over all verticals for every month."""
    check_alpha(alpha)
    rollup = all_months_rollup(spark, data_dir)
    return wcr_summary(rollup, ["event_month"], n_buckets, n_iter, alpha, "event_month").select("event_month", *SUMMARY)


def mde_alpha_grid(
    spark: SparkSession, data_dir: str, period=PERIOD, alphas=SUPPORTED_ALPHAS, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of daily wCR at several significance levels from one set of bucket moments."""
    for a in alphas:
        check_alpha(a)
    period = as_date(period)
    values = bucket_wcr(with_nobody(period_rollup(spark, data_dir, period)), [], n_buckets, n_iter, period)
    per_it = iteration_moments(values, [], "daily_wcr")
    per_it = per_it.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas])))
    return summarize(per_it, ["alpha"], n_buckets, "alpha").select("alpha", *SUMMARY)


def mde_iteration_stability(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, max_iter: int = 20
) -> DataFrame:
    """MDE of daily wCR averaged over iterations 1..k, for every k up to ``max_iter``.

    The bucket values of the ``max_iter`` iterations are computed once; each
    prefix reuses them, so the rows for k share their first k iterations.
    """
    check_alpha(alpha)
    period = as_date(period)
    values = bucket_wcr(with_nobody(period_rollup(spark, data_dir, period)), [], n_buckets, max_iter, period)
    per_it = iteration_moments(values, [], "daily_wcr")
    prefixes = per_it.withColumn("iterations", F.explode(F.sequence(F.col("iteration"), F.lit(max_iter))))
    return summarize(prefixes, ["iterations"], n_buckets, alpha).select(
        F.col("iterations").cast("int").alias("iterations"), *SUMMARY
    )


# Difference, absolute or relative, under which two MDEs of a bucket-count study count as equal.
TIE_TOLERANCE = 1e-9


def _candidate_bucket_wcr(rollup: DataFrame, keys: list[str], candidates, n_iter: int, period) -> DataFrame:
    """Bucket daily wCR for several bucket counts: hash once, then ``pmod`` by each count."""
    hashed = with_bucket_hash(with_iterations(rollup, n_iter))
    swept = hashed.withColumn("n_buckets", F.explode(F.array(*[F.lit(int(b)) for b in candidates]))).withColumn(
        "bucket", F.pmod(F.col("bucket_hash"), F.col("n_buckets").cast("bigint")).cast("int")
    )
    group = [*keys, "n_buckets", "iteration", "bucket"]
    values = weighted_conversion(segment_cells(swept, group), group)
    return values.withColumn("daily_wcr", per_day(F.col("wcr"), F.lit(period)))


def bucket_count_study(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_iter: int = N_ITER, candidates=BUCKET_CANDIDATES
) -> DataFrame:
    """MDE of daily wCR for each candidate bucket count, in one plan."""
    check_alpha(alpha)
    period = as_date(period)
    values = _candidate_bucket_wcr(with_nobody(period_rollup(spark, data_dir, period)), [], candidates, n_iter, period)
    return bucket_value_summary(values, ["n_buckets"], "daily_wcr", "n_buckets", alpha).select(*SUMMARY)


def best_bucket_count_by_vertical(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_iter: int = N_ITER, candidates=BUCKET_CANDIDATES
) -> DataFrame:
    """For each vertical, the candidate bucket count with the lowest daily wCR MDE (ties: fewer buckets).

    A vertical with few users fills the same buckets under several counts,
    which gives mathematically equal MDEs that differ only in rounding; MDEs
    within ``TIE_TOLERANCE`` of the lowest, absolutely or relative to it, count as tied, so the
    pick does not depend on the order in which sums were added.
    """
    check_alpha(alpha)
    period = as_date(period)
    rollup = period_rollup(spark, data_dir, period, groups=["vertical"]).where(F.col("vertical").isNotNull())
    values = _candidate_bucket_wcr(rollup, ["vertical"], candidates, n_iter, period)
    study = bucket_value_summary(values, ["vertical", "n_buckets"], "daily_wcr", "n_buckets", alpha)
    # The study has one row per vertical and candidate, so this window is tiny.
    scored = study.where(F.col("mde").isNotNull()).withColumn(
        "_lowest", F.min("mde").over(Window.partitionBy("vertical"))
    )
    tied = F.abs(F.col("mde") - F.col("_lowest")) <= F.lit(TIE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(F.col("_lowest")))
    best = scored.groupBy("vertical").agg(
        F.min_by(F.struct("n_buckets", "mde"), F.when(tied, F.col("n_buckets"))).alias("best"),
        F.count(F.lit(1)).cast("int").alias("candidates"),
    )
    return best.select("vertical", F.col("best.n_buckets").alias("n_buckets"), F.col("best.mde").alias("mde"), "candidates")


def mde_wcr_as_of(
    spark: SparkSession,
    data_dir: str,
    period=PERIOD,
    cutoff=dt.datetime(2024, 10, 3, tzinfo=dt.timezone.utc),
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
) -> DataFrame:
    """MDE of daily wCR from the rows loaded before ``cutoff`` only."""
    check_alpha(alpha)
    period = as_date(period)
    cutoff = as_utc_instant(cutoff)
    rollup = period_rollup(spark, data_dir, period, loaded_before=cutoff)
    result = wcr_summary(with_nobody(rollup), [], n_buckets, n_iter, alpha, period)
    return result.select(F.lit(cutoff).alias("as_of"), *SUMMARY)


def _conversions_per_user(rollup: DataFrame, keys: list[str], alpha: float, n_buckets: int, n_iter: int) -> DataFrame:
    """Delta-method MDE of conversions per user of each ``keys`` group.

    Per bucket x = conversions of the rollup and y = distinct users; the
    rollup is first reduced to one row per user, so each user is hashed once.
    """
    users = rollup.groupBy(*keys, "user_id").agg(F.sum("tickets_cnt").alias("tickets"))
    totals = assign_buckets(users, "user_id", n_buckets, n_iter).groupBy(*keys, "iteration", "bucket").agg(
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("double").alias("tickets"),
        F.count(F.lit(1)).cast("double").alias("users"),
    )
    # Rows without a user are in no bucket, so their count is not added.
    filled = fill_empty_buckets(totals, keys, n_buckets, ["tickets", "users"])
    return ratio_summary(filled, keys, n_buckets, alpha, "tickets", "users")


def mde_conversions_per_user(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Delta-method MDE of conversions per active user in one month."""
    check_alpha(alpha)
    rollup = with_nobody(period_rollup(spark, data_dir, as_date(period)))
    return _conversions_per_user(rollup, [], alpha, n_buckets, n_iter).select(*SUMMARY)


def mde_ratio_by_segment(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """Delta-method MDE of conversions per user for each segment rank (NULL left out): which tier can a test target?

    A user with several ranks counts in each, with that rank's conversions only.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    rollup = period_rollup(spark, data_dir, as_date(period), groups=["segment_rank"]).where(F.col("segment_rank").isNotNull())
    return _conversions_per_user(rollup, ["segment_rank"], alpha, n_buckets, n_iter).select("segment_rank", *SUMMARY)


def wcr_population_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbucketed wCR of every month over all users: the value bucket means estimate."""
    rollup = all_months_rollup(spark, data_dir).withColumn("known", F.col("user_id").isNotNull())
    # The row that keeps a month without users has a cell of its own.
    cells = segment_cells(rollup, ["event_month", "known"])
    wcr = weighted_conversion(cells, ["event_month"])
    strata = cells.groupBy("event_month").agg(F.count_if("known").alias("strata"))
    users = rollup.groupBy("event_month").agg(F.count_distinct("user_id").alias("users"))
    return (
        wcr.join(users, "event_month")
        .join(strata, "event_month")
        .select("event_month", "wcr", per_day(F.col("wcr"), F.col("event_month")).alias("daily_wcr"), "users", "strata")
    )


def mde_wcr_corrected_segments(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """MDE of daily wCR for one month after the winning segment corrections are applied."""
    check_alpha(alpha)
    period = as_date(period)
    changes = read_segment_changes(spark, data_dir).where(F.col("event_month") == F.lit(period))
    rollup = corrected_rollup(period_rollup(spark, data_dir, period), winning_corrections(changes))
    return wcr_summary(with_nobody(rollup), [], n_buckets, n_iter, alpha, period).select(*SUMMARY)


# ------------------------------------------------------------- reference SQL

# Revenue, conversions and users per iteration, bucket and stratum of September 2024.
SEGMENT_CELLS_SQL = f"""
WITH rollup AS (
    SELECT user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL)
    GROUP BY user_id, vertical, segment_rank
), bucketed AS (
    SELECT rollup.*, iteration, {BUCKET_SQL} AS bucket FROM rollup, {ITERATIONS_SQL} AS i
)
SELECT iteration, bucket, vertical, segment_rank, sum(revenue) AS revenue,
       CAST(coalesce(sum(tickets_cnt), 0) AS BIGINT) AS tickets_cnt, count(*) AS users
FROM bucketed GROUP BY iteration, bucket, vertical, segment_rank
"""

# Monthly and daily wCR of every non-empty bucket of September 2024 (30 days).
WEIGHTED_CONVERSION_SQL = f"""
WITH cells AS ({SEGMENT_CELLS_SQL})
SELECT iteration, bucket,
       sum(revenue * tickets_cnt / users) / nullif(sum(revenue), 0) AS wcr,
       sum(revenue * tickets_cnt / users) / nullif(sum(revenue), 0) / 30 AS daily_wcr
FROM cells GROUP BY iteration, bucket
"""

# Daily wCR MDE of September 2024: alpha 0.05, 50 buckets, 10 iterations.
MDE_WCR_MONTH_SQL = f"""
WITH per_iteration AS (
    SELECT iteration, avg(daily_wcr) AS m, var_samp(daily_wcr) AS v, count(daily_wcr) AS n
    FROM ({WEIGHTED_CONVERSION_SQL}) GROUP BY iteration
), summary AS (
    SELECT avg(m) AS mean, avg(v) AS variance, CAST(min(n) AS INTEGER) AS min_buckets, avg(v / n) AS se2
    FROM per_iteration
)
SELECT 50 AS n_buckets, min_buckets, mean, variance, t.t_value,
       CASE WHEN min_buckets >= 2 AND mean <> 0 THEN t.t_value * sqrt(2 * se2) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="summary.min_buckets")}
"""


# Daily wCR MDE of September 2024 for each non-NULL vertical on its own rows.
MDE_WCR_BY_VERTICAL_SQL = f"""
WITH rollup AS (
    SELECT user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity
          WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL AND vertical IS NOT NULL)
    GROUP BY user_id, vertical, segment_rank
), cells AS (
    SELECT vertical, iteration, {BUCKET_SQL} AS bucket, segment_rank,
           sum(revenue) AS revenue, coalesce(sum(tickets_cnt), 0) AS conv, count(*) AS users
    FROM rollup, {ITERATIONS_SQL} AS i GROUP BY ALL
), buckets AS (
    SELECT vertical, iteration, bucket, sum(revenue * conv / users) / nullif(sum(revenue), 0) / 30 AS daily_wcr
    FROM cells GROUP BY vertical, iteration, bucket
), per_iteration AS (
    SELECT vertical, iteration, avg(daily_wcr) AS m, var_samp(daily_wcr) AS v, count(daily_wcr) AS n
    FROM buckets GROUP BY vertical, iteration
), summary AS (
    SELECT vertical, avg(m) AS mean, avg(v) AS variance, CAST(min(n) AS INTEGER) AS min_buckets,
           avg(CASE WHEN n > 0 THEN v / n END) AS se2
    FROM per_iteration GROUP BY vertical
)
SELECT vertical, 50 AS n_buckets, min_buckets, mean, variance, t.t_value,
       CASE WHEN min_buckets >= 2 AND mean <> 0 THEN t.t_value * sqrt(2 * se2) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = {DOF_SQL.format(n="summary.min_buckets")}
"""

# Unbucketed wCR of every month over all of its rollup rows.
WCR_POPULATION_VALUE_SQL = """
WITH rollup AS (
    SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity WHERE user_id IS NOT NULL)
    GROUP BY event_month, user_id, vertical, segment_rank
), strata AS (
    SELECT event_month, vertical, segment_rank, sum(revenue) AS revenue,
           coalesce(sum(tickets_cnt), 0) AS conv, count(*) AS users
    FROM rollup GROUP BY event_month, vertical, segment_rank
), w AS (
    SELECT event_month, sum(revenue * conv / users) / nullif(sum(revenue), 0) AS wcr, count(*) AS strata
    FROM strata GROUP BY event_month
), u AS (SELECT event_month, count(DISTINCT user_id) AS users FROM rollup GROUP BY event_month)
SELECT event_month, wcr, wcr / day(last_day(event_month)) AS daily_wcr, users, strata
FROM w JOIN u USING (event_month)
"""

# Stratum shares of bucket revenue and conversions per user, for September 2024.
SEGMENT_WEIGHTS_SQL = f"""
SELECT iteration, bucket, vertical, segment_rank, revenue, tickets_cnt, users,
       revenue / nullif(sum(revenue) OVER (PARTITION BY iteration, bucket), 0) AS share,
       CAST(tickets_cnt AS DOUBLE) / users AS cr
FROM ({SEGMENT_CELLS_SQL})
"""

# Delta-method MDE of conversions per active user in September 2024 (50 buckets, 10 iterations, alpha 0.05).
MDE_CONVERSIONS_PER_USER_SQL = f"""
WITH rollup AS (
    SELECT user_id, vertical, segment_rank, sum(tickets_cnt) AS tickets_cnt
    FROM (SELECT DISTINCT * FROM user_activity WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL)
    GROUP BY user_id, vertical, segment_rank
), cells AS (
    SELECT iteration, {BUCKET_SQL} AS bucket, coalesce(sum(tickets_cnt), 0) AS x, count(DISTINCT user_id) AS y
    FROM rollup, {ITERATIONS_SQL} AS i GROUP BY ALL
), grid AS (
    SELECT iteration, CAST(range AS INTEGER) AS bucket FROM {ITERATIONS_SQL} AS i, range(0, 50)
), filled AS (
    SELECT grid.iteration, CAST(coalesce(x, 0) AS DOUBLE) AS x, CAST(coalesce(y, 0) AS DOUBLE) AS y
    FROM grid LEFT JOIN cells USING (iteration, bucket)
), m AS (
    SELECT iteration, avg(x) AS mx, avg(y) AS my, var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS c
    FROM filled GROUP BY iteration
), per_iteration AS (
    SELECT CASE WHEN my <> 0 THEN mx / my END AS r,
           CASE WHEN my <> 0 THEN vx / (my * my) - 2 * mx * c / (my * my * my) + mx * mx * vy / (my * my * my * my) END AS v
    FROM m
), summary AS (SELECT avg(r) AS mean, avg(v) AS variance FROM per_iteration)
SELECT 50 AS n_buckets, 50 AS min_buckets, mean, variance, t.t_value,
       CASE WHEN mean <> 0 THEN t.t_value * sqrt(2 * variance / 50) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = 0.05 AND t.dof = 40
"""


def _wcr_summary_sql(
    rollup: str,
    keys: list[str],
    buckets: str = "50",
    alpha: str = "0.05",
    days: str = "30",
    iterations: str = ITERATIONS_SQL,
    where: str = "TRUE",
) -> str:
    """Daily wCR MDE per ``keys`` over ``rollup`` (rows with key columns, user_id, vertical,
    segment_rank, revenue, tickets_cnt); bucket count, alpha and days may be column expressions."""
    k = "".join(f"{c}, " for c in keys)
    return f"""
WITH rollup AS ({rollup}),
cells AS (
    SELECT {k}{alpha} AS a, {buckets} AS nb, {days} AS days, iteration, {BUCKET_OF_SQL.format(b=buckets)} AS bucket,
           vertical, segment_rank, sum(revenue) AS revenue, coalesce(sum(tickets_cnt), 0) AS conv, count(*) AS users
    FROM rollup, {iterations} AS i WHERE {where} GROUP BY ALL
), buckets AS (
    SELECT {k}a, nb, iteration, bucket, sum(revenue * conv / users) / nullif(sum(revenue), 0) / days AS value
    FROM cells GROUP BY {k}a, nb, days, iteration, bucket
), per_iteration AS (
    SELECT {k}a, nb, iteration, avg(value) AS m, var_samp(value) AS v, count(value) AS n
    FROM buckets GROUP BY {k}a, nb, iteration
), summary AS (
    SELECT {k}a, nb, avg(m) AS mean, avg(v) AS variance, CAST(min(n) AS INTEGER) AS min_buckets,
           avg(CASE WHEN n > 0 THEN v / n END) AS se2
    FROM per_iteration GROUP BY {k}a, nb
)
SELECT {"".join(f"summary.{c}, " for c in keys)}summary.a AS alpha, CAST(summary.nb AS INTEGER) AS n_buckets,
       min_buckets, mean, variance, t.t_value,
       CASE WHEN min_buckets >= 2 AND mean <> 0 THEN t.t_value * sqrt(2 * se2) / mean END AS mde
FROM summary LEFT JOIN {T_VALUES_SQL} AS t
  ON t.alpha = summary.a AND t.dof = {DOF_SQL.format(n="summary.min_buckets")}
"""


def _rollup_sql(where: str, extra: str = "") -> str:
    """Rollup of distinct activity rows with a user and ``where``, with ``extra`` columns carried."""
    return f"""
SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets_cnt{extra}
FROM (SELECT DISTINCT * FROM user_activity WHERE user_id IS NOT NULL AND {where})
GROUP BY event_month, user_id, vertical, segment_rank
"""


_SUMMARY_SQL = "n_buckets, min_buckets, mean, variance, t_value, mde"
_SEPTEMBER = "event_month = DATE '2024-09-01'"
_MONTH_DAYS = "day(last_day(event_month))"

# Daily wCR MDE of every month, all verticals together.
MDE_WCR_MONTHLY_TREND_SQL = (
    f"SELECT event_month, {_SUMMARY_SQL} FROM ("
    f"{_wcr_summary_sql(_rollup_sql('TRUE'), ['event_month'], days=_MONTH_DAYS)})"
)

# Daily wCR MDE of every month and non-NULL vertical, each on its own rows.
MDE_WCR_GRID_VERTICAL_MONTH_SQL = (
    "SELECT event_month, vertical, 50 AS n_buckets, coalesce(min_buckets, 0) AS min_buckets, mean, variance, t_value, mde"
    " FROM (SELECT DISTINCT event_month, vertical FROM user_activity WHERE vertical IS NOT NULL) LEFT JOIN ("
    f"SELECT event_month, vkey AS vertical, {_SUMMARY_SQL} FROM ("
    + _wcr_summary_sql(
        f"SELECT *, vertical AS vkey FROM ({_rollup_sql('vertical IS NOT NULL')})", ["event_month", "vkey"], days=_MONTH_DAYS
    )
    + ")) USING (event_month, vertical)"
)

# Daily wCR MDE of September 2024 at alpha 0.05, 0.1 and 0.2.
MDE_ALPHA_GRID_SQL = (
    f"SELECT alpha, {_SUMMARY_SQL} FROM ("
    + _wcr_summary_sql(
        f"SELECT * FROM ({_rollup_sql(_SEPTEMBER)}), (VALUES (0.05), (0.1), (0.2)) AS levels(level)",
        [],
        alpha="CAST(level AS DOUBLE)",
    )
    + ")"
)

# Daily wCR MDE of September 2024 for bucket counts 10, 20, 30, 50 and 100.
BUCKET_COUNT_STUDY_SQL = (
    f"SELECT {_SUMMARY_SQL} FROM ("
    + _wcr_summary_sql(
        f"SELECT * FROM ({_rollup_sql(_SEPTEMBER)}), (VALUES (10), (20), (30), (50), (100)) AS c(nbk)", [], buckets="nbk"
    )
    + ")"
)

# Daily wCR MDE of September 2024 from iterations 1..k, for k = 1..20.
MDE_ITERATION_STABILITY_SQL = (
    f"SELECT CAST(k AS INTEGER) AS iterations, {_SUMMARY_SQL} FROM ("
    + _wcr_summary_sql(
        f"SELECT * FROM ({_rollup_sql(_SEPTEMBER)}), range(1, 21) AS ks(k)",
        ["k"],
        iterations="(SELECT CAST(range AS INTEGER) AS iteration FROM range(1, 21))",
        where="iteration <= k",
    )
    + ")"
)

# Daily wCR MDE of September 2024 from rows loaded before 2024-10-03 00:00 UTC.
MDE_WCR_AS_OF_SQL = (
    f"SELECT TIMESTAMP '2024-10-03 00:00:00' AS as_of, {_SUMMARY_SQL} FROM ("
    + _wcr_summary_sql(
        _rollup_sql(f"{_SEPTEMBER} AND loaded_at < TIMESTAMPTZ '2024-10-03 00:00:00+00'"), []
    )
    + ")"
)

# Daily wCR MDE of September 2024 on the rollup with segment corrections applied.
MDE_WCR_CORRECTED_SEGMENTS_SQL = (
    f"SELECT {_SUMMARY_SQL} FROM ("
    + _wcr_summary_sql(f"SELECT * FROM ({APPLY_SEGMENT_CHANGES_SQL}) WHERE {_SEPTEMBER}", [])
    + ")"
)

# Per non-NULL vertical, the candidate bucket count with the lowest daily wCR MDE (smaller on a tie).
BEST_BUCKET_COUNT_BY_VERTICAL_SQL = f"""
WITH study AS ({_wcr_summary_sql(
    f"SELECT *, vertical AS vkey FROM ({_rollup_sql(_SEPTEMBER + ' AND vertical IS NOT NULL')}),"
    " (VALUES (10), (20), (30), (50), (100)) AS c(nbk)",
    ["vkey", "nbk"],
    buckets="nbk",
)}), scored AS (
    SELECT vkey, n_buckets, mde, count(mde) OVER (PARTITION BY vkey) AS candidates,
           min(mde) OVER (PARTITION BY vkey) AS lowest
    FROM study WHERE mde IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vkey ORDER BY n_buckets) AS pick
    FROM scored WHERE abs(mde - lowest) <= 1e-9 * abs(lowest)
)
SELECT vkey AS vertical, n_buckets, mde, CAST(candidates AS INTEGER) AS candidates FROM ranked WHERE pick = 1
"""

"""Running experiments: is the split of users sound, and what did the treatment change?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.functions.critical import check_alpha, check_buckets, t_critical
from detectable.operators.aa import arm_moments
from detectable.operators.cuped import with_theta
from detectable.operators.metrics import bucket_wcr
from detectable.operators.rollup import distinct_rows, rollup_rows
from detectable.plans.common import ALPHA, BUCKET_SQL, ITERATIONS_SQL, N_BUCKETS, N_ITER, T_VALUES_SQL
from detectable.sources.storage import write_result
from detectable.sources.tables import read_table, read_user_activity

# 0.95 quantile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_LIMIT = 3.841459

USABLE = "user_id is not null and coalesce(arm in (0, 1), false)"


def assigned_users(entries: DataFrame) -> DataFrame:
    """One row per experiment and user with ``variant``, first ``assigned_at`` and whether the user was ``crossed``.

    A user logged in both arms is crossed and has no variant. Repeated entries
    are folded before the exchange, so a user logged very often costs no more there.
    """
    users = entries.where(USABLE).groupBy("experiment_id", "user_id").agg(
        F.min("arm").alias("low"), F.max("arm").alias("high"), F.min("assigned_at").alias("assigned_at")
    )
    crossed = F.col("low") != F.col("high")
    return users.select("experiment_id", "user_id", F.when(~crossed, F.col("low")).alias("variant"), "assigned_at", crossed.alias("crossed"))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_assignments").dropDuplicates(["assignment_id"])


def experiment_split_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Users in each arm of every experiment, users seen in both, and whether the sizes contradict the planned shares.

    Writes ``experiment_participants``, the users whose results count, and
    ``experiment_quarantine``, the other entries with their reason: unusable (no
    user or no such arm), unknown_experiment or crossed.
    """
    experiments = read_table(spark, data_dir, "experiments")
    known = experiments.select("experiment_id", F.lit(True).alias("known"))
    entries = _entries(spark, data_dir)
    users = assigned_users(entries)
    taking_part = users.where(~F.col("crossed")).join(known, "experiment_id", "left_semi")
    write_result(
        taking_part.select("experiment_id", "user_id", F.col("variant").alias("arm"), "assigned_at"), "experiment_participants", root
    )
    crossed = users.where("crossed").select("experiment_id", "user_id", "crossed")
    reason = F.when(~F.expr(USABLE), "unusable").when(F.col("known").isNull(), "unknown_experiment").when(F.col("crossed"), "crossed")
    judged = entries.join(known, "experiment_id", "left").join(crossed, ["experiment_id", "user_id"], "left")
    write_result(judged.withColumn("reason", reason).where("reason is not null").select(*entries.columns, "reason"), "experiment_quarantine", root)

    sizes = users.groupBy("experiment_id").agg(
        F.count_if(F.col("variant") == 0).alias("users_0"),
        F.count_if(F.col("variant") == 1).alias("users_1"),
        F.count_if("crossed").alias("crossed_users"),
    )
    counts = ["users_0", "users_1", "crossed_users"]
    checked = experiments.join(sizes, "experiment_id", "left").fillna(0, counts)
    share, total = F.col("treated_share"), F.col("users_0") + F.col("users_1")

    def deviation(users: str, planned):
        return (F.col(users) - total * planned) ** 2 / (total * planned)

    chi_square = F.when((total > 0) & (share > 0) & (share < 1), deviation("users_0", 1 - share) + deviation("users_1", share))
    return checked.select("experiment_id", *counts, chi_square.alias("chi_square")).withColumn(
        "mismatch", F.col("chi_square") > CHI_SQUARE_LIMIT
    )


def _arm_values(spark: SparkSession, data_dir: str, experiments: DataFrame, n_buckets: int, n_iter: int) -> DataFrame:
    """Daily wCR of each experiment's arms per iteration and bucket: ``x`` in the month before, ``y`` since the assignment."""
    users = assigned_users(_entries(spark, data_dir)).where(~F.col("crossed")).join(experiments, "experiment_id")
    start = F.trunc("period", "month")
    months = F.array(
        F.struct(start.alias("event_month"), F.lit("y").alias("role"), F.col("assigned_at").alias("since")),
        F.struct(F.add_months(start, -1).alias("event_month"), F.lit("x").alias("role"), F.lit(None).cast("timestamp").alias("since")),
    )
    users = users.select("experiment_id", "variant", "user_id", F.inline(months))
    # Many users take part in several experiments, each with its own first day: the rows
    # themselves are joined, and adaptive execution splits the part of a very active user.
    activity = distinct_rows(read_user_activity(spark, data_dir).where(F.col("user_id").isNotNull()))
    rows = activity.join(users, ["user_id", "event_month"]).where(F.col("since").isNull() | (F.col("event_ts") >= F.col("since")))
    keys = ["experiment_id", "variant", "role", "event_month"]
    values = bucket_wcr(rollup_rows(rows, keys), keys, n_buckets, n_iter, "event_month")
    return values.groupBy("experiment_id", "iteration", "variant", "bucket").agg(
        *[F.max(F.when(F.col("role") == role, F.col("daily_wcr"))).alias(role) for role in ("x", "y")]
    )


def _differences(values: DataFrame) -> DataFrame:
    """Per experiment ``raw`` and ``cuped``: both arms' means over all iterations, their relative difference and its statistic."""
    both = F.array(*[F.struct(F.lit(kind).alias("values_of"), F.col(c).alias("value")) for kind, c in (("raw", "y"), ("cuped", "adjusted"))])
    keys = ["experiment_id", "values_of"]
    moments = arm_moments(values.select("experiment_id", "iteration", "variant", F.inline(both)), keys, "value")
    noise = F.avg(F.try_divide(F.col("v0"), F.col("n0")) + F.try_divide(F.col("v1"), F.col("n1")))
    means = moments.groupBy(*keys).agg(
        F.when(F.min("n0") >= 2, F.avg("m0")).alias("control"), F.when(F.min("n1") >= 2, F.avg("m1")).alias("treated"), noise.alias("noise")
    )
    found = F.struct(
        "control",
        "treated",
        (F.try_divide(F.col("treated"), F.col("control")) - 1).alias("effect"),
        F.try_divide(F.col("treated") - F.col("control"), F.sqrt("noise")).alias("statistic"),
    )
    return means.groupBy("experiment_id").agg(*[F.max(F.when(F.col("values_of") == kind, found)).alias(kind) for kind in ("raw", "cuped")])


def experiment_readout(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """How far daily wCR differs between the arms of every experiment, before and after CUPED, and whether it is significant.

    Users seen in both arms take no part, and activity counts from a user's
    first assignment on. An arm with fewer than two usable buckets in some
    iteration gives no estimate.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    experiments = read_table(spark, data_dir, "experiments").select("experiment_id", "kind", "period")
    values = with_theta(_arm_values(spark, data_dir, experiments, n_buckets, n_iter), ["experiment_id"])
    values = values.withColumn("adjusted", F.col("y") - F.col("theta") * F.col("x") + F.col("theta_offset"))
    return experiments.join(_differences(values), "experiment_id", "left").select(
        "experiment_id", "kind", "raw.*", F.col("cuped.effect").alias("cuped_effect"), F.col("cuped.statistic").alias("cuped_statistic"),
        (F.abs("cuped.statistic") > t_critical(F.lit(alpha), F.lit(n_buckets))).alias("significant"),
    )


# ------------------------------------------------------------- reference SQL

_USERS_SQL = """
SELECT experiment_id, user_id, min(arm) AS arm, max(arm) AS other, min(assigned_at) AS since
FROM (SELECT DISTINCT * FROM experiment_assignments) WHERE user_id IS NOT NULL AND arm IN (0, 1)
GROUP BY experiment_id, user_id
"""

# Users per arm of every experiment against the planned shares.
EXPERIMENT_SPLIT_CHECK_SQL = f"""
WITH sizes AS (
    SELECT e.experiment_id, e.treated_share AS share, count(u.user_id) FILTER (WHERE arm = 0 AND other = 0) AS users_0,
           count(u.user_id) FILTER (WHERE arm = 1 AND other = 1) AS users_1, count(u.user_id) FILTER (WHERE arm <> other) AS crossed_users
    FROM experiments AS e LEFT JOIN ({_USERS_SQL}) AS u USING (experiment_id) GROUP BY e.experiment_id, e.treated_share
), tested AS (
    SELECT *, CASE WHEN users_0 + users_1 > 0 AND share > 0 AND share < 1 THEN
        power(users_1 - (users_0 + users_1) * share, 2) / ((users_0 + users_1) * share * (1 - share)) END AS chi_square
    FROM sizes
)
SELECT experiment_id, users_0, users_1, crossed_users, chi_square, chi_square > 3.841459 AS mismatch FROM tested
"""

# Daily wCR of both arms of every experiment, their difference, and the same after CUPED (50 buckets, 10 iterations, alpha 0.05).
EXPERIMENT_READOUT_SQL = f"""
WITH users AS (SELECT u.*, e.period FROM ({_USERS_SQL}) AS u JOIN experiments AS e USING (experiment_id) WHERE arm = other),
sides AS (
    SELECT experiment_id, user_id, arm, 'y' AS role, CAST(date_trunc('month', period) AS DATE) AS event_month, since FROM users
    UNION ALL
    SELECT experiment_id, user_id, arm, 'x', CAST(date_trunc('month', period) - INTERVAL 1 MONTH AS DATE), NULL FROM users
), rollup AS (
    SELECT experiment_id, arm, role, event_month, user_id, vertical, segment_rank, max(revenue) AS revenue, sum(tickets_cnt) AS tickets
    FROM (SELECT DISTINCT * FROM user_activity) JOIN sides USING (user_id, event_month)
    WHERE role = 'x' OR event_ts >= since GROUP BY ALL
), cells AS (
    SELECT experiment_id, arm, role, event_month, iteration, {BUCKET_SQL} AS bucket, vertical, segment_rank,
           sum(revenue) AS revenue, coalesce(sum(tickets), 0) / count(*) AS rate
    FROM rollup, {ITERATIONS_SQL} AS i GROUP BY ALL
), wcr AS (
    SELECT experiment_id, arm, role, iteration, bucket, sum(revenue * rate) / nullif(sum(revenue), 0) / day(last_day(event_month)) AS wcr
    FROM cells GROUP BY experiment_id, arm, role, event_month, iteration, bucket
), xy AS (
    SELECT experiment_id, arm, iteration, bucket, max(wcr) FILTER (WHERE role = 'x') AS x, max(wcr) FILTER (WHERE role = 'y') AS y
    FROM wcr GROUP BY ALL
), theta AS (
    SELECT experiment_id, iteration, CASE WHEN count(*) > 1 AND var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) ELSE 0 END AS theta, avg(x) AS mean_x
    FROM xy WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), both_values AS (
    SELECT experiment_id, iteration, arm, 'raw' AS kind, y AS v FROM xy
    UNION ALL
    SELECT experiment_id, iteration, arm, 'cuped', y - theta * (x - mean_x) FROM xy LEFT JOIN theta USING (experiment_id, iteration)
), arms AS (
    SELECT experiment_id, iteration, kind, avg(v) FILTER (WHERE arm = 0) AS m0, avg(v) FILTER (WHERE arm = 1) AS m1,
           count(v) FILTER (WHERE arm = 0) AS n0, count(v) FILTER (WHERE arm = 1) AS n1,
           var_samp(v) FILTER (WHERE arm = 0) AS v0, var_samp(v) FILTER (WHERE arm = 1) AS v1
    FROM both_values GROUP BY ALL
), compared AS (
    SELECT experiment_id, kind, CASE WHEN min(n0) > 1 THEN avg(m0) END AS control, CASE WHEN min(n1) > 1 THEN avg(m1) END AS treated,
           avg(v0 / nullif(n0, 0) + v1 / nullif(n1, 0)) AS noise
    FROM arms GROUP BY ALL
), tested AS (
    SELECT *, treated / nullif(control, 0) - 1 AS effect, (treated - control) / nullif(sqrt(noise), 0) AS statistic FROM compared
)
SELECT e.experiment_id, e.kind, r.control, r.treated, r.effect, r.statistic, c.effect AS cuped_effect, c.statistic AS cuped_statistic,
       abs(c.statistic) > (SELECT t_value FROM {T_VALUES_SQL} WHERE alpha = 0.05 AND dof = 40) AS significant
FROM experiments AS e
LEFT JOIN tested AS r ON r.experiment_id = e.experiment_id AND r.kind = 'raw'
LEFT JOIN tested AS c ON c.experiment_id = e.experiment_id AND c.kind = 'cuped'
"""

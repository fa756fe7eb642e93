"""Answer the stored sensitivity requests in one batch.

Each request names a metric kind, a month, an optional vertical and its own
alpha, bucket count and iterations. Requests are validated first, on the
small request table alone, so an unsupported alpha or bucket count never
starts a job. The others are answered together, table by table: each fact
table is scanned and summed by user once, users are dealt into buckets once
for every bucket count in use, and the requests join the few cells of month,
vertical and bucket that come of it.

Answers are written to a results table keyed by ``request_id``. Those from
one table are committed together; a resumed run skips requests already
answered in that run, and a fresh run replaces earlier answers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectable.functions.critical import SUPPORTED_ALPHAS, step_dof, t_critical
from detectable.functions.dates import per_day, utc_month
from detectable.functions.hashing import iterations, variant_of
from detectable.operators.aa import aa_statistics
from detectable.operators.assignment import assign_buckets
from detectable.operators.conversion import segment_cells, weighted_conversion
from detectable.operators.metrics import bucket_value_summary, distinct_purchases, ratio_summary, total_summary
from detectable.operators.moments import fill_empty_buckets
from detectable.operators.rollup import monthly_rollup
from detectable.plans.common import DOF_SQL, T_VALUES_SQL
from detectable.plans.cuped import cuped_summary, pairs_of_roles
from detectable.sources.storage import job_location, path_exists
from detectable.sources.tables import read_mde_requests, read_purchases, read_user_activity

RESULT_COLUMNS = ["request_id", "status", "min_buckets", "mean", "variance", "t_value", "mde"]
PARAMS = ["request_id", "alpha", "n_buckets", "n_iter"]
PURCHASE_KINDS = ("total", "ratio")
ACTIVITY_KINDS = ("wcr", "cuped", "aa")
KINDS = PURCHASE_KINDS + ACTIVITY_KINDS


def t_critical_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step degrees of freedom and two-sided t value of every request."""
    requests = read_mde_requests(spark, data_dir)
    return requests.select(
        "request_id",
        "alpha",
        "n_buckets",
        step_dof(F.col("n_buckets")).alias("dof"),
        t_critical(F.col("alpha"), F.col("n_buckets")).alias("t_value"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``status``: 'rejected' for unsupported parameters, else 'ok'."""
    ok = (
        F.col("alpha").isin(*SUPPORTED_ALPHAS)
        & (F.col("n_buckets") >= 2)
        & (F.col("n_iter") >= 1)
        & F.col("metric_kind").isin(*KINDS)
        & ~((F.col("metric_kind") == "cuped") & F.col("pre_period").isNull())
    )
    return requests.withColumn("status", F.when(F.coalesce(ok, F.lit(False)), "ok").otherwise("rejected"))


def _covers(vertical: str) -> Column:
    """A request without a vertical asks for all of them, NULL included."""
    return F.col("r_vertical").isNull() | (F.col(vertical) == F.col("r_vertical"))


def _with_settings(units: DataFrame, asked: DataFrame, settings: list[str]) -> DataFrame:
    """``units`` once for each of the ``settings`` (bucket count and the like) that requests want of them.

    Requests that differ only in alpha, iterations or vertical share their
    buckets: a unit is copied for the most iterations asked of it, not for
    each request. The settings are found on the few months and verticals that
    occur, so they are a small table.
    """
    strata = units.select(F.col("month").alias("w_month"), F.col("vertical").alias("w_vertical")).distinct()
    wanted = strata.join(asked, (F.col("w_month") == F.col("r_month")) & _covers("w_vertical"))
    wanted = wanted.groupBy("w_month", "w_vertical", *settings).agg(F.max("n_iter").alias("n_iter"))
    same = (F.col("month") == F.col("w_month")) & F.col("vertical").eqNullSafe(F.col("w_vertical"))
    return units.join(wanted, same).drop("w_month", "w_vertical")


def _answered_from(cells: DataFrame, asked: DataFrame, settings: list[str]) -> DataFrame:
    """Each request and iteration with the cells that it covers; one without any keeps a row without a bucket."""
    shared = ["iteration", *settings]
    # Both sides come from the requests, so equal names would be ambiguous.
    cells = cells.withColumnsRenamed({name: f"cell_{name}" for name in shared})
    same = (F.col("month") == F.col("r_month")) & _covers("vertical")
    for name in shared:
        same = same & F.col(f"cell_{name}").eqNullSafe(F.col(name))
    asked = asked.withColumn("iteration", F.explode(iterations(F.col("n_iter"))))
    return asked.join(cells, same, "left").drop(*[f"cell_{name}" for name in shared])


def _purchase_answers(spark: SparkSession, data_dir: str, requests: DataFrame, months) -> tuple[DataFrame, list[DataFrame]]:
    """Answers of the total and ratio requests from one scan of the purchases, and the tables cached for them."""
    asked = requests.select(*PARAMS, "metric_kind", F.col("period").alias("r_month"), F.col("vertical").alias("r_vertical"))
    purchases = read_purchases(spark, data_dir).withColumn("month", utc_month(F.col("purchased_at")))
    purchases = distinct_purchases(purchases.where(F.col("user_id").isNotNull() & F.col("month").isin(*months)))
    # A purchase without an amount adds nothing to a total and does not count in an average.
    users = purchases.groupBy("month", "vertical", "user_id").agg(
        F.sum("amount").alias("amount"), F.count("amount").alias("purchases")
    ).persist()
    bucketed = assign_buckets(_with_settings(users, asked, ["n_buckets"]), "user_id", F.col("n_buckets"), F.col("n_iter"))
    sums = [F.sum("amount").alias("amount"), F.sum("purchases").alias("purchases")]
    cells = bucketed.groupBy("month", "vertical", "n_buckets", "iteration", "bucket").agg(*sums)
    keys = [*PARAMS, "metric_kind"]
    covered = _answered_from(cells, asked, ["n_buckets"]).groupBy(*keys, "iteration", "bucket").agg(*sums)
    totals = fill_empty_buckets(covered.fillna(0, ["amount", "purchases"]), keys, "n_buckets", ["amount", "purchases"]).persist()
    total = total_summary(totals.where("metric_kind = 'total'"), PARAMS, "n_buckets", "alpha")
    ratio = ratio_summary(totals.where("metric_kind = 'ratio'"), PARAMS, "n_buckets", "alpha", "amount", "purchases")
    return total.unionByName(ratio), [users, totals]


def _activity_rollup(spark: SparkSession, data_dir: str, months) -> DataFrame:
    """The rollup of the requested months, each row with all ``months_seen`` of its user in its vertical."""
    rollup = monthly_rollup(read_user_activity(spark, data_dir), months).withColumnRenamed("event_month", "month")
    return rollup.withColumn("months_seen", F.collect_set("month").over(Window.partitionBy("user_id", "vertical")))


def _activity_answers(spark: SparkSession, data_dir: str, requests: DataFrame, months) -> tuple[DataFrame, list[DataFrame]]:
    """Answers of the wCR, CUPED and A/A requests from one rollup of the user mart, and the tables cached for them.

    All three need the wCR of buckets. CUPED needs it of two months and twice
    the buckets, in the later month only of users seen in the earlier one
    (``panel``), and an A/A check of two ``arms``.
    """
    cuped = F.col("metric_kind") == "cuped"
    none = F.lit(None).cast("date")
    period = F.struct(F.col("period").alias("r_month"), F.lit("post").alias("role"), F.when(cuped, F.col("pre_period")).alias("panel"))
    pre = F.struct(F.col("pre_period").alias("r_month"), F.lit("pre").alias("role"), none.alias("panel"))
    asked = requests.select(
        *PARAMS, "metric_kind", "period", F.col("vertical").alias("r_vertical"),
        (F.col("n_buckets") * F.when(cuped, 2).otherwise(1)).alias("size"), (F.col("metric_kind") == "aa").alias("arms"),
        F.inline(F.when(cuped, F.array(period, pre)).otherwise(F.array(period))),
    )
    settings = ["size", "arms", "panel"]
    rollup = _activity_rollup(spark, data_dir, months).persist()
    users = _with_settings(rollup, asked, settings).where(F.col("panel").isNull() | (F.col("vertical").isNotNull() & F.array_contains("months_seen", F.col("panel"))))
    bucketed = assign_buckets(users, "user_id", F.col("size"), F.col("n_iter"))
    bucketed = bucketed.withColumn("variant", F.when(F.col("arms"), variant_of(F.col("user_id"), F.col("iteration"))))
    cells = segment_cells(bucketed, ["month", *settings, "iteration", "variant", "bucket"])
    keys = [*PARAMS, "metric_kind", "period"]
    wcr = weighted_conversion(_answered_from(cells, asked, settings), [*keys, "iteration", "variant", "role", "bucket"])
    values = wcr.withColumn("daily_wcr", per_day(F.col("wcr"), F.col("period"))).persist()

    plain = bucket_value_summary(values.where("metric_kind = 'wcr'"), PARAMS, "daily_wcr", "n_buckets", "alpha")
    adjusted = cuped_summary(pairs_of_roles(values.where(cuped), PARAMS), PARAMS, "n_buckets", "alpha")
    checks = aa_statistics(values.where("metric_kind = 'aa'"), ["request_id"], "daily_wcr").groupBy("request_id")
    checks = checks.agg(F.avg("statistic").alias("mean"), F.var_samp("statistic").alias("variance"))
    return plain.unionByName(adjusted).unionByName(checks, allowMissingColumns=True), [rollup, values]


def _months(rows, *fields):
    return sorted({r[f] for r in rows for f in fields if r[f] is not None})


def mde_request_batch(spark: SparkSession, data_dir: str, root: str | None = None, resume: bool = False) -> DataFrame:
    """Answer every stored request; write answers keyed by request_id and return them.

    With ``resume`` answers are kept with the input folder, and requests that
    have one are skipped; otherwise all are answered anew, in a table of their own.
    """
    path = f"{job_location(spark, 'mde_request_batch', data_dir, root)}/{'results' if resume else uuid.uuid4().hex}"
    requests = validate_requests(read_mde_requests(spark, data_dir))
    # The request table is a small control table (dozens of rows): plan from it on the driver.
    plan = requests.select("request_id", "metric_kind", "status", "period", "pre_period").collect()
    answered: set[int] = set()
    if resume and path_exists(spark, path):
        answered = {r.request_id for r in spark.read.parquet(path).select("request_id").collect()}
    mode = "append" if resume else "overwrite"

    def commit(df: DataFrame) -> None:
        nonlocal mode
        df.select(*RESULT_COLUMNS).write.mode(mode).parquet(path)
        mode = "append"

    rejected = [r.request_id for r in plan if r.status == "rejected" and r.request_id not in answered]
    if rejected or mode == "overwrite":
        commit(
            requests.where(F.col("request_id").isin(*rejected) if rejected else F.lit(False)).select(
                "request_id",
                "status",
                F.lit(None).cast("int").alias("min_buckets"),
                F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("double").alias("variance"),
                F.lit(None).cast("double").alias("t_value"),
                F.lit(None).cast("double").alias("mde"),
            )
        )
    for kinds, answer in ((PURCHASE_KINDS, _purchase_answers), (ACTIVITY_KINDS, _activity_answers)):
        todo = [r for r in plan if r.status == "ok" and r.metric_kind in kinds and r.request_id not in answered]
        if todo:
            pending = requests.where(F.col("request_id").isin(*[r.request_id for r in todo]))
            answers, cached = answer(spark, data_dir, pending, _months(todo, "period", "pre_period"))
            commit(answers.withColumn("status", F.lit("ok")))
            for table in cached:
                table.unpersist()
    return spark.read.parquet(path).select(*RESULT_COLUMNS)


# ------------------------------------------------------------- reference SQL

# Step degrees of freedom and two-sided t value of every request.
T_CRITICAL_LOOKUP_SQL = f"""
WITH r AS (SELECT request_id, alpha, n_buckets, {DOF_SQL.format(n="n_buckets")} AS dof FROM mde_requests)
SELECT r.request_id, r.alpha, r.n_buckets, r.dof, t.t_value
FROM r LEFT JOIN {T_VALUES_SQL} AS t ON t.alpha = r.alpha AND t.dof = r.dof
"""

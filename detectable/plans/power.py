"""What a test would really do: how often it finds a known effect, and how often daily looks raise a false alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectable.functions.critical import check_alpha, check_buckets, t_critical
from detectable.functions.dates import as_date, as_utc_instant, month_of, next_month_of, utc_date
from detectable.operators.aa import arm_moments, standardised
from detectable.operators.metrics import bucket_wcr
from detectable.operators.moments import fill_empty_buckets
from detectable.operators.resplits import resplit_sums
from detectable.operators.rollup import with_nobody
from detectable.plans.amount import clean_purchases
from detectable.plans.common import ALPHA, N_BUCKETS, PERIOD
from detectable.plans.wcr import period_rollup

# Relative uplifts in conversions that are simulated.
UPLIFTS = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)


def power_curve_wcr(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = 1000, uplifts=UPLIFTS
) -> DataFrame:
    """How often the daily wCR test detects a known uplift in conversions, and with the wrong sign.

    Users are split into two arms as in an A/A check, and the treated arm's
    conversions grow by each uplift. wCR is linear in conversions, so a bucket's
    value grows by the same factor: every uplift follows from one set of arm
    moments, and no user is copied for it.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    period = as_date(period)
    values = bucket_wcr(with_nobody(period_rollup(spark, data_dir, period)), [], n_buckets, n_iter, period, arms=True)
    moments = arm_moments(values, [], "daily_wcr").withColumn("uplift", F.explode(F.array(*[F.lit(float(u)) for u in uplifts])))
    factor = 1 + F.col("uplift")
    treated = moments.withColumns({"m1": F.col("m1") * factor, "v1": F.col("v1") * factor * factor})
    detected = F.abs(F.col("statistic")) > t_critical(F.lit(alpha), F.lit(n_buckets))
    counted = standardised(treated, ["uplift"]).groupBy("uplift").agg(
        F.count("statistic").alias("iterations"),
        F.count_if(detected).alias("detected"),
        F.count_if(detected & (F.col("statistic") > 0)).alias("wrong_sign"),
    )
    return counted.withColumn("power", F.try_divide(F.col("detected").cast("double"), F.col("iterations").cast("double")))


def aa_peeking_rate(
    spark: SparkSession, data_dir: str, period=PERIOD, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = 1000
) -> DataFrame:
    """How many A/A splits look significant on each day of a month, and on any day so far.

    The total amount is tested every day on all purchases since the first of the
    month. Users are hashed once for the whole month; after that there are at
    most days x K x B bucket sums, whatever the number of purchases, and each
    day's total is a running sum of them.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    first, after = month_of(period), next_month_of(period)
    days = (after - first).days
    window = (F.col("purchased_at") >= F.lit(as_utc_instant(first))) & (F.col("purchased_at") < F.lit(as_utc_instant(after)))
    purchases = clean_purchases(spark, data_dir, window & F.col("user_id").isNotNull())
    daily = purchases.groupBy("user_id", F.date_diff(utc_date(F.col("purchased_at")), F.lit(first)).alias("day")).agg(F.sum("amount").alias("amount"))
    # Nobody spends nothing on every day, so that each day has a result.
    nobody = spark.range(days).select(F.lit(None).cast("bigint").alias("user_id"), F.col("id").cast("int").alias("day"), F.lit(0.0).alias("amount"))
    cells = resplit_sums(daily.unionByName(nobody), ["day"], ["amount"], n_buckets, n_iter)

    arms = ["arm_0", "arm_1"]
    sums = [F.coalesce(F.sum(F.when(F.col("variant") == a, F.col("amount"))), F.lit(0.0)).alias(name) for a, name in enumerate(arms)]
    filled = fill_empty_buckets(cells.groupBy("day", "iteration", "bucket").agg(*sums), ["day"], n_buckets, arms)
    so_far = Window.partitionBy("iteration", "bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.select("day", "iteration", "bucket", *[F.sum(name).over(so_far).alias(name) for name in arms])
    moments = running.groupBy("day", "iteration").agg(
        *[x for a, name in enumerate(arms) for x in (F.avg(name).alias(f"m{a}"), F.var_samp(name).alias(f"v{a}"), F.count(name).alias(f"n{a}"))]
    )
    significant = F.coalesce(F.abs(F.col("statistic")) > t_critical(F.lit(alpha), F.lit(n_buckets)), F.lit(False)).cast("int")
    looks = standardised(moments, ["day"]).select("day", "iteration", significant.alias("now"))
    ever = F.max("now").over(Window.partitionBy("iteration").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return looks.withColumn("ever", ever).groupBy("day").agg(F.sum("now").alias("significant"), F.sum("ever").alias("ever_significant")).select(
        F.date_add(F.lit(first), F.col("day")).alias("as_of_day"),
        "significant",
        "ever_significant",
        (F.col("significant") / n_iter).alias("rate"),
        (F.col("ever_significant") / n_iter).alias("ever_rate"),
    )

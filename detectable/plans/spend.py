"""How single purchases and single users shape the detectable effect on amounts: extreme purchases, and percentiles of spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectable.functions.critical import check_alpha, check_buckets
from detectable.operators.assignment import assign_buckets
from detectable.operators.metrics import bucket_purchase_totals, bucket_value_summary, total_summary, user_purchase_sums
from detectable.operators.rollup import with_nobody
from detectable.plans.amount import clean_purchases
from detectable.plans.common import ALPHA, N_BUCKETS, N_ITER
from detectable.sources.storage import remove_staged, stage_table

SUMMARY = ["n_buckets", "min_buckets", "mean", "variance", "t_value", "mde"]
# How many in 1000 amounts may lie above the limit.
OVER_PERMILLE = (100, 10, 1, 0)
PERCENTILES = (50, 90, 99)


def value_limits(values: DataFrame, column: str, over_permille, root: str | None = None) -> dict[int, float]:
    """For each share, the least value that at most so many in 1000 of the values exceed; exact, also with ties.

    Equal values are counted first, so a frequent one is a single row. The
    distinct ones are then dealt out by ranges. Only the range that holds the
    wanted rank is looked into; of the others, their counts are enough.
    """
    counted = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranged, folder = stage_table(counted.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-ranges", root)
    ranges = ranged.groupBy("range").agg(F.sum("n").alias("n"), F.max("value").alias("highest"))
    # One row per partition of the range shuffle.
    above = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy(F.desc("highest"))) - F.col("n")
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    shares = F.explode(F.array(*[F.lit(int(p)) for p in over_permille])).alias("permille")
    allowed = F.expr("permille * total div 1000")
    placed = ranges.select("range", "n", above.alias("above"), total.alias("total"))
    wanted = placed.select("*", shares).where((F.col("above") <= allowed) & (allowed < F.col("above") + F.col("n")))
    inside = ranged.select("range", "value", F.col("n").alias("times")).join(wanted.select("range", "permille", "above", allowed.alias("allowed")), "range")
    higher = F.col("above") + F.sum("times").over(Window.partitionBy("permille").orderBy(F.desc("value"))) - F.col("times")
    found = inside.withColumn("higher", higher).where(F.col("higher") <= F.col("allowed")).groupBy("permille").agg(F.min("value").alias("limit"))
    limits = {r["permille"]: r["limit"] for r in found.collect()}  # one row per share
    remove_staged(values.sparkSession, folder)
    return limits


def extreme_amount_study(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER, over_permille=OVER_PERMILLE, root: str | None = None
) -> DataFrame:
    """MDE of the total amount with the highest purchases lowered to a limit, and what that takes away."""
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    purchases = clean_purchases(spark, data_dir, F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    limits = value_limits(purchases, "amount", over_permille, root)
    each = F.array(*[F.struct(F.lit(int(p)).alias("over_permille"), F.lit(limits.get(p)).cast("double").alias("amount_limit")) for p in over_permille])
    keys = ["over_permille", "amount_limit"]
    over = F.col("amount") > F.col("amount_limit")
    changed = with_nobody(purchases).select("*", F.inline(each)).withColumns(
        {"amount": F.when(over, F.col("amount_limit")).otherwise(F.col("amount")), "over": over, "before": F.col("amount")}
    )
    lowered = changed.groupBy(*keys).agg(
        F.count_if("over").alias("lowered"), F.try_divide(F.sum("amount"), F.sum("before")).alias("kept_share")
    )
    totals = bucket_purchase_totals(user_purchase_sums(changed, keys, keep_groups=True), keys, n_buckets, n_iter)
    found = total_summary(totals, keys, n_buckets, alpha).drop("amount_limit")
    return lowered.join(found, "over_permille").select(*keys, "lowered", "kept_share", *SUMMARY)


def mde_user_spend_percentiles(
    spark: SparkSession, data_dir: str, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER, percentiles=PERCENTILES
) -> DataFrame:
    """MDE of percentiles of what a user spends in all, each taken whole inside a bucket.

    A bucket's users are ranked by a sort that can spill to disk, so no bucket
    has to fit in memory.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    purchases = clean_purchases(spark, data_dir, F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    users = with_nobody(purchases.groupBy("user_id").agg(F.sum("amount").alias("spend")))
    bucket = Window.partitionBy("iteration", "bucket")
    ranked = assign_buckets(users, "user_id", n_buckets, n_iter).select(
        "iteration", "bucket", "spend", F.row_number().over(bucket.orderBy("spend")).alias("place"), F.count(F.lit(1)).over(bucket).alias("n")
    )
    # The first place with at least p percent of the users up to it.
    place = lambda p: F.expr(f"({int(p)} * n + 99) div 100")
    hits = F.filter(F.array(*[F.when(F.col("place") == place(p), F.lit(int(p))) for p in percentiles]), lambda p: p.isNotNull())
    values = ranked.select("iteration", "bucket", "spend", F.explode(hits).alias("percentile"))
    return bucket_value_summary(values, ["percentile"], "spend", n_buckets, alpha).select("percentile", *SUMMARY)

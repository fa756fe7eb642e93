"""Detectable effects of the caller's own metrics: any table, unit, numerator, denominator and grouping.

Metrics that share a table, unit and grouping are answered from one scan of it.
The whole table and its groups come from the same sums: a unit is hashed once,
and only then counted for its group and for the total. After that all metrics
are rows of one small bucket table with one summary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.functions.critical import check_alpha, check_buckets
from detectable.operators.assignment import with_bucket_hash, with_iterations
from detectable.operators.metrics import ratio_moments
from detectable.operators.moments import SUMMARY_COLUMNS, fill_empty_buckets, summarize
from detectable.plans.common import ALPHA, N_BUCKETS, N_ITER

# Bucket counts compared to find the best one, and below which size an MDE is taken for rounding.
CANDIDATES = (10, 20, 30, 50, 100, 200)
LEAST_MDE = 1e-6
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Metric:
    """A total, the sum of ``num`` per bucket, or with ``den`` a ratio of two sums.

    ``num`` and ``den`` are column expressions over ``table``; ``den=1`` gives a
    mean per row. ``unit`` names the column that is randomised, and ``by`` one
    whose values get a result each.
    """

    name: str
    table: DataFrame
    unit: str
    num: Column | str
    den: Column | str | int | None = None
    by: str | None = None


def _column(value) -> Column:
    return F.col(value) if isinstance(value, str) else value if isinstance(value, Column) else F.lit(value)


def _bucket_rows(metrics: list[Metric], candidates, n_iter: int) -> DataFrame:
    """Bucket sums of metrics that share table, unit and grouping, with one row per metric."""
    table, unit, by = metrics[0].table, metrics[0].unit, metrics[0].by
    columns = [F.col(unit).alias("user_id"), (F.col(by).cast("string") if by else F.lit(None).cast("string")).alias("grp")]
    parts = []
    for i, metric in enumerate(metrics):
        num, den = _column(metric.num).cast("double"), _column(1 if metric.den is None else metric.den).cast("double")
        complete = num.isNotNull() & den.isNotNull() & F.col(unit).isNotNull()
        columns += [F.when(complete, num).alias(f"num{i}"), F.when(complete, den).alias(f"den{i}")]
        parts += [f"num{i}", f"den{i}"]
    # Rows without a unit stay as one row of their group, which thus has a result.
    units = table.select(*columns).groupBy("grp", "user_id").agg(*[F.sum(c).alias(c) for c in parts])
    nobody = table.sparkSession.range(1).select(F.lit(None).cast(units.schema["user_id"].dataType).alias("user_id"))
    hashed = with_bucket_hash(with_iterations(units.unionByName(nobody, allowMissingColumns=True), n_iter))

    total, group = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("grp")), F.struct(F.lit(False).alias("whole"), F.col("grp"))
    scopes = F.explode(F.when(F.col("grp").isNotNull(), F.array(total, group)).otherwise(F.array(total))).alias("scope")
    counts = F.explode(F.array(*[F.lit(int(b)) for b in candidates])).alias("n_buckets")
    swept = hashed.select("iteration", "bucket_hash", *parts, scopes).select("*", counts)
    bucket = F.pmod(F.col("bucket_hash"), F.col("n_buckets").cast("bigint")).cast("int")
    keys = ["whole", "grp", "n_buckets"]
    sums = swept.select("scope.*", "n_buckets", "iteration", bucket.alias("bucket"), *parts).groupBy(*keys, "iteration", "bucket")
    filled = fill_empty_buckets(sums.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in parts]), keys, "n_buckets", parts)
    each = [
        F.struct(F.lit(m.name).alias("metric"), F.lit(m.den is not None).alias("is_ratio"), F.col(f"num{i}").alias("num"), F.col(f"den{i}").alias("den"))
        for i, m in enumerate(metrics)
    ]
    return filled.select(*keys, "iteration", F.inline(F.array(*each)))


def mde_of_metrics(metrics: list[Metric], alpha: float = ALPHA, n_buckets=(N_BUCKETS,), n_iter: int = N_ITER) -> DataFrame:
    """Smallest detectable relative change of every metric, over its table and for each group, at each bucket count.

    Rows without a unit or with a NULL in a value used are left out, but their
    group keeps its row. ``grp`` is NULL for the whole table; rows without a
    group count there only.
    """
    check_alpha(alpha)
    for count in n_buckets:
        check_buckets(count, n_iter)
    if len({m.name for m in metrics}) < len(metrics):
        raise ValueError("metrics need different names")
    scans: dict = {}
    for metric in metrics:
        missing = {metric.unit, *([metric.by] if metric.by else [])} - set(metric.table.columns)
        if missing:
            raise ValueError(f"{metric.name}: the table has no column {sorted(missing)}")
        scans.setdefault((id(metric.table), metric.unit, metric.by), []).append(metric)
    rows = reduce(DataFrame.unionByName, [_bucket_rows(group, n_buckets, n_iter) for group in scans.values()])
    keys = ["metric", "whole", "grp", "is_ratio", "n_buckets"]
    moments = ratio_moments(rows, keys, "num", "den")
    of = lambda ratio, total: F.when(F.col("is_ratio"), F.col(ratio)).otherwise(F.col(total))
    per_iteration = moments.select(*keys, "n", of("ratio", "mean_num").alias("m"), of("ratio_var", "var_num").alias("v"))
    return summarize(per_iteration, keys, "n_buckets", alpha).select("metric", "grp", *SUMMARY_COLUMNS)


def best_bucket_counts(metrics: list[Metric], alpha: float = ALPHA, candidates=CANDIDATES, default: int = N_BUCKETS, n_iter: int = N_ITER) -> DataFrame:
    """For every metric and group, the bucket count with the smallest MDE, and the MDE at the default count.

    Values that differ only by rounding are tied, and the fewer buckets win.
    """
    found = mde_of_metrics(metrics, alpha, sorted({*candidates, default}), n_iter)
    found = found.withColumn("mde", F.when(F.abs("mde") < LEAST_MDE, F.lit(0.0)).otherwise(F.col("mde")))
    tried = F.when(F.col("n_buckets").isin(*candidates) & F.col("mde").isNotNull(), F.struct("n_buckets", "mde"))
    rows = found.groupBy("metric", "grp").agg(
        F.array_sort(F.collect_list(tried)).alias("tried"), F.max(F.when(F.col("n_buckets") == default, F.col("mde"))).alias("default_mde")
    )
    least = F.array_min(F.transform("tried", lambda x: F.abs(x["mde"])))
    tied = F.filter("tried", lambda x: F.abs(x["mde"]) - F.col("least") <= TIE_TOLERANCE * F.greatest(F.lit(1.0), F.col("least")))
    best = F.try_element_at(tied, F.lit(1))
    return rows.withColumn("least", least).select("metric", "grp", best["n_buckets"].alias("n_buckets"), best["mde"].alias("mde"), "default_mde")


def sales_metrics(spark: SparkSession, data_dir: str) -> list[Metric]:
    """A catalogue over orders, their items and site events: randomised are customers, suppliers and visitors."""
    orders, items, events = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("orders", "lineitem", "events"))
    of_type = lambda kind: F.when(F.col("event_type") == kind, 1).otherwise(0)
    return [
        Metric("order_total", orders, "o_custkey", "o_totalprice", by="o_orderpriority"),
        Metric("order_average", orders, "o_custkey", "o_totalprice", 1, by="o_orderpriority"),
        Metric("discount_rate", items, "l_suppkey", F.col("l_extendedprice") * F.col("l_discount"), "l_extendedprice", by="l_returnflag"),
        Metric("view_conversion", events, "user_id", of_type("purchase"), of_type("view")),
    ]


def mde_metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detectable effect of every metric of the sales catalogue."""
    return mde_of_metrics(sales_metrics(spark, data_dir))


def best_bucket_count_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket count to use for every metric of the sales catalogue."""
    return best_bucket_counts(sales_metrics(spark, data_dir))

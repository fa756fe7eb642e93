"""Statistics over bucket tables: zero-filling, moments, delta method, MDE.

Bucket tables are tiny (at most K * B rows per group), so everything here
runs on a few thousand rows whatever the input size; the heavy work has
already been reduced by partial aggregation.

Variances use Spark's ``var_samp`` / ``covar_samp``, which update central
moments incrementally and do not cancel the way ``sum(x^2) - sum(x)^2 / B``
does for large bucket sums.

The MDE of a metric summary is relative and signed, with no power term:

    se2  = average over iterations of (variance_i / n_i)
    mde  = t(alpha, min_buckets) * sqrt(2 * se2) / mean

where ``n_i`` is the number of bucket values of iteration ``i`` and
``min_buckets`` the least of them. With every ``n_i = B`` this is
``t * sqrt(2 * avg(variance) / B) / mean``. It is NULL for a zero mean,
fewer than 2 buckets or an unsupported alpha.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectable.functions.critical import t_critical

SUMMARY_COLUMNS = ["n_buckets", "min_buckets", "mean", "variance", "t_value", "mde"]


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def fill_empty_buckets(
    totals: DataFrame,
    keys: list[str],
    n_buckets,
    values: list[str],
    iteration: str = "iteration",
    bucket: str = "bucket",
) -> DataFrame:
    """One row per ``keys``, iteration and bucket ``0..B-1``, empty buckets 0.

    Each iteration's at most B totals are gathered into a map and the bucket
    range is exploded against it, so no grid is joined or cross-multiplied.
    ``n_buckets`` may be a column of ``totals``'s keys. Rows without a bucket
    add nothing but keep their group in the result.
    """
    nb = F.col(n_buckets) if isinstance(n_buckets, str) else _col(n_buckets)
    entry = F.struct(*[F.col(v).alias(v) for v in values])
    grouped = totals.groupBy(*keys, iteration).agg(
        F.map_from_entries(F.collect_list(F.when(F.col(bucket).isNotNull(), F.struct(F.col(bucket).cast("int"), entry)))).alias("_cells"),
        F.max(nb).alias("_nb") if isinstance(n_buckets, str) else F.lit(None).alias("_nb"),
    )
    size = F.col("_nb") if isinstance(n_buckets, str) else nb
    exploded = grouped.select(
        *keys, iteration, "_cells", F.explode(F.sequence(F.lit(0), size.cast("int") - 1)).alias(bucket)
    )
    cell = F.try_element_at(F.col("_cells"), F.col(bucket))
    return exploded.select(
        *keys,
        iteration,
        bucket,
        *[F.coalesce(cell[v], F.lit(0).cast(totals.schema[v].dataType)).alias(v) for v in values],
    )


def iteration_moments(values: DataFrame, keys: list[str], value: str, iteration: str = "iteration") -> DataFrame:
    """Per ``keys`` and iteration: m = mean, v = sample variance, n = count of non-NULL values."""
    return values.groupBy(*keys, iteration).agg(
        F.avg(value).alias("m"),
        F.var_samp(value).alias("v"),
        F.count(value).alias("n"),
    )


def pair_moments(values: DataFrame, keys: list[str], x: str, y: str, iteration: str = "iteration") -> DataFrame:
    """Per ``keys`` and iteration: means, sample variances and covariance of x and y."""
    return values.groupBy(*keys, iteration).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.avg(x).alias("mean_num"),
        F.avg(y).alias("mean_den"),
        F.var_samp(x).alias("var_num"),
        F.var_samp(y).alias("var_den"),
        F.covar_samp(x, y).alias("covar"),
    )


def delta_ratio(moments: DataFrame) -> DataFrame:
    """Ratio of means and its delta-method variance; NULL when the denominator mean is 0.

    Where the two sums are proportional the terms cancel, and what rounding
    leaves of them counts as 0.
    """
    mn, md = F.col("mean_num"), F.col("mean_den")
    zero = (md == 0) | md.isNull()
    ratio = F.when(~zero, mn / md)
    own = F.col("var_num") / (md * md) + mn * mn * F.col("var_den") / (md * md * md * md)
    variance = own - 2 * mn * F.col("covar") / (md * md * md)
    variance = F.when(~zero, F.when(F.abs(variance) <= 1e-13 * own, 0.0).otherwise(variance))
    return moments.withColumn("ratio", ratio).withColumn("ratio_var", variance)


def summarize(per_iteration: DataFrame, keys: list[str], n_buckets, alpha) -> DataFrame:
    """Average per-iteration ``m``, ``v``, ``n`` into the MDE summary row of each group.

    ``n_buckets`` and ``alpha`` are numbers or names of columns that are
    constant within a group (they are carried as extra grouping keys).
    Output: ``keys`` (and a named alpha column), then n_buckets, min_buckets,
    mean, variance, t_value, mde.
    """
    nb = F.col(n_buckets) if isinstance(n_buckets, str) else _col(n_buckets)
    al = F.col(alpha) if isinstance(alpha, str) else _col(alpha)
    named = [c for c in (n_buckets, alpha) if isinstance(c, str)]
    group = [*keys, *[c for c in named if c not in keys]]
    agg = per_iteration.groupBy(*group).agg(
        F.avg("m").alias("mean"),
        F.avg("v").alias("variance"),
        F.min("n").cast("int").alias("min_buckets"),
        F.avg(F.try_divide(F.col("v"), F.col("n").cast("double"))).alias("_se2"),
    )
    t_value = t_critical(al, F.col("min_buckets"))
    mde = F.when(
        (F.col("min_buckets") >= 2) & (F.col("mean") != 0),
        t_value * F.sqrt(2 * F.col("_se2")) / F.col("mean"),
    )
    out_keys = [c for c in group if c != n_buckets]
    return agg.select(
        *out_keys,
        nb.cast("int").alias("n_buckets"),
        "min_buckets",
        "mean",
        "variance",
        t_value.alias("t_value"),
        mde.alias("mde"),
    )

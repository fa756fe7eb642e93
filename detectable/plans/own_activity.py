"""The wCR, CUPED and A/A analyses on the caller's own activity table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectable.functions.critical import check_alpha, check_buckets
from detectable.functions.dates import month_of, next_month_of
from detectable.operators.metrics import wcr_summary
from detectable.operators.rollup import monthly_rollup, with_nobody
from detectable.plans.aa import aa_wcr_statistics
from detectable.plans.common import ALPHA, N_BUCKETS, N_ITER
from detectable.plans.cuped import bucket_pairs, cuped_summary, pair_rollup, panel_rollup

RESULT = ["min_buckets", "mean", "variance", "t_value", "mde"]


@dataclass(frozen=True)
class Activity:
    """A table of activity and the names of its columns.

    ``unit`` is what an experiment would randomise; ``date`` is any day of the
    month a row belongs to. ``vertical`` and ``segment`` are the strata of the
    weighted conversion rate. Missing and unsuitable columns are refused here,
    before any data is read.
    """

    table: DataFrame
    unit: str = "user_id"
    date: str = "event_month"
    vertical: str = "vertical"
    segment: str = "segment_rank"
    revenue: str = "revenue"
    conversions: str = "tickets_cnt"

    def __post_init__(self):
        roles = {
            "unit": (T.IntegralType, T.StringType),
            "date": (T.DateType, T.TimestampType, T.TimestampNTZType),
            "vertical": (T.AtomicType,),
            "segment": (T.AtomicType,),
            "revenue": (T.NumericType,),
            "conversions": (T.NumericType,),
        }
        types = {field.name: field.dataType for field in self.table.schema}
        for role, allowed in roles.items():
            name = getattr(self, role)
            if name not in types:
                raise ValueError(f"the table has no column {name!r} to use as {role}")
            if not isinstance(types[name], allowed):
                raise ValueError(f"column {name!r} of type {types[name].simpleString()} cannot be used as {role}")

    def rows(self, first_month, last_month) -> DataFrame:
        """Rows of these months under the library's column names.

        All other columns stay, numbered, as rows count once only if they are
        equal in every column.
        """
        # A range of the bare column reaches the scan; its month does not.
        date = self.table[self.date]
        rows = self.table.where((date >= F.lit(first_month)) & (date < F.lit(next_month_of(last_month))))
        return rows.select(
            rows[self.unit].alias("user_id"),
            F.trunc(rows[self.date], "month").alias("event_month"),
            rows[self.vertical].alias("vertical"),
            rows[self.segment].alias("segment_rank"),
            rows[self.revenue].cast("double").alias("revenue"),
            rows[self.conversions].alias("tickets_cnt"),
            *[rows[name].alias(f"other_{i}") for i, name in enumerate(rows.columns)],
        )


def sensitivity(
    activity: Activity, pre_period, period, alpha: float = ALPHA, n_buckets: int = N_BUCKETS, n_iter: int = N_ITER
) -> DataFrame:
    """What change of daily wCR could be detected ('wcr'), what after CUPED ('cuped'), and whether A/A splits behave ('aa').

    One row per analysis. For 'aa', mean and variance are those of the A/A
    statistics, which should be near 0 and 1.
    """
    check_alpha(alpha)
    check_buckets(n_buckets, n_iter)
    pre, period = month_of(pre_period), month_of(period)
    rollup = with_nobody(monthly_rollup(activity.rows(period, period), [period]))
    wcr = wcr_summary(rollup, [], n_buckets, n_iter, alpha, period)
    panel = panel_rollup(pair_rollup(activity.rows(pre, period), pre, period), [])
    cuped = cuped_summary(bucket_pairs(with_nobody(panel), [], n_buckets, n_iter), [], n_buckets, alpha)
    statistics = aa_wcr_statistics(rollup, [], n_buckets, n_iter, period)
    aa = statistics.agg(F.avg("statistic").alias("mean"), F.var_samp("statistic").alias("variance"))
    found = [df.withColumn("analysis", F.lit(name)) for name, df in (("wcr", wcr), ("cuped", cuped), ("aa", aa))]
    return found[0].unionByName(found[1]).unionByName(found[2], allowMissingColumns=True).select("analysis", *RESULT)


def seller_wcr_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three analyses for an experiment that would randomise sellers: their order lines of September 1998."""
    lines = Activity(
        spark.read.parquet(f"{data_dir}/lineitem.parquet"),
        unit="l_suppkey", date="l_shipdate", vertical="l_returnflag", segment="l_linestatus", revenue="l_extendedprice", conversions="l_quantity",
    )
    return sensitivity(lines, "1998-08-01", "1998-09-01")

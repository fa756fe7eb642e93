"""Sums of many re-splits equal those of rows copied per re-split."""

from __future__ import annotations

from pyspark.sql import functions as F

from detectable.operators.assignment import assign_buckets, assign_variants
from detectable.operators.resplits import resplit_sums
from detectable.plans import aa, amount, power


def test_resplit_sums_equal_those_of_copied_rows(spark):
    ids = [0, 7, -3, 123456789, 10**18, 2**63 - 1, -(2**63), None, None]
    rows = [(u, key, None if k % 4 == 0 else k / 8) for key in ("a", "b", None) for k, u in enumerate(ids * 5)]
    table = spark.createDataFrame([*rows, (5, "c", None)], "user_id bigint, key string, amount double")
    cells = ["key", "iteration", "variant", "bucket"]
    copied = assign_variants(assign_buckets(table, "user_id", 7, 120)).groupBy(*cells).agg(F.sum("amount"), F.count(F.lit(1)))
    got = resplit_sums(table, ["key"], ["amount"], 7, 120).select(*cells, "amount", "users")
    order = lambda df: [tuple("" if v is None and i < 4 else v for i, v in enumerate(r)) for r in df.collect()]
    assert sorted(map(str, order(got))) == sorted(map(str, order(copied)))


def test_many_resplits_copy_no_rows(spark, odd_dir):
    for query in (aa.aa_false_positive_rate_wcr, aa.aa_normality_report, amount.aa_false_positive_rate_amount, power.power_curve_wcr, power.aa_peeking_rate):
        plan = query(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "sequence(1" not in plan and "md5" not in plan, query.__name__

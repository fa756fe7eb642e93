"""Laws of the estimates, checked on small rows built here (with odd ones) and on the odd tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from detectable.functions.critical import t_critical
from detectable.operators.assignment import assign_buckets, assign_variants
from detectable.operators.conversion import segment_cells, weighted_conversion
from detectable.operators.metrics import full_bucketing_summary, wcr_summary
from detectable.operators.moments import summarize, iteration_moments
from detectable.plans import wcr

SEPT = dt.date(2024, 9, 1)


def _md5_bucket(user: int, iteration: int, buckets: int) -> int:
    text = f"{user}:b:{(17 + iteration) ** 2}"
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16) % buckets


def _md5_variant(user: int, iteration: int) -> int:
    return int(hashlib.md5(f"{user}:a:{iteration}".encode()).hexdigest()[:15], 16) % 2


def test_buckets_and_arms_follow_the_md5_rule(spark):
    users = [0, 1, 42, -7, 9_223_372_036_854_775_807, -9_223_372_036_854_775_808]
    df = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    got = assign_variants(assign_buckets(df, "user_id", 50, 3)).collect()
    assert len(got) == len(users) * 3
    for r in got:
        assert r["bucket"] == _md5_bucket(r["user_id"], r["iteration"], 50)
        assert r["variant"] == _md5_variant(r["user_id"], r["iteration"])


def test_t_values_of_the_step_table(spark):
    rows = spark.range(1).select(
        t_critical(F.lit(0.05), F.lit(50)).alias("a"),
        t_critical(F.lit(0.05), F.lit(30)).alias("b"),
        t_critical(F.lit(0.2), F.lit(50)).alias("c"),
        t_critical(F.lit(0.01), F.lit(50)).alias("d"),
        t_critical(F.lit(0.05), F.lit(1)).alias("e"),
    ).first()
    assert round(rows["a"], 6) == 2.021075
    assert round(rows["b"], 6) == 2.059539
    assert round(rows["c"], 6) == 1.303077
    assert rows["d"] is None and rows["e"] is None


def _toy_rollup(spark, scale: float = 1.0):
    # Made-up rollup rows for the test: NULL revenue, NULL vertical, a user in two strata.
    rows = []
    for u in range(400):
        rows.append((u, "rides", 1 + u % 3, float((u * 37) % 101) * scale, u % 4))
        if u % 5 == 0:
            rows.append((u, "food", 2, float((u * 11) % 53) * scale, 1))
    rows += [(1000, None, 1, 5.0 * scale, 2), (1001, "food", None, None, 3), (1002, "rides", 1, 0.0, None)]
    return spark.createDataFrame(rows, "user_id bigint, vertical string, segment_rank int, revenue double, tickets_cnt bigint")


def test_scaling_revenue_leaves_wcr_mde_unchanged(spark):
    base = wcr_summary(_toy_rollup(spark), [], 20, 5, 0.05, SEPT).first()
    scaled = wcr_summary(_toy_rollup(spark, 3.5), [], 20, 5, 0.05, SEPT).first()
    assert math.isclose(base["mde"], scaled["mde"], rel_tol=1e-9)


def test_full_bucketing_of_wcr_equals_the_wcr_summary(spark):
    def daily_wcr(bucketed, group):
        values = weighted_conversion(segment_cells(bucketed, group), group)
        return values.withColumn("value", F.col("wcr") / 30)

    full = full_bucketing_summary(_toy_rollup(spark), [], daily_wcr, 20, 5, 0.05).first()
    direct = wcr_summary(_toy_rollup(spark), [], 20, 5, 0.05, SEPT).first()
    for c in ("min_buckets", "mean", "variance", "t_value", "mde"):
        assert math.isclose(full[c], direct[c], rel_tol=1e-12)


def test_mde_formula_by_hand(spark):
    # Two iterations of four bucket values each, made up for the test.
    values = [(1, 0, 1.0), (1, 1, 2.0), (1, 2, 3.0), (1, 3, 4.0), (2, 0, 2.0), (2, 1, 2.0), (2, 2, 3.0), (2, 3, 5.0)]
    df = spark.createDataFrame(values, "iteration int, bucket int, x double")
    got = summarize(iteration_moments(df, [], "x"), [], 4, 0.05).first()
    v1, v2 = 5 / 3, 2.0
    t = 3.182446305284264
    assert math.isclose(got["variance"], (v1 + v2) / 2)
    assert math.isclose(got["mde"], t * math.sqrt(2 * ((v1 / 4 + v2 / 4) / 2)) / 2.75)


def test_row_order_does_not_matter(spark, odd_dir):
    rollup = wcr.period_rollup(spark, odd_dir)
    a = wcr_summary(rollup, [], 50, 10, 0.05, SEPT).first()
    b = wcr_summary(rollup.orderBy(F.rand(7)).repartition(5), [], 50, 10, 0.05, SEPT).first()
    assert math.isclose(a["mde"], b["mde"], rel_tol=1e-9)


def test_sampled_users_estimate_round_trips_at_full_fraction(spark, odd_dir, tmp_path):
    from detectable.plans import amount

    full = amount.mde_total_amount(spark, odd_dir, root=str(tmp_path)).first()
    sampled = amount.approx_mde_sampled_users(spark, odd_dir, fraction=1.0).first()
    for c in ("mean", "variance", "t_value", "mde"):
        assert math.isclose(sampled[c], full[c], rel_tol=1e-9)
    assert sampled["mde_sample"] == sampled["mde"]


def test_sample_keeps_whole_users(spark, odd_dir):
    from detectable.functions.hashing import digest60
    from detectable.plans import amount

    keep = digest60(F.concat(F.col("user_id").cast("string"), F.lit(":s"))) < F.lit(int(0.3 * (1 << 60)))
    kept = amount.clean_purchases(spark, odd_dir, keep)
    everyone = amount.clean_purchases(spark, odd_dir)
    users = kept.select("user_id").distinct()
    assert everyone.join(users, "user_id", "left_semi").count() == kept.count()
    share = users.count() / everyone.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert 0.2 < share < 0.4

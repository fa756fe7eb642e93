"""Groups without usable rows stay in the results, and CUPED summaries read their table once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from detectable.plans import amount, cuped


def test_durations_and_channels_without_users_have_a_result(spark, odd_dir, tmp_path):
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    # Made up for the test: nothing in the first ten days, and a channel that no known user bought in.
    late = purchases.where(F.col("purchased_at") >= F.lit(dt.datetime(2024, 9, 11, tzinfo=dt.timezone.utc)))
    lost = purchases.limit(1).withColumns({"purchase_id": F.lit(-1).cast("long"), "user_id": F.lit(None).cast("long"), "channel": F.lit("fax")})
    late.unionByName(lost).coalesce(1).write.parquet(f"{tmp_path}/purchases.parquet")

    by_days = {r["days"]: r for r in amount.mde_by_duration(spark, str(tmp_path), n_iter=2).collect()}
    assert sorted(by_days) == [7, 14, 21, 28]
    assert by_days[7]["mean"] == 0 and by_days[7]["min_buckets"] == 50 and by_days[7]["mde"] is None
    by_channel = {r["channel"]: r for r in amount.mde_amount_by_channel(spark, str(tmp_path), n_iter=2).collect()}
    assert by_channel["fax"]["mean"] == 0 and by_channel["fax"]["mde"] is None


def test_grid_keeps_a_month_without_activity(spark, odd_dir, tmp_path):
    activity = spark.read.parquet(f"{odd_dir}/user_activity.parquet")
    activity.where("event_month <> date'2024-06-01'").coalesce(1).write.parquet(f"{tmp_path}/user_activity.parquet")
    rows = cuped.mde_cuped_grid_vertical_month(spark, str(tmp_path), n_iter=2, n_buckets=5).collect()
    june = [r for r in rows if r["period"] == dt.date(2024, 6, 1)]
    assert june and all(r["mde"] is None and r["min_buckets"] == 0 for r in june)
    assert not [r for r in rows if r["period"] == dt.date(2024, 7, 1)]


def test_cuped_summary_reads_its_table_once(spark, odd_dir):
    xy = cuped.cuped_xy(spark, odd_dir)
    plan = cuped.cuped_summary(xy, [], 50, 0.05)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("Generate explode") == 1

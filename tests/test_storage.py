"""Stored tables keep inputs and runs apart, and streams keep rows in any landing order."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from detectable import streaming
from detectable.plans import maintenance, wcr
from detectable.sources import publish, published
from detectable.sources.storage import source_key
from detectable.sources.tables import read_purchases


def test_two_inputs_under_one_root_do_not_mix(spark, small_dir, tmp_path):
    root, month = str(tmp_path / "root"), str(tmp_path / "month")
    activity = spark.read.parquet(f"{small_dir}/user_activity.parquet")
    activity.where("event_month = date '2024-03-01'").write.parquet(f"{month}/user_activity.parquet")
    for build in (maintenance.dedup_user_activity, maintenance.build_monthly_user_rollup):
        whole = build(spark, small_dir, root=root)
        rows = whole.count()
        part = build(spark, month, root=root)
        assert [r[0].month for r in part.select("event_month").distinct().collect()] == [3]
        assert whole.count() == rows > part.count()
    first = wcr.mde_wcr_month(spark, small_dir, root=root)
    wcr.mde_wcr_month(spark, small_dir, root=root)
    assert first.count() == 1


def test_a_failed_write_keeps_the_last_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert published(spark, path) is None
    publish(spark.range(3), path)
    try:
        publish(spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    except Exception as error:
        assert "stop" in str(error)
    assert published(spark, path).count() == 3


def test_source_key_ignores_the_working_folder(monkeypatch, tmp_path):
    key = source_key("hdfs://store/in")
    monkeypatch.chdir(tmp_path)
    assert source_key("hdfs://store/in/") == key


def test_purchases_landing_newest_first_are_all_kept(spark, small_dir, tmp_path):
    purchases = read_purchases(spark, small_dir).withColumn("part", F.ntile(4).over(Window.orderBy(F.desc("ingested_at"))))
    landing = str(tmp_path / "landing")
    for part in range(1, 5):
        purchases.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
    for n, name in enumerate(sorted((f for f in os.listdir(landing) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(f"{landing}/{f}"))):
        os.utime(f"{landing}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))
    kept = streaming.purchases_stream_ingest(spark, landing, root=str(tmp_path / "root"), max_files_per_trigger=1)
    assert kept.count() == purchases.select("purchase_id").distinct().count()

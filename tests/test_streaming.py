"""Streaming and incremental jobs end where the batch jobs over the whole table end.

Each test lands a table as several files in arrival order, runs the stream
over part of them, lands the rest and runs it again from its checkpoint (a
restart), and compares the final table with the batch answer.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from detectable.plans import aa, amount, maintenance
from detectable.sources.tables import PURCHASES_SCHEMA, USER_ACTIVITY_SCHEMA, read_table
from detectable.streaming import jobs
from detectable.streaming.merge import incremental_rollup_merge, merge_rollup_batch, read_rollup


def _land(spark, rows, stamp: str, folder: str, slices: int, first: int = 0, last: int | None = None, newest_first=False):
    """Append slices ``first..last`` of ``rows`` (split by time quantiles of ``stamp``) to ``folder``."""
    micros = rows.select(F.unix_micros(F.col(stamp)).alias("t"))
    bounds = micros.approxQuantile("t", [i / slices for i in range(1, slices)], 0.0)
    edges = [None, *bounds, None]
    order = list(range(slices))
    if newest_first:
        order.reverse()
    for k in order[first:last]:
        lo, hi = edges[k], edges[k + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros(F.col(stamp)) > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.unix_micros(F.col(stamp)) <= F.lit(int(hi)))
        rows.where(cond).coalesce(1).write.mode("append").parquet(folder)


def _fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_activity_rollup_stream_restart_matches_batch(spark, odd_dir, tmp_path, same_rows):
    rows = read_table(spark, odd_dir, "user_activity")
    source, root = _fresh(tmp_path, "land"), _fresh(tmp_path, "root")
    _land(spark, rows, "loaded_at", source, 4, 0, 2)
    jobs.activity_rollup_stream(spark, source, root=root)
    _land(spark, rows, "loaded_at", source, 4, 2, 4)
    got = jobs.activity_rollup_stream(spark, source, root=root)
    same_rows(_rows(got), _rows(maintenance.build_monthly_user_rollup(spark, odd_dir, root=root)))


def test_purchases_ingest_keeps_each_purchase_once(spark, odd_dir, tmp_path, same_rows):
    rows = read_table(spark, odd_dir, "purchases")
    source, root = _fresh(tmp_path, "land"), _fresh(tmp_path, "root")
    _land(spark, rows, "ingested_at", source, 3, 0, 1)
    jobs.purchases_stream_ingest(spark, source, root=root)
    _land(spark, rows, "ingested_at", source, 3, 1, 3)
    got = jobs.purchases_stream_ingest(spark, source, root=root)
    assert got.count() == got.select("purchase_id").distinct().count()
    same_rows(_rows(got), _rows(rows.distinct()))


def test_bucket_totals_stream_matches_batch(spark, odd_dir, tmp_path, same_rows):
    rows = read_table(spark, odd_dir, "purchases")
    source = _fresh(tmp_path, "land")
    _land(spark, rows, "ingested_at", source, 3)
    got = jobs.bucket_totals_stream(spark, source, root=_fresh(tmp_path, "root"))
    same_rows(_rows(got), _rows(amount.bucket_totals(spark, odd_dir)))


def test_bucket_totals_add_each_user_once_a_batch(spark, tmp_path):
    """Copies in a later batch add nothing, and no state is kept for each purchase and copy."""
    at = dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(k, k % 7, at, "food", "app", 2.0, 1, at) for k in range(40)], PURCHASES_SCHEMA)
    source, root = _fresh(tmp_path, "land"), _fresh(tmp_path, "root")
    for part in (rows.where("purchase_id < 30"), rows.where("purchase_id >= 20")):
        part.write.mode("append").parquet(source)
        got = jobs.bucket_totals_stream(spark, source, n_buckets=5, n_iter=2, root=root)
    sums = got.groupBy("iteration").agg(F.sum("amount"), F.sum("purchases"), F.sum("items")).orderBy("iteration")
    assert _rows(sums) == [(1, 80.0, 40, 40), (2, 80.0, 40, 40)]
    assert got.count() == 10
    assert not glob.glob(f"{root}/jobs/bucket_totals_stream/*/checkpoint/state/*")


def test_aa_monitor_stream_ends_at_aa_check(spark, odd_dir, tmp_path, same_rows):
    rows = read_table(spark, odd_dir, "user_activity")
    source = _fresh(tmp_path, "land")
    _land(spark, rows, "loaded_at", source, 3)
    got = jobs.aa_monitor_stream(spark, source, root=_fresh(tmp_path, "root"))
    same_rows(_rows(got), _rows(aa.aa_check_wcr(spark, odd_dir)))


def test_segment_changes_out_of_order_match_batch(spark, odd_dir, tmp_path, same_rows):
    rows = read_table(spark, odd_dir, "segment_changes")
    source, root = _fresh(tmp_path, "land"), _fresh(tmp_path, "root")
    _land(spark, rows, "changed_at", source, 3, newest_first=True)
    got = jobs.segment_changes_stream_merge(spark, odd_dir, source, root=root)
    same_rows(_rows(got), _rows(maintenance.apply_segment_changes(spark, odd_dir, root=_fresh(tmp_path, "batch"))))


def test_cumulative_mde_equals_month_to_date_batch(spark, odd_dir, tmp_path, same_rows):
    rows = read_table(spark, odd_dir, "purchases")
    source = _fresh(tmp_path, "land")
    _land(spark, rows, "ingested_at", source, 2)
    got = {r["as_of_day"]: r for r in jobs.cumulative_mde_stream(spark, source, root=_fresh(tmp_path, "root")).collect()}
    days = sorted(got)
    assert days, "no days"
    for day in (days[0], days[len(days) // 2], days[-1]):
        start = dt.datetime(day.year, day.month, 1, tzinfo=dt.timezone.utc)
        end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        window = (F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(end))
        batch = amount.clean_purchases(spark, odd_dir, window)
        expected = amount._total_mde(batch, [], 0.05, 50, 10).select(*amount.SUMMARY).first()
        same_rows([tuple(got[day])[1:]], [tuple(expected)], rel=1e-7)


def test_incremental_merge_resumes_and_replays_once(spark, odd_dir, tmp_path, same_rows):
    root = _fresh(tmp_path, "root")
    first = incremental_rollup_merge(spark, odd_dir, boundaries=[1719792000000000], root=root)  # 2024-07-01 UTC
    assert first.count() > 0
    got = incremental_rollup_merge(spark, odd_dir, root=root)
    expected = _rows(maintenance.build_monthly_user_rollup(spark, odd_dir, root=_fresh(tmp_path, "batch")))
    same_rows(_rows(got), expected)


def test_replayed_batch_is_not_counted_twice(spark, odd_dir, tmp_path, same_rows):
    path = os.path.join(_fresh(tmp_path, "merge"), "rollup")
    rows = read_table(spark, odd_dir, "user_activity").where(F.col("user_id").isNotNull()).dropDuplicates()
    merge_rollup_batch(rows, path, 7)
    once = _rows(read_rollup(spark, path))
    merge_rollup_batch(rows, path, 7)
    same_rows(_rows(read_rollup(spark, path)), once)


def test_state_has_a_few_partitions_a_core(spark, odd_dir, tmp_path):
    """Each partition of the state costs files in every batch, so a high shuffle setting must not multiply them.

    The purchase table keeps no state at all.
    """
    source, root = _fresh(tmp_path, "land"), _fresh(tmp_path, "root")
    _land(spark, read_table(spark, odd_dir, "purchases"), "ingested_at", source, 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        for job in (jobs.purchases_stream_ingest, jobs.cumulative_mde_stream):
            job(spark, source, root=root)
            assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.conf.get(jobs.STATE_PROVIDER, None) is None
    assert not glob.glob(f"{root}/jobs/purchases_stream_ingest/*/checkpoint/state/*")
    state = glob.glob(f"{root}/jobs/cumulative_mde_stream/*/checkpoint/state/0/[0-9]*")
    assert 0 < len(state) <= jobs.STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism


def test_copies_in_later_batches_are_dropped_without_state(spark, tmp_path):
    """Whole rows are compared, NULLs included, and a batch without usable rows does no harm."""
    at = dt.datetime(2024, 9, 3, tzinfo=dt.timezone.utc)
    month = dt.date(2024, 9, 1)
    rows = [(k, month, None if k % 3 else "food", 1, None if k % 2 else 2.0, 1, at, at) for k in range(30)]
    source, root = _fresh(tmp_path, "land"), _fresh(tmp_path, "root")
    for part in ([(None, *rows[0][1:])], rows[:20], rows[10:]):
        spark.createDataFrame(part, USER_ACTIVITY_SCHEMA).write.mode("append").parquet(source)
        got = jobs.activity_rollup_stream(spark, source, root=root)
        jobs.aa_monitor_stream(spark, source, n_buckets=3, n_iter=2, root=root)
    assert sorted((r["user_id"], r["tickets_cnt"], r["row_count"]) for r in got.collect()) == [(k, 1, 1) for k in range(30)]
    assert not glob.glob(f"{root}/jobs/a*_stream/**/checkpoint/state", recursive=True)

"""Experiment reports, the caller's own activity table, and estimates by group against separate runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from detectable.plans import aa, amount, cuped, experiments, own_activity, wcr
from detectable.sources.storage import published, table_location
from detectable.sources.tables import PURCHASES_SCHEMA, USER_ACTIVITY_SCHEMA, read_purchases, read_user_activity

SUMMARY = ["min_buckets", "mean", "variance", "t_value", "mde"]


def test_every_entry_takes_part_or_is_quarantined(spark, odd_dir, tmp_path):
    sizes = experiments.experiment_split_check(spark, odd_dir, root=str(tmp_path)).agg(F.sum("users_0"), F.sum("users_1")).first()
    users = published(spark, table_location(spark, "experiment_participants", str(tmp_path)))
    rejected = published(spark, table_location(spark, "experiment_quarantine", str(tmp_path)))
    assert users.count() == sizes[0] + sizes[1]
    entries = spark.read.parquet(f"{odd_dir}/experiment_assignments.parquet").dropDuplicates(["assignment_id"])
    accepted = entries.where("arm in (0, 1)").join(users.select("experiment_id", "user_id"), ["experiment_id", "user_id"], "left_semi")
    assert accepted.count() + rejected.count() == entries.count()


def test_own_table_equals_the_mart_under_other_names(spark, odd_dir, same_rows, tmp_path):
    mart = read_user_activity(spark, odd_dir)
    # The column called revenue is not the revenue here.
    names = {"user_id": "seller", "event_month": "day", "vertical": "shop", "segment_rank": "tier", "revenue": "paid", "tickets_cnt": "revenue"}
    own = own_activity.Activity(
        mart.withColumnsRenamed(names), unit="seller", date="day", vertical="shop", segment="tier", revenue="paid", conversions="revenue"
    )
    got = {r["analysis"]: tuple(r[c] for c in SUMMARY) for r in own_activity.sensitivity(own, "2024-08-01", "2024-09-01").collect()}
    checks = aa.aa_check_wcr(spark, odd_dir).agg(F.avg("statistic"), F.var_samp("statistic")).first()
    expected = [
        tuple(wcr.mde_wcr_month(spark, odd_dir, root=str(tmp_path)).select(*SUMMARY).first()),
        tuple(cuped.mde_cuped_wcr(spark, odd_dir, root=str(tmp_path)).select(*SUMMARY).first()),
        (None, checks[0], checks[1], None, None),
    ]
    for name, row in zip(("wcr", "cuped", "aa"), expected):
        same_rows([got[name]], [row])


def test_unsuitable_columns_are_refused(spark):
    table = spark.createDataFrame([(1, "2024-09-01", "a", 1, 2.0, 3)], "user_id int, event_month string, vertical string, segment_rank int, revenue double, tickets_cnt int")
    with pytest.raises(ValueError, match="event_month"):
        own_activity.Activity(table)
    with pytest.raises(ValueError, match="no column 'buyer'"):
        own_activity.Activity(table, unit="buyer")


def _write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_groups_equal_runs_on_their_rows_alone(spark, odd_dir, same_rows, tmp_path):
    activity = read_user_activity(spark, odd_dir)
    by_rank = {r["segment_rank"]: r for r in wcr.mde_ratio_by_segment(spark, odd_dir).collect()}
    rank = min(by_rank)
    alone = _write(activity.where(F.col("segment_rank") == rank), tmp_path / "rank", "user_activity")
    same_rows([tuple(by_rank[rank][c] for c in SUMMARY)], [tuple(wcr.mde_conversions_per_user(spark, alone).select(*SUMMARY).first())])

    thetas = cuped.cuped_theta_by_vertical(spark, odd_dir)
    vertical = thetas.agg(F.min("vertical")).first()[0]
    columns = ["iteration", "pairs", "theta", "theta_offset"]
    got = thetas.where(F.col("vertical") == vertical).select(*columns).collect()
    alone = _write(activity.where(F.col("vertical") == vertical), tmp_path / "vertical", "user_activity")
    same_rows([tuple(r) for r in got], [tuple(r) for r in cuped.cuped_theta(spark, alone).select(*columns).collect()])

    by_vertical = {r["vertical"]: r for r in amount.mde_cuped_total_amount_by_vertical(spark, odd_dir).collect()}
    vertical = min(by_vertical)
    alone = _write(read_purchases(spark, odd_dir).where(F.col("vertical") == vertical), tmp_path / "spend", "purchases")
    same_rows([tuple(by_vertical[vertical][c] for c in SUMMARY)], [tuple(amount.mde_cuped_total_amount(spark, alone).select(*SUMMARY).first())])
    assert all(r["explained"] is None or 0 <= r["explained"] <= 1 for r in by_vertical.values())


def test_groups_without_users_keep_their_rows(spark, tmp_path):
    day = dt.datetime(2024, 8, 5, tzinfo=dt.timezone.utc)
    rows = [(None, month, "a", 3, 1.0, 1, day, day) for month in (dt.date(2024, 8, 1), dt.date(2024, 9, 1))]
    folder = _write(spark.createDataFrame(rows, USER_ACTIVITY_SCHEMA), tmp_path, "user_activity")
    ratio = wcr.mde_ratio_by_segment(spark, folder).collect()
    assert [(r["segment_rank"], r["min_buckets"], r["mean"], r["mde"]) for r in ratio] == [(3, 50, None, None)]
    thetas = cuped.cuped_theta_by_vertical(spark, folder).collect()
    assert sorted(r["iteration"] for r in thetas) == list(range(1, 11))
    assert {(r["pairs"], r["theta"], r["theta_offset"], r["explained"]) for r in thetas} == {(0, 0.0, 0.0, None)}


def test_a_vertical_with_equal_conversions_explains_nothing(spark, tmp_path):
    """Spend differs between users, but in the analysis month every bucket has the same conversion rate."""
    pre, post = dt.date(2024, 8, 1), dt.date(2024, 9, 1)
    day = dt.datetime(2024, 8, 5, tzinfo=dt.timezone.utc)
    rows = [(u, month, "a", 1, 1.0, u % 7 if month == pre else 0, day, day) for u in range(200) for month in (pre, post)]
    folder = _write(spark.createDataFrame(rows, USER_ACTIVITY_SCHEMA), tmp_path, "user_activity")
    thetas = cuped.cuped_theta_by_vertical(spark, folder).collect()
    assert len(thetas) == 10 and all(r["pairs"] > 2 for r in thetas)
    assert {(r["theta"], r["theta_offset"], r["explained"]) for r in thetas} == {(0.0, 0.0, None)}


def test_a_vertical_without_spend_the_month_before_explains_nothing(spark, tmp_path):
    day = dt.datetime(2024, 9, 5, tzinfo=dt.timezone.utc)
    rows = [(u, u, day, "a", "app", float(u % 7), 1, day) for u in range(200)]
    folder = _write(spark.createDataFrame(rows, PURCHASES_SCHEMA), tmp_path, "purchases")
    row = amount.mde_cuped_total_amount_by_vertical(spark, folder).first()
    assert row["mde"] > 0 and row["explained"] is None

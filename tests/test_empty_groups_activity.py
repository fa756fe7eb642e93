"""Months, groups and arms without any user keep their rows in the estimates."""

from __future__ import annotations

import datetime as dt

import pytest

from detectable.plans import aa, amount, cuped, profiles, wcr
from detectable.sources.tables import PURCHASES_SCHEMA, USER_ACTIVITY_SCHEMA

MONTHS = [dt.date(2024, 8, 1), dt.date(2024, 9, 1)]


def activity(user, month, vertical, i=0):
    at = dt.datetime(month.year, month.month, 2, i % 24)
    return user, month, vertical, 1, 5.0 + i % 7, i % 3, at, at


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Made up for the test: no rows at all, none with a user, and one vertical of two without users."""
    tables = {
        "none": [],
        "unknown": [activity(None, month, "food", i) for month in MONTHS for i in range(5)],
        "mixed": [activity(i if vertical == "food" else None, month, vertical, i) for month in MONTHS for vertical in ("food", "rides") for i in range(40)],
    }
    out = {}
    for name, rows in tables.items():
        out[name] = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(rows, USER_ACTIVITY_SCHEMA).write.parquet(f"{out[name]}/user_activity.parquet")
        at = dt.datetime(2024, 9, 3)
        bought = [(i, None, at, "food", "app", 5.0, 1, at) for i in range(3 * (name == "unknown"))]
        spark.createDataFrame(bought, PURCHASES_SCHEMA).write.parquet(f"{out[name]}/purchases.parquet")
    return out


@pytest.mark.parametrize("name", ["none", "unknown"])
def test_estimates_without_users_are_null_not_missing(spark, folders, name):
    folder, few = folders[name], {"n_iter": 3}
    for job in (wcr.mde_wcr_month, cuped.mde_cuped_wcr, wcr.mde_wcr_as_of, amount.mde_average_order_value):
        (row,) = job(spark, folder, **few).collect()
        assert row["mean"] is None and row["mde"] is None
    for job in (amount.mde_total_amount, amount.mde_cuped_total_amount):
        (row,) = job(spark, folder, **few).collect()
        assert (row["mean"], row["min_buckets"], row["mde"]) == (0, 50, None)
    assert wcr.mde_alpha_grid(spark, folder, **few).count() == 3
    assert wcr.bucket_count_study(spark, folder, **few).count() == 5
    assert wcr.mde_iteration_stability(spark, folder, max_iter=4).count() == 4
    assert [r["statistic"] for r in aa.aa_check_wcr(spark, folder, **few).collect()] == [None] * 3
    assert amount.bucket_totals(spark, folder, **few).where("amount = 0 and purchases = 0").count() == 150
    assert profiles.bucket_size_profile(spark, folder, **few).where("users = 0").count() == 150
    assert {r["iterations"] for r in amount.aa_false_positive_rate_amount(spark, folder, n_iter=3).collect()} == {0}


def test_groups_without_users_stay(spark, folders):
    folder = folders["mixed"]
    for job in (wcr.mde_wcr_by_vertical, cuped.mde_cuped_wcr_by_vertical, wcr.mde_wcr_grid_vertical_month):
        rows = job(spark, folder, n_iter=2, n_buckets=5).collect()
        assert {(r["vertical"], r["min_buckets"] == 0, r["mde"] is None) for r in rows} == {("food", False, False), ("rides", True, True)}
    calibration = {r["vertical"]: r["n"] for r in aa.aa_calibration_by_vertical(spark, folder, n_iter=3, n_buckets=5).collect()}
    assert calibration["rides"] == 0 < calibration["food"]
    alone = wcr.mde_wcr_month(spark, folder, n_iter=2, n_buckets=5).first()
    by_vertical = wcr.mde_wcr_by_vertical(spark, folder, n_iter=2, n_buckets=5).where("vertical = 'food'").first()
    assert alone["mde"] == pytest.approx(by_vertical["mde"])


def test_months_without_users_stay(spark, folders):
    trend = wcr.mde_wcr_monthly_trend(spark, folders["unknown"], n_iter=2).collect()
    assert [r["event_month"] for r in sorted(trend)] == MONTHS
    value = wcr.wcr_population_value(spark, folders["unknown"]).collect()
    assert [(r["wcr"], r["users"], r["strata"]) for r in value] == [(None, 0, 0)] * 2


def test_an_arm_without_users_counts_as_zero(spark, tmp_path):
    at = dt.datetime(2024, 9, 3)
    rows = [(i, i, at, "food", "app", 5.0, 1, at) for i in range(3)]
    spark.createDataFrame(rows, PURCHASES_SCHEMA).write.parquet(f"{tmp_path}/purchases.parquet")
    assert {r["iterations"] for r in amount.aa_false_positive_rate_amount(spark, str(tmp_path), n_iter=40).collect()} == {40}

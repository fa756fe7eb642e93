"""MDE of a caller's metric against the purchase jobs and a hand-computed value."""

from __future__ import annotations

import os

import pytest

from detectable.plans import amount, metric
from detectable.sources.tables import read_purchases


def test_order_value_of_customers(spark, data_root):
    row = metric.mde_order_value(spark, os.path.join(data_root, "sf0.01")).first()
    assert row["mde"] == pytest.approx(0.013240, abs=1e-6)


def test_own_metrics_equal_the_purchase_jobs(spark, small_dir, tmp_path):
    purchases = read_purchases(spark, small_dir).dropDuplicates(["purchase_id"])
    total = metric.mde_additive(purchases, "user_id", "amount").first()
    assert total["mde"] == pytest.approx(amount.mde_total_amount(spark, small_dir, root=str(tmp_path)).first()["mde"])
    value = metric.mde_ratio(purchases, "user_id", "amount").first()
    assert value["mde"] == pytest.approx(amount.mde_average_order_value(spark, small_dir).first()["mde"])


def test_groups_equal_separate_runs(spark, small_dir):
    purchases = read_purchases(spark, small_dir)
    for row in metric.mde_additive(purchases, "user_id", "amount", by=["vertical"]).collect()[:2]:
        alone = metric.mde_additive(purchases.where(purchases["vertical"] == row["vertical"]), "user_id", "amount").first()
        assert row["mde"] == pytest.approx(alone["mde"])

"""The request batch answers each request as the single-request jobs would."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from detectable.functions.dates import next_month_of
from detectable.operators.metrics import wcr_summary
from detectable.plans import aa, amount, cuped, requests, wcr
from detectable.sources.tables import read_mde_requests


def _one(df):
    return tuple(df.select("min_buckets", "mean", "variance", "t_value", "mde").first())


def test_batch_matches_single_requests(spark, odd_dir, tmp_path, same_rows):
    answers = {r["request_id"]: r for r in requests.mde_request_batch(spark, odd_dir, root=str(tmp_path)).collect()}
    plan = requests.validate_requests(read_mde_requests(spark, odd_dir)).collect()
    assert set(answers) == {r["request_id"] for r in plan}
    checked = 0
    for r in plan:
        got = answers[r["request_id"]]
        assert got["status"] == r["status"]
        if r["status"] == "rejected":
            assert all(got[c] is None for c in ("min_buckets", "mean", "variance", "t_value", "mde"))
            continue
        vertical = F.lit(True) if r["vertical"] is None else F.col("vertical") == F.lit(r["vertical"])
        if r["metric_kind"] == "total":
            start = dt.datetime.combine(r["period"], dt.time(), dt.timezone.utc)
            end = dt.datetime.combine(next_month_of(r["period"]), dt.time(), dt.timezone.utc)
            window = (F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(end)) & vertical
            expected = amount._total_mde(amount.clean_purchases(spark, odd_dir, window), [], r["alpha"], r["n_buckets"], r["n_iter"])
        elif r["metric_kind"] == "ratio":
            start = dt.datetime.combine(r["period"], dt.time(), dt.timezone.utc)
            end = dt.datetime.combine(next_month_of(r["period"]), dt.time(), dt.timezone.utc)
            window = (F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(end)) & vertical
            expected = amount._aov_mde(amount.clean_purchases(spark, odd_dir, window), [], r["alpha"], r["n_buckets"], r["n_iter"])
        elif r["metric_kind"] == "wcr":
            rollup = wcr.period_rollup(spark, odd_dir, r["period"]).where(vertical)
            expected = wcr_summary(rollup, [], r["n_buckets"], r["n_iter"], r["alpha"], r["period"])
        elif r["metric_kind"] == "cuped":
            rollup = cuped._pair_rollup(spark, odd_dir, r["pre_period"], r["period"]).where(vertical)
            xy = cuped.bucket_pairs(cuped.panel_rollup(rollup, []), [], r["n_buckets"], r["n_iter"])
            expected = cuped.cuped_summary(xy, [], r["n_buckets"], r["alpha"])
        else:
            rollup = wcr.period_rollup(spark, odd_dir, r["period"]).where(vertical)
            stats = aa.aa_wcr_statistics(rollup, [], r["n_buckets"], r["n_iter"], r["period"])
            moments = stats.agg(F.avg("statistic").alias("mean"), F.var_samp("statistic").alias("variance")).first()
            same_rows([(got["mean"], got["variance"])], [(moments["mean"], moments["variance"])], rel=1e-7)
            assert got["min_buckets"] is None and got["t_value"] is None and got["mde"] is None
            checked += 1
            continue
        same_rows([tuple(got[c] for c in ("min_buckets", "mean", "variance", "t_value", "mde"))], [_one(expected)], rel=1e-7)
        checked += 1
    assert checked > 0


def test_rerun_replaces_earlier_answers(spark, odd_dir, tmp_path):
    first = requests.mde_request_batch(spark, odd_dir, root=str(tmp_path)).count()
    again = requests.mde_request_batch(spark, odd_dir, root=str(tmp_path)).count()
    resumed = requests.mde_request_batch(spark, odd_dir, root=str(tmp_path), resume=True).count()
    assert first == again == resumed == read_mde_requests(spark, odd_dir).count()


def test_a_month_without_rows_has_answers(spark, odd_dir, tmp_path):
    for table in ("user_activity", "purchases"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{odd_dir}/{table}.parquet")
    later = {"period": F.lit(dt.date(2031, 5, 1)), "pre_period": F.lit(dt.date(2031, 4, 1))}
    asked = read_mde_requests(spark, odd_dir).withColumns(later)
    asked.write.parquet(str(tmp_path / "mde_requests.parquet"))
    answers = {r["request_id"]: r for r in requests.mde_request_batch(spark, str(tmp_path), root=str(tmp_path / "out")).collect()}
    accepted = requests.validate_requests(asked).where("status = 'ok'").collect()
    assert len(answers) == asked.count() and accepted
    for r in accepted:
        got = answers[r["request_id"]]
        # Without purchases every bucket's total is 0; without users no bucket has a rate.
        buckets = {"total": r["n_buckets"], "ratio": r["n_buckets"], "aa": None}.get(r["metric_kind"], 0)
        assert (got["status"], got["min_buckets"], got["mde"]) == ("ok", buckets, None)
        assert got["mean"] == (0 if r["metric_kind"] == "total" else None)

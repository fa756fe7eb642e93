"""Power, peeking, covariate, spend and catalogue studies against plain numpy versions and laws."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from detectable.plans import aa, amount, catalog, covariates, power, spend

UTC = dt.timezone.utc
T_VALUE = 2.021075  # alpha 0.05, 40 degrees of freedom


def hashed(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def bucket(user, i, n=50):
    return hashed(f"{user}:b:{(17 + i) ** 2}") % n


def sums(values: dict, i: int, n: int = 50, arm=None) -> np.ndarray:
    """Bucket sums of {user: value} in iteration ``i``."""
    out = np.zeros(n)
    for user, value in values.items():
        if arm is None or hashed(f"{user}:a:{i}") % 2 == arm:
            out[bucket(user, i, n)] += value
    return out


@pytest.fixture(scope="module")
def purchases(spark, odd_dir) -> pd.DataFrame:
    # Without missing users the ids stay whole numbers.
    return spark.read.parquet(f"{odd_dir}/purchases.parquet").where("user_id is not null").dropDuplicates(["purchase_id"]).toPandas()


def test_power_at_zero_uplift_is_the_false_alarm_rate(spark, small_dir):
    curve = {r["uplift"]: r for r in power.power_curve_wcr(spark, small_dir, n_iter=60).collect()}
    report = aa.aa_normality_report(spark, small_dir, n_iter=60).first()
    assert list(sorted(curve)) == list(power.UPLIFTS)
    assert curve[0.0]["power"] == report["share_outside"] and curve[0.0]["iterations"] == report["n"]
    assert all(r["wrong_sign"] <= r["detected"] <= r["iterations"] for r in curve.values())


def test_power_equals_a_run_on_raised_conversions(spark, small_dir):
    """Every tenth of the treated arm's conversions is really added in the compared run."""
    from detectable.operators.aa import aa_statistics
    from detectable.operators.assignment import assign_buckets, assign_variants
    from detectable.operators.conversion import segment_cells, weighted_conversion
    from detectable.plans.wcr import period_rollup

    split = assign_variants(assign_buckets(period_rollup(spark, small_dir), n_iter=30))
    raised = split.withColumn("tickets_cnt", F.col("tickets_cnt") * F.when(F.col("variant") == 1, 150).otherwise(100))
    group = ["iteration", "variant", "bucket"]
    stats = [r["statistic"] for r in aa_statistics(weighted_conversion(segment_cells(raised, group), group), [], "wcr").collect()]
    got = power.power_curve_wcr(spark, small_dir, n_iter=30, uplifts=[0.5]).first()
    assert got["detected"] == sum(abs(s) > T_VALUE for s in stats if s is not None)
    assert got["wrong_sign"] == sum(s > T_VALUE for s in stats if s is not None)


def test_peeking_equals_daily_tests(spark, odd_dir, purchases):
    k, days = 25, [dt.date(2024, 9, 1) + dt.timedelta(i) for i in range(30)]
    got = sorted(tuple(r) for r in power.aa_peeking_rate(spark, odd_dir, n_iter=k).collect())
    day = purchases["purchased_at"].dt.date
    ever, expected = np.zeros(k, bool), []
    for d in days:
        users = purchases[(day >= days[0]) & (day <= d)].groupby("user_id")["amount"].sum().to_dict()
        now = []
        for i in range(1, k + 1):
            a, b = sums(users, i, arm=0), sums(users, i, arm=1)
            error = np.sqrt((a.var(ddof=1) + b.var(ddof=1)) / 50)
            now.append(bool(error) and abs(a.mean() - b.mean()) / error > T_VALUE)
        ever |= now
        expected.append((d, sum(now), ever.sum(), sum(now) / k, ever.sum() / k))
    assert got == expected


def test_covariate_search_holds_the_amount_result(spark, odd_dir):
    rows = {(r["covariate"], r["months_back"]): r for r in covariates.cuped_covariate_search(spark, odd_dir).collect()}
    assert len(rows) == 18 and all(0 <= r["variance_ratio"] for r in rows.values())
    plain = amount.mde_cuped_total_amount(spark, odd_dir).first()
    for name in ("mean", "variance", "mde"):
        assert rows["amount", 1][name] == pytest.approx(plain[name])


def test_covariates_equal_plain_sums(spark, odd_dir, purchases):
    got = covariates.covariate_buckets(spark, odd_dir, "2024-09-01", 3, 100, 2).toPandas().set_index(["iteration", "bucket"]).sort_index()
    month = purchases["purchased_at"].dt.month
    for k in (1, 2, 3):
        part = purchases[(month >= 9 - k) & (month < 9)]
        for i in (1, 2):
            assert got.loc[i, f"items_{k}"].to_numpy() == pytest.approx(sums(part.groupby("user_id")["items_cnt"].sum().to_dict(), i, 100))
            assert got.loc[i, f"purchases_{k}"].to_numpy() == pytest.approx(sums(part.groupby("user_id").size().to_dict(), i, 100))
    activity = spark.read.parquet(f"{odd_dir}/user_activity.parquet").distinct().where("user_id is not null and event_month in (date'2024-07-01', date'2024-08-01')").toPandas()
    users = dict.fromkeys(activity["user_id"].unique(), 1)
    rolled = activity.groupby(["event_month", "user_id", "vertical", "segment_rank"], dropna=False)["revenue"].max().groupby("user_id").sum().to_dict()
    assert got.loc[1, "active_users_2"].to_numpy() == pytest.approx(sums(users, 1, 100))
    assert got.loc[1, "revenue_2"].to_numpy() == pytest.approx(sums(rolled, 1, 100))


def test_joint_covariates_equal_least_squares(spark, odd_dir):
    rows = {r["covariates"]: r for r in covariates.mde_cuped_joint_covariates(spark, odd_dir, n_iter=3).collect()}
    plain = amount.mde_cuped_total_amount(spark, odd_dir, n_iter=3).first()
    assert rows[1]["mde"] == pytest.approx(plain["mde"]) and rows[0]["explained"] == 0
    assert [rows[c]["explained"] for c in range(7)] == sorted(rows[c]["explained"] for c in range(7))
    buckets = covariates.covariate_buckets(spark, odd_dir, "2024-09-01", 1, 100, 3).toPandas()
    for c in (2, 6):
        variances = []
        for _, part in buckets.groupby("iteration"):
            x = np.column_stack([np.ones(100), *[part[f"{name}_1"] for name in covariates.COVARIATES[:c]]])
            y = part["y"].to_numpy()
            x = x / np.abs(x).max(0)
            left = y - x @ np.linalg.lstsq(x, y)[0]
            variances.append((left + y.mean())[part["bucket"] < 50].var(ddof=1))
        assert rows[c]["variance"] == pytest.approx(np.mean(variances))


def test_joint_covariates_leave_out_what_earlier_ones_hold():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2, 20))
    rows = {"iteration": 1, "bucket": range(20), "y": x[0] + x[1], "amount_1": x[0], "purchases_1": 2 * x[0] + 5, "items_1": 3.0, "revenue_1": x[1], "tickets_1": 0.0, "active_users_1": x[0] - x[1]}
    fits = covariates._joint_fits(pd.DataFrame(rows), 10).set_index("covariates")
    assert fits["explained"][1] == fits["explained"][2] == fits["explained"][3] < fits["explained"][4] == pytest.approx(1)
    assert covariates._joint_fits(pd.DataFrame(rows | {"y": 4.0}), 10)["explained"].isna().all()


@pytest.mark.parametrize("n_values", [1, 7, 3000])
def test_limits_are_exact_ranks(spark, n_values):
    rng = np.random.default_rng(n_values)
    values = np.concatenate([np.round(rng.lognormal(3, 2, n_values), 1), np.full(n_values // 3, 12.5), -rng.random(n_values // 10)])
    frame = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "value double")
    got = spend.value_limits(frame, "value", [500, 333, 100, 10, 1, 0])
    expected = {p: min(v for v in values if 1000 * (values > v).sum() <= p * len(values)) for p in got}
    assert len(got) == 6 and got == expected


def test_extreme_amounts(spark, odd_dir, purchases, tmp_path):
    rows = {r["over_permille"]: r for r in spend.extreme_amount_study(spark, odd_dir, n_iter=2).collect()}
    plain = amount.mde_total_amount(spark, odd_dir, n_iter=2).first()
    assert rows[0]["lowered"] == 0 and rows[0]["kept_share"] == 1 and rows[0]["mde"] == pytest.approx(plain["mde"])
    values = purchases["amount"].dropna()
    for p, row in rows.items():
        limit = row["amount_limit"]
        assert 1000 * (values > limit).sum() <= p * len(values) and row["lowered"] == (values > limit).sum()
        assert row["kept_share"] == pytest.approx(values.clip(upper=limit).sum() / values.sum())
        users = purchases.assign(amount=purchases["amount"].clip(upper=limit)).groupby("user_id")["amount"].sum().to_dict()
        assert row["variance"] == pytest.approx(np.mean([sums(users, i).var(ddof=1) for i in (1, 2)]))
    spark.read.parquet(f"{odd_dir}/purchases.parquet").limit(0).write.parquet(f"{tmp_path}/purchases.parquet")
    none = spend.extreme_amount_study(spark, str(tmp_path), n_iter=2).collect()
    assert {(r["amount_limit"], r["lowered"], r["mean"], r["mde"]) for r in none} == {(None, 0, 0, None)} and len(none) == 4
    assert {(r["min_buckets"], r["mean"]) for r in spend.mde_user_spend_percentiles(spark, str(tmp_path), n_iter=2).collect()} == {(0, None)}


def test_spend_percentiles(spark, odd_dir, purchases):
    rows = {r["percentile"]: r for r in spend.mde_user_spend_percentiles(spark, odd_dir, n_iter=2).collect()}
    users = purchases[purchases["amount"].notna()].groupby("user_id")["amount"].sum()
    for p, row in rows.items():
        means = []
        for i in (1, 2):
            groups = users.groupby([bucket(u, i) for u in users.index])
            means.append(np.mean([np.sort(g)[-(-p * len(g) // 100) - 1] for _, g in groups]))
        assert row["mean"] == pytest.approx(np.mean(means))
    assert rows[50]["mean"] <= rows[90]["mean"] <= rows[99]["mean"]


def test_catalogue_equals_single_metrics(spark, small_dir):
    from detectable.plans.metric import mde_additive, mde_ratio

    got = {(r["metric"], r["grp"]): r for r in catalog.mde_metric_catalog(spark, small_dir).collect()}
    orders, items, events = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("orders", "lineitem", "events"))
    urgent = "o_orderpriority = '1-URGENT'"
    count = lambda kind: F.when(F.col("event_type") == kind, 1).otherwise(0)
    single = {
        ("order_total", None): mde_additive(orders, "o_custkey", "o_totalprice"),
        ("order_total", "1-URGENT"): mde_additive(orders.where(urgent), "o_custkey", "o_totalprice"),
        ("order_average", "1-URGENT"): mde_ratio(orders.where(urgent), "o_custkey", "o_totalprice"),
        ("discount_rate", "R"): mde_ratio(items.where("l_returnflag = 'R'"), "l_suppkey", F.expr("l_extendedprice * l_discount"), "l_extendedprice"),
        ("view_conversion", None): mde_ratio(events, "user_id", count("purchase"), count("view")),
    }
    for key, row in single.items():
        row = row.first()
        for name in ("min_buckets", "mean", "variance", "mde"):
            assert got[key][name] == pytest.approx(row[name], nan_ok=True), (key, name)


def test_catalogue_keeps_groups_without_usable_rows(spark):
    rows = [(i, float(i % 7), "a" if i % 2 else None) for i in range(200)] + [(None, 1.0, "b"), (1, None, "c")]
    table = spark.createDataFrame(rows, "unit long, value double, kind string")
    metrics = [catalog.Metric("sum", table, "unit", "value", by="kind"), catalog.Metric("mean", table, "unit", "value", 1, by="kind")]
    got = {(r["metric"], r["grp"]): r for r in catalog.mde_of_metrics(metrics, n_buckets=[5], n_iter=2).collect()}
    assert set(got) == {(m, g) for m in ("sum", "mean") for g in (None, "a", "b", "c")}
    assert (got["sum", "b"]["mean"], got["sum", "c"]["mean"], got["mean", "b"]["mean"]) == (0, 0, None)
    assert got["sum", None]["mean"] == pytest.approx(sum(i % 7 for i in range(200)) / 5)
    with pytest.raises(ValueError):
        catalog.mde_of_metrics([catalog.Metric("x", table, "nobody", "value")])


def test_best_bucket_counts(spark, small_dir):
    metrics = catalog.sales_metrics(spark, small_dir)[:2]
    got = {(r["metric"], r["grp"]): r for r in catalog.best_bucket_counts(metrics, candidates=(10, 50), n_iter=3).collect()}
    tried = catalog.mde_of_metrics(metrics, n_buckets=(10, 50), n_iter=3).collect()
    for key, row in got.items():
        mdes = {r["n_buckets"]: r["mde"] for r in tried if (r["metric"], r["grp"]) == key}
        assert row["default_mde"] == pytest.approx(mdes[50]) and abs(row["mde"]) == pytest.approx(min(map(abs, mdes.values())))

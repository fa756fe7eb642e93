"""The A/A false-positive rate of wCR and the bucket balance check, against brute force."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from detectable.functions.critical import t_critical
from detectable.plans import aa, profiles
from detectable.sources.tables import read_user_activity


def test_false_positive_rate_counts_aa_statistics(spark, odd_dir):
    got = {r["alpha"]: r for r in aa.aa_false_positive_rate_wcr(spark, odd_dir, n_iter=10).collect()}
    stats = [r["statistic"] for r in aa.aa_check_wcr(spark, odd_dir).collect()]
    assert set(got) == {0.05, 0.1, 0.2}
    for alpha, row in got.items():
        t = spark.range(1).select(t_critical(F.lit(alpha), F.lit(50))).first()[0]
        kept = [s for s in stats if s is not None]
        assert row["iterations"] == len(kept)
        assert row["rejections"] == sum(abs(s) > t for s in kept)


def test_bucket_balance_matches_brute_force(spark, odd_dir):
    users = {
        r["user_id"]
        for r in read_user_activity(spark, odd_dir)
        .where((F.col("event_month") == F.lit("2024-09-01").cast("date")) & F.col("user_id").isNotNull())
        .select("user_id")
        .collect()
    }
    got = {r["iteration"]: r for r in profiles.bucket_balance_check(spark, odd_dir).collect()}
    assert sorted(got) == list(range(1, 11))
    for i, row in got.items():
        counts = [0] * 50
        for u in users:
            counts[int(hashlib.md5(f"{u}:b:{(17 + i) ** 2}".encode()).hexdigest()[:15], 16) % 50] += 1
        n = len(users)
        chi2 = sum((c - n / 50) ** 2 / (n / 50) for c in counts)
        assert row["users"] == n
        assert math.isclose(row["chi_square"], chi2, rel_tol=1e-9)
        assert row["imbalanced"] == (chi2 > row["critical_95"])
    assert 60 < got[1]["critical_95"] < 70

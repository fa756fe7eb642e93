"""Approximate profiles stay within their stated error of the exact answer (computed with DuckDB)."""

from __future__ import annotations

import os

import duckdb

from detectable.plans import profiles


def _con(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW user_activity AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'user_activity.parquet')}')")
    return con


def test_active_users_within_three_percent_and_exact_when_small(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        exact = {
            (m, v): n
            for m, v, n in _con(data_dir).execute(
                "SELECT event_month, vertical, count(DISTINCT user_id) FROM user_activity "
                "WHERE user_id IS NOT NULL GROUP BY ALL"
            ).fetchall()
        }
        got = {(r["event_month"], r["vertical"]): r for r in profiles.approx_active_users_by_month(spark, data_dir).collect()}
        assert set(got) == set(exact)
        for key, n in exact.items():
            users = got[key]["users"]
            if n <= 1000:
                assert users == n
            else:
                assert abs(users - n) <= 0.03 * n
            assert abs(got[key]["users_per_bucket"] - users / 50) < 1e-9


def test_revenue_quantiles_within_one_percent_of_rank(spark, odd_dir):
    values: dict = {}
    rows = _con(odd_dir).execute(
        """
        SELECT vertical, max(revenue) AS revenue
        FROM (SELECT DISTINCT * FROM user_activity WHERE event_month = DATE '2024-09-01' AND user_id IS NOT NULL)
        GROUP BY user_id, vertical, segment_rank HAVING max(revenue) IS NOT NULL
        """
    ).fetchall()
    for vertical, revenue in rows:
        values.setdefault(vertical, []).append(revenue)
    got = {r["vertical"]: r for r in profiles.revenue_quantiles_by_vertical(spark, odd_dir).collect()}
    assert set(got) == set(values)
    for vertical, vals in values.items():
        vals.sort()
        row = got[vertical]
        assert row["value_count"] == len(vals)
        assert row["max_revenue"] == vals[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            slack = 0.01 * len(vals)
            allowed = [v for i, v in enumerate(vals, start=1) if abs(i - q * len(vals)) <= slack + 1]
            assert min(allowed) <= row[col] <= max(allowed), (vertical, col)

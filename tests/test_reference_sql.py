"""Each query with a reference SQL statement equals DuckDB's answer on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from detectable.plans import aa, amount, cuped, experiments, maintenance, profiles, requests, wcr

TABLES = ("user_activity", "purchases", "segment_changes", "mde_requests", "experiments", "experiment_assignments")

CASES = [
    ("unit_rollup", profiles.unit_rollup_month, profiles.UNIT_ROLLUP_SQL),
    ("assign_buckets", profiles.assign_buckets_table, profiles.ASSIGN_BUCKETS_SQL),
    ("assign_variants", profiles.assign_variants_table, profiles.ASSIGN_VARIANTS_SQL),
    ("segment_cells", wcr.segment_cells_by_bucket, wcr.SEGMENT_CELLS_SQL),
    ("weighted_conversion", wcr.weighted_conversion_by_bucket, wcr.WEIGHTED_CONVERSION_SQL),
    ("mde_wcr_month", wcr.mde_wcr_month, wcr.MDE_WCR_MONTH_SQL),
    ("aa_check_wcr", aa.aa_check_wcr, aa.AA_CHECK_WCR_SQL),
    ("aa_normality_report", aa.aa_normality_report, aa.AA_NORMALITY_REPORT_SQL),
    ("aa_calibration_by_vertical", aa.aa_calibration_by_vertical, aa.AA_CALIBRATION_BY_VERTICAL_SQL),
    ("aa_false_positive_rate_amount", amount.aa_false_positive_rate_amount, amount.AA_FALSE_POSITIVE_RATE_AMOUNT_SQL),
    ("cuped_theta", cuped.cuped_theta, cuped.CUPED_THETA_SQL),
    ("mde_cuped_wcr", cuped.mde_cuped_wcr, cuped.MDE_CUPED_WCR_SQL),
    ("bucket_totals", amount.bucket_totals, amount.BUCKET_TOTALS_SQL),
    ("mde_total_amount", amount.mde_total_amount, amount.MDE_TOTAL_AMOUNT_SQL),
    ("bucket_moments", amount.bucket_moments, amount.BUCKET_MOMENTS_SQL),
    ("mde_average_order_value", amount.mde_average_order_value, amount.MDE_AVERAGE_ORDER_VALUE_SQL),
    ("mde_price_per_item", amount.mde_price_per_item, amount.MDE_PRICE_PER_ITEM_SQL),
    ("mde_wcr_by_vertical", wcr.mde_wcr_by_vertical, wcr.MDE_WCR_BY_VERTICAL_SQL),
    ("wcr_population_value", wcr.wcr_population_value, wcr.WCR_POPULATION_VALUE_SQL),
    ("late_rows_by_month", profiles.late_rows_by_month, profiles.LATE_ROWS_BY_MONTH_SQL),
    ("top_accounts_by_month", profiles.top_accounts_by_month, profiles.TOP_ACCOUNTS_BY_MONTH_SQL),
    ("pre_post_panel", profiles.pre_post_panel, profiles.PRE_POST_PANEL_SQL),
    ("segment_migration_matrix", profiles.segment_migration_matrix, profiles.SEGMENT_MIGRATION_MATRIX_SQL),
    ("panel_retention_summary", profiles.panel_retention_summary, profiles.PANEL_RETENTION_SUMMARY_SQL),
    ("mde_purchases_by_vertical", amount.mde_purchases_by_vertical, amount.MDE_PURCHASES_BY_VERTICAL_SQL),
    ("mde_total_amount_by_month", amount.mde_total_amount_by_month, amount.MDE_TOTAL_AMOUNT_BY_MONTH_SQL),
    ("mde_amount_by_channel", amount.mde_amount_by_channel, amount.MDE_AMOUNT_BY_CHANNEL_SQL),
    ("mde_by_duration", amount.mde_by_duration, amount.MDE_BY_DURATION_SQL),
    (
        "mde_amount_per_buyer_full_bucketed",
        amount.mde_amount_per_buyer_full_bucketed,
        amount.MDE_AMOUNT_PER_BUYER_FULL_BUCKETED_SQL,
    ),
    ("segment_weights", wcr.segment_weights_by_bucket, wcr.SEGMENT_WEIGHTS_SQL),
    ("mde_conversions_per_user", wcr.mde_conversions_per_user, wcr.MDE_CONVERSIONS_PER_USER_SQL),
    ("bucket_size_profile", profiles.bucket_size_profile, profiles.BUCKET_SIZE_PROFILE_SQL),
    ("validate_user_activity", maintenance.validate_user_activity, maintenance.VALIDATE_USER_ACTIVITY_SQL),
    ("validate_purchases", maintenance.validate_purchases, maintenance.VALIDATE_PURCHASES_SQL),
    ("mde_wcr_monthly_trend", wcr.mde_wcr_monthly_trend, wcr.MDE_WCR_MONTHLY_TREND_SQL),
    ("mde_wcr_grid_vertical_month", wcr.mde_wcr_grid_vertical_month, wcr.MDE_WCR_GRID_VERTICAL_MONTH_SQL),
    ("mde_alpha_grid", wcr.mde_alpha_grid, wcr.MDE_ALPHA_GRID_SQL),
    ("bucket_count_study", wcr.bucket_count_study, wcr.BUCKET_COUNT_STUDY_SQL),
    ("mde_iteration_stability", wcr.mde_iteration_stability, wcr.MDE_ITERATION_STABILITY_SQL),
    ("mde_wcr_as_of", wcr.mde_wcr_as_of, wcr.MDE_WCR_AS_OF_SQL),
    ("mde_wcr_corrected_segments", wcr.mde_wcr_corrected_segments, wcr.MDE_WCR_CORRECTED_SEGMENTS_SQL),
    ("best_bucket_count_by_vertical", wcr.best_bucket_count_by_vertical, wcr.BEST_BUCKET_COUNT_BY_VERTICAL_SQL),
    ("cuped_adjust", cuped.cuped_adjusted_buckets, cuped.CUPED_ADJUST_SQL),
    ("mde_method_comparison_aov", amount.mde_method_comparison_aov, amount.MDE_METHOD_COMPARISON_AOV_SQL),
    ("aa_false_positive_rate_wcr", aa.aa_false_positive_rate_wcr, aa.AA_FALSE_POSITIVE_RATE_WCR_SQL),
    ("bucket_balance_check", profiles.bucket_balance_check, profiles.BUCKET_BALANCE_CHECK_SQL),
    ("cuped_gain_report", cuped.cuped_gain_report, cuped.CUPED_GAIN_REPORT_SQL),
    ("mde_cuped_total_amount", amount.mde_cuped_total_amount, amount.MDE_CUPED_TOTAL_AMOUNT_SQL),
    ("mde_cuped_wcr_by_vertical", cuped.mde_cuped_wcr_by_vertical, cuped.MDE_CUPED_WCR_BY_VERTICAL_SQL),
    ("mde_cuped_grid_vertical_month", cuped.mde_cuped_grid_vertical_month, cuped.MDE_CUPED_GRID_VERTICAL_MONTH_SQL),
    ("bucket_count_study_amount", amount.bucket_count_study_amount, amount.BUCKET_COUNT_STUDY_AMOUNT_SQL),
    ("t_critical_lookup", requests.t_critical_lookup, requests.T_CRITICAL_LOOKUP_SQL),
    ("dedup_user_activity", maintenance.dedup_user_activity, maintenance.DEDUP_USER_ACTIVITY_SQL),
    ("build_monthly_user_rollup", maintenance.build_monthly_user_rollup, maintenance.BUILD_MONTHLY_USER_ROLLUP_SQL),
    ("latest_segment_corrections", maintenance.latest_segment_corrections, maintenance.LATEST_SEGMENT_CORRECTIONS_SQL),
    ("apply_segment_changes", maintenance.apply_segment_changes, maintenance.APPLY_SEGMENT_CHANGES_SQL),
    ("experiment_split_check", experiments.experiment_split_check, experiments.EXPERIMENT_SPLIT_CHECK_SQL),
    ("experiment_readout", experiments.experiment_readout, experiments.EXPERIMENT_READOUT_SQL),
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(r) for r in rows]


def _plain(value):
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, request, folder, name, query, sql, same_rows):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(_plain(v) for v in r) for r in query(spark, data_dir).collect()]
    expected = [tuple(_plain(v) for v in r) for r in duckdb_rows(data_dir, sql)]
    same_rows(got, expected)

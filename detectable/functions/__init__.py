"""Column-level building blocks: hashing, t values and calendar arithmetic."""

from detectable.functions.critical import (
    SUPPORTED_ALPHAS,
    T_TABLE,
    check_alpha,
    check_buckets,
    is_supported_alpha,
    step_dof,
    t_critical,
)
from detectable.functions.dates import days_in_month, per_day, utc_date, utc_midnight, utc_month
from detectable.functions.hashing import bucket_hash, bucket_of, iterations, variant_of

__all__ = [
    "SUPPORTED_ALPHAS",
    "T_TABLE",
    "bucket_hash",
    "bucket_of",
    "check_alpha",
    "check_buckets",
    "days_in_month",
    "is_supported_alpha",
    "iterations",
    "per_day",
    "step_dof",
    "t_critical",
    "utc_date",
    "utc_midnight",
    "utc_month",
    "variant_of",
]

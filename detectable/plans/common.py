"""Defaults shared by the analysis jobs."""

from __future__ import annotations

import datetime as dt

from detectable.functions.critical import T_TABLE

# Default analysis month, pre-period month, significance, buckets per arm, re-bucketings.
PERIOD = dt.date(2024, 9, 1)
PRE_PERIOD = dt.date(2024, 8, 1)
# First and last month of the monthly CUPED grid.
FIRST_PERIOD = dt.date(2024, 2, 1)
LAST_PERIOD = dt.date(2024, 12, 1)
ALPHA = 0.05
N_BUCKETS = 50
N_ITER = 10
# Bucket counts compared by the bucket-count studies.
BUCKET_CANDIDATES = (10, 20, 30, 50, 100)


# ------------------------------------------------------------- reference SQL
#
# DuckDB fragments used by the reference SQL of the queries (views named like
# the input tables). They restate the definitions independently of the Spark
# expressions, for the tests to compare against.

# Iterations 1..10 as a one-column table.
ITERATIONS_SQL = "(SELECT CAST(range AS INTEGER) AS iteration FROM range(1, 11))"
# Bucket of user_id in iteration: first 15 hex digits of MD5('<user>:b:<(17 + i)^2>') modulo {b}.
BUCKET_OF_SQL = (
    "CAST(CAST('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':b:' || "
    "CAST((17 + iteration) * (17 + iteration) AS VARCHAR)), 1, 15) AS BIGINT) % {b} AS INTEGER)"
)
# The bucket among 50.
BUCKET_SQL = BUCKET_OF_SQL.format(b=50)
# A/A arm of user_id in iteration: first 15 hex digits of MD5('<user>:a:<i>') modulo 2.
VARIANT_SQL = (
    "CAST(CAST('0x' || substr(md5(CAST(user_id AS VARCHAR) || ':a:' || CAST(iteration AS VARCHAR)), 1, 15)"
    " AS BIGINT) % 2 AS INTEGER)"
)
# Step degrees of freedom of a bucket count n: largest of 1..10, 15, 20, 25, 30, 40, 50, 60, 100, 1000 not above n - 1.
DOF_SQL = (
    "(SELECT max(d) FROM (VALUES (1), (2), (3), (4), (5), (6), (7), (8), (9), (10), (15), (20), (25), (30),"
    " (40), (50), (60), (100), (1000)) AS s(d) WHERE d <= {n} - 1)"
)


def _t_values_sql() -> str:
    rows = ", ".join(f"({round(2 * tail, 10)}, {dof}, {value!r})" for tail, dof, value in T_TABLE)
    return (
        "(SELECT CAST(alpha AS DOUBLE) AS alpha, CAST(dof AS INTEGER) AS dof, CAST(t_value AS DOUBLE) AS t_value"
        f" FROM (VALUES {rows}) AS t(alpha, dof, t_value))"
    )


# Two-sided t values by alpha and step degrees of freedom, as a table.
T_VALUES_SQL = _t_values_sql()

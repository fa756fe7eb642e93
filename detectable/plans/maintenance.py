"""Table maintenance: clean copies, the stored monthly rollup, corrections, validation.

Stored tables are Parquet folders under the shared root, partitioned by month
where they are per month. Rewriting uses dynamic partition overwrite, so a
job replaces exactly the months it produced. A job that must read a table
and rewrite it stages the new rows first, then overwrites the touched
partitions from the staged copy, and removes only the staging folder it made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.functions.dates import utc_date
from detectable.operators.corrections import ROLLUP_COLUMNS, corrected_rollup, winning_corrections
from detectable.operators.rollup import distinct_rows, rollup_rows, usable_activity
from detectable.sources.storage import job_location, publish, published, table_location
from detectable.sources.tables import read_purchases, read_segment_changes, read_user_activity

ACTIVITY_COLUMNS = ["user_id", "event_month", "vertical", "segment_rank", "revenue", "tickets_cnt", "event_ts", "loaded_at"]
PURCHASE_COLUMNS = ["purchase_id", "user_id", "purchased_at", "vertical", "channel", "amount", "items_cnt", "ingested_at"]
ACTIVITY_REASONS = [
    "null_user_id",
    "null_vertical",
    "null_segment_rank",
    "segment_out_of_range",
    "month_not_first_day",
    "event_outside_month",
    "loaded_before_event",
    "repeated_row",
]
PURCHASE_REASONS = ["null_user_id", "null_amount", "null_items_cnt", "ingested_before_purchase", "repeated_purchase"]


# ------------------------------------------------------------------ activity


def dedup_user_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct rows of the mart, written as a clean copy partitioned by month."""
    clean = distinct_rows(read_user_activity(spark, data_dir))
    written = publish(clean, table_location(spark, "user_activity_clean", root), ["event_month"])
    return written.select(*ACTIVITY_COLUMNS)


def rollup_location(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Where the rollup of this input folder is kept."""
    return f"{job_location(spark, 'monthly_user_rollup', data_dir, root)}/table"


def build_monthly_user_rollup(spark: SparkSession, data_dir: str, months=None, root: str | None = None) -> DataFrame:
    """Build the stored monthly user rollup, or with ``months`` rebuild those and keep the others.

    Returns the whole stored table.
    """
    rollup = rollup_rows(usable_activity(read_user_activity(spark, data_dir), months)).select(*ROLLUP_COLUMNS)
    path = rollup_location(spark, data_dir, root)
    stored = published(spark, path) if months else None
    if stored is not None:
        rollup = rollup.unionByName(stored.where(~F.col("event_month").isin(*months)).select(*ROLLUP_COLUMNS))
    return publish(rollup, path, ["event_month"])


# --------------------------------------------------------------- corrections


def latest_segment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return winning_corrections(read_segment_changes(spark, data_dir))


def apply_segment_changes(spark: SparkSession, data_dir: str, root: str | None = None, rebuild: bool = True) -> DataFrame:
    """Merge the winning segment corrections into the stored rollup.

    Only months that have corrections change. Applying the same corrections
    again changes nothing: corrected rows already carry the winning rank and
    merging identical keys is a no-op.
    """
    path = rollup_location(spark, data_dir, root)
    stored = None if rebuild else published(spark, path)
    if stored is None:
        stored = build_monthly_user_rollup(spark, data_dir, root=root)
    winners = winning_corrections(read_segment_changes(spark, data_dir))
    months = winners.select("event_month").distinct()
    corrected = corrected_rollup(stored.join(months, "event_month", "left_semi"), winners)
    others = stored.join(months, "event_month", "left_anti")
    return publish(corrected.select(*ROLLUP_COLUMNS).unionByName(others.select(*ROLLUP_COLUMNS)), path, ["event_month"])


# ---------------------------------------------------------------- validation


def _split_checked(checked: DataFrame, columns: list[str], repeat_reason: str, key: list[str] | None = None):
    """Rows failing an earlier check, and rows passing them grouped into copies."""
    failed = checked.where(F.col("reason").isNotNull())
    passing = checked.where(F.col("reason").isNull())
    group = key or columns
    if key:
        copies = passing.groupBy(*group).agg(
            *[F.first(c).alias(c) for c in columns if c not in group], F.count(F.lit(1)).alias("copies")
        )
    else:
        copies = passing.groupBy(*group).agg(F.count(F.lit(1)).alias("copies"))
    valid = copies.select(*columns)
    repeated = copies.where(F.col("copies") > 1).select(
        *columns, F.lit(repeat_reason).alias("reason"), F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("_copy")
    ).drop("_copy")
    return failed.select(*columns, "reason"), valid, repeated


def _reason_counts(spark: SparkSession, quarantine: DataFrame, valid: DataFrame, reasons: list[str]) -> DataFrame:
    listed = spark.createDataFrame([(r,) for r in [*reasons, "valid"]], "reason string")
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")).unionByName(
        valid.agg(F.count(F.lit(1)).alias("row_count")).withColumn("reason", F.lit("valid"))
    )
    return listed.join(counts, "reason", "left").select("reason", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def _utc_day(col: str):
    return utc_date(F.col(col))


def validate_user_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Give each activity row its first failing check; write clean and quarantined rows.

    Returns the number of rows per reason (and 'valid'); the counts add up to
    the input rows.
    """
    activity = read_user_activity(spark, data_dir)
    # Timestamps are compared with their UTC calendar day, not the session's.
    reason = (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("vertical").isNull(), "null_vertical")
        .when(F.col("segment_rank").isNull(), "null_segment_rank")
        .when(~F.col("segment_rank").between(1, 4), "segment_out_of_range")
        .when(F.dayofmonth(F.col("event_month")) != 1, "month_not_first_day")
        .when(
            (_utc_day("event_ts") < F.col("event_month")) | (_utc_day("event_ts") >= F.add_months(F.col("event_month"), 1)),
            "event_outside_month",
        )
        .when(F.col("loaded_at") < F.col("event_ts"), "loaded_before_event")
    )
    failed, valid, repeated = _split_checked(activity.withColumn("reason", reason), ACTIVITY_COLUMNS, "repeated_row")
    clean = publish(valid, table_location(spark, "user_activity_valid", root), ["event_month"])
    quarantine = publish(failed.unionByName(repeated), table_location(spark, "user_activity_quarantine", root))
    return _reason_counts(spark, quarantine, clean, ACTIVITY_REASONS)


def validate_purchases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Give each purchase row its first failing check; keep one copy of each purchase.

    Clean purchases and quarantined rows (with their reason) are written;
    the result counts rows per reason and adds up to the input rows.
    """
    purchases = read_purchases(spark, data_dir)
    reason = (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("amount").isNull(), "null_amount")
        .when(F.col("items_cnt").isNull(), "null_items_cnt")
        .when(F.col("ingested_at") < F.col("purchased_at"), "ingested_before_purchase")
    )
    failed, valid, repeated = _split_checked(
        purchases.withColumn("reason", reason), PURCHASE_COLUMNS, "repeated_purchase", key=["purchase_id"]
    )
    clean = publish(valid, table_location(spark, "purchases_valid", root))
    quarantine = publish(failed.unionByName(repeated), table_location(spark, "purchases_quarantine", root))
    return _reason_counts(spark, quarantine, clean, PURCHASE_REASONS)


# ------------------------------------------------------------- reference SQL

# Distinct rows of the user mart.
DEDUP_USER_ACTIVITY_SQL = "SELECT DISTINCT * FROM user_activity"

# One row per purchase (repeated deliveries are identical copies).
DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

# The monthly user rollup of every month, from distinct rows with a user.
BUILD_MONTHLY_USER_ROLLUP_SQL = """
SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue,
       CAST(sum(tickets_cnt) AS BIGINT) AS tickets_cnt, count(*) AS row_count
FROM (SELECT DISTINCT * FROM user_activity WHERE user_id IS NOT NULL)
GROUP BY event_month, user_id, vertical, segment_rank
"""

# The correction in force per user, vertical and month: latest changed_at, then larger change_id.
LATEST_SEGMENT_CORRECTIONS_SQL = """
SELECT user_id, vertical, event_month, change_id, segment_rank, changed_at, source, corrections
FROM (
    SELECT *, row_number() OVER w AS pick, count(*) OVER (PARTITION BY user_id, vertical, event_month) AS corrections
    FROM segment_changes
    WINDOW w AS (PARTITION BY user_id, vertical, event_month ORDER BY changed_at DESC, change_id DESC)
) WHERE pick = 1
"""

# The rollup with the winning corrections applied; rows whose keys then coincide are merged.
APPLY_SEGMENT_CHANGES_SQL = f"""
WITH rollup AS ({BUILD_MONTHLY_USER_ROLLUP_SQL}),
winners AS ({LATEST_SEGMENT_CORRECTIONS_SQL}),
fixed AS (
    SELECT r.event_month, r.user_id, r.vertical,
           CASE WHEN w.change_id IS NOT NULL THEN w.segment_rank ELSE r.segment_rank END AS segment_rank,
           r.revenue, r.tickets_cnt, r.row_count
    FROM rollup AS r LEFT JOIN winners AS w
      ON r.user_id = w.user_id AND r.vertical = w.vertical AND r.event_month = w.event_month
)
SELECT event_month, user_id, vertical, segment_rank, max(revenue) AS revenue,
       CAST(sum(tickets_cnt) AS BIGINT) AS tickets_cnt, CAST(sum(row_count) AS BIGINT) AS row_count
FROM fixed GROUP BY event_month, user_id, vertical, segment_rank
"""

# Rows per first failing check of the user mart, repeated copies of passing rows, and valid rows.
VALIDATE_USER_ACTIVITY_SQL = """
WITH checked AS (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'null_user_id'
        WHEN vertical IS NULL THEN 'null_vertical'
        WHEN segment_rank IS NULL THEN 'null_segment_rank'
        WHEN segment_rank NOT BETWEEN 1 AND 4 THEN 'segment_out_of_range'
        WHEN day(event_month) <> 1 THEN 'month_not_first_day'
        WHEN event_ts < CAST(event_month AS TIMESTAMP) OR event_ts >= CAST(event_month + INTERVAL 1 MONTH AS TIMESTAMP)
            THEN 'event_outside_month'
        WHEN loaded_at < event_ts THEN 'loaded_before_event'
    END AS reason
    FROM user_activity
), copies AS (
    SELECT count(*) AS k FROM checked WHERE reason IS NULL
    GROUP BY user_id, event_month, vertical, segment_rank, revenue, tickets_cnt, event_ts, loaded_at
), counts AS (
    SELECT reason, count(*) AS row_count FROM checked WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'repeated_row', sum(k - 1) FROM copies
    UNION ALL SELECT 'valid', count(*) FROM copies
), reasons AS (
    SELECT * FROM (VALUES ('null_user_id'), ('null_vertical'), ('null_segment_rank'), ('segment_out_of_range'),
        ('month_not_first_day'), ('event_outside_month'), ('loaded_before_event'), ('repeated_row'), ('valid')) AS r(reason)
)
SELECT reasons.reason, CAST(coalesce(sum(counts.row_count), 0) AS BIGINT) AS row_count
FROM reasons LEFT JOIN counts USING (reason) GROUP BY reasons.reason
"""

# Rows per first failing check of the purchases, repeated deliveries of passing purchases, and valid rows.
VALIDATE_PURCHASES_SQL = """
WITH checked AS (
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'null_user_id'
        WHEN amount IS NULL THEN 'null_amount'
        WHEN items_cnt IS NULL THEN 'null_items_cnt'
        WHEN ingested_at < purchased_at THEN 'ingested_before_purchase'
    END AS reason
    FROM purchases
), copies AS (SELECT count(*) AS k FROM checked WHERE reason IS NULL GROUP BY purchase_id),
counts AS (
    SELECT reason, count(*) AS row_count FROM checked WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'repeated_purchase', sum(k - 1) FROM copies
    UNION ALL SELECT 'valid', count(*) FROM copies
), reasons AS (
    SELECT * FROM (VALUES ('null_user_id'), ('null_amount'), ('null_items_cnt'), ('ingested_before_purchase'),
        ('repeated_purchase'), ('valid')) AS r(reason)
)
SELECT reasons.reason, CAST(coalesce(sum(counts.row_count), 0) AS BIGINT) AS row_count
FROM reasons LEFT JOIN counts USING (reason) GROUP BY reasons.reason
"""

"""Segment rank corrections: pick the correction in force and apply it to a rollup.

Several corrections may target one (user, vertical, month); the latest
``changed_at`` wins and equal times go to the larger ``change_id``. The
winner is found with one ``max_by`` aggregate on a struct ordering key, a
partially aggregated reduction that never gathers a target's history in one
task. Applying winners replaces the segment rank of every matching rollup
row (NULL clears it) and merges rows whose keys then coincide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectable.operators.rollup import ROLLUP_KEYS

ROLLUP_COLUMNS = [*ROLLUP_KEYS, "revenue", "tickets_cnt", "row_count"]


def winning_corrections(changes: DataFrame) -> DataFrame:
    """The correction in force per (user, vertical, month), with the number of corrections."""
    winner = F.max_by(
        F.struct("change_id", "segment_rank", "changed_at", "source"), F.struct("changed_at", "change_id")
    )
    return changes.groupBy("user_id", "vertical", "event_month").agg(
        winner.alias("w"), F.count(F.lit(1)).alias("corrections")
    ).select(
        "user_id", "vertical", "event_month",
        "w.change_id", "w.segment_rank", "w.changed_at", "w.source", "corrections",
    )


def merge_rollup_rows(rows: DataFrame) -> DataFrame:
    """Merge rollup rows sharing a key: max revenue, summed conversions and row counts."""
    return rows.groupBy(*ROLLUP_KEYS).agg(
        F.max("revenue").alias("revenue"),
        F.sum("tickets_cnt").alias("tickets_cnt"),
        F.sum("row_count").alias("row_count"),
    )


def corrected_rollup(rollup: DataFrame, winners: DataFrame) -> DataFrame:
    """Rollup rows with the winning correction's rank, merged where keys now coincide.

    Vertical must match exactly, so a NULL vertical never takes a correction.
    """
    fix = winners.select(
        F.col("user_id").alias("c_user"),
        F.col("vertical").alias("c_vertical"),
        F.col("event_month").alias("c_month"),
        F.col("segment_rank").alias("c_rank"),
        F.lit(True).alias("c_hit"),
    )
    match = (
        (F.col("user_id") == F.col("c_user"))
        & (F.col("vertical") == F.col("c_vertical"))
        & (F.col("event_month") == F.col("c_month"))
    )
    joined = rollup.join(fix, match, "left")
    rank = F.when(F.col("c_hit"), F.col("c_rank")).otherwise(F.col("segment_rank"))
    return merge_rollup_rows(joined.withColumn("segment_rank", rank).select(*ROLLUP_COLUMNS))

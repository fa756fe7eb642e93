"""Exactly-once merges of activity batches into the month-partitioned rollup.

The stored rollup is a Parquet table partitioned by ``event_month``. A batch
of distinct activity rows is rolled up on its own (partial aggregation, so a
heavy account reaches the exchange as one row per map task), combined with
the stored rows of the months it touches, and those month partitions are
rewritten. Only the touched months are read, through dynamic partition
pruning of the semi-join on the partition column.

Rewritten partitions carry the id of the batch that wrote them
(``merged_batch``). A batch replayed after a failure skips every month that
already carries its id (or a later one), so a batch is never added twice;
months it had not yet written are merged as usual. Batch ids must increase.

Revenue merges by maximum and conversions and row counts by sum, which is
what the rollup of all rows gives, whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectable.operators.corrections import ROLLUP_COLUMNS, merge_rollup_rows
from detectable.operators.rollup import rollup_rows, usable_activity
from detectable.sources.storage import job_location, path_exists, replace_partitions
from detectable.sources.tables import read_user_activity

MERGED_BATCH = "merged_batch"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ROLLUP_DDL = (
    "event_month date, user_id bigint, vertical string, segment_rank int, "
    "revenue double, tickets_cnt bigint, row_count bigint"
)


def merge_rollup_batch(rows: DataFrame, path: str, batch: int, root: str | None = None) -> None:
    """Merge distinct activity rows of one batch into the rollup stored at ``path``."""
    spark = rows.sparkSession
    # Read several times below: kept, so that the batch is read and de-duplicated once.
    arrived = rollup_rows(rows).select(*ROLLUP_COLUMNS).persist(StorageLevel.DISK_ONLY)
    if arrived.isEmpty():
        arrived.unpersist()
        return
    partial = arrived
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        done = stored.where(F.col(MERGED_BATCH) >= F.lit(batch)).select("event_month").distinct()
        partial = partial.join(done, "event_month", "left_anti")
        months = partial.select("event_month").distinct()
        touched = stored.join(months, "event_month", "left_semi").select(*ROLLUP_COLUMNS)
        partial = merge_rollup_rows(touched.unionByName(partial))
    merged = partial.select(*ROLLUP_COLUMNS, F.lit(batch).cast("bigint").alias(MERGED_BATCH))
    replace_partitions(merged, path, "rollup_merge", ["event_month"], root)
    arrived.unpersist()


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored rollup without its bookkeeping column."""
    return spark.read.parquet(path).select(*ROLLUP_COLUMNS)


def arrival_boundaries(first: int, last: int) -> list[int]:
    """Exclusive upper bounds in epoch microseconds: each UTC arrival month, then just past ``last``."""
    start = EPOCH + dt.timedelta(microseconds=first)
    month = dt.datetime(start.year, start.month, 1, tzinfo=dt.timezone.utc)
    bounds = []
    while True:
        month = (month + dt.timedelta(days=32)).replace(day=1)
        bound = (month - EPOCH) // dt.timedelta(microseconds=1)
        if bound > last:
            break
        bounds.append(bound)
    bounds.append(last + 1)
    return bounds


def incremental_rollup_merge(
    spark: SparkSession, data_dir: str, boundaries: list[int] | None = None, root: str | None = None
) -> DataFrame:
    """Keep the monthly user rollup current by merging activity in arrival order.

    Batches are ranges of ``loaded_at`` ending at ``boundaries`` (epoch
    microseconds, exclusive; by default one per arrival month up to the
    newest row). Each batch reads only its arrival range (a pushed-down
    filter on ``loaded_at``; files in arrival order skip most row groups),
    drops repeated rows, and is merged into the months it touches, late
    months included. Progress is recorded after every batch, so a rerun
    resumes after the last merged batch, and a batch interrupted half-way
    is completed without being counted twice.
    """
    base = job_location(spark, "incremental_rollup_merge", data_dir, root)
    path, progress_path = f"{base}/rollup", f"{base}/progress"
    activity = read_user_activity(spark, data_dir)
    if boundaries is None:
        span = activity.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
        boundaries = [] if span[0] is None else arrival_boundaries(span[0], span[1])
    merged_until = None
    if path_exists(spark, progress_path):
        merged_until = spark.read.parquet(progress_path).agg(F.max("upper")).first()[0]
    lower = merged_until
    for upper in sorted(boundaries):
        if merged_until is not None and upper <= merged_until:
            continue
        arrived = F.col("loaded_at") < F.timestamp_micros(F.lit(upper))
        if lower is not None:
            arrived = arrived & (F.col("loaded_at") >= F.timestamp_micros(F.lit(lower)))
        merge_rollup_batch(usable_activity(activity, where=arrived), path, upper, root)
        spark.createDataFrame([(upper,)], "upper bigint").write.mode("append").parquet(progress_path)
        lower = upper
    if not path_exists(spark, path):
        return spark.createDataFrame([], ROLLUP_DDL)
    return read_rollup(spark, path)

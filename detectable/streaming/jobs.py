"""Structured Streaming jobs that keep sensitivity inputs current as data lands.

Every job reads a landing folder of Parquet files with the table's declared
schema (no inference), keeps its progress in a checkpoint under the shared
root, and can be stopped and restarted at any point: Spark replays the
unfinished micro-batch and every sink below is idempotent for a replay.

Repeated deliveries are exact copies. By default a copy is recognised and no
row is lost in whatever order files land: a batch is compared with the rows
that earlier batches stored, which costs far less than a state entry for each
row. Only the cumulative MDE keeps every key in the stream's state, in RocksDB
on the executors' disks unless the session names another provider. Where files
surely land in arrival order, ``dedup_delay`` makes all jobs use such a state,
bounded to that delay behind the newest arrival; later rows are then dropped.

Sinks:

* purchases: a folder for each batch, which a replay of the batch replaces
  (with ``dedup_delay`` the file sink and its commit log).
* bucket totals: K x B sums, to which each batch adds the purchases that no
  earlier batch stored; these are kept as a table instead of stream state.
* the cumulative MDE: a small streaming aggregate (at most days x K x B rows)
  in complete mode, rewritten whole after each batch.
* the monthly rollup: each batch is merged into the month partitions it
  touches, with the batch id recorded so a replay is not added twice.
* segment corrections: the winning correction per target is Spark state,
  and every updated winner is re-applied to the stored rollup, which is a
  no-op when it was already applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from detectable.functions.dates import as_date, utc_date
from detectable.operators.assignment import assign_buckets
from detectable.operators.corrections import ROLLUP_COLUMNS, corrected_rollup
from detectable.operators.metrics import PURCHASE_VALUES, bucket_purchase_totals, user_purchase_sums
from detectable.operators.moments import fill_empty_buckets, iteration_moments, summarize
from detectable.operators.rollup import rollup_rows, usable_activity, with_nobody
from detectable.plans.aa import aa_wcr_statistics
from detectable.plans.common import ALPHA, N_BUCKETS, N_ITER, PERIOD
from detectable.sources.storage import job_location, path_exists, replace_partitions, write_table
from detectable.sources.tables import SCHEMAS, read_user_activity
from detectable.streaming.arrivals import unseen_rows
from detectable.streaming.merge import ROLLUP_DDL, merge_rollup_batch, read_rollup

# How far behind the newest arrival a repeated delivery is still recognised. A delay bounds the state,
# but rows that land later than it are lost; None keeps every key, and every row.
DEDUP_DELAY = None

STATE_PARTITIONS_PER_CORE = 3
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``source``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def drop_redeliveries(stream: DataFrame, keys: list[str] | None, arrival: str, delay: str | None) -> DataFrame:
    """Drop repeated deliveries (equal ``keys``, or equal rows when ``keys`` is None)."""
    if delay is None:
        return stream.dropDuplicates(keys) if keys else stream.dropDuplicates()
    watermarked = stream.withWatermark(arrival, delay)
    return watermarked.dropDuplicatesWithinWatermark(keys) if keys else watermarked.dropDuplicatesWithinWatermark()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Session settings for the state of a query that is started inside; a query keeps those it started with.

    Every batch writes files for each partition of the state, however few rows
    arrive, so there are at most a few partitions a core.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = {"spark.sql.shuffle.partitions": str(partitions)}
    if spark.conf.get(STATE_PROVIDER, None) is None:
        settings |= ROCKSDB_STATE
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, once: bool) -> None:
    """Start the query; with ``once`` process everything that has landed, then return."""
    writer = writer.option("checkpointLocation", checkpoint)
    with _state_settings(spark):
        query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()


# ---------------------------------------------------------------- purchases


def purchases_stream_ingest(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    dedup_delay: str | None = DEDUP_DELAY,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Keep a clean purchase table: one row per purchase_id, exactly once.

    Rows are stored as delivered (NULL users and raw channel values
    included). Returns the table.
    """
    base = job_location(spark, "purchases_stream_ingest", source, root)
    table = f"{base}/table"
    rows = read_stream(spark, source, "purchases", max_files_per_trigger)
    if dedup_delay is None:
        def store(batch: DataFrame, batch_id: int) -> None:
            unseen_rows(batch, batch_id, table, ["purchase_id"], "ingested_at")

        writer = rows.writeStream.foreachBatch(store)
    else:
        clean = drop_redeliveries(rows, ["purchase_id"], "ingested_at", dedup_delay)
        writer = clean.writeStream.format("parquet").option("path", table)
    _run(spark, writer.outputMode("append"), f"{base}/checkpoint", once)
    schema = SCHEMAS["purchases"]
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.names)


def _bucketed_purchases(
    spark: SparkSession, source: str, n_buckets: int, n_iter: int, dedup_delay, max_files_per_trigger
) -> DataFrame:
    """Distinct purchases of the stream, copied per iteration with their user's bucket.

    Rows without a user keep a NULL bucket, so they still mark their day.
    """
    clean = drop_redeliveries(
        read_stream(spark, source, "purchases", max_files_per_trigger), ["purchase_id"], "ingested_at", dedup_delay
    )
    return assign_buckets(clean, "user_id", n_buckets, n_iter)


def bucket_totals_stream(
    spark: SparkSession,
    source: str,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
    root: str | None = None,
    dedup_delay: str | None = DEDUP_DELAY,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """amount, purchases and items per iteration and bucket, kept current by the stream.

    Each batch is summed by user before it is copied for the iterations, and
    added to the totals of the batch before it. Those stay as they are until
    the next batch, so a replayed batch is not added twice. The whole grid
    (empty buckets 0) then replaces the stored table.
    """
    base = job_location(spark, "bucket_totals_stream", source, root)
    rows = read_stream(spark, source, "purchases", max_files_per_trigger)
    if dedup_delay is not None:
        rows = drop_redeliveries(rows, ["purchase_id"], "ingested_at", dedup_delay)
    rows = rows.select("purchase_id", "user_id", "amount", "items_cnt", "ingested_at")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if dedup_delay is None:
            batch = unseen_rows(batch, batch_id, f"{base}/purchases", ["purchase_id"], "ingested_at")
        totals = bucket_purchase_totals(with_nobody(user_purchase_sums(batch)), [], n_buckets, n_iter, fill=False)
        if batch_id > 0:
            before = batch.sparkSession.read.parquet(f"{base}/totals/{(batch_id - 1) % 2}")
            totals = totals.unionByName(before).groupBy("iteration", "bucket").agg(*[F.sum(v).alias(v) for v in PURCHASE_VALUES])
        totals = write_table(totals, f"{base}/totals/{batch_id % 2}")
        write_table(fill_empty_buckets(totals, [], n_buckets, PURCHASE_VALUES), f"{base}/table")

    _run(spark, rows.writeStream.outputMode("append").foreachBatch(publish), f"{base}/checkpoint", once)
    return spark.read.parquet(f"{base}/table").select(
        F.col("iteration").cast("int"), F.col("bucket").cast("int"), "amount", "purchases", "items"
    )


def cumulative_amount_mde(daily: DataFrame, n_buckets: int, n_iter: int, alpha: float) -> DataFrame:
    """Month-to-date MDE of total amount for every day that has purchases.

    ``daily`` holds amount per day, iteration and bucket (bucket NULL for
    purchases without a user). Each day is given the full K x B grid by
    exploding iteration and bucket ranges (no join of days with days), and a
    running sum over the days of each month turns daily totals into
    month-to-date bucket totals.
    """
    days = daily.select("day").distinct()
    grid = days.select(
        "day",
        F.explode(F.sequence(F.lit(1), F.lit(n_iter))).alias("iteration"),
    ).select("day", "iteration", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("bucket"))
    cells = daily.where(F.col("bucket").isNotNull()).select(
        "day", F.col("iteration").cast("int"), F.col("bucket").cast("int"), "amount"
    )
    filled = grid.join(cells, ["day", "iteration", "bucket"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0.0))
    )
    to_date = Window.partitionBy(F.trunc("day", "month"), "iteration", "bucket").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = filled.select(
        F.col("day").alias("as_of_day"), "iteration", "bucket", F.sum("amount").over(to_date).alias("amount")
    )
    summary = summarize(iteration_moments(running, ["as_of_day"], "amount"), ["as_of_day"], n_buckets, alpha)
    return summary.select("as_of_day", "n_buckets", "min_buckets", "mean", "variance", "t_value", "mde")


def cumulative_mde_stream(
    spark: SparkSession,
    source: str,
    alpha: float = ALPHA,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
    root: str | None = None,
    dedup_delay: str | None = DEDUP_DELAY,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    year: int | None = None,
) -> DataFrame:
    """Per purchase day (of one ``year``, if given), the month-to-date MDE of total amount, kept current by the stream.

    The streaming state is amount per UTC purchase day, iteration and bucket
    (at most days x K x B rows, whatever the data size); late purchases
    update the day they belong to, and every day of their month after it.
    """
    base = job_location(spark, "cumulative_mde_stream", source, root)
    bucketed = _bucketed_purchases(spark, source, n_buckets, n_iter, dedup_delay, max_files_per_trigger)
    daily = bucketed.groupBy(utc_date(F.col("purchased_at")).alias("day"), "iteration", "bucket").agg(
        F.sum("amount").alias("amount")
    )
    if year is not None:
        daily = daily.where(F.year("day") == year)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(cumulative_amount_mde(batch, n_buckets, n_iter, alpha), f"{base}/table")

    _run(spark, daily.writeStream.outputMode("complete").foreachBatch(publish), f"{base}/checkpoint", once)
    return spark.read.parquet(f"{base}/table")


# ------------------------------------------------------------------ activity


def _activity_stream(spark: SparkSession, source: str, dedup_delay, max_files_per_trigger, period=None) -> DataFrame:
    rows = read_stream(spark, source, "user_activity", max_files_per_trigger).where(F.col("user_id").isNotNull())
    if period is not None:
        rows = rows.where(F.col("event_month") == F.lit(as_date(period)))
    return rows if dedup_delay is None else drop_redeliveries(rows, None, "loaded_at", dedup_delay)


def _merge_activity(batch: DataFrame, batch_id: int, base: str, dedup_delay: str | None, root: str | None) -> None:
    """Merge a batch of :func:`_activity_stream` into the rollup under ``base``, without rows that came before."""
    if dedup_delay is None:
        batch = unseen_rows(batch, batch_id, f"{base}/activity", batch.columns, "loaded_at")
    merge_rollup_batch(batch, f"{base}/rollup", batch_id, root)


def activity_rollup_stream(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    dedup_delay: str | None = DEDUP_DELAY,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Stream activity into the month-partitioned monthly user rollup.

    No row is too late: a row for a month that closed long ago rewrites
    that month's partition. Returns the stored rollup.
    """
    base = job_location(spark, "activity_rollup_stream", source, root)
    path = f"{base}/rollup"
    rows = _activity_stream(spark, source, dedup_delay, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_activity(batch, batch_id, base, dedup_delay, root)

    _run(spark, rows.writeStream.outputMode("append").foreachBatch(merge), f"{base}/checkpoint", once)
    return read_rollup(spark, path) if path_exists(spark, path) else spark.createDataFrame([], ROLLUP_DDL)


def aa_monitor_stream(
    spark: SparkSession,
    source: str,
    period=PERIOD,
    n_buckets: int = N_BUCKETS,
    n_iter: int = N_ITER,
    root: str | None = None,
    dedup_delay: str | None = DEDUP_DELAY,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """A/A statistics of one month's daily wCR, recomputed after every batch of activity.

    The month's rows are merged into a stored rollup of that month; the A/A
    statistics are then recomputed over it and replace the output table.
    """
    period = as_date(period)
    base = job_location(spark, f"aa_monitor_stream/{period.isoformat()}", source, root)
    rollup_path, out = f"{base}/rollup", f"{base}/table"
    rows = _activity_stream(spark, source, dedup_delay, max_files_per_trigger, period)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _merge_activity(batch, batch_id, base, dedup_delay, root)
        if path_exists(spark, rollup_path):
            rollup = read_rollup(spark, rollup_path)
        else:
            rollup = spark.createDataFrame([], ROLLUP_DDL)
        stats = aa_wcr_statistics(rollup, [], n_buckets, n_iter, period)
        write_table(stats.select("iteration", "diff", "diff_var", "statistic"), out)

    _run(spark, rows.writeStream.outputMode("append").foreachBatch(refresh), f"{base}/checkpoint", once)
    return spark.read.parquet(out).select(F.col("iteration").cast("int"), "diff", "diff_var", "statistic")


def segment_changes_stream_merge(
    spark: SparkSession,
    data_dir: str,
    source: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame:
    """Apply segment corrections to the stored monthly rollup as they stream in.

    On first start the rollup is built from ``data_dir``'s activity. The
    state of the stream is the winning correction per (user, vertical,
    month): latest ``changed_at``, then larger ``change_id``, whatever the
    arrival order. Each batch re-applies the updated winners to the month
    partitions they touch; a correction that lost changes nothing.
    """
    base = job_location(spark, "segment_changes_stream_merge", source, root)
    path = f"{base}/rollup"
    if not path_exists(spark, path):
        rollup = rollup_rows(usable_activity(read_user_activity(spark, data_dir)))
        write_table(rollup.select(*ROLLUP_COLUMNS), path, ["event_month"])
    changes = read_stream(spark, source, "segment_changes", max_files_per_trigger)
    winners = changes.groupBy("user_id", "vertical", "event_month").agg(
        F.max_by(F.struct("change_id", "segment_rank"), F.struct("changed_at", "change_id")).alias("w")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        fixes = batch.select("user_id", "vertical", "event_month", F.col("w.segment_rank").alias("segment_rank"))
        # Read twice below: kept, so that the state is updated once.
        fixes = fixes.persist(StorageLevel.DISK_ONLY)
        stored = spark.read.parquet(path)
        months = fixes.select("event_month").distinct()
        touched = stored.join(months, "event_month", "left_semi").select(*ROLLUP_COLUMNS)
        merged = corrected_rollup(touched, fixes).select(*ROLLUP_COLUMNS)
        replace_partitions(merged, path, "segment_changes", ["event_month"], root)
        fixes.unpersist()

    _run(spark, winners.writeStream.outputMode("update").foreachBatch(apply), f"{base}/checkpoint", once)
    return spark.read.parquet(path).select(*ROLLUP_COLUMNS)



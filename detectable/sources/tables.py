"""Declared schemas and readers of the input tables.

Inputs are read with their declared schema instead of inferring one, so a
file written with a drifting type fails loudly at the scan instead of
producing silently different sums. Each reader returns a lazy DataFrame;
filters and projections applied by the caller are pushed into the Parquet
scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_month", T.DateType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("segment_rank", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("tickets_cnt", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("items_cnt", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SEGMENT_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("event_month", T.DateType()),
        T.StructField("segment_rank", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

MDE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("metric_kind", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("pre_period", T.DateType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("n_buckets", T.IntegerType()),
        T.StructField("n_iter", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "user_activity": USER_ACTIVITY_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "segment_changes": SEGMENT_CHANGES_SCHEMA,
    "mde_requests": MDE_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_activity")


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def read_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_changes")


def read_mde_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mde_requests")

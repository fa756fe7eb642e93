"""Incremental and streaming jobs: keep rollups, totals and checks current as data lands."""

from detectable.streaming.jobs import (
    DEDUP_DELAY,
    aa_monitor_stream,
    activity_rollup_stream,
    bucket_totals_stream,
    cumulative_amount_mde,
    cumulative_mde_stream,
    drop_redeliveries,
    purchases_stream_ingest,
    read_stream,
    segment_changes_stream_merge,
)
from detectable.streaming.merge import arrival_boundaries, incremental_rollup_merge, merge_rollup_batch, read_rollup

__all__ = [
    "DEDUP_DELAY",
    "aa_monitor_stream",
    "activity_rollup_stream",
    "arrival_boundaries",
    "bucket_totals_stream",
    "cumulative_amount_mde",
    "cumulative_mde_stream",
    "drop_redeliveries",
    "incremental_rollup_merge",
    "merge_rollup_batch",
    "purchases_stream_ingest",
    "read_rollup",
    "read_stream",
    "segment_changes_stream_merge",
]

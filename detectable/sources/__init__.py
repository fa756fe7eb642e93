"""Inputs with declared schemas, and the shared location of written tables."""

from detectable.sources.storage import (
    checkpoint_location,
    job_location,
    path_exists,
    publish,
    published,
    replace_partitions,
    shared_root,
    table_location,
    write_result,
    write_table,
)
from detectable.sources.tables import (
    MDE_REQUESTS_SCHEMA,
    PURCHASES_SCHEMA,
    SEGMENT_CHANGES_SCHEMA,
    USER_ACTIVITY_SCHEMA,
    read_mde_requests,
    read_purchases,
    read_segment_changes,
    read_table,
    read_user_activity,
)

__all__ = [
    "MDE_REQUESTS_SCHEMA",
    "PURCHASES_SCHEMA",
    "SEGMENT_CHANGES_SCHEMA",
    "USER_ACTIVITY_SCHEMA",
    "checkpoint_location",
    "job_location",
    "path_exists",
    "publish",
    "published",
    "read_mde_requests",
    "read_purchases",
    "read_segment_changes",
    "read_table",
    "read_user_activity",
    "replace_partitions",
    "shared_root",
    "table_location",
    "write_result",
    "write_table",
]

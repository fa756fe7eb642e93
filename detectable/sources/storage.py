"""Where jobs keep the tables they write, and how they write them.

Written tables live under one shared root. It is taken from the session:
``spark.checkpoint.dir`` when the cluster names one (the folder every
executor can reach), else the folder given to ``setCheckpointDir``, else
Spark's warehouse directory. A caller may always
pass an explicit root instead. Jobs write a table and read it back, so the
returned DataFrame no longer carries the lineage of the computation and a
lost executor re-reads files instead of recomputing the whole plan.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_FOLDER = "detectable"


def shared_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder for written tables and stream checkpoints."""
    if root:
        return root
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base, ROOT_FOLDER)


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return os.path.join(shared_root(spark, root), "tables", name)


def checkpoint_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return os.path.join(shared_root(spark, root), "checkpoints", name)


def job_location(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Folder of a resumable job's tables and checkpoints, keyed by the job and its input.

    A job that resumes from recorded progress must never resume with the
    progress of another input, so each input folder gets its own state.
    """
    return os.path.join(shared_root(spark, root), "jobs", job, source_key(source))


def source_key(source: str) -> str:
    """A short name for an input folder, the same from every working folder."""
    has_scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source)
    return hashlib.sha1((source.rstrip("/") if has_scheme else os.path.abspath(source)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the cluster."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return it read back from the files.

    With ``partition_by`` the overwrite is dynamic: only the partitions present
    in ``df`` are replaced, so rebuilding one month leaves the others alone.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return that version.

    Every version has its own folder and is recorded once it is complete, so
    results returned earlier stay readable and a failed write changes nothing.
    """
    version = f"{path}/versions/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(version)
    spark = df.sparkSession
    spark.createDataFrame([(time.time_ns(), version)], "written bigint, version string").write.mode("append").parquet(f"{path}/current")
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The last complete version of the table at ``path``; None if there is none."""
    if not path_exists(spark, f"{path}/current"):
        return None
    last = spark.read.parquet(f"{path}/current").orderBy("written", ascending=False).first()
    return spark.read.parquet(last["version"]) if last else None


def write_result(df: DataFrame, name: str, root: str | None = None, partition_by=None) -> DataFrame:
    """Write a result as a new version of its table under the shared root and return it read back."""
    return publish(df, table_location(df.sparkSession, name, root), partition_by)


def stage_table(df: DataFrame, name: str, root: str | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh staging folder and return it read back, with the folder."""
    path = table_location(df.sparkSession, f"_staging/{name}-{uuid.uuid4().hex}", root)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created (through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def replace_partitions(df: DataFrame, path: str, name: str, partition_by: list[str], root: str | None = None) -> DataFrame:
    """Overwrite the partitions present in ``df`` at ``path``, which ``df`` may itself read.

    Spark refuses to overwrite a table that the same plan reads, so the new
    rows are staged first. The staging folder is removed once they are in
    place; after a failed overwrite it stays, as the only whole copy.
    """
    staged, staging = stage_table(df, name, root)
    table = write_table(staged, path, partition_by)
    remove_staged(df.sparkSession, staging)
    return table

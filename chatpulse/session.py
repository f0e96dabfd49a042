"""Spark session helpers.

Jobs take an existing ``SparkSession``; these helpers only build one for the
command line and for tests, and resolve the shared checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str | None = None, app_name: str = "chatpulse", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the chat metrics.

    Adaptive execution stays on so that joins against the small per-window
    tables become broadcast joins only when their measured size is small,
    and skewed partitions are split at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set, as in local runs, a fresh folder is created and
    registered so that later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if context is None or not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="chatpulse-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a named table or state."""
    return os.path.join(checkpoint_dir(spark), name)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return scratch_path(spark, f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    Used where several branches of a plan consume one expensive input (the
    decoded topic): it is computed once, and its lineage is cut, so a lost
    executor re-reads the written table instead of re-decoding the topic.
    Parquet keeps the copy columnar, so each branch reads only its columns.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _delete_on_exit(df.sparkSession, path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` returned, once everything computed from them is written."""
    for table in tables:
        delete_folder(table.sparkSession, _written.pop(table))


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove a table that this run wrote once the application ends."""
    table, files = _located(spark, path)
    files.deleteOnExit(table)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself in this run and no longer needs."""
    folder, files = _located(spark, path)
    files.delete(folder, True)


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever that is."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    place, files = _located(spark, path)
    return files.exists(place)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    place, files = _located(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, so that a stream can wait for its first files."""
    place, files = _located(spark, path)
    files.mkdirs(place)

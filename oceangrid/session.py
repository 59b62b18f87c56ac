"""Spark session settings and the shared folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing, skew-join splitting), UTC timestamps, and dynamic
# partition overwrite so rewriting one product never erases another.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files of tables no longer referenced are removed
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (de-duplication keys, running sums) lives on local disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "oceangrid",
                extra_conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with the job defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name for one run of a job, under the shared folder.

    The shared folder is the cluster's checkpoint folder (``spark.checkpoint.dir``,
    read from the session). Only when the session has none, as in a local run
    or a test, is a fresh local folder made and registered in its place.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one if none is set.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    A fresh local folder is used only when the session names none and runs on
    one machine; on a cluster that is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="oceangrid-"))
        base = sc.getCheckpointDir()
    return base


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under `path`, from the file system's
    content summary (metadata only; no file is opened)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def keep_tasks_small(spark: SparkSession, setting: str, most_bytes: int = 16 << 20) -> None:
    """Lower `setting`, the bytes given to one task, to `most_bytes`.

    Field columns are stored and shuffled compressed. In a task's sorts and
    hash tables they take ten to twenty times as much memory.
    """
    current = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting))
    if current > most_bytes:
        spark.conf.set(setting, str(most_bytes))


@contextmanager
def restored_settings(spark: SparkSession, *settings: str) -> Iterator[None]:
    """Give the session's `settings` their present values again at the end of the block."""
    before = {setting: spark.conf.get(setting) for setting in settings}
    try:
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def size_shuffles(spark: SparkSession, path: str, target_bytes: int = 16 << 20,
                  minimum: int = 8) -> int:
    """Set the shuffle partition count from the size of the input under `path`.

    Adaptive execution merges small shuffle partitions but never splits a
    partition that is too large (except for skewed joins), so the starting
    count must match the data: about one partition per `target_bytes` of
    input. The count is only ever raised, never lowered below the session's.
    """
    wanted = max(minimum, -(-input_bytes(spark, path) // target_bytes))
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    return max(wanted, current)

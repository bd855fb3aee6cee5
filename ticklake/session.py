"""Session settings and the shared work folder.

All jobs interpret timestamps in UTC.  Folders that jobs write (lakes,
rollups, stream checkpoints) live under the cluster's shared checkpoint folder
``spark.checkpoint.dir``; only when a session has none (a local test session)
does the library create one of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Work folders named by this process and not removed yet.
_work_dirs: set[str] = set()


def build_session(
    app_name: str = "ticklake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create or fetch a session configured for the library.

    AQE stays on so that joins against small summaries become broadcasts only
    after their runtime size is known, skewed shuffle partitions are split and
    small ones coalesced.  Streaming state (the rollup windows) lives in
    RocksDB, so it can outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and hour buckets are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that has none gets a private folder; on a cluster that
    would be out of the executors' reach, so it is an error there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticklake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique, not yet existing folder path under the shared root.

    Writers create it; nothing else can be there, so jobs never overwrite or
    delete data they did not write in the same run.
    """
    path = _join(shared_root(spark), "ticklake-work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    _work_dirs.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder of :func:`new_work_dir` that nothing reads any more.

    Folders that this process did not name itself are refused.
    """
    if path not in _work_dirs:
        raise ValueError(f"{path} is not a work folder of this run")
    _work_dirs.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def kept(*frames: DataFrame) -> Iterator[None]:
    """Keep the rows of ``frames`` while several steps use them; frames that the caller keeps already stay kept."""
    own = [df for df in frames if not (df.storageLevel.useMemory or df.storageLevel.useDisk)]
    for df in own:
        df.persist()
    try:
        yield
    finally:
        for df in own:
            df.unpersist()


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


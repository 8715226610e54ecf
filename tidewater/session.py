"""Spark session settings and the shared scratch folder.

All time arithmetic in this library assumes the session time zone is UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every session used with this library should carry.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; epoch arithmetic depends on it."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_state_store(spark: SparkSession) -> None:
    """Replace Spark's default state store, which can't hold several states per key; another choice is kept."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(setting).endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(setting, DEFAULT_CONF[setting])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint dir).  Stream checkpoints, sink folders and lineage cuts all
    live below it so that they survive the loss of any executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("no checkpoint folder: set spark.checkpoint.dir on the session")
        # Local mode: driver and executors share this machine, so a local
        # folder is shared by all of them.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(input_bytes: int, target_bytes: int = 200 * 1024 * 1024, minimum: int = 8) -> int:
    """Shuffle partitions so each holds about ``target_bytes`` of input.

    For example 100 TB at 200 MB per partition gives about 524,000; set it
    with ``spark.sql.shuffle.partitions`` and let AQE coalesce small ones.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))

"""Spark session settings and the shared working folder for stateful jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so epoch milliseconds map to the same
# instants everywhere, adaptive execution for skew and partition coalescing,
# RocksDB so streaming state spills to disk instead of the JVM heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Long-lived sessions (streams, many jobs) keep little execution history,
    # so the status store does not grow and slow the driver down.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    "spark.sql.streaming.ui.retainedQueries": "20",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.execution.arrow.pyspark.enabled"):
        spark.conf.set(key, BASE_CONF[key])
    use_disk_state(spark)


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams that the session starts from now on in RocksDB, which
    spills to disk and which keyed state and timers need."""
    spark.conf.set(STATE_STORE, BASE_CONF[STATE_STORE])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Stateful jobs keep their checkpoints and output tables below it, so the
    folder must be visible to every executor (HDFS, S3, a shared mount).  A
    single-machine session without one gets a scratch folder of its own; a
    cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; stateful jobs need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoints-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written
    copy.  Used between chained scans, whose plans would otherwise repeat
    every earlier step in each branch; the written copy also survives the
    loss of the executors that computed it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_path(spark: SparkSession, label: str) -> str:
    """A fresh path below the checkpoint folder, for a Spark writer to create."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back, so
    that later steps neither compute it again nor depend on the executors that
    did.  The files stay until the cluster clears the folder."""
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    path = new_path(spark, label)
    if "://" not in path or path.startswith("file://"):
        os.makedirs(path.replace("file://", ""), exist_ok=True)
    return path

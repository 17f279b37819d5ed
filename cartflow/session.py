"""Spark session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "cartflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and times are read and written in UTC. ``checkpoint_dir`` is only
    applied when the cluster does not already name one.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming dedup keeps one state row per order line; RocksDB keeps
        # that state on local disk instead of the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the
    context's checkpoint folder, if either is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the cluster, registered as the checkpoint folder.

    Taken from ``spark.checkpoint.dir``. Only in local mode, where the
    driver's disk is the only disk and so is shared by every task, a fresh
    local folder stands in when the setting is absent; on a cluster its
    absence is an error.
    """
    root = shared_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cartflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder.

    Tables, stream checkpoints and exports of the run live there, so two runs
    never overwrite each other's files and every executor can reach them.
    """
    return f"{shared_root(spark).rstrip('/')}/cartflow/{job}-{uuid.uuid4().hex[:12]}"


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as the session's shuffles start with.

    Adaptive execution joins small partitions until they reach a compressed
    size, and order lines compress so well that one task could get millions of
    them. Partitions whose number was asked for stay as they are.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)

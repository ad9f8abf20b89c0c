"""Session helpers: checkpoint folder, scratch folders and a local session for tools."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and scratch tables go there because it is visible to every
    executor; a machine-local temporary folder is not.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints and scratch tables"
        )
    return value.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> str:
    """Point the SparkContext's reliable checkpoints at ``spark.checkpoint.dir``."""
    folder = checkpoint_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/aulamart/{label}-{uuid.uuid4().hex[:12]}"


def run_token() -> str:
    """A short unique token for names that must not collide between runs."""
    return uuid.uuid4().hex[:10]


def local_session(app_name: str = "aulamart", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, ANSI, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )

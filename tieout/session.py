"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tieout") -> SparkSession:
    """A local session configured the way the engine expects (tests, laptops)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only when the setting is absent
    (a local session, a test) is a fresh private folder chosen; it becomes the
    context's checkpoint folder and is remembered under ``tieout.shared.root``
    because the static setting cannot change once the session runs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("tieout.shared.root", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tieout-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("tieout.shared.root", root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root (never reused across runs)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

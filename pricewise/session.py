"""Session construction and shared-storage helpers.

Jobs that persist intermediate or final tables write them under a *work
folder*, each run into a new folder of its own (jobs never overwrite or delete
what an earlier run wrote; resumable jobs only append to their state): the ``pricewise.work.dir`` setting when present, otherwise a
``pricewise`` folder inside the cluster's ``spark.checkpoint.dir``.  Both are
expected to be shared storage on a cluster.  Only a local-mode session that
has neither setting gets a fresh private folder, so that tests and laptop runs
work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "pricewise.work.dir"


def build_session(master: str = "local[*]", app_name: str = "pricewise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Time zone is UTC, AQE with skew-join splitting is on, Arrow is on for the
    grouped pandas steps, and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="pricewise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the shared work area for a job's outputs and state."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        # The configured folder, not Spark's own subfolder of it, which is new in every session.
        base = os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark), "pricewise")
    return os.path.join(base, *parts)


def source_key(root: str) -> str:
    """Short stable token naming state that belongs to one input folder."""
    return hashlib.sha1(os.path.abspath(root).encode()).hexdigest()[:12]


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder under the work area (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])

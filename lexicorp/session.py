"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "lexicorp") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, which is then
    registered as its checkpoint folder; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of a node.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; it holds the tables and checkpoints of the jobs"
        )
    root = tempfile.mkdtemp(prefix="lexicorp-work-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder and return the work root."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"

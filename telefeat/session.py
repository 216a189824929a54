"""Session settings and the shared work folder.

Outputs that a job writes for itself (quarantines, table versions, stream checkpoints) go under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. It is read from the session;
only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job on this library expects; all are plain Spark SQL options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "telefeat") -> SparkSession:
    """A session for command-line runs and tests (clusters bring their own)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="telefeat-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/telefeat/{purpose}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, purpose: str, state_dir: str | None) -> str:
    """A job's folder under the caller's lasting state folder; without one, a new work folder."""
    return f"{state_dir.rstrip('/')}/{purpose}" if state_dir else work_dir(spark, purpose)

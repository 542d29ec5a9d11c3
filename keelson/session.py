"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "keelson.work.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "keelson") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UTC clock, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("KEELSON_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for the tables and checkpoints that jobs write.

    Uses ``keelson.work.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session with neither setting
    gets a fresh private folder; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to every executor.
    """
    conf = spark.conf
    root = conf.get(WORK_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = root.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or keelson.work.dir) to a shared folder before running keelson jobs"
            )
        root = tempfile.mkdtemp(prefix="keelson-")
        conf.set(WORK_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/_checkpoints")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job: ``<work root>/<job>/<run id>``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"

"""Session helpers: a tuned local session for tests and scripts, and the shared work folder.

Jobs that must cut lineage, keep streaming checkpoints or save models write below the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent on a local master
(tests, laptops) a private folder is created and registered as the checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "lendlake") -> SparkSession:
    """A local session with AQE on, UTC time zone and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and models.

    Uses the session's ``spark.checkpoint.dir`` (the folder itself, not the per-application
    subfolder Spark adds for RDD checkpoints, so saved models outlive the session).  On a local
    master without the setting a fresh private folder is made and registered; on a cluster the
    setting is required, since a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        folder = str(configured).removeprefix("file:")
    elif sc.getCheckpointDir():
        folder = os.path.dirname(str(sc.getCheckpointDir()).removeprefix("file:").rstrip("/"))
    elif sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lendlake-")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lending jobs")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    path = os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a table feeds several statistics passes, so the passes read the saved rows instead
    of recomputing the joins, and a lost executor re-reads them instead of replaying the lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Session helpers: building a session for local runs and finding shared folders.

Jobs that write sinks or checkpoints put them under the folder the cluster names
in ``spark.checkpoint.dir``. Only when that setting is missing and Spark runs in
local mode do we fall back to a fresh temporary folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SOURCE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def build_session(master: str = "local[*]", app_name: str = "anemo", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for UTC, AQE and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint root, setting a temporary one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="anemo-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's sinks and stream checkpoints under the shared root.

    Each call without ``run_id`` names a new folder, so a job starts from an empty
    sink and an empty checkpoint; passing the same ``run_id`` resumes a run.
    """
    root = ensure_checkpoint_dir(spark)
    name = run_id or uuid.uuid4().hex
    return os.path.join(root.rstrip("/"), "anemo", job, name)


def import_on_workers(spark: SparkSession) -> None:
    """Let Python workers find this package where the driver found it, if it is not installed there.

    Call it before a job that runs Python on workers is built. Where workers do not
    share the driver's file system, install the package on them.
    """
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if SOURCE_ROOT not in known:
        environment["PYTHONPATH"] = os.pathsep.join([SOURCE_ROOT, *filter(None, known)])

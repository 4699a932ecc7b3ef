"""Session settings and the shared storage folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (timestamps are UTC instants),
# adaptive execution (runtime broadcast / skew split / partition coalescing).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "tickweave", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the runtime SQL settings the operators assume (safe to call repeatedly)."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)


def storage_root(spark: SparkSession) -> str:
    """Folder under which jobs keep the tables they write.

    This is the cluster's shared checkpoint folder (``spark.checkpoint.dir`` or
    the context's checkpoint directory). Only a local-mode session without one
    gets a fresh private folder, so tests and laptops work out of the box.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tickweave jobs")
    folder = tempfile.mkdtemp(prefix="tickweave-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for one job's tables; ``fresh`` gives a new folder for each call."""
    base = f"{storage_root(spark)}/tickweave/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base

"""Session helpers: where jobs keep their own folders, and a local session for trying things out.

Every folder this library creates for its own use (streaming checkpoints, consumer positions,
tables written by the packaged jobs) lives under the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be reachable from every executor, so
the library never falls back to a machine-local temporary folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    The value comes from ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets a fresh
    temporary folder, since then every task runs on this machine anyway.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidelog-checkpoints-")
        sc.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidelog/{label}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "tidelog", cores: str = "*") -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )

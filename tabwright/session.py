"""Session helpers: building a session and finding the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tabwright", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (AQE on, UTC timestamps)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and output tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session may fall back to a fresh local folder, because there every task runs on the
    same machine; a cluster session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tabwright-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, one per job run."""
    return f"{shared_root(spark)}/tabwright/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, table: str) -> str:
    """Path of one parquet table inside a folder of tables."""
    return os.path.join(folder, f"{table}.parquet")

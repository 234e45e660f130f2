"""Session construction and the shared working folder.

Jobs that write (loads, model saves, exports) keep their files under the
folder named by ``spark.checkpoint.dir``, which on a cluster must be a shared
file system (HDFS, object store).  A local session without that setting gets a
fresh temporary folder; a cluster session without it is refused, because a
machine-local folder would not be visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dockflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="dockflow-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

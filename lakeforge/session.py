"""Session construction and the shared scratch area.

Jobs that must cut lineage or stage intermediate output write below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all executors and
survives the loss of any one of them. Only a local session without that setting gets
a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Used only when this call starts the JVM (local runs); clusters set their own.
    "spark.driver.memory": "8g",
}


def build_session(app_name: str = "lakeforge", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local
    session without one gets a fresh temporary folder, registered as its checkpoint
    directory; a cluster session without one is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lakeforge-")
    sc.setCheckpointDir(local)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{purpose}/{uuid.uuid4().hex}"
